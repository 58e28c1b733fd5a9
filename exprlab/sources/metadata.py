"""Sample metadata: one clean class label per sample.

The status column is free text (``Case``, `` control ``, null ...). A label is
the trimmed, lower-cased status; blank counts as null. A sample whose rows give
two different labels is conflicting and is set aside, as is a sample with no
label at all; exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import clean_label


def _labels_per_sample(samples: DataFrame) -> DataFrame:
    return (samples.select("sample_id", clean_label("status").alias("label"))
            .groupBy("sample_id")
            .agg(F.array_sort(F.collect_set("label")).alias("labels"),
                 F.count(F.lit(1)).alias("n_rows")))


def sample_labels(samples: DataFrame) -> DataFrame:
    """(sample_id, label, class): class is the label's zero-based position among
    the distinct labels of the output, in ascending binary order."""
    one = (_labels_per_sample(samples)
           .filter(F.size("labels") == 1)
           .select("sample_id", F.col("labels")[0].alias("label")))
    codes = one.select("label").distinct().withColumn(
        "class", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    return one.join(codes, "label").select("sample_id", "label", "class")


def label_codes(labelled: DataFrame) -> DataFrame:
    """(label, class, n) over the labelled samples of the matrix."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "label",
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class"),
        "n")


def label_conflicts(samples: DataFrame, universe: DataFrame) -> DataFrame:
    """Samples whose metadata cannot give one label (conflicting, unlabelled) and
    matrix samples without any metadata row (no_metadata)."""
    per_sample = _labels_per_sample(samples)
    bad = (per_sample.filter(F.size("labels") != 1)
           .select("sample_id",
                   F.when(F.size("labels") == 0, "unlabelled").otherwise("conflicting")
                   .alias("problem"),
                   "labels", "n_rows"))
    missing = (universe.select("sample_id")
               .join(samples.select("sample_id"), "sample_id", "left_anti")
               .select("sample_id", F.lit("no_metadata").alias("problem"),
                       F.array().cast("array<string>").alias("labels"),
                       F.lit(0).cast("bigint").alias("n_rows")))
    return bad.unionByName(missing)
