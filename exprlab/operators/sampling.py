"""Stratified holdout splits, stratified folds and class weights.

Both the split and the folds need each sample's rank within its class in a
repeatable pseudo-random order (an md5 of seed and sample key, then the key).
A window partitioned by class alone would put a whole class in one task, so
the rank is computed in buckets of the hash prefix: bucket sizes are counted
(bounded by classes x buckets), turned into offsets, and each bucket ranks its
own rows. The order key does not depend on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import shuffle_key

DEFAULT_SEED = 42
TEST_SIZE = 0.2
N_FOLDS = 5
RANK_BUCKET_HEX = 3  # 16 ** 3 = 4096 hash buckets per class


def class_counts(samples: DataFrame) -> dict[int, int]:
    """{class: rows}; the class list is small and goes to the driver."""
    rows = samples.groupBy("class").agg(F.count(F.lit(1)).alias("n")).collect()
    return {int(r["class"]): int(r["n"]) for r in rows}


def class_rank(samples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``_rank``: zero-based position of the sample within its class in the
    seeded hash order."""
    keyed = (samples.withColumn("_key", shuffle_key(seed, "sample_id"))
             .withColumn("_bucket", F.conv(F.substring("_key", 1, RANK_BUCKET_HEX), 16, 10)
                         .cast("int")))
    sizes = keyed.groupBy("class", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "class", "_bucket",
        (F.sum("_size").over(Window.partitionBy("class").orderBy("_bucket")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_size")).alias("_offset"))
    within = Window.partitionBy("class", "_bucket").orderBy("_key", "sample_id")
    return (keyed.join(F.broadcast(offsets), ["class", "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_key", "_bucket", "_offset"))


def holdout_quotas(counts: dict[int, int], test_size: float = TEST_SIZE) -> dict[int, int]:
    """Training rows per class: n_test = ceil(test_size * n); class c gets
    floor(n_c * n_train / n), and the remaining places go one each to the
    classes with the largest remainders (ties to the lower class)."""
    n = sum(counts.values())
    if n == 0:
        return {}
    n_test = math.ceil(test_size * n)
    n_train = n - n_test
    quotas = {c: (nc * n_train) // n for c, nc in counts.items()}
    left = n_train - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def holdout_split(samples: DataFrame, test_size: float = TEST_SIZE,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """(sample_id, class, split): 'train' / 'test' with exact class quotas."""
    quotas = holdout_quotas(class_counts(samples), test_size)
    spark = samples.sparkSession
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()],
                                     "class int, _quota bigint")
    ranked = class_rank(samples.select("sample_id", F.col("class").cast("int")), seed)
    return (ranked.join(F.broadcast(quota_df), "class")
            .select("sample_id", "class",
                    F.when(F.col("_rank") < F.col("_quota"), "train").otherwise("test")
                    .alias("split")))


def fold_offsets(counts: dict[int, int], k: int = N_FOLDS, least: int | None = None) -> dict[int, int]:
    """offset_c: number of samples in lower classes; fails on a class under ``least`` (k by default)."""
    small = {c: n for c, n in counts.items() if n < (k if least is None else least)}
    if small:
        raise ValueError(f"classes with fewer than {k if least is None else least} samples: {small}")
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    return offsets


def stratified_folds(samples: DataFrame, k: int = N_FOLDS, seed: int = DEFAULT_SEED,
                     least: int | None = None) -> DataFrame:
    """(sample_id, class, fold): fold = (offset_c + rank) mod k, so fold sizes
    differ by at most one overall and within every class. A class with fewer than
    ``least`` samples (k by default) fails."""
    offsets = fold_offsets(class_counts(samples), k, least)
    spark = samples.sparkSession
    off_df = spark.createDataFrame(list(offsets.items()), "class int, _class_offset bigint")
    ranked = class_rank(samples.select("sample_id", F.col("class").cast("int")), seed)
    return (ranked.join(F.broadcast(off_df), "class")
            .select("sample_id", "class",
                    F.pmod(F.col("_class_offset") + F.col("_rank"), F.lit(k)).cast("int")
                    .alias("fold")))


def take_fold(folds: DataFrame, fold: int) -> DataFrame:
    """(sample_id, class, role): 'test' for the given fold, 'train' otherwise."""
    return folds.select("sample_id", "class",
                        F.when(F.col("fold") == fold, "test").otherwise("train").alias("role"))


def split_class_counts(split: DataFrame, codes: DataFrame) -> DataFrame:
    """(split, class, label, n) for both splits and every class, zeros included."""
    spark = split.sparkSession
    classes = [(r["class"], r["label"]) for r in codes.select("class", "label").collect()]
    grid = spark.createDataFrame([(s, c, lab) for s in ("train", "test") for c, lab in classes],
                                 "split string, class int, label string")
    counts = split.groupBy("split", "class").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["split", "class"], "left")
            .select("split", "class", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def fold_class_counts(folds: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """(fold, class, n) for every fold and class, zeros included."""
    spark = folds.sparkSession
    classes = sorted(class_counts(folds))
    grid = spark.createDataFrame([(f, c) for f in range(k) for c in classes],
                                 "fold int, class int")
    counts = folds.groupBy("fold", "class").agg(F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, ["fold", "class"], "left")
            .select("fold", "class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def balanced_weights(rows: DataFrame) -> DataFrame:
    """Adds weight = n / (k * n_c): every class carries total weight n / k."""
    counts = class_counts(rows)
    n, k = sum(counts.values()), len(counts)
    spark = rows.sparkSession
    w = spark.createDataFrame([(c, n / (k * nc)) for c, nc in counts.items()],
                              "class int, weight double")
    return rows.join(F.broadcast(w), "class")


def positive_weights(rows: DataFrame, fixed: float | None = None) -> DataFrame:
    """Adds weight: 1 for class 0 and n0 / n1 (or ``fixed``) for class 1."""
    counts = class_counts(rows)
    if sorted(counts) != [0, 1]:
        raise ValueError(f"positive-class weights need classes 0 and 1, got {sorted(counts)}")
    ratio = float(fixed) if fixed is not None else counts[0] / counts[1]
    return rows.withColumn("weight", F.when(F.col("class") == 1, F.lit(ratio))
                           .otherwise(F.lit(1.0)))
