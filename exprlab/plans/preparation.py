"""Jobs that build and describe the study's matrix and training data.

Every function takes ``(spark, data_dir)`` and returns the result DataFrame;
``data_dir`` holds the study's tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.operators import prepare, sampling
from exprlab.plans.study import study
from exprlab.session import new_run_folder, mark_complete
from exprlab.sources import metadata, quant as quant_src, text
from exprlab.sources.wide import matrix_cells as wide_matrix_cells


def quant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expression matrix from per-sample quantification rows, written as a
    table together with the rows it sets aside (failed, unknown or superseded
    runs, stale loads, missing values)."""
    s = study(spark, data_dir)
    folder = new_run_folder(spark, "quant_matrix")
    s.matrix.write.parquet(f"{folder}/matrix")
    quant_src.quant_rejects(s.quant, s.runs).write.parquet(f"{folder}/rejects")
    mark_complete(spark, folder)
    return spark.read.parquet(f"{folder}/matrix")


def quant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantification rows the matrix does not use, each with its reason, written
    as a quarantine table."""
    s = study(spark, data_dir)
    folder = new_run_folder(spark, "quant_rejects")
    quant_src.quant_rejects(s.quant, s.runs).write.parquet(folder)
    return spark.read.parquet(folder)


def matrix_export(spark: SparkSession, data_dir: str, cells_per_file: int = 50_000_000) -> DataFrame:
    """Write the matrix as tab-separated and the labels as comma-separated text, and
    return the matrix as read back: one row per gene with a value per sample.

    Genes are dealt over as many files as the matrix needs; each has the full
    header, so that it can be read by itself. A small matrix is one file.
    """
    s = study(spark, data_dir)
    folder = new_run_folder(spark, "matrix_export")
    genes = s.matrix.select("gene_id").distinct().count()
    files = -(-genes * s.n_samples // cells_per_file) or 1
    columns = s.universe.select(F.explode(F.sequence(F.lit(0), F.lit(files - 1))).alias("file"), "sample_id",
                                F.lit(True).alias("corner"))
    cells = s.matrix.select(F.pmod(F.hash("gene_id"), F.lit(files)).alias("file"), "sample_id", "gene_id", "value")
    text.write_lines(text.matrix_lines(cells, columns), f"{folder}/matrix")
    batches = s.table("samples", ["sample_id", "batch"]).groupBy("sample_id").agg(F.min("batch").alias("batch"))
    (s.labels.join(batches, "sample_id").select("sample_id", "batch", "label")
     .write.option("header", True).csv(f"{folder}/labels"))
    found = text.read_matrix_files(spark, f"{folder}/matrix")
    found.rejects().write.parquet(f"{folder}/rejects")
    return found.rows().select("gene_id", "vals")


def import_matrix_files(spark: SparkSession, path: str) -> DataFrame:
    """One sparse matrix (sample_id, gene_id, value) from a folder of text files with their own samples.

    Damaged lines are written as a table, with their file.
    """
    files = text.read_matrix_files(spark, path)
    files.rejects().write.parquet(new_run_folder(spark, "matrix_import_rejects"))
    return text.matrix_from_cells(files.cells())


def sample_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).universe


def sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).labels


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    return metadata.label_conflicts(s.samples, s.universe)


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).codes


def nonzero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).nonzero


def feature_support(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    s = study(spark, data_dir)
    return prepare.feature_support(s.matrix, s.n_samples, threshold)


def prevalent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).prevalent


def log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).logged


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).dataset


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).dictionary


def sample_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    return prepare.sample_vectors(s.dataset, s.labelled, s.dictionary, s.n_features)


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.display_names(study(spark, data_dir).prevalent)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    return prepare.stage_counts(s.universe, s.labels, s.matrix, s.nonzero, s.prevalent)


def matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide matrices read into long cells; rejected rows and header positions are
    written to a quarantine table beside the cells."""
    s = study(spark, data_dir)
    cells, rejects = wide_matrix_cells(s.table("matrix_rows"), s.table("matrix_columns"))
    folder = new_run_folder(spark, "matrix_cells")
    rejects.write.parquet(f"{folder}/rejects")
    cells.write.parquet(f"{folder}/cells")
    mark_complete(spark, folder)
    return spark.read.parquet(f"{folder}/cells")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-matrix samples projected onto the study's gene dictionary."""
    s = study(spark, data_dir)
    new_samples = s.wide_cells.select("sample_id").distinct()
    return prepare.align_features(s.matrix_samples, new_samples, s.dictionary, s.n_features)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).holdout


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return study(spark, data_dir).folds


def take_fold(spark: SparkSession, data_dir: str, fold: int = 0) -> DataFrame:
    return sampling.take_fold(study(spark, data_dir).folds, fold)


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    return sampling.split_class_counts(s.holdout, s.codes)


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.fold_class_counts(study(spark, data_dir).folds)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    s = study(spark, data_dir)
    return sampling.balanced_weights(s.train_rows()).select("sample_id", "class", "weight")


def positive_weights(spark: SparkSession, data_dir: str, fixed: float | None = None) -> DataFrame:
    s = study(spark, data_dir)
    return sampling.positive_weights(s.train_rows(), fixed).select("sample_id", "class", "weight")


def scored_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic stand-in scores for the labelled samples, derived from each
    sample's number d of genes above 1 in the matrix: score = (d mod 1000) /
    1000, prediction = score > 0.5, fold = d mod 5. Lets the metric and curve
    jobs run on the study's own samples without training a model."""
    s = study(spark, data_dir)
    return s.materialize("scored_standin", lambda: _standin(s))


def _standin(s) -> DataFrame:
    d = (s.matrix.groupBy("sample_id")
         .agg(F.count(F.when(F.col("value") > 1, 1)).alias("d")))
    scored = (s.labelled.select("sample_id", "class").join(d, "sample_id", "left")
              .withColumn("d", F.coalesce("d", F.lit(0))))
    score = (F.pmod(F.col("d"), F.lit(1000)) / F.lit(1000.0)).cast("double")
    return scored.select("sample_id", "class", score.alias("score"),
                         F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
                         F.pmod(F.col("d"), F.lit(5)).cast("int").alias("fold"))
