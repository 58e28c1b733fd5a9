"""From per-sample quantification rows to the study's expression matrix.

Rules:
  * a row counts only if its run is known and the run did not fail QC
    (``qc_pass`` null means "not assessed" and passes);
  * each sample takes its values from its latest passing run (largest
    ``started_at``, ties to the larger ``run_id``); older runs are superseded;
  * within that run a (sample, gene) keeps the row with the latest
    ``loaded_at``; exact repeats are one row;
  * NaN means missing, like null; a zero value is not stored (absent = 0).

Scale notes. The pooled reference sample is measured in every run and holds a
large share of all rows, so nothing here groups or partitions by ``sample_id``
alone over row-level data: the run choice is made on the (sample, run) pairs,
which are aggregated map-side to one row per pair, and the row-level work is
keyed by (sample, run[, gene]), which spreads the pooled sample over its runs
and genes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import nan_to_null

QUANT_COLUMNS = ("run_id", "sample_id", "gene_id", "tpm", "read_count", "loaded_at")


# Rows of one task where loads of a cell are compared.
ROWS_PER_TASK = 250_000
# Spark writes shuffled rows straight to so many partitions. For more of them, each task first
# holds and sorts all rows that it read, so larger tables get larger tasks up to this size.
UNSORTED_PARTITIONS = 200
MOST_ROWS_PER_TASK = 4_000_000


def cell_partitions(n_rows: int) -> int:
    return max(1, min(math.ceil(n_rows / ROWS_PER_TASK), UNSORTED_PARTITIONS), math.ceil(n_rows / MOST_ROWS_PER_TASK))


def by_cell(quant: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Rows dealt by run, sample and gene over a number of partitions that grows with
    them, so that a task's memory stays bounded. ``most_rows``, if known, saves a count."""
    parts = cell_partitions(quant.count() if most_rows is None else most_rows)
    return quant.repartition(parts, "run_id", "sample_id", "gene_id")


def run_status(runs: DataFrame) -> DataFrame:
    """(run_id, started_at, passing): passing is false only for failed QC."""
    return runs.select(
        "run_id", "started_at",
        (~F.col("qc_pass").eqNullSafe(F.lit(False))).alias("passing"))


def chosen_runs(quant: DataFrame, runs: DataFrame) -> DataFrame:
    """(sample_id, run_id): each sample's latest passing run that measured it."""
    pairs = quant.select("sample_id", "run_id").distinct()
    passing = run_status(runs).filter("passing").select("run_id", "started_at")
    return (pairs.join(passing, "run_id")
            .groupBy("sample_id")
            .agg(F.max(F.struct("started_at", "run_id")).alias("_latest"))
            .select("sample_id", F.col("_latest.run_id").alias("run_id")))


def chosen_rows(quant: DataFrame, runs: DataFrame, keep_load_time: bool = False) -> DataFrame:
    """(sample_id, gene_id, run_id, value) for every gene of each sample's chosen
    run, latest load only, zeros and missing values included (plus loaded_at when
    ``keep_load_time``)."""
    rows = (quant.select("run_id", "sample_id", "gene_id", "loaded_at",
                         nan_to_null("tpm").alias("value"))
            # One row per sample: sent to the rows, so that they are shuffled once, by gene.
            .join(F.broadcast(chosen_runs(quant, runs)), ["sample_id", "run_id"], "left_semi"))
    latest = (by_cell(rows, quant.count()).groupBy("sample_id", "run_id", "gene_id")
              .agg(F.max(F.struct("loaded_at", "value")).alias("_last")))
    extra = [F.col("_last.loaded_at").alias("loaded_at")] if keep_load_time else []
    return latest.select("sample_id", "gene_id", "run_id", F.col("_last.value").alias("value"), *extra)


def matrix_from_rows(rows: DataFrame) -> DataFrame:
    """Drop zero values: the matrix is sparse and an absent cell means 0."""
    return (rows.filter(F.col("value").isNull() | (F.col("value") != 0))
            .select("sample_id", "gene_id", "value", "run_id"))


def quant_matrix(quant: DataFrame, runs: DataFrame) -> DataFrame:
    """(sample_id, gene_id, value, run_id): one value per sample and gene from the
    sample's latest passing run; zero values absent, missing values null."""
    return matrix_from_rows(chosen_rows(quant, runs))


def sample_universe(rows: DataFrame) -> DataFrame:
    """One row per sample of the matrix with its run and gene counts.

    ``rows`` is :func:`chosen_rows` (zeros included), so samples whose values are
    all 0 or missing are listed too: they are part of every prevalence
    denominator.
    """
    return (rows.groupBy("sample_id", "run_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("value") != 0, 1)).alias("n_nonzero"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("n_missing")))


def quant_rejects(quant: DataFrame, runs: DataFrame) -> DataFrame:
    """Every distinct quant row the matrix does not use, with the first reason that
    applies: unknown_run, failed_run, superseded_run, stale_load; plus used rows
    whose value is missing (missing_value). ``n`` counts identical copies.

    One shuffle by (run_id, sample_id, gene_id) serves both the copy count and
    the latest-load test.
    """
    keyed = by_cell(quant.select(*QUANT_COLUMNS))
    distinct_rows = keyed.groupBy(*QUANT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    same_cell = Window.partitionBy("run_id", "sample_id", "gene_id")
    with_last = distinct_rows.withColumn("_last_load", F.max("loaded_at").over(same_cell))
    status = run_status(runs).select("run_id", "passing")
    chosen = chosen_runs(quant, runs).withColumn("_chosen", F.lit(True))
    tagged = (with_last.join(status, "run_id", "left")
              .join(chosen, ["sample_id", "run_id"], "left"))
    reason = (F.when(F.col("passing").isNull(), "unknown_run")
              .when(~F.col("passing"), "failed_run")
              .when(F.col("_chosen").isNull(), "superseded_run")
              .when(F.col("loaded_at") < F.col("_last_load"), "stale_load")
              .when(F.col("tpm").isNull() | F.isnan("tpm"), "missing_value"))
    return (tagged.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(*QUANT_COLUMNS, "reason", "n"))
