"""Wide expression matrices: one row per gene holding one value per sample.

``matrix_rows(matrix_id, gene_id, vals)`` carries the values; element i of
``vals`` belongs to header position ``col_pos = i`` of ``matrix_columns``.
Reading a matrix validates it against its header and quarantines what cannot
be trusted instead of guessing:

  * a gene row whose length differs from the header width (bad_length);
  * a gene listed twice with different values (conflicting_duplicate); equal
    repeats are kept once;
  * a header position without a sample key (blank_header), and both positions
    of a sample key that occurs twice in one matrix (duplicate_sample).

Cells are keyed by (matrix_id, col_pos) when they meet the header, so a large
matrix spreads over many tasks rather than one task per matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import nan_to_null

REJECT_SCHEMA = ("matrix_id", "gene_id", "col_pos", "sample_id", "reason")


def _header(columns: DataFrame) -> DataFrame:
    """Header positions with their matrix width and a rejection reason (or null)."""
    cols = columns.select("matrix_id", "col_pos", "sample_id").distinct()
    per_matrix = Window.partitionBy("matrix_id")
    per_sample = Window.partitionBy("matrix_id", "sample_id")
    reason = (F.when(F.col("sample_id").isNull(), "blank_header")
              .when(F.count(F.lit(1)).over(per_sample) > 1, "duplicate_sample"))
    return cols.select("matrix_id", "col_pos", "sample_id",
                       F.count(F.lit(1)).over(per_matrix).alias("width"),
                       reason.alias("reason"))


def matrix_cells(rows: DataFrame, columns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cells, rejects).

    cells: (matrix_id, sample_id, gene_id, value) for every accepted element,
    zeros included, NaN as null. rejects: (matrix_id, gene_id, col_pos,
    sample_id, reason) for rejected gene rows (col_pos null) and header
    positions (gene_id null).
    """
    header = _header(columns)
    widths = header.select("matrix_id", "width").distinct()
    grouped = rows.groupBy("matrix_id", "gene_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_distinct(F.to_json("vals")).alias("_versions"),
        F.first("vals").alias("vals"))
    checked = grouped.join(widths, "matrix_id", "left").withColumn(
        "reason",
        F.when(F.col("_versions") > 1, "conflicting_duplicate")
        .when(F.col("width").isNull() | (F.size("vals") != F.col("width")), "bad_length"))
    good_rows = checked.filter(F.col("reason").isNull()).select("matrix_id", "gene_id", "vals")
    good_header = header.filter(F.col("reason").isNull()).select("matrix_id", "col_pos", "sample_id")
    cells = (good_rows.select("matrix_id", "gene_id",
                              F.posexplode("vals").alias("col_pos", "value"))
             .join(good_header, ["matrix_id", "col_pos"])
             .select("matrix_id", "sample_id", "gene_id", nan_to_null("value").alias("value")))
    row_rejects = checked.filter(F.col("reason").isNotNull()).select(
        "matrix_id", "gene_id", F.lit(None).cast("int").alias("col_pos"),
        F.lit(None).cast("string").alias("sample_id"), "reason")
    header_rejects = header.filter(F.col("reason").isNotNull()).select(
        "matrix_id", F.lit(None).cast("string").alias("gene_id"), "col_pos", "sample_id", "reason")
    return cells, row_rejects.unionByName(header_rejects)


def latest_matrix_cells(cells: DataFrame) -> DataFrame:
    """(sample_id, gene_id, value) taking each sample from the matrix with the
    largest matrix_id among those that hold it."""
    chosen = cells.groupBy("sample_id").agg(F.max("matrix_id").alias("matrix_id"))
    return (cells.join(chosen, ["sample_id", "matrix_id"], "left_semi")
            .select("sample_id", "gene_id", "value"))
