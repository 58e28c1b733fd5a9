"""Reading and writing expression matrices and sample metadata as delimited text files.

Matrix files have one row per gene: the gene key first, then one value per
sample; the header row names the samples. The header's first cell may be named,
blank, or missing altogether (the header is then one field shorter than the
rows). ``NA``, empty cells and NaN are missing values. A folder may hold many
files, each with its own header. Lines are split with Spark SQL functions and
values are matched to their file's header by position, so wide files never
become one column per sample.

A key that holds the separator or a quote is written in quotes, with its own
quotes doubled. Lines end at a line feed, so a key with a line feed is refused.

Metadata files are comma-separated with a header; the first column is the
sample key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprlab.session import new_run_folder

MISSING_TOKENS = ("NA", "NaN", "nan", "")


def _fields(line: Column, sep: str) -> Column:
    """The fields of a line; only lines with quotes need the slower pattern."""
    cut = re.escape(sep)
    pattern = f'(?s){cut}("(?:[^"]++|"")*+"(?={cut}|$)|(?:(?!{cut}).)*+)'
    parts = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), F.lit(1))
    bare = F.transform(parts, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.when(line.contains('"'), bare).otherwise(F.split(line, cut))


def _quoted(key: Column, sep: str) -> Column:
    whole = F.when(key.contains("\n"), F.raise_error(F.concat(F.lit("a key holds a line feed: "), key))).otherwise(key)
    return F.when(whole.contains(sep) | whole.contains('"'),
                  F.concat(F.lit('"'), F.replace(whole, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(whole)


@dataclass
class MatrixFiles:
    """Matrix files as read: ``lines`` (file, line, fields, width) without headers, where width is the number
    of fields that the header calls for, and ``columns`` (file, pos, sample_id)."""
    lines: DataFrame
    columns: DataFrame

    def rows(self, strict: bool = False) -> DataFrame:
        """(file, gene_id, vals) with the values in header order, missing ones null.

        Lines with another number of fields are left out, or fail the job if ``strict``.
        """
        fits = F.size("fields") == F.col("width")
        lines = self.lines if strict else self.lines.where(fits)
        fields = F.col("fields")
        if strict:
            fields = F.when(fields.isNull() | fits, fields).otherwise(F.raise_error(F.concat(
                F.lit("expected "), F.col("width").cast("string"), F.lit(" fields, found "),
                F.size("fields").cast("string"), F.lit(" in row "), F.col("fields")[0])))

        def number(field: Column) -> Column:
            value = F.when(~F.trim(field).isin(*MISSING_TOKENS), F.trim(field).cast("double"))
            return F.when(~F.isnan(value), value)

        return lines.select("file", fields[0].alias("gene_id"),
                            F.transform(F.slice(fields, F.lit(2), F.col("width") - 1), number).alias("vals"))

    def rejects(self) -> DataFrame:
        """(file, line, expected, found): lines with too few or too many fields."""
        return self.lines.where(F.size("fields") != F.col("width")).select(
            "file", "line", F.col("width").alias("expected"), F.size("fields").alias("found"))

    def cells(self, strict: bool = False) -> DataFrame:
        """(sample_id, gene_id, value) of every value, zeros included."""
        values = self.rows(strict).select("file", "gene_id", F.posexplode("vals").alias("pos", "value"))
        return values.join(self.columns, ["file", "pos"]).select("sample_id", "gene_id", "value")


def read_matrix_files(spark: SparkSession, path: str, sep: str = "\t") -> MatrixFiles:
    """Read a matrix file, or a folder of them with different samples, genes and column orders.

    The first line of a file is its header. Its first cell belongs to the key
    column if it is blank, or unless the file has more rows of one field more
    than of equal length. A later line that equals the header is skipped, and so
    are empty lines and files. The headers are written as a table of their own.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
             .where("value <> ''").withColumn("fields", _fields(F.col("value"), sep)))
    place = F.struct("block", F.monotonically_increasing_id().alias("row"), "value")
    widths = (lines.select("file", F.size("fields").alias("width"), place.alias("place"))
              .groupBy("file", "width").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")))
    headers = (widths.groupBy("file").agg(F.min("first").alias("first"),
                                          F.map_from_entries(F.collect_list(F.struct("width", "n"))).alias("n"))
               .select("file", F.col("first.value").alias("header"), "n")
               .withColumn("names", _fields(F.col("header"), sep)))
    size = F.size("names")
    longer = F.coalesce(F.try_element_at("n", size + 1), F.lit(0))
    bare = (F.col("names")[0] != "") & (longer > 0) & (longer >= F.try_element_at("n", size) - 1)
    folder = new_run_folder(spark, "matrix_headers")
    headers.select("file", "header", "names", bare.alias("bare")).write.parquet(folder)
    headers = spark.read.parquet(folder)

    # One short row per file; the session lists all files anyway.
    known = F.broadcast(headers.select("file", F.length("header").alias("length"), F.md5("header").alias("digest"),
                                       (F.size("names") + F.col("bare").cast("int")).alias("width")))
    repeated = (F.length("value") == F.col("length")) & (F.md5("value") == F.col("digest"))
    # A header has no fields here, so that no filter moved ahead of this one reads its names as numbers.
    rows = (lines.join(known, "file").select("file", F.col("value").alias("line"), F.when(~repeated, F.col("fields")).alias("fields"), "width")
            .where("fields is not null"))
    names = F.when(F.col("bare"), F.col("names")).otherwise(F.slice("names", F.lit(2), F.size("names")))
    return MatrixFiles(rows, headers.select("file", F.posexplode(names).alias("pos", "sample_id")))


def read_matrix(spark: SparkSession, path: str, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """(cells, samples) from gene x sample text: one file, or a folder of files with a header each.

    cells: (sample_id, gene_id, value) with every cell of the files, zeros
    included, missing values null; samples: (sample_id) in header order. A
    sample key that occurs twice in a header fails the job, and so does a row
    with another number of fields.
    """
    files = read_matrix_files(spark, path, sep)
    twice = files.columns.groupBy("file", "sample_id").count().where("count > 1").first()
    if twice:
        raise ValueError(f"sample key {twice['sample_id']!r} occurs twice in the header of {twice['file']}")
    return files.cells(strict=True), files.columns.orderBy("file", "pos").select("sample_id")


def matrix_lines(cells: DataFrame, columns: DataFrame, sep: str = "\t") -> DataFrame:
    """The text of matrix files: (file, gene_id, line), gene_id null for a file's header.

    ``cells`` (file, sample_id, gene_id, value) may leave out zeros; ``columns``
    (file, sample_id, corner) names the samples of each file, which stand in
    ascending order, and says whether its header begins with a blank field.
    """
    columns = columns.withColumn("pos", F.row_number().over(Window.partitionBy("file").orderBy("sample_id")) - 1)
    names = F.transform(F.sort_array(F.collect_list(F.struct("pos", _quoted(F.col("sample_id"), sep).alias("name")))),
                        lambda x: x["name"])
    headers = columns.groupBy("file").agg(F.concat(
        F.when(F.first("corner"), sep).otherwise(""), F.array_join(names, sep)).alias("line"), F.count(F.lit(1)).alias("n"))
    text = F.when(F.col("value").isNull(), "NA").otherwise(F.col("value").cast("string"))
    genes = (cells.join(columns, ["file", "sample_id"]).groupBy("file", "gene_id")
             .agg(F.sort_array(F.collect_list(F.struct("pos", text.alias("text")))).alias("found"))
             .join(headers.select("file", "n"), "file"))
    # Each stored value comes after the zeros between it and the one before.
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("found", i - 1)["pos"])
    values = F.flatten(F.transform("found", lambda x, i: F.concat(
        F.array_repeat(F.lit("0"), x["pos"] - before(i) - 1), F.array(x["text"]))))
    rest = F.array_repeat(F.lit("0"), (F.col("n") - 1 - F.element_at("found", -1)["pos"]).cast("int"))
    line = F.concat_ws(sep, _quoted(F.col("gene_id"), sep), F.array_join(F.concat(values, rest), sep))
    return (headers.select("file", F.lit(None).cast("string").alias("gene_id"), "line")
            .unionByName(genes.select("file", "gene_id", line.alias("line"))))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``matrix_lines`` as text, each file in a folder ``file=...`` of its own, header first."""
    (lines.repartition("file").sortWithinPartitions("file", F.col("gene_id").asc_nulls_first())
     .select("file", "line").write.partitionBy("file").option("lineSep", "\n").text(path))


def read_metadata(spark: SparkSession, path: str, sep: str = ",",
                  label_col: str | None = None) -> DataFrame:
    """(sample_id, status, ...) from a metadata file. The first column is the
    sample key whatever its header says; the class column is ``label_col`` or,
    by default, the third column (the second attribute after the key)."""
    df = spark.read.csv(path, sep=sep, header=True)
    cols = df.columns
    target = label_col or (cols[2] if len(cols) > 2 else cols[-1])
    return df.withColumnRenamed(cols[0], "sample_id").withColumnRenamed(target, "status")


def matrix_from_cells(cells: DataFrame) -> DataFrame:
    """The sparse matrix form used by the study: zero cells dropped."""
    return cells.filter(F.col("value").isNull() | (F.col("value") != 0))
