"""Reading the study's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``. Callers name the columns they
need so that the scan reads only those (the plan's ReadSchema) and Catalyst can
push row filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDY_TABLES = ("genes", "runs", "quant", "samples", "matrix_rows", "matrix_columns")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
