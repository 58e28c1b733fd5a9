"""Prepares a corpus for training: rejects poor documents, keeps one document of
each near-duplicate group, removes strings that are still repeated, and packs
the rest into training sequences.

Each stage takes (spark, docs, data_dir) and returns documents with the same
columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.llm.near_duplicates import near_duplicate_groups
from exprlab.llm.packing import pack_documents
from exprlab.llm.quality import judge_documents
from exprlab.llm.repeated_strings import remove_repeated_strings
from exprlab.session import new_run_folder


def keeps_columns(stage: Callable) -> Callable:
    """Let further columns pass through a stage under names that none of its own columns has."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text", "n_chars") else f"passed_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)
    return renamed


@keeps_columns
def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_documents(docs, labels, docs.columns).where("kept").select(*docs.columns)


@keeps_columns
def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group (five-word shingles, 80 % similarity): that of the smallest doc_id.

    Rows may share a doc_id or have none, so they are numbered; they are written
    first, as a row must keep its number each time it is read.
    """
    path = new_run_folder(spark, "corpus", "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = members.select("row").join(kept, "row", "left_anti")
    return rows.join(copies, "row", "left_anti").select(*docs.columns)


@keeps_columns
def unrepeated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the strings that stand anywhere else; characters cut in half go too."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    left = remove_repeated_strings(docs, others, as_text=True).withColumnRenamed("kept", "text")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated strings", unrepeated_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_folder(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
