"""Running token totals that follow a changing corpus.

A batch of changes holds signed documents: +1 for an insert, -1 for a delete; a
revision is a delete of the old text and an insert of the new one. The totals
by source, language and tokenizer version are sums, so a batch only adds its own
small table of signed sums to the store and never reads earlier documents.

A batch may be committed again after a failure. Every commit writes its sums
under a new attempt number and, once they are written, names that attempt in the
list of commits. The first listed attempt of a batch counts, so a half-written
or repeated commit changes nothing, even if it brings other rows.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.llm.token_ids import word_ids
from exprlab.session import new_run_folder, path_exists

KEYS = ["source", "lang", "tokenizer_version"]
SUMS = ["documents", "tokens", "characters"]
COMMITS = "batch_id string, attempt string, committed_at long"


def signed_counts(changes: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """Signed sums of a batch: ``changes`` has source, lang, text and sign (+1 or -1).

    A null text counts as a document without tokens; a null sign counts as an
    insert; null sources and languages are groups of their own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_file)
        for batch in batches:
            tokens = [len(encoder.encode(text.as_py())) // 4 for text in batch["text"]]
            chars = pc.fill_null(pc.utf8_length(batch["text"]), 0).cast(pa.int64())
            table = pa.table({"source": batch["source"], "lang": batch["lang"],
                              "documents": batch["sign"],
                              "tokens": pc.multiply(pa.array(tokens, pa.int64()), batch["sign"]),
                              "characters": pc.multiply(chars, batch["sign"])})
            sums = table.group_by(["source", "lang"]).aggregate([(c, "sum") for c in SUMS])
            yield from sums.rename_columns(["source", "lang", *SUMS]).to_batches()

    rows = changes.select(
        F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"),
        F.coalesce(F.col("sign").cast("long"), F.lit(1)).alias("sign"))
    return (rows.mapInArrow(count, "source string, lang string, documents long, tokens long, characters long")
            .groupBy("source", "lang").agg(*[F.sum(c).alias(c) for c in SUMS])
            .withColumn("tokenizer_version", F.lit(version)))


def commit_batch(store: str, batch_id: str, counts: DataFrame) -> None:
    """Add a batch's signed sums to the store; committing it again has no effect and counts nothing."""
    spark, commits = counts.sparkSession, f"{store}/commits"
    if path_exists(spark, commits) and spark.read.schema(COMMITS).parquet(commits).where(F.col("batch_id") == batch_id).first():
        return
    attempt = uuid.uuid4().hex
    counts.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/sums")
    # Only now, with all sums written, does the attempt count.
    (spark.createDataFrame([(batch_id, attempt, time.time_ns())], COMMITS)
     .coalesce(1).write.mode("append").parquet(commits))


def committed_sums(spark: SparkSession, store: str) -> DataFrame:
    """The signed sums of every committed batch, each batch once."""
    # Two commits of a batch may have run at the same time.
    attempts = (spark.read.schema(COMMITS).parquet(f"{store}/commits")
                .groupBy("batch_id").agg(F.min(F.struct("committed_at", "attempt"))["attempt"].alias("attempt")))
    return spark.read.parquet(f"{store}/sums").join(attempts, "attempt").drop("attempt")


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """Totals by source, language and tokenizer version; groups emptied by deletes are left out."""
    return (committed_sums(spark, store).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
            .where("documents <> 0 or tokens <> 0"))


def totals_after(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Totals of a new store after all ``batches`` (batch_id, changes) in turn."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store = new_run_folder(spark, "token_totals")
    for batch_id, changes in batches:
        commit_batch(store, batch_id, signed_counts(changes, path, "word_bpe_49k"))
    return current_totals(spark, store)
