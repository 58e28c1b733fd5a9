"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times)
spreads a unit vector over all axes; its hash is the nearest signed axis, that
is, the coordinate of largest size and its sign. Near vectors share axes far more
often than others. Each row is indexed once in every table; a query also probes
its next-nearest axes there, and the true cosines of all rows found decide.

Rows of one bucket are dealt over several blocks, so a bucket that holds a third
of the table (repeated vectors) is searched by many tasks. Only the best few of
each block leave it.

A query that shares axes with too few rows, such as an outlier or any query of a
small table, is then compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.session import new_run_folder

NEIGHBOURS = 5
TABLES = 6
PROBES = 12
# Rows of a bucket that one task compares with its queries, on average at most.
BLOCK_ROWS = 20_000
SEED = 11
# Cosines closer than this are ties until the exact score is taken.
TIE = 1e-12


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row (length a power of two), length-preserving."""
    n, width = rows.shape
    half = 1
    while half < width:
        rows = rows.reshape(n, -1, 2, half)
        rows = np.stack([rows[:, :, 0] + rows[:, :, 1], rows[:, :, 0] - rows[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(n, width) / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each vector after a table's pseudo-rotation."""
    width = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    rows = np.zeros((len(vectors), width))
    rows[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], size=(3, width))
    for flip in signs:
        rows = hadamard(rows * flip)
    both = np.concatenate([rows, -rows], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _hashed(vectors: DataFrame, count: int, tables: int) -> DataFrame:
    """One row per table and axis: table, axis, id, v (doubles)."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["v"].map(len)):
                matrix = np.array(part["v"].tolist(), dtype=float).reshape(len(part), width)
                unit = matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
                for table in range(tables):
                    axes = nearest_axes(unit, table, count)
                    at = np.repeat(np.arange(len(part)), axes.shape[1])
                    yield pd.DataFrame({"table": table, "axis": axes.ravel(), "id": part["id"].to_numpy()[at],
                                        "v": part["v"].to_numpy()[at]})

    return vectors.mapInPandas(hashes, "table int, axis int, id long, v array<double>")


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows (id, v) that have a direction: not null or zero, all components finite numbers."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col("vec_id").cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull())
            .where(~bad & F.exists("v", lambda x: x != 0)))


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``k`` rows found of largest cosine for each query: query_id, rank, vec_id, score.

    Every query gets ``k`` rows, or all there are if the table has fewer for it.
    Both inputs have vec_id and embedding. A row is no neighbour of a query with
    its own id. Ties go to the smaller id; repeated rows count once, and of rows that
    share an id but not a vector, any may be taken. Vectors that
    are null, zero or not finite take no part, and vectors of different lengths
    do not meet.
    """
    asked, index = usable_vectors(queries), usable_vectors(rows)
    hashed = _hashed(index, 1, tables)
    # One row per table and axis. Only buckets above BLOCK_ROWS are cut into blocks.
    sizes = F.broadcast(hashed.groupBy("table", "axis").agg((1 + F.floor(F.count("*") / BLOCK_ROWS)).cast("int").alias("blocks")))
    spread = (hashed.join(sizes, ["table", "axis"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks"))
    sent = (_hashed(asked, probes, tables).join(sizes, ["table", "axis"])
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, own in left.groupby(left["v"].map(len)):
            others = right[right["v"].map(len) == width].drop_duplicates("id").sort_values("id")
            own = own.drop_duplicates("id")
            if others.empty:
                continue
            ids = others["id"].to_numpy()
            b = np.array(others["v"].tolist(), dtype=float)
            b_size = np.sqrt((b * b).sum(axis=1))
            for first in range(0, len(own), 256):
                part = own.iloc[first:first + 256]
                a = np.array(part["v"].tolist(), dtype=float)
                cosines = a @ (b / b_size[:, None]).T / np.sqrt((a * a).sum(axis=1))[:, None]
                cosines[part["id"].to_numpy()[:, None] == ids] = -np.inf
                for query, vector, line in zip(part["id"], a, cosines):
                    least = np.partition(line, -k)[-k] if len(line) > k else -2.0
                    near = np.flatnonzero(line >= max(least - TIE, -2.0))
                    # The same sum for equal vectors, whatever block they are in.
                    exact = (b[near] * vector).sum(axis=1) / (b_size[near] * np.sqrt((vector * vector).sum()))
                    order = np.lexsort((ids[near], -exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][order], "score": exact[order]}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(found, ignore_index=True)

    def searched(sent: DataFrame, spread: DataFrame, keys: list[str]) -> DataFrame:
        found = sent.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(
            best, "query_id long, vec_id long, score double")
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    spark = queries.sparkSession
    path = new_run_folder(spark, "neighbours", "hashed")
    searched(sent, spread, ["table", "axis", "block"]).write.parquet(path)
    near = spark.read.parquet(path)
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    n_short = short.count()
    if not n_short:
        return near
    # Every part of the short queries meets every block of rows.
    parts, blocks = 1 + n_short // BLOCK_ROWS, 1 + index.count() // BLOCK_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    exact = searched(short.withColumn("part", dealt(parts)).withColumn("block", every(blocks)),
                     index.withColumn("block", dealt(blocks)).withColumn("part", every(parts)), ["part", "block"])
    return near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(exact)


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """Five neighbours, among all rows, of every fiftieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(rows.where("vec_id % 50 = 0"), rows)
