"""Groups of near-duplicate documents by MinHash, with Bayesian pruning of candidates.

A document is its set of word shingles. Its signature holds the least hash of the
set under many hash functions; two signatures agree at a place with a chance
equal to the Jaccard similarity of the sets. Documents that agree on a whole band
of the signature are candidates. Their signatures are then compared batch by
batch, and a pair is dropped as soon as the posterior chance that it is similar
enough falls below a chosen miss probability. What survives is verified on the
full sets.

Only the groups are asked for, so a bucket of thousands of copies is not expanded
into pairs. Equal sets become one node. Each bucket first links its members to a
few centres; after that, only members that still lie in different groups are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.llm.fingerprints import Sequence, Texts, Words, chunks_of, mixed
from exprlab.session import new_run_folder

# A pair of similarity 0.85 shares no band with a chance of 4e-7 (0.8: 3e-5).
BANDS = 20
BAND_ROWS = 4
BATCH = 16
MISS = 1e-7
CENTRES = 2
# Members of a bucket's largest group that one task compares with the others.
PART_ROWS = 2000

_chance = np.random.default_rng(23)
FLIPS = _chance.integers(0, 2**63, size=BANDS * BAND_ROWS, dtype=np.uint64)
FACTORS = _chance.integers(0, 2**63, size=BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, hashed and sorted; a shorter text is one shingle."""
    words = Words(Texts(texts), fold_case=True)
    sequence = Sequence(words.hashes)
    found = []
    for start, n in zip(words.starts, words.sizes):
        length = min(size, n)
        found.append(np.unique(sequence.windows(np.arange(start, start + n - length + 1), length)) if n
                     else np.zeros(0, np.uint64))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set: its least hash under each function (32 bits kept)."""
    out = np.zeros((len(sets), len(FLIPS)), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        flat = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for k, (flip, factor) in enumerate(zip(FLIPS, FACTORS)):
            out[full, k] = np.minimum.reduceat((flat ^ flip) * factor, starts) >> np.uint64(32)
    return out


def least_matches(similarity: float, miss: float = MISS) -> list[tuple[int, int]]:
    """For each batch end n: the fewest matches with which a pair may go on.

    With an even prior, P(J >= s | m of n match) is a binomial sum over n + 1.
    """
    found = []
    for n in range(BATCH, len(FLIPS) + 1, BATCH):
        posterior, m = 0.0, -1
        while posterior < miss:
            m += 1
            posterior += comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        found.append((n, m))
    return found


def may_be_similar(a: np.ndarray, b: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Row numbers of the signature pairs that no batch has ruled out."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int32)
    for n, least in bounds:
        matches = matches + (a[left, n - BATCH:n] == b[left, n - BATCH:n]).sum(axis=1)
        left, matches = left[matches >= least], matches[matches >= least]
    return left


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` % of their union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in chunks_of(texts):
                sets = shingle_hashes(texts[part], shingle)
                signed = signatures(sets)
                banded = signed.reshape(len(sets), BANDS, BAND_ROWS).astype(np.uint64)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
                for k in range(BAND_ROWS):
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, k])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][part.start:part.stop],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_hash": pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    "signature": pa.array([s.tobytes() for s in signed], pa.binary()),
                    "bands": pa.array(list(key.view(np.int64)), pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, signature binary, bands array<long>")


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read back: later steps start from its files."""
    path = new_run_folder(spark, "near_duplicates", name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def _unruled(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose signatures leave a chance of being similar."""
    bounds = least_matches(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, len(FLIPS)) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).take(pa.array(may_be_similar(a, b, bounds)))

    signed = nodes.select("node", "signature")
    return (pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
            .select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long"))


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                known = {**dict(zip(part["a"], part["ta"])), **dict(zip(part["b"], part["tb"]))}
                sets = dict(zip(known, shingle_hashes([bytes(t) for t in known.values()], shingle)))
                good = [similar(sets[a], sets[b], percent) for a, b in zip(part["a"], part["b"])]
                yield part.loc[good, ["a", "b"]]

    return (pairs.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b")
            .select("a", "b", "ta", "tb").mapInPandas(verify, "a long, b long"))


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (a, b) reaches: node, component.

    Every round hangs all neighbours of a node below the least of them, first the
    larger ones, then the smaller ones, until nothing moves; the number of rounds
    grows with the logarithm of the longest chain.
    """
    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both if larger else both.where("b < a")
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = near.join(least, "a")
        out = moved.where("b > a") if larger else moved.unionByName(least.select("a", F.col("a").alias("b"), "m"))
        return out.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()

    edges, before = links, None
    while True:
        edges = _written(spark, hung(hung(edges, True), False), "groups")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _late_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between members of a bucket (key, node, component) that lie in different groups so far.

    A bucket's largest group is dealt over several tasks and meets all others in
    each; a task joins groups as it finds links, so it emits no more links than
    groups vanish.
    """
    bounds = least_matches(percent / 100)

    def link(table: pa.Table) -> pa.Table:
        key, node, component = (table[c].to_numpy() for c in ("key", "node", "component"))
        signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, len(FLIPS))
        largest = table["largest"].to_numpy()
        _, first, of = np.unique(node, return_index=True, return_inverse=True)
        text = table["text"]
        sets = [s for i in range(0, len(first), 200)
                for s in shingle_hashes(text.take(pa.array(first[i:i + 200])).to_pylist(), shingle)]
        group, links = component.copy(), []
        order = np.argsort(key, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            for i in own[component[own] != largest[own]]:
                others = own[group[own] != group[i]]
                near = others[may_be_similar(np.broadcast_to(signed[i], (len(others), len(FLIPS))), signed[others], bounds)]
                near = near[np.argsort(-(signed[near] == signed[i]).sum(axis=1), kind="stable")]
                while len(near):
                    j, near = near[0], near[1:]
                    if similar(sets[of[i]], sets[of[j]], percent):
                        links.append((node[i], node[j]))
                        group[group == group[j]] = group[i]
                        near = near[group[near] != group[i]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    sizes = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    open_ = (sizes.groupBy("key").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("n", "component")).alias("largest"),
                                      F.max("n").alias("n")).where("groups > 1"))
    parts = F.floor(F.col("n") / PART_ROWS).cast("int")
    part = F.when(F.col("component") == F.col("largest"), F.array(F.pmod(F.xxhash64("node"), parts + 1).cast("int"))
                  ).otherwise(F.sequence(F.lit(0), parts))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return (members.join(open_, "key").withColumn("part", F.explode(part))
            .withColumn("task", F.pmod(F.xxhash64("key", "part"), F.lit(tasks)).cast("int"))
            .join(nodes.select("node", "signature"), "node").join(texts.toDF("node", "text"), "node")
            .select("task", "key", "node", "component", "largest", "signature", "text")
            .groupBy("task").applyInArrow(link, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) linked by shingle sets of at least ``percent`` % similarity.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space. Returns
    one row per row: doc_id, n_shingles, component_id (the smallest id reachable
    over links) and kept (the row's id is its component_id). Texts without words
    are linked with nothing. Repeated rows are equal sets and get equal results;
    rows without an id stay alone, without a component, and are kept.
    """
    spark = docs.sparkSession
    similarity = percent / 100
    sketches = _written(spark, _sketches(docs, shingle), "sketches")
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one node, named by its smallest document.
    nodes = known.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node"))
    signed = _written(spark, known.join(nodes.select(F.col("node").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"])
                      .dropDuplicates(["doc_id", "set_hash"])
                      .select(F.col("doc_id").alias("node"), "signature", "bands"), "nodes")
    members = signed.select("node", F.explode("bands").alias("key"))
    # The centres of a bucket: its least node in a few random orders.
    orders = [F.min_by("node", F.xxhash64("node", F.lit(k))).alias(f"c{k}") for k in range(CENTRES)]
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), *orders).where("n > 1").drop("n")
    shared = _written(spark, members.join(buckets, "key"), "buckets")
    ids = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = _written(spark, docs.select(F.col("doc_id").cast("long"), F.encode("text", "UTF-8").alias("text"))
                     .join(ids, "doc_id").dropDuplicates(["doc_id"]), "texts")

    stars = reduce(DataFrame.unionByName, [
        shared.select(F.least("node", f"c{k}").alias("a"), F.greatest("node", f"c{k}").alias("b")) for k in range(CENTRES)])
    links = _written(spark, _verified(_unruled(stars.where("a < b").distinct(), signed, similarity), texts, shingle, percent), "links")
    groups = connected_groups(spark, links)
    grouped = (shared.select("key", "node").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    rest = _written(spark, _late_links(grouped, signed, texts, shingle, percent), "links")
    groups = connected_groups(spark, links.unionByName(rest))
    named = nodes.join(groups, "node", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: three-word shingles, 85 % similarity."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=3, percent=85)
