"""Windows of text that occur elsewhere in the corpus, found exactly.

Comparing every window with all others would shuffle many times the corpus.
Instead each text is sampled at anchors such that two equal windows always hold
a common anchor. Anchors that occur once settle all windows around them. Of the
others, most stand in the same surroundings wherever they occur: those windows
are all repeated. Only where the surroundings differ are single windows compared.

The texts lie in blocks of a few megabytes. A block sends each fingerprint once,
however often it holds it, so a passage that a third of all texts share costs one
entry per block. Entries travel packed in arrays, by ranges of fingerprints.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.fingerprints import Sequence, Texts, chunks_of

BLOCK_BYTES = 6_000_000
# Stands for a missing doc_id, and is larger than all others.
NO_ID = 2**63 - 1
PACKED = "bucket int, block int, step int, entries binary"


@dataclass
class Anchors:
    """Anchors of several texts and the windows that each one stands for.

    Windows start at units ``first`` to ``last`` (inclusive) of ``sequence``.
    """

    key: np.ndarray
    around: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray


class WindowRule(ABC):
    """What the windows of a job are made of and which of them count as repeated."""

    window: int

    @abstractmethod
    def sequence(self, texts: Texts) -> tuple[Sequence, np.ndarray, np.ndarray]:
        """The units of some texts, where each text's begin and how many it has."""

    @abstractmethod
    def anchors(self, sequence: Sequence, starts: np.ndarray, sizes: np.ndarray) -> Anchors:
        """Anchors such that equal windows share one at the same place."""

    @abstractmethod
    def owners(self, ids: np.ndarray, block: int) -> np.ndarray:
        """A number per text; a window is shared if its owners differ."""

    @abstractmethod
    def counts_repeats(self) -> bool:
        """Whether a window that one owner holds twice is shared."""

    @abstractmethod
    def is_repeated(self, owner: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether a shared window is to go from a text, given the least of its owners."""

    @abstractmethod
    def result(self, texts: Texts, covered: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, list]:
        """Result columns of some texts, given the units inside repeated windows."""


def distinct(key: np.ndarray, around: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[np.ndarray]:
    """One entry per key and surroundings, with the least and the most of its owners."""
    if not len(key):
        return [key, around, least, most]
    order = np.lexsort((around, key))
    key, around, least, most = key[order], around[order], least[order], most[order]
    new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (around[1:] != around[:-1])]))
    return [key[new], around[new], np.minimum.reduceat(least, new), np.maximum.reduceat(most, new)]


def pack(columns: list[np.ndarray]) -> bytes:
    """Arrays of 8-byte numbers, the first bytes of all numbers first, so that zeros stand together."""
    return b"".join(c.astype(c.dtype, copy=False).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)


def unpack(entries: bytes, kinds: list[type]) -> list[np.ndarray]:
    planes = np.frombuffer(entries, np.uint8).reshape(len(kinds), 8, -1)
    return [np.ascontiguousarray(p.T).view(kind).ravel() for p, kind in zip(planes, kinds)]


ENTRY = [np.uint64, np.uint64, np.int64, np.int64]
REPLY = [np.uint64, np.int64]
DIFFERS = -2**63  # stands in a reply for "look at single windows"


def _rows(parts: list[tuple[int, int, int, bytes]]) -> pa.Table:
    bucket, block, step, entries = zip(*parts) if parts else ((), (), (), ())
    return pa.table({"bucket": pa.array(bucket, pa.int32()), "block": pa.array(block, pa.int32()),
                     "step": pa.array(step, pa.int32()), "entries": pa.array(entries, pa.binary())})


def _dealt(found: list[list[np.ndarray]], block: int, buckets: int, step: int) -> pa.Table:
    """Entries of one block, packed by ranges of their key."""
    columns = distinct(*[np.concatenate(c) for c in zip(*found)]) if found else []
    if not columns or not len(columns[0]):
        return _rows([])
    bucket = (columns[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    return _rows([(int(bucket[a]), block, step, pack([c[a:b] for c in columns]))
                  for a, b in zip(edges[:-1], edges[1:])])


def _answers(table: pa.Table) -> pa.Table:
    """For one range of keys: tell each block which of its entries are shared."""
    step = table["step"][0].as_py()
    parts = [unpack(e.as_py(), ENTRY) for e in table["entries"]]
    block = np.repeat(table["block"].to_numpy(), [len(p[0]) for p in parts])
    key, around, least, most = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(key, kind="stable")
    key, around, least, most, block = (x[order] for x in (key, around, least, most, block))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    group = np.repeat(np.arange(len(new)), np.diff(new, append=len(key)))
    low, high = np.minimum.reduceat(least, new), np.maximum.reduceat(most, new)
    differs = np.minimum.reduceat(around, new) != np.maximum.reduceat(around, new)
    shared = (low < high)[group]
    key, block, value = key[shared], block[shared], np.where(differs, DIFFERS, low)[group][shared]
    once = np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])]) if len(key) else shared[:0]
    key, block, value = key[once], block[once], value[once]
    order = np.argsort(block, kind="stable")
    edges = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1)) if len(key) else []
    return _rows([(0, int(block[order[a]]), step, pack([key[order[a:b]], value[order[a:b]]]))
                  for a, b in zip(edges[:-1], edges[1:])])


class Replies:
    """What a block has learnt about its fingerprints at one step."""

    def __init__(self, table: pa.Table, step: int):
        parts = [unpack(e.as_py(), REPLY) for e, s in zip(table["entries"], table["step"]) if s.as_py() == step]
        key, value = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, t) for t in REPLY)
        order = np.argsort(key, kind="stable")
        self.key, self.value = key[order], value[order]

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is shared, and its reply."""
        if not len(self.key):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return self.key[at] == keys, self.value[at]


def spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` to ``last`` of each range, and the range of each."""
    sizes = last - first + 1
    at = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[at], at


def without_shared_windows(docs: DataFrame, rule: WindowRule, schema: str, keep: list[str] | None = None,
                           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Apply a rule to ``docs`` (doc_id, text): ``keep`` columns and the rule's result per row."""
    keep = keep or ["doc_id"]
    spark = docs.sparkSession
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // block_bytes)
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    placed = docs.select(
        F.pmod(F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text")),
               F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
        F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("_text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)])

    def chunks(table: pa.Table):
        texts, ids = table["_text"].to_pylist(), table["_id"].to_numpy()
        for part in chunks_of(texts):
            laid = Texts(texts[part])
            sequence, starts, sizes = rule.sequence(laid)
            yield part, laid, sequence, starts, sizes, rule.anchors(sequence, starts, sizes), ids[part]

    def doubled(found: list[list[np.ndarray]]) -> list[list[np.ndarray]]:
        """Where repeats count, let an entry that a block holds twice have two owners."""
        if not rule.counts_repeats() or not found:
            return found
        key, around, least, most = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        most = most.copy()
        most[order[1:][same]] += 1
        most[order[:-1][same]] += 1
        return [[key, around, least, np.minimum(most, least + 1)]]

    def send_anchors(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        found = []
        for _, _, _, _, _, anchors, ids in chunks(table):
            owner = rule.owners(ids, block)[anchors.text]
            found.append([anchors.key, anchors.around, owner, owner])
        return _dealt(doubled(found), block, blocks, 1)

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows([])
        block, known = table["block"][0].as_py(), Replies(replies, 1)
        found = []
        for _, _, sequence, _, _, anchors, ids in chunks(table):
            shared, value = known.of(anchors.key)
            open_ = np.flatnonzero(shared & (value == DIFFERS))
            starts, at = spread(anchors.first[open_], anchors.last[open_])
            starts, one = np.unique(starts, return_index=True)
            owner = rule.owners(ids, block)[anchors.text[open_[at[one]]]]
            found.append([sequence.windows(starts, rule.window), np.zeros(len(starts), np.uint64), owner, owner])
        return _dealt(doubled(found), block, blocks, 2)

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        settled, single = Replies(replies, 1), Replies(replies, 2)
        out: dict[str, list] = {}
        for _, laid, sequence, begins, sizes, anchors, ids in chunks(table):
            block = table["block"][0].as_py()
            owner = rule.owners(ids, block)
            shared, value = settled.of(anchors.key)
            open_ = np.flatnonzero(shared & (value == DIFFERS))
            sure = shared & (value != DIFFERS)
            sure[sure] = rule.is_repeated(owner[anchors.text[sure]], value[sure])
            starts, at = spread(anchors.first[open_], anchors.last[open_])
            shared, value = single.of(sequence.windows(starts, rule.window))
            shared[shared] = rule.is_repeated(owner[anchors.text[open_[at[shared]]]], value[shared])
            starts = np.unique(starts[shared])
            size = len(sequence.sums) + 1
            edges = (np.bincount(anchors.first[sure], minlength=size)
                     - np.bincount(anchors.last[sure] + rule.window, minlength=size))
            edges[starts] += 1
            edges[starts + rule.window] -= 1
            for name, values in rule.result(laid, np.cumsum(edges)[:-2] > 0, begins, sizes).items():
                out.setdefault(name, []).extend(values)
        kept = {c: table[f"_{i}"] for i, c in enumerate(keep)}
        return pa.table({**kept, **{name: pa.array(values) for name, values in out.items()}})

    by_block = placed.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, PACKED).groupBy("bucket").applyInArrow(_answers, PACKED)
    windows = (by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, PACKED)
               .groupBy("bucket").applyInArrow(_answers, PACKED))
    return by_block.cogroup(anchors.unionByName(windows).groupBy("block")).applyInArrow(finish, f"{kinds}, {schema}")
