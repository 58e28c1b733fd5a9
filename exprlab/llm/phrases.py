"""Collocations: word sequences that occur together more often than their parts suggest.

Counting all phrases of two to four words takes more memory than a task has. So each
task keeps a HAT-trie: under a shallow trie of word ids, hash containers count the
rest of each window of four words. A container that grows large bursts into one
container for each next word. When the trie holds too many entries, whole subtrees
leave it as sorted runs, and the runs of one range of prefixes are merged together.

A window also counts all its beginnings, so one entry per position serves phrases of
every length. Pairs travel as totals of their own, and longer windows are dealt by
their first three words: however common a phrase is, each run sends it once.

Words are first counted alone. Those too rare to stand in any reported phrase end a
window; which these are fits into a bitmap of fixed size, whatever the corpus holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprlab.llm.fingerprints import Texts, Words, chunks_of, mixed
from exprlab.session import new_run_folder

LONGEST = 4
LEAST = 30
ABSORBED = 80
REPORTED = 2000
# Entries that a task's trie holds before subtrees leave it, and entries in a
# container before it bursts.
TRIE_ENTRIES = 1_200_000
CONTAINER_ENTRIES = 50_000
# Task-own word ids take 21 bits, so that three of them fit into one integer.
ID_BITS = 21
HELD_WORDS = 250_000
FILTER_BITS = 24
# The most frequent words have the same number in all tasks: this many at most.
SHARED_WORDS = 1 << 17
CHUNK_BYTES = 1 << 21
PARTITION_BYTES = 5_000_000

CUTS = np.zeros(256, bool)
CUTS[list(b".,;:!?\n\x0b\x0c\r")] = True
UNCUT = bytes(32 if CUTS[i] else i for i in range(256))
SEEDS = [np.uint64(0), np.uint64(0x5851F42D4C957F2D)]


class Pieces:
    """Words of some texts: a number per language and word, and the piece that each stands in."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        laid = Texts(texts)
        pieces = np.cumsum(CUTS[laid.raw])
        laid.raw = np.frombuffer(laid.raw.tobytes().translate(UNCUT), np.uint8)
        words = Words(laid, fold_case=True)
        names = {lang: np.frombuffer(f"{lang:8}".encode(), np.uint8) for lang in set(langs)}
        salts = {lang: mixed(np.array([sum((i + 1) * int(c) * 0x9E3779B97F4A7C15 for i, c in enumerate(name)) % 2**64],
                                      np.uint64))[0] for lang, name in names.items()}
        salt = np.repeat(np.array([salts[lang] for lang in langs], np.uint64), words.sizes)
        self.ids = mixed(words.hashes ^ salt)
        self.checks = mixed(words.hashes + salt + SEEDS[1])
        self.text = np.repeat(np.arange(len(texts)), words.sizes)
        self.piece = pieces[words.first]
        self.raw, self.first, self.last = laid.raw, words.first, words.last

    def word(self, i: int) -> str:
        return self.raw[self.first[i]:self.last[i]].tobytes().lower().decode()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[str]]]:
    texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
    for part in chunks_of(texts, CHUNK_BYTES):
        yield texts[part], langs[part]


def count_words(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (lang, text) with counts per task: id, check, lang, word, n."""
    def counted(names: dict[int, tuple], ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        distinct, at = np.unique(np.concatenate(ids), return_inverse=True)
        check, lang, word = zip(*map(names.__getitem__, distinct.tolist()))
        return pa.record_batch({
            "id": pa.array(distinct.view(np.int64)), "check": pa.array(np.array(check, np.uint64).view(np.int64)),
            "lang": pa.array(lang, pa.string()), "word": pa.array(word, pa.string()),
            "n": pa.array(np.bincount(at, np.concatenate(counts)).astype(np.int64))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, ids, counts = {}, [], []
        for batch in batches:
            for texts, langs in _texts(batch):
                found = Pieces(texts, langs)
                distinct, first, n = np.unique(found.ids, return_index=True, return_counts=True)
                ids.append(distinct)
                counts.append(n)
                for word, i in zip(distinct.tolist(), first.tolist()):
                    if word not in names:
                        names[word] = int(found.checks[i]), langs[found.text[i]], found.word(i)
                if len(names) > HELD_WORDS:
                    yield counted(names, ids, counts)
                    names, ids, counts = {}, [], []
        if names:
            yield counted(names, ids, counts)

    return docs.mapInArrow(count, "id long, check long, lang string, word string, n long")


def common_words(totals: DataFrame) -> np.ndarray:
    """A bitmap over the leading bits of word ids, of 2^FILTER_BITS bits: set where a word of ``totals`` falls."""
    place = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    rows = totals.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = rows.toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def shared_words(totals: DataFrame) -> np.ndarray:
    """Ids of the most frequent words, ``SHARED_WORDS`` at most: all above a count that leaves no more."""
    size = F.floor(F.log2("n") * 16)
    share, left = 1 << 30, SHARED_WORDS
    for row in sorted(totals.groupBy(size.alias("size")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        share = row["size"]
    return np.sort(totals.where(size >= share).select("id").toPandas()["id"].to_numpy(np.int64).view(np.uint64))


class PhraseTrie:
    """Counts of windows of two to four words: a trie of word ids with hash containers below.

    A container maps the packed ids of a window's other words to a count. One that
    bursts becomes a trie node, with a container for each second word.
    """

    def __init__(self):
        self.nodes: dict[int, Counter | dict[int, Counter]] = {}
        self.burst: set[int] = set()
        self.sizes: Counter = Counter()

    def add(self, first: np.ndarray, tails: np.ndarray) -> None:
        """Count windows, given their first word and their packed other words."""
        order = np.argsort(first, kind="stable")
        first, tails = first[order], tails[order]
        edges = np.flatnonzero(np.diff(first, prepend=-1, append=-1)).tolist()
        names, tails = first[edges[:-1]].tolist(), tails.tolist()
        for word, a, b in zip(names, edges[:-1], edges[1:]):
            if word in self.burst:
                self._scatter(self.nodes[word], Counter(tails[a:b]))
                self.sizes[word] = sum(map(len, self.nodes[word].values()))
                continue
            container = self.nodes.get(word)
            if container is None:
                container = self.nodes[word] = Counter()
            container.update(tails[a:b])
            self.sizes[word] = len(container)
            if len(container) > CONTAINER_ENTRIES:
                self.nodes[word] = {}
                self.burst.add(word)
                self._scatter(self.nodes[word], container)

    @staticmethod
    def _scatter(node: dict[int, Counter], counts: Counter) -> None:
        for tail, n in counts.items():
            second = tail >> 2 * ID_BITS
            container = node.get(second)
            if container is None:
                container = node[second] = Counter()
            container[tail] += n

    def take(self, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until ``keep`` entries are left: first words, tails, counts."""
        left, out = self.sizes.total(), []
        for word, size in self.sizes.most_common():
            if left <= keep:
                break
            node = self.nodes.pop(word)
            for container in node.values() if word in self.burst else [node]:
                out.append((word, np.fromiter(container.keys(), np.int64, len(container)),
                            np.fromiter(container.values(), np.int64, len(container))))
            self.burst.discard(word)
            del self.sizes[word]
            left -= size
        if not out:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        words, tails, counts = zip(*out)
        return np.repeat(words, [len(t) for t in tails]), np.concatenate(tails), np.concatenate(counts)


RUNS = "part int, words binary, entries binary"


def _packed(columns: np.ndarray) -> bytes:
    """Columns below 2^32, the lowest bytes of all numbers first, so that zeros stand together."""
    return columns.astype("<u4", order="C").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes()


def _unpacked(entries: bytes) -> np.ndarray:
    planes = np.frombuffer(entries, np.uint8).reshape(LONGEST + 1, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0].astype(np.int64)


def _runs(trie: PhraseTrie, known: np.ndarray, shared: int, keep: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Subtrees taken from a trie as sorted runs, one for each range of prefixes.

    ``known`` has the words' ids by their number in this task, 0 first. Numbers up
    to ``shared`` mean the same in all tasks; a run brings the ids of its others.
    """
    first, tails, counts = trie.take(keep)
    if not len(first):
        return
    mask = (1 << ID_BITS) - 1
    # The task's own words are numbered in the order of their ids, so all runs sort alike.
    order = np.argsort(known[shared + 1:])
    number = np.arange(len(known))
    number[shared + 1 + order] = np.arange(shared + 1, len(known))
    words = np.concatenate([known[:shared + 1], known[shared + 1:][order]])
    start = number[first] << ID_BITS | number[tails >> 2 * ID_BITS]
    end = number[tails >> ID_BITS & mask] << ID_BITS | number[tails & mask]
    order = np.lexsort((end, start))
    start, end, counts = start[order], end[order], counts[order]
    # Totals of pairs first, then the windows of three and four words.
    pairs, longer = np.flatnonzero(np.diff(start, prepend=-1)), np.flatnonzero(end)
    start = np.concatenate([start[pairs], start[longer]])
    end = np.concatenate([np.zeros(len(pairs), np.int64), end[longer]])
    counts = np.concatenate([np.add.reduceat(counts, pairs), counts[longer]])
    columns = [start >> ID_BITS, start & mask, end >> ID_BITS, end & mask, counts]
    prefix = words[columns[0]] + np.uint64(3) * words[columns[1]] + np.uint64(5) * words[columns[2]]
    part = ((mixed(prefix) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part.astype(np.uint16) if parts < 1 << 16 else part, kind="stable")
    part, columns = part[order], np.stack(columns)[:, order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        entries = columns[:, a:b]
        own = np.nonzero(entries[:LONGEST] > shared)
        used, at = np.unique(entries[own], return_inverse=True)
        entries[own] = shared + 1 + at
        yield pa.record_batch({"part": pa.array([part[a]], pa.int32()), "words": pa.array([words[used].tobytes()]),
                               "entries": pa.array([_packed(entries)])})


def phrase_runs(docs: DataFrame, common: np.ndarray, shared: np.ndarray, parts: int) -> DataFrame:
    """Sorted runs of the windows of common words in ``docs`` (lang, text), by range of prefixes."""
    bounded = docs.sparkSession.sparkContext.broadcast((common, shared))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, shared = bounded.value
        numbered = dict(zip([0, *shared.tolist()], range(len(shared) + 1)))
        trie, ids = PhraseTrie(), dict(numbered)
        taken = lambda keep: _runs(trie, np.fromiter(ids, np.uint64, len(ids)), len(shared), keep, parts)
        for batch in batches:
            for texts, langs in _texts(batch):
                found = Pieces(texts, langs)
                place = found.ids >> np.uint64(64 - FILTER_BITS)
                usual = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                distinct, at = np.unique(found.ids[usual], return_inverse=True)
                if len(ids) + len(distinct) >= 1 << ID_BITS:
                    yield from taken(0)
                    ids = dict(numbered)
                own = np.zeros(len(usual) + LONGEST, np.int64)
                own[np.flatnonzero(usual)] = np.array([ids.setdefault(x, len(ids)) for x in distinct.tolist()], np.int64)[at]
                piece = np.concatenate([found.piece, np.full(LONGEST, -1)])
                n = len(usual)
                joined = (own[:-1] > 0) & (own[1:] > 0) & (piece[1:] == piece[:-1])
                tails, open_ = np.zeros(n, np.int64), np.ones(n, bool)
                for k in range(1, LONGEST):
                    open_ = open_ & joined[k - 1:k - 1 + n]
                    tails = tails << ID_BITS | own[k:k + n] * open_
                begins = np.flatnonzero(joined[:n])
                trie.add(own[begins], tails[begins])
                if trie.sizes.total() > TRIE_ENTRIES:
                    yield from taken(TRIE_ENTRIES // 4)
        yield from taken(0)

    return docs.mapInArrow(count, RUNS)


def merge_runs(runs: DataFrame, shared: np.ndarray, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or more: ids (array of long), n."""
    bounded = runs.sparkSession.sparkContext.broadcast(shared)

    def merge(table: pa.Table) -> pa.Table:
        shared = bounded.value
        own = [np.frombuffer(w.as_py(), np.uint64) for w in table["words"]]
        others = np.unique(np.concatenate(own))
        words = np.concatenate([np.zeros(1, np.uint64), shared, others])
        parts = [_unpacked(e.as_py()) for e in table["entries"]]
        for w, p in zip(own, parts):
            at = np.nonzero(p[:LONGEST] > len(shared))
            p[at] = (len(shared) + 1 + np.searchsorted(others, w))[p[at] - len(shared) - 1]
        ids, counts = np.split(np.concatenate(parts, axis=1), [LONGEST])
        counts = counts[0]
        order = np.lexsort((ids[2] << 32 | ids[3], ids[0] << 32 | ids[1]))
        ids, counts = ids[:, order], counts[order]
        found, totals = [], []
        new = np.zeros(len(counts), bool)
        new[:1] = True
        for k in range(LONGEST):
            new[1:] |= ids[k, 1:] != ids[k, :-1]
            if not k:
                continue
            # Pairs have entries of their own; longer windows count for their beginnings.
            starts = np.flatnonzero(new)
            sums = np.add.reduceat(counts * ((ids[2] == 0) if k == 1 else (ids[k] > 0)), starts)
            often = sums >= least
            found += words[ids[:k + 1, starts[often]].T].view(np.int64).tolist()
            totals += sums[often].tolist()
        return pa.table({"ids": pa.array(found, pa.list_(pa.int64())), "n": pa.array(totals, pa.int64())})

    return runs.groupBy("part").applyInArrow(merge, "ids array<long>, n long")


def score_phrases(phrases: DataFrame, words: DataFrame, absorbed: int = ABSORBED) -> DataFrame:
    """Candidates that no longer phrase absorbs: ids, a, l, r, score.

    The score is that of the cut with the least: how often the phrase follows from
    either part. Products are taken as decimals, as they may pass 64 bits.
    """
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    cuts = (phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
            .withColumn("first", F.slice("ids", F.lit(1), F.col("k")))
            .withColumn("rest", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))))
    scored = (cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
              .withColumn("score", F.expr("2000000 * cast(a as decimal(25, 0)) div (l + r)")))
    best = scored.groupBy("ids").agg(F.min(F.struct("score", "k", "l", "r", "a")).alias("cut"))
    inner = F.expr("""filter(flatten(transform(sequence(2, size(ids) - 1), n ->
        transform(sequence(1, size(ids) - n + 1), i -> slice(ids, i, n)))), x -> size(x) > 1)""")
    longer = (phrases.where(F.size("ids") > 2).select(F.explode(inner).alias("ids"), "n")
              .groupBy("ids").agg(F.max("n").alias("longer")))
    return (best.select("ids", "cut.a", "cut.l", "cut.r", "cut.score").join(longer, "ids", "left")
            .where(F.expr(f"longer is null or 100 * cast(longer as decimal(25, 0)) < {absorbed} * cast(a as decimal(25, 0))"))
            .drop("longer"))


def collocations(docs: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """The first ``reported`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text; other columns are ignored. A null language is
    ``und``, a null text is empty. A phrase occurs ``a`` times, its parts at the
    weakest cut ``l`` and ``r`` times, and its language has ``n`` words. Ties in
    the score go to the more frequent phrase, then to the first in byte order.
    Repeated documents count each time. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text"))
    folder = new_run_folder(spark, "phrases")
    count_words(rows).write.parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")
    (counted.groupBy("id").agg(F.sum("n").alias("n"), F.min("check").alias("check"), F.max("check").alias("other"))
     .where(F.col("n") >= least).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    if words.where("check <> other").limit(1).count():
        raise ValueError("two words share a number; change the constants of exprlab.llm.fingerprints")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // PARTITION_BYTES)
    shared = shared_words(words)
    merge_runs(phrase_runs(rows, common_words(words), shared, parts), shared, least).write.parquet(f"{folder}/phrases")
    best = score_phrases(spark.read.parquet(f"{folder}/phrases"), words)

    names = (counted.join(words.select("id"), "id", "left_semi").groupBy("id")
             .agg(F.max_by(F.struct("lang", "word"), "n").alias("name")))
    spelled = (best.select("*", F.posexplode("ids").alias("at", "id")).join(names, "id")
               .groupBy("ids", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("at", "name.word"))).alias("words"), F.min("name.lang").alias("lang"))
               .withColumn("phrase", F.array_join("words.word", " ")))
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= reported)
    return (ranked.join(F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("n"))), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest collocations of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
