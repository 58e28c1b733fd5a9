"""Words that differ by one letter, and the common form of each rare one.

One edit changes the counts of a word's letters by two at most: a replaced letter
takes one away and adds another, an inserted one adds one. So the words of each
length are indexed by a k-d tree over their letter counts, and a word looks for
others of its own length and of the next one. Boxes that lie further away than an
edit reaches are pruned; words in the boxes left are compared letter by letter.

The upper part of each tree is built from a bounded sample and divides the words
into cells, one group of a shuffle each. Every word goes to its own cell, and as a
query to all cells that it can reach. Each cell then builds the lower part of the
tree over all its words, so the sample affects the work, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.session import new_run_folder

SHORTEST = 5
LEAST = 3
# A form counts at least so many times as often as the variant.
FACTOR = 2
# Words that the upper part of the trees is built from, and words wanted in a cell.
SAMPLE = 100_000
CELL_WORDS = 20_000
LEAF_WORDS = 48
LETTERS = 32
HELD_WORDS = 500_000
COMPARED = 1 << 22

# In Latin-1, each letter is one byte: lower-cases A-Z, blanks all but letters.
PLAIN = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32 for i in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of Latin letters, A-Z in lower case, one byte (Latin-1) for each letter."""
    return (text or "").encode("latin-1", "replace").translate(PLAIN).split(b" ")


def count_spellings(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Words (word, n) of at least ``shortest`` letters that occur ``least`` times or more in ``docs`` (text)."""
    def held(counts: Counter) -> pa.RecordBatch:
        found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= shortest]
        return pa.record_batch({"word": pa.array([w for w, _ in found], pa.string()),
                                "n": pa.array([n for _, n in found], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield held(counts)
                    counts.clear()
        yield held(counts)

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each row holds each letter; letters other than a-z share a few counters."""
    place = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (LETTERS - 26)).astype(np.int64)
    place += np.arange(len(codes))[:, None] * LETTERS
    return np.bincount(place.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


@dataclass
class Node:
    """A box of a k-d tree: split at ``count <= at`` of one letter, or a leaf with its rows."""

    letter: int = -1
    at: int = 0
    below: "Node | None" = None
    above: "Node | None" = None
    rows: np.ndarray | None = None
    cell: int = 0


def grow_tree(counts: np.ndarray, most: float, leaves: list[Node]) -> Node:
    """A k-d tree whose leaves have ``most`` rows at most, or rows with equal counts; lists its leaves."""
    def grow(rows: np.ndarray) -> Node:
        if len(rows) > most:
            own = counts[rows]
            middle = np.partition(own, len(own) // 2, axis=0)[len(own) // 2]
            # Split at the median or just below it, where the halves are most even.
            share = np.stack([(own <= middle).mean(axis=0), (own < middle).mean(axis=0)])
            side, letter = np.unravel_index(np.abs(share - 0.5).argmin(), share.shape)
            if 0 < share[side, letter] < 1:
                at = int(middle[letter]) - int(side)
                low = own[:, letter] <= at
                return Node(int(letter), at, grow(rows[low]), grow(rows[~low]))
        leaves.append(Node(rows=rows, cell=len(leaves)))
        return leaves[-1]

    return grow(np.arange(len(counts)))


def reached(tree: Node, counts: np.ndarray, fewer: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the queries that can reach them by gaining one letter and losing ``fewer`` (0 or 1)."""
    def go(node: Node, rows: np.ndarray, gained: np.ndarray, lost: np.ndarray,
           box: dict[int, tuple[int, int]]) -> Iterator[tuple[Node, np.ndarray]]:
        if not len(rows):
            return
        if node.letter < 0:
            yield node, rows
            return
        own = counts[rows, node.letter]
        low, high = box.get(node.letter, (0, 1 << 30))
        # The part of each distance that the box already had along this letter.
        gained_here, lost_here = np.maximum(low - own, 0), np.maximum(own - high, 0)
        more = gained - gained_here + np.maximum(node.at + 1 - own, 0)
        less = lost - lost_here + np.maximum(own - node.at, 0)
        for child, g, l, side in ((node.below, gained, less, (low, node.at)), (node.above, more, lost, (node.at + 1, high))):
            near = (g <= 1) & (l <= fewer)
            yield from go(child, rows[near], g[near], l[near], {**box, node.letter: side})

    none = np.zeros(len(counts), np.int64)
    yield from go(tree, np.arange(len(counts)), none, none, {})


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` and ``b`` (letters in rows) differ in exactly one place: a matrix."""
    return (a[:, None] != b[None]).sum(axis=2) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words of ``long`` are one of ``short`` with one more letter: a matrix."""
    size = short.shape[1]
    head = np.logical_and.accumulate(short[:, None] == long[None, :, :size], axis=2).sum(axis=2)
    tail = np.logical_and.accumulate((short[:, None] == long[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return head + tail >= size


def near_pairs(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and ``words`` that are one edit apart; words are as long as queries or one letter longer."""
    fewer = int(queries.shape[1] == words.shape[1])
    alike = one_replaced if fewer else one_inserted
    tree = grow_tree(letter_counts(words), LEAF_WORDS, [])
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, rows in reached(tree, letter_counts(queries), fewer):
        for own in np.array_split(leaf.rows, 1 + len(leaf.rows) * words.shape[1] // COMPARED):
            step = max(1, COMPARED // (len(own) * words.shape[1]))
            for first in range(0, len(rows), step):
                part = rows[first:first + step]
                q, w = np.nonzero(alike(queries[part], words[own]))
                found.append((part[q], own[w]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _trees(words: DataFrame) -> dict[int, Node]:
    """The upper part of each length's tree, from a sample whose size is bounded."""
    total = words.count()
    share = int(min(1.0, SAMPLE / max(total, 1)) * 2**32)
    sample = [r["word"] for r in words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(2**32)) < share).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    most = max(2.0, CELL_WORDS * len(sample) / max(total, 1))
    trees = {length: grow_tree(letter_counts(letters_of(own)), most, []) for length, own in by_length.items()}
    for tree in trees.values():
        for leaf, _ in reached(tree, np.zeros((0, LETTERS), np.int32), 1):
            leaf.rows = None
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """Words of ``words`` (word, n; each word once) that have near ones: word, n_near, form, form_n.

    Near words differ by one inserted, deleted or replaced letter. ``form`` is the
    most frequent of them, ties going to the first in code-point order.
    """
    trees = _trees(words)
    whole = Node(rows=None)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch["word"].to_pylist(), dtype=object)
            n = batch["n"].to_numpy()
            sizes = np.array([len(w) for w in names], np.int64)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                counts = letter_counts(letters_of(names[own].tolist()))
                for fewer in (1, 0):
                    for leaf, rows in reached(trees.get(int(size) + 1 - fewer, whole), counts, fewer):
                        yield pa.record_batch({
                            "length": pa.array(np.full(len(rows), size + 1 - fewer), pa.int32()),
                            "cell": pa.array(np.full(len(rows), leaf.cell), pa.int32()),
                            "home": pa.array(_home(trees.get(int(size), whole), counts[rows]) == leaf.cell if fewer
                                             else np.zeros(len(rows), bool)),
                            "word": pa.array(names[own[rows]], pa.string()), "n": pa.array(n[own[rows]], pa.int64())})

    def match(table: pa.Table) -> pa.Table:
        length = table["length"][0].as_py()
        table = table.sort_by("word")  # so that a smaller row is a smaller word
        names = np.array(table["word"].to_pylist(), dtype=object)
        n, home = table["n"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
        sizes = np.array([len(w) for w in names], np.int64)
        indexed = np.flatnonzero(home)
        word, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in (length, length - 1):
            asked = np.flatnonzero(sizes == size)
            if len(asked) and len(indexed):
                q, w = near_pairs(letters_of(names[asked].tolist()), letters_of(names[indexed].tolist()))
                word.append(asked[q])
                near.append(indexed[w])
                if size < length:  # the longer words do not look for shorter ones
                    word.append(indexed[w])
                    near.append(asked[q])
        word, near = np.concatenate(word), np.concatenate(near)
        order = np.lexsort((near, -n[near], word))
        word, near = word[order], near[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        return pa.table({"word": pa.array(names[word[first]], pa.string()),
                         "n_near": pa.array(np.diff(first, append=len(word)), pa.int64()),
                         "form": pa.array(names[near[first]], pa.string()), "form_n": pa.array(n[near[first]], pa.int64())})

    routed = words.select("word", "n").mapInArrow(route, "length int, cell int, home boolean, word string, n long")
    found = routed.groupBy("length", "cell").applyInArrow(match, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def _home(tree: Node, counts: np.ndarray) -> np.ndarray:
    """The cell that each row of letter counts belongs to."""
    cells = np.zeros(len(counts), np.int64)

    def go(node: Node, rows: np.ndarray) -> None:
        if node.letter < 0:
            cells[rows] = node.cell
            return
        low = counts[rows, node.letter] <= node.at
        go(node.below, rows[low])
        go(node.above, rows[~low])

    go(tree, np.arange(len(counts)))
    return cells


def spelling_forms(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """The usual form of every word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the word's most frequent near word if that one occurs at least
    ``factor`` (2 or more) times as often, else null. ``root`` follows forms to the
    last one; a word without a form is its own root. Null words are left out,
    counts of repeated words are added up, and an empty table gives no rows.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    spark = words.sparkSession
    folder = new_run_folder(spark, "spelling")
    words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near_words(words).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    found = words.join(near, "word", "left").withColumn("usual", F.col("form_n") >= factor * F.col("n"))
    found = found.select("word", F.expr("if(usual, form, null)").alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(usual, form_n, null)").alias("form_n"))

    # Each step at least doubles the count, so chains are short; each round doubles the steps taken.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    steps = log2(max(2, words.agg(F.max("n")).first()[0] or 0)) + 1
    for i in range(ceil(log2(steps))):
        roots.write.parquet(f"{folder}/roots{i}")
        roots = spark.read.parquet(f"{folder}/roots{i}")
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
