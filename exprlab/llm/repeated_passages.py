"""Removal of passages of fifty words that an earlier document already has.

Passages are compared at the positions of a difference cover: a small set of
remainders modulo 31 such that any two positions, moved on by the same number of
words below 31, both fall on the set. Two equal passages therefore share an
aligned anchor, whatever their places in their documents, although only 6 of 31
positions are hashed. Around shared anchors the match is extended; see
``shared_windows``.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.fingerprints import BASE, Sequence, Texts, Words, mixed
from exprlab.llm.shared_windows import NO_ID, Anchors, WindowRule, spread, without_shared_windows

PASSAGE = 50
PERIOD = 31
# Every number below 31 is a difference of two of these, modulo 31.
COVER = [1, 5, 11, 24, 25, 27]
ANCHOR = PASSAGE - PERIOD + 1


class EarlierPassages(WindowRule):
    """Passages of ``PASSAGE`` words that a text with a smaller id holds too."""

    window = PASSAGE

    def sequence(self, texts: Texts) -> tuple[Sequence, np.ndarray, np.ndarray]:
        words = Words(texts)
        return Sequence(words.hashes), words.starts, words.sizes

    def anchors(self, sequence: Sequence, starts: np.ndarray, sizes: np.ndarray) -> Anchors:
        long = np.flatnonzero(sizes >= PASSAGE)
        at, text = spread(starts[long], starts[long] + sizes[long] - ANCHOR)
        text = long[text]
        on_cover = np.isin((at - starts[text]) % PERIOD, COVER)
        at, text = at[on_cover], text[on_cover]
        first = np.maximum(at - PERIOD + 1, starts[text])
        last = np.minimum(at, starts[text] + sizes[text] - PASSAGE)
        around = mixed(sequence.windows(first, last - first + PASSAGE) + (at - first).astype(np.uint64) * np.uint64(BASE))
        return Anchors(sequence.windows(at, ANCHOR), around, first, last, text)

    def owners(self, ids: np.ndarray, block: int) -> np.ndarray:
        return ids

    def counts_repeats(self) -> bool:
        return False

    def is_repeated(self, owner: np.ndarray, least: np.ndarray) -> np.ndarray:
        return (owner > least) & (owner != NO_ID)

    def result(self, texts: Texts, covered: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, list]:
        out: dict[str, list] = {"n_words": sizes.tolist(), "n_removed": [], "kept": []}
        for i, (start, size) in enumerate(zip(starts, sizes)):
            begin = texts.starts[i]
            words, gone = texts.raw[begin:begin + texts.sizes[i]].tobytes().split(), covered[start:start + size]
            removed = int(gone.sum())
            out["n_removed"].append(removed)
            out["kept"].append(b" ".join(compress(words, ~gone) if removed else words))
        return out


def remove_earlier_passages(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Remove each word inside a 50-word passage that also starts in a document with a smaller id.

    A row without doc_id comes neither before nor after others: it keeps its words
    and removes none elsewhere.
    ``docs`` has doc_id and text (null: no words); words are runs of characters
    other than ASCII white space. Rows that share an id do not count as earlier
    than each other. Returns the ``keep`` columns (doc_id unless given), n_words,
    n_removed and kept, the words left with one space between them, in UTF-8.
    """
    return without_shared_windows(docs, EarlierPassages(), "n_words long, n_removed long, kept binary", keep)


def earlier_passage_removal(spark, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    left = remove_earlier_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
