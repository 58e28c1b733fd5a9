"""Removal of byte strings that the corpus holds more than once.

Texts are parsed the prefix-free way: a rolling hash over a few bytes triggers the
start of a phrase, so equal strings are cut into equal phrases wherever they
stand. The phrases (the dictionary) and the phrases around them (the parse) tell
which 200-byte strings are repeated; see ``shared_windows`` for how.

Only equality of 200-byte strings is asked for, not their alphabetical order, so
strings are ordered by fingerprint instead of by a suffix array: that order can
be dealt over many tasks, and a string that is everywhere does not fill one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.fingerprints import BASE, BYTE_VALUES, Sequence, Texts, mixed
from exprlab.llm.shared_windows import Anchors, WindowRule, spread, without_shared_windows

LENGTH = 200
# Bytes under the rolling hash, and the starts among which its least value
# triggers a phrase (a power of two).
ROLLING = 12
REACH = 64


class RepeatedStrings(WindowRule):
    """Strings of ``LENGTH`` bytes that start anywhere else, in the same text or another."""

    window = LENGTH

    def __init__(self, as_text: bool = False):
        self.as_text = as_text

    def sequence(self, texts: Texts) -> tuple[Sequence, np.ndarray, np.ndarray]:
        return Sequence(BYTE_VALUES[texts.raw]), texts.starts, texts.sizes

    def anchors(self, sequence: Sequence, starts: np.ndarray, sizes: np.ndarray) -> Anchors:
        long = np.flatnonzero(sizes >= LENGTH)
        at, text = spread(starts[long], starts[long] + sizes[long] - LENGTH)
        if not len(at):
            none = np.zeros(0, np.int64)
            return Anchors(none.astype(np.uint64), none.astype(np.uint64), none, none, none)
        # The least hash of the next REACH positions, the leftmost if several are least.
        rolling = sequence.every(ROLLING)
        least = (rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rolling), dtype=np.uint64)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(trigger, prepend=-1))
        first, last, trigger = at[new], at[np.append(new[1:], len(at)) - 1], trigger[new]
        around = mixed(sequence.windows(first, last - first + LENGTH) + (trigger - first).astype(np.uint64) * np.uint64(BASE))
        return Anchors(sequence.windows(trigger, LENGTH - REACH + 1), around, first, last, long[text[new]])

    def owners(self, ids: np.ndarray, block: int) -> np.ndarray:
        return np.full(len(ids), 2 * block, np.int64)

    def counts_repeats(self) -> bool:
        return True

    def is_repeated(self, owner: np.ndarray, least: np.ndarray) -> np.ndarray:
        return np.ones(len(owner), dtype=bool)

    def result(self, texts: Texts, covered: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, list]:
        out: dict[str, list] = {"n_bytes": sizes.tolist(), "n_removed": [], "n_spans": [], "kept": []}
        for start, size in zip(starts, sizes):
            raw, gone = texts.raw[start:start + size], covered[start:start + size]
            out["n_removed"].append(int(gone.sum()))
            out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            left = raw[~gone].tobytes()
            out["kept"].append(left.decode("utf-8", "ignore") if self.as_text else left)
        return out


def remove_repeated_strings(docs: DataFrame, keep: list[str] | None = None, as_text: bool = False) -> DataFrame:
    """Remove each byte inside a 200-byte string that starts anywhere else in the corpus.

    ``docs`` has doc_id and text, read as UTF-8 (null: empty). Strings never cross
    texts. Every copy goes, the first too; rows that repeat are copies of each
    other. Returns the ``keep`` columns (doc_id unless given), n_bytes, n_removed,
    n_spans (maximal removed runs) and kept, the bytes left; ``as_text`` makes
    them a string without characters that were cut in half.
    """
    kind = "string" if as_text else "binary"
    return without_shared_windows(docs, RepeatedStrings(as_text),
                                  f"n_bytes long, n_removed long, n_spans long, kept {kind}", keep)


def repeated_string_removal(spark, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings."""
    left = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
