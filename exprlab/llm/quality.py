"""Document quality rules: fixed limits and a boosted classifier over text statistics.

Two limits reject outright: fewer than ten words, or more than a fifth of the
words inside repeated five-word windows. A small classifier, fitted on labelled
documents, judges the rest from counts of characters, words, lines and repeats.
More repetition and more symbols can never raise its verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.boosting import BoostedTrees, fit_boosted_trees

# Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 4000
# A document is rejected below this log-odds of good quality.
LEAST_LOG_ODDS = -1.0
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["words", "word_length", "symbols", "dup_lines", "repeated", "distinct", "upper", "digits", "marks",
          "bars", "line_words", "adjacent"]
# More of these never makes a document better.
DIRECTIONS = {SHARES.index(x): -1 for x in ("symbols", "dup_lines", "repeated", "bars", "adjacent")}


def _bytes_of(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


SPACES, SYMBOLS, DIGITS = _bytes_of(" \t\n\v\f\r"), _bytes_of("#*$%&|<>"), _bytes_of("0123456789")
MARKS = _bytes_of("!?")
UPPER = slice(ord("A"), ord("Z") + 1)
LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
INSIDE = slice(0x80, 0xC0)  # later bytes of a code point


def repeated_window_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows of consecutive ids that occur more than once."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    size = int(ids.max()) + 1
    key = ids[:n].astype(np.int64)
    for k in range(1, window):
        if int(key.max() + 1) * size >= 2**62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + ids[k:k + n]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    edges[:n] += again
    edges[window:] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and shares that describe one text; a null text counts as empty."""
    raw = (text or "").encode()
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, points = len(words), len(raw) - int(count[INSIDE].sum())
    chars = points - int(count[SPACES].sum())
    counts = [n, chars, int(count[SYMBOLS].sum()), len(lines) - len(set(lines)),
              repeated_window_words(ids) if n else 0]
    some, letters = max(n, 1), max(int(count[LETTERS].sum()), 1)
    shares = [np.log1p(n), chars / some, counts[2] / some, counts[3] / max(len(lines), 1), counts[4] / some,
              len(number) / some**0.9, count[UPPER].sum() / letters, count[DIGITS].sum() / max(chars, 1),
              count[MARKS].sum() / some, count[ord("|")] / some, np.log1p(n / max(len(lines), 1)),
              float((ids[1:] == ids[:-1]).sum()) / some]
    return counts, shares


def _measured(docs: DataFrame, columns: list[str], model: BoostedTrees | None) -> DataFrame:
    kinds = {name: docs.schema[name].dataType.simpleString() for name in columns}
    schema = ", ".join([*(f"`{k}` {v}" for k, v in kinds.items()), *(f"{c} long" for c in COUNTS),
                        "features array<double>" if model is None else "log_odds double"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(t.as_py()) for t in batch["text"]]
            counts = np.array([c for c, _ in found], dtype=np.int64).reshape(-1, len(COUNTS))
            shares = np.array([s for _, s in found], dtype=float).reshape(-1, len(SHARES))
            last = pa.array(list(shares), pa.list_(pa.float64())) if model is None else pa.array(model.log_odds(shares))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *(pa.array(counts[:, k]) for k in range(len(COUNTS))), last],
                [*columns, *COUNTS, "features" if model is None else "log_odds"])

    return docs.select(*columns, *([] if "text" in columns else ["text"])).mapInArrow(measure, schema)


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier on at most ``rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are left out. Without labels every document is as
    good as any other and only the fixed limits reject.
    """
    sample = (labels.where("quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = _measured(known, ["doc_id", "quality"], None).select("doc_id", "quality", "features").toPandas()
    found = found.sort_values("doc_id", kind="stable")
    shares = np.array(found["features"].tolist(), dtype=float).reshape(-1, len(SHARES))
    good = found["quality"].to_numpy(dtype=float)
    if not 0 < good.sum() < len(good):
        return fit_boosted_trees(np.zeros((1, len(SHARES))), np.ones(1), trees=1)
    return fit_boosted_trees(shares, good, DIRECTIONS)


def judge_documents(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to ``columns`` of every document.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad).
    A null text is empty and fails; repeated rows are judged alike.
    """
    judged = _measured(docs, columns or ["doc_id"], fit_quality_model(docs, labels))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_odds") >= LEAST_LOG_ODDS)))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
