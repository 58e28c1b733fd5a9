"""Packing token sequences under several limits at once.

Training sequences have a fixed length, but attention masks and loss scaling
also limit how many examples one sequence may join and how many of its tokens
may bear loss. Examples are therefore vectors (tokens, segments, loss-bearing
tokens), and a sequence takes, among the waiting examples that fit, the one
whose vector has the largest dot product with the room that is left. That
keeps the three dimensions in balance.

What no longer fits whole is cut to fill the sequence, and the last sequences of
a batch are cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.llm.token_ids import word_ids

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
# Examples that wait for a place together; bounds memory and the search.
WAITING = 2048
END_OF_TEXT = 2

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, loss_tokens long")


def place_vectors(demands: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Bins of row numbers whose summed demands stay within ``limits``.

    ``demands`` has one row per example and one column per limit; each row must
    fit an empty bin. Ties go to the earlier row.
    """
    scaled = demands / limits
    waiting = np.ones(len(demands), dtype=bool)
    bins = []
    while waiting.any():
        room, chosen = np.ones(demands.shape[1]), []
        while True:
            fits = waiting & (scaled <= room + 1e-12).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, scaled @ room, -1.0)))
            chosen.append(best)
            waiting[best] = False
            room = room - scaled[best]
        bins.append(chosen)
    return bins


def _cut_lengths(pieces: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """Split a list of (document, start, length) after ``length`` tokens."""
    taken, rest = [], []
    for doc, start, size in pieces:
        part = min(size, length)
        if part:
            taken.append((doc, start, part))
            length -= part
        if size > part:
            rest.append((doc, start + part, size - part))
    return taken, rest


def pack_lengths(lengths: list[int], loss: list[int], tokens: int = SEQUENCE_TOKENS,
                 segments: int = MAX_SEGMENTS, loss_tokens: int | None = None) -> list[list[tuple]]:
    """Sequences of (example, start, length) pieces that hold every token once.

    ``loss`` counts the loss-bearing tokens of each example, spread evenly over
    it. Every sequence is full or has a power of two as its length.
    """
    loss_tokens = loss_tokens or tokens
    sequences, rests = [], []
    for doc, size in enumerate(lengths):
        share = loss[doc] / size if size else 0.0
        step = tokens if share * tokens <= loss_tokens else 1 << int(np.log2(loss_tokens / share))
        for start in range(0, size - step + 1, step):
            sequences.append([(doc, start, step)])
        if size % step:
            rests.append((doc, size - size % step, size % step, share))
    if not rests:
        return sequences
    demands = np.array([(size, 1, share * size) for _, _, size, share in rests], dtype=float)
    bins = place_vectors(demands, np.array([tokens, segments, loss_tokens], dtype=float))
    bins = [[rests[i][:3] for i in chosen] for chosen in bins]
    share_of = {doc: share for doc, _, _, share in rests}
    # The emptiest bins are opened again and their pieces fill up the others.
    bins.sort(key=lambda pieces: -sum(size for _, _, size in pieces))
    last = len(bins) - 1
    for at, pieces in enumerate(bins):
        room = tokens - sum(size for _, _, size in pieces)
        bearing = sum(share_of[doc] * size for doc, _, size in pieces)
        while room and last > at and len(pieces) < segments:
            doc, start, size = bins[last][-1]
            part = min(size, room)
            if bearing + share_of[doc] * part > loss_tokens:
                break
            pieces.append((doc, start, part))
            bearing += share_of[doc] * part
            room -= part
            if part < size:
                bins[last][-1] = (doc, start + part, size - part)
            else:
                bins[last].pop()
                if not bins[last]:
                    last -= 1
        if at >= last:
            break
    for pieces in bins[:last + 1]:
        left = sum(size for _, _, size in pieces)
        while left:
            length = tokens if left >= tokens else 1 << (left.bit_length() - 1)
            taken, pieces = _cut_lengths(pieces, length)
            sequences.append(taken)
            left -= length
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS,
                   segments: int = MAX_SEGMENTS, loss_tokens: int | None = None) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into training sequences.

    A document is its token ids and an end-of-text id; a null or empty text is
    the end-of-text id alone. Each row of the result is one piece: where it lies
    in its document (start, length) and in its sequence (sequence_id, offset),
    with a checksum of its ids. All tokens of plain documents bear loss.
    Repeated rows are packed once each. Each task packs its own rows, so nothing
    is shuffled; the ids of its sequences start with its partition number, and a
    task that runs again gives the same sequences.
    """
    end = END_OF_TEXT.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_ids(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, len(batch), WAITING):
                part = batch.iloc[first:first + WAITING]
                ids = [encoder.encode(text) + end for text in part["text"]]
                lengths = [len(x) // 4 for x in ids]
                rows = []
                for pieces in pack_lengths(lengths, lengths, tokens, segments, loss_tokens):
                    offset = 0
                    for doc, start, size in pieces:
                        rows.append((doc, start, size,
                                     zlib.crc32(memoryview(ids[doc])[4 * start:4 * (start + size)]),
                                     lengths[doc], sequence, offset, size))
                        offset += size
                    sequence += 1
                out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                  "sequence_id", "offset", "loss_tokens"])
                out["doc_id"] = part["doc_id"].astype("Int64").array[out["doc_id"].to_numpy(dtype=int)]
                yield out

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, PIECES)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
