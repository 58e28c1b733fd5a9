"""Fingerprints of words and of windows of a text, for many texts at once.

All fingerprints are 64-bit polynomial hashes, final-mixed. Any window of a
sequence costs a few array operations, whatever its length.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, size=256, dtype=np.uint64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2^64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
    _powers[base] = known if len(known) <= 2**22 else known[:2**22]
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sequence:
    """A sequence of 64-bit units whose windows can be fingerprinted."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers(BASE, len(units)), out=self.sums[1:])
        self.back = powers(INVERSE, len(units) + 1)

    def windows(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.back[starts])

    def every(self, length: int) -> np.ndarray:
        """The fingerprints of all windows of one length, in order."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length])


class Texts:
    """Several texts laid end to end, with a line feed after each."""

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"".join([part for text in texts for part in (text, b"\n")]), np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts])
        self.starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.sizes = ends - self.starts - 1



class Words:
    """The words of ``Texts``: runs of bytes other than ASCII white space."""

    def __init__(self, texts: Texts, fold_case: bool = False):
        raw = texts.raw
        if fold_case:
            upper = (raw >= 65) & (raw <= 90)
            raw = raw + upper.astype(np.uint8) * np.uint8(32)
        space = SPACE[raw]
        edges = np.diff(space.astype(np.int8), prepend=1)
        self.first = np.flatnonzero(edges == -1)
        self.last = np.flatnonzero(edges == 1)  # one past the word; every text ends in a space
        self.last = self.last[len(self.last) - len(self.first):]
        self.hashes = np.zeros(0, np.uint64)
        if len(self.first):
            values = BYTE_VALUES[raw] * powers(BASE, len(raw))
            values[space] = 0
            self.hashes = mixed(np.add.reduceat(values, self.first) * powers(INVERSE, len(raw))[self.first])
        # Where each text's words begin, and how many there are.
        self.starts = np.searchsorted(self.first, texts.starts)
        self.sizes = np.diff(self.starts, append=len(self.first))


def chunks_of(texts: list[bytes], most: int = 1 << 20) -> list[slice]:
    """Slices of a list whose texts add up to about ``most`` bytes, or hold one longer text."""
    found, first, total = [], 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > most:
            found.append(slice(first, i))
            first, total = i, 0
        total += len(text) + 1
    return [*found, slice(first, len(texts))] if texts else []
