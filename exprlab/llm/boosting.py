"""Small gradient-boosted classifiers that score numpy arrays in place.

Trees are grown on binned features with logistic loss. A feature may be bound to
a direction: a larger value then never lowers (+1) or never raises (-1) the
score. The fitted trees lie in flat node arrays, so a whole batch is scored by a
few array lookups per level instead of a walk per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
# Added to the summed curvature of a leaf, so that small leaves stay small.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Trees in flat arrays; node i's children are left[i] and left[i] + 1, a leaf is its own child."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Summed leaf values of each row; a missing value goes left."""
        at = np.repeat(self.roots[:, None], len(rows), axis=1)
        row = np.arange(len(rows))
        for _ in range(self.depth):
            inner = self.left[at] != at
            right = rows[row, self.feature[at]] > self.threshold[at]
            at = np.where(inner, self.left[at] + right, at)
        return self.base + self.value[at].sum(axis=0)


def fit_boosted_trees(rows: np.ndarray, positive: np.ndarray, directions: dict[int, int] | None = None,
                      trees: int = 60, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Fit trees that separate ``positive`` rows; ``directions`` maps a column to +1 or -1.

    A split on a bound column must order its two leaves, and all leaves below
    keep to their side of the middle between them.
    """
    rows = np.nan_to_num(np.asarray(rows, dtype=float), nan=-np.inf, posinf=np.finfo(float).max)
    finite = np.where(np.isfinite(rows), rows, 0.0)
    edges = np.quantile(finite, np.arange(1, BINS) / BINS, axis=0, method="lower")
    n, width = rows.shape
    codes = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    cells = codes + np.arange(width) * BINS
    bound = np.array([(directions or {}).get(f, 0) for f in range(width)])[:, None]
    share = np.clip(positive.mean() if n else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    roots, feature, threshold, left, value = [], [], [], [], []

    def new_node(low: float, high: float, leaf: float) -> int:
        at = len(left)
        feature.append(0)
        threshold.append(0.0)
        left.append(at)
        value.append(float(np.clip(leaf, low, high)) * rate)
        limits[at] = (low, high)
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = positive - chance, chance * (1 - chance)
        limits: dict[int, tuple[float, float]] = {}
        root = new_node(-np.inf, np.inf, slope.sum() / (curve.sum() + SHRINKAGE))
        roots.append(root)
        members = {root: np.arange(n)}
        for _ in range(depth):
            grown = {}
            for node, own in members.items():
                if len(own) < 20:
                    continue
                low, high = limits[node]
                flat = cells[own].ravel()
                g, h = (np.bincount(flat, np.repeat(x[own], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for x in (slope, curve))
                gl, hl, g_all, h_all = g[:, :-1], h[:, :-1], g[0, -1], h[0, -1]
                wl = np.clip(gl / (hl + SHRINKAGE), low, high)
                wr = np.clip((g_all - gl) / (h_all - hl + SHRINKAGE), low, high)
                # Loss removed by a leaf of value w: g w - (h + s) w^2 / 2.
                gain = (gl * wl - (hl + SHRINKAGE) * wl**2 / 2
                        + (g_all - gl) * wr - (h_all - hl + SHRINKAGE) * wr**2 / 2)
                gain[(bound * (wr - wl) < 0) | (hl < 1) | (h_all - hl < 1)] = -np.inf
                whole = g_all**2 / (h_all + SHRINKAGE) / 2
                f, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
                if not gain[f, b] > whole + 1e-6:
                    continue
                a, c = wl[f, b], wr[f, b]
                middle = (a + c) / 2
                sides = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                         -1: ((middle, high), (low, middle))}[int(bound[f, 0])]
                first = new_node(*sides[0], a)
                new_node(*sides[1], c)
                feature[node], threshold[node], left[node] = int(f), float(edges[b, f]), first
                goes_right = codes[own, f] > b
                grown[first], grown[first + 1] = own[~goes_right], own[goes_right]
            for node, own in members.items():
                if left[node] == node:
                    score[own] += value[node]
            members = grown
        for node, own in members.items():
            score[own] += value[node]
    return BoostedTrees(base, np.array(roots), np.array(feature), np.array(threshold), np.array(left),
                        np.array(value), depth)
