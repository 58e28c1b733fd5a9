"""Per-batch evaluation of path-dependent tree Shapley values.

Kept free of Spark and package imports: Spark ships this module's functions by
value with the tasks that evaluate a batch of samples, so executors need only
NumPy and pandas. ``by_depth`` maps a path length d to the leaves with d
distinct features on their path: arrays ``feat`` (L, d), ``lo`` and ``hi`` (the
interval a sample must fall in, lo < x <= hi), ``z`` (cover fractions) and
``v`` (leaf values).
"""

import math

import numpy as np
import pandas as pd

# Samples and leaves handled at once: arrays of 512 x 2048 x path length.
ROW_CHUNK = 512
LEAF_CHUNK = 2048


def shapley_batch(x, by_depth, n_features):
    """(samples, features) attributions of one batch of samples."""
    parts = [_shapley_rows(x[i:i + ROW_CHUNK], by_depth, n_features) for i in range(0, len(x), ROW_CHUNK)]
    return np.concatenate(parts) if parts else np.zeros((0, n_features))


def _shapley_rows(x, by_depth, n_features):
    phi = np.zeros((x.shape[0], n_features))
    for d, g in by_depth.items():
        if d == 0:
            continue
        weights = np.array([math.factorial(s) * math.factorial(d - 1 - s) / math.factorial(d)
                            for s in range(d)])
        for start in range(0, len(g["v"]), LEAF_CHUNK):
            sl = slice(start, start + LEAF_CHUNK)
            feat, lo, hi, z, v = g["feat"][sl], g["lo"][sl], g["hi"][sl], g["z"][sl], g["v"][sl]
            xv = x[:, feat]                                      # (B, L, d)
            o = ((xv > lo) & (xv <= hi)).astype(float)
            for i in range(d):
                coef = np.ones(o.shape[:2] + (1,))
                for j in range(d):
                    if j == i:
                        continue
                    zj = z[None, :, j, None]
                    oj = o[:, :, j, None]
                    grown = np.zeros(coef.shape[:2] + (coef.shape[2] + 1,))
                    grown[:, :, :-1] += coef * zj
                    grown[:, :, 1:] += coef * oj
                    coef = grown
                contrib = v[None, :] * (o[:, :, i] - z[None, :, i]) * (coef @ weights)
                np.add.at(phi.T, feat[:, i], contrib.T)
    return phi


def batches_function(by_depth, base, names):
    """The function Spark's ``mapInPandas`` runs: (sample_id, x) batches in,
    (sample_id, feature_id, phi, base) rows out, zero attributions omitted."""
    width = len(names)
    labels = np.array(names, dtype=object)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.array(pdf["x"].tolist(), dtype=float).reshape(len(pdf), width)
            phi = shapley_batch(x, by_depth, width)
            s_idx, f_idx = np.nonzero(phi)
            yield pd.DataFrame({"sample_id": pdf["sample_id"].to_numpy()[s_idx],
                                "feature_id": labels[f_idx],
                                "phi": phi[s_idx, f_idx],
                                "base": base})
    return run
