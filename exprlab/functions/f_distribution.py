"""Tail of the F distribution for two groups.

Kept free of Spark and package imports: Spark ships the function by value with
the tasks that evaluate it.
"""

from math import exp, isnan, lgamma, log, log1p

import pandas as pd


def two_group_p_value(f: float, n: int) -> float:
    """The chance that an F variable with 1 and ``n - 2`` degrees of freedom exceeds ``f``.

    It is the regularised incomplete beta function I_x(a, 1/2) at a = (n - 2) / 2
    and x = 2a / (2a + f), by its continued fraction on the side where that
    converges fast. Small chances keep their full precision.
    """
    if isnan(f) or n < 3:
        return float("nan")
    if f <= 0:
        return 1.0
    if f == float("inf"):
        return 0.0
    a, b = (n - 2) / 2, 0.5
    x, rest = 2 * a / (2 * a + f), f / (2 * a + f)
    front = exp(lgamma(a + b) - lgamma(a) - lgamma(b) - a * log1p(f / (2 * a)) + b * log(rest))
    if x < (a + 1) / (a + b + 2):
        return front / a * _fraction(a, b, x)
    return 1 - front / b * _fraction(b, a, rest)


def two_group_p_values(f: pd.Series, n: pd.Series) -> pd.Series:
    """The p-value of each pair; missing where ``f`` is."""
    return pd.Series([two_group_p_value(a, b) for a, b in zip(f, n)], dtype=float)


def _fraction(a: float, b: float, x: float) -> float:
    """The continued fraction of the incomplete beta function, from its first convergents on."""
    before, now = (0.0, 1.0), (1.0, 1.0)  # numerator and denominator of the last two convergents
    value = 1.0
    for k in range(1, 10_000):
        m = k // 2
        if k % 2:
            step = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            step = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        top, bottom = now[0] + step * before[0], now[1] + step * before[1]
        # Only the ratio counts, so both convergents are scaled to stay near 1.
        before, now = (now[0] / bottom, now[1] / bottom), (top / bottom, 1.0)
        if abs(now[0] - value) <= 1e-16 * abs(value) and k > 2:
            break
        value = now[0]
    return now[0]
