"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from gene keys to form the boosted model's display names.
DISPLAY_NAME_DELETED = "[]<"

# Stand-ins used only to order ANOVA scores: a NaN score (constant feature)
# ranks below every real score and an infinite score (perfect separation)
# ranks above every finite one. Scores are rounded so that summation order
# cannot decide ties.
RANK_NAN = -1.0
RANK_INF = 1e300
RANK_DECIMALS = 9


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null: both mean 'the quantifier gave no value'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def log2_plus_one(col: Column | str, what: str = "value") -> Column:
    """log2(value + 1), failing the job on a negative value; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c < 0, F.raise_error(F.concat(F.lit(f"negative {what}: "), c.cast("string"))))
            .otherwise(F.log2(c + F.lit(1.0))))


def clean_label(col: Column | str) -> Column:
    """Status text without surrounding white space, lower-cased; blank becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def display_name(col: Column | str) -> Column:
    """Gene key with every '[', ']' and '<' deleted; '>' and the rest stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, DISPLAY_NAME_DELETED, "")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, with 0 where den is 0 (the report convention for 0/0)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def ranking_score(col: Column | str) -> Column:
    """The value an ANOVA score is ordered by (see RANK_* above)."""
    c = F.col(col) if isinstance(col, str) else col
    mapped = (F.when(F.isnan(c), F.lit(RANK_NAN))
              .when(c == float("inf"), F.lit(RANK_INF))
              .otherwise(c))
    return F.round(mapped, RANK_DECIMALS)


def shuffle_key(seed: int, key: Column | str) -> Column:
    """A repeatable pseudo-random order key for a row, independent of partitioning."""
    c = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def grid_value(idx: Column, points: int = 100) -> Column:
    """Grid point ``idx * (1 / (points - 1))`` computed in doubles."""
    return idx.cast("double") * F.lit(1.0 / (points - 1))
