"""ROC and precision-recall curves, their areas, resampling and fold bands.

Scored rows ``(fold, class, score)`` are first reduced to one row per distinct
score per fold with its positive and negative counts. Running counts in falling
score order are then computed without a window over a whole fold: rows are
dealt by ranges of (fold, score) that hold about equally many rows, however the
scores crowd; range totals give offsets, and each window ranks only the scores of
one fold in one range. A point's
neighbour is found by an equi-join on (fold, index + 1). Resampling onto the
100-point grid explodes, for each curve segment, only the grid points it covers,
so the work stays linear in the number of points.

Class 1 is the positive class throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import grid_value

GRID_POINTS = 100


def threshold_counts(scored: DataFrame, by: str = "fold") -> DataFrame:
    """(by, score, pos, neg): rows per distinct score, split by true class."""
    return scored.groupBy(by, "score").agg(
        F.count(F.when(F.col("class") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("class") != 1, 1)).alias("neg"))


def ordered_running(df: DataFrame, by: str, key: str, sums: tuple[str, ...] = (),
                    keep_range: bool = False) -> DataFrame:
    """Adds ``idx`` (0-based position by falling ``key`` within ``by``; null and
    +infinity come first) and, for each column c of ``sums``, ``run_c``: its sum
    over this row and all rows before it. Keys must be unique within a group.

    Rows are partitioned by ranges of the order; range totals become offsets and
    each (group, range) window sorts only its own rows, so no task holds a whole
    group. ``keep_range`` keeps the range's number as ``_b``.
    """
    # The ranges come from a sample, so a reliable checkpoint (written to the
    # session's checkpoint folder) keeps them the same for both uses below.
    keyed = (df.withColumn("_k", F.coalesce(F.col(key), F.lit(float("inf"))))
             .repartitionByRange(by, F.desc("_k"))
             .withColumn("_b", F.spark_partition_id()).checkpoint(eager=True))
    totals = keyed.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_rows"),
                                         *[F.sum(c).alias(f"_bsum_{c}") for c in sums])
    before = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        by, "_b", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_orows"),
        *[F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)).alias(f"_osum_{c}") for c in sums])
    within = Window.partitionBy(by, "_b").orderBy(F.desc("_k"))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(offsets, [by, "_b"]).withColumn(
        "idx", F.col("_orows") + F.row_number().over(within) - 1)
    for c in sums:
        out = out.withColumn(f"run_{c}", F.col(f"_osum_{c}") + F.sum(c).over(upto))
    drop = ["_k", *([] if keep_range else ["_b"]), "_orows", *[f"_osum_{c}" for c in sums]]
    return out.drop(*drop)


def running_counts(counts: DataFrame, by: str = "fold") -> DataFrame:
    """Adds, in falling score order within ``by``: idx (0-based), tps and fps
    (positives and negatives at or above the score), and the group totals
    P and N."""
    totals = counts.groupBy(by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = ordered_running(counts, by, "score", ("pos", "neg"))
    return (run.join(F.broadcast(totals), by)
            .select(by, "score", "pos", "neg", "P", "N", "idx",
                    F.col("run_pos").alias("tps"), F.col("run_neg").alias("fps")))


def _with_next(points: DataFrame, by: str, cols: list[str]) -> DataFrame:
    """Adds ``next_<col>`` from the point at idx + 1 (null for the last point)."""
    nxt = points.select(by, (F.col("idx") - 1).alias("idx"),
                        *[F.col(c).alias(f"next_{c}") for c in cols])
    return points.join(nxt, [by, "idx"], "left")


def roc_points(scored: DataFrame, by: str = "fold", drop_intermediate: bool = True) -> DataFrame:
    """(by, threshold, fpr, tpr): one point per distinct score, interior points on
    straight runs dropped, plus (0, 0) at threshold +infinity. Groups with one
    class give no rows."""
    run = running_counts(threshold_counts(scored, by), by).filter((F.col("P") > 0) & (F.col("N") > 0))
    pts = _with_next(run, by, ["pos", "neg"])
    last = F.col("next_pos").isNull()
    keep = (F.col("idx") == 0) | last | (F.col("next_neg") != F.col("neg")) | (F.col("next_pos") != F.col("pos"))
    if drop_intermediate:
        pts = pts.filter(keep)
    curve = pts.select(by, F.col("score").alias("threshold"),
                       (F.col("fps") / F.col("N")).alias("fpr"),
                       (F.col("tps") / F.col("P")).alias("tpr"))
    origin = run.select(by).distinct().select(
        by, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return curve.unionByName(origin)


def roc_auc(scored: DataFrame, by: str = "fold") -> DataFrame:
    """(by, auc): area under the ROC curve, i.e. the chance that a random positive
    outscores a random negative with ties counting one half; null for a group
    with one class."""
    run = running_counts(threshold_counts(scored, by), by)
    pairs = F.col("neg") * (F.col("tps") - F.col("pos") + F.col("pos") / 2.0)
    return run.groupBy(by).agg(
        F.sum(pairs).alias("_pairs"), F.first("P").alias("P"), F.first("N").alias("N")
    ).select(by, F.when((F.col("P") > 0) & (F.col("N") > 0),
                        F.col("_pairs") / (F.col("P") * F.col("N"))).alias("auc"))


def pr_points(scored: DataFrame, by: str = "fold") -> DataFrame:
    """(by, threshold, precision, recall): one point per distinct score (all kept,
    also after full recall), plus recall 0 / precision 1 with a null threshold.
    Groups without a positive give no rows."""
    run = running_counts(threshold_counts(scored, by), by).filter(F.col("P") > 0)
    curve = run.select(by, F.col("score").alias("threshold"),
                       (F.col("tps") / (F.col("tps") + F.col("fps"))).alias("precision"),
                       (F.col("tps") / F.col("P")).alias("recall"))
    start = run.select(by).distinct().select(
        by, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(start)


def average_precision(scored: DataFrame, by: str = "fold") -> DataFrame:
    """(by, ap): sum over distinct thresholds (falling) of the recall step times
    the precision there; null for a group without a positive."""
    run = running_counts(threshold_counts(scored, by), by)
    step = F.col("pos") / F.col("P") * (F.col("tps") / (F.col("tps") + F.col("fps")))
    return run.groupBy(by).agg(F.sum(F.when(F.col("P") > 0, step)).alias("_ap"),
                               F.first("P").alias("P")) \
        .select(by, F.when(F.col("P") > 0, F.col("_ap")).alias("ap"))


def resample(points: DataFrame, x: str, y: str, by: str = "fold",
             points_n: int = GRID_POINTS) -> DataFrame:
    """(by, grid_idx, g, value): linear interpolation of ``y`` over ``x`` at
    g = grid_idx * (1 / (points_n - 1)).

    Points are taken in falling ``threshold`` order (null and +infinity first),
    along which x must not decrease. Between neighbours x0 <= g < x1 the value
    is interpolated; where x repeats, the last point in that order is the left
    end; at or beyond the last point the last value holds.
    """
    pts = ordered_running(points.select(by, "threshold", F.col(x).alias("_x"), F.col(y).alias("_y")),
                          by, "threshold")
    seg = _with_next(pts.select(by, "idx", "_x", "_y"), by, ["_x", "_y"]).filter(
        F.col("next__x").isNull() | (F.col("next__x") > F.col("_x")))
    top = points_n - 1
    lo = F.greatest(F.ceil(F.col("_x") * top) - 1, F.lit(0)).cast("int")
    hi = F.when(F.col("next__x").isNull(), F.lit(top)).otherwise(
        F.least(F.floor(F.col("next__x") * top) + 1, F.lit(top))).cast("int")
    cand = seg.filter(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("grid_idx"))
    g = grid_value(F.col("grid_idx"), points_n)
    covered = cand.filter((g >= F.col("_x")) & (F.col("next__x").isNull() | (g < F.col("next__x"))))
    slope = (F.col("next__y") - F.col("_y")) / (F.col("next__x") - F.col("_x"))
    value = F.when(F.col("next__x").isNull(), F.col("_y")).otherwise(
        slope * (g - F.col("_x")) + F.col("_y"))
    return covered.select(by, F.col("grid_idx").cast("int"), g.alias("g"), value.alias("value"))


def roc_grid(curve: DataFrame, by: str = "fold", points_n: int = GRID_POINTS) -> DataFrame:
    """(by, grid_idx, fpr, tpr): ROC resampled onto an even FPR grid; the value at
    grid_idx 0 is set to 0."""
    r = resample(curve, "fpr", "tpr", by, points_n)
    return r.select(by, "grid_idx", F.col("g").alias("fpr"),
                    F.when(F.col("grid_idx") == 0, F.lit(0.0)).otherwise(F.col("value")).alias("tpr"))


def pr_grid(curve: DataFrame, by: str = "fold", points_n: int = GRID_POINTS) -> DataFrame:
    """(by, grid_idx, recall, precision): precision resampled onto an even recall
    grid, starting from the recall-0 point; no endpoint is forced."""
    r = resample(curve, "recall", "precision", by, points_n)
    return r.select(by, "grid_idx", F.col("g").alias("recall"), F.col("value").alias("precision"))


def band(grid: DataFrame, x: str, y: str, force_last_one: bool, points_n: int = GRID_POINTS) -> DataFrame:
    """(grid_idx, x, mean, std, lower, upper, n_folds): mean and population
    deviation over folds, clipped one-deviation band; optionally the mean at
    the last grid point is set to 1."""
    agg = grid.groupBy("grid_idx").agg(F.first(x).alias(x), F.avg(y).alias("_mean"),
                                       F.stddev_pop(y).alias("std"),
                                       F.count(F.lit(1)).cast("int").alias("n_folds"))
    mean = F.col("_mean")
    if force_last_one:
        mean = F.when(F.col("grid_idx") == points_n - 1, F.lit(1.0)).otherwise(mean)
    out = agg.withColumn("mean", mean)
    return out.select("grid_idx", x, "mean", "std",
                      F.greatest(F.col("mean") - F.col("std"), F.lit(0.0)).alias("lower"),
                      F.least(F.col("mean") + F.col("std"), F.lit(1.0)).alias("upper"),
                      "n_folds")


def roc_band(roc_resampled: DataFrame, points_n: int = GRID_POINTS) -> DataFrame:
    return band(roc_resampled, "fpr", "tpr", True, points_n)


def pr_band(pr_resampled: DataFrame, points_n: int = GRID_POINTS) -> DataFrame:
    return band(pr_resampled, "recall", "precision", False, points_n)
