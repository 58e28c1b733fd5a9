"""Classification metrics over scored rows, grouped by any key columns.

Input rows carry ``class`` (true class code), ``prediction`` and, for log loss,
``score`` (probability of class 1). ``by`` names grouping columns such as
``fold`` or ``candidate``, so one job evaluates many folds and candidates. Each
metric is one aggregate over a (group, true class, predicted class) count
table, which is tiny next to the scored rows and aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.functions.columns import ratio_or_zero

LOG_LOSS_EPS = 1e-15


def _by(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def accuracy(scored: DataFrame, by=("fold",)) -> DataFrame:
    """(by..., n, accuracy): share of rows with prediction = class."""
    keys = _by(by)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("class")).cast("double")).alias("accuracy"))


def balanced_accuracy(scored: DataFrame, by=("fold",)) -> DataFrame:
    """(by..., balanced_accuracy): mean recall over the classes that occur as
    true class in the group."""
    keys = _by(by)
    recall = scored.groupBy(*keys, "class").agg(
        F.avg((F.col("prediction") == F.col("class")).cast("double")).alias("_recall"))
    return recall.groupBy(*keys).agg(F.avg("_recall").alias("balanced_accuracy"))


def confusion_counts(scored: DataFrame, classes: list[int], by=("fold",)) -> DataFrame:
    """(by..., true_class, predicted_class, n) for every pair of ``classes``,
    zero cells included. ``classes`` is the (small) list of class codes."""
    keys = _by(by)
    spark = scored.sparkSession
    counts = scored.groupBy(*keys, F.col("class").alias("true_class"),
                            F.col("prediction").cast("int").alias("predicted_class")
                            ).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("true_class"), F.lit(p).cast("int").alias("predicted_class"))
        for t in classes for p in classes])).alias("_pair")
    base = scored.select(*keys).distinct() if keys else spark.range(1)
    grid = base.select(*keys, pairs).select(*keys, "_pair.true_class", "_pair.predicted_class")
    joined = grid.join(counts, [*keys, "true_class", "predicted_class"], "left")
    return joined.select(*keys, "true_class", "predicted_class",
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(scored: DataFrame, classes: list[int], by=("fold",)) -> DataFrame:
    """(by..., row, precision, recall, f1, support).

    One row per class code (as text), plus 'accuracy' (f1 = accuracy, precision
    and recall null), 'macro' (unweighted means) and 'weighted' (support-weighted
    means); support of the summary rows is the group's row count. Any 0/0 is 0.
    """
    keys = _by(by)
    cm = confusion_counts(scored, classes, by)
    tp = F.sum(F.when(F.col("true_class") == F.col("predicted_class"), F.col("n")).otherwise(0))
    per_true = cm.groupBy(*keys, F.col("true_class").alias("cls")).agg(
        tp.alias("tp"), F.sum("n").alias("support"))
    per_pred = cm.groupBy(*keys, F.col("predicted_class").alias("cls")).agg(
        F.sum("n").alias("predicted"))
    per_class = per_true.join(per_pred, [*keys, "cls"])
    p = ratio_or_zero(F.col("tp"), F.col("predicted"))
    r = ratio_or_zero(F.col("tp"), F.col("support"))
    rows = per_class.select(*keys, F.col("cls").cast("string").alias("row"),
                            p.alias("precision"), r.alias("recall"), "support", "tp")
    rows = rows.withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                               F.col("precision") + F.col("recall")))
    totals = rows.groupBy(*keys).agg(
        F.sum("support").alias("_n"), F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"))
    n = F.col("_n")
    acc = totals.select(*keys, F.lit("accuracy").alias("row"),
                        F.lit(None).cast("double").alias("precision"),
                        F.lit(None).cast("double").alias("recall"),
                        ratio_or_zero(F.col("_tp"), n).alias("f1"), n.alias("support"))
    macro = totals.select(*keys, F.lit("macro").alias("row"), F.col("_mp").alias("precision"),
                          F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), n.alias("support"))
    weighted = totals.select(*keys, F.lit("weighted").alias("row"),
                             ratio_or_zero(F.col("_wp"), n).alias("precision"),
                             ratio_or_zero(F.col("_wr"), n).alias("recall"),
                             ratio_or_zero(F.col("_wf"), n).alias("f1"), n.alias("support"))
    per = rows.select(*keys, "row", "precision", "recall", "f1", "support")
    return (per.unionByName(acc).unionByName(macro).unionByName(weighted)
            .withColumn("support", F.col("support").cast("bigint")))


def log_loss(scored: DataFrame, by=("fold",)) -> DataFrame:
    """(by..., log_loss): mean binary cross-entropy of ``score`` (probability of
    class 1), clipped to [1e-15, 1 - 1e-15]. Fails unless classes are 0 and 1."""
    keys = _by(by)
    p = F.least(F.greatest(F.col("score"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.when(F.col("class") == 1, 1.0).when(F.col("class") == 0, 0.0).otherwise(
        F.raise_error(F.concat(F.lit("log loss needs classes 0 and 1, got "),
                               F.col("class").cast("string"))).cast("double"))
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*keys).agg(F.avg(loss).alias("log_loss"))


def summarize_scores(scores: DataFrame, value: str = "score", by=()) -> DataFrame:
    """(by..., n_folds, mean, std): unweighted mean and population deviation."""
    keys = _by(by)
    return scores.groupBy(*keys).agg(
        F.count(value).cast("int").alias("n_folds"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"))
