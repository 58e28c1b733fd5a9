"""Gene scoring and selection: one-way ANOVA F, the percentile rule and the
variance filters.

All statistics are computed from sparse cells ``(sample_id, feature_id, value,
class)`` where an absent cell is 0 and a null value removes that sample for
that gene only. Per (gene, class) moments are aggregated map-side (count, mean,
population variance via Spark's numerically stable central-moment aggregate)
and then merged with the implicit zeros analytically, so the cells are never
zero-filled and never shuffled more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions import f_distribution
from exprlab.functions.columns import ranking_score

STUDY_PERCENTILES = (20, 25, 45, 50)
DEFAULT_PERCENTILE = 25
VARIANCE_QUANTILE = 0.75


def _keyed(df: DataFrame, group_cols: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table a constant group key so per-group statistics can
    be attached with an ordinary equi-join."""
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def present_moments(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of cells: how many have a value and how many none, and the
    values' mean, population variance and range."""
    return cells.groupBy(*keys).agg(
        F.count("value").alias("_np"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("_nnull"),
        F.avg("value").alias("_avg"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.var_pop("value").alias("_vp"))


def outside_moments(by_fold: DataFrame, fold_ids: list[int], within: tuple[str, ...] = ()) -> DataFrame:
    """Moments of the cells outside each fold, from each fold's own moments (fold,
    feature_id, class, ...). No cell is read or copied again.

    ``within`` names columns that tell several sets of folds apart. A fold id without
    any cell gives the moments of all folds together."""
    others = F.filter(F.array(*[F.lit(f) for f in fold_ids]), lambda f: f != F.col("fold"))
    # At most one part for each other fold, in order, so that sums repeat exactly.
    parts = (by_fold.withColumn("_outside", F.explode(others))
             .groupBy(*within, F.col("_outside").alias("fold"), "feature_id", "class")
             .agg(F.array_sort(F.collect_list(F.struct("fold", "_np", "_avg", "_vp"))).alias("_parts"),
                  F.sum("_np").alias("_np"), F.sum("_nnull").alias("_nnull"),
                  F.min("_min").alias("_min"), F.max("_max").alias("_max")))

    def total(of) -> Column:
        return F.aggregate("_parts", F.lit(0.0), lambda total, part: total + F.coalesce(of(part), F.lit(0.0)))

    constant = F.col("_min") == F.col("_max")
    merged = parts.withColumn("_avg", F.when(constant, F.col("_min")).when(
        F.col("_np") > 0, total(lambda p: p["_np"] * p["_avg"]) / F.col("_np")))
    spread = total(lambda p: p["_np"] * (p["_vp"] + (p["_avg"] - F.col("_avg")) ** 2)) / F.col("_np")
    return merged.withColumn("_vp", F.when(constant, F.lit(0.0)).when(F.col("_np") > 0, spread)).drop("_parts")


def fold_anova_scores(by_fold: DataFrame, folds: DataFrame, within: tuple[str, ...] = (),
                      fold_ids: list[int] | None = None, outside: DataFrame | None = None) -> DataFrame:
    """(within..., fold, feature_id, f_score): ANOVA F of each gene on the samples outside
    each fold. ``by_fold`` are :func:`present_moments` by ``within``, fold, feature_id
    and class; ``folds`` lists sample_id, class, fold and ``within``. Their
    :func:`outside_moments` may be given as ``outside``, to be used again."""
    fold_ids = fold_ids or fold_ids_of(folds)
    keys = (*within, "fold")
    others = F.filter(F.array(*[F.lit(f) for f in fold_ids]), lambda f: f != F.col("fold"))
    sizes = (class_sizes_of(folds, keys).select(*within, F.explode(others).alias("fold"), "class", "n_class")
             .groupBy(*keys, "class").agg(F.sum("n_class").alias("n_class")))
    # Written first: the scores use each moment many times, and would repeat its expressions.
    outside = outside or outside_moments(by_fold, fold_ids, within).checkpoint()
    return scores_of_moments(with_zeros(outside, sizes, keys), sizes, keys)


def fold_ids_of(folds: DataFrame) -> list[int]:
    return sorted(r["fold"] for r in folds.select("fold").distinct().collect())


def class_moments(cells: DataFrame, class_sizes: DataFrame,
                  group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per (group, feature, class) with at least one cell: n (samples with a value,
    zeros included), the class mean and M2 (sum of squared deviations from it).

    ``class_sizes`` holds (group..., class, n_class): the number of samples of
    each class, with or without a cell for the feature.
    """
    return with_zeros(present_moments(cells, [*group_cols, "feature_id", "class"]), class_sizes, group_cols)


def with_zeros(present: DataFrame, class_sizes: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Moments over all samples of each class, those without a cell as zeros."""
    joined = present.join(class_sizes, [*group_cols, "class"])
    n_fc = F.col("n_class") - F.col("_nnull")
    # An exactly constant class keeps its exact value as mean, so that constant
    # genes give exactly zero sums of squares.
    mean_present = F.when(F.col("_min") == F.col("_max"), F.col("_min")).otherwise(F.col("_avg"))
    zeros = n_fc - F.col("_np")
    mean_c = F.when(zeros == 0, mean_present).otherwise(
        F.coalesce(F.col("_np") * mean_present, F.lit(0.0)) / n_fc)
    m2 = (F.coalesce(F.col("_vp") * F.col("_np"), F.lit(0.0))
          + F.when(zeros > 0, F.coalesce(mean_present, F.lit(0.0)) ** 2
                   * F.col("_np") * zeros / n_fc).otherwise(F.lit(0.0)))
    return joined.select(
        *group_cols, "feature_id", "class", "n_class",
        n_fc.alias("n"),
        F.when(n_fc > 0, mean_c).alias("mean"),
        F.when(n_fc > 0, m2).alias("m2"))


def anova_scores(cells: DataFrame, class_sizes: DataFrame,
                 group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group..., feature_id, f_score): one-way ANOVA F of each gene against the class.

    F = (SSB / (k - 1)) / (SSW / (n - k)). Classes without any cell of the gene
    contribute n_class zeros. SSB = SSW = 0 gives NaN (constant gene) and
    SSW = 0 < SSB gives +infinity (perfect separation). Two passes over the
    (gene, class) moments, both partitioned by gene: the first finds the grand
    mean, the second sums squared deviations from it.
    """
    return scores_of_moments(class_moments(cells, class_sizes, group_cols), class_sizes, group_cols)


def scores_of_moments(moments: DataFrame, class_sizes: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """:func:`anova_scores` from the :func:`class_moments` of the cells."""
    moments, keys = _keyed(moments, group_cols)
    sizes, _ = _keyed(class_sizes, group_cols)
    totals = sizes.groupBy(*keys).agg(F.sum("n_class").alias("_n_all"),
                                      F.count(F.lit(1)).alias("_k_all"))
    per_gene = Window.partitionBy(*keys, "feature_id")
    live = F.col("n") > 0
    m = (moments
         .withColumn("_cells_n_class", F.sum("n_class").over(per_gene))
         .withColumn("_cells_classes", F.count(F.lit(1)).over(per_gene))
         .withColumn("_k_live", F.count(F.when(live, 1)).over(per_gene))
         .withColumn("_n_live", F.sum(F.when(live, F.col("n"))).over(per_gene))
         .withColumn("_sum", F.sum(F.when(live, F.col("n") * F.col("mean"))).over(per_gene))
         .withColumn("_mean_lo", F.min("mean").over(per_gene))
         .withColumn("_mean_hi", F.max("mean").over(per_gene))
         .join(totals, keys))
    # Samples of classes where the gene has no cell at all are zeros.
    absent_n = F.col("_n_all") - F.col("_cells_n_class")
    k = F.col("_k_live") + F.col("_k_all") - F.col("_cells_classes")
    n_total = F.coalesce(F.col("_n_live"), F.lit(0)) + absent_n
    exact = (F.col("_mean_lo") == F.col("_mean_hi")) & (absent_n == 0)
    grand = F.when(exact, F.col("_mean_lo")).otherwise(F.col("_sum") / n_total)
    m = (m.withColumn("_grand", grand).withColumn("_absent_n", absent_n)
         .withColumn("_k", k).withColumn("_n_total", n_total))
    agg = m.groupBy(*keys, "feature_id").agg(
        F.sum(F.when(live, F.col("m2"))).alias("ssw"),
        F.sum(F.when(live, F.col("n") * (F.col("mean") - F.col("_grand")) ** 2)).alias("_ssb_live"),
        F.first("_grand").alias("_grand"),
        F.first("_absent_n").alias("_absent_n"),
        F.first("_k").alias("k"),
        F.first("_n_total").alias("n"))
    ssb = (F.coalesce(F.col("_ssb_live"), F.lit(0.0))
           + F.col("_absent_n") * F.coalesce(F.col("_grand"), F.lit(0.0)) ** 2)
    ssw = F.coalesce(F.col("ssw"), F.lit(0.0))
    nan = F.lit(float("nan"))
    f = (F.when((F.col("k") < 2) | (F.col("n") - F.col("k") <= 0), nan)
         .when((ssw == 0) & (ssb == 0), nan)
         .when(ssw == 0, F.lit(float("inf")))
         .otherwise((ssb / (F.col("k") - 1)) / (ssw / (F.col("n") - F.col("k")))))
    return agg.select(*group_cols, "feature_id", f.alias("f_score"))


def class_sizes_of(samples: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group..., class, n_class) from a table of labelled samples."""
    return samples.groupBy(*group_cols, "class").agg(F.count(F.lit(1)).alias("n_class"))


def percentile_selection(scores: DataFrame, percentiles=STUDY_PERCENTILES,
                         group_cols: tuple[str, ...] = ()) -> DataFrame:
    """(group..., percentile, feature_id, f_score): the top share of genes by F.

    Per group of m scores and each p: cut = linearly interpolated (100 - p)th
    percentile of the ranking scores; keep scores strictly above the cut, then
    scores equal to it in ascending feature_id order until floor(m * p / 100)
    are kept. Ranking maps NaN below and +infinity above every real score.
    """
    ps = [int(p) for p in percentiles]
    ranked, keys = _keyed(scores.withColumn("_rs", ranking_score("f_score")), group_cols)
    cuts = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_m"),
        F.percentile("_rs", F.array(*[F.lit((100 - p) / 100.0) for p in ps])).alias("_cuts"))
    cuts = cuts.select(*keys, "_m", F.posexplode("_cuts").alias("_pi", "_cut"))
    cuts = cuts.withColumn("percentile", F.element_at(F.array(*[F.lit(p) for p in ps]),
                                                      F.col("_pi") + 1))
    joined = ranked.join(cuts, keys)
    part = Window.partitionBy(*keys, "percentile")
    ties = Window.partitionBy(*keys, "percentile", "_tie").orderBy("feature_id")
    quota = F.floor(F.col("_m") * F.col("percentile") / F.lit(100)).cast("bigint")
    marked = (joined.withColumn("_above", F.col("_rs") > F.col("_cut"))
              .withColumn("_tie", F.col("_rs") == F.col("_cut"))
              .withColumn("_n_above", F.sum(F.col("_above").cast("int")).over(part))
              .withColumn("_tie_rank", F.row_number().over(ties)))
    kept = marked.filter(F.col("_above") | (F.col("_tie") & (
        F.col("_n_above") + F.col("_tie_rank") <= quota)))
    return kept.select(*group_cols, F.col("percentile").cast("int"), "feature_id", "f_score")


def rank_by_score(selected: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Adds rank (1 = highest ranking score, ties by feature_id) within each group."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc(ranking_score("f_score")), "feature_id")
    return selected.withColumn("rank", F.row_number().over(w).cast("int"))


def differential_genes(cells: DataFrame, class_sizes: DataFrame, features: DataFrame, genes: DataFrame) -> DataFrame:
    """Each gene's difference between cases (class 0) and controls (class 1), its
    ANOVA F, p-value and false discovery rate (Benjamini-Hochberg).

    Genes that cannot be tested (constant, a class without values, fewer than
    three values) have null scores. Other classes than 0 and 1 fail the job.
    """
    sizes = {r["class"]: r["n_class"] for r in class_sizes.orderBy("class").limit(3).collect()}
    if set(sizes) != {0, 1}:
        raise ValueError(f"expected the classes 0 and 1, found {sorted(sizes)}")
    p_value = F.pandas_udf(f_distribution.two_group_p_values, "double")

    def of_class(c: int, name: str, absent: float) -> Column:
        # A gene without any cell in a class is 0 in all of its samples.
        here = F.col("class") == c
        return F.when(F.count(F.when(here, 1)) == 0, F.lit(absent)).otherwise(F.max(F.when(here, F.col(name))))

    means = (features.select("feature_id").join(class_moments(cells, class_sizes), "feature_id", "left")
             .groupBy("feature_id")
             .agg(of_class(0, "n", sizes[0]).cast("long").alias("n_case"), of_class(0, "mean", 0.0).alias("mean_case"),
                  of_class(1, "n", sizes[1]).cast("long").alias("n_control"), of_class(1, "mean", 0.0).alias("mean_control"))
             .withColumn("n", F.col("n_case") + F.col("n_control")))
    testable = (F.col("n_case") > 0) & (F.col("n_control") > 0) & (F.col("n") > 2) & ~F.isnan("f_score")
    tested = (means.join(anova_scores(cells, class_sizes), "feature_id", "left")
              .withColumn("f_score", F.when(testable, F.col("f_score")))
              .withColumn("p_value", p_value("f_score", "n")))
    # One row per gene, so these windows hold no more than the gene dictionary.
    by_p = Window.partitionBy(F.col("p_value").isNull())
    tests, up_to = F.count("p_value").over(by_p), F.count("p_value").over(by_p.orderBy("p_value"))
    adjusted = tested.withColumn(
        "_q", F.when(F.col("p_value").isNotNull(), F.least(tests * F.col("p_value") / up_to, F.lit(1.0))))
    names = genes.select(F.col("gene_id").alias("feature_id"), "symbol", "biotype")
    return (adjusted.withColumn("q_value", F.min("_q").over(by_p.orderBy(F.desc("p_value"))))
            .join(names, "feature_id", "left")
            .select("feature_id", "symbol", "biotype", "n", "mean_case", "mean_control",
                    (F.col("mean_case") - F.col("mean_control")).alias("log2_fc"), "f_score", "p_value", "q_value"))


# Variance family ------------------------------------------------------------

def feature_moments(cells: DataFrame, n_samples: int) -> DataFrame:
    """(feature_id, n, mean, m2) over ``n_samples`` samples, absent cells as 0,
    null values left out of that gene only."""
    agg = present_moments(cells, ["feature_id"])
    n = F.lit(int(n_samples)) - F.col("_nnull")
    zeros = n - F.col("_np")
    mean_present = F.when(F.col("_min") == F.col("_max"), F.col("_min")).otherwise(F.col("_avg"))
    mean = F.when(zeros == 0, mean_present).otherwise(
        F.coalesce(F.col("_np") * mean_present, F.lit(0.0)) / n)
    m2 = (F.coalesce(F.col("_vp") * F.col("_np"), F.lit(0.0))
          + F.when(zeros > 0, F.coalesce(mean_present, F.lit(0.0)) ** 2
                   * F.col("_np") * zeros / n).otherwise(F.lit(0.0)))
    return agg.select("feature_id", n.cast("bigint").alias("n"), mean.alias("mean"), m2.alias("m2"))


def feature_variance(cells: DataFrame, n_samples: int) -> DataFrame:
    """(feature_id, n, variance): sample variance (n - 1), null when n < 2."""
    mom = feature_moments(cells, n_samples)
    return mom.select("feature_id", "n",
                      F.when(F.col("n") >= 2, F.col("m2") / (F.col("n") - 1)).alias("variance"))


def population_variance(cells: DataFrame, n_samples: int) -> DataFrame:
    """(feature_id, pop_variance): divide by n, null when n = 0."""
    mom = feature_moments(cells, n_samples)
    return mom.select("feature_id",
                      F.when(F.col("n") >= 1, F.col("m2") / F.col("n")).alias("pop_variance"))


def variance_cut(variances: DataFrame, q: float = VARIANCE_QUANTILE) -> float | None:
    """The linearly interpolated q-quantile of the non-null variances (one row)."""
    row = variances.filter(F.col("variance").isNotNull()).agg(
        F.percentile("variance", F.lit(float(q))).alias("cut")).first()
    return None if row is None else row["cut"]


def variance_quantile_filter(variances: DataFrame, q: float = VARIANCE_QUANTILE) -> DataFrame:
    """(feature_id, variance, cut): genes whose variance reaches the q-quantile."""
    cut = variance_cut(variances, q)
    present = variances.filter(F.col("variance").isNotNull())
    return (present.filter(F.col("variance") >= F.lit(cut))
            .select("feature_id", "variance", F.lit(cut).cast("double").alias("cut")))


def approx_variance_cut(variances: DataFrame, q: float = VARIANCE_QUANTILE,
                        relative_error: float = 0.001) -> DataFrame:
    """(feature_id, variance, cut_est): as :func:`variance_quantile_filter` but with
    a one-pass approximate quantile (bounded rank error), for very many genes."""
    present = variances.filter(F.col("variance").isNotNull())
    accuracy = int(round(1.0 / relative_error))
    row = present.agg(F.percentile_approx("variance", F.lit(float(q)), F.lit(accuracy))
                      .alias("cut_est")).first()
    cut = None if row is None else row["cut_est"]
    return (present.filter(F.col("variance") >= F.lit(cut))
            .select("feature_id", "variance", F.lit(cut).cast("double").alias("cut_est")))


def variance_summary(variances: DataFrame) -> DataFrame:
    """One row: count, mean, std (n - 1), min, quartiles (interpolated), max."""
    v = F.col("variance")
    qs = F.percentile("variance", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = variances.filter(v.isNotNull()).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), qs.alias("_q"), F.max(v).alias("max"))
    return out.select("count", "mean", "std", "min",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"), "max")


def variance_threshold(pop_variances: DataFrame, threshold: float) -> DataFrame:
    """(feature_id, pop_variance) strictly above ``threshold``."""
    return pop_variances.filter(F.col("pop_variance") > F.lit(float(threshold)))
