"""Jobs that score and select genes: ANOVA ranking, percentile selection inside
folds, and the variance filters. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.operators import prepare, selection as sel
from exprlab.plans.study import StudyData, study


def _scores(s: StudyData) -> DataFrame:
    return sel.anova_scores(s.dataset, sel.class_sizes_of(s.labelled))


def anova_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F of every kept gene against the class, over all labelled samples."""
    return _scores(study(spark, data_dir))


def feature_ranking(spark: SparkSession, data_dir: str, percentile: int = sel.DEFAULT_PERCENTILE) -> DataFrame:
    """The genes that best separate the classes: the top ``percentile`` percent by
    ANOVA F, ranked (1 = highest F, ties by feature_id)."""
    kept = sel.percentile_selection(_scores(study(spark, data_dir)), [percentile])
    return sel.rank_by_score(kept).select("rank", "feature_id", "f_score")


def differential_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept gene tested for different expression in cases and controls."""
    s = study(spark, data_dir)
    return sel.differential_genes(s.dataset, sel.class_sizes_of(s.labelled), s.prevalent,
                                  s.table("genes", ["gene_id", "symbol", "biotype"]))


def percentile_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes kept at each percentile of the study's grid (20, 25, 45, 50)."""
    return sel.percentile_selection(_scores(study(spark, data_dir)), sel.STUDY_PERCENTILES)


def fold_anova_selection(spark: SparkSession, data_dir: str,
                         percentile: int = sel.DEFAULT_PERCENTILE) -> DataFrame:
    """Per fold, genes selected by ANOVA on that fold's training rows only."""
    s = study(spark, data_dir)
    cells = (s.dataset.select("sample_id", "feature_id", "value")
             .join(s.folds.select("sample_id", "class", "fold"), "sample_id"))
    scores = sel.fold_anova_scores(sel.present_moments(cells, ["fold", "feature_id", "class"]), s.folds)
    kept = sel.percentile_selection(scores, [percentile], ("fold",))
    return kept.select("fold", "feature_id", "f_score")


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many folds keep each gene, its mean rank and F range across them."""
    kept = fold_anova_selection(spark, data_dir)
    ranked = sel.rank_by_score(kept, ("fold",))
    return ranked.groupBy("feature_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("rank").alias("mean_rank"),
        F.min("f_score").alias("min_f"),
        F.max("f_score").alias("max_f"))


def _variances(s: StudyData) -> DataFrame:
    n = s.labelled.count()
    return sel.feature_variance(s.dataset, n)


def feature_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _variances(study(spark, data_dir))


def variance_quantile_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.variance_quantile_filter(_variances(study(spark, data_dir)))


def approx_variance_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.approx_variance_cut(_variances(study(spark, data_dir)))


def variance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.variance_summary(_variances(study(spark, data_dir)))


def variance_threshold(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Genes with population variance strictly above ``threshold`` (default: the
    upper-quartile cut of the sample variances)."""
    s = study(spark, data_dir)
    if threshold is None:
        threshold = sel.variance_cut(_variances(s))
    pop = sel.population_variance(s.dataset, s.labelled.count())
    return sel.variance_threshold(pop, threshold)


def variance_prefilter_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-variance genes chosen on the training split only, applied to all
    labelled samples (zero-filled)."""
    s = study(spark, data_dir)
    train = s.holdout.filter(F.col("split") == "train").select("sample_id")
    train_cells = s.dataset.join(train, "sample_id", "left_semi")
    variances = sel.feature_variance(train_cells, train.count())
    kept = sel.variance_quantile_filter(variances).select("feature_id")
    dictionary = prepare.feature_dictionary(kept).cache()
    m = dictionary.count()
    aligned = prepare.align_features(s.dataset.select("sample_id", "feature_id", "value"),
                                     s.holdout.select("sample_id"), dictionary, m)
    return (aligned.join(s.holdout.select("sample_id", "split"), "sample_id")
            .select("sample_id", "split", "feature_id", "value"))
