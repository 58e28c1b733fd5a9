"""Jobs that set the study's untuned models side by side: out of fold, on an
independent cohort, and by the genes that they and the ANOVA ranking agree on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.operators import curves, explain, metrics, models, prepare, sampling, tuning
from exprlab.plans import modelling, selection
from exprlab.plans.study import study
from exprlab.sources import persist

KINDS = ("forest", "boosted")


def compare_models(scores: DataFrame) -> DataFrame:
    """(fold, metric, forest, boosted, difference) from out-of-fold scores
    (fold, class, model, prediction, probability)."""
    parts = [metrics.balanced_accuracy(scores, by=("fold", "model")).select(
        "fold", "model", F.lit("balanced_accuracy").alias("metric"), F.col("balanced_accuracy").alias("value"))]
    for kind in KINDS:
        ranked = scores.filter(F.col("model") == kind).select("fold", "class", F.col("probability").alias("score"))
        for metric, areas in (("roc_auc", curves.roc_auc(ranked)),
                              ("average_precision", curves.average_precision(ranked))):
            parts.append(areas.toDF("fold", "value").select(
                "fold", F.lit(kind).alias("model"), F.lit(metric).alias("metric"), "value"))
    values = reduce(DataFrame.unionByName, parts)
    of = {kind: F.max(F.when(F.col("model") == kind, F.col("value"))).alias(kind) for kind in KINDS}
    return (values.groupBy("fold", "metric").agg(*of.values())
            .withColumn("difference", F.col("boosted") - F.col("forest")))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest against boosted trees, metric by metric, on the same five folds.

    Both untuned pipelines are fitted without the fold that they score; the
    scores are written as a table."""
    s = study(spark, data_dir)
    keyed = s.model_vectors.join(s.folds.select("sample_id", "fold"), "sample_id")

    def scored(task: tuple[str, int]) -> DataFrame:
        kind, fold = task
        model = modelling.fit_pipeline(s, kind, modelling.UNTUNED[kind],
                                       keyed.filter(F.col("fold") != fold).drop("fold"))
        return models.score(model, keyed.filter(F.col("fold") == fold)).select(
            "sample_id", F.lit(fold).alias("fold"), "class", F.lit(kind).alias("model"), "prediction", "probability")

    tasks = [(kind, fold) for kind in KINDS for fold in range(sampling.N_FOLDS)]
    with ThreadPoolExecutor(tuning.DEFAULT_PARALLELISM) as pool:
        parts = list(pool.map(scored, tasks))
    return compare_models(persist.write_table(spark, reduce(DataFrame.unionByName, parts), "model_comparison"))


def external_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both untuned pipelines, trained on every labelled sample of the study, score
    the labelled samples that only the wide matrices hold.

    Genes that a new sample lacks count as 0, missing values get the training
    mean. Accuracy, balanced accuracy and confusion counts of each model are
    written as a table."""
    s = study(spark, data_dir)
    classes = sorted(r["class"] for r in s.codes.select("class").collect())
    if classes != [0, 1]:
        raise ValueError(f"expected the classes 0 and 1, found {classes}")
    cohort = (s.wide_cells.select("sample_id").distinct().join(s.labels.select("sample_id", "class"), "sample_id")
              .join(s.labelled.select("sample_id"), "sample_id", "left_anti"))
    rows = prepare.model_vectors(s.matrix_samples.join(cohort.select("sample_id"), "sample_id", "left_semi"),
                                 cohort, s.dictionary, s.n_features)
    parts = [models.score(modelling.fit_pipeline(s, kind, modelling.UNTUNED[kind], s.model_vectors), rows)
             .select(F.lit(kind).alias("model"), "sample_id", "class", "prediction", "probability") for kind in KINDS]
    scores = persist.write_table(spark, reduce(DataFrame.unionByName, parts), "external_validation", "scores")
    reports = [modelling.holdout_report(scores.filter(F.col("model") == kind), classes)
               .withColumn("model", F.lit(kind)) for kind in KINDS]
    persist.write_table(spark, reduce(DataFrame.unionByName, reports), "external_validation", "report")
    return scores


def agreement(rankings: dict[str, DataFrame], genes: DataFrame) -> DataFrame:
    """One row per gene on any of the named rankings (rank, feature_id): its symbol
    from ``genes``, its rank on each list, and the number of lists it is on."""
    listed = reduce(DataFrame.unionByName, [
        r.select("feature_id", F.lit(name).alias("list"), F.col("rank").cast("int")) for name, r in rankings.items()])
    ranks = listed.groupBy("feature_id").agg(
        *[F.max(F.when(F.col("list") == name, F.col("rank"))).alias(f"{name}_rank") for name in rankings],
        F.count(F.lit(1)).cast("int").alias("n_lists"))
    symbols = genes.groupBy(F.col("gene_id").alias("feature_id")).agg(F.min("symbol").alias("symbol"))
    return ranks.join(symbols, "feature_id", "left").select(
        "feature_id", "symbol", *[f"{name}_rank" for name in rankings], "n_lists")


def gene_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes among the first twenty by ANOVA, by the importance that the untuned
    forest or boosted model gives them, or by Shapley attribution."""
    s = study(spark, data_dir)
    forest, boosted = (modelling.untuned_model(spark, data_dir, kind) for kind in KINDS)
    attributions = modelling.attributions_of(s, boosted)
    k = modelling.TOP_K

    def top(importances: DataFrame) -> DataFrame:
        return modelling.rank_top(importances.filter(F.col("importance") > 0), "importance", k)

    return agreement({
        "anova": selection.feature_ranking(spark, data_dir).filter(F.col("rank") <= k),
        "forest": top(explain.forest_importances(forest["model"], forest["feature_names"])),
        "boosted": top(modelling.split_gains_of(spark, boosted)),
        "shap": explain.top_by_mean_abs(attributions, s.labelled.count(), k).filter(F.col("mean_abs") > 0),
    }, s.table("genes", ["gene_id", "symbol"]))
