"""Model jobs of the case/control study: holdout fits and reports, importances,
cross-validation, grid search, nested cross-validation, saved-model reuse,
curves from refitted folds, scoring of new samples and tree explanations.

Every public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a DataFrame. Tuned models are found through the newest complete
saved search of the same input (see :mod:`exprlab.sources.persist`); when none
exists the search is run and saved first, so each input is tuned once.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.operators import curves, explain, metrics, models, prepare, sampling, tuning
from exprlab.plans.study import StudyData, study
from exprlab.session import mark_complete, new_run_folder
from exprlab.sources import persist
from exprlab.sources.journal import FitJournal

GRIDS = {"forest": tuning.FOREST_GRID, "boosted": tuning.BOOSTED_GRID}
UNTUNED = {"forest": tuning.FOREST_UNTUNED, "boosted": tuning.BOOSTED_UNTUNED}
# Baselines of the study: the forest uses every kept gene, the boosted model
# the top quarter by ANOVA.
BASELINE = {"forest": {"select__percentile": models.ALL_GENES},
            "boosted": {"select__percentile": 25}}
TOP_K = 20

_SEARCH_LOCK = threading.Lock()
# Searches finished in this process, by (context, input and grid key, kind).
_SEARCHES: dict[tuple, str] = {}


# Rows ------------------------------------------------------------------------

def _split_rows(s: StudyData, split: str) -> DataFrame:
    ids = s.holdout.filter(F.col("split") == split).select("sample_id")
    return s.model_vectors.join(F.broadcast(ids), "sample_id", "left_semi")


def _classes(s: StudyData) -> list[int]:
    return sorted(r["class"] for r in s.codes.select("class").collect())


def fit_pipeline(s: StudyData, kind: str, params: dict, rows: DataFrame):
    return models.fit(tuning.pipeline_for(kind, params, s.feature_names), rows)


def _holdout_scores(s: StudyData, kind: str, params: dict) -> DataFrame:
    model = fit_pipeline(s, kind, params, _split_rows(s, "train"))
    return models.score(model, _split_rows(s, "test"))


def forest_fit(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Class-weighted random forest on all kept genes of the training split,
    scored on the test split: (sample_id, class, prediction, probability)."""
    s = study(spark, data_dir)
    return _holdout_scores(s, "forest", {**BASELINE["forest"], **(params or {})})


def boosted_fit(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Boosted trees with a positive-class weight on the training split's top
    quarter of genes, scored on the test split."""
    s = study(spark, data_dir)
    return _holdout_scores(s, "boosted", {**BASELINE["boosted"], **(params or {})})


def holdout_report(scored: DataFrame, classes: list[int]) -> DataFrame:
    """One table of metric, report and confusion rows for a scored test split."""
    acc = metrics.accuracy(scored, by=()).select(F.col("accuracy").alias("v"))
    bal = metrics.balanced_accuracy(scored, by=()).select(F.col("balanced_accuracy").alias("v"))
    d, i, s_, b = "double", "int", "string", "bigint"

    def metric(df, name):
        return df.select(F.lit("metric").alias("kind"), F.lit(name).alias("row"),
                         F.col("v").alias("value"), F.lit(None).cast(d).alias("precision"),
                         F.lit(None).cast(d).alias("recall"), F.lit(None).cast(d).alias("f1"),
                         F.lit(None).cast(b).alias("support"), F.lit(None).cast(i).alias("true_class"),
                         F.lit(None).cast(i).alias("predicted_class"), F.lit(None).cast(b).alias("n"))
    report = metrics.classification_report(scored, classes, by=()).select(
        F.lit("report").alias("kind"), "row", F.lit(None).cast(d).alias("value"),
        "precision", "recall", "f1", "support", F.lit(None).cast(i).alias("true_class"),
        F.lit(None).cast(i).alias("predicted_class"), F.lit(None).cast(b).alias("n"))
    confusion = metrics.confusion_counts(scored, classes, by=()).select(
        F.lit("confusion").alias("kind"), F.lit(None).cast(s_).alias("row"),
        F.lit(None).cast(d).alias("value"), F.lit(None).cast(d).alias("precision"),
        F.lit(None).cast(d).alias("recall"), F.lit(None).cast(d).alias("f1"),
        F.lit(None).cast(b).alias("support"), "true_class", "predicted_class", "n")
    return (metric(acc, "accuracy").unionByName(metric(bal, "balanced_accuracy"))
            .unionByName(report).unionByName(confusion))


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline forest on the test split: accuracy, balanced accuracy, per-class
    report and confusion counts."""
    s = study(spark, data_dir)
    scored = forest_fit(spark, data_dir).cache()
    return holdout_report(scored, _classes(s))


def boosted_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline boosted model (genes selected at 25 percent) on the test split."""
    s = study(spark, data_dir)
    scored = boosted_fit(spark, data_dir).cache()
    return holdout_report(scored, _classes(s))


def selected_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection (25 percent, training split) and forest fitted as one pipeline:
    (feature_id, f_score, importance) of the genes it uses."""
    s = study(spark, data_dir)
    model = fit_pipeline(s, "forest", tuning.FOREST_UNTUNED, _split_rows(s, "train"))
    sel = models.selector_of(model)
    f_scores = dict(zip(sel.selected_names(), sel.getOrDefault(sel.fScores)))
    imp = explain.forest_importances(model, s.feature_names)
    rows = spark.createDataFrame(list(f_scores.items()), "feature_id string, f_score double")
    return rows.join(imp, "feature_id").select("feature_id", "f_score", "importance")


# Cross-validation and search ----------------------------------------------------

def untuned_cv(spark: SparkSession, data_dir: str, kind: str = "forest") -> DataFrame:
    """Five-fold balanced accuracy of the untuned selection + model pipeline over
    all labelled samples: (fold, n, score, mean, std)."""
    s = study(spark, data_dir)
    rows = tuning.cross_validate(kind, UNTUNED[kind], s.model_vectors, s.folds, s.feature_names)
    df = spark.createDataFrame(rows, "fold int, n bigint, score double")
    return _with_summary(df)


def _with_summary(df: DataFrame) -> DataFrame:
    summary = df.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("std")).first()
    return df.withColumn("mean", F.lit(summary["mean"])).withColumn("std", F.lit(summary["std"]))


def fit_journal(s: StudyData) -> FitJournal | None:
    """Where searches over this input keep their finished fits; none if written tables are not to be reused."""
    return FitJournal(s.spark, f"{s.workspace}/journals/{s.fingerprint}", s.fingerprint) if s.reuse_written else None


def tuned_search(spark: SparkSession, data_dir: str, kind: str = "forest",
                 grid: dict | None = None) -> dict:
    """The saved grid search of ``kind`` on the training split, running and saving
    it first when this input has none."""
    s = study(spark, data_dir)
    grid = grid or GRIDS[kind]
    key = f"{s.fingerprint}-{hashlib.md5(repr(sorted(grid.items())).encode()).hexdigest()[:8]}"
    with _SEARCH_LOCK:
        folder = _SEARCHES.get((id(spark.sparkContext), key, kind))
        if folder is None and s.reuse_written:
            folder = persist.search_folder(spark, key, kind)
        if folder is None:
            result = tuning.grid_search(kind, grid, s.model_vectors, s.train_rows(), s.feature_names,
                                        journal=fit_journal(s))
            folder = persist.search_folder(spark, key, kind, new=True)
            persist.save_search(spark, result, folder, s.feature_names, s.codes,
                                tuning.candidates(grid))
        _SEARCHES[(id(spark.sparkContext), key, kind)] = folder
        return persist.load_search(spark, folder)


def untuned_model(spark: SparkSession, data_dir: str, kind: str) -> dict:
    """The untuned pipeline of ``kind`` fitted on the training split, saved and
    read back; same keys as a saved search, without scores."""
    s = study(spark, data_dir)
    folder = new_run_folder(spark, "models", f"untuned_{kind}")
    persist.save_model(spark, fit_pipeline(s, kind, UNTUNED[kind], _split_rows(s, "train")), folder,
                       s.feature_names, s.codes)
    mark_complete(spark, folder)
    model, names, codes = persist.load_model(spark, folder)
    return {"kind": kind, "folder": folder, "model": model, "feature_names": names, "codes": codes}


def _saved_model(spark: SparkSession, data_dir: str, kind: str, tuned: bool) -> dict:
    return (tuned_search if tuned else untuned_model)(spark, data_dir, kind)


def grid_search(spark: SparkSession, data_dir: str, kind: str = "forest",
                grid: dict | None = None) -> DataFrame:
    """(candidate, fold, score) of every candidate of the study's grid, by
    stratified five-fold balanced accuracy on the training split; the winner is
    refitted on the whole training split and saved with all scores."""
    return tuned_search(spark, data_dir, kind, grid)["scores"].select("candidate", "fold", "score")


def best_candidate(spark: SparkSession, data_dir: str, kind: str = "forest",
                   grid: dict | None = None) -> DataFrame:
    """The winning candidate: highest mean fold score, ties to the lowest number."""
    return winner_of(tuned_search(spark, data_dir, kind, grid)["scores"])


def winner_of(scores: DataFrame) -> DataFrame:
    """The row of :func:`best_candidate` from (candidate, fold, score, params_json).

    Scores are added in order of size, so equal score sets have equal means
    whatever folds they come from."""
    total = F.aggregate(F.sort_array(F.collect_list("score")), F.lit(0.0), lambda a, x: a + x)
    means = scores.groupBy("candidate").agg((total / F.count("score")).alias("mean"),
                                            F.first("params_json").alias("params_json"))
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("mean"), "candidate")
    return (means.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("candidate", persist.params_map().alias("params"), "mean"))


def nested_cv(spark: SparkSession, data_dir: str, kind: str = "forest",
              grid: dict | None = None) -> DataFrame:
    """Nested 5 x 5 cross-validation: per outer fold the grid search runs on the
    other folds and its winner is scored on the fold; the outer-fold scores are
    written as a table."""
    s = study(spark, data_dir)
    cands = tuning.candidates(grid or GRIDS[kind])
    rows = tuning.nested_cv(kind, grid or GRIDS[kind], s.model_vectors, s.labelled, s.feature_names, journal=fit_journal(s))
    df = spark.createDataFrame([(o.fold, o.score, o.best, tuning.params_text(cands[o.best])) for o in rows],
                               "fold int, score double, candidate int, params map<string,string>")
    out = _with_summary(df)
    return persist.write_table(spark, out, "nested_cv", kind)


def cv_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the fold scores of the untuned and the
    nested cross-validation of the forest study."""
    untuned = untuned_cv(spark, data_dir).select(F.lit("untuned_cv").alias("source"), "score")
    nested = nested_cv(spark, data_dir).select(F.lit("nested_cv").alias("source"), "score")
    both = untuned.unionByName(nested).withColumn("model", F.lit("forest"))
    return metrics.summarize_scores(both, "score", by=("source", "model")).select(
        "source", "model", "n_folds", "mean", "std")


# Saved models -------------------------------------------------------------------

def forest_importances(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Mean impurity-decrease importance of each gene the tuned forest saw."""
    saved = _saved_model(spark, data_dir, "forest", tuned)
    return explain.forest_importances(saved["model"], saved["feature_names"])


def _boosted_nodes(spark: SparkSession, saved: dict) -> DataFrame:
    return explain.node_table(spark, f"{saved['folder']}/model", len(saved["model"].stages) - 1)


def split_gains_of(spark: SparkSession, saved: dict) -> DataFrame:
    """Gene importances of a saved boosted model."""
    names = models.selector_of(saved["model"]).selected_names()
    return explain.boosted_importances(_boosted_nodes(spark, saved), names)


def boosted_importances(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Average split gain of each gene the tuned boosted model saw, normalised."""
    return split_gains_of(spark, _saved_model(spark, data_dir, "boosted", tuned))


def rank_top(df: DataFrame, value: str, k: int = TOP_K) -> DataFrame:
    from pyspark.sql import Window
    w = Window.orderBy(F.desc(value), "feature_id")
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("rank", "feature_id", value))


def top_features(spark: SparkSession, data_dir: str, model: str = "forest",
                 tuned: bool = True) -> DataFrame:
    """The twenty most important genes of the tuned model, largest first,
    written as a table."""
    imp = (forest_importances(spark, data_dir, tuned) if model == "forest"
           else boosted_importances(spark, data_dir, tuned).select("feature_id", "importance"))
    return persist.write_table(spark, rank_top(imp, "importance"), "top_features", model)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the baseline forest pipeline with its gene dictionary and label codes,
    load it in a new session and compare test-split probabilities."""
    s = study(spark, data_dir)
    model = fit_pipeline(s, "forest", BASELINE["forest"], _split_rows(s, "train"))
    test = _split_rows(s, "test")
    before = models.score(model, test).select("sample_id", F.col("probability").alias("probability_before"))
    folder = new_run_folder(spark, "models", "forest")
    persist.save_model(spark, model, folder, s.feature_names, s.codes)
    mark_complete(spark, folder)
    other = spark.newSession()
    loaded, _, _ = persist.load_model(other, folder)
    after = models.score(loaded, test).select(
        "sample_id", F.col("probability").alias("probability_after"))
    return (before.join(after, "sample_id")
            .withColumn("same", F.col("probability_before") == F.col("probability_after")))


def refit_saved_params(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Fit a fresh pipeline with the saved tuned forest's parameters on the
    training split; (name, value) of the parameters used, equal to the saved
    ones. The new model is saved beside the search, which stays unchanged."""
    s = study(spark, data_dir)
    saved = _saved_model(spark, data_dir, "forest", tuned)
    params = _saved_params(saved)
    model = fit_pipeline(s, "forest", params, _split_rows(s, "train"))
    folder = new_run_folder(spark, "models", "refit")
    persist.save_model(spark, model, folder, s.feature_names, s.codes)
    mark_complete(spark, folder)
    return spark.createDataFrame(sorted(tuning.params_text(params).items()), "name string, value string")


def _saved_params(saved: dict) -> dict:
    """Study-named parameters read back from the saved pipeline's own stages."""
    model = saved["model"]
    sel, learner = models.selector_of(model), models.learner_of(model)
    if saved["kind"] == "forest":
        return {"select__percentile": sel.getPercentile(),
                "rf__n_estimators": learner.getNumTrees, "rf__max_depth": learner.getOrDefault("maxDepth"),
                "rf__max_features": learner.getOrDefault("featureSubsetStrategy"),
                "rf__min_samples_leaf": learner.getOrDefault("minInstancesPerNode"),
                "rf__bootstrap": learner.getOrDefault("bootstrap"), "rf__class_weight": "balanced"}
    return {"select__percentile": sel.getPercentile(),
            "xgb__n_estimators": learner.getOrDefault("maxIter"),
            "xgb__learning_rate": learner.getOrDefault("stepSize"),
            "xgb__max_depth": learner.getOrDefault("maxDepth"),
            "xgb__subsample": learner.getOrDefault("subsamplingRate"),
            "xgb__colsample_bytree": 1.0 if learner.getOrDefault("featureSubsetStrategy") == "all"
            else float(learner.getOrDefault("featureSubsetStrategy"))}


def search_roundtrip(spark: SparkSession, data_dir: str, kind: str = "forest", grid: dict | None = None) -> DataFrame:
    """Save a finished grid search and restore it in a new session: per candidate the
    mean fold score before and after, and the winner flag.

    The job fails if the restored pipeline scores the test split otherwise than the
    fitted one did."""
    s = study(spark, data_dir)
    grid = grid or GRIDS[kind]
    result = tuning.grid_search(kind, grid, s.model_vectors, s.train_rows(), s.feature_names, journal=fit_journal(s))
    test = _split_rows(s, "test")
    before = {r["sample_id"]: r["probability"] for r in models.score(result.model, test).collect()}
    folder = new_run_folder(spark, "searches", "roundtrip", kind)
    persist.save_search(spark, result, folder, s.feature_names, s.codes, tuning.candidates(grid))
    restored = persist.load_search(spark.newSession(), folder)
    after = {r["sample_id"]: r["probability"] for r in models.score(restored["model"], test).collect()}
    if after != before:
        raise ValueError("the restored pipeline does not predict as before")
    means = tuning.mean_scores([tuple(r) for r in restored["scores"].select("candidate", "fold", "score").collect()])
    return spark.createDataFrame(
        [(c, mean, means.get(c), c == restored["best"]) for c, mean in sorted(tuning.mean_scores(result.scores).items())],
        "candidate int, mean_before double, mean_after double, is_best boolean")


def resumed_search(spark: SparkSession, data_dir: str, kind: str = "forest", grid: dict | None = None) -> DataFrame:
    """Stop a grid search when half of its fits are stored, and continue it in a new session.

    Per candidate: the folds scored before and after the stop, the mean score, and
    whether it won. The winner is refitted on the training split and saved."""
    s = study(spark, data_dir)
    grid = grid or GRIDS[kind]
    cands = tuning.candidates(grid)
    folder = new_run_folder(spark, "journals", "resumed")

    def search(session: SparkSession, most_fits: int | None = None):
        return tuning.grid_search(kind, grid, s.model_vectors, s.train_rows(), s.feature_names, most_fits=most_fits,
                                  journal=FitJournal(session, folder, s.fingerprint))

    try:
        search(spark, (len(cands) * tuning.N_FOLDS + 1) // 2)
    except tuning.SearchPaused:
        pass
    other = spark.newSession()
    stored = FitJournal(other, folder, s.fingerprint)
    folds = sampling.stratified_folds(s.train_rows())
    digest, scores = stored.fold_keys(folds), stored.scores()
    before = [sum(stored.key(kind, {**c, "fixed_weight": None}, digest, f) in scores for f in range(tuning.N_FOLDS))
              for c in cands]
    result = search(other)
    saved = new_run_folder(spark, "searches", "resumed", kind)
    persist.save_search(spark, result, saved, s.feature_names, s.codes, cands)
    means = tuning.mean_scores(result.scores)
    return spark.createDataFrame(
        [(i, n, tuning.N_FOLDS - n, means[i], i == result.best) for i, n in enumerate(before)],
        "candidate int, n_before int, n_after int, mean double, is_best boolean")


def out_of_fold_scores(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Every labelled sample scored by a pipeline with the tuned forest's
    parameters refitted without its fold (optimistic for training samples, as
    the parameters were tuned on them)."""
    s = study(spark, data_dir)
    params = _saved_params(_saved_model(spark, data_dir, "forest", tuned))
    keyed = s.model_vectors.join(F.broadcast(s.folds.select("sample_id", "fold")), "sample_id")
    parts = []
    for f in range(sampling.N_FOLDS):
        model = fit_pipeline(s, "forest", params, keyed.filter(F.col("fold") != f).drop("fold"))
        parts.append(models.score(model, keyed.filter(F.col("fold") == f))
                     .withColumn("fold", F.lit(f)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return persist.write_table(spark, out.select("sample_id", "fold", "class",
                                                 F.col("probability").alias("score")),
                               "out_of_fold_scores")


def cv_curve_study(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Mean ROC and precision-recall curves with one-deviation bands, from the
    tuned forest refitted in five stratified folds, with mean and deviation of
    the fold AUC and average precision."""
    scored = out_of_fold_scores(spark, data_dir, tuned)
    roc = curves.roc_band(curves.roc_grid(curves.roc_points(scored)))
    pr = curves.pr_band(curves.pr_grid(curves.pr_points(scored)))
    auc = curves.roc_auc(scored).filter(F.col("auc").isNotNull()).agg(
        F.avg("auc").alias("m"), F.stddev_pop("auc").alias("s")).first()
    ap = curves.average_precision(scored).filter(F.col("ap").isNotNull()).agg(
        F.avg("ap").alias("m"), F.stddev_pop("ap").alias("s")).first()
    cols = ["grid_idx", "x", "mean", "std", "lower", "upper"]
    r = roc.withColumnRenamed("fpr", "x").select(F.lit("roc").alias("curve"), *cols,
                                                 F.lit(auc["m"]).alias("area_mean"),
                                                 F.lit(auc["s"]).alias("area_std"))
    p = pr.withColumnRenamed("recall", "x").select(F.lit("pr").alias("curve"), *cols,
                                                   F.lit(ap["m"]).alias("area_mean"),
                                                   F.lit(ap["s"]).alias("area_std"))
    return r.unionByName(p)


# New samples ---------------------------------------------------------------------

def _new_sample_rows(spark: SparkSession, data_dir: str, saved: dict) -> DataFrame:
    """Wide-matrix samples as model vectors over the saved model's dictionary,
    with a flag for samples missing a value of a gene the model uses."""
    s = study(spark, data_dir)
    names = saved["feature_names"]
    dictionary = spark.createDataFrame(list(enumerate(names)), "feature_pos int, feature_id string")
    samples = s.wide_cells.select("sample_id").distinct()
    aligned = prepare.align_features(s.matrix_samples, samples, dictionary, len(names))
    vectors = prepare.model_vectors(aligned, samples.withColumn("class", F.lit(None).cast("int")),
                                    dictionary, len(names)).drop("class")
    used = models.selector_of(saved["model"]).selected()
    missing = F.exists(F.array(*[F.element_at("features", i + 1) for i in used]) if used
                       else F.array().cast("array<double>"), lambda v: F.isnan(v))
    return vectors.withColumn("has_missing", missing)


def _predict_new(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    saved = _saved_model(spark, data_dir, "forest", tuned)
    rows = _new_sample_rows(spark, data_dir, saved).cache()
    unscored = rows.filter("has_missing").select("sample_id")
    persist.write_table(spark, unscored.withColumn("reason", F.lit("missing value")),
                        "unscored_samples")
    scored = models.score(saved["model"], rows.filter(~F.col("has_missing")))
    out = rows.select("sample_id").join(scored, "sample_id", "left")
    return out.join(saved["codes"].select(F.col("class").alias("prediction"), "label"),
                    "prediction", "left")


def predict_labels(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Predicted class of every wide-matrix sample under the saved tuned forest;
    samples missing a value the model needs are not scored and are reported."""
    return _predict_new(spark, data_dir, tuned).select("sample_id", "prediction", "label")


def predict_probability(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Probability of class 1 for every wide-matrix sample under the saved tuned
    forest (null for samples that could not be scored)."""
    return _predict_new(spark, data_dir, tuned).select("sample_id", "probability")


# Explanations ---------------------------------------------------------------------

def attributions_of(s: StudyData, saved: dict) -> DataFrame:
    """Shapley values of a saved boosted model for every labelled sample."""
    model = saved["model"]
    nodes = _boosted_nodes(s.spark, saved).toPandas()
    paths = explain.leaf_paths(nodes, list(models.learner_of(model).treeWeights))
    return explain.tree_shap(model.stages[0].transform(s.model_vectors), paths,
                             models.selector_of(model).selected_names())


def _shap(spark: SparkSession, data_dir: str, tuned: bool = True):
    s = study(spark, data_dir)
    saved = _saved_model(spark, data_dir, "boosted", tuned)
    return s, models.selector_of(saved["model"]), attributions_of(s, saved)


def tree_shap(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Path-dependent tree Shapley values of the saved tuned boosted model for
    every labelled sample, in log-odds, after the model's own gene selection."""
    return _shap(spark, data_dir, tuned)[2]


def _top_shap(spark: SparkSession, data_dir: str, tuned: bool = True) -> tuple[DataFrame, list[str]]:
    s, sel, shap = _shap(spark, data_dir, tuned)
    n = s.labelled.count()
    names = sel.selected_names()
    zeros = spark.createDataFrame([(f, 0.0) for f in names], "feature_id string, phi double")
    shap = shap.select("feature_id", "phi").unionByName(zeros)
    return explain.top_by_mean_abs(shap, n, TOP_K), names


def top_shap(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """The twenty genes of largest mean absolute attribution."""
    return _top_shap(spark, data_dir, tuned)[0]


def shap_study(spark: SparkSession, data_dir: str, tuned: bool = True) -> DataFrame:
    """Top genes of the saved tuned boosted model by mean absolute Shapley value,
    with their display names."""
    top, _ = _top_shap(spark, data_dir, tuned)
    from exprlab.functions.columns import display_name
    return top.select("rank", "feature_id", display_name("feature_id").alias("display_name"),
                      "mean_abs")


# Whole studies -----------------------------------------------------------------------

def run_study(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Baseline, untuned CV, grid search, tuned report, top genes, nested CV."""
    s = study(spark, data_dir)
    rows = []
    base = _holdout_scores(s, kind, BASELINE[kind]).cache()
    rows += _holdout_metrics("baseline", base)
    cv = tuning.cross_validate(kind, UNTUNED[kind], s.model_vectors, s.folds, s.feature_names)
    rows += _cv_metrics("cv_untuned", [sc for _, _, sc in cv])
    saved = tuned_search(spark, data_dir, kind)
    tuned = models.score(saved["model"], _split_rows(s, "test")).cache()
    rows += _holdout_metrics("tuned", tuned)
    top_features(spark, data_dir, kind)
    nested = nested_cv(spark, data_dir, kind)
    rows += _cv_metrics("nested_cv", [r["score"] for r in nested.collect()])
    out = spark.createDataFrame(rows, "stage string, metric string, value double")
    return persist.write_table(spark, out, "studies", kind)


def _holdout_metrics(stage: str, scored: DataFrame) -> list[tuple[str, str, float]]:
    acc = metrics.accuracy(scored, by=()).first()["accuracy"]
    bal = metrics.balanced_accuracy(scored, by=()).first()["balanced_accuracy"]
    return [(stage, "accuracy", float(acc)), (stage, "balanced_accuracy", float(bal))]


def _cv_metrics(stage: str, scores: list[float]) -> list[tuple[str, str, float]]:
    import statistics
    return [(stage, "mean", float(statistics.fmean(scores))),
            (stage, "std", float(statistics.pstdev(scores)))]


def forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full random-forest case/control study as (stage, metric, value)."""
    return run_study(spark, data_dir, "forest")


def boosted_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full boosted-tree case/control study as (stage, metric, value)."""
    return run_study(spark, data_dir, "boosted")
