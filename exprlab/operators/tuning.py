"""Cross-validation, grid search and nested cross-validation of study pipelines.

Work shared across candidates is done once: for each fold, one Spark job scores
every gene by ANOVA on the fold's training rows and applies the percentile rule
at every percentile of the grid; the selected, filled and weighted training and
validation rows are cached once per (fold, percentile). Candidate fits then run
concurrently from a thread pool, each an ordinary distributed MLlib fit, the
way ``CrossValidator(parallelism=...)`` runs them. Boosted candidates that differ
only in the number of rounds share one fit of the longest per fold, whose leading
rounds are the shorter models (see :func:`leading_rounds`); every forest is fitted.
Only fold scores, selections and models come back to the driver.

Parameter grids use the study's parameter names (``select__percentile``,
``rf__max_depth``, ``xgb__learning_rate`` ...). Candidates are numbered with the
names sorted and the last name varying fastest.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.operators import metrics, models, sampling, selection as sel
from exprlab.sources.journal import FitJournal

# The study's grids: every combination is one candidate (216 and 128).
FOREST_GRID = {
    "select__percentile": [20, 25, 45, 50],
    "rf__n_estimators": [100, 300, 500],
    "rf__max_depth": [5, 10, 20],
    "rf__max_features": ["sqrt", "log2"],
    "rf__min_samples_leaf": [1, 2, 4],
    "rf__bootstrap": [True],
    "rf__class_weight": ["balanced"],
}
BOOSTED_GRID = {
    "select__percentile": [20, 25, 45, 50],
    "xgb__n_estimators": [100, 300],
    "xgb__learning_rate": [0.01, 0.1],
    "xgb__max_depth": [3, 6],
    "xgb__subsample": [0.7, 1.0],
    "xgb__colsample_bytree": [0.5, 1.0],
}
# Untuned pipelines of the study, in the same names.
FOREST_UNTUNED = {"select__percentile": 25}
BOOSTED_UNTUNED = {"select__percentile": 25}

DEFAULT_PARALLELISM = 8
N_FOLDS = 5
# The MLlib parameter that sets the number of trees of each learner.
SIZE_PARAM = {"forest": "numTrees", "boosted": "maxIter"}
WEIGHTING = {"forest": "balanced", "boosted": "positive"}
# Stands for no fold: all rows of a search are training rows.
WHOLE = -1


def candidates(grid: dict) -> list[dict]:
    """Every combination of ``grid``; names sorted, the last varying fastest."""
    names = sorted(grid)
    return [dict(zip(names, values)) for values in itertools.product(*(grid[n] for n in names))]


def params_text(params: dict) -> dict[str, str]:
    return {k: str(v) for k, v in params.items()}


def learner_params(kind: str, params: dict) -> tuple[int, dict]:
    """(percentile, MLlib parameters) for study-named parameters."""
    percentile = int(params.get("select__percentile", sel.DEFAULT_PERCENTILE))
    out = {}
    if kind == "forest":
        mapping = {"rf__n_estimators": "numTrees", "rf__max_depth": "maxDepth",
                   "rf__max_features": "featureSubsetStrategy",
                   "rf__min_samples_leaf": "minInstancesPerNode", "rf__bootstrap": "bootstrap"}
        for name, value in params.items():
            if name == "rf__class_weight" and value != "balanced":
                raise ValueError("forests are trained with balanced class weights")
            if name in mapping:
                out[mapping[name]] = 30 if (name == "rf__max_depth" and value is None) else value
    elif kind == "boosted":
        mapping = {"xgb__n_estimators": "maxIter", "xgb__learning_rate": "stepSize",
                   "xgb__max_depth": "maxDepth", "xgb__subsample": "subsamplingRate"}
        for name, value in params.items():
            if name in mapping:
                out[mapping[name]] = value
            elif name == "xgb__colsample_bytree":
                out["featureSubsetStrategy"] = "all" if float(value) >= 1.0 else str(float(value))
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return percentile, out


def pipeline_for(kind: str, params: dict, feature_names: list[str],
                 fixed_weight: float | None = None):
    percentile, mllib = learner_params(kind, params)
    return models.study_pipeline(kind, percentile, mllib, feature_names, fixed_weight)


@dataclass
class FoldData:
    """Prepared rows of one fold at one percentile, and the cached rows of all genes they come from."""
    train: DataFrame
    valid: DataFrame
    source: DataFrame


@dataclass
class SearchResult:
    kind: str
    grid: dict
    scores: list[tuple[int, int, float]] = field(default_factory=list)  # candidate, fold, score
    best: int | None = None
    best_params: dict | None = None
    best_mean: float | None = None
    model: PipelineModel | None = None


def _fold_selectors(vectors: DataFrame, folds: DataFrame, percentiles: list[int],
                    feature_names: list[str]) -> dict[tuple[int, int, int], models.AnovaSelectorModel]:
    """Selector models for every (search, fold, percentile), fitted on the search's rows
    outside the fold, from one pass over the non-zero cells for all searches and folds.

    Fold ``WHOLE`` leaves no row out. Folds without a search belong to search 0."""
    folds = folds if "search" in folds.columns else folds.withColumn("search", F.lit(0))
    fold_ids, within = [WHOLE, *sel.fold_ids_of(folds)], ("search",)
    cells = (vectors.select("sample_id", F.posexplode("features").alias("feature_id", "_value")).where("_value <> 0")
             .join(F.broadcast(folds.select("search", "sample_id", "class", "fold")), "sample_id")
             .withColumn("value", F.when(~F.isnan("_value"), F.col("_value"))))
    by_fold = sel.present_moments(cells, ["search", "fold", "feature_id", "class"]).checkpoint()
    moments = sel.outside_moments(by_fold, fold_ids, within).checkpoint()
    sizes = {(r["search"], r["fold"]): r["count"] for r in folds.groupBy("search", "fold").count().collect()}
    outside = {(s, f): sum(n for (t, g), n in sizes.items() if t == s and g != f)
               for s in {s for s, _ in sizes} for f in fold_ids}
    # A gene's mean counts its absent cells as zeros and leaves missing values out.
    means = {(r["search"], r["fold"], r["feature_id"]):
             (r["total"] or 0.0) / max(1, outside[r["search"], r["fold"]] - r["missing"])
             for r in moments.groupBy("search", "fold", "feature_id").agg(
                 F.sum(F.col("_np") * F.col("_avg")).alias("total"), F.sum("_nnull").alias("missing")).collect()}
    n_features = len(feature_names)
    real = [p for p in percentiles if p < models.ALL_GENES]
    kept: dict[tuple[int, int, int], list[tuple[int, float]]] = {}
    if real:
        # Genes that are zero in all training rows have no moments, but count as genes.
        sets = F.array(*[F.struct(F.lit(s).alias("search"), F.lit(f).alias("fold")) for s, f in sorted(outside)])
        genes = vectors.sparkSession.range(n_features).select(F.col("id").cast("int").alias("feature_id"), F.explode(sets).alias("of"))
        scores = genes.select("of.*", "feature_id").join(
            sel.fold_anova_scores(by_fold, folds, within, fold_ids, moments).checkpoint(), ["search", "fold", "feature_id"], "left")
        scores = scores.withColumn("f_score", F.coalesce("f_score", F.lit(float("nan")))).checkpoint()
        for r in sel.percentile_selection(scores, real, ("search", "fold")).collect():
            kept.setdefault((r["search"], r["fold"], r["percentile"]), []).append((r["feature_id"], r["f_score"]))
    out = {}
    for s, f in outside:
        for p in percentiles:
            chosen = (sorted(kept.get((s, f, p), [])) if p < models.ALL_GENES
                      else [(i, float("nan")) for i in range(n_features)])
            idx = [int(i) for i, _ in chosen]
            out[(s, f, p)] = models.AnovaSelectorModel(
                percentile=p, featureNames=feature_names, selectedIndices=idx,
                fillValues=[float(means.get((s, f, i), 0.0)) for i in idx],
                fScores=[float(v) for _, v in chosen])
    return out


def prepare_folds(vectors: DataFrame, folds: DataFrame, fold_ids: list[int], percentiles: list[int],
                  selectors: dict[tuple[int, int, int], models.AnovaSelectorModel], search: int, weighting: str,
                  fixed_weight: float | None = None) -> dict[tuple[int, int], FoldData]:
    """Cached, selected and weighted training and validation rows per (fold, percentile).

    ``folds`` lists the rows of one search. Fold ``WHOLE`` trains on all of them and
    is validated on the vectors that are not in ``folds``."""
    counts = {(r["fold"], r["class"]): r["n"] for r in
              folds.groupBy("fold", "class").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted({c for _, c in counts})
    keyed = (vectors.join(F.broadcast(folds.select("sample_id", "fold")), "sample_id", "left")
             .withColumn("fold", F.coalesce("fold", F.lit(WHOLE))))
    # Shuffled once for all folds and percentiles: without a fold's rows, the layout is
    # the one that the other rows have by themselves.
    layouts: dict[int, DataFrame] = {}
    out = {}
    for f in fold_ids:
        train_counts = {c: sum(n for (g, cc), n in counts.items() if cc == c and g != f) for c in classes}
        train_counts = {c: n for c, n in train_counts.items() if n > 0}
        weights = _weights(train_counts, weighting, fixed_weight)
        wmodel = models.ClassWeighterModel(mode=weighting, classes=sorted(weights),
                                           weights=[weights[c] for c in sorted(weights)])
        n_genes = len(selectors[(search, f, percentiles[0])].getFeatureNames())
        n_cells = sum(train_counts.values()) * n_genes
        parts = models.fit_partitions(n_cells)
        if parts not in layouts:
            layouts[parts] = models.fit_rows(keyed, n_cells).cache()
        train_rows = layouts[parts].filter((F.col("fold") != f) & (F.col("fold") != WHOLE)).drop("fold")
        valid_rows = layouts[parts].filter(F.col("fold") == f).drop("fold")
        for p in percentiles:
            sm = selectors[(search, f, p)]
            out[(f, p)] = FoldData(
                train=wmodel.transform(sm.transform(train_rows)).select(
                    "sample_id", "class", "selected", "weight").cache(),
                valid=sm.transform(valid_rows).select("sample_id", "class", "selected").cache(),
                source=layouts[parts])
    return out


def _weights(counts: dict[int, int], weighting: str, fixed: float | None) -> dict[int, float]:
    if weighting == "balanced":
        n, k = sum(counts.values()), len(counts)
        return {c: n / (k * nc) for c, nc in counts.items()}
    if sorted(counts) != [0, 1]:
        raise ValueError(f"positive-class weights need classes 0 and 1, got {sorted(counts)}")
    return {0: 1.0, 1: float(fixed) if fixed is not None else counts[0] / counts[1]}


def _learner(kind: str, mllib: dict):
    return models.forest(mllib) if kind == "forest" else models.boosted(mllib)


def leading_rounds(model, size: int):
    """The boosted model of the first ``size`` trees of a longer fit.

    Rounds are seeded by their index, so this is exactly the model that a fit of
    ``size`` rounds gives."""
    whole = model._java_obj
    if size == len(whole.trees()):
        return model
    jvm = SparkContext._active_spark_context._jvm
    gateway = SparkContext._active_spark_context._gateway

    def head(array, java_type):
        out = gateway.new_array(java_type, size)
        jvm.java.lang.System.arraycopy(array, 0, out, 0, size)
        return out

    ml = jvm.org.apache.spark.ml
    part = models.BoostedModel(ml.classification.GBTClassificationModel(
        whole.uid(), head(whole.trees(), ml.regression.DecisionTreeRegressionModel),
        head(whole.treeWeights(), jvm.double), whole.numFeatures(), whole.numClasses()))
    part._set(maxIter=size)
    part.setFeaturesCol(model.getFeaturesCol())
    part._transfer_params_to_java()
    return part


def _fit_and_score(kind: str, mllib: dict, sizes: list[int], data: FoldData) -> dict[int, float]:
    """Balanced accuracy on the fold for each number of trees, from one fit of the
    largest and one scoring job."""
    model = _learner(kind, {**mllib, SIZE_PARAM[kind]: max(sizes)}).fit(data.train)
    parts = [(model if size == max(sizes) else leading_rounds(model, size)).transform(data.valid).select(
        F.lit(size).alias("size"), "class", F.col("prediction").cast("int").alias("prediction")) for size in sizes]
    scores = metrics.balanced_accuracy(reduce(DataFrame.unionByName, parts), by=("size",)).collect()
    return {r["size"]: float(r["balanced_accuracy"]) for r in scores}


def release(prepared: dict[tuple[int, int], FoldData]) -> None:
    for d in prepared.values():
        d.train.unpersist()
        d.valid.unpersist()
        d.source.unpersist()


def cross_validate(kind: str, params: dict, vectors: DataFrame, folds: DataFrame,
                   feature_names: list[str], parallelism: int = DEFAULT_PARALLELISM,
                   fixed_weight: float | None = None) -> list[tuple[int, int, float]]:
    """(fold, n, balanced accuracy) for one pipeline: selection, weights and model
    fitted on the other folds, scored on the fold."""
    result = evaluate_grid(kind, [params], vectors, folds, feature_names, parallelism, fixed_weight)
    sizes = {r["fold"]: r["n"] for r in folds.groupBy("fold").count().withColumnRenamed("count", "n").collect()}
    return [(f, sizes[f], s) for _, f, s in sorted(result, key=lambda t: t[1])]


class SearchPaused(Exception):
    """A search has made as many fits as it was allowed; its journal keeps them."""


def evaluate_grid(kind: str, cands: list[dict], vectors: DataFrame, folds: DataFrame,
                  feature_names: list[str], parallelism: int = DEFAULT_PARALLELISM,
                  fixed_weight: float | None = None, journal: FitJournal | None = None, most_fits: int | None = None,
                  selectors: dict | None = None, search: int = 0) -> list[tuple[int, int, float]]:
    """(candidate, fold, balanced accuracy) for every candidate and fold.

    With a ``journal``, fits that it holds are not repeated, and each new one is
    recorded as it ends. ``most_fits`` ends the call with :class:`SearchPaused` once
    so many new scores are recorded and others are open."""
    sizes = [int(learner_params(kind, c)[1].get(SIZE_PARAM[kind], _default_size(kind))) for c in cands]
    fold_ids = sel.fold_ids_of(folds)
    keys = {}
    if journal:
        digest = journal.fold_keys(folds)
        keys = {(ci, f): journal.key(kind, {**cand, "fixed_weight": fixed_weight}, digest, f)
                for ci, cand in enumerate(cands) for f in fold_ids}
    finished = journal.scores() if journal else {}
    scores = [(ci, f, finished[key]) for (ci, f), key in keys.items() if key in finished]
    missing = [(ci, f) for ci in range(len(cands)) for f in fold_ids if keys.get((ci, f)) not in finished]
    wanted = missing[:most_fits]
    # Boosted candidates that differ only in their rounds share one fit per fold.
    groups: dict[tuple, list[int]] = {}
    for ci, f in wanted:
        p, mllib = learner_params(kind, cands[ci])
        mllib.pop(SIZE_PARAM[kind], None)
        alone = sizes[ci] if kind == "forest" else None
        groups.setdefault((f, p, tuple(sorted(mllib.items())), alone), []).append(ci)
    if groups:
        percentiles = sorted({p for _, p, *_ in groups})
        selectors = selectors or _fold_selectors(vectors, folds, percentiles, feature_names)
        prepared = prepare_folds(vectors, folds, sorted({f for f, *_ in groups}), percentiles, selectors, search,
                                 WEIGHTING[kind], fixed_weight)

        def run(task):
            (f, p, rest, _), members = task
            by_size = _fit_and_score(kind, dict(rest), sorted({sizes[ci] for ci in members}), prepared[(f, p)])
            if journal:
                for ci in members:
                    journal.record(keys[ci, f], by_size[sizes[ci]])
            return [(ci, f, by_size[sizes[ci]]) for ci in members]

        try:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                scores += [row for rows in pool.map(run, groups.items()) for row in rows]
        finally:
            release(prepared)
    if len(wanted) < len(missing):
        raise SearchPaused(f"{len(missing) - len(wanted)} of {len(cands) * len(fold_ids)} fits are open")
    return sorted(scores)


def _default_size(kind: str) -> int:
    return (models.FOREST_DEFAULTS if kind == "forest" else models.BOOSTED_DEFAULTS)[SIZE_PARAM[kind]]


def mean_scores(scores: list[tuple[int, int, float]]) -> dict[int, float]:
    """Each candidate's unweighted mean fold score."""
    per: dict[int, list[float]] = {}
    for c, _, s in scores:
        per.setdefault(c, []).append(s)
    # Added in order of size, so equal score sets tie exactly.
    return {c: sum(sorted(v)) / len(v) for c, v in per.items()}


def best_candidate(scores: list[tuple[int, int, float]]) -> tuple[int, float]:
    """Highest unweighted mean fold score; ties go to the lowest candidate."""
    means = mean_scores(scores)
    top = max(means.values())
    winner = min(c for c, m in means.items() if m == top)
    return winner, means[winner]


def grid_search(kind: str, grid: dict, vectors: DataFrame, samples: DataFrame,
                feature_names: list[str], k: int = N_FOLDS, seed: int = sampling.DEFAULT_SEED,
                parallelism: int = DEFAULT_PARALLELISM, refit: bool = True, journal: FitJournal | None = None,
                most_fits: int | None = None) -> SearchResult:
    """Score every candidate by stratified k-fold balanced accuracy on ``samples``
    (sample_id, class), with folds assigned afresh on them, then refit the winner
    on all of ``samples``. See :func:`evaluate_grid` for searches that stop and go on."""
    cands = candidates(grid)
    folds = sampling.stratified_folds(samples, k, seed).cache()
    rows = vectors.join(F.broadcast(samples.select("sample_id")), "sample_id", "left_semi")
    scores = evaluate_grid(kind, cands, rows, folds, feature_names, parallelism, journal=journal, most_fits=most_fits)
    folds.unpersist()
    best, mean = best_candidate(scores)
    result = SearchResult(kind=kind, grid=grid, scores=scores, best=best,
                          best_params=cands[best], best_mean=mean)
    if refit:
        result.model = models.fit(pipeline_for(kind, cands[best], feature_names), rows)
    return result


@dataclass
class OuterFold:
    """What a nested cross-validation found without one outer fold, and its score on it."""
    fold: int
    n: int
    means: dict[int, float]
    best: int
    score: float


def nested_cv(kind: str, grid: dict, vectors: DataFrame, samples: DataFrame,
              feature_names: list[str], outer: int = N_FOLDS, inner: int = N_FOLDS,
              seed: int = sampling.DEFAULT_SEED, parallelism: int = DEFAULT_PARALLELISM,
              journal: FitJournal | None = None) -> list[OuterFold]:
    """One grid search per outer fold, on the other outer folds only (inner folds
    assigned afresh); its winner is refitted there and scored on the outer fold.

    The genes of all inner and outer training sets are selected from moments that
    one pass over the cells gives. An inner class may have fewer samples than folds."""
    cands = candidates(grid)
    outer_folds = sampling.stratified_folds(samples, outer, seed).checkpoint()
    sizes = {r["fold"]: r["count"] for r in outer_folds.groupBy("fold").count().collect()}
    inner_folds = reduce(DataFrame.unionByName, [
        sampling.stratified_folds(outer_folds.filter(F.col("fold") != f), inner, seed, least=1).withColumn("search", F.lit(f))
        for f in sorted(sizes)]).checkpoint()
    rows = vectors.join(F.broadcast(samples.select("sample_id")), "sample_id", "left_semi")
    percentiles = sorted({learner_params(kind, c)[0] for c in cands})
    selectors = _fold_selectors(rows, inner_folds, percentiles, feature_names)

    def without(fold: int) -> OuterFold:
        own = inner_folds.filter(F.col("search") == fold).drop("search")
        scores = evaluate_grid(kind, cands, rows, own, feature_names, parallelism, journal=journal,
                               selectors=selectors, search=fold)
        best, _ = best_candidate(scores)
        percentile, mllib = learner_params(kind, cands[best])
        size = int(mllib.pop(SIZE_PARAM[kind], _default_size(kind)))
        whole = prepare_folds(rows, own, [WHOLE], [percentile], selectors, fold, WEIGHTING[kind])
        score = _fit_and_score(kind, mllib, [size], whole[(WHOLE, percentile)])[size]
        release(whole)
        return OuterFold(fold, sizes[fold], mean_scores(scores), best, score)

    return [without(f) for f in sorted(sizes)]
