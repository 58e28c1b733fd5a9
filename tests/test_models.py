"""Model pipelines on a small made-up data set with one planted informative gene."""

import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from exprlab.operators import explain, models, sampling, tuning

N_SAMPLES, N_GENES, PLANTED = 80, 24, 7
NAMES = [f"gene{i:02d}" for i in range(N_GENES)]


@pytest.fixture(scope="module")
def vectors(spark):
    # Made-up log values; gene 7 separates the classes, one cell is missing.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(N_SAMPLES):
        cls = i % 2
        x = rng.normal(2.0, 1.0, N_GENES)
        x[PLANTED] += 3.0 * cls
        if i == 5:
            x[2] = float("nan")
        rows.append((f"S{i:03d}", cls, [float(v) for v in x]))
    return spark.createDataFrame(rows, "sample_id string, class int, features array<double>").cache()


def test_planted_gene_ranks_first(vectors):
    model = models.study_pipeline("forest", 25, {"numTrees": 30, "maxDepth": 5}, NAMES) \
        .fit(models.fit_rows(vectors))
    sel = models.selector_of(model)
    assert PLANTED in sel.selected() and len(sel.selected()) == N_GENES // 4
    imp = {r["feature_id"]: r["importance"] for r in explain.forest_importances(model, NAMES).collect()}
    assert max(imp, key=imp.get) == NAMES[PLANTED]
    assert sum(imp.values()) == pytest.approx(1.0)
    scored = models.score(model, vectors)
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def counted(spark, vectors):
    """The vectors, and a counter of how often one of them was computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(sample_id):
        seen.add(1)
        return sample_id
    return vectors.withColumn("sample_id", F.udf(count, "string").asNondeterministic()("sample_id")), seen


def test_fit_computes_its_rows_once(spark, vectors):
    rows, seen = counted(spark, vectors)
    pipeline = models.study_pipeline("forest", 25, {"numTrees": 5}, NAMES)
    model = models.fit(pipeline, rows)
    assert seen.value <= 2 * N_SAMPLES  # once to measure them, once to lay them out
    plain = pipeline.fit(models.fit_rows(vectors))
    assert sorted(models.score(model, vectors).collect()) == sorted(models.score(plain, vectors).collect())


def test_only_selected_genes_are_laid_out_for_a_learner(spark, vectors, monkeypatch):
    pipeline = models.study_pipeline("forest", 25, {"numTrees": 5}, NAMES)
    in_one = sorted(models.score(models.fit(pipeline, vectors), vectors).collect())
    # Room for a quarter of the genes: the learner still gets one partition.
    monkeypatch.setattr(models, "CELLS_PER_FIT_PARTITION", N_SAMPLES * N_GENES // 4)
    assert models.fit_partitions(N_SAMPLES * N_GENES) > 1
    assert sorted(models.score(models.fit(pipeline, vectors.repartition(3)), vectors).collect()) == in_one


def test_folds_and_percentiles_share_their_rows(spark, vectors):
    folds = sampling.stratified_folds(vectors.select("sample_id", "class"))
    selectors = tuning._fold_selectors(vectors, folds, [25, 50], NAMES)
    rows, seen = counted(spark, vectors)
    prepared = tuning.prepare_folds(rows, folds, list(range(5)), [25, 50], selectors, 0, "balanced")
    assert all(d.train.count() + d.valid.count() == N_SAMPLES for d in prepared.values())
    tuning.release(prepared)
    assert seen.value == N_SAMPLES


def test_reloaded_pipeline_predicts_the_same(vectors):
    model = models.study_pipeline("forest", 50, {"numTrees": 10}, NAMES).fit(models.fit_rows(vectors))
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().save(path)
    again = PipelineModel.load(path)
    lazy = models.load_pipeline(path)
    a = sorted(models.score(model, vectors).collect())
    b = sorted(models.score(again, vectors).collect())
    assert a == b
    assert isinstance(models.learner_of(lazy), models.ForestModel)
    assert sorted(models.score(lazy, vectors).collect()) == a
    assert models.selector_of(lazy).selected() == models.selector_of(model).selected()
    assert models.selector_of(again).selected() == models.selector_of(model).selected()


def test_boosted_attributions_add_up(spark, vectors):
    model = models.study_pipeline("boosted", 50, {"maxIter": 8, "maxDepth": 3}, NAMES) \
        .fit(models.fit_rows(vectors))
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.write().save(path)
    nodes = explain.node_table(spark, path, 2).toPandas()
    paths = explain.leaf_paths(nodes, list(models.learner_of(model).treeWeights))
    selected = model.stages[0].transform(vectors)
    names = models.selector_of(model).selected_names()
    shap = explain.tree_shap(selected, paths, names)
    total = shap.groupBy("sample_id").agg(F.sum("phi").alias("s"), F.first("base").alias("b"))
    logodds = model.transform(vectors).select(
        "sample_id", (2 * vector_to_array("rawPrediction")[1]).alias("lo"))
    worst = total.join(logodds, "sample_id").select(
        F.max(F.abs(F.col("s") + F.col("b") - F.col("lo")))).first()[0]
    assert worst < 1e-6
    unused = set(names) - {r["feature_id"] for r in shap.select("feature_id").distinct().collect()}
    assert all(n in names for n in unused)
    lazy = models.load_pipeline(path)
    assert isinstance(models.learner_of(lazy), models.BoostedModel)
    assert sorted(models.score(lazy, vectors).collect()) == sorted(models.score(model, vectors).collect())


def test_fold_selection_ignores_held_out_labels(vectors):
    folds = sampling.stratified_folds(vectors.select("sample_id", "class"))
    base = tuning._fold_selectors(vectors, folds, [25], NAMES)
    flipped_vectors = vectors.join(folds.select("sample_id", "fold"), "sample_id").withColumn(
        "class", F.when(F.col("fold") == 0, 1 - F.col("class")).otherwise(F.col("class"))).drop("fold")
    flipped_folds = folds.withColumn(
        "class", F.when(F.col("fold") == 0, 1 - F.col("class")).otherwise(F.col("class")))
    again = tuning._fold_selectors(flipped_vectors, flipped_folds, [25], NAMES)
    assert again[(0, 0, 25)].selected() == base[(0, 0, 25)].selected()
    assert again[(0, 0, 25)].getOrDefault("fillValues") == base[(0, 0, 25)].getOrDefault("fillValues")


def test_candidate_numbering():
    cands = tuning.candidates(tuning.FOREST_GRID)
    assert len(cands) == 216 and len(tuning.candidates(tuning.BOOSTED_GRID)) == 128
    assert cands[0]["select__percentile"] == 20 and cands[1]["select__percentile"] == 25
    assert tuning.best_candidate([(0, 0, 0.5), (1, 0, 0.7), (2, 0, 0.7)]) == (1, 0.7)


def test_cross_validation_scores_each_fold(vectors):
    folds = sampling.stratified_folds(vectors.select("sample_id", "class"))
    rows = tuning.cross_validate("forest", {"select__percentile": 25, "rf__n_estimators": 10},
                                 vectors, folds, NAMES)
    assert [f for f, _, _ in rows] == [0, 1, 2, 3, 4]
    assert sum(n for _, n, _ in rows) == N_SAMPLES
    assert all(0.0 <= s <= 1.0 for _, _, s in rows)


def _fold_rows(vectors):
    rows = models.fit_rows(vectors)
    sm = models.AnovaSelector(percentile=100, featureNames=NAMES).fit(rows)
    return models.ClassWeighter(mode="positive").fit(rows).transform(sm.transform(rows))


def _probabilities(model, rows):
    return [r["p"] for r in model.transform(rows).select(
        "sample_id", vector_to_array("probability")[1].alias("p")).orderBy("sample_id").collect()]


def test_boosted_head_equals_shorter_fit(vectors):
    rows = _fold_rows(vectors)
    params = {"maxDepth": 2, "stepSize": 0.3, "subsamplingRate": 0.7, "featureSubsetStrategy": "0.5"}
    short = models.boosted({**params, "maxIter": 3}).fit(rows)
    long = models.boosted({**params, "maxIter": 7}).fit(rows)
    head = tuning.leading_rounds(long, 3)
    assert head.getNumTrees == 3
    assert _probabilities(head, rows) == _probabilities(short, rows)


def test_each_forest_size_is_fitted(vectors):
    folds = sampling.stratified_folds(vectors.select("sample_id", "class"))
    cands = [{"select__percentile": 50, "rf__max_depth": 3, "rf__n_estimators": n} for n in (2, 9)]
    together = tuning.evaluate_grid("forest", cands, vectors, folds, NAMES)
    for i, cand in enumerate(cands):
        alone = tuning.cross_validate("forest", cand, vectors, folds, NAMES)
        assert [(f, s) for c, f, s in together if c == i] == [(f, s) for f, _, s in alone]


def test_boosted_sizes_share_a_fit(vectors):
    folds = sampling.stratified_folds(vectors.select("sample_id", "class"), k=2)
    cands = [{"select__percentile": 50, "xgb__max_depth": 2, "xgb__n_estimators": n} for n in (1, 4)]
    together = tuning.evaluate_grid("boosted", cands, vectors, folds, NAMES)
    for i, cand in enumerate(cands):
        alone = tuning.cross_validate("boosted", cand, vectors, folds, NAMES)
        assert [(f, s) for c, f, s in together if c == i] == [(f, s) for f, _, s in alone]


def _flipped(rows, folds, fold):
    held = folds.filter(F.col("fold") == fold).select("sample_id", F.lit(1).alias("held"))
    return (rows.join(held, "sample_id", "left")
            .withColumn("class", F.when(F.col("held") == 1, 1 - F.col("class")).otherwise(F.col("class"))).drop("held"))


def test_nested_winner_ignores_the_outer_fold(vectors):
    grid = {"select__percentile": [20, 50], "rf__n_estimators": [3], "rf__max_depth": [3]}
    samples = vectors.select("sample_id", "class")
    found = tuning.nested_cv("forest", grid, vectors, samples, NAMES, outer=2, inner=2)
    assert [(o.fold, o.n, sorted(o.means)) for o in found] == [(0, 40, [0, 1]), (1, 40, [0, 1])]
    # The folds stay as they are; only the classes of fold 0 are exchanged (both have 20 of each).
    folds = sampling.stratified_folds(samples, 2).checkpoint()
    keep = sampling.stratified_folds

    def same_folds(rows, k, seed, least=None):
        return folds.join(_flipped(samples, folds, 0).withColumnRenamed("class", "c"), "sample_id").select(
            "sample_id", F.col("c").alias("class"), "fold") if least is None else keep(rows, k, seed, least)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sampling, "stratified_folds", same_folds)
        again = tuning.nested_cv("forest", grid, _flipped(vectors, folds, 0), samples, NAMES, outer=2, inner=2)
    assert (again[0].means, again[0].best) == (found[0].means, found[0].best)
    assert again[0].score == pytest.approx(1 - found[0].score)
