"""Operators checked against small hand-made inputs with known answers."""

import math
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from exprlab.functions import shapley_kernel
from exprlab.operators import curves, explain, metrics, models, prepare, sampling, selection as sel
from exprlab.plans import modelling

# Ten samples S01..S10 of a made-up expression matrix (zero cells omitted).
GENES = {
    "g_zero": [0, 0, 0, 0, 0, 0, 0, 0, 0, 0],
    "g_low": [1, 1, 1, 1, 1, 1, 1, 1, 1, 1],
    "g_edge": [3, 3, 0, 0, 0, 0, 0, 0, 0, 0],
    "g_three": [3, 0, 0, 0, 3, 0, 0, 0, 0, 3],
    "g_const": [3, 3, 3, 3, 3, 3, 3, 3, 3, 3],
    "g[a]<b>": [1, 3, 7, 3, 3, 7, 15, 7, 3, 1],
    "g_flat": [1, 7, 1, 7, 1, 7, 3, 1, 7, 3],
    "g_sig": [15, 31, 15, 63, 1, 3, 1, 0, 3, 7],
}
SAMPLES = [f"S{i:02d}" for i in range(1, 11)]
# S01-S04 are cases, S05-S09 and S11 controls; S10 has no label, S11 no values.
CLASSES = {s: 0 for s in SAMPLES[:4]} | {s: 1 for s in SAMPLES[4:9]} | {"S11": 1}


@pytest.fixture(scope="module")
def small(spark):
    cells = [(s, g, float(v)) for g, vals in GENES.items() for s, v in zip(SAMPLES, vals) if v != 0]
    matrix = spark.createDataFrame(cells, "sample_id string, gene_id string, value double")
    universe = spark.createDataFrame([(s,) for s in SAMPLES], "sample_id string")
    labels = spark.createDataFrame(list(CLASSES.items()), "sample_id string, class int")
    return matrix, universe, labels


def test_gene_filters(small):
    matrix, universe, _ = small
    nonzero = {r["feature_id"] for r in prepare.nonzero_features(matrix).collect()}
    assert "g_zero" not in nonzero and "g_low" in nonzero
    kept = {r["feature_id"]: r["n_above"] for r in prepare.prevalent_features(matrix, 10).collect()}
    assert kept == {"g_three": 3, "g_const": 10, "g[a]<b>": 8, "g_flat": 6, "g_sig": 7}


def test_anova_and_percentiles(small):
    matrix, universe, labels = small
    kept = prepare.prevalent_features(matrix, 10)
    dataset = prepare.labelled_dataset(prepare.log_cells(matrix, kept), labels)
    labelled = prepare.labelled_samples(universe, labels)
    scores = {r["feature_id"]: r["f_score"] for r in
              sel.anova_scores(dataset, sel.class_sizes_of(labelled)).collect()}
    assert math.isnan(scores["g_const"])
    assert scores["g_three"] == pytest.approx(0.025090, abs=1e-6)
    assert scores["g[a]<b>"] == pytest.approx(2.074074, abs=1e-6)
    assert scores["g_flat"] == pytest.approx(0.0, abs=1e-9)
    assert scores["g_sig"] == pytest.approx(35.322322, abs=1e-6)
    picked = {}
    for r in sel.percentile_selection(sel.anova_scores(dataset, sel.class_sizes_of(labelled))).collect():
        picked.setdefault(r["percentile"], set()).add(r["feature_id"])
    assert picked[20] == picked[25] == {"g_sig"}
    assert picked[45] == picked[50] == {"g_sig", "g[a]<b>"}
    variances = {r["feature_id"]: r["variance"] for r in sel.feature_variance(dataset, 9).collect()}
    assert variances["g_three"] == pytest.approx(0.777778, abs=1e-6)
    assert variances["g_const"] == 0.0
    assert variances["g_sig"] == pytest.approx(4.194444, abs=1e-6)
    v = sel.feature_variance(dataset, 9)
    assert sel.variance_cut(v) == pytest.approx(1.0)
    assert {r["feature_id"] for r in sel.variance_quantile_filter(v).collect()} == {"g_flat", "g_sig"}


def test_differential_genes(spark):
    # Log values of two cases (class 0) and two controls; null is missing, no row is 0.
    cells = spark.createDataFrame([
        ("a", "up", 3.0, 0), ("b", "up", 5.0, 0), ("c", "up", 1.0, 1), ("d", "up", 1.0, 1),
        ("a", "clear", 2.0, 0), ("b", "clear", 2.0, 0),
        ("a", "gap", None, 0), ("b", "gap", None, 0), ("c", "gap", 1.0, 1)],
        "sample_id string, feature_id string, value double, class int")
    sizes = spark.createDataFrame([(0, 2), (1, 2)], "class int, n_class long")
    features = spark.createDataFrame([("up",), ("clear",), ("gap",), ("none",)], "feature_id string")
    genes = spark.createDataFrame([("up", "UP", "coding")], "gene_id string, symbol string, biotype string")
    found = {r["feature_id"]: tuple(r)[1:] for r in sel.differential_genes(cells, sizes, features, genes).collect()}
    p = 1 - math.sqrt(9 / 11)  # F = 9 with 1 and 2 degrees of freedom
    assert found["up"] == pytest.approx(("UP", "coding", 4, 4.0, 1.0, 3.0, 9.0, p, p))
    assert found["clear"] == (None, None, 4, 2.0, 0.0, 2.0, math.inf, 0.0, 0.0)
    assert found["gap"] == (None, None, 2, None, 0.5, None, None, None, None)
    assert found["none"] == (None, None, 4, 0.0, 0.0, 0.0, None, None, None)
    with pytest.raises(ValueError):
        sel.differential_genes(cells, sizes.where("class = 0"), features, genes)


def test_crowded_scores_are_dealt_evenly(spark):
    # Invented scores, nearly all of them close to 0.
    scores = spark.range(20_000).select(F.lit(0).alias("fold"), (F.pow(F.col("id") / 20_000, 12)).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run = curves.ordered_running(scores.withColumn("one", F.lit(1)), "fold", "score", ("one",), keep_range=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert run.where("run_one <> idx + 1").count() == 0
    sizes = [r["count"] for r in run.groupBy("_b").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 20_000 / 4


def test_display_names_collide(spark):
    feats = spark.createDataFrame([("g[a]<b>",), ("ga>b",), ("gab>",), ("X",)], "feature_id string")
    out = {r["feature_id"]: (r["display_name"], r["collides"]) for r in prepare.display_names(feats).collect()}
    assert out["g[a]<b>"] == ("gab>", True)
    assert out["gab>"] == ("gab>", True)
    assert out["ga>b"] == ("ga>b", False)


def test_percentile_ties(spark):
    scores = spark.createDataFrame([(f"f{i}", float(s)) for i, s in enumerate([5, 3, 3, 3, 3, 1, 1, 0])],
                                   "feature_id string, f_score double")
    kept = {}
    for r in sel.percentile_selection(scores, [25, 45, 50]).collect():
        kept.setdefault(r["percentile"], set()).add(r["feature_id"])
    assert kept[25] == {"f0", "f1"}
    assert kept[45] == {"f0", "f1", "f2"}
    assert kept[50] == {"f0", "f1", "f2", "f3"}
    distinct = spark.createDataFrame([(f"f{i:02d}", float(i)) for i in range(64)],
                                     "feature_id string, f_score double")
    counts = {r["percentile"]: r["n"] for r in sel.percentile_selection(distinct)
              .groupBy("percentile").agg(F.count("*").alias("n")).collect()}
    assert counts == {20: 13, 25: 16, 45: 29, 50: 32}


def test_splits_and_weights(spark):
    rows = [(f"s{i:03d}", 0) for i in range(71)] + [(f"t{i:03d}", 1) for i in range(47)]
    samples = spark.createDataFrame(rows, "sample_id string, class int").repartition(7)
    split = sampling.holdout_split(samples)
    counts = {(r["split"], r["class"]): r["n"] for r in
              split.groupBy("split", "class").agg(F.count("*").alias("n")).collect()}
    assert counts == {("train", 0): 57, ("train", 1): 37, ("test", 0): 14, ("test", 1): 10}
    again = sampling.holdout_split(samples.repartition(3))
    assert sorted(split.collect()) == sorted(again.collect())
    folds = sampling.fold_class_counts(sampling.stratified_folds(samples))
    per = {(r["fold"], r["class"]): r["n"] for r in folds.collect()}
    assert [per[(f, 0)] for f in range(5)] == [15, 14, 14, 14, 14]
    assert [per[(f, 1)] for f in range(5)] == [9, 10, 10, 9, 9]
    train = split.filter("split = 'train'")
    w = {r["class"]: r["weight"] for r in sampling.balanced_weights(train).select("class", "weight").distinct().collect()}
    assert w[0] == pytest.approx(0.824561, abs=1e-6) and w[1] == pytest.approx(1.270270, abs=1e-6)
    p = {r["class"]: r["weight"] for r in sampling.positive_weights(train).select("class", "weight").distinct().collect()}
    assert p == {0: 1.0, 1: pytest.approx(1.540541, abs=1e-6)}


def test_small_class_fails_folds(spark):
    samples = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)] + [(f"x{i}", 1) for i in range(9)],
                                    "sample_id string, class int")
    with pytest.raises(ValueError):
        sampling.stratified_folds(samples)


@pytest.fixture(scope="module")
def scored(spark):
    # Fold 0 has a tie; fold 1 starts with a negative.
    rows = [(0, 1, .9), (0, 0, .8), (0, 1, .7), (0, 1, .6), (0, 0, .6), (0, 0, .4), (0, 0, .3), (0, 0, .1),
            (1, 0, .9), (1, 1, .8), (1, 1, .5), (1, 0, .2)]
    df = spark.createDataFrame(rows, "fold int, class int, score double")
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_metrics(scored):
    f0 = scored.filter("fold = 0")
    assert metrics.accuracy(f0).first()["accuracy"] == 0.75
    assert metrics.balanced_accuracy(f0).first()["balanced_accuracy"] == pytest.approx(0.8)
    cm = {(r["true_class"], r["predicted_class"]): r["n"] for r in metrics.confusion_counts(f0, [0, 1]).collect()}
    assert cm == {(0, 0): 3, (0, 1): 2, (1, 0): 0, (1, 1): 3}
    rep = {r["row"]: r for r in metrics.classification_report(f0, [0, 1]).collect()}
    assert (rep["0"]["precision"], rep["0"]["recall"], rep["0"]["f1"], rep["0"]["support"]) == \
        pytest.approx((1.0, 0.6, 0.75, 5))
    assert (rep["weighted"]["precision"], rep["weighted"]["recall"], rep["weighted"]["f1"]) == \
        pytest.approx((0.85, 0.75, 0.75))
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["f1"] == 0.75


def test_curves(scored):
    auc = {r["fold"]: r["auc"] for r in curves.roc_auc(scored).collect()}
    assert auc == {0: pytest.approx(0.833333, abs=1e-6), 1: pytest.approx(0.5)}
    ap = {r["fold"]: r["ap"] for r in curves.average_precision(scored).collect()}
    assert ap == {0: pytest.approx(0.755556, abs=1e-6), 1: pytest.approx(0.583333, abs=1e-6)}
    kept = {r["threshold"] for r in curves.roc_points(scored).filter("fold = 0").collect()}
    assert 0.4 not in kept and 0.3 not in kept and math.inf in kept
    roc = {r["grid_idx"]: r for r in curves.roc_band(curves.roc_grid(curves.roc_points(scored))).collect()}
    assert roc[0]["mean"] == 0 and roc[99]["mean"] == 1
    assert roc[25]["mean"] == pytest.approx(0.377104, abs=1e-6)
    assert roc[25]["upper"] == pytest.approx(0.754209, abs=1e-6)
    pr = {r["grid_idx"]: r for r in curves.pr_band(curves.pr_grid(curves.pr_points(scored))).collect()}
    assert pr[0]["mean"] == pytest.approx(0.5) and pr[0]["upper"] == 1.0
    assert pr[25]["mean"] == pytest.approx(0.626263, abs=1e-6)
    assert pr[50]["lower"] == pytest.approx(0.501684, abs=1e-6)
    assert pr[99]["mean"] == pytest.approx(0.4375)


def test_tree_shap_fixture():
    # One made-up tree: a true test goes left; x0 repeats on a path, x2 is unused.
    nodes = pd.DataFrame(
        [(0, 0, 0.0, 10.0, 0.0, 1, 2, 0, 0.5), (0, 1, 0.0, 6.0, 0.0, 3, 4, 1, 0.5),
         (0, 2, 0.0, 4.0, 0.0, 5, 6, 0, 1.5), (0, 3, -1.0, 4.0, 0.0, -1, -1, -1, None),
         (0, 4, 0.5, 2.0, 0.0, -1, -1, -1, None), (0, 5, 1.0, 3.0, 0.0, -1, -1, -1, None),
         (0, 6, 2.0, 1.0, 0.0, -1, -1, -1, None)],
        columns=["tree", "node", "prediction", "cover", "gain", "left", "right", "feature", "threshold"])
    paths = explain.leaf_paths(nodes, [1.0], scale=1.0)
    assert paths.base == pytest.approx(0.2)
    x = [[0, 0, 9], [0, 1, 9], [1, 0, 9], [2, 1, 9]]
    import numpy as np
    phi = shapley_kernel.shapley_batch(np.array(x, dtype=float), paths.by_depth, 3)
    expected = [[-0.8, -0.4, 0], [-0.5, 0.8, 0], [0.95, -0.15, 0], [1.5, 0.3, 0]]
    assert phi.tolist() == [pytest.approx(e) for e in expected]
    assert np.abs(phi).mean(axis=0).tolist() == pytest.approx([0.9375, 0.4125, 0.0])


def test_fold_scores_equal_scores_of_the_other_folds(spark):
    folds = spark.createDataFrame([(f"S{i}", i % 2, i % 3) for i in range(18)], "sample_id string, class int, fold int")
    values = {"varied": lambda i: float(i * i % 7), "constant": lambda i: 0.1, "separating": lambda i: 0.1 + i % 2,
              "missing": lambda i: None if i % 5 == 0 else float(i), "sparse": lambda i: 2.0 if i == 4 else 0.0}
    cells = spark.createDataFrame([(f"S{i}", gene, of(i)) for gene, of in values.items() for i in range(18)
                                   if of(i) != 0.0], "sample_id string, feature_id string, value double")
    keyed = cells.join(folds, "sample_id").cache()
    found = {(r["fold"], r["feature_id"]): r["f_score"] for r in sel.fold_anova_scores(
        sel.present_moments(keyed, ["fold", "feature_id", "class"]), folds).collect()}
    expected = {}
    for fold in range(3):
        outside = sel.class_sizes_of(folds.where(f"fold != {fold}"))
        for r in sel.anova_scores(keyed.where(f"fold != {fold}"), outside).collect():
            expected[fold, r["feature_id"]] = r["f_score"]
    assert found == pytest.approx(expected, nan_ok=True)
    assert found[0, "separating"] == float("inf") and found[0, "constant"] != found[0, "constant"]


def test_cells_and_vectors_stay_where_they_are_when_small_tables_join(spark):
    cells = spark.createDataFrame([("A", "g1", 3.0), ("A", "g2", 1.0), ("B", "g1", None)],
                                  "sample_id string, gene_id string, value double")
    labels = spark.createDataFrame([("A", "case", 1), ("B", "control", 0)], "sample_id string, label string, class int")
    genes = spark.createDataFrame([("g1", 0)], "feature_id string, feature_pos int")
    split = spark.createDataFrame([("A", "train"), ("B", "test")], "sample_id string, split string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables whose size Spark does not know.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dataset = prepare.labelled_dataset(prepare.log_cells(cells, genes), labels)
        arrays = prepare._dense_arrays(dataset, genes, 1)
        rows = modelling._split_rows(SimpleNamespace(holdout=split, model_vectors=arrays), "train")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in rows.collect()] == [("A", [2.0])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_vectors_are_shuffled_as_plain_lists(spark):
    cells = spark.createDataFrame([("A", "g3", 1.5), ("A", "g1", None), ("B", "g2", 2.0), ("B", "g4", None), ("B", "other", 9.0)],
                                  "sample_id string, feature_id string, value double")
    genes = spark.createDataFrame([(f"g{i + 1}", i) for i in range(4)], "feature_id string, feature_pos int")
    arrays = prepare._dense_arrays(cells.repartition(3), genes, 4)
    assert "collect_list(struct" not in arrays._jdf.queryExecution().optimizedPlan().toString()
    assert dict(arrays.collect()) == {"A": [None, 0.0, 1.5, 0.0], "B": [0.0, 2.0, 0.0, None]}


def test_a_fit_takes_few_partitions():
    assert [models.fit_partitions(n) for n in (0, 30_000_000, 160_000_000)] == [1, 1, 5]
