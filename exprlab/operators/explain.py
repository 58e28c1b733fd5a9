"""Explaining fitted tree ensembles: importances and tree Shapley values.

A saved MLlib ensemble keeps its trees as a Parquet node table (``treeID`` and
``nodeData`` with id, prediction, impurityStats, gain, children and split); it
is read with Spark like any table. Covers are the weighted training counts of
each node (``impurityStats[0]`` for boosted regression trees).

Tree Shapley values are the exact path-dependent attributions (no background
data) written as a sum over leaves: for a leaf of value v whose path tests d
distinct features, with z_j the product of the child/parent cover ratios of
the splits on feature j and o_j = 1 when the sample meets all of them,

    phi_i += v * (o_i - z_i) * sum_s c_s * s! (d-1-s)! / d!,
    c_s = coefficient of t^s in prod_{j != i} (z_j + o_j t),
    base = sum over leaves of v * prod_j z_j.

The leaf table is model-sized; it is shipped with the function that Spark runs
per batch of samples (``mapInPandas``), so the samples stay partitioned and
each batch is evaluated with vectorised NumPy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.functions import shapley_kernel
from exprlab.functions.columns import display_name
from exprlab.session import list_children



def stage_folder(spark: SparkSession, model_folder: str, stage_index: int) -> str:
    """Folder of one saved pipeline stage (``<model>/stages/<index>_<uid>``)."""
    names = list_children(spark, f"{model_folder}/stages")
    match = [n for n in names if n.startswith(f"{stage_index}_")]
    if not match:
        raise FileNotFoundError(f"stage {stage_index} not saved under {model_folder}")
    return f"{model_folder}/stages/{match[0]}"


def node_table(spark: SparkSession, model_folder: str, stage_index: int) -> DataFrame:
    """(tree, node, prediction, cover, gain, left, right, feature, threshold) of a
    saved tree-ensemble stage; leaves have left = right = -1."""
    data = spark.read.parquet(f"{stage_folder(spark, model_folder, stage_index)}/data")
    n = F.col("nodeData")
    return data.select(
        F.col("treeID").alias("tree"), n["id"].alias("node"), n["prediction"].alias("prediction"),
        n["impurityStats"][0].alias("cover"), n["gain"].alias("gain"),
        n["leftChild"].alias("left"), n["rightChild"].alias("right"),
        n["split"]["featureIndex"].alias("feature"),
        F.try_element_at(n["split"]["leftCategoriesOrThreshold"], F.lit(1)).alias("threshold"))


def boosted_importances(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """(feature_id, display_name, importance): mean gain of the splits on each
    gene (each split counted once), 0 for genes never split on, normalised to
    sum to one."""
    spark = nodes.sparkSession
    names = spark.createDataFrame(list(enumerate(feature_names)), "feature int, feature_id string")
    gains = (nodes.filter(F.col("left") >= 0).groupBy("feature")
             .agg(F.avg("gain").alias("_mean_gain")))
    joined = names.join(gains, "feature", "left").withColumn(
        "_g", F.coalesce("_mean_gain", F.lit(0.0)))
    total = joined.agg(F.sum("_g").alias("t")).first()["t"] or 0.0
    imp = F.col("_g") / F.lit(total) if total > 0 else F.col("_g")
    return joined.select("feature_id", display_name("feature_id").alias("display_name"),
                         imp.alias("importance"))


def forest_importances(model: PipelineModel, feature_names: list[str]) -> DataFrame:
    """(feature_id, importance): MLlib's mean impurity decrease of the forest,
    normalised to sum to one, named through the model's own selected genes."""
    from exprlab.operators.models import learner_of, selector_of
    spark = SparkSession.getActiveSession()
    sel = selector_of(model)
    names = [feature_names[i] for i in sel.selected()]
    imp = learner_of(model).featureImportances.toArray()
    rows = [(names[i], float(imp[i]) if i < len(imp) else 0.0) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature_id string, importance double")


@dataclass
class LeafPaths:
    """Leaves grouped by the number d of distinct features on their path."""
    by_depth: dict[int, dict[str, np.ndarray]]
    base: float


def leaf_paths(nodes: pd.DataFrame, tree_weights: list[float], scale: float = 2.0) -> LeafPaths:
    """Leaf table of an ensemble from its (collected, model-sized) node table.

    A leaf's value is ``scale * treeWeight * prediction``: for MLlib boosted
    trees the class-1 log-odds is twice the weighted sum of tree outputs.
    """
    groups: dict[int, list] = {}
    base = 0.0
    for tree, tnodes in nodes.groupby("tree"):
        w = scale * float(tree_weights[int(tree)])
        by_id = {int(r.node): r for r in tnodes.itertuples(index=False)}
        stack = [(0, {})]
        while stack:
            nid, cons = stack.pop()
            r = by_id[nid]
            if r.left < 0:
                v = w * float(r.prediction)
                feats = sorted(cons)
                z = [cons[f][2] for f in feats]
                base += v * float(np.prod(z)) if z else v
                groups.setdefault(len(feats), []).append(
                    (feats, [cons[f][0] for f in feats], [cons[f][1] for f in feats], z, v))
                continue
            f, t = int(r.feature), float(r.threshold)
            for child, go_left in ((int(r.left), True), (int(r.right), False)):
                ratio = float(by_id[child].cover) / float(r.cover) if r.cover else 0.0
                lo, hi, z = cons.get(f, (-math.inf, math.inf, 1.0))
                new = dict(cons)
                new[f] = (lo, min(hi, t), z * ratio) if go_left else (max(lo, t), hi, z * ratio)
                stack.append((child, new))
    by_depth = {}
    for d, leaves in groups.items():
        by_depth[d] = {
            "feat": np.array([l[0] for l in leaves], dtype=np.int64).reshape(len(leaves), d),
            "lo": np.array([l[1] for l in leaves], dtype=float).reshape(len(leaves), d),
            "hi": np.array([l[2] for l in leaves], dtype=float).reshape(len(leaves), d),
            "z": np.array([l[3] for l in leaves], dtype=float).reshape(len(leaves), d),
            "v": np.array([l[4] for l in leaves], dtype=float),
        }
    return LeafPaths(by_depth=by_depth, base=base)


def tree_shap(rows: DataFrame, paths: LeafPaths, feature_names: list[str],
              vector_col: str = "selected") -> DataFrame:
    """(sample_id, feature_id, phi, base) for every sample of ``rows`` and every
    gene with a non-zero attribution; base + sum(phi) is the sample's log-odds."""
    run = shapley_kernel.batches_function(paths.by_depth, float(paths.base), list(feature_names))
    arrays = rows.select("sample_id", vector_to_array(vector_col).alias("x"))
    return arrays.mapInPandas(run, "sample_id string, feature_id string, phi double, base double")


def top_by_mean_abs(shap: DataFrame, n_samples: int, k: int = 20) -> DataFrame:
    """(rank, feature_id, mean_abs): the k genes of largest mean |phi|, where
    omitted rows count as 0 (ties by feature_id)."""
    from pyspark.sql import Window
    agg = shap.groupBy("feature_id").agg((F.sum(F.abs("phi")) / F.lit(float(n_samples))).alias("mean_abs"))
    w = Window.orderBy(F.desc("mean_abs"), "feature_id")
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("rank", "feature_id", "mean_abs"))
