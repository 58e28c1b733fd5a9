"""Model pipelines: gene selection, class weights and MLlib tree ensembles.

A study model is a ``pyspark.ml.Pipeline`` of three stages, all persistable:

  1. :class:`AnovaSelector` - keeps the top ``percentile`` percent of genes by
     ANOVA F computed on the rows it is fitted on (100 keeps all genes), and
     fills a missing value of a kept gene with that gene's mean over the same
     rows; outputs an MLlib vector;
  2. :class:`ClassWeighter` - adds a per-row weight fitted on the same rows:
     ``balanced`` (n / (k * n_c)) for forests, ``positive`` (n0 / n1 on class
     1) for boosted trees; rows without a class pass through;
  3. ``RandomForestClassifier`` or ``GBTClassifier`` with ``weightCol``.

Because selection and weights are fitted inside the pipeline, held-out rows
never influence them. Input rows are ``(sample_id, class, features)`` where
``features`` is an array of log values in gene-dictionary order and NaN marks a
missing value.
"""

from __future__ import annotations

import math

from pyspark import SparkContext, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol, HasInputCol, HasWeightCol
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlab.operators import selection as sel

SEED = 42
ALL_GENES = 100

# Untuned defaults of the study's two learners, in MLlib terms. Unlimited tree
# depth becomes MLlib's maximum depth of 30.
FOREST_DEFAULTS = {"numTrees": 100, "maxDepth": 30, "featureSubsetStrategy": "sqrt",
                   "minInstancesPerNode": 1, "bootstrap": True}
BOOSTED_DEFAULTS = {"maxIter": 100, "stepSize": 0.3, "maxDepth": 6, "subsamplingRate": 1.0,
                    "featureSubsetStrategy": "all"}

# Histogram memory per training pass; a larger budget grows more tree nodes per
# pass over the data, so a fit needs fewer Spark jobs.
TREE_MEMORY_MB = 1024
# Each partition sends a histogram of every tree node and gene, whatever rows it has, so
# a fit takes few large ones.
CELLS_PER_FIT_PARTITION = 32_000_000  # 256 MB of doubles


class _SelectorParams(HasInputCol, HasOutputCol, HasLabelCol):
    percentile = Param(Params._dummy(), "percentile", "share of genes kept, in percent",
                       typeConverter=TypeConverters.toInt)
    featureNames = Param(Params._dummy(), "featureNames", "gene key of each input position",
                         typeConverter=TypeConverters.toListString)

    def getPercentile(self) -> int:
        return self.getOrDefault(self.percentile)

    def getFeatureNames(self) -> list[str]:
        return self.getOrDefault(self.featureNames)


class AnovaSelector(Estimator, _SelectorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the ANOVA percentile selection and the missing-value fill on its rows."""

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="selected", labelCol="class",
                 percentile=sel.DEFAULT_PERCENTILE, featureNames=None):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="selected", labelCol="class",
                         percentile=sel.DEFAULT_PERCENTILE, featureNames=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "AnovaSelectorModel":
        cells = dataset.select(
            F.col(self.getLabelCol()).cast("int").alias("class"),
            F.posexplode(self.getInputCol()).alias("feature_id", "value")
        ).withColumn("value", F.when(F.isnan("value"), F.lit(None).cast("double"))
                     .otherwise(F.col("value")))
        return fit_selector(cells, dataset, self.getPercentile(), self)


def fit_selector(cells: DataFrame, rows: DataFrame, percentile: int,
                 parent: AnovaSelector) -> "AnovaSelectorModel":
    """Selection and fill values from training cells (class, feature_id = input
    position, value with null for missing). The per-gene statistics are model
    parameters and come to the driver; their size is the gene count."""
    means = {r["feature_id"]: r["m"] for r in
             cells.groupBy("feature_id").agg(F.avg("value").alias("m")).collect()}
    m = len(means)
    if percentile >= ALL_GENES:
        chosen = [(p, float("nan")) for p in range(m)]
    else:
        sizes = sel.class_sizes_of(rows.select(F.col(parent.getLabelCol()).cast("int").alias("class")))
        scores = sel.anova_scores(cells, sizes)
        kept = sel.percentile_selection(scores, [percentile]).collect()
        chosen = sorted((r["feature_id"], r["f_score"]) for r in kept)
    idx = [int(p) for p, _ in chosen]
    names = parent.getFeatureNames()
    model = AnovaSelectorModel(
        inputCol=parent.getInputCol(), outputCol=parent.getOutputCol(),
        labelCol=parent.getLabelCol(), percentile=percentile, featureNames=names,
        selectedIndices=idx, fillValues=[float(means.get(p) or 0.0) for p in idx],
        fScores=[float(f) for _, f in chosen])
    return model


class AnovaSelectorModel(Model, _SelectorParams, DefaultParamsReadable, DefaultParamsWritable):
    selectedIndices = Param(Params._dummy(), "selectedIndices", "kept input positions",
                            typeConverter=TypeConverters.toListInt)
    fillValues = Param(Params._dummy(), "fillValues", "value used for a missing kept gene",
                       typeConverter=TypeConverters.toListFloat)
    fScores = Param(Params._dummy(), "fScores", "ANOVA F of each kept gene on the fitted rows",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol="features", outputCol="selected", labelCol="class",
                 percentile=sel.DEFAULT_PERCENTILE, featureNames=None, selectedIndices=None,
                 fillValues=None, fScores=None):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="selected", labelCol="class",
                         percentile=sel.DEFAULT_PERCENTILE, featureNames=[], selectedIndices=[],
                         fillValues=[], fScores=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def selected(self) -> list[int]:
        return self.getOrDefault(self.selectedIndices)

    def selected_names(self) -> list[str]:
        names = self.getFeatureNames()
        return [names[i] for i in self.selected()] if names else [str(i) for i in self.selected()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        idx = self.selected()
        fills = self.getOrDefault(self.fillValues)
        src = F.col(self.getInputCol())
        if not idx:
            picked = F.array().cast("array<double>")
        else:
            # As one text each: thousands of single literals take seconds to plan.
            positions = F.split(F.lit(",".join(str(i + 1) for i in idx)), ",").cast("array<int>")
            fill = F.split(F.lit(",".join(repr(float(v)) for v in fills)), ",").cast("array<double>")
            picked = F.transform(positions, lambda p, j: F.nanvl(
                F.element_at(src, p), F.element_at(fill, j + 1)))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(picked))


class _WeighterParams(HasLabelCol, HasWeightCol):
    mode = Param(Params._dummy(), "mode", "balanced or positive", typeConverter=TypeConverters.toString)
    fixedWeight = Param(Params._dummy(), "fixedWeight", "class-1 weight replacing n0 / n1 (positive mode)",
                        typeConverter=TypeConverters.toFloat)


class ClassWeighter(Estimator, _WeighterParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits class weights on its rows (see module doc)."""

    @keyword_only
    def __init__(self, *, labelCol="class", weightCol="weight", mode="balanced", fixedWeight=None):
        super().__init__()
        self._setDefault(labelCol="class", weightCol="weight", mode="balanced")
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "ClassWeighterModel":
        rows = dataset.groupBy(F.col(self.getLabelCol()).cast("int").alias("c")).count().collect()
        counts = {int(r["c"]): int(r["count"]) for r in rows}
        mode = self.getOrDefault(self.mode)
        if mode == "balanced":
            n, k = sum(counts.values()), len(counts)
            weights = {c: n / (k * nc) for c, nc in counts.items()}
        elif mode == "positive":
            if sorted(counts) != [0, 1]:
                raise ValueError(f"positive-class weights need classes 0 and 1, got {sorted(counts)}")
            fixed = self.getOrDefault(self.fixedWeight) if self.isSet(self.fixedWeight) else None
            weights = {0: 1.0, 1: float(fixed) if fixed is not None else counts[0] / counts[1]}
        else:
            raise ValueError(f"unknown weighting mode {mode!r}")
        classes = sorted(weights)
        return ClassWeighterModel(labelCol=self.getLabelCol(), weightCol=self.getWeightCol(),
                                  mode=mode, classes=classes,
                                  weights=[float(weights[c]) for c in classes])


class ClassWeighterModel(Model, _WeighterParams, DefaultParamsReadable, DefaultParamsWritable):
    classes = Param(Params._dummy(), "classes", "class codes", typeConverter=TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "weight of each class", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, labelCol="class", weightCol="weight", mode="balanced", classes=None,
                 weights=None):
        super().__init__()
        self._setDefault(labelCol="class", weightCol="weight", mode="balanced", classes=[], weights=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def class_weights(self) -> dict[int, float]:
        return dict(zip(self.getOrDefault(self.classes), self.getOrDefault(self.weights)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.getLabelCol()
        if label not in dataset.columns:
            return dataset
        weight = F.lit(1.0)
        for c, w in self.class_weights().items():
            weight = F.when(F.col(label).cast("int") == c, F.lit(w)).otherwise(weight)
        return dataset.withColumn(self.getWeightCol(), weight)


# PySpark declares an ensemble model's ``trees`` as a cached property, and
# ``Params.params`` (read whenever a model wrapper is created) evaluates every
# attribute that is not a plain ``property``. Each fit would then build one Python
# wrapper per tree through several gateway calls, which for a few hundred trees
# costs more than the distributed fit itself. These models keep ``trees`` lazy.
class ForestModel(RandomForestClassificationModel):
    trees = property(RandomForestClassificationModel.trees.func)

    @staticmethod
    def _from_java(java_stage) -> "ForestModel":
        model = ForestModel(java_stage)
        model._transfer_params_from_java()
        return model


class BoostedModel(GBTClassificationModel):
    trees = property(GBTClassificationModel.trees.func)

    @staticmethod
    def _from_java(java_stage) -> "BoostedModel":
        model = BoostedModel(java_stage)
        model._transfer_params_from_java()
        return model


# Saved MLlib ensemble classes and the lazy models they are read back as.
_LAZY_MODELS = {
    "org.apache.spark.ml.classification.RandomForestClassificationModel": ForestModel,
    "org.apache.spark.ml.classification.GBTClassificationModel": BoostedModel,
}


def load_pipeline(path: str) -> PipelineModel:
    """Read a saved study pipeline, restoring its ensemble stage as a lazy model
    (``PipelineModel.load`` would wrap every tree in Python on the way)."""
    sc = SparkContext._active_spark_context
    meta = DefaultParamsReader.loadMetadata(path, sc)
    uids = meta["paramMap"]["stageUids"]
    stages = []
    for i, uid in enumerate(uids):
        stage_path = PipelineSharedReadWrite.getStagePath(uid, i, len(uids), f"{path}/stages")
        lazy = _LAZY_MODELS.get(DefaultParamsReader.loadMetadata(stage_path, sc)["class"])
        if lazy is None:
            stages.append(DefaultParamsReader.loadParamsInstance(stage_path, sc))
        else:
            java_class = getattr(sc._jvm.org.apache.spark.ml.classification, lazy.__mro__[1].__name__)
            stages.append(lazy._from_java(java_class.load(stage_path)))
    model = PipelineModel(stages)
    model._resetUid(meta["uid"])
    return model


class Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


class Boosted(GBTClassifier):
    def _create_model(self, java_model) -> BoostedModel:
        return BoostedModel(java_model)


def forest(params: dict | None = None) -> Forest:
    p = {**FOREST_DEFAULTS, **(params or {})}
    return Forest(featuresCol="selected", labelCol="class", weightCol="weight",
                  seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, **p)


def boosted(params: dict | None = None) -> Boosted:
    p = {**BOOSTED_DEFAULTS, **(params or {})}
    return Boosted(featuresCol="selected", labelCol="class", weightCol="weight",
                   lossType="logistic", seed=SEED, maxMemoryInMB=TREE_MEMORY_MB, **p)


def study_pipeline(kind: str, percentile: int, params: dict | None = None,
                   feature_names: list[str] | None = None, fixed_weight: float | None = None) -> Pipeline:
    """Selection + weights + learner. ``kind`` is 'forest' (balanced weights) or
    'boosted' (positive-class weight)."""
    selector = AnovaSelector(percentile=percentile, featureNames=feature_names or [])
    if kind == "forest":
        return Pipeline(stages=[selector, ClassWeighter(mode="balanced"), forest(params)])
    if kind == "boosted":
        return Pipeline(stages=[selector, ClassWeighter(mode="positive", fixedWeight=fixed_weight),
                                boosted(params)])
    raise ValueError(f"unknown model kind {kind!r}")


def fit_partitions(n_cells: int) -> int:
    return max(1, math.ceil(n_cells / CELLS_PER_FIT_PARTITION))


def fit_rows(rows: DataFrame, n_cells: int | None = None) -> DataFrame:
    """Training rows in a fixed layout: hash-partitioned by sample_id into a
    count that grows with rows x genes and sorted within partitions, so that a
    seeded fit repeats exactly for the same rows. ``n_cells``, if known, saves a
    pass over the rows."""
    if n_cells is None:
        n, width = rows.agg(F.count("*"), F.max(F.size("features"))).first()
        n_cells = n * (width or 0)
    return rows.repartition(fit_partitions(n_cells), "sample_id").sortWithinPartitions("sample_id")


def fit(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """Fit a study pipeline. Genes are selected first; weights and learner are fitted on
    :func:`fit_rows` of the selected ones, kept while they are read again and again.

    Rows of all genes are shuffled only if they fit into one partition, where sums
    repeat exactly; of larger tables only the selected genes are."""
    selector, *others = pipeline.getStages()
    n, width = rows.agg(F.count("*"), F.max(F.size("features"))).first()
    small = fit_partitions(n * (width or 0)) == 1
    whole = fit_rows(rows, n * (width or 0)).persist() if small else rows
    chosen = None
    try:
        genes = selector.fit(whole)
        chosen = genes.transform(whole).drop(selector.getInputCol())
        chosen = (chosen if small else fit_rows(chosen, n * len(genes.selected()))).persist()
        return PipelineModel([genes, *Pipeline(stages=others).fit(chosen).stages])
    finally:
        if chosen is not None:
            chosen.unpersist()
        if small:
            whole.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(sample_id, class, prediction, probability of class 1) for labelled rows,
    or without ``class`` for new samples."""
    out = model.transform(rows)
    cols = ["sample_id"] + (["class"] if "class" in rows.columns else [])
    return out.select(*cols, F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def selector_of(model: PipelineModel) -> AnovaSelectorModel:
    return model.stages[0]


def learner_of(model: PipelineModel):
    return model.stages[-1]
