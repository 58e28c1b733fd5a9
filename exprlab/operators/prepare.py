"""Preparing the study's training data from the sparse expression matrix.

The matrix is long and sparse: ``(sample_id, gene_id, value)`` with zero cells
absent and missing values null. Gene filters are aggregates by gene (the gene
set is bounded by the gene dictionary), so they shuffle only one partial count
per gene and partition. Denominators always come from the sample universe,
never from the cells, because absent cells are zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlab.functions.columns import display_name, log2_plus_one

PREVALENCE_THRESHOLD = 1.0
PREVALENCE_MIN_FRACTION = 0.2


def nonzero_features(matrix: DataFrame) -> DataFrame:
    """Genes with a value above 0 in at least one sample: (feature_id, n_positive)."""
    return (matrix.groupBy(F.col("gene_id").alias("feature_id"))
            .agg(F.count(F.when(F.col("value") > 0, 1)).alias("n_positive"))
            .filter("n_positive > 0"))


def feature_support(matrix: DataFrame, n_samples: int,
                    threshold: float = PREVALENCE_THRESHOLD) -> DataFrame:
    """(feature_id, n_above, n_samples, share) for every gene of the matrix.

    ``n_above`` counts samples with value strictly above ``threshold``; null and
    absent cells do not count.
    """
    return (matrix.groupBy(F.col("gene_id").alias("feature_id"))
            .agg(F.count(F.when(F.col("value") > F.lit(float(threshold)), 1)).alias("n_above"))
            .select("feature_id", "n_above",
                    F.lit(int(n_samples)).cast("bigint").alias("n_samples"),
                    (F.col("n_above") / F.lit(float(n_samples))).alias("share")))


def prevalent_features(matrix: DataFrame, n_samples: int,
                       threshold: float = PREVALENCE_THRESHOLD,
                       min_fraction: float = PREVALENCE_MIN_FRACTION) -> DataFrame:
    """Genes above ``threshold`` in strictly more than ``min_fraction`` of all
    matrix samples, labelled or not: (feature_id, n_above).

    At the default threshold every kept gene also has a value above 0, so the
    all-zero filter needs no pass of its own.
    """
    cut = float(min_fraction) * float(n_samples)
    return (feature_support(matrix, n_samples, threshold)
            .filter(F.col("n_above") > F.lit(cut))
            .select("feature_id", "n_above"))


def keep_features(cells: DataFrame, features: DataFrame, key: str = "gene_id") -> DataFrame:
    """Cells of the given features only. The features are at most the gene dictionary
    and are sent to the cells, which stay where they are."""
    return cells.join(F.broadcast(features.select(F.col("feature_id").alias(key))), key, "left_semi")


def log_cells(matrix: DataFrame, features: DataFrame) -> DataFrame:
    """(sample_id, feature_id, value = log2(value + 1)) for the kept genes.

    Sparse in, sparse out: log2(0 + 1) = 0, so absent cells stay absent. A
    negative value fails the job.
    """
    return (keep_features(matrix, features)
            .select("sample_id", F.col("gene_id").alias("feature_id"),
                    log2_plus_one("value").alias("value")))


def labelled_dataset(logged: DataFrame, labels: DataFrame) -> DataFrame:
    """(sample_id, feature_id, value, class): logged cells of labelled samples."""
    return (logged.join(F.broadcast(labels.select("sample_id", "class")), "sample_id")
            .select("sample_id", "feature_id", "value", F.col("class").cast("int")))


def labelled_samples(universe: DataFrame, labels: DataFrame) -> DataFrame:
    """(sample_id, label, class) for samples both in the matrix and labelled."""
    return labels.join(universe.select("sample_id"), "sample_id", "left_semi")


def feature_dictionary(features: DataFrame) -> DataFrame:
    """(feature_id, feature_pos): zero-based rank in binary string order.

    A single ordered window over the kept genes; their number is bounded by the
    gene dictionary, not by the data volume.
    """
    return features.select(
        "feature_id",
        (F.row_number().over(Window.orderBy("feature_id")) - 1).cast("int").alias("feature_pos"))


def _dense_arrays(cells: DataFrame, dictionary: DataFrame, n_features: int,
                  key: str = "sample_id") -> DataFrame:
    """One zero-filled array of ``n_features`` values per ``key``.

    A present cell keeps its value, null included; an absent cell is 0. Each
    group holds at most one entry per dictionary feature. The cells are laid out in
    order with runs of zeros between them, so the work grows with the features,
    not with their square.

    Positions and values are shuffled as two plain lists, which take less room than a
    list of pairs. The position of a missing value is negative there (-1 - position).
    """
    positioned = cells.join(F.broadcast(dictionary), "feature_id")
    place = F.when(F.col("value").isNull(), -1 - F.col("feature_pos")).otherwise(F.col("feature_pos"))

    def cell(place: Column, value: Column) -> Column:
        return F.struct(F.when(place < 0, -1 - place).otherwise(place).alias("feature_pos"),
                        F.when(place >= 0, value).alias("value"))

    grouped = positioned.groupBy(key).agg(F.array_sort(F.zip_with(
        F.collect_list(place), F.collect_list(F.coalesce("value", F.lit(0.0))), cell)).alias("_cells"))

    def after_zeros(cell: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(-1)).otherwise(F.get("_cells", i - 1)["feature_pos"])
        return F.concat(F.array_repeat(F.lit(0.0), cell["feature_pos"] - before - 1), F.array(cell["value"]))

    rest = F.lit(n_features - 1) - F.element_at("_cells", -1)["feature_pos"]
    dense = F.concat(F.flatten(F.transform("_cells", after_zeros)), F.array_repeat(F.lit(0.0), rest))
    return grouped.select(key, dense.alias("features"))


def sample_vectors(dataset: DataFrame, samples: DataFrame, dictionary: DataFrame,
                   n_features: int) -> DataFrame:
    """(sample_id, class, features): dense log values in dictionary order.

    ``samples`` lists every labelled sample (sample_id, class), so a sample with
    no kept-gene cell still gets its all-zero vector. A missing value is null.
    """
    arrays = _dense_arrays(dataset.select("sample_id", "feature_id", "value"),
                           dictionary, n_features)
    zeros = F.array_repeat(F.lit(0.0), n_features) if n_features else F.array().cast("array<double>")
    return (samples.select("sample_id", F.col("class").cast("int"))
            .join(arrays, "sample_id", "left")
            .select("sample_id", "class", F.coalesce("features", zeros).alias("features")))


def model_vectors(dataset: DataFrame, samples: DataFrame, dictionary: DataFrame,
                  n_features: int) -> DataFrame:
    """(sample_id, class, features) as :func:`sample_vectors`, but a missing value
    is NaN instead of null, so model pipelines can fill it from their training
    rows."""
    arrays = _dense_arrays(dataset.select("sample_id", "feature_id", "value"),
                           dictionary, n_features)
    zeros = F.array_repeat(F.lit(0.0), n_features) if n_features else F.array().cast("array<double>")
    filled = F.transform(F.coalesce("features", zeros), lambda x: F.coalesce(x, F.lit(float("nan"))))
    return (samples.select("sample_id", F.col("class").cast("int"))
            .join(arrays, "sample_id", "left")
            .select("sample_id", "class", filled.alias("features")))


def display_names(features: DataFrame) -> DataFrame:
    """(feature_id, display_name, collides): names for reports; a collision means
    another kept gene cleans to the same name. feature_id stays the key."""
    named = features.select("feature_id", display_name("feature_id").alias("display_name"))
    same = Window.partitionBy("display_name")
    return named.select("feature_id", "display_name",
                        (F.count(F.lit(1)).over(same) > 1).alias("collides"))


def align_features(cells: DataFrame, samples: DataFrame, dictionary: DataFrame,
                   n_features: int) -> DataFrame:
    """Project new samples onto the study's features: (sample_id, feature_id, value).

    ``cells`` are (sample_id, feature_id, value) with values already on the
    study's scale and ``samples`` lists the samples (sample_id). Every sample
    gets every dictionary feature; features it lacks are 0, a null value stays
    null, and features outside the dictionary are dropped. Rows are built per
    sample from its own cells and the dictionary positions, so no all-pairs
    join is needed.
    """
    arrays = _dense_arrays(cells, dictionary, n_features)
    zeros = F.array_repeat(F.lit(0.0), n_features) if n_features else F.array().cast("array<double>")
    full = (samples.select("sample_id").join(arrays, "sample_id", "left")
            .select("sample_id", F.coalesce("features", zeros).alias("features")))
    exploded = full.select("sample_id", F.posexplode("features").alias("feature_pos", "value"))
    return (exploded.join(dictionary, "feature_pos")
            .select("sample_id", "feature_id", "value"))


def stage_counts(universe: DataFrame, labels: DataFrame, matrix: DataFrame,
                 nonzero: DataFrame, prevalent: DataFrame) -> DataFrame:
    """The preparation funnel as (stage, n) rows."""
    spark = universe.sparkSession
    n_prevalent = prevalent.count()
    rows = [
        ("samples", universe.count()),
        ("labels", labels.count()),
        ("labelled_samples", labels.join(universe.select("sample_id"), "sample_id",
                                         "left_semi").count()),
        ("features_read", matrix.select("gene_id").distinct().count()),
        ("features_nonzero", nonzero.count()),
        ("features_prevalent", n_prevalent),
        ("features_logged", n_prevalent),
    ]
    return spark.createDataFrame(rows, "stage string, n bigint")
