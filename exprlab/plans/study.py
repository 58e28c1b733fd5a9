"""The study's shared tables, built once per input folder and session.

``StudyData`` wires the operators together: quantification rows -> chosen run
rows -> sparse matrix -> gene filters -> log cells -> labelled dataset ->
vectors, plus the holdout split and folds. Expensive intermediate results are
written as Parquet below the session's checkpoint folder (keyed by a
fingerprint of the input files) and read back, which both reuses them across
jobs and cuts their lineage: a lost executor recomputes from the written table,
not from the raw rows.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlab.operators import prepare, sampling
from exprlab.session import (APP_FOLDER, checkpoint_root, input_fingerprint,
                             latest_complete_run, new_run_folder, reuse_written)
from exprlab.functions.columns import log2_plus_one
from exprlab.sources import metadata, quant as quant_src, wide
from exprlab.sources.tables import STUDY_TABLES, read_table, table_path

# Bumped whenever a materialised table's definition changes, so older written
# tables are not reused.
TABLE_VERSION = "2"


class StudyData:
    """Lazily built tables of one case/control study over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, reuse: bool | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.reuse_written = reuse_written(spark) if reuse is None else reuse
        self._lock = threading.RLock()

    # Inputs -----------------------------------------------------------------
    def table(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @property
    def quant(self) -> DataFrame:
        return self.table("quant", quant_src.QUANT_COLUMNS)

    @property
    def runs(self) -> DataFrame:
        return self.table("runs", ["run_id", "started_at", "qc_pass"])

    @property
    def samples(self) -> DataFrame:
        return self.table("samples", ["sample_id", "status"])

    @cached_property
    def fingerprint(self) -> str:
        paths = [table_path(self.data_dir, t) for t in STUDY_TABLES]
        return input_fingerprint(self.spark, paths) + "-v" + TABLE_VERSION

    # Materialisation --------------------------------------------------------
    def materialize(self, name: str, build) -> DataFrame:
        """Write ``build()`` once below the workspace and return the written table."""
        parts = ("tables", self.fingerprint, name)
        with self._lock:
            folder = latest_complete_run(self.spark, *parts, marker="_SUCCESS") \
                if self.reuse_written else None
            if folder is None:
                folder = new_run_folder(self.spark, *parts)
                build().write.parquet(folder)
            return self.spark.read.parquet(folder)

    @property
    def workspace(self) -> str:
        return f"{checkpoint_root(self.spark).rstrip('/')}/{APP_FOLDER}"

    # Matrix -----------------------------------------------------------------
    @cached_property
    def chosen_rows(self) -> DataFrame:
        return self.materialize(
            "chosen_rows", lambda: quant_src.chosen_rows(self.quant, self.runs))

    @cached_property
    def matrix(self) -> DataFrame:
        return quant_src.matrix_from_rows(self.chosen_rows)

    @cached_property
    def universe(self) -> DataFrame:
        return quant_src.sample_universe(self.chosen_rows).cache()

    @cached_property
    def n_samples(self) -> int:
        return self.universe.count()

    # Labels -----------------------------------------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        return metadata.sample_labels(self.samples)

    @cached_property
    def labelled(self) -> DataFrame:
        """(sample_id, label, class) of samples both in the matrix and labelled."""
        return prepare.labelled_samples(self.universe, self.labels).cache()

    @cached_property
    def codes(self) -> DataFrame:
        return metadata.label_codes(self.labelled)

    # Genes ------------------------------------------------------------------
    @cached_property
    def nonzero(self) -> DataFrame:
        return prepare.nonzero_features(self.matrix)

    @cached_property
    def prevalent(self) -> DataFrame:
        return prepare.prevalent_features(self.matrix, self.n_samples).cache()

    @cached_property
    def dictionary(self) -> DataFrame:
        return prepare.feature_dictionary(self.prevalent).cache()

    @cached_property
    def n_features(self) -> int:
        return self.dictionary.count()

    @cached_property
    def logged(self) -> DataFrame:
        return prepare.log_cells(self.matrix, self.prevalent)

    @cached_property
    def dataset(self) -> DataFrame:
        return self.materialize(
            "dataset", lambda: prepare.labelled_dataset(self.logged, self.labels))

    @cached_property
    def vectors(self) -> DataFrame:
        """(sample_id, class, features array) for every labelled sample."""
        return self.materialize(
            "vectors", lambda: prepare.sample_vectors(
                self.dataset, self.labelled, self.dictionary, self.n_features))

    @cached_property
    def model_vectors(self) -> DataFrame:
        """Vectors for model pipelines: NaN marks a missing value."""
        return self.materialize(
            "model_vectors", lambda: prepare.model_vectors(
                self.dataset, self.labelled, self.dictionary, self.n_features))

    @cached_property
    def feature_names(self) -> list[str]:
        """Gene keys in dictionary order (bounded by the gene dictionary)."""
        return [r["feature_id"] for r in self.dictionary.orderBy("feature_pos").collect()]

    # Wide matrices (new samples to score) ------------------------------------
    @cached_property
    def wide_cells(self) -> DataFrame:
        cells, _ = wide.matrix_cells(self.table("matrix_rows"), self.table("matrix_columns"))
        return cells

    @cached_property
    def matrix_samples(self) -> DataFrame:
        """(sample_id, feature_id, value): log values of the wide-matrix samples,
        each from the matrix with the largest matrix_id that holds it."""
        return (wide.latest_matrix_cells(self.wide_cells)
                .select("sample_id", F.col("gene_id").alias("feature_id"),
                        log2_plus_one("value").alias("value")))

    # Splits -----------------------------------------------------------------
    @cached_property
    def holdout(self) -> DataFrame:
        return sampling.holdout_split(self.labelled).cache()

    @cached_property
    def folds(self) -> DataFrame:
        return sampling.stratified_folds(self.labelled).cache()

    def train_rows(self) -> DataFrame:
        return self.holdout.filter(F.col("split") == "train").select("sample_id", "class")


_STUDIES: dict[tuple[str, str], StudyData] = {}
_STUDIES_LOCK = threading.Lock()


def study(spark: SparkSession, data_dir: str) -> StudyData:
    """The application's ``StudyData`` for ``data_dir``, built again when its input files change."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    current = StudyData(spark, data_dir)
    with _STUDIES_LOCK:
        known = _STUDIES.get(key)
        if known is None or known.fingerprint != current.fingerprint:
            _STUDIES[key] = current
        return _STUDIES[key]
