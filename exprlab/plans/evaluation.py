"""Metric and curve jobs over scored samples.

By default they read :func:`exprlab.plans.preparation.scored_standin`, the
deterministic stand-in scores of the labelled samples, so the metric and curve
code can be checked exactly without training; the same operators evaluate
model scores in the study jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exprlab.operators import curves, metrics
from exprlab.plans.preparation import scored_standin
from exprlab.plans.study import study


def _classes(spark: SparkSession, data_dir: str) -> list[int]:
    return sorted(r["class"] for r in study(spark, data_dir).codes.select("class").collect())


def accuracy_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(scored_standin(spark, data_dir))


def balanced_accuracy_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.balanced_accuracy(scored_standin(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored_standin(spark, data_dir), _classes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scored_standin(spark, data_dir), _classes(spark, data_dir))


def log_loss_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(scored_standin(spark, data_dir))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_points(scored_standin(spark, data_dir))


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_auc(scored_standin(spark, data_dir))


def pr_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_points(scored_standin(spark, data_dir))


def average_precision_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.average_precision(scored_standin(spark, data_dir))


def roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_grid(curves.roc_points(scored_standin(spark, data_dir)))


def pr_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_grid(curves.pr_points(scored_standin(spark, data_dir)))


def roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_band(roc_grid(spark, data_dir))


def pr_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_band(pr_grid(spark, data_dir))
