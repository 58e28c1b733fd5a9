"""exprlab: case/control classification studies on expression matrices, on Spark.

The package turns per-sample quantification rows (or wide matrices) into a
filtered, log-transformed, labelled dataset; ranks genes by ANOVA; makes
stratified holdout splits and folds; trains class-weighted random forests and
boosted trees with MLlib; tunes them by grid search and nested cross-validation;
and reports metrics, ROC / precision-recall curves, importances and tree Shapley
attributions as DataFrames.

Layout:
  sources/    reading and cleaning the input tables, persistence of models
  functions/  column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks (preparation, selection,
              sampling, metrics, curves, models, tuning, explanation)
  plans/      the study jobs that compose the operators, one per result table
  streaming/  incremental maintenance of the expression matrix
"""

__version__ = "0.1.0"
