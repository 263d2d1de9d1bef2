"""The estimators of the workflow, configured as their classical counterparts.

* forests: MLlib forests with 100 trees, depth up to MLlib's cap of 30 (the
  counterpart of "no limit"), sqrt features per split for classification and
  all features for regression, seed 42 (for large tables without a depth limit see
  :mod:`sparkprep.models.deep_forest`);
* logistic regression: L2 penalty ``0.5 |w|^2 + C * sum(log loss)``, or L1 with ``sum |w|``; MLlib
  minimizes ``mean(loss) + regParam / 2 * |w|^2``, the same optimum with
  ``regParam = 1 / (C * n)`` and no internal standardization;
* linear regression: ordinary least squares (no penalty, normal equations);
* support vector machines: see :mod:`sparkprep.models.kernels`.
"""

from __future__ import annotations

from pyspark.ml.classification import (LinearSVC, LogisticRegression, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from sparkprep.models.features import FEATURES, LABEL

MAX_DEPTH = 30  # MLlib's deepest tree; stands for "no depth limit"
SEED = 42


def forest_classifier(num_trees: int = 100, max_depth: int | None = None,
                      min_instances_per_node: int = 1, seed: int = SEED,
                      features: str = FEATURES) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=features, labelCol=LABEL, numTrees=num_trees,
                                  maxDepth=MAX_DEPTH if max_depth is None else max_depth,
                                  minInstancesPerNode=min_instances_per_node,
                                  featureSubsetStrategy="sqrt", maxBins=32, seed=seed,
                                  maxMemoryInMB=1024, cacheNodeIds=True)


def forest_regressor(num_trees: int = 100, max_depth: int | None = None,
                     min_instances_per_node: int = 1, seed: int = SEED,
                     features: str = FEATURES) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=features, labelCol=LABEL, numTrees=num_trees,
                                 maxDepth=MAX_DEPTH if max_depth is None else max_depth,
                                 minInstancesPerNode=min_instances_per_node,
                                 featureSubsetStrategy="all", maxBins=32, seed=seed,
                                 maxMemoryInMB=1024, cacheNodeIds=True)


def logistic_regression(n_rows: int, c: float = 1.0, penalty: str = "l2", max_iter: int = 1000,
                        features: str = FEATURES) -> LogisticRegression:
    if penalty not in ("l1", "l2"):
        raise ValueError(f"unknown penalty {penalty!r}")
    return LogisticRegression(featuresCol=features, labelCol=LABEL, maxIter=max_iter,
                              regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=float(penalty == "l1"),
                              standardization=False, fitIntercept=True, tol=1e-6)


def linear_regression(features: str = FEATURES) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=LABEL, regParam=0.0,
                            elasticNetParam=0.0, solver="normal", fitIntercept=True,
                            standardization=False)


def linear_svc(n_rows: int, classes: int, c: float = 1.0, features: str = FEATURES):
    svc = LinearSVC(featuresCol=features, labelCol=LABEL, regParam=1.0 / (c * max(n_rows, 1)),
                    maxIter=100, tol=1e-4, standardization=False, fitIntercept=True)
    if classes > 2:
        return OneVsRest(classifier=svc, featuresCol=features, labelCol=LABEL)
    return svc
