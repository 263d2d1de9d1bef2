"""Radial-kernel models on Spark through random Fourier features.

An RBF kernel ``exp(-gamma |x - y|^2)`` is approximated by the inner product
of ``z(x) = sqrt(2 / D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)`` and
``b ~ U(0, 2 pi)`` (Rahimi and Recht, "Random Features for Large-Scale Kernel
Machines", NIPS 2007).  Inputs are standardized first and ``gamma`` follows
the common "scale" rule, ``1 / (d * Var(X))``.  The map is one SQL projection
with the drawn weights as literals, so it runs in the JVM, is saved with the
model, and a linear model on ``z`` plays the kernel machine:

* classification: ``LinearSVC`` (hinge loss, L2), one-vs-rest above two classes;
* regression: epsilon-insensitive loss with an L2 penalty, minimized by Newton steps
  (:mod:`sparkprep.models.newton`), each one distributed aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.models.features import quote, sql_literal
from sparkprep.models.newton import Fit, MarginLoss, fit_together

RFF_PREFIX = "__rff_"
RFF_FEATURES = "rff_features"


@dataclass
class FourierMap:
    inputs: list[str]
    means: list[float]
    scales: list[float]
    weights: np.ndarray  # D x d
    offsets: np.ndarray  # D
    gamma: float

    @property
    def components(self) -> int:
        return len(self.offsets)

    def output_columns(self) -> list[str]:
        return [f"{RFF_PREFIX}{i}" for i in range(self.components)]

    def expand(self, x: np.ndarray) -> np.ndarray:
        """The same map as :meth:`select_sql`, for blocks of rows without gaps."""
        x = (x - np.array(self.means)) / np.array(self.scales)
        return math.sqrt(2.0 / self.components) * np.cos(x @ self.weights.T + self.offsets)

    def select_sql(self) -> str:
        """One array expression: z = sqrt(2/D) cos(b + W x) over the standardized x.

        Weights and offsets are array literals, so the statement stays small
        whatever D is, and the projection stays in the JVM.
        """
        norm = math.sqrt(2.0 / self.components)
        x = ", ".join(f"((coalesce({quote(c)}, {sql_literal(float(m))}) - {sql_literal(float(m))})"
                      f" / {sql_literal(float(s))})"
                      for c, m, s in zip(self.inputs, self.means, self.scales))
        w = ", ".join("array(" + ", ".join(sql_literal(float(v)) for v in row) + ")"
                      for row in self.weights)
        b = ", ".join(sql_literal(float(v)) for v in self.offsets)
        z = (f"transform(sequence(0, {self.components - 1}), i -> {sql_literal(norm)} * "
             f"cos(element_at(array({b}), i + 1) + aggregate(zip_with(array({x}), "
             f"element_at(array({w}), i + 1), (a, v) -> a * v), 0D, (acc, t) -> acc + t)))")
        return f"SELECT *, {z} AS {quote(RFF_PREFIX + 'all')} FROM __THIS__"

    def unpack_sql(self) -> str:
        cols = ", ".join(f"{quote(RFF_PREFIX + 'all')}[{i}] AS {quote(c)}"
                         for i, c in enumerate(self.output_columns()))
        return f"SELECT *, {cols} FROM __THIS__"

    def stages(self) -> list:
        return [SQLTransformer(statement=self.select_sql()),
                SQLTransformer(statement=self.unpack_sql()),
                VectorAssembler(inputCols=self.output_columns(), outputCol=RFF_FEATURES)]


def fit_fourier_map(train: DataFrame, inputs: list[str], components: int = 100,
                    seed: int = 42) -> FourierMap:
    """Standardize the inputs on the training rows and draw the Fourier weights."""
    aggs = []
    for i, c in enumerate(inputs):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    means = [row[f"m{i}"] or 0.0 for i in range(len(inputs))]
    scales = [row[f"s{i}"] if row[f"s{i}"] and row[f"s{i}"] > 0 else 1.0
              for i in range(len(inputs))]
    d = max(len(inputs), 1)
    # After standardization every input has variance 1 (a constant one, 0);
    # the "scale" rule then gives gamma = 1 / (d * mean variance).
    variances = [1.0 if row[f"s{i}"] and row[f"s{i}"] > 0 else 0.0 for i in range(len(inputs))]
    var_all = sum(variances) / d or 1.0
    gamma = 1.0 / (d * var_all)
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(inputs)))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return FourierMap(list(inputs), means, scales, weights, offsets, gamma)


@dataclass
class LinearScorer:
    """``intercept + sum(w_i * column_i)`` as a saved SQL stage."""

    columns: list[str]
    weights: list[float]
    intercept: float
    output: str = "prediction"

    def stage(self) -> SQLTransformer:
        terms = " + ".join(f"{sql_literal(float(w))} * {quote(c)}"
                           for w, c in zip(self.weights, self.columns))
        return SQLTransformer(statement=f"SELECT *, ({sql_literal(float(self.intercept))} + "
                                        f"{terms}) AS {quote(self.output)} FROM __THIS__")


def fit_epsilon_svr(rows: DataFrame, fourier: FourierMap, c: float = 1.0, epsilon: float = 0.1,
                    folds: Sequence[int | None] = (None,)) -> list[Fit]:
    """Minimize ``0.5 |w|^2 + C * sum(max(0, |y - w.z - b| - epsilon))``, once for each fold to leave out.

    ``rows`` come from :func:`sparkprep.models.newton.as_rows`.  All folds share the passes over the data, and
    each fit ends when its objective is within 0.1% of the bound that its dual gives.
    """
    spread = rows.agg(F.stddev_pop("label")).first()[0] or 1.0
    return fit_together(rows, [Fit(c, fold=f) for f in folds], MarginLoss(epsilon), fourier.expand, width=spread)


def scorer(fit: Fit, fourier: FourierMap) -> LinearScorer:
    return LinearScorer(fourier.output_columns(), fit.weights[:-1].tolist(), float(fit.weights[-1]))
