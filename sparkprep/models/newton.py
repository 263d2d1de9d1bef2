"""Linear models fitted by Newton steps, many models in each pass over the rows.

A pass adds up, for every model that is still moving, its losses, their slope and their curvature; the small
equation systems are solved on the driver.  So settings and cross-validation folds share the passes, and a
grid costs about as many of them as its slowest model.  Fits end when the next step promises no gain, or, for
support vector regression, when the gap between the objective and its dual bound is small.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_SCHEMA = "features array<double>, label double, fold int"
STEPS = np.append(0.5 ** np.arange(10), 0.0)  # shares of a step that are tried in one pass
GAIN = 1e-9
GAP = 1e-3
CALM = 0.05
NARROWER = 0.3
MOST_PASSES = 500  # a fit that needs more raises an error

Expand = Callable[[np.ndarray], np.ndarray]


@dataclass
class Fit:
    """One model: ``0.5 |w|^2`` (l2) or ``|w|`` (l1) plus ``c`` times the losses of all rows outside ``fold``.

    ``weights`` end with the intercept, which is not penalized.  They are the start of a fit and then its result.
    """
    c: float = 1.0
    penalty: str = "l2"
    fold: int | None = None
    weights: np.ndarray | None = None
    gap: float = math.inf  # share of the objective that a better solution could save at most


class LogLoss:
    """Labels 0 and 1."""
    def __call__(self, score: np.ndarray, label: np.ndarray, width: float, calm: float) -> tuple[np.ndarray, ...]:
        p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        return np.logaddexp(0, score) - label * score, p - label, p * (1 - p)


@dataclass
class MarginLoss:
    """Distance beyond ``epsilon``, with its corner rounded over ``width``.

    The loss is straight outside the corner.  There it takes ``calm`` times the curvature of the parabola that
    touches it from above, so steps stay short where few rows are in the corner; with all of it, no step overshoots.
    """
    epsilon: float = 0.1

    def __call__(self, score: np.ndarray, label: np.ndarray, width: float, calm: float) -> tuple[np.ndarray, ...]:
        rest = label - score
        beyond = np.maximum(np.abs(rest) - self.epsilon, 0)
        pull = np.minimum(beyond / width, 1)
        curve = np.where(beyond >= width, calm / np.maximum(beyond, width), (beyond > 0) / width)
        return np.where(beyond < width, beyond * pull / 2, beyond - width / 2), -np.sign(rest) * pull, curve


def as_rows(df: DataFrame, features: str, label: str, fold: str | None = None) -> DataFrame:
    """The columns that fits read; rows without a label are left out."""
    fold_col = F.col(fold) if fold else F.lit(-1)
    return df.select(vector_to_array(features).alias("features"), F.col(label).cast("double").alias("label"),
                     fold_col.cast("int").alias("fold")).where("label is not null")


def _columns(batch: pa.RecordBatch, expand: Expand | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    x = expand(x) if expand else x
    return np.hstack([x, np.ones((len(x), 1))]), batch["label"].to_numpy(), batch["fold"].to_numpy()


def _totals(rows: DataFrame, per_task: Callable) -> dict[tuple[int, int], np.ndarray]:
    """Sums over all tasks of the vectors that each gives as (fit, line, values)."""
    found = rows.mapInArrow(per_task, "fit int, line int, part array<double>").groupBy("fit", "line").agg(
        Summarizer.sum(array_to_vector("part")).alias("total"))
    return {(r.fit, r.line): r.total.toArray() for r in found.collect()}


def _lines(values: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    keys = list(values)
    return pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys], pa.int32()) for i in (0, 1)] + [pa.array([values[k].tolist() for k in keys], pa.list_(pa.float64()))],
                                      ["fit", "line", "part"])


def scaling(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every feature; 1 for a constant one."""
    row = rows.select(array_to_vector("features").alias("v")).agg(Summarizer.mean(F.col("v")).alias("m"), Summarizer.std(F.col("v")).alias("s")).first()
    spread = row.s.toArray()
    return row.m.toArray(), np.where(spread > 0, spread, 1.0)


class _Path:
    """Where a fit is, the step it tries next, and what the last pass found there."""
    def __init__(self, fit: Fit, size: int, shrink: np.ndarray, width: float):
        self.fit, self.shrink, self.width, self.open = fit, shrink, width, True
        self.calm = CALM
        self.at = np.zeros(size) if fit.weights is None else fit.weights.copy()
        self.step = np.zeros(size)

    def penalty(self, weights: np.ndarray) -> float:
        w = weights[:-1] * self.shrink
        return float(np.abs(w).sum() if self.fit.penalty == "l1" else w @ w / 2)

    def newton_step(self, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
        """Step to the least of the quadratic model, and the gain it promises."""
        curve = curve + np.eye(len(slope)) * 1e-10 * (1 + np.trace(curve) / len(slope))
        if self.fit.penalty == "l2":
            ridge = np.append(self.shrink ** 2, 0)
            slope = slope + ridge * self.at
            step = np.linalg.solve(curve + np.diag(ridge), -slope)
            return step, float(-slope @ step / 2)
        weight, cost = self.at.copy(), np.append(self.shrink, 0)
        pull = slope.copy()  # slope of the quadratic model at ``weight``
        while True:
            largest = 0.0
            for j in range(len(weight)):
                target = weight[j] - pull[j] / curve[j, j]
                new = math.copysign(max(abs(target) - cost[j] / curve[j, j], 0), target)
                change = new - weight[j]
                weight[j] = new
                pull += curve[j] * change
                largest = max(largest, change * change * curve[j, j])
            if largest <= 1e-14 * (1 + abs(slope @ self.at)):
                break
        step = weight - self.at
        return step, float(-slope @ step - step @ curve @ step / 2 + cost @ (np.abs(self.at) - np.abs(weight)))

    def advance(self, sums: np.ndarray, slope: np.ndarray, curve: np.ndarray, epsilon: float | None) -> None:
        """Take the best share of the step tried; then choose the next step, or end."""
        c = self.fit.c
        objective = [c * v + self.penalty(self.at + t * self.step) for t, v in zip(STEPS, sums)]
        best = int(np.argmin(objective)) if self.step.any() else 0
        self.at = self.at + STEPS[best] * self.step
        if best:  # slope and curvature belong to the whole step, so the next pass finds them here
            self.open = STEPS[best] > 0 or epsilon is not None
            self.step = np.zeros_like(self.at)
            self.calm = min(4 * self.calm, 1.0)
            return
        self.step, gain = self.newton_step(c * slope, c * curve)
        if epsilon is None:
            self.open = gain > GAIN * (1 + abs(objective[best]))
            if not self.open:
                self.at = self.at + self.step  # so close, the quadratic model is right
            return
        true_loss, pulled, pull = sums[len(STEPS):]
        primal = c * true_loss + self.penalty(self.at)
        dual = c * (pulled - epsilon * pull) - c * c * float(slope[:-1] @ slope[:-1]) / 2 - abs(c * slope[-1] * self.at[-1])
        self.fit.gap = (primal - dual) / max(primal, 1e-300)
        self.open = self.fit.gap > GAP
        self.calm = max(self.calm / 2, CALM)
        rounding = c * (true_loss - sums[0])
        if rounding > max(primal - dual, GAP * primal) / 2:  # else the gap is left by the steps, not by the corner
            self.width *= NARROWER


def fit_together(rows: DataFrame, fits: list[Fit], loss, expand: Expand | None = None,
                 shrink: np.ndarray | None = None, width: float = 1.0) -> list[Fit]:
    """Fit all models on ``rows`` (see :func:`as_rows`), each from its own start.

    ``expand`` maps a block of features to the model's inputs; a weight counts ``shrink`` times in its penalty.
    """
    epsilon = getattr(loss, "epsilon", None)
    first = rows.first()
    if first is None:
        raise ValueError("no training rows with a label")
    inputs = np.array([first.features], np.float64)
    size = (expand(inputs) if expand else inputs).shape[1] + 1
    paths = [_Path(f, size, np.ones(size - 1) if shrink is None else shrink, width) for f in fits]
    for _ in range(MOST_PASSES):
        now = {i: (p.at, p.step, p.width, p.calm, p.fit.fold) for i, p in enumerate(paths) if p.open}
        if not now:
            break

        def add(batches):
            sums = {i: np.zeros(len(STEPS) + 3) for i in now}
            slopes, curves = {i: np.zeros(size) for i in now}, {i: np.zeros((size, size)) for i in now}
            for batch in batches:
                x, label, fold = _columns(batch, expand)
                for i, (at, step, width, calm, without) in now.items():
                    own = np.ones(len(x), bool) if without is None else fold != without
                    z, y = x[own], label[own]
                    start, move = z @ at, z @ step
                    for k, share in enumerate(STEPS if step.any() else STEPS[:1]):
                        sums[i][k] += loss(start + share * move, y, width, calm)[0].sum()
                    _, slope, curve = loss(start + move, y, width, calm)
                    slopes[i] += slope @ z
                    curves[i] += (z * curve[:, None]).T @ z
                    if epsilon is not None:
                        rest = np.abs(y - start - move)
                        sums[i][len(STEPS):] += np.maximum(rest - epsilon, 0).sum(), -slope @ y, np.abs(slope).sum()
            yield _lines({(i, k): v for i in now for k, v in enumerate([sums[i], slopes[i], *curves[i]])})

        totals = _totals(rows, add)
        for i in now:
            curve = np.array([totals[i, k + 2] for k in range(size)])
            paths[i].advance(totals[i, 0], totals[i, 1], curve, epsilon)
    else:
        raise RuntimeError(f"models did not converge in {MOST_PASSES} passes")
    for p in paths:
        p.fit.weights = p.at
    return fits


def fit_logistic_path(rows: DataFrame, penalties: list[str], costs: list[float], folds: list[int | None]) -> dict[tuple, Fit]:
    """Logistic regressions for every penalty, cost and left-out fold, keyed by these.

    Costs are fitted in ascending order, each from the weights of the one before; penalties and folds share
    the passes.  Features are standardized inside, and weights come back for the features as they are.
    """
    mean, spread = scaling(rows)
    found: dict[tuple, Fit] = {}
    last: dict[tuple, np.ndarray] = {}
    for c in sorted(set(costs)):
        fits = [Fit(c, p, f, last.get((p, f))) for p in dict.fromkeys(penalties) for f in folds]
        for fit in fit_together(rows, fits, LogLoss(), lambda x: (x - mean) / spread, 1 / spread):
            last[fit.penalty, fit.fold] = fit.weights
            w = fit.weights[:-1] / spread
            found[fit.penalty, c, fit.fold] = Fit(c, fit.penalty, fit.fold, np.append(w, fit.weights[-1] - w @ mean))
    return found


def fold_scores(rows: DataFrame, fits: list[Fit], classes: bool, expand: Expand | None = None) -> list[float]:
    """Score of each fit on the fold it left out: accuracy, or the negated mean squared error."""
    weights = np.array([f.weights for f in fits]).T
    folds = [f.fold for f in fits]

    def add(batches):
        sums = np.zeros((len(folds), 2))
        for batch in batches:
            x, label, fold = _columns(batch, expand)
            score = x @ weights
            good = (score > 0) == (label[:, None] > 0) if classes else -(score - label[:, None]) ** 2
            own = fold[:, None] == np.array(folds)
            sums += np.stack([(good * own).sum(0), own.sum(0)], 1)
        yield _lines({(i, 0): s for i, s in enumerate(sums)})

    totals = _totals(rows, add)
    return [float(totals[i, 0][0] / max(totals[i, 0][1], 1)) for i in range(len(fits))]
