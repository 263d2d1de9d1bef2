"""Newton fits against optimality conditions and direct search on small made-up data."""

import numpy as np
import pytest

from sparkprep.models import newton


def table(spark, x, y, folds=1):
    return spark.createDataFrame([(r, float(v), i % folds) for i, (r, v) in enumerate(zip(x.tolist(), y))], newton.ROW_SCHEMA).repartition(3)


def test_logistic_path_meets_optimality_conditions(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4)) * [1, 50, .2, 1] + [0, 900, 0, 0]
    y = (x[:, 0] + (x[:, 1] - 900) / 60 + rng.normal(size=400) > .5).astype(float)
    found = newton.fit_logistic_path(table(spark, x, y, 2), ["l2", "l1"], [1, .01], [None, 0, 1])
    assert len(found) == 12
    for (penalty, c, fold), fit in found.items():
        own = np.ones(400, bool) if fold is None else np.arange(400) % 2 != fold
        w, b = fit.weights[:-1], fit.weights[-1]
        pull = c * (1 / (1 + np.exp(-(x[own] @ w + b))) - y[own])
        assert abs(pull.sum()) < 1e-3
        slope = pull @ (x[own] - x.mean(0))
        if penalty == "l2":
            assert np.allclose(slope, -w, atol=2e-3)
        else:
            assert (np.abs(slope) <= 1 + 1e-3).all() and np.allclose(slope[w != 0], -np.sign(w[w != 0]), atol=1e-3)
    assert (found["l1", .01, None].weights[:-1] == 0).any()


def least(f, lo, hi, turns=60):
    """Lowest value of a convex function of one number."""
    for _ in range(turns):
        a, b = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        lo, hi = (lo, b) if f(a) < f(b) else (a, hi)
    return f((lo + hi) / 2)


def test_support_vector_regression_matches_direct_search(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(90, 1))
    y = 3 + 2 * x[:, 0] + rng.standard_t(2, 90) * .4
    loss = lambda w, b, own: w * w / 2 + np.maximum(np.abs(y - w * x[:, 0] - b) - .1, 0)[own].sum()
    fits = newton.fit_together(table(spark, x, y, 3), [newton.Fit(fold=f) for f in (None, 0, 2)], newton.MarginLoss(.1), width=float(y.std()))
    for fit in fits:
        own = np.ones(90, bool) if fit.fold is None else np.arange(90) % 3 != fit.fold
        best = least(lambda w: least(lambda b: loss(w, b, own), -20, 20), -20, 20)
        assert fit.gap <= newton.GAP
        assert best - 1e-9 <= loss(*fit.weights, own) <= best * (1 + newton.GAP)
    with pytest.raises(ValueError):
        newton.fit_together(table(spark, x[:0], y[:0]), [newton.Fit()], newton.LogLoss())
