"""Forests grown in cells: as good as grown whole, saved and loaded, and never whole in one place."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.models import deep_forest as deep
from sparkprep.plans import training as tr


@pytest.fixture(scope="module")
def points(spark):
    # Made-up points; the class is whether both coordinates have the same sign, the height is their sum.
    at = np.random.default_rng(0).uniform(-1, 1, (1500, 2)).tolist()
    return spark.createDataFrame([(i, x, y, "same" if x * y > 0 else "other", x + y) for i, (x, y) in enumerate(at)],
                                 "id long, x double, y double, sign string, height double").persist()


@pytest.fixture
def small_cells(monkeypatch):
    fit = deep.fit_deep_forest
    monkeypatch.setattr(tr, "DEEP_FOREST_ROWS", 1000)
    monkeypatch.setattr(tr, "fit_deep_forest", lambda *args, **more: fit(*args, cell_rows=200, **more))


def test_large_forest_classifies_saves_and_reloads(spark, points, small_cells, workdir):
    model = tr.fit_model(points, "random_forest", "classification", ["x", "y"], [], "sign", num_trees=10)
    forest = model.pipeline.stages[-1]
    assert isinstance(forest, deep.DeepForest)
    # Every tree has levels above its cells, which hold most nodes.
    assert 10 * 7 < len(forest.about["nodes"]) < 10 * 60
    assert abs(sum(forest.featureImportances) - 1) < 1e-9
    tr.save_model(model, f"{workdir}/model")
    before, after = (tr.predict(m, points, keep=["id", "sign"]).orderBy("id").collect() for m in (model, tr.load_model(f"{workdir}/model")))
    assert before == after and [r["id"] for r in before] == list(range(1500))
    assert np.mean([r["sign"] == r["prediction"] for r in before]) > 0.97
    assert all((r["prediction"] == "same") == (r["probability"] > 0.5) for r in before if r["probability"] != 0.5)


def test_large_forest_predicts_numbers_the_same_each_time(spark, points, small_cells):
    fit = lambda rows: tr.predict(tr.fit_model(rows, "random_forest", "regression", ["x", "y"], [], "height", num_trees=10),
                                  points, keep=["id", "height"]).orderBy("id").collect()
    first = fit(points)
    assert first == fit(points.repartition(3))
    assert np.mean([(r["height"] - r["prediction"]) ** 2 for r in first]) < 0.01
    highest = max(r["height"] for r in first)
    assert all(-highest - 2 < r["prediction"] <= highest for r in first)


def test_cells_grow_to_the_end_or_to_the_fewest_rows():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 32, (500, 3)).astype(np.uint8), axis=0)
    target, weight = rng.random(len(codes)), np.ones(len(codes), np.uint8)
    for fewest in (1, 5):
        nodes, _ = deep.grow(codes, target, weight, 0, deep.Rules(0, 3, fewest, 2, 1), rng)
        leaf = deep.descend(nodes, codes, np.zeros(len(codes), np.int64))
        assert np.unique(leaf, return_counts=True)[1].min() >= fewest
        assert (fewest > 1) or np.allclose(nodes["value"][leaf, 0], target)


def test_rare_values_have_a_bin_of_their_own(spark):
    # Made-up: one row in 500 has the value 1.
    rows = spark.range(1000).select(F.array((F.col("id") % 500 == 0).cast("double"), F.col("id").cast("double")).alias("features"))
    few, many = deep.cut_points(rows, 2)
    assert few == [0.0] and len(many) == deep.BINS - 1


def test_splits_of_small_nodes_are_those_of_the_histograms():
    rng = np.random.default_rng(3)
    at, codes = np.sort(rng.integers(0, 60, 700)), rng.integers(0, 32, (700, 4)).astype(np.uint8)
    weight, tries = rng.integers(1, 4, 700).astype(np.uint8), np.repeat(np.arange(4)[:, None], 60, axis=1)
    for classes, target in ((0, rng.random(700)), (3, rng.integers(0, 3, 700).astype(float))):
        stats = deep.histogram(codes, target, weight, at, tries[0], 60, classes).sum(axis=2)
        for min_leaf in (1, 6):
            wide = deep.best_splits((deep.histogram(codes, target, weight, at, f, 60, classes) for f in tries), min_leaf, classes)
            few = deep.best_splits_of_few(codes, target, weight, at, tries, stats, min_leaf, classes)
            split = wide[0] > 0
            assert split.any() and all(np.allclose(a[split], b[split]) for a, b in zip(wide, few)) and not few[0][~split].any()


def test_rows_with_equal_bins_count_as_one_and_give_the_same_tree():
    rng = np.random.default_rng(8)
    codes = np.concatenate([rng.integers(0, 3, (3000, 4)), np.zeros((3000, 12), int)], axis=1).astype(np.uint8)
    codes[:, 4:] = 31 * (codes[:, :1] > 1)  # so many wide columns that one number cannot hold a row
    weight = rng.integers(1, 4, 3000).astype(np.uint8)
    for classes in (2, 0):
        target = (codes[:, 0] + rng.integers(0, 2, 3000) > 1).astype(float) if classes else codes[:, 0] * 8.0 + codes[:, 1] * 2 + rng.integers(0, 2, 3000)
        rules = deep.Rules(classes, 16, 5, 2, 1)
        merged = deep.merge_equal(codes, target, weight, classes)
        assert len(merged[0]) <= 81 * max(classes, 1) and merged[2].sum() == weight.sum()
        trees = [deep.grow(*rows, 0, rules, np.random.default_rng(2))[0] for rows in ((codes, target, weight), merged)]
        said = [t["value"][deep.descend(t, codes, np.zeros(3000, np.int64))] for t in trees]
        assert len(trees[0]) > 5 and np.allclose(*said)
