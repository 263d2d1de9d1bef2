"""Fitted models: better than trivial baselines, reload to identical predictions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.operators.split import train_test_split
from sparkprep.plans import training as tr


@pytest.fixture(scope="module")
def rings(spark):
    # Made-up points on two circles (radius 1 and 3) with noise; the radius is the target.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(600):
        r = 1.0 if i % 2 else 3.0
        a = rng.uniform(0, 2 * math.pi)
        rows.append((i, r * math.cos(a) + rng.normal(0, 0.1), r * math.sin(a) + rng.normal(0, 0.1),
                     int(r == 3.0), r))
    return spark.createDataFrame(rows, "id long, x double, y double, cls long, radius double")


def _acc(model, test, label):
    pred = tr.predict(model, test, keep=[label])
    return pred.agg(F.avg((F.col(label) == F.col("prediction")).cast("double"))).first()[0]


def test_kernel_svm_beats_linear_on_rings(spark, rings):
    split = train_test_split(rings, 0.25, 42, stratify="cls")
    train, test = (split.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    svm = tr.fit_model(train, "svm", "classification", ["x", "y"], [], "cls")
    logit = tr.fit_model(train, "logistic_regression", "classification", ["x", "y"], [], "cls")
    assert _acc(svm, test, "cls") > 0.9
    assert _acc(svm, test, "cls") > _acc(logit, test, "cls") + 0.2


def test_kernel_svr_beats_linear_on_rings(spark, rings):
    split = train_test_split(rings, 0.25, 42)
    train, test = (split.where(F.col("split") == s).drop("split") for s in ("train", "test"))
    svr = tr.fit_model(train, "svr", "regression", ["x", "y"], [], "radius")
    ols = tr.fit_model(train, "linear_regression", "regression", ["x", "y"], [], "radius")
    assert tr.neg_mse_of(tr.predict(svr, test, keep=["radius"]), "radius") > \
        tr.neg_mse_of(tr.predict(ols, test, keep=["radius"]), "radius") * 0.5


def test_forest_saves_and_reloads(spark, rings, workdir):
    model = tr.fit_model(rings, "random_forest", "classification", ["x", "y"], [], "cls",
                         num_trees=10)
    tr.save_model(model, f"{workdir}/model")
    loaded = tr.load_model(f"{workdir}/model")
    a = tr.predict(model, rings, keep=["id"]).orderBy("id").collect()
    b = tr.predict(loaded, rings, keep=["id"]).orderBy("id").collect()
    assert a == b
    imp = model.pipeline.stages[-1].featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9


def test_forest_is_repeatable_under_repartition(spark, rings):
    m1 = tr.fit_model(rings, "random_forest", "classification", ["x", "y"], [], "cls", num_trees=5)
    m2 = tr.fit_model(rings.repartition(3).orderBy(F.rand(1)), "random_forest", "classification",
                      ["x", "y"], [], "cls", num_trees=5)
    a = tr.predict(m1, rings, keep=["id"]).orderBy("id").collect()
    b = tr.predict(m2, rings, keep=["id"]).orderBy("id").collect()
    assert a == b


def test_fit_partitions_stay_small_as_rows_grow(spark):
    sizes = tr.fit_order(spark.range(1_500_000)).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.count("*")).first()
    assert sizes[0] < 180_000 and sizes[1] == 10


def test_ols_matches_numpy(spark, sf001):
    from sparkprep.jobs.modelling import linear_regression_spending
    got = {r.term: r for r in linear_regression_spending(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/customer_profiles.parquet").toPandas()
    cols = ["age", "income", "years_as_customer", "num_purchases", "spending_score"]
    data = pdf[cols].astype(float).dropna()
    x = np.column_stack([np.ones(len(data))] + [data[c].to_numpy() for c in cols[:-1]])
    y = data["spending_score"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    for term, b in zip(["intercept"] + cols[:-1], beta):
        assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(got["intercept"].r2, r2, rel_tol=1e-6)
    assert got["intercept"].rows == len(data)
