"""Laws of the modelling jobs on the small tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sparkprep.jobs import modelling
from sparkprep.operators.features import history_at
from sparkprep.plans import model_versions
from sparkprep.plans import training as tr


def test_any_grid_is_scored_and_the_best_refitted(spark, sf001, workdir):
    rows = modelling.tune_logistic_given_grid(spark, sf001, {"c": [1.0, 0.01], "penalty": ["l1"]}, workdir).collect()
    assert [(r.c, r.penalty) for r in rows] == [(1.0, "l1"), (0.01, "l1")]
    assert all(0.9 < r.cv_mean <= 1 for r in rows) and [r.is_best for r in rows].count(True) == 1
    best = tr.load_model(workdir)
    assert best.params == {"c": next(r.c for r in rows if r.is_best), "penalty": "l1"}
    with pytest.raises(ValueError, match="no grid"):
        modelling.tune_logistic_given_grid(spark, sf001, None)


def test_leaderboard_of_regressors(spark, sf001, workdir):
    rows = modelling.compare_spending_models(spark, sf001, workdir).collect()
    assert [r.model for r in rows] == ["random_forest", "linear_regression", "svr"]
    best = max(rows, key=lambda r: r.cv_mean)
    assert [r for r in rows if r.is_best] == [best] and all(r.cv_mean <= 0 <= r.cv_std for r in rows)
    spread = spark.read.parquet(f"{sf001}/customer_profiles.parquet").where("not isnan(spending_score)").agg(F.var_pop("spending_score")).first()[0]
    assert -best.cv_mean <= 1.1 * spread
    assert tr.load_model(workdir).name == best.model


def test_rows_for_any_target(spark, sf001):
    out = modelling.prepare_data_for_targets(spark, sf001).persist()
    table = spark.read.parquet(f"{sf001}/customer_profiles.parquet")
    tasks = {(r.target, r.task) for r in out.select("target", "task").distinct().collect()}
    assert tasks == {("education", "classification"), ("high_value_customer", "classification"), ("spending_score", "regression")}
    for target, kind in (("education", "string"), ("high_value_customer", "double"), ("spending_score", "double")):
        own = out.where(F.col("target") == target)
        n = table.where(f"{target} is not null" + (f" and not isnan({target})" if target == "spending_score" else "")).count()
        assert own.count() == n and own.where("split = 'test'").count() == math.ceil(0.2 * n)
        assert own.select(F.size("features")).distinct().count() == 1
        assert own.where("text_label is null" if kind == "string" else "number_label is null").isEmpty()
        assert own.where(F.exists("features", lambda x: x.isNull() | F.isnan(x))).isEmpty()
    with pytest.raises(ValueError):
        modelling.prepare_data_for_targets(spark, sf001, ["absent"])


def test_report_of_a_saved_regressor(spark, sf001, workdir):
    row = modelling.report_saved_spending_model(spark, sf001, workdir).first()
    assert row.task == "regression" and "numTrees=100" in row.parameters and "seed=42" in row.parameters
    assert math.isclose(row.rmse ** 2, row.mse, rel_tol=1e-9) and row.mae <= row.rmse and row.r2_score <= 1


def test_the_better_model_stays_in_use(spark, sf001, workdir):
    rows = {r.model: r for r in modelling.retrain_high_value_model(spark, sf001, workdir).collect()}
    assert rows["saved"].test_rows == rows["retrained"].test_rows > 0
    assert rows["retrained"].kept == (rows["retrained"].accuracy > rows["saved"].accuracy) != rows["saved"].kept
    kept = next(r for r in rows.values() if r.kept)
    model = model_versions.current_model(spark, workdir)
    assert model.train_rows == kept.train_rows
    # A stop while the next version is written leaves no marker, so the old model stays.
    tr.save_model(model, f"{workdir}/v=7")
    assert model_versions.current_version(spark, workdir) < 7
    assert model_versions.current_model(spark, f"{workdir}/nothing") is None


def test_history_knows_nothing_of_later_purchases(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    # Made-up purchases, one delivered twice.
    rows = [(1, 7, day(1, 5), 10.0, 1), (1, 7, day(1, 5), 10.0, 1), (2, 7, day(6, 30), float("nan"), 2), (3, 7, day(7, 1), 5.0, None),
            (4, 8, day(6, 1), None, 1), (5, 8, day(10, 1), 1.0, 1), (6, None, day(1, 1), 1.0, 1), (7, 9, day(8, 1), 3.0, 1)]
    schema = "purchase_id long, customer_id long, event_ts timestamp_ntz, amount double, quantity long"
    known = lambda rows: {(r.cutoff, r.customer_id): r for r in history_at(spark.createDataFrame(rows, schema), ["2024-07-01", "2024-10-01"], 90).collect()}
    got = known(rows)
    assert {k: (r.purchases, r.total_amount, r.last_purchase_at, r.bought_again) for k, r in got.items()} == {
        ("2024-07-01", 7): (2, 10.0, day(6, 30), 1), ("2024-07-01", 8): (1, None, day(6, 1), 0),
        ("2024-10-01", 7): (3, 15.0, day(7, 1), 0), ("2024-10-01", 8): (1, None, day(6, 1), 1), ("2024-10-01", 9): (1, 3.0, day(8, 1), 0)}
    later = known(rows[:5] + [(50, 8, day(11, 1), 900.0, 9), (51, 7, day(12, 1), 900.0, 9)] + rows[6:])
    for key, row in got.items():
        assert row.asDict() | {"bought_again": 0} == later[key].asDict() | {"bought_again": 0}


def test_repeat_customers_are_predicted(spark, sf001, workdir):
    out = modelling.predict_repeat_customers(spark, sf001, path=workdir).persist()
    n, hits, buyers = out.agg(F.count("*"), F.count_if(F.col("label") == F.col("prediction")), F.sum("label")).first()
    assert n == out.select("customer_id").distinct().count() > 0
    assert hits / n >= max(buyers, n - buyers) / n - 0.05
    assert out.where("(probability > 0.5) != (prediction = 1) and probability != 0.5").isEmpty()


def test_full_run_for_a_numeric_target(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    found = {(r.section, r.name): r.value for r in modelling.train_spending_models(spark, tables, workdir).collect()}
    assert [n for s, n in found if s == "leaderboard"] == ["random_forest", "linear_regression", "svr"]
    assert {n for s, n in found if s == "setting"} == {"num_trees", "max_depth", "min_samples_split", "min_samples_leaf"}
    n = modelling.regression_split(spark, tables).count()
    assert found["holdout", "test_rows"] == math.ceil(0.2 * n)
    assert math.isclose(found["holdout", "rmse"] ** 2, found["holdout", "mse"], rel_tol=1e-9)
    shares = [v for (s, _), v in found.items() if s == "importance"]
    assert len(shares) == 10 and min(shares) >= 0 and sum(shares) <= 1 + 1e-9
    assert tr.load_model(f"{workdir}/model").task == "regression"
