"""Edge cases of the operators on small tables built here, checked by hand values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.functions.quantiles import exact_quantiles, exact_quantiles_by
from sparkprep.operators import  encoding, profile
from sparkprep.operators.split import kfold, train_test_split

EDGES = [(1, 1.0, 10.0, 5.0), (2, 2.0, None, 5.0), (3, 3.0, 30.0, 5.0), (4, 4.0, 40.0, 5.0),
         (5, 100.0, 50.0, 5.0), (6, None, 60.0, 5.0)]


@pytest.fixture()
def edges(spark):
    return spark.createDataFrame(EDGES, "id long, x double, y double, c double")


@pytest.fixture()
def edges_nan(spark):
    rows = [(i, float("nan") if x is None else x, float("nan") if y is None else y, c)
            for i, x, y, c in EDGES]
    return spark.createDataFrame(rows, "id long, x double, y double, c double")


def test_correlation_pairwise_and_constant(edges, edges_nan):
    for df in (edges, edges_nan):
        m = {(r.row_column, r.col_column): r for r in profile.correlation_matrix(df).collect()}
        assert m[("x", "y")].pairs == 4
        assert abs(m[("x", "y")].correlation - 0.701616) < 1e-6
        assert m[("c", "x")].correlation is None
        assert m[("x", "x")].correlation == 1.0


def test_dummies_drop_first_level(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "s string")
    model = encoding.fit_dummies(df, ["s"])
    assert model.output_columns() == ["s_b", "s_c"]
    rows = model.transform(df).collect()
    assert [(r.s_b, r.s_c) for r in rows] == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(2000, 1.5)])
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(values)], "v double, g long")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["v"], probs)["v"]
    assert np.allclose(got, np.quantile(values, probs), rtol=0, atol=1e-12)
    by = exact_quantiles_by(df, ["g"], ["v"], [0.5])
    for g in range(3):
        assert math.isclose(by[(g,)]["v"][0], float(np.median(values[g::3])), abs_tol=1e-12)


def test_split_exact_and_repeatable(spark):
    rows = [(i, i % 7 == 0) for i in range(1000)] + [(5, False)] * 300
    df = spark.createDataFrame(rows, "id long, flag boolean")
    a = train_test_split(df, 0.2, 42, stratify="flag")
    counts = {(r.flag, r.split): r["count"] for r in a.groupBy("flag", "split").count().collect()}
    assert counts[(True, "test")] + counts[(False, "test")] == math.ceil(0.2 * 1300)
    b = train_test_split(df.repartition(5).orderBy(F.rand(3)), 0.2, 42, stratify="flag")
    key = ["id", "flag", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    with pytest.raises(ValueError):
        train_test_split(spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "id long, y long"),
                         0.2, 42, stratify="y")


def test_kfold_balanced(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(103)], "id long, y long")
    sizes = {}
    for r in kfold(df, 5, 42, stratify="y").groupBy("y", "fold").count().collect():
        sizes.setdefault(r.y, []).append(r["count"])
    for s in sizes.values():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_quality_issue_messages(spark):
    df = spark.createDataFrame([(0.0, "a", "x"), (0.0, "b", "x"), (0.0, "c", "x")],
                               "z double, u string, s string")
    msgs = {r.message for r in profile.quality_issues(df).collect()}
    assert msgs == {"Column 'z' has zero variance", "Column 'z' has >50% zeros",
                    "Column 'u' has all unique values (potential ID column)",
                    "Column 's' has only one unique value"}


def test_validate_empty_when_clean(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "a long, b string")
    assert profile.validate_dataset(df).count() == 0


def test_split_across_many_ranges(spark, monkeypatch):
    import sparkprep.operators.split as split_mod
    monkeypatch.setattr(split_mod, "LISTED_ROWS", 3)
    rows = [(i, i % 5 == 0) for i in range(997)] + [(3, False)] * 200
    df = spark.createDataFrame(rows, "id long, flag boolean")
    out = train_test_split(df, 0.2, 42, stratify="flag")
    counts = {(r.flag, r.split): r["count"] for r in out.groupBy("flag", "split").count().collect()}
    n_true = sum(1 for _, f in rows if f)
    n_false = len(rows) - n_true
    assert counts[(True, "test")] + counts[(False, "test")] == math.ceil(0.2 * len(rows))
    assert counts[(True, "test")] in (math.floor(0.2 * n_true), math.ceil(0.2 * n_true))
    assert counts[(True, "train")] + counts[(True, "test")] == n_true
    assert counts[(False, "train")] + counts[(False, "test")] == n_false
    sizes = {}
    for r in kfold(df, 5, 7, stratify="flag").groupBy("flag", "fold").count().collect():
        sizes.setdefault(r.flag, []).append(r["count"])
    for s in sizes.values():
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_report_jobs_do_not_grow_with_columns(spark):
    from pyspark.sql import functions as F

    def jobs_for(width: int) -> int:
        sc = spark.sparkContext
        df = spark.range(200).select(
            "id",  # rows without copies at every width
            *[(F.col("id") * (i + 1) % 7).cast("double").alias(f"x{i}") for i in range(width)],
            *[(F.col("id") % (i + 2)).cast("string").alias(f"s{i}") for i in range(width)])
        group = f"width-{width}"
        sc.setJobGroup(group, group)
        try:
            profile.quality_report(df).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(3) == jobs_for(30)


def test_infer_tasks_caps_and_text(spark):
    rows = [(i, i % 10, float(i % 3) if i % 4 else float("nan"), f"t{i % 50}") for i in range(200)]
    df = spark.createDataFrame(rows, "many long, ten long, three double, text string")
    got = {r.column_name: (r.distinct_values, r.task) for r in profile.infer_tasks(df).collect()}
    assert got == {"many": (11, "regression"), "ten": (10, "classification"),
                   "three": (3, "classification"), "text": (11, "classification")}


def test_report_sections_written_as_json(spark, workdir):
    import os

    from sparkprep.plans.reports import write_report
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (3.0, "b")], "x double, s string")
    report = write_report(profile.quality_report(df), f"{workdir}/report")
    sections = {r.section for r in report.select("section").distinct().collect()}
    written = {d.split("=", 1)[1] for d in os.listdir(f"{workdir}/report") if "=" in d}
    assert written == sections
    back = spark.read.json(f"{workdir}/report")
    assert back.count() == report.count()


def test_equal_remainders_go_to_the_smaller_class():
    from sparkprep.operators.split import test_quotas as quotas
    assert quotas({"0": 2, "1": 7}, 0.2, True) == {"0": 1, "1": 1}


def test_row_hash_sees_which_column_is_null(spark):
    from sparkprep.operators.split import hash_key
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None)], "a int, b string, c string")
    assert df.select(*hash_key(df, 42)).distinct().count() == 2


def test_quantiles_tell_neighbouring_numbers_apart(spark):
    steps = [1.0]
    for _ in range(40):
        steps.append(math.nextafter(steps[-1], 2))
    values = [*steps, *(-v for v in steps), 0.0, -0.0, float("nan"), None, 1e300, -1e-300]
    df = spark.createDataFrame([(v, None if i % 2 else "b", 7) for i, v in enumerate(values)], "v double, g string, n int")
    known = sorted(v for v in values if v is not None and v == v)
    got = exact_quantiles(df, ["v", "n"], [0.0, 0.25, 0.5, 0.75, 1.0])
    assert got == {"v": [float(np.quantile(known, p)) for p in (0, .25, .5, .75, 1)], "n": [7.0] * 5}
    by = exact_quantiles_by(df, ["g"], ["v"], [1.0])
    assert by == {("b",): {"v": [max(v for v in values[::2] if v is not None and v == v)]}, (None,): {"v": [max(v for v in values[1::2] if v is not None and v == v)]}}
    assert exact_quantiles(df.limit(0), ["v"], [0.5]) == {"v": [None]}


def test_cuts_among_equal_rows_keep_exact_sizes(spark):
    rows = [(1, "a", None)] * 700 + [(i, "a", 1.5) for i in range(100)] + [(1, "b", 2.5)] * 33
    df = spark.createDataFrame(rows, "id long, y string, v double").repartition(4)
    for part in (df, df.repartition(3)):
        split = train_test_split(part, 0.2, 1, stratify="y").groupBy("y", "split").count().collect()
        assert {(r.y, r.split): r["count"] for r in split} == {("a", "test"): 160, ("a", "train"): 640, ("b", "test"): 7, ("b", "train"): 26}
    folds = kfold(df, 5, 1, stratify="y")
    assert sorted(r["count"] for r in folds.groupBy("y", "fold").count().collect()) == [6, 6, 7, 7, 7] + [160] * 5
    assert folds.drop("fold").exceptAll(df).isEmpty() and df.exceptAll(folds.drop("fold")).isEmpty()


def test_duplicate_counts_compare_rows_in_full(spark):
    df = spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (1, "", 0.0), (2, "x", float("nan")), (2, "x", float("nan")), (3, "y", None)],
                               "id long, t string, v double")
    from sparkprep.operators.profile import duplicate_counts
    assert duplicate_counts(df, "id") == {"rows": 6, "distinct_rows": 4, "duplicated_ids": 2}
    assert duplicate_counts(df.limit(0)) == {"rows": 0, "distinct_rows": 0}


def test_indicators_of_levels_that_differ_in_case_can_be_stored(spark, workdir):
    from sparkprep.operators.encoding import fit_dummies
    df = spark.createDataFrame([(1, "East"), (2, "NORTH"), (3, "North"), (4, None)], "id long, region string")
    model = fit_dummies(df, ["region"])
    want = {1: (0, 0), 2: (1, 0), 3: (0, 1), 4: (0, 0)}
    model.packed(df).write.parquet(f"{workdir}/packed")
    rows = spark.read.parquet(f"{workdir}/packed").collect()
    assert {r.id: (r.indicators["region_NORTH"], r.indicators["region_North"]) for r in rows} == want
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        model.transform(df).write.parquet(f"{workdir}/wide")
        rows = spark.read.parquet(f"{workdir}/wide").collect()
        assert {r.id: (r["region_NORTH"], r["region_North"]) for r in rows} == want
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    assert fit_dummies(df.limit(0), ["region"]).packed(df).count() == 4
