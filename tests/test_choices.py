"""Cutoffs, segments and paired comparisons against direct computations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.jobs import modelling
from sparkprep.models import segments
from sparkprep.operators import cutoffs
from sparkprep.plans import training as tr


@pytest.mark.parametrize("slices", [3, 1000])
def test_cutoffs_match_direct_counts(spark, monkeypatch, slices):
    monkeypatch.setattr(cutoffs, "SLICES", slices)
    rng = random.Random(1)
    rows = [(rng.randrange(40) / 40, rng.random() < 0.2) for _ in range(300)] + [(0.5, None), (None, True), (float("nan"), True), (-0.0, False)]
    got = cutoffs.cutoff_table(spark.createDataFrame(rows, "p double, yes boolean"), "p", "yes").collect()
    known = [(p, bool(y)) for p, y in rows if p is not None and p == p]
    positives = sum(y for _, y in known)
    want = {}
    for cut in {p + 0.0 for p, _ in known}:
        flagged, found = sum(p >= cut for p, _ in known), sum(y for p, y in known if p >= cut)
        want[cut] = (flagged, found, found / flagged, found / positives, 2 * found / (flagged + positives))
    assert len(got) == len(want) and {r.cutoff: tuple(r)[1:6] for r in got} == want
    assert [r.cutoff for r in got if r.is_best] == [max(want, key=lambda c: (want[c][4], c))]


def test_cutoffs_without_positives_or_rows(spark):
    frame = spark.createDataFrame([(0.5, False), (0.1, None)], "p double, yes boolean")
    assert {(r.cutoff, r.recall, r.f1, r.is_best) for r in cutoffs.cutoff_table(frame, "p", "yes").collect()} == {
        (0.5, None, 0.0, True), (0.1, None, 0.0, False)}
    assert cutoffs.cutoff_table(frame.limit(0), "p", "yes").count() == 0


def test_the_model_is_saved_with_its_cutoff(spark, sf001, workdir):
    rows = modelling.choose_high_value_cutoff(spark, sf001, workdir).orderBy("cutoff").collect()
    n = spark.read.parquet(f"{sf001}/customer_profiles.parquet").count()
    assert rows[0].flagged == n - math.ceil(0.2 * n) and rows[0].recall == 1.0
    assert all(a.flagged > b.flagged and a.found >= b.found for a, b in zip(rows, rows[1:]))
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and tr.load_model(f"{workdir}/model").params["cutoff"] == best[0].cutoff
    assert spark.read.parquet(f"{workdir}/holdout").first().cutoff == best[0].cutoff


def test_segments_are_found_whatever_the_row_order(spark, workdir, monkeypatch):
    rng = random.Random(2)
    middles = [(0, 0), (50, 0), (0, 50), (50, 50), (25, 25)]
    rows = [(i, middles[i % 5][0] + rng.gauss(0, 1), middles[i % 5][1] + rng.gauss(0, 1), 7) for i in range(500)]
    rows += [(900, None, float("nan"), None), (901, 1e6, 0.0, 7)]
    frame = spark.createDataFrame(rows, "id long, a double, b double, same int")
    monkeypatch.setattr(segments, "SAMPLE_ROWS", 100)
    model = segments.fit_segments(frame, ["a", "b", "same"])
    placed = {r.id: r for r in model.place(frame, ["id"]).collect()}
    assert len(placed) == 502 and [i for i, r in placed.items() if r.outlier] == [901]
    owner = [placed[i].segment for i in range(5)]
    assert sorted(owner) == [1, 2, 3, 4, 5] and all(placed[i].segment == owner[i % 5] for i in range(500))
    middle = np.mean([r[1:3] for r in rows[:500] if r[0] % 5 == 0], axis=0)
    assert np.allclose(np.multiply(model.centres[owner[0] - 1], model.scales)[:2] + model.means[:2], middle, atol=0.5)
    again = segments.fit_segments(frame.orderBy(F.desc("id")).repartition(7), ["a", "b", "same"])
    assert np.allclose(again.centres, model.centres)
    segments.save_segments(spark, model, workdir)
    assert {r.id: r for r in segments.load_segments(spark, workdir).place(frame, ["id"]).collect()} == placed


def test_segments_of_few_rows(spark):
    frame = spark.createDataFrame([(1, 2.0), (2, None)], "id long, a double")
    assert {r.distance for r in segments.fit_segments(frame, ["a"]).place(frame, ["id"]).collect()} == {0.0}
    assert segments.fit_segments(frame.limit(0), ["a"]).place(frame.limit(0), ["id"]).count() == 0


def test_customers_get_the_nearest_segment(spark, sf001, workdir):
    out = modelling.segment_customers(spark, sf001, workdir).collect()
    table = spark.read.parquet(f"{sf001}/customer_profiles.parquet")
    assert len(out) == table.select("customer_id").distinct().count()
    profile = {r.segment: r.customers for r in spark.read.parquet(f"{workdir}/profile").collect()}
    assert profile == {s: sum(r.segment == s for r in out) for s in range(1, 6)}
    model = segments.load_segments(spark, f"{workdir}/model")
    latest = modelling.latest_per_key(table, "customer_id", "ingested_at")
    points = latest.select("customer_id", model.outlier(latest), model.point(latest)).collect()
    inner = {r[0]: r[2] for r in points if not r[1]}
    for s in range(1, 6):
        own = [inner[r.customer_id] for r in out if r.segment == s and not r.outlier]
        assert np.abs(np.mean(own, axis=0) - model.centres[s - 1]).max() < 0.01
    squares = sum(r.distance ** 2 for r in out if not r.outlier)
    points, rng = np.array(list(inner.values())), np.random.default_rng(0)
    assert squares <= 1.05 * min(segments._settle(points, points[rng.choice(len(points), 5, False)])[0] for _ in range(10))
