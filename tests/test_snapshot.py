"""Snapshot upserts: newest record per key, independent of order, batching and reruns."""

import datetime as dt

from sparkprep.sources.snapshots import merge_snapshot, read_snapshot

SCHEMA = "customer_id long, income double, region string, ingested_at timestamp_ntz"


def _t(day):
    return dt.datetime(2024, 1, day)


# Made-up profile records: customer 1 re-sent with a change, customer 2 tied on time.
ROWS = [(1, 100.0, "North", _t(1)), (1, 150.0, "North", _t(5)), (2, 10.0, None, _t(3)),
        (2, 10.0, "East", _t(3)), (2, float("nan"), "East", _t(3)), (3, 7.0, "West", _t(2)),
        (3, 7.0, "West", _t(2))]


def _rows(df):
    return sorted((r.customer_id, str(r.income), r.region, r.ingested_at) for r in df.collect())


def test_batches_order_and_reruns_give_one_snapshot(spark, workdir):
    whole = merge_snapshot(spark.createDataFrame(ROWS, SCHEMA), f"{workdir}/a",
                           "customer_id", "ingested_at")
    expected = [(1, "150.0", "North", _t(5)), (2, "nan", "East", _t(3)), (3, "7.0", "West", _t(2))]
    assert _rows(whole) == expected
    # The same rows in reverse order and in two batches, the newer batch first.
    newer, older = ROWS[::-1][:3], ROWS[::-1][3:]
    merge_snapshot(spark.createDataFrame(newer, SCHEMA), f"{workdir}/b", "customer_id",
                   "ingested_at")
    batched = merge_snapshot(spark.createDataFrame(older, SCHEMA), f"{workdir}/b",
                             "customer_id", "ingested_at")
    assert _rows(batched) == expected
    rerun = merge_snapshot(spark.createDataFrame(ROWS, SCHEMA), f"{workdir}/a",
                           "customer_id", "ingested_at")
    assert _rows(rerun) == expected
    assert _rows(read_snapshot(spark, f"{workdir}/a")) == expected
