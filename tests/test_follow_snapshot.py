"""A streamed snapshot gives the same records whatever the batches and stops; the records are made up here."""

import datetime as dt

import pytest

from sparkprep.sources.snapshots import merge_snapshot
from sparkprep.streaming import snapshot

SCHEMA = "customer_id long, income double, region string, ingested_at timestamp_ntz"


def records():
    return [(i % 37, float(i % 11) if i % 5 else float("nan"), [None, "East", "West"][i % 3], dt.datetime(2024, 1, 1 + i * 7 % 28)) for i in range(400)]


def rows(df):
    return sorted(map(str, df.collect()))


def test_stops_and_repeats_change_nothing(spark, workdir, monkeypatch):
    df = spark.createDataFrame(records(), SCHEMA)
    df.repartition(6).write.parquet(f"{workdir}/landing")
    want = rows(merge_snapshot(df, f"{workdir}/whole", "customer_id", "ingested_at"))
    args = spark, f"{workdir}/landing", df.schema, f"{workdir}/progress", f"{workdir}/snapshot", "customer_id", "ingested_at", 1
    take, seen = snapshot.upsert_buckets, []

    def stop_after_writing(*a):  # the snapshot has the batch, but its progress is not noted
        take(*a)
        seen.append(a)
        if len(seen) == 3:
            raise RuntimeError("stopped")

    monkeypatch.setattr(snapshot, "upsert_buckets", stop_after_writing)
    with pytest.raises(Exception, match="stopped"):
        snapshot.follow_snapshot(*args)
    assert 0 < snapshot.read_buckets(spark, f"{workdir}/snapshot", df.schema).count() <= 38
    assert rows(snapshot.follow_snapshot(*args)) == want
    assert len(seen) == 7  # six files, one of them twice
    older = [(r[0], 99.0, "North", dt.datetime(2020, 1, 1)) for r in records()[:50]] + [(None, 1.0, "South", dt.datetime(2024, 1, 1))]
    spark.createDataFrame(older, SCHEMA).write.mode("append").parquet(f"{workdir}/landing")
    late = rows(snapshot.follow_snapshot(*args))
    assert len(late) == len(want) + 1 and set(want) < set(late)


def test_only_touched_buckets_are_rewritten(spark, workdir):
    folder = f"{workdir}/snapshot"
    df = spark.createDataFrame(records(), SCHEMA)
    snapshot.upsert_buckets(df, folder, "customer_id", "ingested_at", 8)
    before = snapshot._files(spark, folder)
    snapshot.upsert_buckets(df.where("customer_id = 5"), folder, "customer_id", "ingested_at", 8)
    after = snapshot._files(spark, folder)
    assert before.keys() == after.keys() and sum(before[b] != after[b] for b in before) == 1
    snapshot.upsert_buckets(df.limit(0), folder, "customer_id", "ingested_at", 8)
    assert snapshot._files(spark, folder) == after


def test_no_records_give_an_empty_snapshot(spark, workdir):
    schema = spark.createDataFrame([], SCHEMA).schema
    assert snapshot.read_buckets(spark, workdir, schema).count() == 0
