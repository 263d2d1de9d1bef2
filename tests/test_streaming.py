"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import datetime as dt
import os

from pyspark.sql import types as T

from sparkprep.streaming import purchases as pstream

SCHEMA = T.StructType([
    T.StructField("purchase_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
])


def _rows(ids, day, late_days=0):
    # Made-up purchase rows: one customer, amounts equal to the ids.
    t = dt.datetime(2024, 1, day, 12, 0, 0)
    return [(i, 1, t, t + dt.timedelta(days=late_days, minutes=5), float(i)) for i in ids]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_dedupe_resumes_without_repeats(spark, workdir):
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "out"))
    _land(spark, landing, "b0", _rows([1, 2, 3], 1))
    first = pstream.dedupe(spark, f"{landing}/*", SCHEMA, ckpt, out, files_per_batch=1)
    assert sorted(r.purchase_id for r in first.collect()) == [1, 2, 3]
    # A later file redelivers 2 and 3 days late and brings 4.
    _land(spark, landing, "b1", _rows([2, 4], 1, late_days=3))
    second = pstream.dedupe(spark, f"{landing}/*", SCHEMA, ckpt, out, files_per_batch=1)
    assert sorted(r.purchase_id for r in second.collect()) == [1, 2, 3, 4]


def test_daily_totals_fold_in_late_rows(spark, workdir):
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "out"))
    _land(spark, landing, "b0", _rows([1, 2], 1))
    pstream.daily_totals(spark, f"{landing}/*", SCHEMA, ckpt, out, files_per_batch=1)
    _land(spark, landing, "b1", _rows([3, 1], 1, late_days=10))
    res = pstream.daily_totals(spark, f"{landing}/*", SCHEMA, ckpt, out, files_per_batch=1)
    rows = res.collect()
    assert len(rows) == 1
    assert (rows[0].purchases, rows[0].amount, rows[0].late) == (3, 6.0, 1)


def test_quality_counts_match_batch(spark, workdir):
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "out"))
    rows = _rows([1, 2, 2], 1) + [(5, None, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2),
                                   float("nan"))]
    _land(spark, landing, "b0", rows[:2])
    pstream.quality_counts(spark, f"{landing}/*", SCHEMA, ckpt, out, files_per_batch=1)
    _land(spark, landing, "b1", rows[2:])
    res = {r.column_name: (r.rows, r.missing) for r in
           pstream.quality_counts(spark, f"{landing}/*", SCHEMA, ckpt, out,
                                  files_per_batch=1).collect()}
    assert res["customer_id"] == (4, 1)
    assert res["amount"] == (4, 1)
    assert res["*"] == (4, 1)


def test_csv_ingest_processes_each_file_once(spark, workdir):
    from sparkprep.streaming.csv_files import ingest_files
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "out"))
    os.makedirs(landing)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    # Made-up export files: a quoted comma, a missing token and one malformed line.
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write('id,name\n1,"x, y"\n2,NA\n3,too,many\n')
    first = ingest_files(spark, landing, schema, ckpt, out)
    assert sorted((r.file_name, r.line_no, r.id, r.name) for r in first.collect()) == [
        ("a.csv", 2, 1, "x, y"), ("a.csv", 3, 2, None)]
    with open(os.path.join(landing, "b.csv"), "w") as fh:
        fh.write("id,name\n4,z\n")
    second = ingest_files(spark, landing, schema, ckpt, out)
    assert sorted((r.file_name, r.line_no) for r in second.collect()) == [
        ("a.csv", 2), ("a.csv", 3), ("b.csv", 2)]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.file_name, r.line_no) for r in quarantined] == [("a.csv", 4)]


def test_waiting_csv_files_share_a_batch(spark, workdir):
    from sparkprep.streaming.csv_files import ingest_files
    landing, ckpt, out = (os.path.join(workdir, p) for p in ("landing", "ckpt", "out"))
    os.makedirs(landing)
    for i in range(12):  # made-up export files, the odd ones with their columns swapped
        with open(os.path.join(landing, f"f{i:02}.csv"), "w") as fh:
            fh.write(f"name,id\nx,{i}\n" if i % 2 else f"id,name\n{i},x\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = ingest_files(spark, landing, schema, ckpt, out).collect()
    assert sorted((r.file_name, r.line_no, r.id, r.name) for r in rows) == [(f"f{i:02}.csv", 2, i, "x") for i in range(12)]
    assert len([d for d in os.listdir(os.path.join(out, "rows")) if d.startswith("batch=")]) == 1
