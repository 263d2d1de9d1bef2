"""A keyed snapshot table kept as numbered Parquet versions in one folder.

Each merge reads the newest complete version, merges the new records into it
and writes the next version; a version counts only once its commit marker
(``_SUCCESS``) exists.  A merge stopped half-way leaves an incomplete folder
that the rerun overwrites, so a rerun gives the same snapshot; since the merge
keeps the newest record per key, an older record never replaces a newer one.
Earlier versions stay in place as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.operators.snapshot import latest_per_key
from sparkprep.session import path_exists


def _versions(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            found.append(int(name[2:]))
    return sorted(found)


def current_version(spark: SparkSession, folder: str) -> int | None:
    complete = [v for v in _versions(spark, folder)
                if path_exists(spark, f"{folder}/v={v}/_SUCCESS")]
    return complete[-1] if complete else None


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    v = current_version(spark, folder)
    return None if v is None else spark.read.parquet(f"{folder}/v={v}")


def merge_snapshot(updates: DataFrame, folder: str, key: str, version: str) -> DataFrame:
    """Upsert ``updates`` into the snapshot at ``folder``; return the new snapshot."""
    spark = updates.sparkSession
    current = current_version(spark, folder)
    merged = updates
    if current is not None:
        merged = spark.read.parquet(f"{folder}/v={current}").unionByName(updates)
    nxt = 0 if current is None else current + 1
    latest_per_key(merged, key, version).write.mode("overwrite").parquet(f"{folder}/v={nxt}")
    return spark.read.parquet(f"{folder}/v={nxt}")
