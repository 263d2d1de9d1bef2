"""A snapshot table kept up to date from a stream of records, through stops and restarts.

The snapshot is cut into buckets by key.  A batch of records rewrites only the buckets that its keys fall in; a small
index then names the files of every bucket.  The index is written last and counts only once it is complete, so readers
see the state before a batch or after it.  The newest record of a key always wins, so a batch that is taken in
again after a stop, whether or not it had reached the snapshot, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import col
from sparkprep.operators.snapshot import latest_per_key
from sparkprep.sources.snapshots import current_version

BUCKETS = 64
BUCKET = "__bucket"


def _files(spark: SparkSession, folder: str) -> dict[int, str]:
    """Files of every bucket that holds records, by the newest complete index."""
    version = current_version(spark, f"{folder}/index")
    if version is None:
        return {}
    return {r.bucket: r.path for r in spark.read.parquet(f"{folder}/index/v={version}").collect()}


def upsert_buckets(records: DataFrame, folder: str, key: str, version: str, buckets: int = BUCKETS) -> None:
    """Take records into the snapshot.  ``buckets`` must stay the same for the life of a folder."""
    spark = records.sparkSession
    bucket = F.pmod(F.xxhash64(col(key)), F.lit(buckets)).cast("int")
    files = _files(spark, folder)
    touched = [r[0] for r in records.select(bucket).distinct().collect()]
    if not touched:
        return
    known = [f"{folder}/{files[b]}" for b in touched if b in files]
    if known:
        records = spark.read.schema(records.schema).parquet(*known).unionByName(records)
    batch = f"data/{uuid.uuid4().hex}"
    latest = latest_per_key(records, key, version)
    latest.withColumn(BUCKET, bucket).write.partitionBy(BUCKET).parquet(f"{folder}/{batch}")
    files |= {b: f"{batch}/{BUCKET}={b}" for b in touched}
    following = (current_version(spark, f"{folder}/index") or 0) + 1
    spark.createDataFrame(sorted(files.items()), "bucket int, path string").coalesce(1) \
         .write.mode("overwrite").parquet(f"{folder}/index/v={following}")


def read_buckets(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The snapshot as of the last complete batch; without any, an empty table."""
    files = _files(spark, folder)
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{path}" for path in files.values()])


def follow_snapshot(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, folder: str, key: str, version: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Take in all files of ``source`` that the checkpoint has not noted yet, and return the snapshot."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                   .foreachBatch(lambda batch, _: upsert_buckets(batch, folder, key, version)).start())
    query.awaitTermination()
    return read_buckets(spark, folder, schema)
