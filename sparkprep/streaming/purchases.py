"""Structured Streaming jobs over a purchase stream.

The source is a folder that receives Parquet files of purchase rows as they
arrive.  Every job keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it was: files already read are not read again, and
sinks either are exactly-once (the file sink) or are rewritten whole from the
state of the batch (``foreachBatch`` with overwrite), so a replayed batch
writes the same output.

No job uses a watermark: rows may arrive any time late and must still count,
so de-duplication state keeps every key seen.  That state lives in the state
store (RocksDB when configured), on executors, not in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import col
from sparkprep.functions.missing import is_missing, present_value
from sparkprep.operators.split import hash_key

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Large keyed state goes to RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _overwrite(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ quality

def quality_counts(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                   output: str, files_per_batch: int | None = None) -> DataFrame:
    """Running rows and missing counts per column, and exact repeats of earlier rows.

    Two queries share the source: a global aggregate of per-column counts,
    and a de-duplication on a 96-bit hash of the whole row feeding a count of
    distinct rows.  Both emit complete results, written whole each batch.
    """
    _use_rocksdb(spark)
    names = [f.name for f in schema.fields]
    probe = spark.createDataFrame([], schema)
    counts = read_stream(spark, source, schema, files_per_batch).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing(probe, c)).alias(f"m{i}") for i, c in enumerate(names)])
    _run(counts.writeStream.outputMode("complete")
               .option("checkpointLocation", f"{checkpoint}/counts")
               .foreachBatch(_overwrite(f"{output}/counts")))
    rows = read_stream(spark, source, schema, files_per_batch)
    distinct = (rows.select(*hash_key(rows, 0)).dropDuplicates()
                    .agg(F.count(F.lit(1)).alias("distinct_rows")))
    _run(distinct.writeStream.outputMode("complete")
                 .option("checkpointLocation", f"{checkpoint}/distinct")
                 .foreachBatch(_overwrite(f"{output}/distinct")))
    totals = spark.read.parquet(f"{output}/counts").first()
    distinct_rows = spark.read.parquet(f"{output}/distinct").first()["distinct_rows"]
    result = [(c, totals["rows"], totals[f"m{i}"]) for i, c in enumerate(names)]
    result.append(("*", totals["rows"], totals["rows"] - distinct_rows))
    return spark.createDataFrame(result, "column_name string, rows bigint, missing bigint")


# ---------------------------------------------------------------- de-dupe

def dedupe(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
           output: str, key: str = "purchase_id", files_per_batch: int | None = None
           ) -> DataFrame:
    """Append each key's first delivery once; redeliveries at any delay are dropped.

    The file sink commits each batch once, in step with the checkpoint, so a
    restart neither loses nor repeats rows.
    """
    _use_rocksdb(spark)
    stream = read_stream(spark, source, schema, files_per_batch).dropDuplicates([key])
    _run(stream.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint).option("path", output))
    return spark.read.schema(schema).parquet(output)


# ------------------------------------------------------------ daily totals

def daily_totals(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                 output: str, files_per_batch: int | None = None, key: str = "purchase_id",
                 event_time: str = "event_ts", arrival_time: str = "ingested_at",
                 amount: str = "amount") -> DataFrame:
    """Per event day: distinct purchases, amount sum and late arrivals (over a day).

    Redeliveries are dropped first; day totals are aggregate state, one row
    per day, so late rows update their day whenever they arrive.
    """
    _use_rocksdb(spark)
    probe = spark.createDataFrame([], schema)
    late = col(arrival_time) > col(event_time) + F.expr("INTERVAL 1 DAY")
    totals = (read_stream(spark, source, schema, files_per_batch)
              .dropDuplicates([key])
              .groupBy(F.to_date(col(event_time)).alias("day"))
              .agg(F.count(F.lit(1)).alias("purchases"),
                   F.sum(present_value(probe, amount)).alias("amount"),
                   F.count_if(late).alias("late")))
    _run(totals.writeStream.outputMode("complete")
               .option("checkpointLocation", checkpoint)
               .foreachBatch(_overwrite(output)))
    return spark.read.parquet(output)
