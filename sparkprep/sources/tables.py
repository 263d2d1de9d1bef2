"""Parquet tables: read by name from a folder, write with overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.session import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; a missing table is an error."""
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write Parquet, replacing earlier output, and return the table read back.

    The commit protocol publishes the folder only when every task succeeded, so
    a rerun after a stop writes the same table again.  Reading it back cuts the
    lineage: later actions scan the written files instead of recomputing.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
