"""Ingest CSV export files as they land in a folder.

Each micro-batch takes newly landed files (oldest first, up to a hundred at
once by default, since a batch costs much the same for one), splits them into numbered lines and parses them with the same
tokens, quoting and quarantine as the batch reader, against a fixed schema.
The file source records processed files in the checkpoint, so a restart never
reads a file twice; each batch's rows are written to a folder named by the
batch id with overwrite, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkprep.sources.csv_text import lines_of_files, parse_lines, physical_lines


def ingest_files(spark: SparkSession, landing: str, schema: T.StructType, checkpoint: str,
                 output: str, files_per_batch: int = 100) -> DataFrame:
    """Parse landed files into ``output/rows``; malformed lines into ``output/quarantine``."""
    files = physical_lines(spark.readStream.format("text").option("lineSep", "\n")
                                .option("maxFilesPerTrigger", files_per_batch).load(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines_of_files(batch), schema)
        parsed.rows.write.mode("overwrite").parquet(f"{output}/rows/batch={batch_id}")
        parsed.quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")

    query = (files.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    columns = ["file_name", "line_no"] + [f.name for f in schema.fields]
    return spark.read.parquet(f"{output}/rows").select(*columns)
