"""Jobs over the raw customer CSV export (one row per line of each export file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.functions.columns import col
from sparkprep.plans.preprocess import preprocess_table
from sparkprep.session import source_output_dir
from sparkprep.sources.csv_text import parse_lines
from sparkprep.sources.tables import read_table, write_table

TABLE = "csv_lines"


def ingest_export(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Parse export lines into a typed table; malformed lines go to ``output/quarantine``.

    The typed rows are written to ``output/rows`` and returned read back, so
    later passes (statistics, filters) scan Parquet instead of re-parsing text.
    """
    parsed = parse_lines(lines)
    parsed.quarantine.write.mode("overwrite").parquet(f"{output}/quarantine")
    return write_table(parsed.rows, f"{output}/rows")


def ingest_customer_csv(spark: SparkSession, tables_dir: str,
                        output: str | None = None) -> DataFrame:
    """Typed rows of every well-formed data line, with file name and line number."""
    lines = read_table(spark, tables_dir, TABLE)
    out = output or source_output_dir(spark, "ingest_customer_csv", tables_dir)
    return ingest_export(spark, lines, out)


def preprocess_customer_export(spark: SparkSession, tables_dir: str,
                               output: str | None = None) -> DataFrame:
    """Parse the export, then median fill, IQR filter on the first two numeric
    columns, z-scores and date parts; written as headed CSV and read back."""
    out = output or source_output_dir(spark, "preprocess_customer_export", tables_dir)
    rows = ingest_export(spark, read_table(spark, tables_dir, TABLE), out)
    data = rows.select(*[col(c) for c in rows.columns if c not in ("file_name", "line_no")])
    return preprocess_table(data, f"{out}/processed", date_column="date", fmt="csv")
