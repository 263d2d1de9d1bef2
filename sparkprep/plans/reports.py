"""Persisting report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(report: DataFrame, output: str) -> DataFrame:
    """Write each section of a long-form report as JSON (``section=<name>`` folders).

    The report is a small table of statistics; it is written in one job,
    replacing earlier output, and returned unchanged.
    """
    report.coalesce(1).write.mode("overwrite").partitionBy("section").json(output)
    return report
