"""Picking columns by type or name from a schema; no Spark job is launched."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """A column reference that tolerates dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns in schema order (booleans and timestamps are not numeric)."""
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def string_columns(df: DataFrame) -> list[str]:
    """Text (categorical) columns in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def sql_type_name(dtype: T.DataType) -> str:
    """SQL type name as users know it: bigint, double, string, timestamp, date."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def require_columns(df: DataFrame, columns: list[str], *, strict: bool = False) -> list[str]:
    """Keep the listed columns that exist; absent ones are skipped with a warning.

    With ``strict`` an absent column raises ``ValueError`` instead.
    """
    present = set(df.columns)
    kept = []
    for name in columns:
        if name in present:
            kept.append(name)
        elif strict:
            raise ValueError(f"column {name!r} not found")
        else:
            log.warning("column %s not found; skipped", name)
    return kept
