"""Missing values: null everywhere, and NaN in floating columns, count as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import col, is_floating_type


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating column."""
    c = col(name)
    if is_floating_type(_dtype(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(df: DataFrame, name: str, as_double: bool = False) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = col(name)
    if is_floating_type(_dtype(df, name)):
        c = F.when(~F.isnan(c), c)
    if as_double:
        c = c.cast("double")
    return c


def missing_count(df: DataFrame, name: str) -> Column:
    """Aggregate: number of missing values of a column (a bigint)."""
    return F.count_if(is_missing(df, name))
