"""Latest record per key: the merge behind a snapshot table.

The winner of a key is the record with the greatest version column (for
example the load time); remaining ties are broken by comparing whole records
in schema order (nulls lowest, NaN highest among doubles), so the result does
not depend on the order or batching of the input, and exact repeats collapse.
``max_by`` is a partial aggregate: a key holding a third of all rows is
reduced on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    others = [c for c in df.columns if c != key]
    record = F.struct(*[col(c) for c in others])
    order = F.struct(col(version).alias("__v"), *[col(c) for c in others])
    return (df.groupBy(col(key))
              .agg(F.max_by(record, order).alias("__r"))
              .select(col(key), *[F.col("__r")[c].alias(c) for c in others])
              .select(*[col(c) for c in df.columns]))
