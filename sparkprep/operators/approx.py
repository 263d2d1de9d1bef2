"""Sketch-based statistics for tables too large for exact answers.

``percentile_approx`` and ``approx_count_distinct`` are mergeable sketches:
each partition builds one, and only sketches cross the network, so the cost
is one scan with no shuffle of rows.  With the default accuracy of 10,000 a
returned quantile's rank is within 0.0001 x count of the wanted rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import numeric_columns
from sparkprep.functions.missing import is_missing, present_value
from sparkprep.operators.clean import FillModel
from sparkprep.operators.outliers import iqr_flag

ACCURACY = 10_000
# Distinct counts estimated below this are recounted exactly.
EXACT_BELOW = 10_000


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = ACCURACY) -> DataFrame:
    """``(column_name, p, count, value)``: sketch quantiles and exact present counts."""
    aggs = []
    for i, c in enumerate(columns):
        v = present_value(df, c, as_double=True)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, probs, accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        qs = row[f"q{i}"] or [None] * len(probs)
        rows += [(c, float(p), row[f"n{i}"], q) for p, q in zip(probs, qs)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, p double, count bigint, value double")


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct present values per column; small cardinalities are exact.

    The sketch (relative standard error ``rsd``) is one pass; columns it puts
    below ``EXACT_BELOW`` are recounted exactly, which costs little because
    partial aggregation shrinks each partition to its few distinct values.
    """
    values = [present_value(df, c) for c in df.columns]
    est = df.agg(*[F.approx_count_distinct(v, rsd).alias(f"e{i}")
                   for i, v in enumerate(values)]).first()
    result = {i: float(est[f"e{i}"]) for i in range(len(values))}
    small = [i for i in result if result[i] < EXACT_BELOW]
    if small:
        # Few distinct values: partial aggregation keeps this shuffle tiny.
        pairs = F.array(*[F.struct(F.lit(i).alias("i"), values[i].cast("string").alias("v"))
                          for i in small])
        exact = (df.select(F.explode(pairs).alias("p")).where(F.col("p.v").isNotNull())
                   .groupBy(F.col("p.i").alias("i"), F.col("p.v").alias("v")).count()
                   .groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect())
        for i in small:
            result[i] = 0.0
        for r in exact:
            result[r["i"]] = float(r["n"])
    rows = [(c, result[i]) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(rows, "column_name string, distinct_estimate double")


def approx_fill_median(df: DataFrame, columns: list[str] | None = None,
                       accuracy: int = ACCURACY) -> DataFrame:
    """Fill numeric gaps with sketch medians; filled columns become double."""
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        return df
    row = df.agg(*[F.max(is_missing(df, c).cast("int")).alias(f"g{i}")
                   for i, c in enumerate(columns)],
                 *[F.percentile_approx(present_value(df, c, as_double=True), 0.5, accuracy)
                   .alias(f"m{i}") for i, c in enumerate(columns)]).first()
    model = FillModel({c: row[f"m{i}"] for i, c in enumerate(columns)},
                      {c: bool(row[f"g{i}"]) for i, c in enumerate(columns)})
    return model.transform(df)


def approx_iqr_bounds(df: DataFrame, columns: list[str], accuracy: int = ACCURACY) -> dict:
    row = df.agg(*[F.percentile_approx(present_value(df, c, as_double=True), [0.25, 0.75],
                                       accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    bounds = {}
    for i, c in enumerate(columns):
        q = row[f"q{i}"]
        if q is None or q[0] is None:
            bounds[c] = None
        else:
            iqr = q[1] - q[0]
            bounds[c] = (q[0] - 1.5 * iqr, q[1] + 1.5 * iqr)
    return bounds


def approx_outliers(df: DataFrame, columns: list[str], id_columns: list[str],
                    accuracy: int = ACCURACY) -> DataFrame:
    """Long listing ``(ids..., column_name, value)`` of cells outside sketch IQR bounds."""
    from sparkprep.functions.columns import col
    bounds = approx_iqr_bounds(df, columns, accuracy)
    cells = [F.when(iqr_flag(df, c, bounds[c]),
                    F.struct(F.lit(c).alias("column_name"),
                             present_value(df, c, as_double=True).alias("value")))
             for c in columns]
    return (df.select(*[col(i) for i in id_columns],
                      F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("o"))
              .select(*[col(i) for i in id_columns], "o.column_name", "o.value"))
