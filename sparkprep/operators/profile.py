"""Profiling and data-quality statistics as long-form DataFrames.

Scan sharing is this module's job: Catalyst does not merge separate actions,
so each report computes all per-column moments in one wide aggregate, all
per-value counts in one ``groupBy(column, value)`` over an unpivot, and exact
medians and quartiles through the bracketed quantile search.  Only those
statistics come back to the driver; the small report tables are built from
them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.binning import bin_edge, equal_width_bin
from sparkprep.functions.columns import (col, is_numeric_type, numeric_columns,
                                         sql_type_name, string_columns)
from sparkprep.functions.missing import is_missing, present_value
from sparkprep.functions.quantiles import exact_quantiles, exact_quantiles_by

# Lookup tables built on the driver (bins, class ranges) are broadcast only up
# to this many rows; larger ones join as ordinary tables.
BROADCAST_ROWS = 1_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


CORRELATION_PAIRS_PER_PASS = 300

FIXED_WIDTHS = {
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.IntegerType: 4, T.FloatType: 4, T.DateType: 4, T.ShortType: 2, T.ByteType: 1,
    T.BooleanType: 1,
}

# Messages of the four potential-issue rules, with the column name filled in.
ISSUE_MESSAGES = {
    "zero_variance": "Column '{}' has zero variance",
    "mostly_zeros": "Column '{}' has >50% zeros",
    "all_unique": "Column '{}' has all unique values (potential ID column)",
    "single_value": "Column '{}' has only one unique value",
}


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _nan_to_none(x):
    return None if isinstance(x, float) and math.isnan(x) else x


# ---------------------------------------------------------------- table shape

def table_info(df: DataFrame) -> DataFrame:
    """Rows, column count, names, SQL types and logical size in bytes.

    Logical size counts fixed-width values by their width (nulls included)
    and strings by their UTF-8 length; it is not a heap size.
    """
    fixed = 0
    for f in df.schema.fields:
        for t, w in FIXED_WIDTHS.items():
            if isinstance(f.dataType, t):
                fixed += w
                break
    strings = [F.coalesce(F.sum(F.octet_length(col(c))), F.lit(0)) for c in string_columns(df)]
    total = F.count(F.lit(1)) * F.lit(fixed)
    for s in strings:
        total = total + s
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
        F.array(*[F.lit(sql_type_name(f.dataType)) for f in df.schema.fields])
         .cast("array<string>").alias("column_types"),
        total.cast("bigint").alias("logical_bytes"),
    )


def _missing_row(df: DataFrame) -> dict:
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.count_if(is_missing(df, c)).alias(f"m{i}")
                   for i, c in enumerate(df.columns)]).first()
    return {"n": row["n"], "missing": [row[f"m{i}"] for i in range(len(df.columns))]}


def missing_stats(df: DataFrame, only_missing: bool = False, with_total: bool = True
                  ) -> DataFrame:
    """Missing count and percentage per column in schema order, plus a '*' total row."""
    stats = _missing_row(df)
    n = stats["n"]
    rows = []
    for i, (c, m) in enumerate(zip(df.columns, stats["missing"])):
        if only_missing and m == 0:
            continue
        rows.append((c, i + 1, m, 100.0 * m / n if n else None))
    if with_total:
        total = sum(stats["missing"])
        cells = n * len(df.columns)
        rows.append(("*", 0, total, 100.0 * total / cells if cells else None))
    return _spark(df).createDataFrame(
        rows, "column_name string, position int, missing_count bigint, missing_percentage double")


def duplicate_counts(df: DataFrame, id_column: str | None = None) -> dict:
    """Rows, distinct rows and (optionally) ids that occur on more than one row.

    Only 16-byte fingerprints of the rows are shuffled.  Rows whose fingerprints meet are then compared in
    full, so long texts move only where a row has a copy.
    """
    prints = [F.xxhash64(F.lit(seed), *[col(c) for c in df.columns], F.array(*[col(c).isNull() for c in df.columns])).alias(f"__h{seed}") for seed in (1, 2)]
    keys = df.select(*prints).groupBy("__h1", "__h2").agg(F.count(F.lit(1)).alias("__copies"))
    row = keys.agg(F.sum("__copies").alias("rows"), F.count_if(F.col("__copies") == 1).alias("single"), F.count(F.lit(1)).alias("keys")).first()
    distinct = row["single"]
    if row["keys"] > row["single"]:
        met = keys.where("__copies > 1").select("__h1", "__h2")
        distinct += df.select("*", *prints).join(met, ["__h1", "__h2"], "left_semi").select(*[col(c) for c in df.columns]).distinct().count()
    out = {"rows": row["rows"] or 0, "distinct_rows": distinct}
    if id_column is not None:
        out["duplicated_ids"] = df.groupBy(col(id_column)).count().where("count > 1").count()
    return out


def duplicate_stats(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Rows repeating an earlier row exactly, as a count and a percentage."""
    d = duplicate_counts(df, id_column)
    dup = d["rows"] - d["distinct_rows"]
    pct = 100.0 * dup / d["rows"] if d["rows"] else None
    if id_column is None:
        return _spark(df).createDataFrame(
            [(d["rows"], dup, pct)], "rows bigint, duplicate_rows bigint, duplicate_percentage double")
    return _spark(df).createDataFrame(
        [(d["rows"], dup, pct, d["duplicated_ids"])],
        "rows bigint, duplicate_rows bigint, duplicate_percentage double, duplicated_ids bigint")


# ----------------------------------------------------------- numeric columns

def _moments(df: DataFrame, columns: list[str], missing_out: dict | None = None
             ) -> dict[str, dict]:
    """Per-column moments in one aggregate; with ``missing_out`` the same pass also
    fills in the row count and every column's missing count."""
    if not columns and missing_out is None:
        return {}
    aggs = [F.count(F.lit(1)).alias("__n")]
    if missing_out is not None:
        aggs += [F.count_if(is_missing(df, c)).alias(f"mis{i}") for i, c in enumerate(df.columns)]
    for i, c in enumerate(columns):
        v = present_value(df, c, as_double=True)
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"a{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}"), F.count_if(v == 0).alias(f"z{i}"),
                 F.count_if(v < 0).alias(f"neg{i}")]
    row = df.agg(*aggs).first()
    if missing_out is not None:
        missing_out["n"] = row["__n"]
        missing_out["missing"] = [row[f"mis{i}"] for i in range(len(df.columns))]
    return {c: {"n": row["__n"], "count": row[f"c{i}"], "mean": row[f"a{i}"],
                "std": _nan_to_none(row[f"s{i}"]), "min": row[f"lo{i}"], "max": row[f"hi{i}"],
                "zeros": row[f"z{i}"], "negative_values": row[f"neg{i}"]}
            for i, c in enumerate(columns)}


def numeric_summary(df: DataFrame, columns: list[str] | None = None,
                    probs: tuple = (0.5,), missing_out: dict | None = None) -> dict[str, dict]:
    """Per numeric column: moments plus exact quantiles at ``probs`` (key ``q``)."""
    columns = numeric_columns(df) if columns is None else columns
    stats = _moments(df, columns, missing_out)
    qs = exact_quantiles(df, columns, list(probs))
    for c in columns:
        stats[c]["q"] = qs[c]
    return stats


def numeric_stats(df: DataFrame, columns: list[str] | None = None,
                  summary: dict | None = None) -> DataFrame:
    """Mean, median, std, min, max, zeros and negative values per numeric column."""
    columns = numeric_columns(df) if columns is None else columns
    s = summary or numeric_summary(df, columns)
    rows = [(c, s[c]["mean"], s[c]["q"][0], s[c]["std"], s[c]["min"], s[c]["max"],
             s[c]["zeros"], s[c]["negative_values"]) for c in columns]
    return _spark(df).createDataFrame(
        rows, "column_name string, mean double, median double, std double, min double, "
              "max double, zeros bigint, negative_values bigint")


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric column."""
    columns = numeric_columns(df) if columns is None else columns
    s = numeric_summary(df, columns, probs=(0.25, 0.5, 0.75))
    rows = [(c, s[c]["count"], s[c]["mean"], s[c]["std"], s[c]["min"], *s[c]["q"], s[c]["max"])
            for c in columns]
    return _spark(df).createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")


def basic_stats(df: DataFrame, column: str) -> DataFrame:
    """Mean and sample std of present values; count is all rows, missing included."""
    v = present_value(df, column, as_double=True)
    return df.agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                  F.count(F.lit(1)).alias("count"))


def numeric_stats_by_group(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per non-null group value and column: count, mean, exact median, std, min, max."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), present_value(df, c, as_double=True).alias("v"))
                      for c in columns])
    long = (df.where(col(group).isNotNull())
              .select(col(group).alias("label"), F.explode(pairs).alias("p"))
              .select("label", F.col("p.c").alias("column_name"), F.col("p.v").alias("v"))
              .where(F.col("v").isNotNull()))
    moments = (long.groupBy("label", "column_name")
                   .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                        F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                        F.max("v").alias("max"))
                   .collect())
    medians = exact_quantiles_by(df.where(col(group).isNotNull()), [group], columns, [0.5])
    rows = []
    for r in moments:
        med = medians.get((r["label"],), {}).get(r["column_name"], [None])[0]
        rows.append((r["label"], r["column_name"], r["count"], r["mean"], med,
                     _nan_to_none(r["std"]), r["min"], r["max"]))
    label_type = df.schema[group].dataType.simpleString()
    return _spark(df).createDataFrame(
        rows, f"label {label_type}, column_name string, count bigint, mean double, "
              "median double, std double, min double, max double")


# ------------------------------------------------------- categorical columns

def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, count)`` for every non-null value of the listed columns.

    One shuffle for all columns; partial aggregation collapses repeats before it.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v"))
                      for c in columns])
    return (df.select(F.explode(pairs).alias("p"))
              .where(F.col("p.v").isNotNull())
              .groupBy(F.col("p.c").alias("column_name"), F.col("p.v").alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))


def categorical_summary(df: DataFrame, columns: list[str] | None = None) -> dict[str, dict]:
    """Distinct count and most / least frequent value per text column.

    Ties go to the value that sorts first by code point (binary string order).
    """
    columns = string_columns(df) if columns is None else columns
    out = {c: {"unique_values": 0, "most_frequent": None, "most_frequent_count": 0,
               "least_frequent": None, "least_frequent_count": 0} for c in columns}
    if not columns:
        return out
    freq = value_frequencies(df, columns)
    rows = (freq.groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("unique_values"),
                     F.min_by(F.struct("value", "count"),
                              F.struct(-F.col("count"), F.col("value"))).alias("most"),
                     F.min_by(F.struct("value", "count"),
                              F.struct(F.col("count"), F.col("value"))).alias("least"))
                .collect())
    for r in rows:
        out[r["column_name"]] = {
            "unique_values": r["unique_values"],
            "most_frequent": r["most"]["value"], "most_frequent_count": r["most"]["count"],
            "least_frequent": r["least"]["value"], "least_frequent_count": r["least"]["count"],
        }
    return out


def categorical_stats(df: DataFrame, columns: list[str] | None = None,
                      summary: dict | None = None) -> DataFrame:
    columns = string_columns(df) if columns is None else columns
    s = summary or categorical_summary(df, columns)
    rows = [(c, s[c]["unique_values"], s[c]["most_frequent"], s[c]["most_frequent_count"],
             s[c]["least_frequent"], s[c]["least_frequent_count"]) for c in columns]
    return _spark(df).createDataFrame(
        rows, "column_name string, unique_values bigint, most_frequent string, "
              "most_frequent_count bigint, least_frequent string, least_frequent_count bigint")


def value_counts(df: DataFrame, column: str, normalize_to: float = 100.0) -> DataFrame:
    """Count and share (of non-null rows) of each non-null value, exactly as stored."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column)).agg(
        F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(col(column)).alias("t")).first()["t"]
    return counts.withColumn("percentage",
                             F.col("count") * F.lit(normalize_to) / F.lit(max(total, 1)))


def top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values, ranked by count then value."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column)).agg(
        F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), col(column)).limit(k)
    w = _rank_window(column)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col(column), "count")


def _rank_window(column: str):
    from pyspark.sql import Window
    # Applied to at most k rows, so one partition is fine.
    return Window.orderBy(F.desc("count"), col(column))


def positive_rate(df: DataFrame, label: str) -> DataFrame:
    """Rows with a non-null label, positives (label = 1) and their share."""
    y = col(label)
    return df.agg(F.count(y).alias("rows"),
                  F.count_if(y == 1).alias("positives")).select(
        "rows", "positives", F.try_divide(F.col("positives"), F.col("rows")).cast("double")
        .alias("rate"))


# ------------------------------------------------------------- quality rules

def quality_issues_from(numeric: dict, categorical: dict, n: int) -> list[tuple[str, str, str]]:
    """(column_name, rule, message) for every raised rule, in column order."""
    issues = []
    for c, s in numeric.items():
        if s["count"] >= 2 and s["min"] == s["max"]:
            issues.append((c, "zero_variance", ISSUE_MESSAGES["zero_variance"].format(c)))
        if n and s["zeros"] / n > 0.5:
            issues.append((c, "mostly_zeros", ISSUE_MESSAGES["mostly_zeros"].format(c)))
    for c, s in categorical.items():
        if s["unique_values"] == n:
            issues.append((c, "all_unique", ISSUE_MESSAGES["all_unique"].format(c)))
        if s["unique_values"] == 1:
            issues.append((c, "single_value", ISSUE_MESSAGES["single_value"].format(c)))
    return issues


def quality_issues(df: DataFrame) -> DataFrame:
    numeric = _moments(df, numeric_columns(df))
    categorical = categorical_summary(df)
    n = df.count() if not numeric else next(iter(numeric.values()))["n"]
    rows = quality_issues_from(numeric, categorical, n)
    return _spark(df).createDataFrame(rows, "column_name string, rule string, message string")


REPORT_SCHEMA = "section string, column_name string, metric string, value double, text string"


def quality_report(df: DataFrame) -> DataFrame:
    """Shape, types, missing values, duplicates, numeric and text statistics, issues.

    Long form ``(section, column_name, metric, value, text)``; ``column_name``
    is '' for table-level rows.  Three distributed passes feed it: the wide
    per-column aggregate, the value counts, and the duplicate count.
    """
    num_cols, str_cols = numeric_columns(df), string_columns(df)
    missing: dict = {}
    # Moments and missing counts share one pass over the table.
    numeric = numeric_summary(df, num_cols, missing_out=missing)
    n = missing["n"]
    categorical = categorical_summary(df, str_cols)
    dups = duplicate_counts(df)
    rows: list[tuple] = []
    add = rows.append
    add(("basic_info", "", "rows", float(n), None))
    add(("basic_info", "", "columns", float(len(df.columns)), None))
    for f in df.schema.fields:
        add(("basic_info", f.name, "dtype", None, sql_type_name(f.dataType)))
    for c, m in zip(df.columns, missing["missing"]):
        add(("missing_values", c, "missing_count", float(m), None))
        add(("missing_values", c, "missing_percentage", 100.0 * m / n if n else None, None))
    dup = dups["rows"] - dups["distinct_rows"]
    add(("duplicates", "", "duplicate_rows", float(dup), None))
    add(("duplicates", "", "duplicate_percentage", 100.0 * dup / n if n else None, None))
    for c in num_cols:
        s = numeric[c]
        for metric, value in (("mean", s["mean"]), ("median", s["q"][0]), ("std", s["std"]),
                              ("min", s["min"]), ("max", s["max"]), ("zeros", s["zeros"]),
                              ("negative_values", s["negative_values"])):
            add(("numeric_stats", c, metric, None if value is None else float(value), None))
    for c in str_cols:
        s = categorical[c]
        add(("categorical_stats", c, "unique_values", float(s["unique_values"]), None))
        add(("categorical_stats", c, "most_frequent", None, s["most_frequent"]))
        add(("categorical_stats", c, "most_frequent_count", float(s["most_frequent_count"]), None))
        add(("categorical_stats", c, "least_frequent", None, s["least_frequent"]))
        add(("categorical_stats", c, "least_frequent_count", float(s["least_frequent_count"]),
             None))
    for c, _rule, message in quality_issues_from(numeric, categorical, n):
        add(("potential_issues", c, message, None, None))
    return _spark(df).createDataFrame(rows, REPORT_SCHEMA)


def validate_dataset(df: DataFrame) -> DataFrame:
    """Columns holding missing values and the number of duplicate rows; empty when clean."""
    missing = _missing_row(df)
    rows = []
    for c, m in zip(df.columns, missing["missing"]):
        if m > 0:
            rows.append(("null_values", c, m, f"Null values found: {m}"))
    d = duplicate_counts(df)
    dup = d["rows"] - d["distinct_rows"]
    if dup > 0:
        rows.append(("duplicate_rows", None, dup, f"Duplicate rows found: {dup}"))
    return _spark(df).createDataFrame(
        rows, "rule string, column_name string, count bigint, message string")


# -------------------------------------------------------- histograms and maps

def _ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(present_value(df, c, as_double=True)).alias(f"lo{i}")
                   for i, c in enumerate(columns)],
                 *[F.max(present_value(df, c, as_double=True)).alias(f"hi{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def _widen(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 20) -> DataFrame:
    """Equal-width bin counts per numeric column; all bins, empty ones included.

    The last bin is closed and a constant column is widened by 0.5 each way.
    """
    columns = numeric_columns(df) if columns is None else columns
    spark = _spark(df)
    schema = "column_name string, bin int, bin_start double, bin_end double, count bigint"
    if not columns:
        return spark.createDataFrame([], schema)
    ranges = {c: r for c, r in _ranges(df, columns).items() if r[0] is not None}
    ranges = {c: _widen(*r) for c, r in ranges.items()}
    if not ranges:
        return spark.createDataFrame([], schema)
    cells = []
    for c, (lo, hi) in ranges.items():
        v = present_value(df, c, as_double=True)
        b = equal_width_bin(v, F.lit(lo), F.lit(hi), bins)
        cells.append(F.struct(F.lit(c).alias("c"), F.when(v.isNotNull(), b).alias("b")))
    counts = (df.select(F.explode(F.array(*cells)).alias("p"))
                .where(F.col("p.b").isNotNull())
                .groupBy(F.col("p.c").alias("column_name"), F.col("p.b").alias("bin"))
                .agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame(
        [(c, i, lo, hi) for c, (lo, hi) in ranges.items() for i in range(bins)],
        "column_name string, bin int, lo double, hi double")
    # The grid has (columns x bins) rows.
    return (counts.join(_small(grid, len(ranges) * bins), ["column_name", "bin"], "right")
                  .select("column_name", "bin",
                          bin_edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("bin_start"),
                          bin_edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, bins)
                          .alias("bin_end"),
                          F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histogram_by_class(df: DataFrame, label: str, columns: list[str], bins: int = 20
                       ) -> DataFrame:
    """Equal-width histograms per class of ``label``, each class over its own range."""
    spark = _spark(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), present_value(df, c, as_double=True).alias("v"))
                      for c in columns])
    long = (df.where(col(label).isNotNull())
              .select(col(label).alias("label"), F.explode(pairs).alias("p"))
              .select("label", F.col("p.c").alias("column_name"), F.col("p.v").alias("v"))
              .where(F.col("v").isNotNull()))
    ranges = long.groupBy("label", "column_name").agg(F.min("v").alias("lo"),
                                                      F.max("v").alias("hi")).collect()
    label_type = df.schema[label].dataType.simpleString()
    grid_rows = []
    for r in ranges:
        lo, hi = _widen(r["lo"], r["hi"])
        grid_rows += [(r["label"], r["column_name"], i, lo, hi) for i in range(bins)]
    grid = spark.createDataFrame(
        grid_rows, f"label {label_type}, column_name string, bin int, lo double, hi double")
    bounds = grid.where(F.col("bin") == 0).select("label", "column_name", "lo", "hi")
    # One row per (class, column) and (class, column, bin): driver-built tables
    # whose size is known here, broadcast when small.
    binned = (long.join(_small(bounds, len(ranges)), ["label", "column_name"])
                  .select("label", "column_name",
                          equal_width_bin(F.col("v"), F.col("lo"), F.col("hi"), bins).alias("bin"))
                  .groupBy("label", "column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (binned.join(_small(grid, len(grid_rows)), ["label", "column_name", "bin"], "right")
                  .select("label", "column_name", "bin",
                          bin_edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("bin_start"),
                          bin_edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, bins)
                          .alias("bin_end"),
                          F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def missing_map(df: DataFrame, key: str, bins: int = 20) -> DataFrame:
    """Missing rate per equal-width range of ``key`` and column, in schema order."""
    spark = _spark(df)
    lo, hi = df.agg(F.min(col(key).cast("double")), F.max(col(key).cast("double"))).first()
    schema = ("bucket int, bucket_start double, bucket_end double, column_name string, "
              "rows bigint, missing_rate double")
    if lo is None:
        return spark.createDataFrame([], schema)
    b = equal_width_bin(col(key).cast("double"), F.lit(lo), F.lit(hi), bins)
    per_bucket = (df.select(b.alias("bucket"),
                            *[is_missing(df, c).cast("int").alias(f"m{i}")
                              for i, c in enumerate(df.columns)])
                    .groupBy("bucket")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         *[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(df.columns))]))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                               F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return (per_bucket.select("bucket", "rows", F.inline(cells))
                      .select("bucket",
                              bin_edge(F.lit(lo), F.lit(hi), F.col("bucket"), bins)
                              .alias("bucket_start"),
                              bin_edge(F.lit(lo), F.lit(hi), F.col("bucket") + 1, bins)
                              .alias("bucket_end"),
                              "column_name", "rows",
                              (F.col("missing") / F.col("rows")).alias("missing_rate")))


def missing_trend(df: DataFrame, time_column: str, unit: str = "month") -> DataFrame:
    """Missing count and rate of every column per calendar ``unit`` of a time column."""
    period = F.trunc(F.to_date(col(time_column)), unit).alias("period")
    per = (df.select(period, *[is_missing(df, c).cast("int").alias(f"m{i}")
                              for i, c in enumerate(df.columns)])
             .groupBy("period")
             .agg(F.count(F.lit(1)).alias("rows"),
                  *[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(df.columns))]))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(df.columns)])
    return (per.select("period", "rows", F.inline(cells))
               .select(F.col("period").alias(unit), "column_name", "rows",
                       F.col("missing").cast("bigint").alias("missing"),
                       (F.col("missing") / F.col("rows")).alias("missing_rate")))


# --------------------------------------------------------------- correlation

def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of every ordered pair over its own complete rows, in one aggregate.

    Only pairs ``i <= j`` are aggregated; the matrix is mirrored afterwards.  A
    constant column or fewer than two complete rows gives null, via
    ``try_divide``, instead of a division error under ANSI mode.
    """
    columns = numeric_columns(df) if columns is None else columns
    spark = _spark(df)
    vals = {c: present_value(df, c, as_double=True) for c in columns}
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    r: dict = {}
    # Wide tables: the pairs grow with the square of the columns, so they are
    # aggregated in batches, each one pass over the table.
    for start in range(0, len(pairs), CORRELATION_PAIRS_PER_PASS):
        aggs = []
        for i, j in pairs[start:start + CORRELATION_PAIRS_PER_PASS]:
            x, y = vals[columns[i]], vals[columns[j]]
            # regr_* skip rows where either side is null: pairwise deletion.
            aggs += [F.regr_count(y, x).alias(f"n{i}_{j}"), F.regr_sxy(y, x).alias(f"xy{i}_{j}"),
                     F.regr_sxx(y, x).alias(f"xx{i}_{j}"), F.regr_syy(y, x).alias(f"yy{i}_{j}")]
        r.update(df.agg(*aggs).first().asDict())
    rows = []
    if pairs:
        for i, j in pairs:
            n, sxy, sxx, syy = (r[f"n{i}_{j}"], r[f"xy{i}_{j}"], r[f"xx{i}_{j}"],
                                r[f"yy{i}_{j}"])
            corr = None
            if n and n >= 2 and sxx and syy and sxx > 0 and syy > 0:
                corr = 1.0 if i == j else max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            rows.append((columns[i], columns[j], n, corr))
            if i != j:
                rows.append((columns[j], columns[i], n, corr))
    return spark.createDataFrame(
        rows, "row_column string, col_column string, pairs bigint, correlation double")


def high_correlations(df: DataFrame, threshold: float = 0.8,
                      columns: list[str] | None = None) -> DataFrame:
    """Pairs (feature_1 before feature_2) with ``|r| >= threshold``, sign kept."""
    columns = numeric_columns(df) if columns is None else columns
    order = {c: i for i, c in enumerate(columns)}
    m = correlation_matrix(df, columns) if len(columns) >= 2 else None
    rows = []
    if m is not None:
        for r in m.collect():
            a, b, corr = r["row_column"], r["col_column"], r["correlation"]
            if order[a] < order[b] and corr is not None and abs(corr) >= threshold:
                rows.append((a, b, corr))
    rows.sort(key=lambda t: (order[t[0]], order[t[1]]))
    return _spark(df).createDataFrame(
        rows, "feature_1 string, feature_2 string, correlation double")


# ---------------------------------------------------------------- exploration

def data_profile(df: DataFrame, key: str, bins: int = 20, top: int = 10) -> DataFrame:
    """The data behind a four-panel profile: missing pattern, missing counts,
    histograms, and the top values of the first text column.

    Long form ``(panel, column_name, bucket, label, value)``.
    """
    pattern = (missing_map(df, key, bins)
               .select(F.lit("missing_pattern").alias("panel"), "column_name",
                       F.col("bucket").cast("int").alias("bucket"),
                       F.lit(None).cast("string").alias("label"),
                       F.col("missing_rate").alias("value")))
    counts = (missing_stats(df, only_missing=True, with_total=False)
              .select(F.lit("missing_count").alias("panel"), "column_name",
                      F.lit(None).cast("int").alias("bucket"),
                      F.lit(None).cast("string").alias("label"),
                      F.col("missing_count").cast("double").alias("value")))
    hist = (histogram(df, None, bins)
            .select(F.lit("histogram").alias("panel"), "column_name", F.col("bin").alias("bucket"),
                    F.lit(None).cast("string").alias("label"),
                    F.col("count").cast("double").alias("value")))
    parts = [pattern, counts, hist]
    texts = string_columns(df)
    if texts:
        first = texts[0]
        tv = (top_values(df, first, top)
              .select(F.lit("top_values").alias("panel"), F.lit(first).alias("column_name"),
                      F.col("rank").alias("bucket"), col(first).alias("label"),
                      F.col("count").cast("double").alias("value")))
        parts.append(tv)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exploration_summary(df: DataFrame, label: str, threshold: float = 0.3) -> DataFrame:
    """Headline figures: missing cells, duplicates, issue count, label balance, correlated pairs."""
    num_cols = numeric_columns(df)
    missing: dict = {}
    numeric = _moments(df, num_cols, missing_out=missing)
    n = missing["n"]
    categorical = categorical_summary(df)
    issues = quality_issues_from(numeric, categorical, n)
    d = duplicate_counts(df)
    rate = positive_rate(df, label).first()
    pairs = high_correlations(df, threshold, num_cols).count() if len(num_cols) >= 2 else 0
    return _spark(df).createDataFrame(
        [(n, sum(missing["missing"]), d["rows"] - d["distinct_rows"], len(issues),
          rate["positives"], rate["rate"], pairs)],
        "rows bigint, total_missing bigint, duplicate_rows bigint, issues bigint, "
        "positives bigint, positive_share double, correlated_pairs bigint")


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by the given key columns (a top-n sort, not a full sort)."""
    return df.orderBy(*[col(c) for c in order_by]).limit(n)


def infer_tasks(df: DataFrame, max_classes: int = 10) -> DataFrame:
    """Per column: distinct present values counted up to ``max_classes + 1`` and the task.

    A text column, or one with at most ``max_classes`` distinct values, is a
    classification target; anything else is regression.
    """
    cap = max_classes + 1
    values = [present_value(df, c).cast("string") for c in df.columns]
    # A cheap sketch first: a column estimated far above the cap is regression
    # without an exact count; only low-cardinality columns get one.
    est = df.agg(*[F.approx_count_distinct(v).alias(f"e{i}") for i, v in enumerate(values)]).first()
    low = [i for i in range(len(df.columns)) if est[f"e{i}"] <= 4 * cap]
    counts = {i: cap for i in range(len(df.columns)) if i not in low}
    if low:
        pairs = F.array(*[F.struct(F.lit(i).alias("i"), values[i].alias("v")) for i in low])
        distinct = (df.select(F.explode(pairs).alias("p"))
                      .where(F.col("p.v").isNotNull())
                      .groupBy(F.col("p.i").alias("i"), F.col("p.v").alias("v")).count())
        counts.update({r["i"]: r["n"] for r in
                       distinct.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()})
    rows = []
    for i, f in enumerate(df.schema.fields):
        k = min(counts.get(i, 0), cap)
        is_text = isinstance(f.dataType, T.StringType)
        task = "classification" if is_text or k <= max_classes else "regression"
        rows.append((f.name, k, task))
    return _spark(df).createDataFrame(rows, "column_name string, distinct_values bigint, task string")


def is_numeric(df: DataFrame, name: str) -> bool:
    return is_numeric_type(df.schema[name].dataType)
