"""Builders for the plain-SQL statements of what a job returns.

Each job module keeps, as a top-level constant beside the job, a SQL
statement over the same tables (registered as views under their names) that
states the job's result independently of the Spark code; the tests run it on
DuckDB and compare.  These helpers only spell out repetitive per-column SQL.
"""

from __future__ import annotations


def present(name: str, floating: bool) -> str:
    """SQL for the value with NaN as NULL."""
    return f"(CASE WHEN NOT isnan({name}) THEN {name} END)" if floating else f"{name}"


def missing(name: str, floating: bool) -> str:
    return f"({name} IS NULL OR isnan({name}))" if floating else f"({name} IS NULL)"


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def numeric_stats_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for c, fl in columns.items():
        v = present(c, fl)
        parts.append(
            f"SELECT '{c}' AS column_name, avg({v}) AS mean, quantile_cont({v}, 0.5) AS median, "
            f"stddev_samp({v}) AS std, min({v})::DOUBLE AS min, max({v})::DOUBLE AS max, "
            f"count_if({v} = 0)::BIGINT AS zeros, count_if({v} < 0)::BIGINT AS negative_values "
            f"FROM {table}")
    return union_all(parts)


def describe_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for c, fl in columns.items():
        v = present(c, fl)
        parts.append(
            f"SELECT '{c}' AS column_name, count({v})::BIGINT AS count, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v})::DOUBLE AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v})::DOUBLE AS max FROM {table}")
    return union_all(parts)


def missing_per_column_sql(table: str, columns: dict[str, bool], total_row: bool) -> str:
    parts = []
    for i, (c, fl) in enumerate(columns.items()):
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, "
            f"count_if({missing(c, fl)})::BIGINT AS missing_count, "
            f"100.0 * count_if({missing(c, fl)}) / count(*) AS missing_percentage FROM {table}")
    if total_row:
        total = " + ".join(f"count_if({missing(c, fl)})" for c, fl in columns.items())
        parts.append(
            f"SELECT '*' AS column_name, 0 AS position, ({total})::BIGINT AS missing_count, "
            f"100.0 * ({total}) / (count(*) * {len(columns)}) AS missing_percentage FROM {table}")
    return union_all(parts)


def histogram_sql(table: str, columns: dict[str, bool], bins: int = 20) -> str:
    parts = []
    for c, fl in columns.items():
        v = present(c, fl)
        parts.append(f"""SELECT * FROM (
  WITH r0 AS (SELECT min({v})::DOUBLE AS lo0, max({v})::DOUBLE AS hi0 FROM {table}),
  r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
  b AS (SELECT least(floor(({v}::DOUBLE - lo) * {bins} / (hi - lo)), {bins - 1})::INT AS bin
        FROM {table}, r WHERE {v} IS NOT NULL),
  g AS (SELECT range::INT AS bin, lo, hi FROM r, range({bins}))
  SELECT '{c}' AS column_name, g.bin, lo + g.bin * (hi - lo) / {bins} AS bin_start,
         lo + (g.bin + 1) * (hi - lo) / {bins} AS bin_end,
         (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS count
  FROM g)""")
    return union_all(parts)


def categorical_stats_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT * FROM (
  WITH f AS (SELECT {c} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})
  SELECT '{c}' AS column_name, (SELECT count(*) FROM f)::BIGINT AS unique_values,
    (SELECT v FROM f ORDER BY n DESC, v LIMIT 1) AS most_frequent,
    coalesce((SELECT n FROM f ORDER BY n DESC, v LIMIT 1), 0)::BIGINT AS most_frequent_count,
    (SELECT v FROM f ORDER BY n ASC, v LIMIT 1) AS least_frequent,
    coalesce((SELECT n FROM f ORDER BY n ASC, v LIMIT 1), 0)::BIGINT AS least_frequent_count)""")
    return union_all(parts)


def quality_issues_sql(table: str, numeric: dict[str, bool], strings: list[str]) -> str:
    parts = []
    for c, fl in numeric.items():
        v = present(c, fl)
        parts.append(
            f"SELECT '{c}' AS column_name, 'zero_variance' AS rule, "
            f"'Column ''{c}'' has zero variance' AS message FROM {table} "
            f"HAVING count({v}) >= 2 AND min({v}) = max({v})")
        parts.append(
            f"SELECT '{c}', 'mostly_zeros', 'Column ''{c}'' has >50% zeros' FROM {table} "
            f"HAVING count_if({v} = 0) / count(*) > 0.5")
    for c in strings:
        parts.append(
            f"SELECT '{c}', 'all_unique', 'Column ''{c}'' has all unique values (potential ID column)' "
            f"FROM {table} HAVING count(DISTINCT {c}) = count(*)")
        parts.append(
            f"SELECT '{c}', 'single_value', 'Column ''{c}'' has only one unique value' "
            f"FROM {table} HAVING count(DISTINCT {c}) = 1")
    return union_all(parts)


def quality_report_sql(table: str, columns: dict[str, str]) -> str:
    """Long-form quality report; ``columns`` maps name to SQL type name."""
    numeric = {c: t == "double" for c, t in columns.items() if t in ("bigint", "double")}
    strings = [c for c, t in columns.items() if t == "string"]
    floating = {c: t == "double" for c, t in columns.items()}
    parts = [f"SELECT 'basic_info' AS section, '' AS column_name, 'rows' AS metric, "
             f"count(*)::DOUBLE AS value, NULL::VARCHAR AS text FROM {table}",
             f"SELECT 'basic_info', '', 'columns', {len(columns)}::DOUBLE, NULL"]
    for c, t in columns.items():
        parts.append(f"SELECT 'basic_info', '{c}', 'dtype', NULL, '{t}'")
    for c, fl in floating.items():
        parts.append(f"SELECT 'missing_values', '{c}', 'missing_count', "
                     f"count_if({missing(c, fl)})::DOUBLE, NULL FROM {table}")
        parts.append(f"SELECT 'missing_values', '{c}', 'missing_percentage', "
                     f"100.0 * count_if({missing(c, fl)}) / count(*), NULL FROM {table}")
    parts.append(f"SELECT 'duplicates', '', 'duplicate_rows', "
                 f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::DOUBLE, "
                 f"NULL FROM {table}")
    parts.append(f"SELECT 'duplicates', '', 'duplicate_percentage', "
                 f"100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))) "
                 f"/ count(*), NULL FROM {table}")
    for c, fl in numeric.items():
        v = present(c, fl)
        for metric, expr in (("mean", f"avg({v})"), ("median", f"quantile_cont({v}, 0.5)"),
                             ("std", f"stddev_samp({v})"), ("min", f"min({v})"),
                             ("max", f"max({v})"), ("zeros", f"count_if({v} = 0)"),
                             ("negative_values", f"count_if({v} < 0)")):
            parts.append(f"SELECT 'numeric_stats', '{c}', '{metric}', ({expr})::DOUBLE, NULL "
                         f"FROM {table}")
    for c in strings:
        f = (f"(SELECT {c} AS v, count(*) AS n FROM {table} WHERE {c} IS NOT NULL "
             f"GROUP BY {c})")
        parts.append(f"SELECT 'categorical_stats', '{c}', 'unique_values', "
                     f"count(DISTINCT {c})::DOUBLE, NULL FROM {table}")
        parts.append(f"SELECT 'categorical_stats', '{c}', 'most_frequent', NULL, "
                     f"(SELECT v FROM {f} ORDER BY n DESC, v LIMIT 1)")
        parts.append(f"SELECT 'categorical_stats', '{c}', 'most_frequent_count', "
                     f"coalesce((SELECT n FROM {f} ORDER BY n DESC, v LIMIT 1), 0)::DOUBLE, NULL")
        parts.append(f"SELECT 'categorical_stats', '{c}', 'least_frequent', NULL, "
                     f"(SELECT v FROM {f} ORDER BY n ASC, v LIMIT 1)")
        parts.append(f"SELECT 'categorical_stats', '{c}', 'least_frequent_count', "
                     f"coalesce((SELECT n FROM {f} ORDER BY n ASC, v LIMIT 1), 0)::DOUBLE, NULL")
    issues = quality_issues_sql(table, numeric, strings)
    parts.append(f"SELECT 'potential_issues', column_name, message, NULL, NULL FROM ({issues})")
    return union_all(parts)


def missing_map_sql(table: str, key: str, columns: dict[str, bool], bins: int = 20) -> str:
    unions = union_all([
        f"SELECT bucket, '{c}' AS column_name, {i} AS pos, "
        f"CASE WHEN {missing(c, fl)} THEN 1.0 ELSE 0.0 END AS m FROM b"
        for i, (c, fl) in enumerate(columns.items())])
    return f"""WITH r AS (SELECT min({key})::DOUBLE AS lo, max({key})::DOUBLE AS hi FROM {table}),
b AS (SELECT CASE WHEN hi = lo THEN 0
                  ELSE least(floor(({key}::DOUBLE - lo) * {bins} / (hi - lo)), {bins - 1}) END::INT
             AS bucket, t.* FROM {table} t, r),
u AS ({unions})
SELECT bucket, lo + bucket * (hi - lo) / {bins} AS bucket_start,
       lo + (bucket + 1) * (hi - lo) / {bins} AS bucket_end, column_name,
       count(*)::BIGINT AS rows, avg(m) AS missing_rate
FROM u, r GROUP BY bucket, column_name, lo, hi"""


def fill_sql(table: str, columns: dict[str, str], stat: str, source: str | None = None) -> str:
    """Fill numeric gaps with ``stat`` ('mean' or 'median') of each column over ``source``."""
    source = source or table
    numeric = {c: t == "double" for c, t in columns.items() if t in ("bigint", "double")}
    agg = "avg({})" if stat == "mean" else "quantile_cont({}, 0.5)"
    stats = ", ".join(f"{agg.format(present(c, fl))} AS m_{c}, "
                      f"count_if({missing(c, fl)}) AS g_{c}" for c, fl in numeric.items())
    cols = []
    for c in columns:
        if c in numeric:
            cols.append(f"CASE WHEN g_{c} > 0 THEN coalesce({present(c, numeric[c])}::DOUBLE, m_{c}) "
                        f"ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"WITH m AS (SELECT {stats} FROM {source})\nSELECT {', '.join(cols)} FROM {source}, m"


def histogram_by_class_sql(table: str, label: str, columns: dict[str, bool], bins: int = 20) -> str:
    parts = []
    for c, fl in columns.items():
        v = present(c, fl)
        parts.append(f"""SELECT * FROM (
  WITH r0 AS (SELECT {label} AS label, min({v})::DOUBLE AS lo0, max({v})::DOUBLE AS hi0
              FROM {table} WHERE {label} IS NOT NULL AND {v} IS NOT NULL GROUP BY {label}),
  r AS (SELECT label, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
  b AS (SELECT r.label, least(floor(({v}::DOUBLE - lo) * {bins} / (hi - lo)), {bins - 1})::INT AS bin
        FROM {table} t JOIN r ON t.{label} = r.label WHERE {v} IS NOT NULL),
  g AS (SELECT label, range::INT AS bin, lo, hi FROM r, range({bins})),
  k AS (SELECT label, bin, count(*) AS n FROM b GROUP BY ALL)
  SELECT g.label, '{c}' AS column_name, g.bin, lo + g.bin * (hi - lo) / {bins} AS bin_start,
         lo + (g.bin + 1) * (hi - lo) / {bins} AS bin_end, coalesce(k.n, 0)::BIGINT AS count
  FROM g LEFT JOIN k ON g.label = k.label AND g.bin = k.bin)""")
    return union_all(parts)


def correlation_pairs_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for a, fa in columns.items():
        for b, fb in columns.items():
            x, y = present(a, fa), present(b, fb)
            if a == b:
                r = f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                     f"AND regr_syy({y}, {x}) > 0 THEN corr({y}, {x}) END")
            parts.append(f"SELECT '{a}' AS row_column, '{b}' AS col_column, "
                         f"regr_count({y}, {x})::BIGINT AS pairs, {r} AS correlation FROM {table}")
    return union_all(parts)


def outlier_listing_sql(table: str, ids: list[str], columns: dict[str, bool], method: str) -> str:
    id_list = ", ".join(ids)
    parts = []
    for c, fl in columns.items():
        v = present(c, fl)
        if method == "iqr":
            stats = f"SELECT quantile_cont({v}, [0.25, 0.75]) AS q FROM {table}"
            cond = (f"({v} < q[1] - 1.5 * (q[2] - q[1]) OR {v} > q[2] + 1.5 * (q[2] - q[1]))")
        else:
            stats = f"SELECT avg({v}) AS m, stddev_samp({v}) AS s FROM {table}"
            cond = f"(s > 0 AND abs(({v} - m) / s) > 3)"
        parts.append(f"SELECT {id_list}, '{c}' AS column_name, {v}::DOUBLE AS value "
                     f"FROM {table}, ({stats}) WHERE coalesce({cond}, false)")
    return union_all(parts)


def scale_sql(table: str, columns: dict[str, str], scaled: dict[str, bool], method: str) -> str:
    if method == "standard":
        stats = ", ".join(f"avg({present(c, fl)}) AS a_{c}, stddev_samp({present(c, fl)}) AS b_{c}"
                          for c, fl in scaled.items())
    else:
        stats = ", ".join(f"min({present(c, fl)})::DOUBLE AS a_{c}, max({present(c, fl)})::DOUBLE AS b_{c}"
                          for c, fl in scaled.items())
    cols = []
    for c in columns:
        if c in scaled:
            v = present(c, scaled[c])
            if method == "standard":
                cols.append(f"CASE WHEN b_{c} > 0 THEN ({v} - a_{c}) / b_{c} END AS {c}")
            else:
                cols.append(f"CASE WHEN b_{c} > a_{c} THEN ({v} - a_{c}) / (b_{c} - a_{c}) END AS {c}")
        else:
            cols.append(c)
    return f"WITH s AS (SELECT {stats} FROM {table})\nSELECT {', '.join(cols)} FROM {table}, s"
