"""Jobs over the purchase log: cleaning, outliers, profiling and reports.

Each job takes the session and the folder holding the tables, reads what it
needs and returns a DataFrame.  Jobs whose purpose is to produce a table
(``preprocess_purchases``) write it and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.jobs import sql_text as sq
from sparkprep.operators import clean, dates, outliers, profile
from sparkprep.operators.approx import (approx_distinct, approx_fill_median,
                                        approx_outliers, approx_quantiles)
from sparkprep.operators.drift import drift_by_period
from sparkprep.plans.preprocess import preprocess_table
from sparkprep.session import source_output_dir
from sparkprep.sources.tables import read_table

TABLE = "purchases"
# Column names and SQL types of the purchase log, in schema order.
COLUMNS = {
    "purchase_id": "bigint", "customer_id": "bigint", "date": "string",
    "event_ts": "timestamp", "ingested_at": "timestamp", "amount": "double",
    "quantity": "bigint", "discount": "double", "channel": "string", "category": "string",
    "payment_method": "string", "note": "string",
}
NUMERIC = {c: t == "double" for c, t in COLUMNS.items() if t in ("bigint", "double")}
FLOATING = {c: t == "double" for c, t in COLUMNS.items()}
STRINGS = [c for c, t in COLUMNS.items() if t == "string"]
MEASURES = ["amount", "quantity", "discount"]
FILTER_COLUMNS = ["amount", "quantity"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases table as stored."""
    return read_table(spark, tables_dir, TABLE)


# --------------------------------------------------------------------- stats

def amount_basic_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample std of amount over present values; count of all rows."""
    return profile.basic_stats(purchases(spark, tables_dir), "amount")


AMOUNT_BASIC_STATS_SQL = f"""
SELECT avg({sq.present('amount', True)}) AS mean, stddev_samp({sq.present('amount', True)}) AS std,
       count(*)::BIGINT AS count
FROM purchases"""


def channel_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each stored channel value; nulls are left out."""
    return profile.value_counts(purchases(spark, tables_dir), "channel")


CHANNEL_VALUE_COUNTS_SQL = """
SELECT channel, count(*)::BIGINT AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM purchases WHERE channel IS NOT NULL GROUP BY channel"""


def purchase_table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts, names, SQL types and logical bytes."""
    return profile.table_info(purchases(spark, tables_dir))


PURCHASE_TABLE_INFO_SQL = f"""
SELECT count(*)::BIGINT AS rows, {len(COLUMNS)}::INT AS columns,
       {list(COLUMNS)} AS column_names, {list(COLUMNS.values())} AS column_types,
       (count(*) * {8 * sum(1 for t in COLUMNS.values() if t != 'string')}
        + {' + '.join(f'coalesce(sum(strlen({c})), 0)' for c in STRINGS)})::BIGINT AS logical_bytes
FROM purchases"""


def purchase_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeating an earlier row exactly, and purchase ids found on several rows."""
    return profile.duplicate_stats(purchases(spark, tables_dir), id_column="purchase_id")


PURCHASE_DUPLICATE_STATS_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM purchases)),
     i AS (SELECT count(*) AS k FROM (SELECT purchase_id FROM purchases
                                      GROUP BY purchase_id HAVING count(*) > 1))
SELECT count(*)::BIGINT AS rows, (count(*) - any_value(d.n))::BIGINT AS duplicate_rows,
       100.0 * (count(*) - any_value(d.n)) / count(*) AS duplicate_percentage,
       any_value(i.k)::BIGINT AS duplicated_ids
FROM purchases, d, i"""


def purchase_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median, std, min, max, zeros and negatives per numeric column."""
    return profile.numeric_stats(purchases(spark, tables_dir))


PURCHASE_NUMERIC_STATS_SQL = sq.numeric_stats_sql(TABLE, NUMERIC)


def purchase_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric column."""
    return profile.describe(purchases(spark, tables_dir))


PURCHASE_DESCRIBE_SQL = sq.describe_sql(TABLE, NUMERIC)


def purchase_quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-variance, mostly-zero, all-unique and single-valued columns."""
    return profile.quality_issues(purchases(spark, tables_dir))


PURCHASE_QUALITY_ISSUES_SQL = sq.quality_issues_sql(TABLE, NUMERIC, STRINGS)


def purchase_quality_report(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """The full quality report, each section also written as JSON under ``output``."""
    from sparkprep.plans.reports import write_report
    report = profile.quality_report(purchases(spark, tables_dir))
    out = output or source_output_dir(spark, "purchase_quality_report", tables_dir)
    return write_report(report, out)


PURCHASE_QUALITY_REPORT_SQL = sq.quality_report_sql(TABLE, COLUMNS)


def purchase_missing_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing rate per column in 20 equal-width purchase_id ranges."""
    return profile.missing_map(purchases(spark, tables_dir), "purchase_id", 20)


PURCHASE_MISSING_MAP_SQL = sq.missing_map_sql(TABLE, "purchase_id", FLOATING)


def purchase_monthly_missing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and rate of every column per calendar month of event_ts."""
    return profile.missing_trend(purchases(spark, tables_dir), "event_ts", "month")


PURCHASE_MONTHLY_MISSING_TREND_SQL = sq.union_all([
    f"SELECT date_trunc('month', event_ts)::DATE AS month, '{c}' AS column_name, "
    f"count(*)::BIGINT AS rows, count_if({sq.missing(c, fl)})::BIGINT AS missing, "
    f"count_if({sq.missing(c, fl)}) / count(*) AS missing_rate FROM purchases GROUP BY 1"
    for c, fl in FLOATING.items()])


def purchase_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty equal-width bins per numeric column, empty bins included."""
    return profile.histogram(purchases(spark, tables_dir), None, 20)


PURCHASE_HISTOGRAMS_SQL = sq.histogram_sql(TABLE, NUMERIC)


def purchase_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows by purchase_id."""
    return profile.preview(purchases(spark, tables_dir), ["purchase_id"], 5)


PURCHASE_PREVIEW_SQL = "SELECT * FROM purchases ORDER BY purchase_id LIMIT 5"


def top_purchase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent categories, ties by value."""
    return profile.top_values(purchases(spark, tables_dir), "category", 10)


TOP_PURCHASE_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
       count(*)::BIGINT AS count
FROM purchases WHERE category IS NOT NULL GROUP BY category
ORDER BY rank LIMIT 10"""


# ------------------------------------------------------------------ cleaning

def dedupe_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of rows equal in every column."""
    return clean.drop_duplicates(purchases(spark, tables_dir))


DEDUPE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"


def fill_purchase_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with each column's exact median."""
    return clean.fill_missing(purchases(spark, tables_dir), "median")


FILL_PURCHASE_MEDIANS_SQL = f"""
WITH m AS (SELECT {', '.join(f"quantile_cont({sq.present(c, fl)}, 0.5) AS m_{c}"
                             for c, fl in NUMERIC.items())} FROM purchases)
SELECT purchase_id, coalesce(customer_id::DOUBLE, m_customer_id) AS customer_id, date, event_ts,
       ingested_at, coalesce({sq.present('amount', True)}, m_amount) AS amount,
       coalesce(quantity::DOUBLE, m_quantity) AS quantity,
       coalesce({sq.present('discount', True)}, m_discount) AS discount,
       channel, category, payment_method, note
FROM purchases, m"""


def purchase_iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose amount and quantity are within their IQR bounds (missing kept)."""
    return outliers.remove_outliers(purchases(spark, tables_dir), FILTER_COLUMNS, "iqr")


def _iqr_bounds_sql(columns: list[str]) -> str:
    qs = ", ".join(f"quantile_cont({sq.present(c, FLOATING[c])}, [0.25, 0.75]) AS q_{c}"
                   for c in columns)
    bs = ", ".join(f"q_{c}[1] - 1.5 * (q_{c}[2] - q_{c}[1]) AS lo_{c}, "
                   f"q_{c}[2] + 1.5 * (q_{c}[2] - q_{c}[1]) AS hi_{c}" for c in columns)
    return f"q AS (SELECT {qs} FROM purchases), b AS (SELECT {bs} FROM q)"


def _iqr_out(c: str) -> str:
    v = sq.present(c, FLOATING[c])
    return f"coalesce({v} < lo_{c} OR {v} > hi_{c}, false)"


PURCHASE_IQR_FILTER_SQL = f"""
WITH {_iqr_bounds_sql(FILTER_COLUMNS)}
SELECT p.* FROM purchases p, b
WHERE NOT {_iqr_out('amount')} AND NOT {_iqr_out('quantity')}"""


def purchase_zscore_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose amount and quantity are within three standard deviations."""
    return outliers.remove_outliers(purchases(spark, tables_dir), FILTER_COLUMNS, "zscore")


def _z_out(c: str) -> str:
    v = sq.present(c, FLOATING[c])
    return (f"coalesce(CASE WHEN s_{c} > 0 THEN abs(({v} - m_{c}) / s_{c}) > 3 END, false)")


PURCHASE_ZSCORE_FILTER_SQL = f"""
WITH s AS (SELECT {', '.join(f"avg({sq.present(c, FLOATING[c])}) AS m_{c}, "
                             f"stddev_samp({sq.present(c, FLOATING[c])}) AS s_{c}"
                             for c in FILTER_COLUMNS)} FROM purchases)
SELECT p.* FROM purchases p, s
WHERE NOT {_z_out('amount')} AND NOT {_z_out('quantity')}"""


def purchase_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, the purchases outside the IQR bounds of amount, quantity, discount."""
    return outliers.detect_outliers(purchases(spark, tables_dir), MEASURES, "iqr",
                                    id_columns=["purchase_id"])


PURCHASE_IQR_OUTLIERS_SQL = f"""
WITH {_iqr_bounds_sql(MEASURES)}
""" + sq.union_all([
    f"SELECT purchase_id, '{c}' AS column_name, {sq.present(c, FLOATING[c])}::DOUBLE AS value "
    f"FROM purchases, b WHERE {_iqr_out(c)}" for c in MEASURES])


def purchase_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date parsed in place, with year, month and day of week (Monday 0) appended."""
    return dates.create_features(purchases(spark, tables_dir), "date")


PURCHASE_DATE_PARTS_SQL = """
SELECT purchase_id, customer_id, CAST(date AS DATE) AS date, event_ts, ingested_at, amount,
       quantity, discount, channel, category, payment_method, note,
       year(CAST(date AS DATE))::INT AS year, month(CAST(date AS DATE))::INT AS month,
       (isodow(CAST(date AS DATE)) - 1)::INT AS day_of_week
FROM purchases"""


def preprocess_purchases(spark: SparkSession, tables_dir: str,
                         output: str | None = None) -> DataFrame:
    """Median fill, IQR filter on amount and quantity, z-scores, date parts; written."""
    return preprocess_table(purchases(spark, tables_dir), measures=MEASURES,
                            outlier_columns=FILTER_COLUMNS, date_column="date",
                            output=output or source_output_dir(spark, "preprocess_purchases",
                                                               tables_dir),
                            fmt="parquet")


PREPROCESS_PURCHASES_SQL = f"""
WITH m AS (SELECT {', '.join(f"quantile_cont({sq.present(c, FLOATING[c])}, 0.5) AS m_{c}"
                             for c in MEASURES)} FROM purchases),
f AS (SELECT purchase_id, customer_id, date, event_ts, ingested_at,
             coalesce({sq.present('amount', True)}, m_amount) AS amount,
             coalesce(quantity::DOUBLE, m_quantity) AS quantity,
             coalesce({sq.present('discount', True)}, m_discount) AS discount,
             channel, category, payment_method, note FROM purchases, m),
q AS (SELECT quantile_cont(amount, [0.25, 0.75]) AS qa, quantile_cont(quantity, [0.25, 0.75]) AS qq
      FROM f),
k AS (SELECT f.* FROM f, q
      WHERE NOT (amount < qa[1] - 1.5 * (qa[2] - qa[1]) OR amount > qa[2] + 1.5 * (qa[2] - qa[1]))
        AND NOT (quantity < qq[1] - 1.5 * (qq[2] - qq[1])
                 OR quantity > qq[2] + 1.5 * (qq[2] - qq[1]))),
s AS (SELECT avg(amount) AS ma, stddev_samp(amount) AS sa, avg(quantity) AS mq,
             stddev_samp(quantity) AS sqq, avg(discount) AS md, stddev_samp(discount) AS sd FROM k)
SELECT purchase_id, customer_id, CAST(date AS DATE) AS date, event_ts, ingested_at,
       CASE WHEN sa > 0 THEN (amount - ma) / sa END AS amount,
       CASE WHEN sqq > 0 THEN (quantity - mq) / sqq END AS quantity,
       CASE WHEN sd > 0 THEN (discount - md) / sd END AS discount,
       channel, category, payment_method, note,
       year(CAST(date AS DATE))::INT AS year, month(CAST(date AS DATE))::INT AS month,
       (isodow(CAST(date AS DATE)) - 1)::INT AS day_of_week
FROM k, s"""


# ------------------------------------------------- approximate, for big tables

def approx_purchase_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of amount and quantity, with exact counts."""
    return approx_quantiles(purchases(spark, tables_dir), ["amount", "quantity"],
                            [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct present values of every column (exact below 100)."""
    return approx_distinct(purchases(spark, tables_dir))


def approx_median_fill_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with approximate medians."""
    return approx_fill_median(purchases(spark, tables_dir))


def approx_purchase_iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR outlier listing of amount, quantity, discount with approximate quartiles."""
    return approx_outliers(purchases(spark, tables_dir), MEASURES, ["purchase_id"])


def purchase_outlier_report_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, IQR bounds and outlier count of the amount for every sales channel as stored."""
    return outliers.outlier_report_by(read_table(spark, tables_dir, TABLE), "channel", "amount")


PURCHASE_OUTLIER_REPORT_BY_CHANNEL_SQL = f"""
WITH v AS (SELECT channel, CASE WHEN NOT isnan(amount) THEN amount END AS a FROM {TABLE}),
q AS (SELECT channel, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.75) AS q3 FROM v GROUP BY channel),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT b.channel, count(a) AS amounts, q1, q3, lower_bound, upper_bound,
       count(*) FILTER (a < lower_bound OR a > upper_bound) AS outliers
FROM b JOIN v ON v.channel IS NOT DISTINCT FROM b.channel GROUP BY ALL"""

DRIFT_COLUMNS = ["amount", "quantity", "discount", "channel", "category", "payment_method"]


def purchase_drift_report(spark: SparkSession, tables_dir: str, baseline_year: int = 2023) -> DataFrame:
    """Drift of six columns in each month of the year after ``baseline_year``, against that year."""
    df = read_table(spark, tables_dir, TABLE).select("purchase_id", "event_ts", *DRIFT_COLUMNS).distinct()
    year, month = F.year("event_ts"), F.month("event_ts")
    period = F.when(year == baseline_year, 0).when(year == baseline_year + 1, month)
    report = drift_by_period(df, period, 12, DRIFT_COLUMNS)
    return report.select(F.make_date(F.lit(baseline_year + 1), "period", F.lit(1)).alias("month"), "column_name", "rows", "drift")


PURCHASE_DRIFT_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM {TABLE} WHERE year(event_ts) IN (2023, 2024)),
m AS (SELECT *, CASE WHEN year(event_ts) = 2024 THEN date_trunc('month', event_ts)::DATE END AS month FROM p),
x AS ({' UNION ALL '.join(f"SELECT month, '{c}' AS c, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM m" for c in DRIFT_COLUMNS[:3])}),
r AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS r, count(*) OVER (PARTITION BY c) AS n
      FROM x WHERE month IS NULL AND v IS NOT NULL),
cuts AS (SELECT c, k, min(v) AS cut FROM r, range(1, 10) t(k) WHERE 10 * r >= k * n GROUP BY c, k),
a AS (SELECT c, list(cut) AS cuts FROM cuts GROUP BY c),
bins AS (SELECT month, c, CASE WHEN v IS NOT NULL THEN len(list_filter(cuts, lambda u: u < v))::VARCHAR END AS bin FROM x LEFT JOIN a USING (c)
         {' '.join(f"UNION ALL SELECT month, '{c}', {c} FROM m" for c in DRIFT_COLUMNS[3:])}),
n AS (SELECT month, c, bin, count(*) AS n FROM bins GROUP BY ALL),
total AS (SELECT month, c, sum(n) AS total FROM n GROUP BY ALL),
every AS (SELECT t.month, t.c, t.total, b.bin FROM total t JOIN (SELECT DISTINCT c, bin FROM n) b USING (c) WHERE t.month IS NOT NULL),
s AS (SELECT e.month, e.c, e.total, greatest(coalesce(q.n, 0) / e.total, 0.0001) AS q, greatest(coalesce(p.n, 0) / t.total, 0.0001) AS p
      FROM every e JOIN total t ON t.c = e.c AND t.month IS NULL
      LEFT JOIN n q ON q.month = e.month AND q.c = e.c AND q.bin IS NOT DISTINCT FROM e.bin
      LEFT JOIN n p ON p.month IS NULL AND p.c = e.c AND p.bin IS NOT DISTINCT FROM e.bin)
SELECT month, c AS column_name, total::BIGINT AS rows, sum((q - p) * ln(q / p)) AS drift FROM s GROUP BY ALL"""
