"""Jobs over the customer profiles: quality checks, cleaning, features, exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, numeric_columns, string_columns
from sparkprep.functions.missing import present_value
from sparkprep.jobs import sql_text as sq
from sparkprep.operators import clean, dates, encoding, outliers, profile, scaling
from sparkprep.plans.reports import write_report
from sparkprep.session import source_output_dir
from sparkprep.sources.csv_files import read_csv, write_csv
from sparkprep.sources.snapshots import merge_snapshot
from sparkprep.sources.tables import read_table, table_path, write_table
from sparkprep.streaming.snapshot import follow_snapshot

TABLE = "customer_profiles"
# Column names and SQL types of the customer profiles, in schema order.
COLUMNS = {
    "customer_id": "bigint", "age": "bigint", "income": "double", "spending_score": "double",
    "years_as_customer": "double", "num_purchases": "bigint", "region": "string",
    "gender": "string", "education": "string", "date": "string",
    "high_value_customer": "bigint", "ingested_at": "timestamp",
}
NUMERIC = {c: t == "double" for c, t in COLUMNS.items() if t in ("bigint", "double")}
FLOATING = {c: t == "double" for c, t in COLUMNS.items()}
STRINGS = [c for c, t in COLUMNS.items() if t == "string"]
MEASURES = ["age", "income", "spending_score", "years_as_customer", "num_purchases"]
CATEGORIES = ["region", "gender", "education"]
LABEL = "high_value_customer"
ROW_ID = ["customer_id", "ingested_at"]
CLASS_HIST_COLUMNS = ["age", "income", "spending_score", "num_purchases"]


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customers table as stored."""
    return read_table(spark, tables_dir, TABLE)


# ------------------------------------------------------------ quality checks

def customer_quality_report(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Full quality report; each section is also written as JSON under ``output``."""
    report = profile.quality_report(customers(spark, tables_dir))
    return write_report(report, output or source_output_dir(spark, "customer_quality_report",
                                                            tables_dir))


CUSTOMER_QUALITY_REPORT_SQL = sq.quality_report_sql(TABLE, COLUMNS)


def validate_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns holding missing values and the count of duplicate rows; empty when clean."""
    return profile.validate_dataset(customers(spark, tables_dir))


VALIDATE_CUSTOMER_PROFILES_SQL = sq.union_all(
    [f"SELECT 'null_values' AS rule, '{c}' AS column_name, "
     f"count_if({sq.missing(c, fl)})::BIGINT AS count, "
     f"'Null values found: ' || count_if({sq.missing(c, fl)}) AS message FROM {TABLE} "
     f"HAVING count_if({sq.missing(c, fl)}) > 0" for c, fl in FLOATING.items()]
    + [f"SELECT 'duplicate_rows', NULL, (count(*) - (SELECT count(*) FROM "
       f"(SELECT DISTINCT * FROM {TABLE})))::BIGINT AS n, "
       f"'Duplicate rows found: ' || (count(*) - (SELECT count(*) FROM "
       f"(SELECT DISTINCT * FROM {TABLE}))) FROM {TABLE} "
       f"HAVING count(*) > (SELECT count(*) FROM (SELECT DISTINCT * FROM {TABLE}))"])


def customer_missing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage per column, and the grand total."""
    return profile.missing_stats(customers(spark, tables_dir))


CUSTOMER_MISSING_STATS_SQL = sq.missing_per_column_sql(TABLE, FLOATING, total_row=True)


def customer_categorical_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values and most / least frequent value per text column."""
    return profile.categorical_stats(customers(spark, tables_dir))


CUSTOMER_CATEGORICAL_STATS_SQL = sq.categorical_stats_sql(TABLE, STRINGS)


def high_value_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of rows whose stored label is 1."""
    return profile.positive_rate(customers(spark, tables_dir), LABEL)


HIGH_VALUE_RATE_SQL = f"""
SELECT count({LABEL})::BIGINT AS rows, count_if({LABEL} = 1)::BIGINT AS positives,
       count_if({LABEL} = 1) / count({LABEL}) AS rate FROM {TABLE}"""


def infer_target_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classification or regression for each column as a candidate target."""
    return profile.infer_tasks(customers(spark, tables_dir))


INFER_TARGET_TASK_SQL = sq.union_all([
    f"SELECT '{c}' AS column_name, least(count(DISTINCT {sq.present(c, t == 'double')}), 11)::BIGINT "
    f"AS distinct_values, CASE WHEN {'true' if t == 'string' else 'false'} OR "
    f"count(DISTINCT {sq.present(c, t == 'double')}) <= 10 THEN 'classification' "
    f"ELSE 'regression' END AS task FROM {TABLE}" for c, t in COLUMNS.items()])


def numeric_stats_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median, std, min and max of each measure per label class."""
    return profile.numeric_stats_by_group(customers(spark, tables_dir), LABEL, MEASURES)


NUMERIC_STATS_BY_CLASS_SQL = sq.union_all([
    f"SELECT {LABEL} AS label, '{c}' AS column_name, count({sq.present(c, NUMERIC[c])})::BIGINT "
    f"AS count, avg({sq.present(c, NUMERIC[c])}) AS mean, "
    f"quantile_cont({sq.present(c, NUMERIC[c])}, 0.5) AS median, "
    f"stddev_samp({sq.present(c, NUMERIC[c])}) AS std, min({sq.present(c, NUMERIC[c])})::DOUBLE "
    f"AS min, max({sq.present(c, NUMERIC[c])})::DOUBLE AS max FROM {TABLE} "
    f"WHERE {LABEL} IS NOT NULL AND {sq.present(c, NUMERIC[c])} IS NOT NULL GROUP BY {LABEL}"
    for c in MEASURES])


# ------------------------------------------------------------------ cleaning

def drop_incomplete_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no missing value in any column."""
    return clean.drop_missing(customers(spark, tables_dir))


DROP_INCOMPLETE_CUSTOMERS_SQL = (
    f"SELECT * FROM {TABLE} WHERE "
    + " AND ".join(f"NOT {sq.missing(c, fl)}" for c, fl in FLOATING.items()))


def fill_customer_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric gaps filled with each column's mean."""
    return clean.fill_missing(customers(spark, tables_dir), "mean")


FILL_CUSTOMER_MEANS_SQL = sq.fill_sql(TABLE, COLUMNS, "mean")


def fill_named_medians_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income and spending score gaps filled with their exact medians."""
    return clean.fill_named(customers(spark, tables_dir), ["income", "spending_score"], "median")


FILL_NAMED_MEDIANS_CUSTOMERS_SQL = f"""
WITH m AS (SELECT quantile_cont({sq.present('income', True)}, 0.5) AS mi,
                  quantile_cont({sq.present('spending_score', True)}, 0.5) AS ms FROM {TABLE})
SELECT customer_id, age, coalesce({sq.present('income', True)}, mi) AS income,
       coalesce({sq.present('spending_score', True)}, ms) AS spending_score, years_as_customer,
       num_purchases, region, gender, education, date, high_value_customer, ingested_at
FROM {TABLE}, m"""


def clean_customer_profiles(spark: SparkSession, tables_dir: str,
                            output: str | None = None) -> DataFrame:
    """Drop exact duplicate rows, fill numeric gaps with medians of the rest; written."""
    cleaned = clean.clean_dataset(customers(spark, tables_dir))
    return write_table(cleaned, output or source_output_dir(spark, "clean_customer_profiles",
                                                            tables_dir))


CLEAN_CUSTOMER_PROFILES_SQL = (
    f"WITH d AS (SELECT DISTINCT * FROM {TABLE})\n"
    + sq.fill_sql("d", COLUMNS, "median").replace("WITH m AS", ", m AS", 1))


def parse_customer_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signup date text replaced in place by a date."""
    return dates.parse_date(customers(spark, tables_dir), "date")


PARSE_CUSTOMER_DATES_SQL = (
    "SELECT " + ", ".join("CAST(date AS DATE) AS date" if c == "date" else c for c in COLUMNS)
    + f" FROM {TABLE}")


def customer_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows more than three standard deviations from the mean, per measure."""
    return outliers.detect_outliers(customers(spark, tables_dir), MEASURES, "zscore",
                                    id_columns=ROW_ID)


CUSTOMER_ZSCORE_OUTLIERS_SQL = sq.outlier_listing_sql(
    TABLE, ROW_ID, {c: NUMERIC[c] for c in MEASURES}, "zscore")


def standardize_customer_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures replaced by their z-scores."""
    return scaling.normalize_features(customers(spark, tables_dir), MEASURES, "standard")


STANDARDIZE_CUSTOMER_NUMBERS_SQL = sq.scale_sql(
    TABLE, COLUMNS, {c: NUMERIC[c] for c in MEASURES}, "standard")


def minmax_customer_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures rescaled to [0, 1]."""
    return scaling.normalize_features(customers(spark, tables_dir), MEASURES, "minmax")


MINMAX_CUSTOMER_NUMBERS_SQL = sq.scale_sql(
    TABLE, COLUMNS, {c: NUMERIC[c] for c in MEASURES}, "minmax")


def label_high_value_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based flag: income > 55000, spending score > 60 and purchases > 15."""
    df = customers(spark, tables_dir)
    rule = F.coalesce((present_value(df, "income") > 55000)
                      & (present_value(df, "spending_score") > 60)
                      & (col("num_purchases") > 15), F.lit(False))
    return df.select(*[col(c) for c in ROW_ID], rule.cast("int").alias("high_value_rule"))


LABEL_HIGH_VALUE_RULE_SQL = f"""
SELECT customer_id, ingested_at,
       (CASE WHEN {sq.present('income', True)} > 55000 AND {sq.present('spending_score', True)} > 60
             AND num_purchases > 15 THEN 1 ELSE 0 END)::INT AS high_value_rule
FROM {TABLE}"""


def encode_customer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted dummy levels of region, gender and education, first level dropped."""
    model = encoding.fit_dummies(customers(spark, tables_dir), CATEGORIES)
    return model.report(spark)


ENCODE_CUSTOMER_CATEGORIES_SQL = sq.union_all([
    f"SELECT '{c}' AS column_name, {c} AS level, CASE WHEN {c} = min({c}) OVER () THEN NULL "
    f"ELSE '{c}_' || {c} END AS dummy_name, count(*)::BIGINT AS ones FROM {TABLE} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORIES])


def select_model_inputs(spark: SparkSession, tables_dir: str,
                        target: str = LABEL) -> DataFrame:
    """Numeric and text feature columns without the id, then the target as ``label``."""
    df = customers(spark, tables_dir)
    if target not in df.columns:
        raise ValueError(f"target column {target!r} not found")
    nums = [c for c in numeric_columns(df) if c not in ("customer_id", target)]
    texts = [c for c in string_columns(df) if c not in ("date", target)]
    return df.select(*[col(c) for c in nums + texts], col(target).alias("label"))


SELECT_MODEL_INPUTS_SQL = f"""
SELECT age, income, spending_score, years_as_customer, num_purchases, region, gender, education,
       {LABEL} AS label FROM {TABLE}"""


# ------------------------------------------------------------- exploration

def customer_histograms_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bin histograms of four measures per label class, each over its own range."""
    return profile.histogram_by_class(customers(spark, tables_dir), LABEL, CLASS_HIST_COLUMNS)


CUSTOMER_HISTOGRAMS_BY_CLASS_SQL = sq.histogram_by_class_sql(
    TABLE, LABEL, {c: NUMERIC[c] for c in CLASS_HIST_COLUMNS})


def customer_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric columns over pairwise complete rows."""
    return profile.correlation_matrix(customers(spark, tables_dir))


CUSTOMER_CORRELATION_MATRIX_SQL = sq.correlation_pairs_sql(TABLE, NUMERIC)


def customer_high_correlations(spark: SparkSession, tables_dir: str,
                               threshold: float = 0.3) -> DataFrame:
    """Pairs of numeric columns with |r| at or above the threshold, sign kept."""
    return profile.high_correlations(customers(spark, tables_dir), threshold)


CUSTOMER_HIGH_CORRELATIONS_SQL = f"""
WITH m AS ({sq.correlation_pairs_sql(TABLE, NUMERIC)}),
o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(NUMERIC))}) t(c, i))
SELECT row_column AS feature_1, col_column AS feature_2, correlation
FROM m JOIN o a ON a.c = m.row_column JOIN o b ON b.c = m.col_column
WHERE a.i < b.i AND abs(correlation) >= 0.3"""


def customer_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing pattern by id range, missing counts, histograms and top regions."""
    return profile.data_profile(customers(spark, tables_dir), "customer_id")


CUSTOMER_DATA_PROFILE_SQL = f"""
SELECT 'missing_pattern' AS panel, column_name, bucket, NULL::VARCHAR AS label,
       missing_rate AS value FROM ({sq.missing_map_sql(TABLE, 'customer_id', FLOATING)})
UNION ALL
SELECT 'missing_count', column_name, NULL, NULL, missing_count::DOUBLE
FROM ({sq.missing_per_column_sql(TABLE, FLOATING, total_row=False)}) WHERE missing_count > 0
UNION ALL
SELECT 'histogram', column_name, bin, NULL, count::DOUBLE FROM ({sq.histogram_sql(TABLE, NUMERIC)})
UNION ALL
SELECT 'top_values', 'region', rank, region, count::DOUBLE FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, region)::INT AS rank, region, count(*) AS count
  FROM {TABLE} WHERE region IS NOT NULL GROUP BY region ORDER BY rank LIMIT 10)"""


def customer_exploration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells, duplicates, issue count, label balance and correlated pairs."""
    return profile.exploration_summary(customers(spark, tables_dir), LABEL, 0.3)


CUSTOMER_EXPLORATION_SUMMARY_SQL = f"""
WITH m AS ({sq.correlation_pairs_sql(TABLE, NUMERIC)}),
o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i})" for i, c in enumerate(NUMERIC))}) t(c, i)),
pairs AS (SELECT count(*) AS k FROM m JOIN o a ON a.c = m.row_column JOIN o b ON b.c = m.col_column
          WHERE a.i < b.i AND abs(correlation) >= 0.3),
issues AS (SELECT count(*) AS k FROM ({sq.quality_issues_sql(TABLE, NUMERIC, STRINGS)})),
dups AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM {TABLE}))
SELECT count(*)::BIGINT AS rows,
       ({' + '.join(f'count_if({sq.missing(c, fl)})' for c, fl in FLOATING.items())})::BIGINT
         AS total_missing,
       (count(*) - any_value(dups.k))::BIGINT AS duplicate_rows, any_value(issues.k)::BIGINT AS issues,
       count_if({LABEL} = 1)::BIGINT AS positives, count_if({LABEL} = 1) / count({LABEL}) AS positive_share,
       any_value(pairs.k)::BIGINT AS correlated_pairs
FROM {TABLE}, dups, issues, pairs"""


# ------------------------------------------------------------ tables written

def latest_customer_snapshot(spark: SparkSession, tables_dir: str,
                             output: str | None = None) -> DataFrame:
    """Upsert the profile records into a snapshot holding each customer's latest record."""
    return merge_snapshot(customers(spark, tables_dir),
                          output or source_output_dir(spark, "latest_customer_snapshot",
                                                      tables_dir),
                          key="customer_id", version="ingested_at")


LATEST_CUSTOMER_SNAPSHOT_SQL = f"""
SELECT * FROM {TABLE}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
  {', '.join(f'{c} DESC NULLS LAST' for c in COLUMNS if c not in ('customer_id', 'ingested_at'))}) = 1"""


def stream_latest_customer_snapshot(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The same snapshot, kept up to date from the profile records read as a stream."""
    folder = output or source_output_dir(spark, "stream_latest_customer_snapshot", tables_dir)
    files = table_path(tables_dir, TABLE)[:-1] + "[t]"  # as a pattern, the path may be a folder or a single file
    return follow_snapshot(spark, files, customers(spark, tables_dir).schema, f"{folder}/progress",
                           f"{folder}/snapshot", key="customer_id", version="ingested_at")


def export_customer_csv(spark: SparkSession, tables_dir: str,
                        output: str | None = None) -> DataFrame:
    """Write the profiles as headed CSV, replacing the folder; return them read back."""
    df = customers(spark, tables_dir)
    path = output or source_output_dir(spark, "export_customer_csv", tables_dir)
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


EXPORT_CUSTOMER_CSV_SQL = f"SELECT * FROM {TABLE}"


def customer_purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: purchase count, amount totals, quantity and first / last purchase time.

    Purchases are first reduced to one row per purchase id (redeliveries are
    identical copies), keeping only the columns the features need.
    """
    from sparkprep.operators.features import purchase_features
    purchases = read_table(spark, tables_dir, "purchases")
    return purchase_features(customers(spark, tables_dir), purchases)


CUSTOMER_PURCHASE_FEATURES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
c AS (SELECT DISTINCT customer_id FROM {TABLE})
SELECT c.customer_id, count(p.purchase_id)::BIGINT AS purchase_count,
       sum({sq.present('p.amount', True)}) AS total_amount,
       avg({sq.present('p.amount', True)}) AS avg_amount,
       coalesce(sum(p.quantity), 0)::BIGINT AS total_quantity,
       min(p.event_ts) AS first_purchase_at, max(p.event_ts) AS last_purchase_at
FROM c LEFT JOIN p ON p.customer_id = c.customer_id GROUP BY c.customer_id"""


def high_value_incomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known incomes of high-value customers, one row per profile record."""
    return clean.filter_class(customers(spark, tables_dir), "high_value_customer", 1, "income", keep=["customer_id"])


HIGH_VALUE_INCOMES_SQL = f"""
SELECT customer_id, income FROM {TABLE} WHERE high_value_customer = 1 AND income IS NOT NULL AND NOT isnan(income)"""


def customer_category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share (percent of non-null rows) of every value of region, gender, education."""
    df = customers(spark, tables_dir)
    parts = [profile.value_counts(df, c).select(F.lit(c).alias("column_name"),
                                                col(c).alias("value"), "count", "percentage")
             for c in CATEGORIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CUSTOMER_CATEGORY_SHARES_SQL = sq.union_all([
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS count, "
    f"100.0 * count(*) / sum(count(*)) OVER () AS percentage FROM {TABLE} "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORIES])
