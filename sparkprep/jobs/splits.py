"""Holdout splits and cross-validation folds of the customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators.split import kfold, train_test_split
from sparkprep.sources.tables import read_table

TABLE = "customer_profiles"
LABEL = "high_value_customer"
TEST_SIZE = 0.2
SEED = 42


def split_customers_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split with exactly ceil(0.2 n) test rows."""
    df = read_table(spark, tables_dir, TABLE)
    return (train_test_split(df, TEST_SIZE, SEED)
            .select("customer_id", "ingested_at", "split"))


def split_customers_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping each label class's share (largest remainder)."""
    df = read_table(spark, tables_dir, TABLE)
    return (train_test_split(df, TEST_SIZE, SEED, stratify=LABEL)
            .select("customer_id", "ingested_at", LABEL, "split"))


def holdout_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each label class in the train and test parts of the split."""
    split = split_customers_stratified(spark, tables_dir).where(F.col(LABEL).isNotNull())
    counts = split.groupBy("split", F.col(LABEL).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("split").agg(F.sum("rows").alias("total"))
    return (counts.join(totals, "split")
                  .select("split", "label", "rows",
                          (F.col("rows") / F.col("total")).alias("share")))


HOLDOUT_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT {LABEL} AS label, count(*) AS n FROM {TABLE} GROUP BY 1),
t AS (SELECT sum(n) AS total, ceil({TEST_SIZE} * sum(n)) AS k FROM c),
b AS (SELECT label, n, {TEST_SIZE} * total * (n / total) AS ex,
             floor({TEST_SIZE} * total * (n / total)) AS base FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY ex - base DESC, label) AS rr FROM b),
q AS (SELECT label, n, base + CASE WHEN rr <= (SELECT k FROM t) - (SELECT sum(base) FROM b)
                                  THEN 1 ELSE 0 END AS test FROM r)
SELECT 'test' AS split, label, test::BIGINT AS rows, test / sum(test) OVER () AS share
FROM q WHERE label IS NOT NULL
UNION ALL
SELECT 'train', label, (n - test)::BIGINT, (n - test) / sum(n - test) OVER () FROM q
WHERE label IS NOT NULL"""


def customer_kfold_assignment(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five stratified folds: within a class, fold sizes differ by at most one."""
    df = read_table(spark, tables_dir, TABLE)
    return (kfold(df, k, SEED, stratify=LABEL)
            .select("customer_id", "ingested_at", LABEL, "fold"))
