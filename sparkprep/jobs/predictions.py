"""Jobs over logged holdout predictions: accuracy, class reports, confusion, errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.operators import metrics
from sparkprep.sources.tables import read_table

CLASS_TABLE = "class_predictions"
VALUE_TABLE = "value_predictions"


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, matches and accuracy per model over rows with both values."""
    df = read_table(spark, tables_dir, CLASS_TABLE)
    return metrics.accuracy(df, "actual", "predicted", ["model_name"])


CLASSIFIER_ACCURACY_SQL = """
SELECT model_name, count(*)::BIGINT AS rows, count_if(actual = predicted)::BIGINT AS correct,
       count_if(actual = predicted) / count(*) AS accuracy
FROM class_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY model_name"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every (actual, predicted) class pair per model, zeros included."""
    df = read_table(spark, tables_dir, CLASS_TABLE)
    return metrics.confusion_matrix(df, "actual", "predicted", ["model_name"])


_PAIRS = """
p AS (SELECT model_name, actual, predicted FROM class_predictions
      WHERE actual IS NOT NULL AND predicted IS NOT NULL),
k AS (SELECT DISTINCT model_name, actual AS c FROM p UNION SELECT DISTINCT model_name, predicted FROM p),
cells AS (SELECT a.model_name, a.c AS actual, b.c AS predicted,
                 (SELECT count(*) FROM p WHERE p.model_name = a.model_name AND p.actual = a.c
                  AND p.predicted = b.c) AS n
          FROM k a JOIN k b ON a.model_name = b.model_name),
per AS (SELECT k.model_name, k.c,
               coalesce(sum(n) FILTER (WHERE actual = k.c AND predicted = k.c), 0) AS tp,
               coalesce(sum(n) FILTER (WHERE predicted = k.c), 0) AS pred,
               coalesce(sum(n) FILTER (WHERE actual = k.c), 0) AS sup
        FROM k JOIN cells USING (model_name) GROUP BY k.model_name, k.c),
sc AS (SELECT model_name, c, sup,
              CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
              CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM sc)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_PAIRS}
SELECT model_name, actual, predicted, n::BIGINT AS count FROM cells"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per model and class, with averages."""
    df = read_table(spark, tables_dir, CLASS_TABLE)
    return metrics.classification_report(df, "actual", "predicted", ["model_name"])


CLASSIFICATION_REPORT_SQL = f"""
WITH {_PAIRS}
SELECT model_name, c AS class, precision, recall, f1, sup::BIGINT AS support FROM f
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(sup)::BIGINT FROM f
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision * sup) / sum(sup), sum(recall * sup) / sum(sup),
       sum(f1 * sup) / sum(sup), sum(sup)::BIGINT FROM f GROUP BY model_name"""


def compare_classifiers_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, per-class scores, macro and weighted F1 and confusion per model, long form."""
    df = read_table(spark, tables_dir, CLASS_TABLE)
    return metrics.holdout_comparison(df, "actual", "predicted", ["model_name"])


COMPARE_CLASSIFIERS_HOLDOUT_SQL = f"""
WITH {_PAIRS}
SELECT model_name, 'accuracy' AS metric, NULL::VARCHAR AS class, NULL::VARCHAR AS predicted_class,
       count_if(actual = predicted) / count(*) AS value FROM p GROUP BY model_name
UNION ALL SELECT model_name, 'precision', c, NULL, precision FROM f
UNION ALL SELECT model_name, 'recall', c, NULL, recall FROM f
UNION ALL SELECT model_name, 'f1', c, NULL, f1 FROM f
UNION ALL SELECT model_name, 'support', c, NULL, sup::DOUBLE FROM f
UNION ALL SELECT model_name, 'macro_f1', NULL, NULL, avg(f1) FROM f GROUP BY model_name
UNION ALL SELECT model_name, 'weighted_f1', NULL, NULL, sum(f1 * sup) / sum(sup) FROM f
          GROUP BY model_name
UNION ALL SELECT model_name, 'confusion', actual, predicted, n::DOUBLE FROM cells"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and R² per regression model over rows with both values present."""
    df = read_table(spark, tables_dir, VALUE_TABLE)
    return metrics.regression_metrics(df, "actual", "predicted", ["model_name"])


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT model_name, actual, predicted, actual - predicted AS e FROM value_predictions
           WHERE actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL
             AND NOT isnan(predicted))
SELECT model_name, count(*)::BIGINT AS rows, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       avg(abs(e)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum(e * e) / (var_pop(actual) * count(*))
            WHEN sum(e * e) = 0 THEN 1.0 ELSE 0.0 END AS r2_score
FROM p GROUP BY model_name"""


def compare_classifiers_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one classifier is really better than another, from the customers that both have scored."""
    df = read_table(spark, tables_dir, CLASS_TABLE)
    return metrics.paired_comparison(df, "actual", "predicted", "model_name", "customer_id",
                                     ["scored_at", "pred_id"]).withColumnRenamed("cases", "customers")


COMPARE_CLASSIFIERS_PAIRED_SQL = """
WITH p AS (SELECT DISTINCT ON (customer_id, model_name) customer_id, model_name, actual = predicted AS ok
           FROM class_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL
           ORDER BY customer_id, model_name, scored_at DESC, pred_id DESC),
s AS (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*)::BIGINT AS customers,
             count_if(a.ok AND NOT b.ok)::BIGINT AS only_a, count_if(b.ok AND NOT a.ok)::BIGINT AS only_b
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.model_name < b.model_name GROUP BY 1, 2),
t AS (SELECT *, (only_a - only_b) / customers AS difference,
             CASE WHEN only_a + only_b = 0 THEN 0 ELSE (only_a - only_b) / sqrt(only_a + only_b) END AS z FROM s)
SELECT *, CASE WHEN z > 1.96 THEN model_a WHEN z < -1.96 THEN model_b END AS better FROM t"""
