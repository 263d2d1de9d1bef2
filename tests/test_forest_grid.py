"""A cut forest scores and predicts like one fitted with the limits."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sparkprep.models import estimators
from sparkprep.models.forest_grid import require_rows_to_split, score_cuts


@pytest.fixture(scope="module")
def points(spark):
    inputs = [f"x{i}" for i in range(4)]
    rows = spark.range(800, numPartitions=2).select(*[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(997)) / 997).alias(c)
                                                      for i, c in enumerate([*inputs, "noise"])])
    rows = rows.withColumn("label", F.round(3 * F.col("x0") + 4 * F.col("x1") * F.col("x2") + F.col("noise"), 1))
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(rows).select("features", "label").persist()


def error(model, rows):
    return model.transform(rows).agg(-F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0]


def accuracy(model, rows):
    return model.transform(rows).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def test_cut_regression_forest_equals_one_fitted_at_that_depth(points):
    deep = estimators.forest_regressor(num_trees=5).fit(points)
    shallow = estimators.forest_regressor(num_trees=5, max_depth=3).fit(points)
    whole, cut = score_cuts(deep, points, [(5, None, 2), (5, 3, 2)], classify=False)
    assert whole == pytest.approx(error(deep, points))
    assert cut == pytest.approx(error(shallow, points))


def test_rows_to_split_limit_every_split_of_the_saved_forest(points):
    deep = estimators.forest_regressor(num_trees=5).fit(points)
    limited = require_rows_to_split(deep, 40)
    assert limited.totalNumNodes < deep.totalNumNodes
    assert error(limited, points) == pytest.approx(score_cuts(deep, points, [(5, None, 40)], classify=False)[0])


def test_classification_votes_and_missing_labels(points):
    classes = points.withColumn("label", F.when(F.col("label") > 4, 2.0).when(F.col("label") > 2.5, 1.0).otherwise(0.0))
    deep = estimators.forest_classifier(num_trees=7).fit(classes)
    whole, cut = score_cuts(deep, classes, [(7, None, 2), (7, None, 60)], classify=True)
    assert whole == accuracy(deep, classes)
    assert cut == accuracy(require_rows_to_split(deep, 60), classes)
    unlabelled = classes.withColumn("label", F.lit(None).cast("double"))
    assert score_cuts(deep, classes.unionAll(unlabelled), [(7, None, 2)], classify=True) == [pytest.approx(whole / 2)]
