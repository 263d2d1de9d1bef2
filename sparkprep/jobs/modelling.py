"""Modelling jobs on the customer profiles: fits, holdout scores, selection, persistence.

Classification target: ``high_value_customer``, stratified 80/20 split with
seed 42.  Regression target: ``spending_score``, random 80/20 split of the rows
where it is present.  Features are the five measures (less the target) and
the dummies of region, gender and education, all learned from training rows.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.missing import present_value
from sparkprep.models.segments import fit_segments, save_segments
from sparkprep.operators.cutoffs import cutoff_table
from sparkprep.operators.features import HISTORY_FEATURES, history_at
from sparkprep.operators.metrics import holdout_comparison, regression_metrics
from sparkprep.operators.snapshot import latest_per_key
from sparkprep.operators.split import train_test_split
from sparkprep.plans import training as tr
from sparkprep.plans.model_versions import current_model, publish_model
from sparkprep.session import scratch_dir, source_output_dir
from sparkprep.sources.tables import read_table, write_table

TABLE = "customer_profiles"
LABEL = "high_value_customer"
TARGET = "spending_score"
MEASURES = ["age", "income", "spending_score", "years_as_customer", "num_purchases"]
CATEGORIES = ["region", "gender", "education"]
ROW_ID = ["customer_id", "ingested_at"]
SEED = 42
TEST_SIZE = 0.2
REG_FEATURES = [c for c in MEASURES if c != TARGET]

# The forest grid: trees x depth (None = no limit) x min rows to split x min rows per leaf.
GRID_TREES = (50, 100, 200)
GRID_DEPTHS = (3, 5, 10, None)
GRID_MIN_SPLIT = (2, 5, 10)
GRID_MIN_LEAF = (1, 2, 4)


def classification_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles with a ``split`` column: stratified 80/20 on the high-value label, seed 42."""
    df = read_table(spark, tables_dir, TABLE)
    return train_test_split(df, TEST_SIZE, SEED, stratify=LABEL)


def regression_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with a spending score, with a ``split`` column: random 80/20, seed 42."""
    df = read_table(spark, tables_dir, TABLE)
    df = df.where(present_value(df, TARGET).isNotNull())
    return train_test_split(df, TEST_SIZE, SEED)


def _part(split: DataFrame, name: str) -> DataFrame:
    return split.where(F.col("split") == name).drop("split")


def fit_classifier(train: DataFrame, name: str, **params) -> tr.FittedModel:
    return tr.fit_model(train, name, "classification", MEASURES, CATEGORIES, LABEL, **params)


def fit_regressor(train: DataFrame, name: str, **params) -> tr.FittedModel:
    return tr.fit_model(train, name, "regression", REG_FEATURES, CATEGORIES, TARGET, **params)


def _scored(model: tr.FittedModel, test: DataFrame, label: str) -> DataFrame:
    pred = tr.predict(model, test, keep=ROW_ID + [label])
    return pred.withColumnRenamed(label, "label")


# ------------------------------------------------------------- classifiers

def forest_classifier_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest (sqrt features per split, no depth limit) scored on the holdout."""
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "random_forest")
    return _scored(model, _part(split, "test"), LABEL)


def default_forest_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed default recipe: 100 trees of depth at most 10."""
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "random_forest", max_depth=10)
    return _scored(model, _part(split, "test"), LABEL)


def logistic_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1, unstandardized features) scored on the holdout."""
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "logistic_regression")
    return _scored(model, _part(split, "test"), LABEL)


def svm_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radial-kernel support vector classifier (Fourier features + hinge loss)."""
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "svm")
    return _scored(model, _part(split, "test"), LABEL)


def forest_feature_importance(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten largest impurity importances of the high-value forest, by feature name."""
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "random_forest")
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(tr.feature_importance(model, top))]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# -------------------------------------------------------------- regressors

def forest_regressor_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest (all features per split) for the spending score, on the holdout."""
    split = regression_split(spark, tables_dir)
    model = fit_regressor(_part(split, "train"), "random_forest")
    return _scored(model, _part(split, "test"), TARGET)


def svr_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radial-kernel support vector regression for the spending score, on the holdout."""
    split = regression_split(spark, tables_dir)
    model = fit_regressor(_part(split, "train"), "svr")
    return _scored(model, _part(split, "test"), TARGET)


def linear_regression_spending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OLS of spending score on the four other measures, over complete rows."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    df = read_table(spark, tables_dir, TABLE)
    terms = REG_FEATURES
    cols = [present_value(df, c, as_double=True).alias(c) for c in terms + [TARGET]]
    data = df.select(*cols).na.drop()
    data = VectorAssembler(inputCols=terms, outputCol="features").transform(data)
    fit = LinearRegression(featuresCol="features", labelCol=TARGET, regParam=0.0,
                           solver="normal", standardization=False).fit(data)
    rows_used = fit.summary.numInstances
    r2 = fit.summary.r2
    out = [("intercept", float(fit.intercept), rows_used, r2)]
    out += [(t, float(c), rows_used, r2) for t, c in zip(terms, fit.coefficients.toArray())]
    return spark.createDataFrame(out, "term string, coefficient double, rows bigint, r2 double")


# -------------------------------------------------------- model selection

def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(classification_split(spark, tables_dir), "train")


def cross_validate_high_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold accuracy of the 100-tree forest on the training rows."""
    train = _train_rows(spark, tables_dir)
    scores = tr.cross_validate(train, [{"name": "random_forest"}], "classification",
                               MEASURES, CATEGORIES, LABEL, folds=5, seed=SEED)[0]
    mean, spread = tr.summarize(scores)
    rows = [(i, s, None) for i, s in enumerate(scores)] + [(None, mean, spread)]
    return spark.createDataFrame(rows, "fold int, score double, spread double")


LEADERBOARD_SCHEMA = "model string, cv_mean double, cv_std double, is_best boolean"


def compare_high_value_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest, logistic regression and SVM by five-fold accuracy; the best is marked."""
    rows = tr.compare_models(_train_rows(spark, tables_dir), "classification", MEASURES, CATEGORIES, LABEL)
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


def compare_spending_models(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Forest, linear and support vector regression of the spending score by five-fold error; the best is
    refitted on all training rows and saved."""
    train = _part(regression_split(spark, tables_dir), "train").persist()
    try:
        rows = tr.compare_models(train, "regression", REG_FEATURES, CATEGORIES, TARGET)
        best = next(name for name, _, _, is_best in rows if is_best)
        tr.save_model(fit_regressor(train, best), output or source_output_dir(spark, "compare_spending_models/best_model", tables_dir))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


LOGISTIC_GRID = {"penalty": ("l2", "l1"), "c": (0.01, 0.1, 1.0, 10.0)}


def tune_logistic_given_grid(spark: SparkSession, tables_dir: str, grid: dict | None = LOGISTIC_GRID,
                             output: str | None = None) -> DataFrame:
    """Every setting of a logistic regression's grid by three-fold accuracy; the best is refitted and saved."""
    train = _train_rows(spark, tables_dir)
    rows, model = tr.tune_model(train, "logistic_regression", "classification", MEASURES, CATEGORIES, LABEL, grid)
    tr.save_model(model, output or source_output_dir(spark, "tune_logistic_given_grid/best_model", tables_dir))
    return spark.createDataFrame([(*setting.values(), mean, best) for setting, mean, best in rows],
                                 [*grid, "cv_mean", "is_best"])


def grid_settings() -> list[tuple]:
    return [(t, d, s, leaf) for t in GRID_TREES for d in GRID_DEPTHS
            for s in GRID_MIN_SPLIT for leaf in GRID_MIN_LEAF]


def grid_search(train: DataFrame, task: str, numeric, categorical, label, folds: int = 3,
                settings: list[tuple] | None = None) -> tuple[list[tuple], dict]:
    """Score every setting (trees, max_depth, min_split, min_leaf) on the same folds, by default
    those of the forest grid.  Returns them with score and best mark, and the best one's parameters."""
    settings = settings or grid_settings()
    means = tr.forest_grid_scores(train, settings, task, numeric, categorical, label, folds=folds, seed=SEED)
    best = tr.best_index(means)
    rows = [(*setting, mean, i == best) for i, (setting, mean) in enumerate(zip(settings, means))]
    names = ("num_trees", "max_depth", "min_split", "min_instances_per_node")
    return rows, dict(zip(names, settings[best]))


def tune_forest_grid(spark: SparkSession, tables_dir: str, output: str | None = None
                     ) -> DataFrame:
    """108 forest settings by three-fold accuracy; the best is refitted and saved."""
    train = _train_rows(spark, tables_dir)
    rows, best = grid_search(train, "classification", MEASURES, CATEGORIES, LABEL)
    model = fit_classifier(train, "random_forest", **best)
    tr.save_model(model, output or source_output_dir(spark, "tune_forest_grid/best_model",
                                                     tables_dir))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, min_samples_split int, "
                                       "min_samples_leaf int, cv_mean double, is_best boolean")


def tune_forest_regressor_grid(spark: SparkSession, tables_dir: str,
                               output: str | None = None) -> DataFrame:
    """108 forest regressor settings by three-fold negated MSE; the best is refitted."""
    train = _part(regression_split(spark, tables_dir), "train")
    rows, best = grid_search(train, "regression", REG_FEATURES, CATEGORIES, TARGET)
    model = fit_regressor(train, "random_forest", **best)
    tr.save_model(model, output or source_output_dir(
        spark, "tune_forest_regressor_grid/best_model", tables_dir))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, min_samples_split int, "
                                       "min_samples_leaf int, cv_mean double, is_best boolean")


# ---------------------------------------------------- persistence and reports

def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Default folder of the high-value model fitted on the tables in ``tables_dir``."""
    return source_output_dir(spark, "high_value_model", tables_dir)


def save_and_reload_model(spark: SparkSession, tables_dir: str,
                          path: str | None = None) -> DataFrame:
    """Fit, save (overwriting), load back and score every profile with both models."""
    path = path or saved_model_path(spark, tables_dir)
    split = classification_split(spark, tables_dir)
    model = fit_classifier(_part(split, "train"), "random_forest")
    tr.save_model(model, path)
    loaded = tr.load_model(path)
    rows = read_table(spark, tables_dir, TABLE)
    keyed = rows.withColumn("__row", F.monotonically_increasing_id()).checkpoint(eager=True)
    before = tr.predict(model, keyed, keep=["__row"] + ROW_ID)
    after = tr.predict(loaded, keyed, keep=["__row"]).select(
        "__row", F.col("prediction").alias("prediction_after"),
        F.col("probability").alias("probability_after"))
    return (before.join(after, "__row")
                  .select(*ROW_ID, F.col("prediction").alias("prediction_before"),
                          "prediction_after", F.col("probability").alias("probability_before"),
                          "probability_after"))


def _load_or_train(spark: SparkSession, tables_dir: str, path: str) -> tr.FittedModel:
    from sparkprep.session import path_exists
    if not path_exists(spark, f"{path}/pipeline"):
        split = classification_split(spark, tables_dir)
        tr.save_model(fit_classifier(_part(split, "train"), "random_forest"), path)
    return tr.load_model(path)


def score_customers_saved_model(spark: SparkSession, tables_dir: str,
                                path: str | None = None) -> DataFrame:
    """Score every profile with the saved model; labels in their original values."""
    model = _load_or_train(spark, tables_dir, path or saved_model_path(spark, tables_dir))
    return tr.predict(model, read_table(spark, tables_dir, TABLE), keep=ROW_ID)


def retrain_high_value_model(spark: SparkSession, tables_dir: str, folder: str | None = None, saved_until: str = "2024-07-01",
                             retrained_until: str = "2024-10-01") -> DataFrame:
    """Train on records up to two dates, test both models on all later records, and keep the better one in use."""
    folder = folder or source_output_dir(spark, "retrained_high_value_model", tables_dir)
    df = read_table(spark, tables_dir, TABLE)
    loaded = F.col("ingested_at")
    before = lambda date: loaded < F.lit(date).cast(df.schema["ingested_at"].dataType)
    publish_model(spark, fit_classifier(df.where(before(saved_until)), "random_forest", max_depth=10), folder)
    saved = current_model(spark, folder)
    retrained = fit_classifier(df.where(before(retrained_until)), "random_forest", max_depth=10)
    test = df.where(~before(retrained_until)).persist()
    try:
        count = test.count()
        accuracy = [tr.accuracy_of(tr.predict(m, test, keep=[LABEL]), LABEL) for m in (saved, retrained)]
    finally:
        test.unpersist()
    better = accuracy[1] > accuracy[0]
    if better:
        publish_model(spark, retrained, folder)
    rows = [("saved", saved.train_rows, count, accuracy[0], not better), ("retrained", retrained.train_rows, count, accuracy[1], better)]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, accuracy double, kept boolean")


def predict_repeat_customers(spark: SparkSession, tables_dir: str, train_at: str = "2024-07-01", predict_at: str = "2024-10-01",
                             days: int = 90, path: str | None = None) -> DataFrame:
    """Chance that each customer buys again within ``days``, learned from how it went at an earlier date."""
    history = history_at(read_table(spark, tables_dir, "purchases"), [train_at, predict_at], days).persist()
    train, now = (history.where(F.col("cutoff") == at) for at in (train_at, predict_at))
    model = tr.fit_model(train, "random_forest", "classification", HISTORY_FEATURES, [], "bought_again", max_depth=10)
    tr.save_model(model, path or source_output_dir(spark, "repeat_customer_model", tables_dir))
    scored = tr.predict(model, now, keep=["customer_id", "purchases", "total_amount", "last_purchase_at", "bought_again"])
    return scored.withColumnRenamed("bought_again", "label")


def choose_high_value_cutoff(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every probability from which a customer could count as high-value, with what it finds; the best by F1 is marked.

    The model is saved with the chosen cutoff, and beside it what that cutoff finds among the test rows.
    """
    path = path or source_output_dir(spark, "high_value_cutoff", tables_dir)
    split = classification_split(spark, tables_dir).persist()
    try:
        train = _part(split, "train")
        scored = tr.held_out_chances(train, 1, "random_forest", MEASURES, CATEGORIES, LABEL, seed=SEED, max_depth=10)
        table = cutoff_table(scored.withColumn("positive", F.col(LABEL) == 1), "probability", "positive")
        table = write_table(table, f"{path}/cutoffs")
        best = table.where("is_best").first()
        if best:
            model = fit_classifier(train, "random_forest", max_depth=10)
            model.params["cutoff"] = best.cutoff
            tr.save_model(model, f"{path}/model")
            flagged, positive = F.col("probability") >= best.cutoff, F.col(LABEL) == 1
            found = F.count_if(flagged & positive)
            write_table(tr.chance_of(model, _part(split, "test"), 1).agg(
                F.lit(best.cutoff).alias("cutoff"), F.try_divide(found, F.count_if(flagged)).alias("precision"),
                F.try_divide(found, F.count_if(positive)).alias("recall")), f"{path}/holdout")
    finally:
        split.unpersist()
    return table


def segment_customers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Five segments of customers alike in age, income, spending, tenure and purchases, and each customer's distance
    from the middle of theirs.

    The segments' sizes and mean measures are written as a table, and the fills, scales and centres are saved to place
    new customers.
    """
    path = path or source_output_dir(spark, "customer_segments", tables_dir)
    latest = write_table(latest_per_key(read_table(spark, tables_dir, TABLE), "customer_id", "ingested_at"),
                         scratch_dir(spark, "latest_customers"))
    model = fit_segments(latest, MEASURES, k=5, seed=SEED)
    save_segments(spark, model, f"{path}/model")
    filled = latest.select("customer_id", *[v.alias(m) for v, m in zip(model.filled(latest), MEASURES)])
    write_table(model.place(filled, MEASURES).groupBy("segment").agg(
        F.count("*").alias("customers"), *[F.avg(m).alias(m) for m in MEASURES]), f"{path}/profile")
    return model.place(latest, ["customer_id"])


def evaluate_model(model: tr.FittedModel, test: DataFrame) -> DataFrame:
    """Holdout metrics by the task stored with the model, long form."""
    label = model.plan.label
    pred = tr.predict(model, test, keep=[label]).withColumn("__model", F.lit(model.name))
    if model.task == "classification":
        scored = pred.select("__model", F.col(label).cast("string").alias("actual"),
                             F.col("prediction").cast("string").alias("predicted"))
        return (holdout_comparison(scored, "actual", "predicted", ["__model"])
                .withColumnRenamed("__model", "model"))
    m = regression_metrics(pred, label, "prediction", ["__model"]).first()
    rows = [(model.name, k, None, None, float(m[k])) for k in ("mse", "rmse", "mae", "r2_score")]
    return test.sparkSession.createDataFrame(
        rows, "model string, metric string, class string, predicted_class string, value double")


def evaluate_saved_model(spark: SparkSession, tables_dir: str,
                         path: str | None = None) -> DataFrame:
    """Score the stratified holdout with the saved model and report its metrics."""
    model = _load_or_train(spark, tables_dir, path or saved_model_path(spark, tables_dir))
    test = _part(classification_split(spark, tables_dir), "test")
    return evaluate_model(model, test)


def model_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Name, fit time, test rows, feature count, parameters and holdout metrics."""
    model = _load_or_train(spark, tables_dir, path or saved_model_path(spark, tables_dir))
    test = _part(classification_split(spark, tables_dir), "test")
    metrics = evaluate_model(model, test).where("predicted_class is null").orderBy("class", "metric").collect()
    rows = [("model", "name", model.name), ("model", "fitted_at", model.fitted_at),
            ("model", "task", model.task), ("data", "test_rows", str(test.count())),
            ("data", "feature_count", str(len(model.plan.feature_names())))]
    rows += [("parameter", k, str(v)) for k, v in sorted(_settings(model).items())]
    rows += [("metric", r["metric"] if r["class"] is None else f"{r['metric']} of {r['class']}", repr(r["value"])) for r in metrics]
    return spark.createDataFrame(rows, "section string, item string, value string")


def report_saved_spending_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit the spending-score forest, save it, load it back and report it with its errors on the holdout."""
    path = path or source_output_dir(spark, "spending_model", tables_dir)
    split = regression_split(spark, tables_dir)
    tr.save_model(fit_regressor(_part(split, "train"), "random_forest"), path)
    model, test = tr.load_model(path), _part(split, "test")
    metrics = {r["metric"]: r["value"] for r in evaluate_model(model, test).collect()}
    params = ", ".join(f"{k}={v}" for k, v in sorted(_settings(model).items()))
    row = (model.name, model.task, test.count(), len(model.plan.feature_names()), params, *(metrics[m] for m in ("mse", "rmse", "mae", "r2_score")))
    out = spark.createDataFrame([row], "model_name string, task string, test_rows bigint, features int, parameters string, "
                                       "mse double, rmse double, mae double, r2_score double")
    return out.select("model_name", F.current_timestamp().alias("generated_at"), *out.columns[1:])


def _settings(model: tr.FittedModel) -> dict:
    return {p.name: v for p, v in model.pipeline.stages[-1].extractParamMap().items() if isinstance(v, (int, float, str, bool))}


def prepare_data_for_targets(spark: SparkSession, tables_dir: str,
                             targets: Sequence[str] = ("education", LABEL, TARGET)) -> DataFrame:
    """Model-ready rows of each target, with the split that suits it, one below the other."""
    df = read_table(spark, tables_dir, TABLE)
    parts = [tr.prepare_target(df, t, ROW_ID, exclude=["customer_id"], categorical=CATEGORIES, test_size=TEST_SIZE, seed=SEED) for t in targets]
    return functools.reduce(DataFrame.unionByName, parts)


def prepare_customer_training_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows: split, imputed numbers and dummies learned from training rows, label."""
    from pyspark.ml import PipelineModel
    from sparkprep.models.features import fit_feature_plan
    split = classification_split(spark, tables_dir)
    plan = fit_feature_plan(_part(split, "train"), MEASURES, CATEGORIES, label=LABEL,
                            classification=True)
    out = PipelineModel(plan.stages()).transform(split)
    # Dummy names may differ only in case, so features travel as one array,
    # in the order of ``feature_names``.
    names = F.array(*[F.lit(n) for n in plan.feature_names()])
    return out.select(*ROW_ID, "split",
                      F.array(*[F.col(c) for c in plan.input_columns()]).alias("features"),
                      names.alias("feature_names"), F.col(LABEL).alias("label"))


def train_customer_models(spark: SparkSession, tables_dir: str,
                          output: str | None = None) -> DataFrame:
    """The full run: split, compare three classifiers, tune the forest, evaluate the
    tuned forest on the holdout, rank its features and save it."""
    from sparkprep.plans.workflow import training_run
    split = classification_split(spark, tables_dir)
    return training_run(split, MEASURES, CATEGORIES, LABEL,
                        output or source_output_dir(spark, "train_customer_models", tables_dir))


def train_spending_models(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The full run for the spending score: compare three regressors, tune a forest, evaluate it on the
    holdout, rank its features and save it."""
    from sparkprep.plans.workflow import training_run
    summary = training_run(regression_split(spark, tables_dir), REG_FEATURES, CATEGORIES, TARGET,
                           output or source_output_dir(spark, "train_spending_models", tables_dir))
    wanted = {("compare", "cv_mean"): "leaderboard", ("importance", "importance"): "importance"}
    section = F.when(F.col("stage") == "tune", "setting").when(F.col("stage") == "evaluate", "holdout")
    for (stage, metric), name in wanted.items():
        section = section.when((F.col("stage") == stage) & (F.col("metric") == metric), name)
    named = F.when(F.col("stage").isin("tune", "evaluate"), F.col("metric")).otherwise(F.col("item"))
    return summary.select(section.alias("section"), named.alias("name"), "value").where("section is not null and name != 'cv_mean'")
