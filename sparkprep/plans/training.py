"""Training, scoring, cross-validation and model selection on Spark ML.

A fitted model is a ``PipelineModel`` of JVM stages -- the SQL feature stage
(imputation and dummies learned from the training rows), the vector
assembler, optional Fourier features, and the estimator -- plus a small
description (task, label values, feature names) saved beside it.  Training
rows are put in a fixed order (hash-partitioned and sorted on a hash of the
row) before every fit, so the same seed and input give the same model
whatever the input's partitioning.
"""

from __future__ import annotations

import functools
import itertools
import json
import logging
import math
import statistics
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, numeric_columns, require_columns, string_columns
from sparkprep.functions.missing import is_missing
from sparkprep.models import estimators as est
from sparkprep.models.deep_forest import fit_deep_forest, packed_rows
from sparkprep.models.deep_forest_grid import HELD_BLOCK_ROWS, score_deep_cuts
from sparkprep.models.features import FEATURES, LABEL, FeaturePlan, fit_feature_plan
from sparkprep.models.forest_grid import require_rows_to_split, score_cuts
from sparkprep.models.kernels import RFF_FEATURES, fit_epsilon_svr, fit_fourier_map, scorer
from sparkprep.models.newton import as_rows, fit_logistic_path, fold_scores
from sparkprep.operators.profile import infer_tasks
from sparkprep.operators.split import kfold, train_test_split
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import write_table

# A forest of 100 trees keeps about 1.6 KB a row in memory, and every task reads its partition whole.
ROWS_PER_FIT_PARTITION = 150_000
# Small tables: forests pay one job per tree level, so a few partitions beat many
# (measured with single fits and with eight concurrent fits).
MIN_FIT_PARTITIONS = 4
# From here on the trees of a forest without a depth limit outgrow one machine.
DEEP_FOREST_ROWS = 25_000
MODEL_NAMES = ("random_forest", "logistic_regression", "svm")
REGRESSOR_NAMES = ("random_forest", "linear_regression", "svr")


@dataclass
class FittedModel:
    pipeline: PipelineModel
    plan: FeaturePlan
    task: str
    name: str
    params: dict = field(default_factory=dict)
    train_rows: int = 0
    fitted_at: str = ""

    def describe(self) -> dict:
        return {"task": self.task, "name": self.name, "label": self.plan.label,
                "label_values": self.plan.label_values, "features": self.plan.feature_names(),
                "params": self.params, "train_rows": self.train_rows,
                "fitted_at": self.fitted_at}


def fit_order(df: DataFrame, min_parts: int = MIN_FIT_PARTITIONS) -> DataFrame:
    """A deterministic partitioning and row order for a fit (content-hash based)."""
    n = df.count()
    # A function of the row count only, so the fit is the same on any cluster.
    parts = max(min_parts, math.ceil(n / ROWS_PER_FIT_PARTITION))
    h = F.xxhash64(*[col(c) for c in df.columns])
    return (df.withColumn("__order", h).repartition(parts, "__order")
              .sortWithinPartitions("__order", *[col(c) for c in df.columns
                                                 if df.schema[c].dataType.simpleString()
                                                 in ("bigint", "double", "string", "int")])
              .drop("__order"))


def make_estimator(name: str, task: str, n_rows: int, classes: int = 2, **params):
    if task == "classification":
        if name == "random_forest":
            return est.forest_classifier(**params)
        if name == "logistic_regression":
            return est.logistic_regression(n_rows, **params)
        if name == "svm":
            return est.linear_svc(n_rows, classes, features=RFF_FEATURES, **params)
    else:
        if name == "random_forest":
            return est.forest_regressor(**params)
        if name == "linear_regression":
            return est.linear_regression()
    raise ValueError(f"unknown model {name!r} for {task}")


def fit_estimator(prepared: DataFrame, name: str, task: str, n_rows: int, classes: int, min_split: int = 2, **params):
    """Fit a plain estimator on rows with features and label."""
    if name == "random_forest" and params.get("max_depth") is None and n_rows > DEEP_FOREST_ROWS:
        return fit_deep_forest(prepared, classes, min_split=min_split, **{k: v for k, v in params.items() if k != "max_depth"})
    fitted = make_estimator(name, task, n_rows, classes, **params).fit(prepared)
    # A setting that the estimator itself lacks.
    return require_rows_to_split(fitted, min_split) if min_split > 2 else fitted


def fit_model(train: DataFrame, name: str, task: str, numeric: list[str], categorical: list[str],
              label: str, **params) -> FittedModel:
    """Fit features and estimator on the training rows."""
    train = fit_order(train.where(col(label).isNotNull())).persist()
    try:
        n = train.count()
        plan = fit_feature_plan(train, numeric, categorical, label=label,
                                classification=task == "classification")
        stages = plan.stages()
        prepared = PipelineModel(stages).transform(train)
        extra = []
        if name in ("svm", "svr"):
            fmap = fit_fourier_map(prepared, plan.input_columns(),
                                   components=params.pop("components", 100))
            extra = fmap.stages()
        if name == "svr":
            rows = as_rows(prepared, FEATURES, LABEL).persist()
            model_stages = [scorer(fit_epsilon_svr(rows, fmap, **params)[0], fmap).stage()]
            rows.unpersist()
        else:
            prepared = PipelineModel(extra).transform(prepared) if extra else prepared
            model_stages = [fit_estimator(prepared, name, task, n, len(plan.label_values or []), **params)]
        pipeline = PipelineModel(stages + extra + model_stages)
    finally:
        train.unpersist()
    return FittedModel(pipeline, plan, task, name, dict(params), n,
                       time.strftime("%Y-%m-%dT%H:%M:%S"))


def predict(model: FittedModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows: ``prediction`` in the label's original values, and for binary
    classifiers with probabilities, ``probability`` of the second class."""
    out = model.pipeline.transform(df)
    keep = list(keep or [])
    cols = [col(c) for c in keep]
    if model.task == "classification":
        values = model.plan.label_values or []
        pred = F.col("prediction")
        mapped = F.lit(None)
        for i, v in enumerate(values):
            mapped = F.when(pred == float(i), F.lit(v)).otherwise(mapped)
        label_type = df.schema[model.plan.label].dataType if model.plan.label in df.columns else None
        if label_type is not None:
            mapped = mapped.cast(label_type)
        cols.append(mapped.alias("prediction"))
        if "probability" in out.columns and len(values) == 2:
            cols.append(vector_to_array("probability")[1].alias("probability"))
        elif "rawPrediction" in out.columns and len(values) == 2:
            cols.append(vector_to_array("rawPrediction")[1].alias("score"))
    else:
        cols.append(F.col("prediction").cast("double").alias("prediction"))
    return out.select(*cols)


def chance_of(model: FittedModel, df: DataFrame, value) -> DataFrame:
    """The rows' labels and, as ``probability``, the model's chance that the label is ``value`` (of at most two)."""
    out, values = predict(model, df, keep=[model.plan.label]), model.plan.label_values or []
    if len(values) < 2:
        return out.select(col(model.plan.label), F.lit(1.0 if value in values else 0.0).alias("probability"))
    second = F.col("probability") if value == values[1] else 1 - F.col("probability")
    return out.select(col(model.plan.label), second.alias("probability"))


def held_out_chances(train: DataFrame, value, name: str, numeric: list[str], categorical: list[str], label: str,
                     folds: int = 5, seed: int = 42, **params) -> DataFrame:
    """``chance_of`` every training row by a model fitted on the other folds, so no row is judged by a model that knows it."""
    assigned = kfold(train, folds, seed, stratify=label, fold_col="__fold").persist()
    try:
        fit = lambda f: fit_model(assigned.where(F.col("__fold") != f).drop("__fold"), name, "classification",
                                  numeric, categorical, label, **params)
        with ThreadPoolExecutor(max_workers=folds) as pool:
            models = list(pool.map(fit, range(folds)))
        parts = [chance_of(m, assigned.where(F.col("__fold") == f), value) for f, m in enumerate(models)]
        return write_table(functools.reduce(DataFrame.unionAll, parts), scratch_dir(train.sparkSession, "chances"))
    finally:
        assigned.unpersist()


# ------------------------------------------------------------------ persistence

def save_model(model: FittedModel, path: str) -> None:
    """Save the pipeline and its description to a folder, overwriting."""
    model.pipeline.write().overwrite().save(f"{path}/pipeline")
    from pyspark.sql import SparkSession
    session = SparkSession.builder.getOrCreate()
    meta = json.dumps(model.describe(), default=str)
    session.createDataFrame([(meta,)], "value string").coalesce(1) \
           .write.mode("overwrite").text(f"{path}/description")


def load_model(path: str) -> FittedModel:
    """Load a model saved by :func:`save_model`."""
    from pyspark.sql import SparkSession
    session = SparkSession.builder.getOrCreate()
    pipeline = PipelineModel.load(f"{path}/pipeline")
    meta = json.loads(session.read.text(f"{path}/description").first()["value"])
    plan = FeaturePlan(numeric=[], medians={}, categorical={}, label=meta["label"],
                       label_values=meta["label_values"])
    plan.names = meta["features"]
    return FittedModel(pipeline, plan, meta["task"], meta["name"], meta.get("params", {}),
                       meta.get("train_rows", 0), meta.get("fitted_at", ""))


def feature_importance(model: FittedModel, top_n: int = 10) -> list[tuple[str, float]]:
    """The ``top_n`` impurity importances of a tree model, by importance then name.

    Models without importances (linear, kernel) give an empty list and a warning.
    """
    last = model.pipeline.stages[-1]
    if not hasattr(last, "featureImportances"):
        logging.getLogger(__name__).warning("model %s has no feature importances", model.name)
        return []
    values = last.featureImportances.toArray().tolist()
    ranked = sorted(zip(model.plan.feature_names(), values), key=lambda t: (-t[1], t[0]))
    return [(n, float(v)) for n, v in ranked[:top_n]]


# --------------------------------------------------------------- evaluation

def accuracy_of(pred: DataFrame, label: str) -> float:
    hit = F.coalesce((col(label) == F.col("prediction")).cast("double"), F.lit(0.0))
    row = pred.agg(F.avg(hit).alias("a")).first()
    return float(row["a"] or 0.0)


def neg_mse_of(pred: DataFrame, label: str) -> float:
    e = col(label).cast("double") - F.col("prediction")
    row = pred.where(col(label).isNotNull()).agg(F.avg(e * e).alias("m")).first()
    return -float(row["m"])


SHARED_PREP_MODELS = ("random_forest", "logistic_regression", "linear_regression")


def _score(pred: DataFrame, task: str) -> float:
    if task == "classification":
        return accuracy_of(pred, LABEL)
    return neg_mse_of(pred, LABEL)


@contextmanager
def prepared_folds(train: DataFrame, task: str, numeric: list[str], categorical: list[str], label: str,
                   folds: int, seed: int, parallelism: int = 8):
    """Fold numbers of the training rows, and per fold (rows to fit, held-out rows, number of rows to fit,
    number of classes) with features learned from the rows to fit.  Without parallelism no features."""
    stratify = label if task == "classification" else None
    assigned = kfold(train, folds, seed, stratify=stratify, fold_col="__fold").persist()
    prepared: dict[int, tuple] = {}

    def prepare(f):
        fit_rows = fit_order(assigned.where(F.col("__fold") != f).drop("__fold")
                             .where(col(label).isNotNull()))
        plan = fit_feature_plan(fit_rows, numeric, categorical, label=label,
                                classification=task == "classification")
        stages = PipelineModel(plan.stages())
        fit_p = stages.transform(fit_rows).select(FEATURES, LABEL).persist()
        hold = assigned.where(F.col("__fold") == f).drop("__fold")
        hold_p = stages.transform(hold).select(FEATURES, LABEL).persist()
        hold_p.count()
        return f, (fit_p, hold_p, fit_p.count(), len(plan.label_values or []))

    try:
        assigned.count()
        if parallelism:
            with ThreadPoolExecutor(max_workers=min(parallelism, folds)) as pool:
                prepared.update(pool.map(prepare, range(folds)))
        yield assigned, prepared
    finally:
        assigned.unpersist()
        for fit_p, hold_p, _, _ in prepared.values():
            fit_p.unpersist()
            hold_p.unpersist()


def cross_validate(train: DataFrame, specs: list[dict], task: str, numeric: list[str],
                   categorical: list[str], label: str, folds: int = 5, seed: int = 42,
                   parallelism: int = 8) -> list[list[float]]:
    """Score every spec on the same folds; returns one list of fold scores per spec.

    Accuracy for classification (stratified folds), negated MSE for regression.
    Features (medians, dummy levels, label classes) are learned once per fold
    from that fold's training rows and shared by every spec of a plain
    estimator; fits are independent Spark jobs run ``parallelism`` at a time.
    Support vector regression fits all folds in the same passes over the rows, with
    features learned from all of them.
    """
    shared = any(sp["name"] in SHARED_PREP_MODELS for sp in specs)
    together = [i for i, sp in enumerate(specs) if sp["name"] == "svr"]
    with prepared_folds(train, task, numeric, categorical, label, folds, seed,
                        parallelism if shared else 0) as (assigned, prepared):
        def run(job):
            i, f = job
            spec = dict(specs[i])
            name = spec.pop("name")
            if name in SHARED_PREP_MODELS:
                fit_p, hold_p, n, classes = prepared[f]
                model = fit_estimator(fit_p, name, task, n, classes, **spec)
                return i, f, _score(model.transform(hold_p), task)
            fit_rows = assigned.where(F.col("__fold") != f).drop("__fold")
            hold = assigned.where(F.col("__fold") == f).drop("__fold")
            model = fit_model(fit_rows, name, task, numeric, categorical, label, **spec)
            pred = predict(model, hold, keep=[label])
            return i, f, (accuracy_of(pred, label) if task == "classification"
                          else neg_mse_of(pred, label))

        jobs = [(i, f) for i in range(len(specs)) if i not in together for f in range(folds)]
        scores = [[0.0] * folds for _ in specs]
        for i in together:
            params = {k: v for k, v in specs[i].items() if k != "name"}
            scores[i] = _svr_fold_scores(assigned, numeric, categorical, label, folds, **params)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for i, f, s in pool.map(run, jobs):
                scores[i][f] = s
        return scores


def _fold_rows(assigned: DataFrame, task: str, numeric: list[str], categorical: list[str], label: str):
    """Training rows with features learned from all of them, and the feature plan."""
    known = assigned.where(col(label).isNotNull())
    plan = fit_feature_plan(known, numeric, categorical, label=label, classification=task == "classification")
    return PipelineModel(plan.stages()).transform(known), plan


def _svr_fold_scores(assigned: DataFrame, numeric: list[str], categorical: list[str], label: str, folds: int,
                     components: int = 100, **params) -> list[float]:
    prepared, plan = _fold_rows(assigned, "regression", numeric, categorical, label)
    fourier = fit_fourier_map(prepared, plan.input_columns(), components=components)
    rows = as_rows(prepared, FEATURES, LABEL, "__fold").persist()
    try:
        fits = fit_epsilon_svr(rows, fourier, folds=range(folds), **params)
        return fold_scores(rows, fits, False, fourier.expand)
    finally:
        rows.unpersist()


def logistic_grid_scores(train: DataFrame, settings: list[dict], numeric: list[str], categorical: list[str], label: str,
                         folds: int = 3, seed: int = 42) -> list[float]:
    """Mean fold accuracy of each setting (``penalty``, ``c``) of a logistic regression with two classes.

    All penalties and folds are fitted in the same passes, along a path of rising ``c``.
    """
    settings = [{"penalty": "l2", "c": 1.0} | s for s in settings]
    if odd := {k for s in settings for k in s} - {"penalty", "c"}:
        raise ValueError(f"unknown settings of a logistic regression: {sorted(odd)}")
    assigned = kfold(train, folds, seed, stratify=label, fold_col="__fold")
    prepared, plan = _fold_rows(assigned, "classification", numeric, categorical, label)
    if len(plan.label_values) != 2:
        raise ValueError(f"{label!r} has {len(plan.label_values)} classes, not two")
    rows = as_rows(prepared, FEATURES, LABEL, "__fold").persist()
    try:
        fits = fit_logistic_path(rows, [s["penalty"] for s in settings], [s["c"] for s in settings], list(range(folds)))
        wanted = [fits[s["penalty"], s["c"], f] for s in settings for f in range(folds)]
        scores = fold_scores(rows, wanted, True)
        return [statistics.fmean(scores[i:i + folds]) for i in range(0, len(scores), folds)]
    finally:
        rows.unpersist()


def tune_model(train: DataFrame, name: str, task: str, numeric: list[str], categorical: list[str], label: str,
               grid: dict[str, Sequence] | None, folds: int = 3, seed: int = 42) -> tuple[list[tuple[dict, float, bool]], FittedModel]:
    """Score every combination of the grid's values on the same folds and refit the best on all rows.

    Returns (setting, mean score, whether it is the best) in listed order, the last name varying fastest; the
    earliest wins a tie.  A model without a grid is an error.
    """
    if not grid:
        raise ValueError(f"no grid of settings for {name!r}")
    settings = [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
    if name == "logistic_regression" and task == "classification":
        means = logistic_grid_scores(train, settings, numeric, categorical, label, folds, seed)
    else:
        scores = cross_validate(train, [{"name": name} | s for s in settings], task, numeric, categorical, label, folds, seed)
        means = [statistics.fmean(s) for s in scores]
    best = best_index(means)
    model = fit_model(train, name, task, numeric, categorical, label, **settings[best])
    return [(s, m, i == best) for i, (s, m) in enumerate(zip(settings, means))], model


def forest_grid_scores(train: DataFrame, settings: list[tuple], task: str, numeric: list[str],
                       categorical: list[str], label: str, folds: int = 3, seed: int = 42,
                       parallelism: int = 8) -> list[float]:
    """Mean fold score of every forest setting (trees, max_depth, min_split, min_leaf).

    One forest without limits is fitted per fold and min_leaf; all other settings are cuts of it.
    """
    by_leaf: dict[int, list[int]] = {}
    for i, setting in enumerate(settings):
        by_leaf.setdefault(setting[3], []).append(i)
    with prepared_folds(train, task, numeric, categorical, label, folds, seed) as (_, prepared):
        def pack(f):
            fit_p, hold_p, n, _ = prepared[f]
            if n <= DEEP_FOREST_ROWS:
                return None
            blocks, points = packed_rows(fit_p)
            known = hold_p if task == "classification" else hold_p.where(F.col(LABEL).isNotNull())
            return blocks, packed_rows(known, points, HELD_BLOCK_ROWS)[0], len(points)

        def run(job):
            f, leaf = job
            fit_p, hold_p, n, classes = prepared[f]
            some = [settings[i][:3] for i in by_leaf[leaf]]
            if packed[f]:
                blocks, held, features = packed[f]
                return leaf, score_deep_cuts(blocks, n, held, some, classes, features, leaf)
            forest = make_estimator("random_forest", task, n, classes, num_trees=max(s[0] for s in some),
                                    min_instances_per_node=leaf).fit(fit_p)
            return leaf, score_cuts(forest, hold_p, some, task == "classification")

        means = [0.0] * len(settings)
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            packed = list(pool.map(pack, range(folds)))
            for leaf, scores in pool.map(run, [(f, leaf) for f in range(folds) for leaf in by_leaf]):
                for i, score in zip(by_leaf[leaf], scores):
                    means[i] += score / folds
    return means


def summarize(scores: list[float]) -> tuple[float, float]:
    """Mean and twice the population standard deviation of fold scores."""
    return statistics.fmean(scores), 2 * statistics.pstdev(scores)


def compare_models(train: DataFrame, task: str, numeric: list[str], categorical: list[str], label: str,
                   names: Sequence[str] | None = None, folds: int = 5, seed: int = 42) -> list[tuple]:
    """Name, mean score, spread and best mark of each model, all scored on the same folds."""
    names = names or (MODEL_NAMES if task == "classification" else REGRESSOR_NAMES)
    scores = cross_validate(train, [{"name": n} for n in names], task, numeric, categorical, label, folds, seed)
    summary = [summarize(s) for s in scores]
    best = best_index([m for m, _ in summary])
    return [(n, *summary[i], i == best) for i, n in enumerate(names)]


def target_task(df: DataFrame, target: str) -> str:
    """'classification' or 'regression', from the target's type and values; an absent target is an error."""
    require_columns(df, [target], strict=True)
    return infer_tasks(df.select(col(target))).first()["task"]


def prepare_target(df: DataFrame, target: str, keep: list[str], exclude: list[str], categorical: list[str],
                   test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Model-ready rows of one target: the columns of ``keep``, task, split, label and features.

    Rows without the target are left out.  The split is stratified for classification and random for regression.
    Features are the other numeric columns but those of ``exclude``, then indicators of the text columns; gaps and levels
    are learned from training rows.
    """
    task = target_task(df, target)
    known = df.where(~is_missing(df, target))
    split = train_test_split(known, test_size, seed, stratify=target if task == "classification" else None)
    numeric = [c for c in numeric_columns(df) if c != target and c not in exclude]
    plan = fit_feature_plan(split.where("split = 'train'").drop("split"), numeric, [c for c in categorical if c != target])
    out = PipelineModel(plan.stages()).transform(split)
    text = target in string_columns(df)
    value = lambda here, kind: (col(target) if here else F.lit(None)).cast(kind)
    return out.select(F.lit(target).alias("target"), F.lit(task).alias("task"), *[col(c) for c in keep], "split",
                      value(not text, "double").alias("number_label"), value(text, "string").alias("text_label"), vector_to_array(FEATURES).alias("features"))


def best_index(means: list[float]) -> int:
    """Index of the highest mean; the earliest wins a tie."""
    best = 0
    for i, m in enumerate(means):
        if m > means[best]:
            best = i
    return best
