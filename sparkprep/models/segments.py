"""Segments of similar rows: k-means over standardized measures that outliers do not shape."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.functions.missing import present_value
from sparkprep.functions.quantiles import exact_quantiles
from sparkprep.operators.outliers import iqr_bounds

SAMPLE_ROWS = 20_000  # rows that the first centres are looked for in; all rows move them from there
STARTS = 20
SETTLED = 0.001  # centres that all move less than this, in standard deviations, are final


@dataclass
class Segments:
    """What places a row: per measure its fill, outlier bounds, mean and scale, and the segments' centres."""

    measures: list[str]
    fills: list[float]
    bounds: list[tuple[float, float]]
    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def filled(self, df: DataFrame) -> list[Column]:
        return [F.coalesce(present_value(df, m, as_double=True), F.lit(fill)) for m, fill in zip(self.measures, self.fills)]

    def outlier(self, df: DataFrame) -> Column:
        outside = [(v < low) | (v > high) for v, (low, high) in zip(self.filled(df), self.bounds)]
        return F.array_contains(F.array(*outside), True)

    def point(self, df: DataFrame) -> Column:
        """The standardized measures; a constant one is 0."""
        return F.array(*[(v - mean) / scale if scale else F.lit(0.0)
                         for v, mean, scale in zip(self.filled(df), self.means, self.scales)])

    def place(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """The kept columns with outlier, segment (from 1) and distance to the segment's centre."""
        placed = df.select(*[col(c) for c in keep], self.outlier(df).alias("outlier"), self.point(df).alias("__point"))
        return (placed.withColumn("__near", nearest(F.col("__point"), self.centres))
                      .select(*[col(c) for c in keep], "outlier", F.col("__near.segment").alias("segment"),
                              F.sqrt("__near.square").alias("distance")))


def nearest(point: Column, centres: list[list[float]]) -> Column:
    """Struct of the nearest centre's number, from 1 (ties to the lower), and the squared distance to it."""
    squares = [sum(((point[i] - float(x)) * (point[i] - float(x)) for i, x in enumerate(c)), F.lit(0.0)) for c in centres]
    return F.array_min(F.array(*[F.struct(s.alias("square"), F.lit(i + 1).alias("segment")) for i, s in enumerate(squares)]))


def _settle(points: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Move centres to the means of their points until none changes; also the sum of squared distances."""
    owner = None
    while True:
        squares = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
        new = squares.argmin(axis=1)
        if owner is not None and (new == owner).all():
            return float(squares.min(axis=1).sum()), centres
        owner = new
        centres = np.array([points[owner == i].mean(axis=0) if (owner == i).any() else c for i, c in enumerate(centres)])


def first_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several starts, each from points far apart from each other."""
    rng, best = np.random.default_rng(seed), None
    for _ in range(STARTS):
        chosen = [points[rng.integers(len(points))]]
        while len(chosen) < k:
            far = np.min([((points - c) ** 2).sum(axis=1) for c in chosen], axis=0)
            chosen.append(points[rng.choice(len(points), p=far / far.sum() if far.sum() else None)])
        found = _settle(points, np.array(chosen))
        if best is None or found[0] < best[0]:
            best = found
    return best[1][np.lexsort(best[1].T[::-1])]


def fit_segments(df: DataFrame, measures: list[str], k: int = 5, seed: int = 42) -> Segments:
    """Learn ``k`` segments of rows with similar measures.

    Missing values take the measure's median.  Rows outside the IQR bounds of a measure shape neither scales nor
    centres.  The first centres come from a bounded sample, the rows with the smallest hashes, so they do not depend on
    row order; every further step is one aggregate over all rows.  A measure without any value counts as 0.
    """
    fills = [q[0] if q[0] is not None else 0.0 for q in (exact_quantiles(df, measures, [0.5])[m] for m in measures)]
    model = Segments(list(measures), fills, [], [], [], [])
    names = [f"m{i}" for i in range(len(measures))]
    rows = df.select(*[v.alias(n) for v, n in zip(model.filled(df), names)])
    bounds = iqr_bounds(rows, names)
    model.bounds = [bounds[n] or (0.0, 0.0) for n in names]
    inner = rows.where(F.forall(F.array(*[F.col(n).between(*b) for n, b in zip(names, model.bounds)]), lambda ok: ok)).persist()
    try:
        stats = inner.agg(*[F.avg(n) for n in names], *[F.stddev_samp(n) for n in names]).first()
        model.means = [v or 0.0 for v in stats[:len(names)]]
        model.scales = [v or 0.0 for v in stats[len(names):]]
        sample = inner.orderBy(F.xxhash64(F.lit(seed), *names), *names).limit(SAMPLE_ROWS).collect()
        if not sample:
            model.centres = [[0.0] * len(names)] * k
            return model
        scales = np.array([s or np.inf for s in model.scales])
        centres = first_centres((np.array(sample, float) - model.means) / scales, k, seed)
        standard = F.array(*[(F.col(n) - m) / s if s else F.lit(0.0) for n, m, s in zip(names, model.means, model.scales)])
        points = inner.select(standard.alias("point"))
        moved = np.inf
        while moved >= SETTLED:
            near = points.groupBy(nearest(F.col("point"), centres.tolist())["segment"].alias("segment"))
            new = centres.copy()
            for row in near.agg(*[F.avg(F.col("point")[i]) for i in range(len(names))]).collect():
                new[row[0] - 1] = row[1:]
            moved, centres = np.abs(new - centres).max(), new
    finally:
        inner.unpersist()
    model.centres = centres.tolist()
    return model


def save_segments(spark: SparkSession, model: Segments, path: str) -> None:
    spark.createDataFrame([(json.dumps(asdict(model)),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_segments(spark: SparkSession, path: str) -> Segments:
    return Segments(**json.loads(spark.read.text(path).first()[0]))
