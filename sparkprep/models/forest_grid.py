"""Many forest settings from one deep forest.

A tree with a smaller depth limit, or with more rows needed to split a node, is the deep tree cut off
earlier, and the first trees of a forest are a smaller forest.  So one fit of the largest forest without
limits scores every combination of tree count, depth and rows to split.  Siblings that end up as leaves
with the same prediction are merged after a cut, as they are after a fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.models.features import LABEL
from sparkprep.session import scratch_dir


class ForestNodes:
    """The nodes of all trees of a fitted forest, side by side, each tree from its root to the right.

    A fitted forest lives on the driver in any case; its nodes take less room here.
    """

    def __init__(self, nodes: DataFrame):
        table = nodes.select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.rawCount",
                             "nodeData.prediction", "nodeData.impurityStats").toPandas().sort_values(["treeID", "id"])
        self.tree, self.id = table["treeID"].to_numpy(), table["id"].to_numpy()
        self.roots = np.flatnonzero(self.id == 0)
        first = self.roots[self.tree]
        child = lambda name: np.where(table[name] < 0, -1, table[name] + first)
        self.left, self.right = child("leftChild"), child("rightChild")
        self.rows, self.prediction = table["rawCount"].to_numpy(), table["prediction"].to_numpy()
        self.stats = np.stack(table["impurityStats"].to_numpy())
        self.leaves = np.flatnonzero(self.left < 0)
        self.levels = [self.roots]
        while len(inner := self._inner(self.levels[-1])):
            self.levels.append(np.concatenate([self.left[inner], self.right[inner]]))

    def _inner(self, level: np.ndarray) -> np.ndarray:
        return level[self.left[level] >= 0]

    def cut(self, max_depth: int | None, min_split: int) -> tuple[np.ndarray, np.ndarray]:
        """For every node the node it falls into after the cut (itself if it stays), and all predictions."""
        ends, prediction = (self.left < 0) | (self.rows < min_split), self.prediction.copy()
        if max_depth is not None and max_depth < len(self.levels):
            ends[self.levels[max_depth]] = True
        for level in reversed(self.levels):
            inner = level[~ends[level]]
            left, right = self.left[inner], self.right[inner]
            merged = ends[left] & ends[right] & (prediction[left] == prediction[right])
            ends[inner], prediction[inner[merged]] = merged, prediction[left[merged]]
        into = np.arange(len(self.left))
        for level in self.levels:
            inner = self._inner(level)
            closed = ends[inner] | (into[inner] != inner)
            for child in (self.left[inner], self.right[inner]):
                into[child] = np.where(closed, into[inner], child)
        return into, prediction


def saved_nodes(model, path: str) -> DataFrame:
    """Save a forest and read its table of nodes."""
    model.write().overwrite().save(path)
    return SparkSession.builder.getOrCreate().read.parquet(f"{path}/data")


def score_cuts(model, rows: DataFrame, settings: list[tuple[int, int | None, int]], classify: bool) -> list[float]:
    """Score a deep forest on ``rows`` as if fitted with each (trees, max_depth, min_split).

    Accuracy for classification, where a missing label counts as wrong; else negated mean squared error
    over the rows with a label.
    """
    nodes = ForestNodes(saved_nodes(model, scratch_dir(rows.sparkSession, "forest")))
    first_leaf = np.searchsorted(nodes.leaves, nodes.roots)
    cuts = {}
    for _, depth, split in settings:
        into, prediction = nodes.cut(depth, split)
        owner = into[nodes.leaves]
        cuts[depth, split] = (nodes.stats[owner] / nodes.stats[owner].sum(axis=1, keepdims=True)
                              if classify else prediction[owner][:, None]).astype(np.float64)

    def score(batches):
        total, n = np.zeros(len(settings)), 0
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False).astype(np.float64)
            leaf = batch["leaf"].flatten().to_numpy().reshape(len(label), -1).astype(np.int64) + first_leaf
            n += len(label)
            for cut, values in cuts.items():
                votes = values[leaf].cumsum(axis=1)  # adds trees in their order, as the forest itself does
                for i, (trees, *rest) in enumerate(settings):
                    if tuple(rest) == cut:
                        vote = votes[:, trees - 1]
                        total[i] += (vote.argmax(axis=1) == label).sum() if classify \
                            else -((vote[:, 0] / trees - label) ** 2).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(settings)), pa.int32()), pa.array(total),
                                          pa.array([n] * len(settings), pa.int64())], ["setting", "total", "n"])

    if not classify:
        rows = rows.where(F.col(LABEL).isNotNull())
    leaves = model.copy().setLeafCol("leaf").transform(rows).select(vector_to_array("leaf").alias("leaf"),
                                                                    F.col(LABEL).alias("label"))
    sums = leaves.mapInArrow(score, "setting int, total double, n long").groupBy("setting").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("setting").collect()
    return [r["total"] / r["n"] if r["n"] else 0.0 for r in sums]


def require_rows_to_split(model, min_split: int):
    """The forest without the splits of nodes that hold fewer than ``min_split`` rows."""
    spark = SparkSession.builder.getOrCreate()
    path = scratch_dir(spark, "forest")
    table = saved_nodes(model, f"{path}/whole")
    nodes = ForestNodes(table)
    into, prediction = nodes.cut(None, min_split)
    stays = into == np.arange(len(into))
    before = np.cumsum(stays) - stays
    number = before - before[nodes.roots[nodes.tree]]
    # A node keeps its children if they stay; both do or neither does.
    inner = (nodes.left >= 0) & stays[nodes.left]
    child = lambda side: np.where(inner, number[side], -1)
    kept = pa.table({"treeID": nodes.tree, "old": nodes.id, "new": number, "left": child(nodes.left),
                     "right": child(nodes.right), "value": prediction}).filter(pa.array(stays))
    new = spark.createDataFrame(kept)
    data = F.col("nodeData")
    for name, value in (("id", "new"), ("leftChild", "left"), ("rightChild", "right"), ("prediction", "value")):
        data = data.withField(name, F.col(value).cast("double" if name == "prediction" else "int"))
    cut = table.join(new.withColumnRenamed("treeID", "tree"), (F.col("treeID") == F.col("tree")) &
                     (F.col("nodeData.id") == F.col("old"))).select("treeID", data.alias("nodeData"))
    model.write().save(f"{path}/cut")
    cut.write.mode("overwrite").parquet(f"{path}/cut/data")
    return type(model).load(f"{path}/cut")
