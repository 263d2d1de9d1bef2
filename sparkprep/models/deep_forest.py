"""Random forests without a depth limit, for tables whose trees are too large for one machine.

A fully grown tree has about as many nodes as its table has rows.  Here the upper levels are split by histograms
summed over all rows.  Once a node has few enough rows they meet in one task, which grows all below it: a cell.
Only the upper levels are kept in memory; the cells are a table, and rows are scored where their cells are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.quantiles import exact_quantiles
from sparkprep.models.features import FEATURES, LABEL
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import write_table

BINS = 32
MAX_DEPTH = 30
CELL_ROWS = 250_000
BLOCK_ROWS = 30_000
NODES_AT_ONCE = 2048  # keeps a task's histograms small, and node and bin in 16 bits
FEW_ROWS = 24  # of a node, on average: from here on most bins are empty
NO_GAIN = 1e-12  # of what a node explains; less is rounding


def node_type(classes: int) -> np.dtype:
    """A node: the feature it splits by (-1: none), the last bin that goes left, the left child (the right one follows)
    and its value: shares of the classes, or a mean."""
    return np.dtype([("feature", "i2"), ("bin", "u1"), ("left", "i4"), ("value", "f8", (max(classes, 1),))])


def descend(nodes: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The last node that each row reaches from the one it is at."""
    at, moving = at.copy(), np.arange(len(at))
    while len(moving := moving[nodes["feature"][at[moving]] >= 0]):
        here = at[moving]
        at[moving] = nodes["left"][here] + (codes[moving, nodes["feature"][here]] > nodes["bin"][here])
    return at


def row_count(stats: np.ndarray, classes: int) -> np.ndarray:
    """Rows of nodes, from their statistics: rows of each class, or rows and the sum of their targets."""
    return stats.sum(axis=0) if classes else stats[0]


def explained(stats: np.ndarray, classes: int) -> np.ndarray:
    """What a node explains of its rows; a split gains what its sides explain more than the node did."""
    squares = (stats ** 2).sum(axis=0) if classes else stats[1] ** 2
    return squares / np.maximum(row_count(stats, classes), 1)


def node_value(stats: np.ndarray, classes: int) -> np.ndarray:
    return ((stats if classes else stats[1:]) / np.maximum(row_count(stats, classes), 1)).T


def histogram(codes, target, weight, at, feature, nodes: int, classes: int) -> np.ndarray:
    """Statistics by node and bin of the node's feature."""
    key = at * BINS + codes[np.arange(len(at)), feature[at]]
    if classes:
        return np.bincount(key + target.astype(np.int64) * (nodes * BINS), weight, nodes * BINS * classes).reshape(classes, nodes, BINS)
    return np.stack([np.bincount(key, w, nodes * BINS) for w in (weight, weight * target)]).reshape(2, nodes, BINS)


def best_splits(tables: Iterable[np.ndarray], min_leaf: int, classes: int):
    """For every node the largest gain over all histograms (0: no split), the histogram, the bin, and both sides' statistics."""
    best = None
    for i, table in enumerate(tables):
        left = table.cumsum(axis=2)
        whole = left[:, :, -1:]
        right = whole - left
        own = explained(whole, classes)
        gain = explained(left, classes) + explained(right, classes) - own
        few = np.minimum(row_count(left, classes), row_count(right, classes)) < min_leaf
        gain[few | (gain <= NO_GAIN * own)] = 0
        at, every = gain.argmax(axis=1), np.arange(len(gain))
        found = [gain[every, at], np.full(len(gain), i), at, np.stack([side[:, every, at].T for side in (left, right)], axis=1)]
        if best is None:
            best = found
        else:
            better = found[0] > best[0]
            for old, new in zip(best, found):
                old[better] = new[better]
    return best


def best_splits_of_few(codes, target, weight, at, tries: np.ndarray, stats: np.ndarray, min_leaf: int, classes: int):
    """The same as :func:`best_splits` for nodes of few rows, at the cost of their rows rather than of all bins.

    Rows come in the order of their nodes, of which there are at most ``NODES_AT_ONCE``; ``stats`` has what these hold.
    """
    nodes, every = stats.shape[1], np.arange(len(at))
    own, mean = explained(stats, classes), stats[1] / stats[0] if not classes else None
    # Sums of distances from the mean stay small, so those of single nodes can be told from running sums.
    parts = ([weight * (target == c) for c in range(classes)] if classes else [weight, weight * (target - mean[at])])
    start = np.searchsorted(at, np.arange(nodes))
    best = [np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.zeros((nodes, 2, len(stats)))]
    base = stats if classes else np.stack([stats[0], np.zeros(nodes)])
    for i, feature in enumerate(tries):
        key = (at * BINS + codes[every, feature[at]]).astype(np.uint16)
        order = np.argsort(key, kind="stable")
        key = key[order]
        last = np.flatnonzero((key[1:] != key[:-1]) & (at[1:] == at[:-1]))  # of a bin, but not of its node
        if not len(last):
            continue
        node = at[last]
        sums = np.zeros((len(parts), len(at) + 1))
        for total, part in zip(sums, parts):
            np.cumsum(part[order], out=total[1:])
        left = sums[:, last + 1] - sums[:, start[node]]
        right = base[:, node] - left
        gain = explained(left, classes) + explained(right, classes)
        if classes:
            gain -= own[node]
        gain[(np.minimum(row_count(left, classes), row_count(right, classes)) < min_leaf) | (gain <= NO_GAIN * own[node])] = 0
        first = np.flatnonzero(np.diff(node, prepend=-1))
        most = np.maximum.reduceat(gain, first)
        better = most > best[0][node[first]]
        top = np.flatnonzero(gain == np.repeat(np.where(better, most, np.inf), np.diff(first, append=len(node))))
        top = top[np.diff(node[top], prepend=-1) > 0]
        here = node[top]
        best[0][here], best[1][here], best[2][here] = gain[top], i, key[last[top]] % BINS
        best[3][here] = np.stack([left[:, top].T, right[:, top].T], axis=1)
    if not classes:
        best[3][:, :, 1] += best[3][:, :, 0] * mean[:, None]
    return best


class Rules:
    """What decides whether and by which features a node is split."""

    def __init__(self, classes: int, features: int, min_leaf: int, min_split: int, seed: int):
        self.classes, self.features, self.min_leaf, self.min_split, self.seed = classes, features, min_leaf, min_split, seed
        self.tries = int(np.ceil(np.sqrt(features))) if classes else features

    def may_split(self, stats: np.ndarray) -> np.ndarray:
        rows = row_count(stats, self.classes)
        pure = stats.max(axis=0) == rows if self.classes else False
        return (rows >= max(2, self.min_split, 2 * self.min_leaf)) & ~np.asarray(pure)

    def features_to_try(self, rng: np.random.Generator, nodes: int) -> np.ndarray:
        """Features by try and node."""
        if self.tries == self.features:
            return np.repeat(np.arange(self.features)[:, None], nodes, axis=1)
        return rng.random((nodes, self.features)).argsort(axis=1)[:, :self.tries].T

    def weights(self, block: int, tree: int, rows: int) -> np.ndarray:
        """How often a tree draws each row of a block."""
        return np.random.default_rng([self.seed, block, tree]).poisson(1.0, rows)


def merge_equal(codes: np.ndarray, target: np.ndarray, weight: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with equal bins (and class) as one row with the sum of their weights and their mean target: no split parts them."""
    key = target.astype(np.int64) if classes else np.zeros(len(codes), np.int64)
    room = 63 - classes.bit_length()
    for column in codes.T:
        bits = int(column.max(initial=0)).bit_length()
        if bits > room:
            key = np.unique(key, return_inverse=True)[1]
            room = 63 - len(key).bit_length()
        key, room = key << bits | column, room - bits
    _, first, place = np.unique(key, return_index=True, return_inverse=True)
    total = np.bincount(place, weight)
    return codes[first], target[first] if classes else np.bincount(place, weight * target) / total, total


def grow(codes: np.ndarray, target: np.ndarray, weight: np.ndarray, depth: int, rules: Rules,
         rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """All nodes from one at ``depth`` down, given its rows, and how much each feature gains in them."""
    classes, gains = rules.classes, np.zeros(rules.features)
    nodes = np.zeros(2 * len(codes) + 1, node_type(classes))
    nodes["feature"] = -1
    root = histogram(codes, target, weight, np.zeros(len(codes), np.int64), np.zeros(1, np.int64), 1, classes).sum(axis=2)
    nodes["value"][:1], count = node_value(root, classes), 1
    todo = [(np.arange(len(codes)), np.zeros(len(codes), np.int64), np.zeros(1, np.int64), root, depth)] if rules.may_split(root)[0] else []
    while todo:
        rows, at, ids, stats, level = todo.pop()
        if len(ids) > NODES_AT_ONCE:
            half = len(ids) // 2
            cut = np.searchsorted(at, half)
            todo += [(rows[:cut], at[:cut], ids[:half], stats[:, :half], level), (rows[cut:], at[cut:] - half, ids[half:], stats[:, half:], level)]
            continue
        tries, own = rules.features_to_try(rng, len(ids)), (codes[rows], target[rows], weight[rows])
        if len(rows) < FEW_ROWS * len(ids):
            gain, which, last, sides = best_splits_of_few(*own, at, tries, stats, rules.min_leaf, classes)
        else:
            gain, which, last, sides = best_splits((histogram(*own, at, f, len(ids), classes) for f in tries), rules.min_leaf, classes)
        split = np.flatnonzero(gain > 0)
        feature = tries[which, np.arange(len(ids))]
        gains += np.bincount(feature[split], gain[split], rules.features)
        children = sides[split].reshape(-1, sides.shape[2]).T
        nodes["feature"][ids[split]], nodes["bin"][ids[split]] = feature[split], last[split]
        nodes["left"][ids[split]] = count + 2 * np.arange(len(split))
        nodes["value"][count:count + 2 * len(split)] = node_value(children, classes)
        further = rules.may_split(children) & (level + 1 < MAX_DEPTH)
        if further.any():
            first = np.full(len(ids), -1)
            first[split] = 2 * np.arange(len(split))
            child = first[at] + (own[0][np.arange(len(at)), feature[at]] > last[at])
            stays = np.flatnonzero(first[at] >= 0)
            stays = stays[further[child[stays]]]
            to = (np.cumsum(further) - 1)[child[stays]]
            order = np.argsort(to.astype(np.uint16), kind="stable")
            todo.append((rows[stays[order]], to[order], count + np.flatnonzero(further), children[:, further], level + 1))
        count += 2 * len(split)
    return nodes[:count], gains


def cut_points(rows: DataFrame, features: int) -> list[list[float]]:
    """Per feature the upper ends of all bins but the last: every value if there are few, else quantiles."""
    names = [f"f{i}" for i in range(features)]
    values = rows.select(*[F.get("features", F.lit(i)).alias(n) for i, n in enumerate(names)])
    distinct = values.agg(*[F.approx_count_distinct(n).alias(n) for n in names]).first()
    few = [n for n in names if distinct[n] <= 2 * BINS]
    found = values.agg(*[F.sort_array(F.collect_set(n)).alias(n) for n in few]).first().asDict() if few else {}
    points = {n: v[:-1] for n, v in found.items() if len(v) <= BINS}
    many = [n for n in names if n not in points]
    quantiles = exact_quantiles(values, many, [i / (BINS - 1) for i in range(BINS - 1)]) if many else {}
    return [points[n] if n in points else sorted(set(quantiles[n])) for n in names]


def blocks_of(rows: DataFrame, points: list[list[float]], own: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows packed by the thousand and written: their bins, and an eight-byte column of their own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches, block_rows):
            values = batch["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            codes = np.stack([np.searchsorted(p, values[:, i]) for i, p in enumerate(points)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"codes": [codes.tobytes()], "own": [batch[own].to_numpy().tobytes()]})

    packed = rows.select("features", own).mapInArrow(pack, "codes binary, own binary")
    return write_table(packed.withColumn("block", F.monotonically_increasing_id()), scratch_dir(rows.sparkSession, "forest-rows"))


def _gathered(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= block_rows:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _unpacked(batches: Iterator[pa.RecordBatch], features: int, kind: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["block"], np.frombuffer(row["codes"], np.uint8).reshape(-1, features), np.frombuffer(row["own"], kind)


def _by_cell(cell: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every cell from 0 on with the places of its rows."""
    order = np.argsort(cell, kind="stable")
    found, start = np.unique(cell[order], return_index=True)
    return ((int(c), rows) for c, rows in zip(found, np.split(order, start[1:])) if c >= 0)


class UpperLevels:
    """The nodes of all trees above their cells; the first nodes are the roots."""

    def __init__(self, trees: int, rules: Rules):
        self.rules = rules
        self.nodes = np.zeros(trees, node_type(rules.classes))
        self.nodes["feature"] = -1
        self.tree, self.depth, self.rows = np.arange(trees), np.zeros(trees, int), np.full(trees, np.inf)
        self.ends = np.zeros(trees, bool)  # nodes that stay leaves
        self.gains = np.zeros((trees, rules.features))

    def split_large(self, blocks: DataFrame, cell_rows: int) -> bool:
        """Split every node with more rows than a cell may have, in one pass; whether there was any."""
        large = np.flatnonzero((self.nodes["feature"] < 0) & ~self.ends & (self.rows > cell_rows))
        if not len(large):
            return False
        rules, nodes, trees, classes = self.rules, self.nodes, self.tree, self.rules.classes
        large = large[np.argsort(trees[large], kind="stable")]
        tries = np.concatenate([rules.features_to_try(np.random.default_rng([rules.seed, n]), 1) for n in large], axis=1)
        place = np.full(len(nodes), -1)
        place[large] = np.arange(len(large))
        spans = {int(t): np.flatnonzero(trees[large] == t) for t in np.unique(trees[large])}

        def count(batches):
            for block, codes, target in _unpacked(batches, rules.features, "f8"):
                for tree, span in spans.items():
                    weight = rules.weights(block, tree, len(codes))
                    at = place[descend(nodes, codes, np.full(len(codes), tree))]
                    used = (weight > 0) & (at >= 0)
                    own = codes[used], target[used], weight[used], at[used] - span[0]
                    tables = np.stack([histogram(*own, f[span], len(span), classes) for f in tries])
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "block": pa.array([block], pa.int64()),
                                                      "tables": [tables.tobytes()]})

        def choose(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            span = spans[table["tree"][0].as_py()]
            total = sum(np.frombuffer(t.as_buffer()) for t in table["tables"])
            gain, which, last, sides = best_splits(total.reshape(len(tries), -1, len(span), BINS), rules.min_leaf, classes)
            return pa.table({"node": pa.array(large[span], pa.int32()), "gain": gain, "feature": pa.array(tries[which, span], pa.int32()),
                             "bin": pa.array(last, pa.int32()), "sides": pa.array(sides.reshape(len(span), -1).tolist(), pa.list_(pa.float64()))})

        found = (blocks.mapInArrow(count, "tree int, block long, tables binary").groupBy("tree")
                       .applyInArrow(choose, "node int, gain double, feature int, bin int, sides array<double>").collect())
        for row in sorted(found, key=lambda r: r["node"]):
            self._split(row, np.array(row["sides"]).reshape(2, -1).T)
        return True

    def _split(self, row, sides: np.ndarray) -> None:
        node, classes = row["node"], self.rules.classes
        if self.depth[node] == 0:
            self.nodes["value"][node] = node_value(sides.sum(axis=1), classes)
        if row["gain"] <= 0:
            self.ends[node] = True
            return
        self.gains[self.tree[node], row["feature"]] += row["gain"]
        for name, value in (("feature", row["feature"]), ("bin", row["bin"]), ("left", len(self.nodes))):
            self.nodes[name][node] = value
        children = np.zeros(2, self.nodes.dtype)
        children["feature"], children["value"] = -1, node_value(sides, classes)
        depth = self.depth[node] + 1
        self.nodes = np.concatenate([self.nodes, children])
        self.tree, self.depth = np.append(self.tree, [self.tree[node]] * 2), np.append(self.depth, [depth] * 2)
        self.rows = np.append(self.rows, row_count(sides, classes))
        self.ends = np.append(self.ends, ~self.rules.may_split(sides) | (depth >= MAX_DEPTH))

    def grow(self, blocks: DataFrame, rows: int, cell_rows: int) -> None:
        """Split nodes until every cell has few enough of the rows."""
        if rows <= cell_rows:
            self.rows[:] = rows
        while self.split_large(blocks, cell_rows):
            pass

    @property
    def open(self) -> np.ndarray:
        """Which nodes are the roots of cells."""
        return (self.nodes["feature"] < 0) & ~self.ends

    def deal(self, blocks: DataFrame) -> DataFrame:
        """The rows that each tree draws, by cell."""
        rules, nodes, open_ = self.rules, self.nodes, self.open
        trees = int(self.tree.max()) + 1

        def deal(batches):
            for block, codes, target in _unpacked(batches, rules.features, "f8"):
                for t in range(trees):
                    weight = rules.weights(block, t, len(codes)).astype(np.uint8)
                    at = descend(nodes, codes, np.full(len(codes), t))
                    parts = list(_by_cell(np.where(open_[at] & (weight > 0), at, -1)))
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([t] * len(parts), pa.int32()), "cell": pa.array([c for c, _ in parts], pa.int32()),
                        "block": pa.array([block] * len(parts), pa.int64()),
                        **{name: pa.array([values[r].tobytes() for _, r in parts], pa.binary())
                           for name, values in (("codes", codes), ("target", target), ("weight", weight))}})

        return blocks.mapInArrow(deal, "tree int, cell int, block long, codes binary, target binary, weight binary")

    def grow_cell(self, cell: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A cell's nodes and the gain of each feature in them, from the rows dealt to it; also their bins and weights."""
        rows, rules = rows.sort_by("block"), self.rules
        codes, target, weight = (np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                                 for name, kind in (("codes", np.uint8), ("target", "f8"), ("weight", np.uint8)))
        codes, target, weight = merge_equal(codes.reshape(-1, rules.features), target, weight, rules.classes)
        grown, gains = grow(codes, target, weight, int(self.depth[cell]), rules, np.random.default_rng([rules.seed, cell]))
        return grown, gains, codes, weight


def deal_to_score(blocks: DataFrame, nodes: np.ndarray, trees: int, features: int) -> DataFrame:
    """Every row once for each tree, by the upper node that it reaches: its place in its block, and its bins."""
    def deal(batches):
        for block, codes, _ in _unpacked(batches, features, "i8"):
            for t in range(trees):
                parts = list(_by_cell(descend(nodes, codes, np.full(len(codes), t))))
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([t] * len(parts), pa.int32()), "cell": pa.array([c for c, _ in parts], pa.int32()),
                    "block": pa.array([block] * len(parts), pa.int64()),
                    "at": [r.astype(np.int32).tobytes() for _, r in parts], "codes": [codes[r].tobytes() for _, r in parts]})

    return blocks.mapInArrow(deal, "tree int, cell int, block long, at binary, codes binary")


def packed_rows(rows: DataFrame, points: list[list[float]] | None = None, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, list[list[float]]]:
    """Blocks of the rows' bins and labels, and the cut points of the bins (by default found in these rows)."""
    rows = rows.select(vector_to_array(FEATURES).alias("features"), F.col(LABEL).cast("double").alias("own"))
    if points is None:
        points = cut_points(rows, len(rows.first()["features"]))
    return blocks_of(rows, points, "own", block_rows), points


def fit_deep_forest(rows: DataFrame, classes: int, num_trees: int = 100, min_instances_per_node: int = 1, min_split: int = 2,
                    seed: int = 42, cell_rows: int = CELL_ROWS) -> DeepForest:
    """Grow a forest on ``features`` and ``label``: a classifier of so many classes, or with 0 a regressor.

    A classifier tries the square root of the number of features for each split, a regressor all of them.
    """
    spark = rows.sparkSession
    blocks, points = packed_rows(rows)
    upper = UpperLevels(num_trees, Rules(classes, len(points), min_instances_per_node, min_split, seed))
    upper.grow(blocks, rows.count(), cell_rows)
    nodes, tree = upper.nodes, upper.tree

    def grow_cell(table: pa.Table) -> pa.Table:
        cell = table["cell"][0].as_py()
        grown, gains, _, _ = upper.grow_cell(cell, table)
        return pa.table({"cell": pa.array([cell], pa.int32()), "nodes": [grown.tobytes()], "gains": [gains.tolist()]})

    cells = (upper.deal(blocks).repartition(max(spark.sparkContext.defaultParallelism, int(upper.open.sum())), "cell").groupBy("cell")
                  .applyInArrow(grow_cell, "cell int, nodes binary, gains array<double>"))
    path = scratch_dir(spark, "forest")
    gains = upper.gains
    for row in write_table(cells, path).select("cell", "gains").orderBy("cell").collect():
        gains[tree[row["cell"]]] += row["gains"]
    shares = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    model = DeepForest()
    model._set(numTrees=num_trees, seed=seed, minInstancesPerNode=min_instances_per_node, minRowsToSplit=min_split,
               maxDepth=MAX_DEPTH, maxBins=BINS, featureSubsetStrategy="sqrt" if classes else "all")
    model.about = {"classes": classes, "points": points, "nodes": [[*map(int, n.tolist()[:3]), n["value"].tolist()] for n in nodes],
                   "importances": (shares / (shares.sum() or 1)).tolist()}
    model.cells = path
    return model


class DeepForest(Model, MLWritable, MLReadable):
    """A fitted forest: its upper levels, and the folder with the table of its cells."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "fewest rows of a leaf", TypeConverters.toInt)
    minRowsToSplit = Param(Params._dummy(), "minRowsToSplit", "fewest rows of a node that is split", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "greatest depth", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "most bins of a feature", TypeConverters.toInt)
    featureSubsetStrategy = Param(Params._dummy(), "featureSubsetStrategy", "features tried for a split", TypeConverters.toString)

    about: dict
    cells: str

    @property
    def featureImportances(self):
        return Vectors.dense(self.about["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for classes, ``probability``."""
        spark, classes, points = dataset.sparkSession, self.about["classes"], self.about["points"]
        kind, width, trees = node_type(classes), max(classes, 1), self.getOrDefault("numTrees")
        nodes = np.array([(f, b, left, tuple(v)) for f, b, left, v in self.about["nodes"]], kind)
        numbered = write_table(dataset.withColumn("__forest_row", F.monotonically_increasing_id()), scratch_dir(spark, "forest-scored"))
        blocks = blocks_of(numbered.select(vector_to_array(FEATURES).alias("features"), "__forest_row"), points, "__forest_row")

        def vote(rows: pa.Table, cells: pa.Table) -> pa.Table:
            votes = []
            for cell, codes in zip(rows["cell"].to_pylist(), rows["codes"].to_pylist()):
                below = np.frombuffer(cells["nodes"][0].as_buffer(), kind) if cells.num_rows else nodes[cell:cell + 1]
                codes = np.frombuffer(codes, np.uint8).reshape(-1, len(points))
                votes.append(below["value"][descend(below, codes, np.zeros(len(codes), np.int64))].tobytes())
            return pa.table({"cell": rows["cell"], "block": rows["block"], "at": rows["at"], "votes": pa.array(votes, pa.binary())})

        def total(votes: pa.Table, own: pa.Table) -> pa.Table:
            row = np.frombuffer(own["own"][0].as_buffer(), "i8")
            score = np.zeros((len(row), width))
            for at, vote in zip(*(votes.sort_by("cell")[c].to_pylist() for c in ("at", "votes"))):
                score[np.frombuffer(at, np.int32)] += np.frombuffer(vote).reshape(-1, width)
            return pa.table({"__forest_row": row, "__score": pa.array((score / trees).tolist(), pa.list_(pa.float64()))})

        votes = (deal_to_score(blocks, nodes, trees, len(points)).groupBy("cell")
                       .cogroup(spark.read.parquet(self.cells).select("cell", "nodes").groupBy("cell"))
                       .applyInArrow(vote, "cell int, block long, at binary, votes binary"))
        scores = votes.groupBy("block").cogroup(blocks.select("block", "own").groupBy("block")).applyInArrow(
            total, "__forest_row long, __score array<double>")
        scored = numbered.join(write_table(scores, scratch_dir(spark, "forest-scores")), "__forest_row").drop("__forest_row")
        if not classes:
            return scored.withColumn("prediction", F.col("__score")[0]).drop("__score")
        likeliest = F.array_position("__score", F.array_max("__score")) - 1
        return (scored.withColumn("prediction", likeliest.cast("double"))
                      .withColumn("probability", array_to_vector("__score")).drop("__score"))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: DeepForest):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"about": self.model.about})
        write_table(self.sparkSession.read.parquet(self.model.cells), f"{path}/cells")


class _Reader(MLReader):
    def load(self, path: str) -> DeepForest:
        metadata = DefaultParamsReader.loadMetadata(path, SparkSession.active())
        model = DeepForest()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.about, model.cells = metadata["about"], f"{path}/cells"
        return model
