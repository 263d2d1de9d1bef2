"""Connected components of links between integer ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.workers import returns_memory
from sparkprep.session import shared_dir

CHUNK_LINKS = 1_000_000


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id that occurs in the links, and the smallest id it is connected with through them."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    root = np.arange(len(ids))
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return ids, ids[root]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


@returns_memory
def _contract(batches):
    """Replace the links of a task, a million at a time, by one link from each id to its local root."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= CHUNK_LINKS:
            yield _roots(held)
            held, count = [], 0
    if held:
        yield _roots(held)


def _roots(batches):
    table = pa.Table.from_batches(batches)
    ids, root = local_roots(table["a"].to_numpy(), table["b"].to_numpy())
    moved = ids != root
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(root[moved])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id whose component has a smaller id; links are columns a and b.

    Each round links all neighbours of an id to the smallest of them, first the larger ones, then the
    smaller ones, until nothing changes.  The minimum is aggregated before the shuffle and the rows of an
    id with very many links are spread by the skew handling of joins.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    links = links.mapInArrow(_contract, "a long, b long").checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))))
        links = (small.select("col.a", F.col("col.m").alias("b")).where("a != b").distinct()
                      .mapInArrow(_contract, "a long, b long").distinct().checkpoint())
