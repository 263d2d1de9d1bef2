"""Deal a table over shards of nearly equal bytes by histogram sort.

Rows are ordered by a fingerprint of their text, then by id, so that equal texts follow each other and
everything else is mixed.  The keys where one shard ends and the next begins are found by counting: every
task counts the exact bytes between candidate keys (probes), the counts are added up, and the next round
probes only where a wanted cut is not known well enough.  Once all cuts are known, each row moves once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkprep.llm.workers import returns_memory
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import read_table, write_table

ROW_BYTES = 8  # what a row takes besides its text
PART_BYTES = 256 << 20  # bytes of a shard that one task sorts
PARTS_PER_TASK = 4
PROBES = 16  # per wanted cut and round
TOLERANCE = 0.001  # of a shard's bytes

_HALF, _WORD = 1 << 63, 1 << 64


def _whole(fingerprint: int, row_id: int) -> int:
    """Both 64-bit numbers as one that keeps their order."""
    return (fingerprint + _HALF) * _WORD + row_id + _HALF


def _halves(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    pairs = [divmod(k, _WORD) for k in keys]
    return (np.array([a - _HALF for a, _ in pairs], np.int64), np.array([b - _HALF for _, b in pairs], np.int64))


def interval(cuts: tuple[np.ndarray, np.ndarray], fingerprint: np.ndarray, row_id: np.ndarray) -> np.ndarray:
    """How many of the ascending cuts are at or below each key."""
    first, second = cuts
    place = np.searchsorted(first, fingerprint, "left")
    stop = np.searchsorted(first, fingerprint, "right")
    tied = np.flatnonzero(place < stop)
    starts = place[tied]
    for lo in np.unique(starts):  # cuts that share a fingerprint differ by id
        rows = tied[starts == lo]
        place[rows] = lo + np.searchsorted(second[lo:stop[rows[0]]], row_id[rows], "right")
    return place


@dataclass(order=True)
class Cut:
    """A place in the order: the first key after it, and the rows and bytes before it."""
    key: int
    rows: int
    size: int


def _histogram(keys: DataFrame, probes: list[int]) -> list[tuple]:
    """Rows, bytes, smallest and largest key of every interval between probes that holds rows."""
    cuts = _halves(probes)

    @returns_memory
    def count(batches):
        rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        low, high = np.zeros((2, len(rows)), np.int64), np.zeros((2, len(rows)), np.int64)
        for batch in batches:
            key = np.array([batch["fingerprint"].to_numpy(), batch["row_id"].to_numpy()])
            order = np.lexsort(key[::-1])
            key, own = key[:, order], batch["size"].to_numpy()[order]
            place = interval(cuts, *key)
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
            last, at = np.append(first[1:], len(place))[:len(first)] - 1, place[first]
            for ends, edge, sign in ((low, first, -1), (high, last, 1)):
                new, old = key[:, edge], ends[:, at]
                further = np.where(new[0] != old[0], (new[0] > old[0]) == (sign > 0), (new[1] > old[1]) == (sign > 0))
                ends[:, at] = np.where((rows[at] == 0) | further, new, old)
            rows[at] += last - first + 1
            size[at] += np.add.reduceat(own, first) if len(first) else 0
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, rows[held], size[held], *low[:, held], *high[:, held])],
                                         ["place", "n", "size", "low", "low_id", "high", "high_id"])

    counts = keys.mapInArrow(count, "place long, n long, size long, low long, low_id long, high long, high_id long")
    found = counts.groupBy("place").agg(F.sum("n"), F.sum("size"), F.min(F.struct("low", "low_id")), F.max(F.struct("high", "high_id")))
    return [(n, size, _whole(*low), _whole(*high)) for _, n, size, low, high in sorted(found.collect())]


def find_cuts(keys: DataFrame, shards: int, parts: int, tolerance: float = TOLERANCE) -> list[Cut]:
    """Cuts between ``shards * parts`` intervals of about equal bytes.

    Every ``parts``-th cut ends a shard: it is refined until its bytes are within ``tolerance`` of a shard of
    the wanted number, or until no other key is closer.  The cuts inside a shard only keep tasks small.
    ``keys`` has columns fingerprint, row_id and size.
    """
    total, low, high = keys.agg(F.sum("size"), F.min(F.struct("fingerprint", "row_id")), F.max(F.struct("fingerprint", "row_id"))).first()
    if low is None:
        return []
    pieces = shards * parts
    open_cuts, found = {i: total * i // pieces for i in range(1, pieces)}, {}
    low, high = _whole(*low), _whole(*high)
    probes = [low + (high - low) * i // (4 * pieces) for i in range(4 * pieces)]
    while open_cuts:
        bins = _histogram(keys, sorted(set(probes)))
        rows, size = np.cumsum([0] + [b[0] for b in bins]), np.cumsum([0] + [b[1] for b in bins])
        wanted: dict[int, int] = {}
        for i, target in list(open_cuts.items()):
            b = min(int(np.searchsorted(size, target, "right")) - 1, len(bins) - 1)
            first, last = bins[b][2:]
            allowed = total / shards * tolerance if i % parts == 0 else total / pieces / 2
            if first == last or bins[b][1] <= allowed:
                after = target - size[b] > size[b + 1] - target
                found[i] = Cut(last + 1 if after else first, int(rows[b + after]), int(size[b + after]))
                del open_cuts[i]
            else:
                wanted[b] = wanted.get(b, 0) + PROBES
        probes = []
        for b, n in wanted.items():  # the ends of an interval are probes again, so what lies outside stays apart
            first, last = bins[b][2:]
            probes += [first + (last + 1 - first) * i // n for i in range(n + 1)]
    ends = [Cut(low, 0, 0), *(found[i * parts] for i in range(1, shards)), Cut(high + 1, int(rows[-1]), total)]
    # A cut inside a shard was settled by wider intervals, and may lie just outside.
    return [min(max(found[i], ends[i // parts]), ends[-(-i // parts)]) for i in range(1, pieces)]


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, and each row's ``shard`` (from 0) and ``slot`` (its place in the shard, from 0).

    A row counts its text's UTF-8 bytes (none for null) and 8 more.  A shard's bytes differ from the others' by
    less than the largest row and 0.2%.  Equal texts are neighbours and stay in one shard unless a
    cut falls among them.  Rows equal in id and text are never parted; null ids come before others.  An empty table gives
    an empty result; input columns named shard or slot are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    fingerprint, row_id = F.xxhash64(F.coalesce(text_col, F.lit(""))), F.coalesce(F.col(id_col).cast("long"), F.lit(-_HALF))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES
    keys = write_table(docs.select(fingerprint.alias("fingerprint"), row_id.alias("row_id"), size.alias("size")), scratch_dir(spark, "keys"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = -(-max(-(-total // PART_BYTES), PARTS_PER_TASK * tasks) // shards)
    cuts = find_cuts(keys, shards, parts)
    splitters = _halves([c.key for c in cuts])
    before = np.array([0] + [c.rows for c in cuts], np.int64)
    shard_start = np.repeat(before[::parts], parts)

    @F.pandas_udf("shard int, part int, before long")
    def place(fingerprint: pd.Series, row_id: pd.Series) -> pd.DataFrame:
        part = interval(splitters, fingerprint.to_numpy(), row_id.to_numpy())
        return pd.DataFrame({"shard": part // parts, "part": part, "before": (before - shard_start)[part]})

    placed = docs.withColumns({"__fingerprint": fingerprint, "__row_id": row_id})
    placed = placed.withColumn("__place", place("__fingerprint", "__row_id"))
    order = Window.partitionBy("__place.part").orderBy("__fingerprint", "__row_id")
    slot = F.row_number().over(order) - 1 + F.col("__place.before")
    return placed.select(*docs.columns, F.col("__place.shard").alias("shard"), slot.alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 24 shards of nearly equal bytes."""
    dealt = shard_by_bytes(read_table(spark, tables_dir, "documents"), 24)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
