"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks come from k-means on whole numbers, so results are exact and repeatable.  Between rounds every part
keeps a list of its closest entries with a lower bound on the distance to each, and one outer bound for all entries
beyond the list.  When entries move, bounds are loosened by what they moved.  A part whose own entry is closer than all bounds
needs no distances; an uncertain one is decided by exact distances to the few entries in question, or to all of
them where the outer bound fails too.  Lists get shorter as entries settle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.workers import returns_memory
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import read_table, write_table

SCALE = 1024
LARGEST = 1 << 20  # of a scaled component; keeps squared distances exact in double precision
LISTED = 16  # closest entries kept for each part at first
SETTLED = 0.99  # share of the parts whose search the next round's lists must cover
BLOCK = 4_096

FIRST_SCHEMA = "row {row}, parts binary"
STATE_SCHEMA = FIRST_SCHEMA + ", near binary, bounds binary, error long, reach int"


@dataclass
class Near:
    """Per part: its closest entries, its own one first; an upper bound on the distance to that one, lower
    bounds for the rest of the list, and the outer bound.  ``reach`` is the longest list that was needed."""
    entries: np.ndarray
    bounds: np.ndarray
    reach: np.ndarray

    def shorter(self, length: int) -> Near:
        if length >= self.entries.shape[1]:
            return self
        outer = self.bounds[:, length:].min(axis=1, keepdims=True)
        return Near(self.entries[:, :length], np.hstack([self.bounds[:, :length], outer]), self.reach)


def _outward(distances: np.ndarray) -> np.ndarray:
    """Distances as bounds in single precision: the first column rounded up, the others down."""
    out = distances.astype(np.float32)
    out[:, 0] = np.nextafter(out[:, 0], np.float32(np.inf))
    out[:, 1:] = np.nextafter(out[:, 1:], np.float32(-np.inf))
    return out


def search_all(part: np.ndarray, book: np.ndarray, length: int) -> Near:
    """Closest entries by exact distances to the whole codebook; ties go to the lower number."""
    x, c = part.astype(np.float64), book.astype(np.float64)
    squares = (x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * (x @ c.T)
    order = np.argsort(squares, axis=1, kind="stable")[:, :length + 1]
    distances = np.sqrt(np.take_along_axis(squares, order, 1))
    if len(book) <= length:
        distances = np.hstack([distances, np.full((len(x), 1), np.inf)])
    return Near(order[:, :length], _outward(distances), np.full(len(x), length, np.int32))


def search_near(part: np.ndarray, book: np.ndarray, moved: np.ndarray, near: Near) -> Near:
    """Closest entries after the codebook's entries have moved, from the lists of the round before."""
    entries, length = near.entries, near.entries.shape[1]
    bounds = near.bounds.astype(np.float64)
    bounds[:, 0] += moved[entries[:, 0]]
    bounds[:, 1:length] -= moved[entries[:, 1:]]
    bounds[:, length] -= moved.max()

    def needed(rows):
        """How many places of the list could hold a closer entry; ``length`` if one beyond it could."""
        ordered = np.minimum.accumulate(bounds[rows, :0:-1], axis=1)[:, ::-1]
        return (ordered <= bounds[rows, :1]).sum(1)

    reach = needed(slice(None))
    unsure = np.flatnonzero(reach)
    own = part[unsure] - book[entries[unsure, 0]]
    bounds[unsure, 0] = np.sqrt((own * own).sum(1))  # most are settled by their true distance
    reach[unsure] = needed(unsure)
    bounds, entries = _outward(bounds), entries.copy()
    listed = np.flatnonzero((reach > 0) & (reach < length))
    if len(listed):
        width = reach[listed].max() + 1
        some = entries[listed, :width]
        apart = part[listed, None] - book[some]
        squares = (apart * apart).sum(2)
        asked = np.arange(width) <= reach[listed, None]
        order = np.lexsort((some, np.where(asked, squares, np.iinfo(np.int64).max)), axis=1)
        distances = np.take_along_axis(np.where(asked, np.sqrt(squares), bounds[listed, :width]), order, 1)
        entries[listed, :width], bounds[listed, :width] = np.take_along_axis(some, order, 1), _outward(distances)
    beyond = np.flatnonzero(reach == length)
    if len(beyond):
        found = search_all(part[beyond], book, length)
        entries[beyond], bounds[beyond] = found.entries, found.bounds
    return Near(entries, bounds, reach)


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """Binary values of one length as an array with a row for each."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], kind, count=(offsets[-1] - offsets[0]) // np.dtype(kind).itemsize,
                         offset=offsets[0]).reshape(len(column), *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows).reshape(len(rows), -1)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled components, rounded down, as rows of equal parts; the last part ends in zeros if need be."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int32)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(vectors), parts, -1)


def _assign(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, listed: tuple[int, int]) -> DataFrame:
    """Every row with its parts' nearest entries; ``listed`` is the length of the old lists and of the new ones."""
    parts, count, width = books.shape

    @returns_memory
    def run(batches):
        for batch in (b.slice(lo, BLOCK) for b in batches for lo in range(0, len(b), BLOCK)):
            whole = _matrix(batch["parts"], np.int32, parts, width).astype(np.int64)
            found = []
            if moved is not None:
                entries, bounds = _matrix(batch["near"], np.uint16, parts, listed[0]), _matrix(batch["bounds"], np.float32, parts, listed[0] + 1)
            for p in range(parts):
                if moved is None:
                    found.append(search_all(whole[:, p], books[p], listed[1]))
                else:
                    old = Near(entries[:, p], bounds[:, p], None).shorter(listed[1])
                    found.append(search_near(whole[:, p], books[p], moved[p], old))
            apart = [whole[:, p] - books[p][found[p].entries[:, 0]] for p in range(parts)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["parts"], _binary(np.stack([f.entries for f in found], 1).astype(np.uint16)),
                 _binary(np.stack([f.bounds for f in found], 1)), pa.array(sum((a * a).sum(1) for a in apart), pa.int64()),
                 pa.array(np.max([f.reach for f in found], axis=0), pa.int32())],
                ["row", "parts", "near", "bounds", "error", "reach"])

    kind = rows.schema["row"].dataType.simpleString()
    return write_table(rows.mapInArrow(run, STATE_SCHEMA.format(row=kind)), scratch_dir(rows.sparkSession, "codes"))


def _means(state: DataFrame, books: np.ndarray, length: int) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused ones stay."""
    parts, count, width = books.shape
    names = [f"s{i}" for i in range(width)]

    @returns_memory
    def add(batches):
        sums, n = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            whole = _matrix(batch["parts"], np.int32, parts, width).reshape(-1, width)
            entry = (_matrix(batch["near"], np.uint16, parts, length)[:, :, 0] + np.arange(parts) * count).ravel()
            order = np.argsort(entry, kind="stable")
            at = np.flatnonzero(np.append(True, np.diff(entry[order]) > 0)[:len(entry)])
            if len(at):
                sums[entry[order][at]] += np.add.reduceat(whole[order], at, axis=0, dtype=np.int64)
                n += np.bincount(entry, minlength=parts * count)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), *(pa.array(s) for s in sums[used].T)], ["entry", "n", *names])

    sums = state.select("parts", "near").mapInArrow(add, ", ".join(f"{c} long" for c in ["entry", "n", *names]))
    new = books.reshape(-1, width).copy()
    for entry, n, *total in sums.groupBy("entry").agg(F.sum("n"), *(F.sum(c) for c in names)).collect():
        new[entry] = np.array(total) // n
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, id_col: str, vector_col: str, keep: Sequence[str] = (), parts: int = 4,
                     entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts x entries x components.

    The codes have the id, the columns named in ``keep``, ``code`` (entry numbers as hexadecimal digits, in the order of the
    parts) and ``error`` (squared distance to the entries).  Components are multiplied by 1,024 and rounded
    down; beyond 1,024 in size they count as that.  Codebooks start as the parts of the vectors with the smallest ids.
    Vectors that are null or empty, hold null or non-finite components or differ in length from the first are left out.
    An empty table gives no codes and empty codebooks.
    """
    ids = [F.col(id_col).alias("id"), *(F.col(c).alias(f"k{i}") for i, c in enumerate(keep))]
    values = F.col(vector_col).cast("array<double>")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.select(F.struct(*ids).alias("row"), values.alias("vector")).where((F.size("vector") > 0) & ~odd)
    first = sound.orderBy("row.id", "vector").limit(entries).select("vector").collect()
    width = len(first[0].vector) if first else parts
    seeds = pa.array([r.vector for r in first if len(r.vector) == width], pa.list_(pa.float64()))
    books = _whole_parts(seeds, parts).astype(np.int64).transpose(1, 0, 2) if first else np.zeros((parts, 0, 1), np.int64)

    def scale(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["row"], _binary(_whole_parts(batch["vector"], parts))], ["row", "parts"])

    kind = sound.schema["row"].dataType.simpleString()
    state = sound.where(F.size("vector") == width).mapInArrow(scale, FIRST_SCHEMA.format(row=kind))
    length = old = min(LISTED, len(seeds))
    moved = None
    for _ in range(rounds if first else 0):
        state = _assign(state, books, moved, (old, length))
        new = _means(state, books, length)
        moved, books = np.sqrt(((new - books) ** 2).sum(2)) * (1 + 1e-12), new
        old, length = length, _next_length(state, length)
    if first:
        state = _assign(state, books, moved, (old, length))
    else:
        state = state.select("row", F.lit(b"").alias("near"), F.lit(0).cast("long").alias("error"))
    digits = max(2, len(f"{entries - 1:x}"))
    # Entry numbers are little-endian 16-bit values, the nearest entry first in each part's list.
    code = F.concat(*(F.lpad(F.lower(F.concat(F.hex(F.substring("near", 2 * length * p + 2, 1)), F.hex(F.substring("near", 2 * length * p + 1, 1)))), 4, "0")
                      .substr(5 - digits, digits) for p in range(parts)))
    names = [F.col("row.id").alias(id_col), *(F.col(f"row.k{i}").alias(c) for i, c in enumerate(keep))]
    return state.select(*names, code.alias("code"), "error"), books


def _next_length(state: DataFrame, length: int) -> int:
    """The shortest list that would have settled nearly all vectors of this round."""
    counts = sorted(state.groupBy("reach").count().collect())
    total, seen = sum(n for _, n in counts), 0
    for reach, n in counts:
        seen += n
        if seen >= SETTLED * total:
            return min(length, max(reach + 1, 2))
    return length


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the embeddings table, with the total error of every label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
