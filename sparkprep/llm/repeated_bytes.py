"""Repeated substrings of the whole corpus, by prefix-free parsing.

A rolling hash over the bytes picks triggers: for every string of the wanted width, the 16 bytes
inside it with the smallest hash.  Triggers cut the texts into phrases.  As the same bytes always
give the same trigger, equal strings end their phrase at the same place and meet in that trigger's
bucket.  There the dictionary (phrases read backwards from their end) and the parse (what follows
each phrase) are sorted once each; a string is a phrase suffix plus the start of its continuation,
so the two suffix orders together tell which strings are equal, and the corpus position tells which
of them comes first.  Repeated contexts cost one entry, however often they occur in a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.packing import bucket_count, pack, unpack
from sparkprep.llm.removal import remove_spans
from sparkprep.llm.words import CODES, mix, text_bytes
from sparkprep.sources.tables import read_table

TRIGGER_BYTES = 16
BUCKET_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 20
SHIP_SEGMENTS = 4


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of every run of 16 bytes, by doubling the run length four times."""
    h, size, base = CODES[data], 1, 0x9E3779B97F4A7C15
    while size < TRIGGER_BYTES:
        h = h[:-size] * np.uint64(base) + h[size:]
        size, base = 2 * size, base * base % (1 << 64)
    return mix(h)


def triggers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For the string of ``width`` bytes at every position: its trigger's position and hash."""
    h = rolling_hash(data)
    best = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    size, choices = 1, width - TRIGGER_BYTES + 1
    while 2 * size <= choices:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < choices:
        best = np.minimum(best[:size - choices], best[choices - size:])
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64), best >> np.uint64(32)


def phrases(data: np.ndarray, offsets: np.ndarray, lo: int, hi: int, width: int):
    """Phrases of the strings that start at bytes lo to hi: row, trigger, first and last start, trigger
    hash, and the bytes around the trigger that these strings cover (zero elsewhere)."""
    text = data[lo:hi + width - 1]
    if len(text) < width:
        return None
    place, value = triggers(text, width)
    rows = np.arange(np.searchsorted(offsets, lo, "right") - 1, np.searchsorted(offsets, hi, "left"))
    sizes = np.minimum(offsets[rows + 1], lo + len(place)) - np.maximum(offsets[rows], lo)
    row = np.repeat(rows, np.maximum(sizes, 0))
    starts = np.flatnonzero(np.arange(lo, lo + len(place)) + width <= offsets[row + 1])
    if not len(starts):
        return None
    at, owner = place[starts], row[starts]
    new = np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))
    first, last = starts[new], starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
    at, owner, left = at[new], owner[new], width - TRIGGER_BYTES
    padded = np.concatenate([np.zeros(left, np.uint8), text, np.zeros(width, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, left + width)[at].copy()
    column = np.arange(-left, width, dtype=np.int16)
    around[(column < (first - at).astype(np.int16)[:, None])
           | (column >= (last - at + width).astype(np.int16)[:, None])] = 0
    return owner, at + lo - offsets[owner], at - first, at - last, value[first], around


def _neighbours(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank of every string, common prefix of each sorted string with the one before, and for every
    string the longest prefix it shares with any other."""
    width = strings.shape[1]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{width}").ravel(), kind="stable")
    ordered = strings[order]
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.concatenate([[-1], common, [-1]]).astype(np.int16)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, common[:-1], np.maximum(common[:-1], common[1:])[rank]


def repeated_starts(around: np.ndarray, furthest: np.ndarray, nearest: np.ndarray,
                    width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of a bucket repeat an earlier one, given its phrases in corpus order.

    Returns entry, and the largest and smallest distance to its trigger, of each run of such strings.
    """
    left = width - TRIGGER_BYTES
    phrase, phrase_common, phrase_most = _neighbours(around[:, left - 1::-1] if left else around[:, :0])
    follow, follow_common, follow_most = _neighbours(around[:, left:])
    low, high = np.maximum(nearest, width - follow_most), np.minimum(furthest, phrase_most)
    some = np.flatnonzero(low <= high)
    low, high, phrase, follow = low[some], high[some], phrase[some], follow[some]
    repeated = np.zeros((len(some), left + 3), bool)
    for distance in range(left + 1):
        here = np.flatnonzero((low <= distance) & (distance <= high))
        if len(here):
            key = np.cumsum(phrase_common < distance)[phrase[here]] << 32
            key |= np.cumsum(follow_common < width - distance)[follow[here]]
            again = np.ones(len(here), bool)
            again[np.unique(key, return_index=True)[1]] = False
            repeated[here[again], distance + 1] = True
    entry, begin = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
    _, end = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])
    return some[entry], end - 1, begin


def repeated_strings(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Rows (doc_id, first, last): strings of ``width`` UTF-8 bytes starting at bytes first to last
    also start earlier, in a document with a smaller id or before that in the same one."""
    buckets = bucket_count(docs, text_col, BUCKET_BYTES)
    around_type = pa.binary(2 * width - TRIGGER_BYTES)

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            parts = []
            for lo in range(0, len(data), SEGMENT_BYTES):
                found = phrases(data, offsets, lo, min(lo + SEGMENT_BYTES, len(data)), width)
                if found:
                    owner, at, furthest, nearest, value, around = found
                    parts.append(pa.table({
                        "bucket": (value % np.uint64(buckets)).astype(np.int64), "doc_id": ids[owner],
                        "at": at, "furthest": furthest.astype(np.int16), "nearest": nearest.astype(np.int16),
                        "around": pa.FixedSizeBinaryArray.from_buffers(
                            around_type, len(around), [None, pa.py_buffer(around)])}))
                if len(parts) == SHIP_SEGMENTS or parts and lo + SEGMENT_BYTES >= len(data):
                    yield _ship(pa.concat_tables(parts).combine_chunks())
                    parts = []
            if parts:
                yield _ship(pa.concat_tables(parts).combine_chunks())

    def _ship(table):
        # Equal contexts in one batch: the first in corpus order goes to the bucket, the others are
        # known to repeat it.
        ids, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        codes = table["around"].combine_chunks().cast(pa.binary()).dictionary_encode().indices.to_numpy()
        codes = codes.astype(np.int64) << 16 | table["furthest"].to_numpy().astype(np.int64) << 8 | table["nearest"].to_numpy()
        order = np.lexsort((at, ids, codes))
        known = order[1:][codes[order][1:] == codes[order][:-1]]
        keep = np.ones(len(ids), bool)
        keep[known] = False
        rest = table.filter(pa.array(keep)).sort_by("bucket")
        key = rest["bucket"].to_numpy()
        edge = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
        rows = [(int(key[a]), pack(rest.slice(a, b - a).drop_columns("bucket"), level=7))
                for a, b in zip(edge[:-1], edge[1:])]
        if len(known):
            rows.append((-1 - int(ids[known[0]]) % buckets,
                         pack(table.take(pa.array(known)).drop_columns(["bucket", "around"]))))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.binary())],
                                          ["bucket", "payload"])

    def compare(key, table):
        found = pa.concat_tables([unpack(p.as_py()) for p in table["payload"]])
        ids, at = found["doc_id"].to_numpy(), found["at"].to_numpy()
        furthest, nearest = found["furthest"].to_numpy(), found["nearest"].to_numpy()
        if key[0].as_py() >= 0:
            order = np.lexsort((at, ids))
            around = found["around"].combine_chunks()
            around = np.frombuffer(around.buffers()[1], np.uint8)[
                around.offset * around_type.byte_width:][:len(ids) * around_type.byte_width]
            entry, furthest, nearest = repeated_starts(
                around.reshape(len(ids), -1)[order], furthest[order], nearest[order], width)
            ids, at = ids[order][entry], at[order][entry]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "first": pa.array(at - furthest, pa.int64()),
                         "last": pa.array(at - nearest, pa.int64())})

    packed = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                  .where(F.octet_length("text") >= width).mapInArrow(cut, "bucket long, payload binary"))
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id long, first long, last long")


def dedupe_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``width`` bytes that also starts earlier.

    Earlier means a document with a smaller id, or an earlier start in the same one.  Returns per
    document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256.  Null texts
    count as empty, shorter texts lose nothing, an empty table gives an empty result, and other
    columns of ``docs`` are not read.  ``width`` is 17 to 250.
    """
    repeats = repeated_strings(docs, id_col, text_col, width)
    return (remove_spans(docs, id_col, text_col, repeats, width, "bytes")
            .select("doc_id", F.col("size").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256"))


def dedupe_document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of 100 bytes or more taken out of the documents table."""
    return dedupe_substrings(read_table(spark, tables_dir, "documents"))
