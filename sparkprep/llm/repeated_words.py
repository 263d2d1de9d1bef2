"""Repeated word passages, found by super-k-mer partitioning.

A window is a run of consecutive words of one document.  Consecutive windows that share a
minimiser (the word n-gram with the smallest fingerprint inside the window) travel as one packed
string to the minimiser's bucket, so equal windows always meet there, and sorting a bucket's
windows tells for each of them which document has it first.

A passage that very many documents share would send all the different windows at its edges to the
buckets of its own n-grams.  Very common n-grams therefore rank last: a window goes by one only if it
holds no other, and such windows mostly come from equal strings, of which each batch sends one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.packing import bucket_count, pack, unpack
from sparkprep.llm.removal import remove_spans
from sparkprep.llm.words import ngrams, range_fingerprints, slices, text_bytes, word_bounds
from sparkprep.sources.tables import read_table

MINIMISER_WORDS = 3
BUCKET_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
SHIP_SLICES = 2
CELL_BITS = 16  # n-grams are counted by this many leading bits
COMMON = 100_000  # times that an n-gram may occur, beyond twice the average of all cells, before it ranks last


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and fingerprint of every word, and the index of each row's first word."""
    starts, ends, row_words = word_bounds(data, offsets)
    return starts, ends, range_fingerprints(data, starts, ends), row_words


def common_cells(texts: DataFrame, n: int) -> np.ndarray:
    """For the leading bits of an n-gram's fingerprint: whether n-grams with these are very common."""
    def run(batches):
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for lo, hi in slices(offsets, SLICE_BYTES):
                words = _words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])[2]
                total += np.bincount((ngrams(words, n) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], ["cell", "n"])

    counts = texts.select("text").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << CELL_BITS, bool)
    many = counts["n"].to_numpy()
    common[counts["cell"].to_numpy()[many > COMMON + 2 * many.sum() / len(common)]] = True
    return common


def super_kmers(words: np.ndarray, row: np.ndarray, window: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last window start of each run of windows sharing a minimiser, and that minimiser."""
    m = min(MINIMISER_WORDS, window)
    grams = ngrams(words, m)
    late = common[grams >> np.uint64(64 - CELL_BITS)]
    grams = grams >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63)
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    best, where = grams[:n].copy(), np.arange(n)
    for k in range(1, window - m + 1):
        less = grams[k:k + n] < best
        best[less] = grams[k:k + n][less]
        where[less] = np.flatnonzero(less) + k
    starts = np.flatnonzero(row[:n] == row[window - 1:])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    new = np.append(True, (where[starts[1:]] != where[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
                    | (row[starts[1:]] != row[starts[:-1]]))
    first = starts[new]
    return first, np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1]), best[first]


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Rows (doc_id, first, last): windows starting at words first to last of the document also
    occur in a document with a smaller id.  Ids are unique integers; null texts have no words."""
    buckets = bucket_count(docs, text_col, BUCKET_BYTES)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    common = common_cells(texts, min(MINIMISER_WORDS, window))

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            parts = []
            for lo, hi in slices(offsets, SLICE_BYTES):
                text = data[offsets[lo]:offsets[hi]]
                starts, ends, words, row_words = _words(text, offsets[lo:hi + 1] - offsets[lo])
                row = np.repeat(np.arange(lo, hi), np.diff(row_words))
                first, last, minimiser = super_kmers(words, row, window, common)
                begin, stop, raw = starts[first], ends[last + window - 1], text.tobytes()
                parts.append(pa.table({
                    "bucket": (minimiser % np.uint64(buckets)).astype(np.int64),
                    "doc_id": ids[row[first]], "at": first - row_words[row[first] - lo],
                    "text": pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist())],
                                     pa.large_binary())}))
                if len(parts) == SHIP_SLICES or hi == len(ids):
                    yield _ship(pa.concat_tables(parts))
                    parts = []

    def _ship(table):
        # Of equal strings in this batch, only the smallest document's has to meet the others;
        # the rest repeat it, which is known here already.
        text = table["text"].combine_chunks()
        ids, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        codes = text.dictionary_encode().indices.to_numpy()
        order = np.lexsort((at, ids, codes))
        head = np.append(True, codes[order][1:] != codes[order][:-1])[:len(ids)]
        smallest = ids[order][head][np.cumsum(head) - 1]
        known = order[ids[order] > smallest]
        keep = np.ones(len(ids), bool)
        keep[known] = False
        rest = table.filter(pa.array(keep)).sort_by("bucket")
        key = rest["bucket"].to_numpy()
        edge = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)]), len(key))
        rows = [(int(key[a]), pack(rest.slice(a, b - a).drop_columns("bucket")))
                for a, b in zip(edge[:-1], edge[1:])]
        if len(known):
            rows.append((-1 - int(ids[known[0]]) % buckets,
                         pack(table.take(pa.array(known)).drop_columns("bucket"))))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.binary())],
                                          ["bucket", "payload"])

    def count(key, table):
        found = pa.concat_tables([unpack(p.as_py()) for p in table["payload"]])
        ids, at = found["doc_id"].to_numpy(), found["at"].to_numpy()
        text, offsets = text_bytes(found["text"].combine_chunks().view(pa.large_string()))
        starts, ends, row_words = word_bounds(text, offsets)
        if key[0].as_py() < 0:
            first, last, owner = at, at + np.diff(row_words) - window, ids
            return _result(owner, first, last)
        row = np.repeat(np.arange(len(ids)), np.diff(row_words))
        grams = ngrams(range_fingerprints(text, starts, ends), window)
        begin = np.flatnonzero(row[:len(grams)] == row[window - 1:])
        grams, row = grams[begin], row[begin]
        order = np.argsort(grams)
        owner = ids[row[order]]
        head = np.flatnonzero(np.append(True, grams[order][1:] != grams[order][:-1]))
        sizes = np.diff(np.append(head, len(order)))
        repeated = np.sort(order[owner > np.repeat(np.minimum.reduceat(owner, head), sizes)])
        if not len(repeated):
            return _result(*[np.zeros(0, np.int64)] * 3)
        place = at[row[repeated]] + begin[repeated] - row_words[row[repeated]]
        new = np.append(True, (repeated[1:] != repeated[:-1] + 1) | (row[repeated][1:] != row[repeated][:-1]))
        last = np.append(np.flatnonzero(new)[1:] - 1, len(new) - 1)
        return _result(ids[row[repeated]][new], place[new], place[last])

    def _result(owner, first, last):
        return pa.table({"doc_id": pa.array(owner, pa.int64()), "first": pa.array(first, pa.int64()),
                         "last": pa.array(last, pa.int64())})

    packed = texts.mapInArrow(cut, "bucket long, payload binary")
    return packed.groupBy("bucket").applyInArrow(count, "doc_id long, first long, last long")


def dedupe_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns per document: doc_id, n_words, n_removed, kept_sha256 (kept words joined by one space)
    and n_spans.  Null, empty and short texts lose nothing; an empty table gives an empty result;
    other columns of ``docs`` are not read.
    """
    repeats = repeated_windows(docs, id_col, text_col, window)
    return (remove_spans(docs, id_col, text_col, repeats, window, "words")
            .select("doc_id", F.col("size").alias("n_words"), "n_removed", "kept_sha256", "n_spans"))


def dedupe_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 13 words or more taken out of the documents table."""
    return dedupe_passages(read_table(spark, tables_dir, "documents"))
