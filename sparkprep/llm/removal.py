"""Take repeated spans out of whole texts once their start positions are known."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.words import text_bytes, word_bounds

DIGEST_SCHEMA = "doc_id long, size long, n_removed long, n_spans long, kept_sha256 string"


def covered_runs(first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows of ``width`` that start in [first, last] into maximal runs [from, to)."""
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(last[order] + width)
    new = np.append(True, first[1:] > end[:-1])
    return first[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def _spans(value) -> tuple[np.ndarray, np.ndarray]:
    first = value.field("first").to_numpy(zero_copy_only=False)
    return first, value.field("last").to_numpy(zero_copy_only=False)


def remove_spans(docs: DataFrame, id_col: str, text_col: str, repeats: DataFrame, width: int,
                 unit: str) -> DataFrame:
    """Digest of what is left of every text without its repeated windows.

    ``repeats`` has rows (doc_id, first, last): windows of ``width`` units that start at first to
    last repeat earlier text.  ``unit`` is "bytes", or "words" (kept words joined by one space).
    Documents without repeats, null and empty texts are kept whole.
    """
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    joined = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                  .join(spans, "doc_id", "left"))

    def digest(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids, lists, out = batch["doc_id"].to_pylist(), batch["spans"], []
            for i, doc_id in enumerate(ids):
                text = data[offsets[i]:offsets[i + 1]]
                if unit == "words":
                    starts, ends, _ = word_bounds(text, np.array([0, len(text)]))
                    size = len(starts)
                else:
                    size = len(text)
                removed = spans_here = 0
                keep = np.ones(size, bool)
                if lists[i].is_valid:
                    a, b = covered_runs(*_spans(lists[i].values), width)
                    for x, y in zip(a.tolist(), b.tolist()):
                        keep[x:y] = False
                    removed, spans_here = int((b - a).sum()), len(a)
                if unit == "words":
                    raw = text.tobytes()
                    left = b" ".join([raw[s:e] for s, e in zip(starts[keep].tolist(), ends[keep].tolist())])
                else:
                    left = text[keep].tobytes() if removed else text.tobytes()
                out.append((doc_id, size, removed, spans_here, hashlib.sha256(left).hexdigest()))
            cols = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in cols[:4]] + [pa.array(cols[4], pa.string())],
                ["doc_id", "size", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(digest, DIGEST_SCHEMA)
