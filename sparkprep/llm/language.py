"""Language identification with a byte convolutional network.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; each filter's strongest
response in a window feeds a softmax over the languages.  The network is trained in numpy on a
bounded sample of labelled texts and then reads every window of every text.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import text_bytes
from sparkprep.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
BATCH_WINDOWS = 64
LEAST_STEPS = 200


@dataclass
class LanguageModel:
    languages: list[str]
    embedding: np.ndarray  # (256, EMBEDDING)
    filters: np.ndarray  # (max width * EMBEDDING, filters); zero beyond a filter's own width
    bias: np.ndarray
    weights: np.ndarray  # (filters, languages)
    offset: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes of every filter position, side by side."""
        wide, n = max(WIDTHS), windows.shape[1] - max(WIDTHS) + 1
        x = self.embedding[windows]
        return np.concatenate([x[:, k:k + n] for k in range(wide)], axis=2)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of (n, WINDOW) bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for lo in range(0, len(windows), BATCH_WINDOWS):
            patches = self._patches(windows[lo:lo + BATCH_WINDOWS])
            top = (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1).max(axis=1)
            out[lo:lo + BATCH_WINDOWS] = _softmax(np.maximum(top + self.bias, 0) @ self.weights + self.offset)
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows, the last one filled up with spaces, and the row of each."""
    count = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    first = offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    padded = np.append(data, np.full(WINDOW, 32, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[first] if len(row) else np.zeros((0, WINDOW), np.uint8)
    short = np.flatnonzero(first + WINDOW > offsets[row + 1])
    for i in short:
        windows[i, offsets[row[i] + 1] - first[i]:] = 32
    return windows, row


def fit(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.004, seed: int = 0) -> LanguageModel:
    """Train on labelled texts of any length with Adam; the same input gives the same network."""
    languages = sorted(set(labels))
    windows, row = windows_of(*text_bytes(pa.array(texts, pa.string())))
    target = np.array([languages.index(label) for label in labels], np.int64)[row]
    rng = np.random.default_rng(seed)
    size, wide = FILTERS * len(WIDTHS), max(WIDTHS)
    mask = np.repeat([[k < w for w in WIDTHS for _ in range(FILTERS)] for k in range(wide)], EMBEDDING, axis=0)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = LanguageModel(languages, normal(256, EMBEDDING, scale=1.0),
                          normal(wide * EMBEDDING, size, scale=0.2) * mask, np.zeros(size, np.float32),
                          normal(size, len(languages), scale=0.1), np.zeros(len(languages), np.float32))
    values = [model.embedding, model.filters, model.bias, model.weights, model.offset]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    # A small sample is read more often, so that the network always takes enough steps to settle.
    for _ in range(max(epochs, LEAST_STEPS * 2 * BATCH_WINDOWS // max(len(windows), 2 * BATCH_WINDOWS))):
        order = rng.permutation(len(windows))
        for lo in range(0, len(order), 2 * BATCH_WINDOWS):
            some = order[lo:lo + 2 * BATCH_WINDOWS]
            patches = model._patches(windows[some])
            response = (patches.reshape(-1, patches.shape[2]) @ model.filters).reshape(*patches.shape[:2], -1)
            at = response.argmax(axis=1)
            top = np.take_along_axis(response, at[:, None], 1)[:, 0] + model.bias
            hidden = np.maximum(top, 0)
            error = _softmax(hidden @ model.weights + model.offset)
            error[np.arange(len(some)), target[some]] -= 1
            error /= len(some)
            back = (error @ model.weights.T) * (top > 0)  # only the strongest position learns
            best = np.take_along_axis(patches, at[:, :, None], 1)  # (batch, filter, patch)
            to_patch = (back[:, :, None] * model.filters.T).reshape(-1, wide, EMBEDDING)
            embedding = np.zeros_like(model.embedding)
            np.add.at(embedding, windows[some][np.arange(len(some))[:, None, None], at[:, :, None] + np.arange(wide)]
                      .reshape(-1, wide), to_patch)
            slopes = [embedding, np.einsum("bfp,bf->pf", best, back) * mask, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 500,
          windows: int = 6, junk: bool = False) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language and ``windows`` windows of each text.

    With ``junk`` the network also learns to tell scrambled letters from all languages, and answers ``und`` there.
    Only these windows reach the driver.  Rows without text or language are left out; without any
    labelled row there is no model.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null and length(text) > 0")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    picks = F.array_distinct(F.array(*[(room * k / max(1, windows - 1)).cast("int") for k in range(windows)]))
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
                  .select("lang", "text", F.explode(picks).alias("at"))
                  .select("lang", F.expr(f"substring(text, at + 1, {WINDOW})").alias("text")).toPandas())
    sample = sample.sort_values(["lang", "text"])
    texts, langs = sample["text"].tolist(), sample["lang"].tolist()
    if junk:
        rng = random.Random(0)
        scrambled = ["".join(rng.sample(t, len(t))) for t in texts[::max(1, len(counts))]]
        texts, langs = texts + scrambled, langs + [UNKNOWN] * len(scrambled)
    return fit(texts, langs)


def identify(texts: pa.Array, model: LanguageModel | None) -> tuple[list[str], list[float]]:
    """Language and its mean probability over all windows of each text; ``und`` and 0 without letters."""
    readable = np.array([any(map(str.isalpha, text or "")) for text in (x.as_py() for x in texts)], bool)
    if model is None or not len(texts):
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    data, offsets = text_bytes(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for lo in range(0, len(texts), 256):
        hi = min(lo + 256, len(texts))
        cut, row = windows_of(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        np.add.at(total, row + lo, model.probabilities(cut))
    mean = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)
    best = mean.argmax(axis=1)
    return ([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, readable)],
            [min(1.0, float(m[b])) if ok else 0.0 for m, b, ok in zip(mean, best, readable)])


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with columns lang_pred and score appended; existing columns of these names are replaced.

    Null texts and texts without a letter get ``und`` with score 0; an empty table stays empty.
    """
    kept = docs.drop("lang_pred", "score")
    schema = kept.schema.jsonValue()
    for name, kind in (("lang_pred", "string"), ("score", "double")):
        schema["fields"].append({"name": name, "type": kind, "nullable": True, "metadata": {}})
    schema = type(kept.schema).fromJson(schema)

    def run(batches):
        for batch in batches:
            lang, score = identify(batch[text_col], model)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=schema.names)

    return kept.mapInArrow(run, schema)


def held_out(id_col: str) -> F.Column:
    """Whether a document belongs to the third that never trains a model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a network trained on two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
