"""Passage and substring removal against direct computations on small corpora."""

import hashlib
import random
import re

import numpy as np
import pytest

from sparkprep.llm import repeated_bytes, repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed=3, n=60):
    """Made-up documents with shared passages, copies, odd spaces, runs and empty texts."""
    rng = random.Random(seed)
    vocab = ["ab", "Cé", "d", "efg", "日本", "h-i", "jkl,", "m"]
    shared = [" ".join(rng.choices(vocab, k=40)) for _ in range(4)]
    docs = []
    for i in range(n):
        parts = [" ".join(rng.choices(vocab, k=rng.randint(0, 50)))]
        if rng.random() < 0.5:
            parts.insert(rng.randint(0, 1), rng.choice(shared)[rng.randint(0, 20):])
        docs.append((i * 7 % 61, (rng.choice([" ", "\n", "\t  "])).join(parts)))
    docs += [(100, None), (101, ""), (102, "a" * 700), (103, "a" * 650 + "b"), (104, docs[0][1]),
             (105, "x " * 400), (106, "x\n" * 30), (107, "\x00" * 150), (108, "\x00" * 150)]
    return docs


def words_left(docs, window):
    owners = {}
    parsed = {i: WORD.findall(t or "") for i, t in docs}
    for i, w in parsed.items():
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            owners[key] = min(owners.get(key, i), i)
    out = {}
    for i, w in parsed.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if owners[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return out


@pytest.mark.parametrize("common", [repeated_words.COMMON, 5])
def test_repeated_passages_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_words, "COMMON", common)
    docs = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for window in (13, 5):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
               for r in repeated_words.dedupe_passages(df, window=window).collect()}
        assert got == words_left(docs, window)


def test_windows_at_the_edge_of_a_common_passage_spread():
    rng = np.random.default_rng(0)
    passage, n = rng.integers(0, 1 << 63, 40, dtype=np.uint64), 300
    words = np.concatenate([np.concatenate([rng.integers(0, 1 << 63, 20, dtype=np.uint64), passage]) for _ in range(n)])
    row = np.repeat(np.arange(n), 60)
    common = np.zeros(1 << repeated_words.CELL_BITS, bool)

    def contexts():
        """Most different strings that one minimiser gets."""
        found = {}
        for a, b, m in zip(*repeated_words.super_kmers(words, row, 13, common)):
            found.setdefault(int(m), set()).add(words[a:b + 13].tobytes())
        return max(map(len, found.values()))

    before = contexts()
    common[repeated_words.ngrams(passage, 3) >> np.uint64(64 - repeated_words.CELL_BITS)] = True
    assert before > n / 2 and contexts() < n / 10


def test_repeated_passages_of_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, first long, bucket string")
    assert repeated_words.dedupe_passages(df).count() == 0


def bytes_left(docs, width):
    seen, out = set(), {}
    for i, t in sorted(docs):
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - width + 1):
            if raw[k:k + width] in seen:
                gone.update(range(k, k + width))
            seen.add(raw[k:k + width])
        runs = sum(k - 1 not in gone for k in gone)
        left = bytes(b for k, b in enumerate(raw) if k not in gone)
        out[i] = (len(raw), len(gone), runs, hashlib.sha256(left).hexdigest())
    return out


def test_repeated_substrings_match_brute_force(spark, monkeypatch):
    docs = corpus(seed=5)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for width in (100, 30, 17, 200, 250):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
               for r in repeated_bytes.dedupe_substrings(df, width=width).collect()}
        assert got == bytes_left(docs, width)


def test_phrases_do_not_depend_on_where_a_batch_is_cut():
    text = np.frombuffer(("abcabd" * 60 + "xyz" * 50 + "q" * 200).encode(), np.uint8)
    offsets = np.array([0, 300, len(text)])
    starts = lambda *cuts: sorted(
        (int(o), int(a - d)) for lo, hi in zip(cuts, cuts[1:])
        for o, a, f, n in zip(*repeated_bytes.phrases(text, offsets, lo, hi, 100)[:4])
        for d in range(n, f + 1))
    whole = starts(0, len(text))
    assert whole == starts(0, 211, len(text)) and len(whole) == 201 + len(text) - 399
