"""Groups of similar texts against all pairs, on small corpora built here."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sparkprep.llm import components, jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, n, part):
    sets = {}
    for i, text in docs:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root = {i: i for i in sets}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("seed,words,part,common", [(1, 4, 85, 10_000), (2, 5, 80, 10_000), (1, 4, 85, 0), (2, 5, 80, 12)])
def test_groups_match_all_pairs(spark, monkeypatch, seed, words, part, common):
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(60)] + ["É", "ß"]
    base = [rng.choices(vocab, k=rng.choice([3, 8, 40, 120])) for _ in range(12)]
    docs = []
    for i in range(260):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
            text[rng.randrange(len(text))] = rng.choice(vocab)
        docs.append((i * 13 % 263, rng.choice([" ", "\n"]).join(text) if rng.random() < .8 else " ".join(text).upper()))
    docs += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "One"), (305, "x " * 5000), (306, "x " * 30)]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, component long").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_groups(df, words=words, similar=(part, 100), common=common).collect()}
    assert got == brute_force(docs, words, part)


def template_texts(n):
    """Texts of 300 words that share a template and are just too different to be similar."""
    template = [f"t{i}" for i in range(270)]
    return [(i, " ".join([f"own{i}x{k}" for k in range(30)] + template)) for i in range(n)]


def test_comparing_texts_of_one_template_holds_few_pairs():
    texts, shared = 2000, 10
    each = np.repeat(np.arange(texts), shared)
    found = pa.table({"token": np.tile(np.arange(shared), texts), "doc_id": each, "size": np.full(len(each), 300),
                      "place": np.tile(np.arange(30, 30 + shared), texts), "rank": np.zeros(len(each), np.int64), "component": each})
    tracemalloc.start()
    pairs = sum(len(b) for b in jaccard_join.compare(found, (85, 100), connect=False))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 0 and peak < 20 << 20  # all pairs at once take over 300 MB


def test_common_ngrams_of_a_template_are_not_paired(spark):
    docs = spark.createDataFrame(template_texts(400), "doc_id long, text string")
    got = jaccard_join.similar_groups(docs, words=4, similar=(85, 100), common=50).collect()
    assert len(got) == 400 and all(r.doc_id == r.component_id for r in got)


def test_no_documents(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_LINKS", 7)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (160, 3)]
    random.Random(3).shuffle(links)
    df = spark.createDataFrame(links, "a long, b long").repartition(6)
    got = {r.id: r.component for r in components.connected_components(df).collect()}
    assert got == {**{i: 3 for i in range(100, 161)}, **{i: 500 for i in range(501, 560)}}
    ids, root = components.local_roots(np.array([5, 1, 9]), np.array([1, 0, 8]))
    assert dict(zip(ids.tolist(), root.tolist())) == {0: 0, 1: 0, 5: 0, 8: 8, 9: 8}
