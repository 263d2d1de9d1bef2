"""Spelling variants against a comparison of all pairs; the words are made up here."""

import random
from collections import Counter

from sparkprep.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def expected(counts):
    out = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit(w, v)]
        top = min(near, default=(0, None))
        out[w] = (top[1] if near and -top[0] >= 5 * n else None, n, len(near), -top[0] if near and -top[0] >= 5 * n else None)
    return out


def test_variants_match_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 8))) for _ in range(250)]
    words += ["aaaaaa", "aaaaaaa", "a" * 3000, "a" * 2999, "kitchen", "kitchn", "kitchens", "Kitchen"]
    texts = [" ".join([w] * (5 * rng.choice([1, 1, 2, 6, 40]))) for w in words]
    texts += ["kitchen, 7kitchen×" * 900, None, "", "short ones", "seldom seldom", "日本語 kitchen"]
    counts = Counter(w for t in texts if t for w in __import__("re").findall(spelling.LETTERS, t.replace("K", "k")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = spelling.spelling_variants(df).collect()
    want = expected(counts)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in rows} == want
    assert any(f for f, *_ in want.values())
    for r in rows:
        root = r.word
        while want[root][0]:
            root = want[root][0]
        assert r.root == root


def test_pivots_never_overlap_and_cost_least():
    rng = random.Random(4)
    for _ in range(500):
        ranks = [rng.randrange(9) for _ in range(rng.randint(3, 12))]
        prefix, (i, j), last = spelling.choose_pivots(ranks)
        assert j - i >= 2 and {i, j} <= set(prefix) and all((r <= last) == (k in prefix) for k, r in enumerate(ranks))
        assert ranks[i] + ranks[j] == min(ranks[a] + ranks[b] for a in prefix for b in prefix if b - a >= 2)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
