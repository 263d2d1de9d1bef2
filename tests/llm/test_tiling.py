"""Benchmark passages in small texts: verbatim, reordered, partial, and none."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sparkprep.llm import tiling
from sparkprep.llm.words import text_bytes


def greedy(text, item, size):
    """Tiles by trying every pair of positions, longest first."""
    free_text, free_item, tiles = [True] * len(text), [True] * len(item), []
    while True:
        best = None
        for d in sorted(range(1 - len(item), len(text))):
            for i in range(len(text)):
                n = 0
                while i + n < len(text) and 0 <= i + n - d < len(item) and text[i + n] == item[i + n - d] \
                        and free_text[i + n] and free_item[i + n - d]:
                    n += 1
                if n >= size and (best is None or (-n, i, i - d) < best):
                    best = (-n, i, i - d)
        if best is None:
            return tiles
        n, i, j = -best[0], best[1], best[2]
        tiles.append((i, j, n))
        free_text[i:i + n] = free_item[j:j + n] = [False] * n


@pytest.mark.parametrize("seed", range(25))
def test_tiles_match_brute_force(seed):
    rng = random.Random(seed)
    item = rng.choices("abcd", k=rng.randint(0, 25))
    text = rng.choices("abcd", k=10) + item[10:] + rng.choices("ab", k=3) + item[:12]
    at = [(i, j) for i in range(len(text) - 2) for j in range(len(item) - 2) if text[i:i + 3] == item[j:j + 3]]
    got = tiling.tile(*np.array(at, int).reshape(-1, 2).T, size=3)
    assert got == greedy(text, item, 3)


def test_contaminated_texts(spark, monkeypatch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    one, two = rng.sample(words, 30), rng.sample(words, 30)
    noise = lambda n: rng.choices(words, k=n)
    docs = [(1, " ".join(noise(50) + one + noise(50))), (2, ". ".join(one[15:] + noise(9) + one[:15]).upper()),
            (3, " ".join(noise(20) + one[:15])), (4, " ".join(noise(300))), (5, None), (6, ""), (7, " ".join(two + one)),
            (8, " ".join(one * 200))]
    items = [(10, " ".join(one)), (20, " ".join(two)), (30, "w1 w2"), (40, None)]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {(1, 10), (2, 10), (7, 10), (7, 20), (8, 10)}
    found = lambda: {(r.doc_id, r.item_id) for r in tiling.find_contamination(frame, bench).collect()}
    assert found() == want
    monkeypatch.setattr(tiling, "BLOCK_BYTES", 100)
    assert found() == want
    assert tiling.find_contamination(frame, bench.limit(0)).count() == 0
    assert tiling.find_contamination(frame.limit(0), bench).count() == 0


def covered_items(text, items, min_coverage):
    """Items whose words are covered, by tiling every text with every item."""
    found = set()
    for i, item in enumerate(items):
        at = [(a, b) for a in range(len(text) - 4) for b in range(len(item) - 4) if text[a:a + 5] == item[b:b + 5]]
        tiles = tiling.tile(*np.array(at, int).reshape(-1, 2).T)
        if item and sum(n for _, _, n in tiles) >= min_coverage * len(item):
            found.add(i)
    return found


@pytest.mark.parametrize("min_coverage", [0.3, 0.8, 1.0])
def test_items_with_a_common_opening_match_brute_force(min_coverage):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    opening = rng.choices(words, k=16)
    items = [opening[rng.randint(0, 9):] + rng.choices(words, k=rng.randint(0, 12)) for _ in range(40)] + [["w1"], [], ["w2"] * 30]
    texts = [opening + rng.choices(words, k=5) + rng.choice(items)[rng.randint(0, 3):] + rng.choice(items) for _ in range(40)]
    texts += [["w2"] * 50, opening * 3]
    frame = pa.table({"item_id": range(len(items)), "text": [" ".join(i) for i in items]})
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": [" ".join(t) for t in texts]})
    got = next(iter(tiling._search(frame, min_coverage)([batch])))
    assert set(zip(got["doc_id"].to_pylist(), got["item_id"].to_pylist())) == {
        (d, i) for d, text in enumerate(texts) for i in covered_items(text, items, min_coverage)}


def test_a_common_opening_proposes_no_pairs():
    rng = random.Random(5)
    fresh = lambda k: [f"x{rng.randrange(10 ** 9)}" for _ in range(k)]
    opening = fresh(20)
    known = tiling.Benchmark(pa.array([" ".join(opening + fresh(10)) for _ in range(500)]), 0.8)
    words, row = tiling._words(*text_bytes(pa.array([" ".join(opening + fresh(50))])))
    at, seed = known.known_seeds(words, row)
    assert len(at) == 16 and not len(known.proposed[tiling._expand(known.proposed_first, seed)])
