"""Vector codes against plain k-means on whole numbers; the vectors are made up here, odd ones included."""

import numpy as np

from sparkprep.llm import vector_codes


def plain(vectors, parts, entries, rounds):
    whole = np.floor(1024 * np.asarray(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((whole.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        near = apart.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in np.unique(near[p]):
                    books[p, e] = whole[near[p] == e, p].sum(0) // (near[p] == e).sum()
    return ["".join(f"{e:02x}" for e in row) for row in near.T.tolist()], apart.min(2).sum(0), books


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 12)) / 4
    vectors = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 12)) * .05
    vectors[100:180] = vectors[7]  # copies, and so equal entries
    rows = [(i, v, i % 3) for i, v in enumerate(vectors.tolist())]
    odd = [(-5, None, 1), (-4, [], 1), (-3, [None] * 12, 1), (-2, [float("nan")] * 12, 1), (-1, [float("inf")] * 12, 1), (9000, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code int").repartition(5)
    codes, books = vector_codes.compress_vectors(df, "vec_id", "embedding", parts=3, entries=64)
    want, error, want_books = plain(vectors, 3, 64, 4)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert (books == want_books).all()
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(want, error.tolist()))}


def test_bounds_spare_most_searches():
    rng = np.random.default_rng(6)
    part = rng.integers(-300, 300, (4000, 8))
    book = part[:100].copy()
    near = vector_codes.search_all(part, book, 16)
    new = book + rng.integers(-3, 4, book.shape)
    found = vector_codes.search_near(part, new, np.sqrt(((new - book) ** 2).sum(1)), near)
    truth = ((part[:, None] - new) ** 2).sum(2)
    assert (found.entries[:, 0] == truth.argmin(1)).all()
    assert (found.bounds[:, 1:-1] <= np.sqrt(np.take_along_axis(truth, found.entries[:, 1:], 1))).all()
    assert (found.reach < 16).mean() > 0.9


def test_few_vectors_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema), "vec_id", "embedding")
    assert codes.count() == 0 and books.size == 0
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([(2, [.5] * 6), (1, [9e9] * 6)], schema), "vec_id", "embedding")
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: ("00000000", 0), 2: ("01010100", 0)}  # the last part is all zeros
