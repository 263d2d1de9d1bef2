"""Shards of nearly equal bytes; the texts are made up here, odd ones included."""

from collections import defaultdict

from sparkprep.llm import histogram_sort


def placed(df, shards):
    held = defaultdict(list)
    for r in histogram_sort.shard_by_bytes(df, shards).collect():
        held[r.shard].append((r.slot, r.doc_id, r.text))
    return {s: sorted(rows) for s, rows in held.items()}


def size(text):
    return len((text or "").encode()) + 8


def test_bytes_are_near_equal_and_slots_have_no_gaps(spark):
    texts = [None, "", "é" * 700] + ["one page that a third of all rows repeats " * 3] * 700 + [f"page {i} " * (i % 97) for i in range(1500)]
    df = spark.createDataFrame([(i * 7 - 900, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, slot string")
    got = placed(df, 7)
    assert sorted(got) == list(range(7))
    assert sorted((i, t or "") for rows in got.values() for _, i, t in rows) == sorted((i * 7 - 900, t or "") for i, t in enumerate(texts))
    for rows in got.values():
        assert [slot for slot, _, _ in rows] == list(range(len(rows)))
    totals = [sum(size(t) for _, _, t in rows) for rows in got.values()]
    assert max(totals) - min(totals) <= max(map(size, texts)) + 0.002 * sum(totals) / 7
    homes = defaultdict(set)
    for s, rows in got.items():
        for _, _, t in rows:
            homes[t].add(s)
    assert sum(len(h) - 1 for h in homes.values()) <= 6  # a cut parts one group of equal texts at most


def test_repeated_ids_few_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert placed(spark.createDataFrame([], schema), 3) == {}
    got = placed(spark.createDataFrame([(None, "a"), (None, None), (5, "b" * 900), (5, "b" * 900)], schema), 3)
    assert sorted(t or "" for rows in got.values() for _, _, t in rows) == ["", "a", "b" * 900, "b" * 900]
    for rows in got.values():
        assert [r[0] for r in rows] == list(range(len(rows)))
