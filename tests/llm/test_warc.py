"""Archives written and read back; the merge against sorting."""

import hashlib
import random

from sparkprep.llm import warc


def test_loser_tree_merges_like_sorting():
    rng = random.Random(4)
    for k in (0, 1, 2, 3, 7, 20):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 30))) for _ in range(k)]
        assert list(warc.LoserTree(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_round_trip(spark, workdir):
    long, rng = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9, random.Random(5)
    pages = [(7, "http://www.B.example.com/x?q=1", long), (3, "https://a.example.com/", long), (5, None, None),
             (4, "http://a.example.com", ""), (9, "http://[bad", "short"), (8, "x\r\ny", "short"), (11, "", long)]
    pages += [(100 + i, f"http://h{rng.randint(0, 5)}.example.org/{i % 3}", "z" * 50 * (i % 4)) for i in range(60)]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(df.repartition(5), f"{workdir}/warc")
    rows = warc.index_archives(spark, f"{workdir}/warc", f"{workdir}/runs").collect()
    first = {}
    for i, _, html in sorted(pages):
        first.setdefault(html, i)
    want = {}
    for i, _, html in pages:
        raw = (html or "").encode()
        again = len(raw) >= 100 and first[html] != i
        want[i] = (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", first[html] if again else None)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys) and len(keys) == len(pages)
    assert next(r.url_key for r in rows if r.page_id == 7) == "com,example,b)/x?q=1"


def test_no_pages(spark, workdir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/warc")
    assert warc.index_archives(spark, f"{workdir}/warc", f"{workdir}/runs").count() == 0


def test_history_of_a_page_is_in_order_of_time(spark, workdir):
    times = {1: "2024-05-01T10:00:00.5Z", 2: "2024-05-01T10:00:00Z", 3: "2023-01-01T00:00:00+02:00", 4: None, 5: "2024-05-01T09:59:59Z"}
    pages = spark.createDataFrame([(i, "http://a.example.com/", "same " * 30, t) for i, t in times.items()],
                                  "page_id long, url string, html string, seen string")
    warc.write_archives(pages.repartition(3), f"{workdir}/warc", time_col="seen")
    rows = warc.index_archives(spark, f"{workdir}/warc", f"{workdir}/runs").collect()
    assert [r.page_id for r in rows] == [3, 4, 5, 2, 1]
    assert rows[0].captured_at == "2022-12-31T22:00:00.000000Z" and rows[1].captured_at == "2024-01-01T00:00:00.000000Z"
    assert [r.refers_to for r in rows] == [None, 3, 3, 3, 3]
