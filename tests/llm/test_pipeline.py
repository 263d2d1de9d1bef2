"""The corpus pipeline on made-up documents: each stage's decision takes effect and clean text stays."""

import random

from sparkprep.sources.tables import write_table

import corpus_pipeline


def test_each_stage_takes_effect(spark, workdir):
    rng = random.Random(8)
    words = {"en": "the and of that with from this have they which".split(), "de": "der und die nicht mit von sich auch eine wird".split()}
    text = lambda lang, n=80: " ".join(rng.choice(words[lang]) + rng.choice(["", "er", "ing"]) + rng.choice("abcdefgh") for _ in range(n))
    leak = text("en", 30)
    rows = [(i, text(lang), lang, "src", 0) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, None, None, None, None), (51, "123 456", "en", "src", 7), (52, rows[3][1], "de", "src", 0),
             (53, rows[4][1] + " extra", None, "src", 0), (54, text("en") + " " + leak, "en", "src", 0),
             (55, text("en") + " password=correcthorse9", "en", "src", 0)]  # a made-up password
    junk = text("en")
    rows.append((56, "".join(rng.sample(junk, len(junk))), None, "src", 0))  # deliberately scrambled letters
    write_table(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
                f"{workdir}/documents.parquet")
    write_table(spark.createDataFrame([(1, leak)], "item_id long, text string"), f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, workdir), f"{workdir}/{name.replace(' ', '-')}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(kept[0]) == set(range(40)) | {52, 53, 54, 55}
    assert set(kept[1]) == set(range(40)) | {54, 55}
    assert set(kept[2]) == set(kept[3]) == set(range(40)) | {55}
    assert kept[3][55].text.endswith(" [secret]") and kept[3][55].n_chars == len(kept[3][55].text)
    assert all(kept[3][i].text == rows[i][1] for i in range(40))
    result = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in result.where("n_tokens = size(ids)").collect()} == set(kept[3])


def test_empty_tables(spark, workdir):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    write_table(empty, f"{workdir}/documents.parquet")
    write_table(spark.createDataFrame([], "item_id long, text string"), f"{workdir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
