"""Language identification on held-out documents and on odd rows."""

from pyspark.sql import functions as F

from sparkprep.llm import language


def test_held_out_accuracy(spark, sf001):
    found = language.identify_document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    row = found.join(docs, "doc_id").where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.min("score").alias("low"),
        F.max("score").alias("high")).first()
    assert row.right > 0.95 and 0 <= row.low <= row.high <= 1


def test_odd_rows(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("", "de"), ("12 34 !! ½ ②", None),
             ("the " * 5000, "en"), ("der " * 5000, "de")]
    df = spark.createDataFrame([(i, t, lang, 9) for i, (t, lang) in enumerate(texts)],
                               "doc_id long, text string, lang string, score int")
    model = language.train(df)
    rows = {r.doc_id: r for r in language.predict(df, model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["en", "de", "und", "und", "und", "en", "de"]
    assert rows[2].score == 0 and rows[0].lang == "en"
    assert language.train(df.limit(0)) is None
    assert {r.lang_pred for r in language.predict(df, None).collect()} == {"und"}
