"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage gets what the one before has kept, written as Parquet and read again, so a run that loses
executors repeats one stage's tasks at most.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import bpe, jaccard_join, language, secret_scan, tiling
from sparkprep.llm.workers import returns_memory
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import read_table, write_table

SECRET_ROWS = 1_000  # texts unpacked at a time
# Of 3,358 labelled documents that trained no network, 2 reach this score, and 94% of them with their letters scrambled.
SURELY_JUNK = 0.9


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letter (null and empty ones too) or that the network takes for scrambled letters.

    Without any labelled document, and so for an empty table, all stay.
    """
    model = language.train(docs, junk=True)
    if model is None:
        return docs

    @returns_memory
    def keep(batches):
        bpe.forget_codec()  # workers outlive a run, and the next stages need the room
        for batch in batches:
            found = zip(*language.identify(batch["text"], model))
            yield batch.filter(pa.array([lang != language.UNKNOWN or 0 < score < SURELY_JUNK for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of documents that share 80% of their five-word shingles.

    Null and empty texts are copies of nothing.
    """
    groups = jaccard_join.similar_groups(docs)
    copies = write_table(groups.where("doc_id != component_id").select("doc_id"), scratch_dir(spark, "copies"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table; an empty one drops none, and null texts stay."""
    found = tiling.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = write_table(found.select("doc_id").distinct(), scratch_dir(spark, "leaks"))
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; n_chars follows the new text.  Null texts stay null."""
    @returns_memory
    def redact(batches):
        for batch in (b.slice(lo, SECRET_ROWS) for b in batches for lo in range(0, len(b), SECRET_ROWS)):
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), secret_scan.redact_secrets(batch["text"]))

    clean = docs.mapInArrow(redact, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, none for null and empty texts."""
    return bpe.encode_texts(docs, bpe.tokenizer_definition(), keep_ids=True)


STAGES = [
    ("language identification", keep_readable),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_dir(spark, "corpus"))
    return docs
