"""Near copies by the Jaccard similarity of word n-grams, with rare-first prefix filtering.

All n-grams have one global order, the rarest first.  Two sets that are similar enough must share an
n-gram among the first few of both, so only these prefixes are joined.  Length, positional and suffix
filters drop pairs that can't reach the threshold, and each remaining pair is verified once on its whole
texts.  Within a large group of near copies not every pair is formed: a first round compares each text
with the most typical one of its prefix groups, and a second round only pairs texts that are not connected
yet, which loses no connection.

The texts of a rare n-gram meet in one task.  Those of a common n-gram, such as a template's, are dealt over
many tasks by set size, place and component, so that only combinations which the filters allow meet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.components import connected_components
from sparkprep.llm.packing import bucket_count, pack, unpack
from sparkprep.llm.words import FOLDED_CODES, range_fingerprints, shingle_set, slices, text_bytes, word_bounds
from sparkprep.llm.workers import return_memory, returns_memory
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import read_table, write_table

COUNTER_BITS = 20
COUNTER_BLOCKS = 16
SLICE_BYTES = 1 << 20
SCATTER_ROWS = 2_500
BUCKET_BYTES = 16 << 20  # of text; a tenth of that in prefix n-grams
PAIR_ROWS = 1 << 20  # pairs that a task holds before it passes them on
COMMON = 10_000  # texts of one n-gram that may meet in one task
BLOCK = 1_000
SIZE_STEPS = 8
POSTING = ("token", "doc_id", "size", "place", "rank", "component")


def shingle_sets(column: pa.Array, words: int):
    """(row, ascending distinct n-grams) of every text; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets, SLICE_BYTES):
        text = data[offsets[lo]:offsets[hi]]
        starts, ends, first = word_bounds(text, offsets[lo:hi + 1] - offsets[lo])
        prints = range_fingerprints(text, starts, ends, FOLDED_CODES)
        for i in range(hi - lo):
            yield lo + i, shingle_set(prints[first[i]:first[i + 1]], words)


def ngram_counters(texts: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur in all texts, added up in 2^20 counters by fingerprint.

    The table has a fixed size whatever the input.  N-grams that share a counter get a common place in the
    order, which costs some speed and no result.
    """
    @returns_memory
    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, grams in shingle_sets(batch["text"], words):
                np.add.at(total, grams >> np.uint64(64 - COUNTER_BITS), 1)
        for block, part in enumerate(np.split(total, COUNTER_BLOCKS)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pack(pa.table({"n": part}))])], ["block", "payload"])

    def add(table):
        total = sum(unpack(p.as_py())["n"].to_numpy() for p in table["payload"])
        return pa.table({"block": table["block"][:1], "payload": pa.array([pack(pa.table({"n": total}))], pa.binary())})

    schema = "block long, payload binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for row in rows:
        np.split(total, COUNTER_BLOCKS)[row.block][:] = unpack(row.payload)["n"].to_numpy()
    return np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)


def signatures(texts: DataFrame, words: int, similar: tuple[int, int], counters: np.ndarray,
               common: int) -> DataFrame:
    """Per text: set size, digest of the set, prefix n-grams in global order (first those counted up to
    ``common`` times, then the others), how typical the text is, and how many of its n-grams fall in each of
    16 ranges (two packed numbers, for the suffix filter)."""
    part, whole = similar

    @returns_memory
    def sign(batches):
        for batch in batches:
            out = []
            for _, grams in shingle_sets(batch["text"], words):
                n = len(grams)
                counts = counters[grams >> np.uint64(64 - COUNTER_BITS)]
                order = np.argsort(counts, kind="stable")[:n - (-(-part * n // whole)) + 1] if n else []
                ranges = np.minimum(np.bincount((grams >> np.uint64(56)).astype(np.int64) & 15, minlength=16), 255)
                low, high = np.frombuffer(ranges.astype(np.uint8).tobytes(), np.int64)
                prefix, rare = grams[order].view(np.int64), np.count_nonzero(counts[order] <= common)
                out.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), prefix[:rare], prefix[rare:],
                            int(-16 * np.log2(1 + counts[order]).mean()) if n else 0, int(low), int(high)))
            columns = list(zip(*out)) or [[]] * 7
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "size", "digest", "prefix", "common", "rank", "low", "high"])

    return texts.mapInArrow(sign, "doc_id long, size long, digest binary, prefix array<long>,"
                                  " common array<long>, rank long, low long, high long")


def _required(a: np.ndarray, b: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """Shared n-grams that sets of these sizes need."""
    return -(-similar[0] * (a + b) // (similar[0] + similar[1]))


def _may_link(size, place, i, j, similar) -> np.ndarray:
    """Length and positional filter for postings i and j of one n-gram."""
    short, long = np.minimum(size[i], size[j]), np.maximum(size[i], size[j])
    return (similar[1] * short >= similar[0] * long) & \
        (np.minimum(size[i] - place[i], size[j] - place[j]) >= _required(size[i], size[j], similar))


def _pair_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def compare(found: pa.Table, similar: tuple[int, int], connect: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of postings of one n-gram that may link, as ``prefix_pairs`` describes, about PAIR_ROWS at a time."""
    token, doc, size, place, rank, component = [found[n].to_numpy() for n in POSTING]
    order = np.lexsort((doc, rank, token))
    order = order[np.append(False, token[order][1:] == token[order][:-1]) | np.append(token[order][1:] == token[order][:-1], False)]
    token, doc, size, place, component = [x[order] for x in (token, doc, size, place, component)]
    head = np.flatnonzero(np.append(True, token[1:] != token[:-1])[:len(token)])
    count = np.diff(np.append(head, len(token)))

    def combinations():
        if connect:
            yield np.repeat(head, count), np.arange(len(token))
        elif len(head):
            open_groups = np.minimum.reduceat(component, head) != np.maximum.reduceat(component, head)
            rest = np.flatnonzero(np.repeat(open_groups, count) & (np.arange(len(token)) != np.repeat(head, count)))
            # Of two similar sets, the smaller one has the n-gram early enough for a partner of its own size.
            early = size[rest] - place[rest] >= _required(size[rest], size[rest], similar)
            order = np.lexsort((~early, token[rest]))
            rest, at, step = rest[order], np.flatnonzero(early[order]), 1
            while len(at):  # postings that lie ``step`` apart in one group
                at = at[at + step < len(rest)]
                at = at[token[rest[at]] == token[rest[at + step]]]
                yield rest[at], rest[at + step]
                step += 1

    kept, held = [np.zeros((0, 2), np.int64)], 0
    for i, j in combinations():
        ok = (doc[i] != doc[j]) & _may_link(size, place, i, j, similar)
        if not connect:
            ok &= component[i] != component[j]
        kept.append(np.stack([np.minimum(doc[i], doc[j])[ok], np.maximum(doc[i], doc[j])[ok]], axis=1))
        held += len(kept[-1])
        if held >= PAIR_ROWS:
            yield _pair_batch(kept)
            kept, held = kept[:1], 0
    yield _pair_batch(kept)


def prefix_pairs(rows: DataFrame, similar: tuple[int, int], buckets: int, connect: bool) -> DataFrame:
    """Candidate pairs (a < b) of texts that share a rare prefix n-gram.

    With ``connect``, each text is paired with the most typical text of its group; otherwise all others
    whose components differ are paired.
    """
    @returns_memory
    def scatter(batches):
        for batch in (b.slice(lo, SCATTER_ROWS) for b in batches for lo in range(0, len(b), SCATTER_ROWS)):
            lists = batch["prefix"]
            token = lists.flatten().to_numpy(zero_copy_only=False)
            count = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            if not len(token):
                continue
            row = np.repeat(np.arange(len(count)), count)
            key = (token.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
            order = np.lexsort((token, key))
            edge = np.searchsorted(key[order], np.arange(buckets + 1))
            column = lambda name: batch[name].to_numpy(zero_copy_only=False)[row[order]]
            table = pa.table({"token": token[order], "place": (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))[order],
                              **{n: column(n) for n in ("doc_id", "size", "rank", "component")}})
            filled = [b for b in range(buckets) if edge[b] < edge[b + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int64()),
                 pa.array([pack(table.slice(edge[b], edge[b + 1] - edge[b])) for b in filled], pa.binary())], ["bucket", "payload"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()  # of the bucket before
        found = pa.concat_tables([unpack(p.as_py()) for batch in batches for p in batch["payload"]])
        yield from compare(found, similar, connect)

    packed = rows.select("doc_id", "size", "rank", "component", "prefix").mapInArrow(scatter, "bucket long, payload binary")
    return packed.groupBy("bucket").applyInArrow(meet, "a long, b long").distinct()


def common_pairs(rows: DataFrame, similar: tuple[int, int], folder: str, connect: bool) -> DataFrame:
    """Candidate pairs as of ``prefix_pairs``, of texts that share a common prefix n-gram.

    A text meets only smaller ones (or equally large ones) of the sizes that the length and positional
    filters allow it, and of other components.  Many texts that meet are dealt over several tasks.
    """
    part, whole = similar
    spots = rows.select("doc_id", "size", "rank", "component", F.size("prefix").alias("before"),
                        F.posexplode("common").alias("at", "token")).withColumn("place", F.col("before") + F.col("at"))
    spots = write_table(spots.drop("before", "at"), f"{folder}/spots")
    room = F.col("size") - F.col("place")
    pair = F.least("doc_id", "other_id").alias("a"), F.greatest("doc_id", "other_id").alias("b")
    fits = (part * (F.col("size") + F.col("other_size")) <= (part + whole) * F.least(room, "other_room")) & \
        (part * F.greatest("size", "other_size") <= whole * F.least("size", "other_size"))
    other = F.col("doc_id").alias("other_id"), F.col("size").alias("other_size"), room.alias("other_room")
    if connect:
        heads = spots.groupBy("token").agg(F.min(F.struct("rank", "doc_id", "size", "place")).alias("head")) \
                     .select("token", "head.*").select("token", *other)
        return spots.join(heads, "token").where(fits & (F.col("doc_id") != F.col("other_id"))).select(*pair).distinct()

    def band(size: Column) -> Column:
        return F.floor(F.log(size) * (SIZE_STEPS / max(math.log(whole / part), 0.01)))

    # Components with many texts of an n-gram are kept apart from themselves; "" stands for all small ones.
    name = F.col("component").cast("string")
    large = (spots.groupBy("token", name.alias("name")).count().where(F.col("count") >= BLOCK)
                  .groupBy("token").agg(F.collect_list("name").alias("large")))
    spots = spots.join(large, "token", "left").withColumn("large", F.coalesce("large", F.array().cast("array<string>")))
    smaller = spots.where(2 * part * F.col("size") <= (part + whole) * room).select(
        "token", band(F.col("size")).alias("band"), F.col("component").alias("other_component"), *other,
        F.explode(F.concat(F.array(F.lit("")), F.array_remove("large", name))).alias("group"))
    smaller = write_table(smaller, f"{folder}/smaller")
    least = F.ceil(part * F.col("size") / whole)
    most = F.least("size", F.floor((part + whole) * room / part) - F.col("size"))
    larger = spots.where(least <= most).select(
        "token", "doc_id", "size", "place", "component", F.explode(F.sequence(band(least), band(most))).alias("band"),
        F.when(F.array_contains("large", name), name).otherwise("").alias("group"))
    meeting = ["token", "band", "group"]
    blocks = smaller.groupBy(meeting).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    larger = larger.join(blocks, meeting).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    smaller = smaller.join(blocks, meeting).withColumn("block", F.pmod(F.xxhash64("other_id"), "blocks"))
    first = (F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other_id") < F.col("doc_id")))
    return (larger.drop("blocks").join(smaller.drop("blocks"), [*meeting, "block"])
                  .where(first & fits & (F.col("component") != F.col("other_component"))).select(*pair).distinct())


def _suffix_filter(pairs: DataFrame, slim: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Drop pairs whose n-grams are spread over the 16 ranges too differently."""
    side = lambda s: slim.select(F.col("doc_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "low", "high")])
    byte = lambda c, k: F.shiftrightunsigned(c, 8 * k).bitwiseAND(F.lit(255))
    apart = sum(F.abs(byte(f"{c}_a", k) - byte(f"{c}_b", k)) for c in ("low", "high") for k in range(8))
    total = F.col("size_a") + F.col("size_b")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
                 .where((total - apart) * (similar[0] + similar[1]) >= 2 * similar[0] * total).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, words: int, similar: tuple[int, int]) -> DataFrame:
    """Pairs whose whole texts are similar enough."""
    @returns_memory
    def verify(batches):
        for batch in batches:
            ok = []
            for (_, x), (_, y) in zip(shingle_sets(batch["text_a"], words), shingle_sets(batch["text_b"], words)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(similar[1] * shared >= similar[0] * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.mapInArrow(verify, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                   similar: tuple[int, int] = (80, 100), common: int = COMMON) -> DataFrame:
    """Groups of texts connected by a Jaccard similarity of at least ``similar`` (a fraction).

    Returns per document: doc_id, n_shingles and component_id, the smallest id it is connected with.  A text
    with fewer words than an n-gram has one shingle; null, empty and blank texts have none and stay alone.
    Texts that share an n-gram counted more than ``common`` times are compared in several tasks; the result is
    the same for any number.  Ids are unique integers.  An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    buckets = bucket_count(texts, "text", BUCKET_BYTES)
    scratch = scratch_dir(spark, "similar-texts")
    counters = ngram_counters(texts, words)
    signed = write_table(signatures(texts, words, similar, counters, common), f"{scratch}/signatures")
    slim = signed.select("doc_id", "size", "low", "high")
    # Equal sets are one group from the start; its smallest id stands for all.
    equal = (signed.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"))
    copies = signed.select("doc_id", "digest").join(equal, "digest").where("doc_id != first") \
                   .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    copies = write_table(copies, f"{scratch}/copies")
    rows = signed.join(copies, signed["doc_id"] == copies["a"], "left_anti").where("size > 0")

    def candidates(rows: DataFrame, connect: bool) -> DataFrame:
        pairs = prefix_pairs(rows, similar, buckets, connect)
        if counters.max() > common:
            pairs = pairs.unionAll(common_pairs(rows, similar, f"{scratch}/common-{1 if connect else 2}", connect)).distinct()
        return pairs

    near = candidates(rows.withColumn("component", F.lit(0).cast("long")), connect=True)
    near = write_table(_suffix_filter(near, slim, similar), f"{scratch}/pairs-1")
    links = write_table(_verified(near, texts, words, similar), f"{scratch}/links-1")
    found = connected_components(links)
    rows = rows.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
               .withColumn("component", F.coalesce("component", "doc_id"))
    rest = candidates(rows, connect=False)
    rest = write_table(_suffix_filter(rest, slim, similar), f"{scratch}/pairs-2")
    # Written first: checked and contracted in one stage, every task would need two Python workers.
    more = write_table(_verified(rest, texts, words, similar), f"{scratch}/links-2")
    links = links.unionAll(more).unionAll(copies)
    return (slim.join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
                .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=4, similar=(85, 100))
