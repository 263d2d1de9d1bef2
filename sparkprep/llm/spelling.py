"""Spelling variants of frequent words: each word's more frequent neighbour at one edit.

One edit can spoil only one of two letter pairs that don't overlap.  So each word picks two such pairs, its
pivots, among its rarest pairs, and a neighbour must hold one of them among its own rarest pairs, with the same
letters on one side and in a place that one edit allows.  Words that meet this way are compared exactly.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.llm.workers import returns_memory
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import write_table

LETTERS = "[A-Za-zÀ-ÿ]+"
CONTEXT = 8  # letters on a pivot's unchanged side that take part in the join


def count_words(docs: DataFrame, text_col: str, least_letters: int, least_count: int) -> DataFrame:
    """Rows (word, n) of the runs of letters in all texts; only A-Z are lower-cased."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = words.where(F.length("word") >= least_letters)
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the letter pair that starts at every letter of the joined words, and where each word starts."""
    letters = np.frombuffer("\n".join([*words, ""]).encode("latin-1"), np.uint8).astype(np.int64)
    starts = np.append(0, np.flatnonzero(letters == 10) + 1)
    return letters[:-1] * 256 + letters[1:], starts


def pair_ranks(words: DataFrame) -> np.ndarray:
    """Rank of every letter pair, the rarest first; there are 90 letters, so 8,100 pairs at most."""
    @returns_memory
    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch["word"].to_pylist())[0], minlength=1 << 16)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["pair", "n"])

    counts = words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    ranks = np.zeros(1 << 16, np.int64)
    for rank, row in enumerate(sorted(counts.collect(), key=lambda r: (r.n, r.pair))):
        ranks[row.pair] = rank
    return ranks


def choose_pivots(ranks: list[int]) -> tuple[list[int], tuple[int, int], int]:
    """Prefix, pivots and largest prefix rank of a word, given the rank of the pair at each of its letters.

    Three pairs always hold two that don't overlap, so the prefix is the three rarest, with all others of the
    third's rank.  The pivots are the two with the smallest sum of ranks that don't overlap:
    going from left to right, each pair is joined with the rarest one that ends before it.
    """
    last = sorted(ranks)[2]
    prefix = [i for i, r in enumerate(ranks) if r <= last]
    best, rarest, waiting = None, None, 0
    for j in prefix:
        while prefix[waiting] <= j - 2:
            i = prefix[waiting]
            if rarest is None or ranks[i] < ranks[rarest]:
                rarest = i
            waiting += 1
        if rarest is not None and (best is None or ranks[rarest] + ranks[j] < best[0]):
            best = ranks[rarest] + ranks[j], rarest, j
    return prefix, best[1:], last


def _sides(word: str, i: int) -> tuple[tuple[int, str], tuple[int, str]]:
    """Place and letters that stay the same if the edit is right of the pair at i, and if it is left of it."""
    return (i + 1, word[max(0, i + 2 - CONTEXT):i + 2]), (i - len(word), word[i:i + CONTEXT])


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, other), both ways, of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words of at least four letters in its column word.
    """
    ranks = pair_ranks(words)
    schema = "word string, size int, place int, letters string, last int"

    def grams(pivots: bool):
        @returns_memory
        def run(batches):
            for batch in batches:
                listed, out = batch["word"].to_pylist(), []
                pairs, starts = _pairs(listed)
                held = ranks[pairs].tolist()
                for word, at in zip(listed, starts.tolist()):
                    prefix, chosen, last = choose_pivots(held[at:at + len(word) - 1])
                    for i in chosen if pivots else prefix:
                        for place, letters in _sides(word, i):
                            # A pivot looks for words of its own length, one letter less and one more.
                            for size in range(len(word) - pivots, len(word) + pivots + 1):
                                out.append((word, size, place, letters, last))
                cols = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, KINDS)], ["word", "size", "place", "letters", "last"])
        return words.select("word").mapInArrow(run, schema)

    a, b = grams(True).alias("a"), grams(False).alias("b")
    met = a.join(b, ["size", "place", "letters"]).where("a.last <= b.last and a.word != b.word")
    near = met.where(F.levenshtein("a.word", "b.word", 1) == 1).select(F.col("a.word"), F.col("b.word").alias("other"))
    return near.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p")) \
               .select("p.*").distinct()


KINDS = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32()]


def follow_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the last word reached from each by its form; ``forms`` has rows (word, form).

    Every round doubles the steps taken, so a few rounds do for chains of any length.
    """
    spark = forms.sparkSession
    roots = write_table(forms.select("word", F.col("form").alias("root")), scratch_dir(spark, "roots"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(onward, "root", "left")
        moved = write_table(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            scratch_dir(spark, "roots"))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Every frequent word with its usual form, if it has one.

    Returns word, form, root, n, n_near and form_n.  Words are runs of Latin letters, A-Z lower-cased, of at
    least ``least_letters`` (four or more) that occur ``least_count`` times.  ``form`` is the most frequent word
    at one edit (the first in code-point order among equals), if it is ``times`` as frequent, else null; ``root``
    is the last word that forms lead to, or the word itself.  Null and empty texts have no words; other columns are not read.
    """
    words = write_table(count_words(docs, text_col, least_letters, least_count), scratch_dir(docs.sparkSession, "words"))
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    usual = near_words(words).join(others, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
    found = words.join(usual, "word", "left")
    is_form = -F.col("top.less") >= times * F.col("n")
    found = write_table(found.select("word", F.when(is_form, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(is_form, -F.col("top.less")).alias("form_n")), scratch_dir(docs.sparkSession, "forms"))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
