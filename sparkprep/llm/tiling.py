"""Benchmark passages inside training texts, by greedy string tiling.

Runs of five words that a text shares with a benchmark item are the seeds.  From them the longest match
is marked first, then the longest among the words still free, and so on; the tiles may lie in any order,
so passages whose sentences were moved are found too.  A text is contaminated by an item when its tiles
cover enough of the item's words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import (FOLDED_CODES, IN_PLAIN_WORD, ngrams, range_fingerprints, slices, text_bytes,
                                 word_bounds)
from sparkprep.llm.workers import returns_memory
from sparkprep.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.8
BLOCK_BYTES = 16 << 20
SLICE_BYTES = 2 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of all rows, and the row of each; case and punctuation do not count."""
    starts, ends, first = word_bounds(data, offsets, IN_PLAIN_WORD)
    return range_fingerprints(data, starts, ends, FOLDED_CODES), np.repeat(np.arange(len(offsets) - 1), np.diff(first))


def _expand(first: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Indexes of all entries of the given groups, whose entries start at first[group]."""
    count = first[groups + 1] - first[groups]
    return np.repeat(first[groups] - (np.cumsum(count) - count), count) + np.arange(count.sum())


class Benchmark:
    """Seeds of a block of benchmark items, ready for lookup.

    Many items may share an opening or a template, and its seeds would pair every text that has it with
    all of them.  Such seeds are counted but propose no pair: an item leaves out its most common seeds as
    long as these cover fewer of its words than a match needs, so every match has another seed too.
    """

    def __init__(self, texts: pa.Array, min_coverage: float):
        words, row = _words(*text_bytes(texts))
        self.sizes = np.bincount(row, minlength=len(texts))
        self.need = np.maximum(np.ceil(min_coverage * self.sizes), 1).astype(np.int64)
        grams = ngrams(words, SEED_WORDS)
        at = np.flatnonzero(row[:len(grams)] == row[SEED_WORDS - 1:])
        start = np.cumsum(self.sizes) - self.sizes
        self.place = at - start[row[at]]
        self.item_first = np.searchsorted(row[at], np.arange(len(texts) + 1))
        self.seeds, self.seed, count = np.unique(grams[at], return_inverse=True, return_counts=True)
        self.maybe = np.zeros(1 << 20, bool)  # most text is told apart by 20 bits
        self.maybe[self.seeds >> np.uint64(44)] = True
        common = np.zeros(len(words) + SEED_WORDS - 1, np.int64)  # of each word: how common its most common seed is
        for k in range(SEED_WORDS):
            common[at + k] = np.maximum(common[at + k], count[self.seed])
        ranked = common[:len(words)][np.lexsort((-common[:len(words)], row))]
        limit = np.zeros(len(texts), np.int64)
        some = (self.sizes >= SEED_WORDS) & (self.need <= self.sizes)
        limit[some] = ranked[(start + self.need - 1)[some]]
        proposing = np.flatnonzero(count[self.seed] <= limit[row[at]])
        proposing = proposing[np.argsort(self.seed[proposing], kind="stable")]
        self.proposed = row[at][proposing]
        self.proposed_first = np.searchsorted(self.seed[proposing], np.arange(len(self.seeds) + 1))

    def known_seeds(self, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the texts where a run of words is a seed, and which one."""
        grams = ngrams(words, SEED_WORDS)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(44)])
        at = at[row[at] == row[at + SEED_WORDS - 1]]
        seed = np.minimum(np.searchsorted(self.seeds, grams[at]), len(self.seeds) - 1)
        same = self.seeds[seed] == grams[at]
        return at[same], seed[same]

    def candidates(self, at: np.ndarray, seed: np.ndarray):
        """Items that one text may hold, each with the places of shared seeds in the text and in the item."""
        order = np.argsort(seed, kind="stable")
        at, seed = at[order], seed[order]
        new = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
        here, bounds = seed[new], np.append(new, len(seed))
        items = np.unique(self.proposed[_expand(self.proposed_first, here)])
        entry = _expand(self.item_first, items)
        owner = np.repeat(np.arange(len(items)), self.item_first[items + 1] - self.item_first[items])
        slot = np.minimum(np.searchsorted(here, self.seed[entry]), len(here) - 1)
        shared = here[slot] == self.seed[entry]
        entry, owner, slot = entry[shared], owner[shared], slot[shared]
        gap = np.full(len(entry), SEED_WORDS)  # words that a seed covers before the next one starts
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        gap[follows] = np.minimum(np.diff(self.place[entry])[follows], SEED_WORDS)
        covered = np.bincount(owner, gap, len(items))
        edges = np.searchsorted(owner, np.arange(len(items) + 1))
        for i in np.flatnonzero(covered >= self.need[items]):
            a, b = edges[i], edges[i + 1]
            places = np.repeat(self.place[entry[a:b]], np.diff(bounds)[slot[a:b]])
            yield items[i], at[_expand(bounds, slot[a:b])], places


def tile(text_at: np.ndarray, item_at: np.ndarray, size: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiles (text word, item word, length) from the places of shared seeds of ``size`` words."""
    tiles = []
    order = np.lexsort((text_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    while len(text_at):
        new = np.append(True, (np.diff(text_at) != 1) | (np.diff(item_at) != 1))
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(new))) + size - 1
        best = np.lexsort((item_at[first], text_at[first], -length))[0]
        a, b, n = int(text_at[first[best]]), int(item_at[first[best]]), int(length[best])
        tiles.append((a, b, n))
        free = ((text_at + size <= a) | (text_at >= a + n)) & ((item_at + size <= b) | (item_at >= b + n))
        text_at, item_at = text_at[free], item_at[free]
    return tiles


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a text and a benchmark item whose words are covered by ``min_coverage`` or more.

    Columns: doc_id, item_id, coverage, n_tiles, longest_tile (words).  The benchmark is sent to the tasks
    in blocks of bounded size, each compared with all texts.  Items under five words, null and empty texts
    match nothing; repeated rows are reported each; empty tables give an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        pairs = texts.mapInArrow(_search(part, min_coverage),
                                 "doc_id long, item_id long, coverage double, n_tiles long, longest_tile long")
        found = pairs if found is None else found.unionAll(pairs)
    return found


def _search(items: pa.Table, min_coverage: float):
    @returns_memory
    def run(batches):
        known = Benchmark(items["text"], min_coverage)
        ids = items["item_id"].to_pylist()
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            out = []
            for lo, hi in slices(offsets, SLICE_BYTES) if len(known.seeds) else ():
                words, row = _words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                at, seed = known.known_seeds(words, row)
                edges = np.searchsorted(row[at], np.arange(hi - lo + 1))
                for r in np.flatnonzero(np.diff(edges)):
                    for item, text_at, item_at in known.candidates(at[edges[r]:edges[r + 1]], seed[edges[r]:edges[r + 1]]):
                        tiles = tile(text_at, item_at)
                        covered = sum(n for _, _, n in tiles)
                        if covered >= known.need[item]:
                            out.append((batch["doc_id"][lo + r].as_py(), ids[item], covered / known.sizes[item],
                                        len(tiles), max(n for _, _, n in tiles)))
            columns = list(zip(*out)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"])
    return run


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
