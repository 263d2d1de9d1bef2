"""Exact, repeatable holdout splits and k-fold assignment.

Rows are ordered by a seeded hash of their whole content, within each class.  Exact sizes
(``ceil(test_size * n)`` test rows, per-class counts by the largest-remainder rule, folds differing by at most
one row per class) need the hash at a few ranks, the cuts:

1. one count per class and leading 16 bits of the hash tells the sizes of the classes and in which group of hashes each
   cut lies; groups that are still large are counted by their next bits;
2. the hashes of the few groups left, with their counts, give the hash at each cut;
3. every row is then assigned by comparing its own hash with the cuts, a narrow projection.

Nothing is sorted or written, and the result does not depend on partitions or on the order of rows.  Only equal rows
share a hash.  Where a cut falls among equal rows, it makes no difference which of them go where, so these are
reduced to one row with a count and handed out again from there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import col

CLASS, H1, H2, SIDE = "__class", "__h1", "__h2", "__side"
LISTED_ROWS = 50_000  # rows of a group whose hashes are listed
COPIES_PER_ROW = 100_000  # equal rows that one row is expanded to at a time


def hash_key(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> list:
    """Two independent seeded hashes of the row content (96 bits in all).

    Spark's hashes skip nulls, so the places of the nulls are hashed as well.
    """
    cols = [col(c) for c in (columns or df.columns)]
    cols.append(F.array(*[c.isNull() for c in cols]))
    return [F.xxhash64(F.lit(seed), *cols).alias(H1), F.hash(F.lit(seed), *cols).alias(H2)]


def _keyed(df: DataFrame, seed: int, strata: str | None) -> DataFrame:
    # The class is carried as text so one code path ranks any label type.
    cls = col(strata).cast("string") if strata else F.lit("all")
    return df.select("*", cls.alias(CLASS), *hash_key(df, seed))


def _leading(bits: int) -> Column:
    return F.shiftright(F.col(H1), 64 - bits)


def _leading_counts(keyed: DataFrame, strata: str | None) -> tuple[dict, dict]:
    """Rows by leading bits of each class, and each class's own value."""
    value = F.first(col(strata)) if strata else F.lit(None)
    rows = keyed.groupBy(CLASS, _leading(16).alias("lead")).agg(F.count(F.lit(1)).alias("n"), value.alias("value")).collect()
    counts: dict = {}
    for r in rows:
        counts.setdefault(r[CLASS], {})[r["lead"]] = r["n"]
    return counts, {r[CLASS]: r["value"] for r in rows}


def _cut_keys(keyed: DataFrame, counts: dict, cuts: dict) -> dict:
    """For every class, its cuts as rank -> (hash, rows before that hash, rows with it).

    ``counts`` has the rows of each class by leading bits, ``cuts`` the ranks wanted in it.
    """
    found: dict = {cls: {} for cls in cuts}
    groups = {(cls, None): (0, sizes, ranks) for cls, sizes in counts.items() if (ranks := cuts.get(cls))}
    bits = 16
    while groups:
        inside: dict = {}  # (class, leading bits) -> rows before the group, rows in it, ranks
        for (cls, _), (before, sizes, ranks) in groups.items():
            for lead in sorted(sizes):
                here = [r for r in ranks if before <= r < before + sizes[lead]]
                if here:
                    inside[cls, lead] = before, sizes[lead], here
                before += sizes[lead]
        small = {k: v for k, v in inside.items() if v[1] <= LISTED_ROWS or bits == 64}
        large = {k: v for k, v in inside.items() if k not in small}
        for (cls, lead), rows in _within(keyed, small, bits, F.struct(H1, H2)).items():
            before, _, ranks = small[cls, lead]
            for key in sorted(rows):
                for r in ranks:
                    if before <= r < before + rows[key]:
                        found[cls][r] = tuple(key), before, rows[key]
                before += rows[key]
        groups = {k: (large[k][0], sizes, large[k][2]) for k, sizes in _within(keyed, large, bits, _leading(bits + 16)).items()} if large else {}
        bits += 16
    return found


def _within(keyed: DataFrame, groups: dict, bits: int, by: Column) -> dict:
    """Rows of each of the groups (class, leading bits), counted by ``by``."""
    if not groups:
        return {}
    leads: dict = {}
    for cls, lead in groups:
        leads.setdefault(cls, []).append(lead)
    asked = F.lit(False)
    for cls, own in leads.items():
        asked = asked | (F.col(CLASS).eqNullSafe(F.lit(cls)) & _leading(bits).isin(own))
    out: dict = {}
    for r in keyed.where(asked).groupBy(CLASS, _leading(bits).alias("lead"), by.alias("by")).count().collect():
        out.setdefault((r[CLASS], r["lead"]), {})[r["by"]] = r["count"]
    return out


def _passed(keyed: DataFrame, counts: dict, cuts: dict) -> DataFrame:
    """The rows with ``__side``, the number of cuts at or before each row's rank in its class."""
    found = _cut_keys(keyed, counts, cuts)
    own = F.struct(H1, H2)
    side, parted = F.lit(0), {}
    for cls, ranks in found.items():
        for rank, (key, before, copies) in ranks.items():
            at = F.struct(F.lit(key[0]).cast("long").alias(H1), F.lit(key[1]).cast("int").alias(H2))
            side = side + F.when(F.col(CLASS).eqNullSafe(F.lit(cls)) & (own >= at), 1).otherwise(0)
            if rank > before:
                parted[cls, key] = before
    if not parted:
        return keyed.withColumn(SIDE, side)
    # Cuts among equal rows: ``side`` has counted all cuts of their hash, though some rows come before them.
    among = F.lit(False)
    start, bounds = F.lit(0).cast("long"), F.array().cast("array<bigint>")
    for (cls, key), before in parted.items():
        here = F.col(CLASS).eqNullSafe(F.lit(cls)) & (F.col(H1) == key[0]) & (F.col(H2) == key[1])
        among = among | here
        start = F.when(here, F.lit(before)).otherwise(start)
        inner = [r for r, (k, _, _) in found[cls].items() if k == key]
        bounds = F.when(here, F.array(*[F.lit(r).cast("long") for r in inner])).otherwise(bounds)
    names = [col(c) for c in keyed.columns]
    copies = keyed.where(among).groupBy(*names).agg(F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy(CLASS, H1, H2).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1))
    blocks = copies.withColumn("__from", start + F.coalesce(earlier, F.lit(0))).withColumn(
        "__block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, F.lit(COPIES_PER_ROW).cast("long"))))
    # Blocks are dealt over the tasks before they grow.
    last = F.least(F.col("__block") + COPIES_PER_ROW, F.col("__n")) - 1
    rows = blocks.repartition(F.col("__block")).withColumn("__at", F.explode(F.sequence(F.col("__block"), last)))
    late = F.size(F.filter(bounds, lambda r: r > F.col("__from") + F.col("__at")))
    rows = rows.select(*names, (side - late).alias(SIDE))
    return keyed.where(~among).withColumn(SIDE, side).unionByName(rows)


def test_quotas(class_counts: dict, test_size: float, stratified: bool,
                order_values: dict | None = None) -> dict:
    """Test rows per class: ceil(test_size * n) in all, shared by largest remainder.

    Equal remainders go to the smaller class value (``order_values`` maps each
    class key to the value to compare, by default the key itself).
    """
    n = sum(class_counts.values())
    share = Fraction(str(test_size))  # exact, so equal remainders are seen as equal
    total = math.ceil(share * n)
    if not stratified:
        return {k: total for k in class_counts}
    exact = {k: share * v for k, v in class_counts.items()}
    base = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(base.values())
    order_values = order_values or {k: k for k in class_counts}
    order = sorted(class_counts,
                   key=lambda k: (-(exact[k] - base[k]), _sortable(order_values[k])))
    for k in order[:left]:
        base[k] += 1
    return base


def _sortable(v):
    return (v is None, v)


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     stratify: str | None = None, split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact test counts; repeatable for a seed."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must be between 0 and 1")
    keyed = _keyed(df, seed, stratify)
    leading, values = _leading_counts(keyed, stratify)
    counts = {k: sum(sizes.values()) for k, sizes in leading.items()}
    if stratify:
        small = [k for k, v in counts.items() if v < 2]
        if small:
            raise ValueError(f"class {values[small[0]]!r} of {stratify} has a single row")
    quotas = test_quotas(counts, test_size, stratify is not None, values)
    # Test rows come first in their class, so those that have passed no cut are the test part.
    cuts = {k: [q] for k, q in quotas.items() if q < counts[k]}
    whole = [k for k in counts if k not in cuts]
    is_test = F.col(SIDE) == 0
    split = _passed(keyed, leading, cuts) if cuts else keyed.withColumn(SIDE, F.lit(0))
    for k in whole:
        is_test = is_test | F.col(CLASS).eqNullSafe(F.lit(k))
    return (split.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
                 .drop(CLASS, H1, H2, SIDE))


def kfold(df: DataFrame, k: int = 5, seed: int = 42, stratify: str | None = None,
          fold_col: str = "fold") -> DataFrame:
    """Add ``fold`` 0..k-1; within each class, fold sizes differ by at most one."""
    if k < 2:
        raise ValueError("k must be at least 2")
    keyed = _keyed(df, seed, stratify)
    leading, _ = _leading_counts(keyed, stratify)
    starts = {}
    for cls, sizes in leading.items():
        n = sum(sizes.values())
        folds = [n // k + (1 if j < n % k else 0) for j in range(k)]
        starts[cls] = [sum(folds[:j]) for j in range(1, k) if folds[j] > 0]
    return _passed(keyed, leading, starts).withColumn(fold_col, F.col(SIDE).cast("int")).drop(CLASS, H1, H2, SIDE)
