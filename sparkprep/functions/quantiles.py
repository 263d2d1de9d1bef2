"""Exact quantiles (linear interpolation) by radix selection.

A number's bits, read as a whole number, sort like the number itself once negative ones are turned over.  The first
pass counts values by their leading 16 bits, which tells for every wanted rank the group of values it lies in.
The next pass counts only those groups by their next 16 bits, and so on.  Four passes always suffice; a group
that turns out to hold a single value ends the search early, so measures with a few decimals take two.

Each pass reads the numeric columns side by side and sends on at most 65,536 counts a task and wanted group, whatever
the number of rows, so neither a hot value nor a hot group of rows gathers in one place.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.functions.missing import present_value

DIGIT = 16  # bits that a pass tells apart
GROUP = "__group"
COUNTS_SCHEMA = "of long, place int, digit long, n long, low long, high long"

_SIGN = np.int64(np.iinfo(np.int64).max)


def _ordered(values: np.ndarray) -> np.ndarray:
    """Numbers as whole numbers in the same order; 0.0 and -0.0 are one."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & _SIGN)


def _number(ordered: int) -> float:
    bits = np.int64(ordered)
    return float((bits ^ ((bits >> 63) & _SIGN)).view(np.float64))


def _count(values: DataFrame, columns: int, level: int, wanted: set[tuple[int, int, int]] | None) -> list:
    """Values, and the smallest and largest of them, by group of rows, column and leading bits.

    ``wanted`` names the (group, column, leading bits of the pass before) that matter.
    """
    shift = 64 - DIGIT * (level + 1)
    known: dict[int, np.ndarray] = {}
    for place in range(columns):
        # A pair that only looks wanted does no harm, so one number for both is enough.
        keys = [(of, digit) for of, p, digit in wanted or () if p == place]
        known[place] = _mixed(*np.array(keys, np.int64).reshape(-1, 2).T)

    def run(batches):
        for batch in batches:
            of = batch[GROUP].to_numpy()
            parts = []
            for place in range(columns):
                column = batch[place + 1]
                there = ~np.isnan(values := column.to_numpy(zero_copy_only=False))
                ordered, own = _ordered(values[there]), of[there]
                if wanted is not None:
                    asked = np.isin(_mixed(own, ordered >> (shift + DIGIT)), known[place])
                    ordered, own = ordered[asked], own[asked]
                order = np.lexsort((ordered, own)) if own.any() else np.argsort(ordered)
                ordered, own = ordered[order], own[order]
                digit = ordered >> shift
                first = np.flatnonzero(np.append(True, (digit[1:] != digit[:-1]) | (own[1:] != own[:-1]))[:len(digit)])
                last = np.append(first[1:], len(digit))[:len(first)] - 1
                parts.append((own[first], np.full(len(first), place, np.int32), digit[first], last - first + 1, ordered[first], ordered[last]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["of", "place", "digit", "n", "low", "high"])

    return values.mapInArrow(run, COUNTS_SCHEMA).groupBy("of", "place", "digit").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).collect()


def _mixed(of: np.ndarray, digit: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return of * np.int64(-7046029254386353131) + digit


def order_statistics(df: DataFrame, group_cols: Sequence[str], columns: Sequence[str],
                     ranks: Callable[[int], Iterable[int]]) -> dict[tuple, tuple[int, dict[int, float]]]:
    """Values at chosen ranks: ``{(group of rows, column): (number of present values, {rank: value})}``.

    ``ranks(n)`` gives the wanted 0-based ranks among n present values.  Groups are tuples of the grouping
    columns' values; those without present values are left out.
    """
    if not columns:
        return {}
    group = F.xxhash64(*[col(g) for g in group_cols], F.array(*[col(g).isNull() for g in group_cols])) if group_cols else F.lit(0).cast("long")
    numbers = [present_value(df, c, as_double=True).alias(f"v{i}") for i, c in enumerate(columns)]
    names = {0: ()}
    if group_cols:
        found = df.select(group.alias(GROUP), *[col(g) for g in group_cols]).distinct().collect()
        names = {r[0]: tuple(r[1:]) for r in found}
    values = df.select(group.alias(GROUP), *numbers)
    result: dict[tuple, tuple[int, dict[int, float]]] = {}
    # (group, column, leading bits) -> wanted rank -> rank among the values that start with these bits
    searching: dict[tuple[int, int, int], dict[int, int]] | None = None
    for level in range(64 // DIGIT):
        counts: dict[tuple, list] = {}
        for r in _count(values, len(columns), level, None if searching is None else set(searching)):
            # Before the first pass all values of a column are one group of leading bits.
            key = (r["of"], r["place"], r["digit"] >> DIGIT if level else 0)
            counts.setdefault(key, []).append((r["digit"], r["n"], r["low"], r["high"]))
        if searching is None:
            searching = {}
            for key, rows in counts.items():
                total = sum(n for _, n, _, _ in rows)
                searching[key] = {k: k for k in ranks(total)}
                result[key[:2]] = total, {}
        onward: dict[tuple[int, int, int], dict[int, int]] = {}
        for key, wanted in searching.items():
            below = 0
            for digit, n, low, high in sorted(counts[key]):
                for rank, within in wanted.items():
                    if below <= within < below + n:
                        if low == high:
                            result[key[:2]][1][rank] = _number(low)
                        else:
                            onward.setdefault((*key[:2], digit), {})[rank] = within - below
                below += n
        searching = onward
        if not searching:
            break
    return {(names[of], columns[place]): found for (of, place), found in result.items()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of each column over its present values.

    Returns ``{column: [value per prob]}``; an all-missing column gives Nones.
    """
    found = exact_quantiles_by(df, [], columns, probs)
    return {c: found.get((), {}).get(c, [None] * len(probs)) for c in columns}


def exact_quantiles_by(df: DataFrame, group_cols: Sequence[str], columns: Sequence[str],
                       probs: Sequence[float]) -> dict[tuple, dict[str, list]]:
    """Exact quantiles per group and column: ``{group tuple: {column: [values]}}``.

    Groups or columns without present values are absent from the result.  One entry per group comes back to the
    driver, so groups should be few, such as labels or channels.
    """
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")

    def around(n: int) -> list[int]:
        return [k for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))]

    out: dict[tuple, dict[str, list]] = {}
    for (group, column), (n, at) in order_statistics(df, group_cols, columns, around).items():
        quantiles = []
        for p in probs:
            place = p * (n - 1)
            low, high = at[math.floor(place)], at[math.ceil(place)]
            quantiles.append(low if low == high else low + (high - low) * (place - math.floor(place)))
        out.setdefault(group, {})[column] = quantiles
    return out
