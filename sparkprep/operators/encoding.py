"""Dummy (one-hot) encoding with the first level dropped.

Levels are the distinct non-null values of each column, exactly as stored,
sorted by code point.  The smallest level gets no indicator; every other level
gets an int column ``<column>_<level>``.  Null and unseen values give all
zeros.  The fit is one distributed ``groupBy(column, value)`` over an unpivot
of the encoded columns, so only the level lists come back to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, require_columns

# Fitting refuses columns with more levels than this, rather than emitting
# thousands of indicator columns (a date or free-text column by mistake).
DEFAULT_MAX_LEVELS = 1000


def _sort_key(level: str) -> list[int]:
    return [ord(ch) for ch in level]


@dataclass
class DummyEncoderModel:
    """Fitted levels per column, in code-point order, with their row counts."""

    levels: dict[str, list[str]]
    counts: dict[str, dict[str, int]]

    def dummy_name(self, column: str, level: str) -> str:
        return f"{column}_{level}"

    def output_columns(self) -> list[str]:
        return [self.dummy_name(c, lv) for c, lvs in self.levels.items() for lv in lvs[1:]]

    def indicator_exprs(self) -> list:
        exprs = []
        for c, lvs in self.levels.items():
            for lv in lvs[1:]:
                exprs.append(col(c).eqNullSafe(F.lit(lv)).cast("int").alias(self.dummy_name(c, lv)))
        return exprs

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns by their indicators, after the other columns.

        Levels that differ only in case give columns that do, too.  Such a table can be written and read with
        ``spark.sql.caseSensitive`` set to true; ``packed`` works under any setting.
        """
        keep = [col(c) for c in df.columns if c not in self.levels]
        return df.select(*keep, *self.indicator_exprs())

    def packed(self, df: DataFrame, name: str = "indicators") -> DataFrame:
        """Replace the encoded columns by one map from indicator name to 0 or 1, which any session can store."""
        pairs = [x for n, e in zip(self.output_columns(), self.indicator_exprs()) for x in (F.lit(n), e)]
        indicators = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
        return df.select(*[col(c) for c in df.columns if c not in self.levels], indicators.alias(name))

    def sql_select(self) -> str:
        """The same indicators as a SQL select list, for a persisted SQL stage."""
        parts = []
        for c, lvs in self.levels.items():
            for lv in lvs[1:]:
                lit = "'" + lv.replace("\\", "\\\\").replace("'", "\\'") + "'"
                name = self.dummy_name(c, lv).replace("`", "``")
                parts.append(f"CAST(`{c}` <=> {lit} AS INT) AS `{name}`")
        return ", ".join(parts)

    def report(self, spark) -> DataFrame:
        """One row per (column_name, level) with its dummy_name (null when dropped) and ones."""
        rows = []
        for c, lvs in self.levels.items():
            for i, lv in enumerate(lvs):
                rows.append((c, lv, None if i == 0 else self.dummy_name(c, lv),
                             int(self.counts[c][lv])))
        return spark.createDataFrame(
            rows, "column_name string, level string, dummy_name string, ones bigint")


def fit_dummies(df: DataFrame, columns: list[str], max_levels: int = DEFAULT_MAX_LEVELS
                ) -> DummyEncoderModel:
    columns = require_columns(df, columns)
    levels: dict[str, list[str]] = {c: [] for c in columns}
    counts: dict[str, dict[str, int]] = {c: {} for c in columns}
    if not columns:
        return DummyEncoderModel(levels, counts)
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v"))
                      for c in columns])
    rows = (df.select(F.explode(pairs).alias("p"))
              .where(F.col("p.v").isNotNull())
              .groupBy(F.col("p.c").alias("c"), F.col("p.v").alias("v")).count()
              .limit(max_levels * len(columns) + 1)
              .collect())
    if len(rows) > max_levels * len(columns):
        raise ValueError(f"more than {max_levels} levels in one of {columns}")
    for r in rows:
        counts[r["c"]][r["v"]] = r["count"]
    for c in columns:
        if len(counts[c]) > max_levels:
            raise ValueError(f"column {c!r} has more than {max_levels} levels")
        levels[c] = sorted(counts[c], key=_sort_key)
    return DummyEncoderModel(levels, counts)


def one_hot(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fit on ``df`` and replace the string columns (all by default) by indicators."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return fit_dummies(df, columns).transform(df)
