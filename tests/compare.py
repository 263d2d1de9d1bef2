"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("customer_profiles", "purchases", "csv_lines", "class_predictions", "value_predictions")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, int) and not isinstance(v, bool):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _rel_norm(v):
    """Round floats to 9 significant digits so large magnitudes compare fairly."""
    if isinstance(v, float) and not math.isnan(v) and v != 0 and not math.isinf(v):
        return float(f"{v:.9g}")
    return v


def normalize(rows, digits: int = 6):
    out = []
    for r in rows:
        out.append(tuple(_norm(_rel_norm(float(x)) if isinstance(x, (int, float))
                               and not isinstance(x, bool) else x, digits) for x in r))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def compare(spark_df, tables_dir: str, sql: str, digits: int = 6):
    """Return None when equal, else a short description of the difference."""
    cols, drows = duck_rows(tables_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = normalize(srows, digits), normalize(drows, digits)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return f"{len(diffs)} rows differ, first: spark {diffs[0][0]} duckdb {diffs[0][1]}"
    return None
