"""Sketch statistics stay within their stated rank and count errors."""

import numpy as np

from sparkprep.operators.approx import approx_distinct, approx_quantiles
from sparkprep.sources.tables import read_table


def test_approx_quantile_ranks(spark, sf001):
    df = read_table(spark, sf001, "purchases")
    res = approx_quantiles(df, ["amount", "quantity"], [0.01, 0.25, 0.5, 0.75, 0.99]).collect()
    pdf = df.select("amount", "quantity").toPandas()
    for r in res:
        v = np.sort(pdf[r.column_name].dropna().to_numpy(dtype=float))
        v = v[~np.isnan(v)]
        assert r["count"] == len(v)
        lo = np.searchsorted(v, r.value, side="left") + 1
        hi = np.searchsorted(v, r.value, side="right")
        target = r.p * len(v)
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else 1e18) \
            <= 0.001 * len(v) + 1


def test_approx_distinct_exact_when_small(spark, sf001):
    df = read_table(spark, sf001, "purchases")
    got = {r.column_name: r.distinct_estimate for r in approx_distinct(df).collect()}
    pdf = df.toPandas()
    for c in df.columns:
        exact = pdf[c].dropna()
        if exact.dtype.kind == "f":
            exact = exact[~np.isnan(exact)]
        n = exact.nunique()
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.05 * n


def test_approx_median_fill_within_rank_tolerance(spark, sf001):
    from sparkprep.operators.approx import approx_fill_median
    df = read_table(spark, sf001, "purchases")
    filled = approx_fill_median(df)
    pdf = df.toPandas()
    out = filled.toPandas()
    for c in ["customer_id", "amount", "quantity", "discount"]:
        raw = pdf[c].astype(float)
        missing = raw.isna()
        if not missing.any():
            continue
        v = np.sort(raw[~missing].to_numpy())
        fill = out[c][missing.to_numpy()].iloc[0]
        assert (out[c][missing.to_numpy()] == fill).all()
        lo = np.searchsorted(v, fill, side="left")
        hi = np.searchsorted(v, fill, side="right") - 1
        median_rank = (len(v) - 1) / 2
        nearest = min(max(median_rank, lo), hi)
        assert abs(nearest - median_rank) <= 0.001 * len(v)
        assert np.array_equal(out[c][~missing.to_numpy()].to_numpy(dtype=float),
                              raw[~missing].to_numpy())
