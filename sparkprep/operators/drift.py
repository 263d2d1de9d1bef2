"""How far the distribution of columns has moved from that of a baseline (population stability index).

Bins come from the baseline alone: tenths of its values for numbers, every single value for text, and one bin for
missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col, numeric_columns
from sparkprep.functions.missing import is_missing
from sparkprep.functions.quantiles import order_statistics

LEAST_SHARE = 0.0001  # keeps the logarithm finite where a bin is empty
TENTHS = range(1, 10)


def drift_by_period(df: DataFrame, period: Column, periods: int, columns: list[str]) -> DataFrame:
    """Rows (period, column_name, rows, drift) for every period from 1 to ``periods`` that has rows.

    ``period`` is 0 for rows of the baseline and null for rows that don't count.  Drift is the sum over bins of
    (q - p) * ln(q / p), where p and q are the bin's shares of the baseline and of the period; it is null
    without a baseline.
    """
    df = df.select(period.alias("__period"), *[col(c) for c in columns]).where("__period is not null")
    numeric = [c for c in columns if c in numeric_columns(df)]
    # The k-th cut is the smallest value with at least k tenths of all values at or below it.
    ranks = lambda n: [-(-k * n // 10) - 1 for k in TENTHS]
    cuts = {c: [at[r] for r in ranks(n)] for (_, c), (n, at) in order_statistics(df.where("__period = 0"), [], numeric, ranks).items()}

    def bin_of(name: str) -> Column:
        if name not in numeric:
            return col(name).cast("string")
        below = [F.when(col(name).cast("double") > cut, 1).otherwise(0) for cut in cuts.get(name, [])]
        return F.when(~is_missing(df, name), sum(below, F.lit(0)).cast("string"))

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), bin_of(c).alias("bin")) for c in columns])
    counts = df.select("__period", F.explode(pairs).alias("p")).groupBy("p.column_name", "p.bin").agg(
        F.array(*[F.count_if(F.col("__period") == i) for i in range(periods + 1)]).alias("n"))
    sizes = counts.groupBy("column_name").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(periods + 1)]).alias("total"))
    each = counts.join(sizes, "column_name").select("column_name", "n", "total", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("period"))
    share = lambda i: F.greatest(F.try_divide(F.element_at("n", i), F.element_at("total", i)), F.lit(LEAST_SHARE))
    p, q = share(F.lit(1)), share(F.col("period") + 1)
    rows = F.element_at("total", F.col("period") + 1)
    drift = F.when(F.element_at("total", 1) > 0, (q - p) * F.log(q / p))
    return (each.where(rows > 0).groupBy("period", "column_name")
                .agg(F.first(rows).alias("rows"), F.sum(drift).alias("drift")))
