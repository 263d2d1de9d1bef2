"""Per-entity features aggregated from an event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.functions.missing import present_value


def purchase_features(customers: DataFrame, purchases: DataFrame, key: str = "customer_id",
                      event_id: str = "purchase_id", amount: str = "amount",
                      quantity: str = "quantity", time: str = "event_ts") -> DataFrame:
    """One row per distinct customer: purchase count, amount sum and mean, quantity sum,
    first and last purchase time; customers without purchases get count 0.

    Redelivered events are identical copies, so one row per event id is kept,
    after pruning to the five needed columns.  The per-customer aggregate is
    partial, so a customer with a large share of all purchases is reduced on
    every partition before the shuffle.
    """
    events = (purchases.select(event_id, key, present_value(purchases, amount).alias(amount),
                               quantity, time)
                       .where(F.col(key).isNotNull())
                       .dropDuplicates([event_id]))
    per_key = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.sum(quantity).alias("total_quantity"),
        F.min(time).alias("first_purchase_at"),
        F.max(time).alias("last_purchase_at"))
    ids = customers.select(key).distinct()
    return (ids.join(per_key, key, "left")
               .select(key,
                       F.coalesce("purchase_count", F.lit(0)).cast("bigint").alias("purchase_count"),
                       "total_amount", "avg_amount",
                       F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
                       "first_purchase_at", "last_purchase_at"))


def history_at(purchases: DataFrame, cutoffs: Sequence[str], horizon_days: int, key: str = "purchase_id", customer: str = "customer_id",
               time: str = "event_ts", amount: str = "amount", quantity: str = "quantity") -> DataFrame:
    """What was known of every customer at each cutoff, and whether they bought again within the horizon.

    One pass serves all cutoffs: each has its own aggregates over the purchases before it.  Only ``bought_again`` looks at
    later ones.  Customers without a purchase before a cutoff have no row for it.
    """
    values = purchases.select(col(key).alias("id"), col(customer).alias("customer_id"), col(time).alias("at"),
                              present_value(purchases, amount, as_double=True).alias("amount"), present_value(purchases, quantity, as_double=True).alias("quantity"))
    bought = values.where("customer_id is not null").distinct()  # copies of a purchase count once
    kind = purchases.schema[time].dataType
    known = []
    for cutoff in cutoffs:
        end = F.lit(cutoff).cast(kind)
        before, recent = F.col("at") < end, (F.col("at") < end) & (F.col("at") >= end - F.make_dt_interval(F.lit(horizon_days)))
        after = (F.col("at") >= end) & (F.col("at") < end + F.make_dt_interval(F.lit(horizon_days)))
        days = lambda t, end=end: F.timestamp_diff("HOUR", t, end) / 24
        last, first = F.max(F.when(before, F.col("at"))), F.min(F.when(before, F.col("at")))
        known.append(F.struct(
            F.lit(cutoff).alias("cutoff"), F.count_if(before).alias("purchases"), F.sum(F.when(before, F.col("amount"))).alias("total_amount"),
            last.alias("last_purchase_at"), F.sum(F.when(before, F.col("quantity"))).alias("total_quantity"), F.count_if(recent).alias("recent_purchases"),
            F.sum(F.when(recent, F.col("amount"))).alias("recent_amount"), days(last).alias("days_since_last"), days(first).alias("days_since_first"),
            (F.count_if(after) > 0).cast("long").alias("bought_again")))
    return bought.groupBy("customer_id").agg(F.array(*known).alias("known")).select("customer_id", F.explode("known").alias("k")) \
                 .select("customer_id", "k.*").where("purchases > 0")


HISTORY_FEATURES = ["purchases", "total_amount", "total_quantity", "recent_purchases", "recent_amount", "days_since_last", "days_since_first"]
