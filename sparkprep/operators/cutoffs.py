"""Every cutoff of a score with what it flags and finds, to choose one by."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import col
from sparkprep.session import scratch_dir
from sparkprep.sources.tables import write_table

SLICES = 1000  # ranges of scores that are summed up side by side


def cutoff_table(scored: DataFrame, score: str, positive: str) -> DataFrame:
    """One row per distinct score as ``cutoff``: rows with at least that score (``flagged``), the positive ones among
    them (``found``), precision, recall and F1, and ``is_best`` for the highest F1 (ties to the higher cutoff).

    ``positive`` is a boolean column; null counts as false.  Rows without a score are left out.  The running totals
    add up within ranges of scores, on top of the totals of all higher ranges, so no task sorts the whole table.
    """
    spark = scored.sparkSession
    hit = F.coalesce(col(positive), F.lit(False)).cast("long")
    counts = (scored.where(col(score).isNotNull() & ~F.isnan(col(score))).groupBy((col(score) + 0.0).alias("cutoff"))
                    .agg(F.count("*").alias("n"), F.sum(hit).alias("hits")))
    counts = write_table(counts, scratch_dir(spark, "cutoffs"))
    edges = counts.approxQuantile("cutoff", [i / SLICES for i in range(1, SLICES)], 0.1 / SLICES)
    edges = [float("-inf"), *sorted(set(edges)), float("inf")]
    if len(edges) == 2:
        edges.insert(1, 0.0)
    sliced = Bucketizer(splits=edges, inputCol="cutoff", outputCol="slice").transform(counts)

    higher = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    above = sliced.groupBy("slice").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "slice", *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("n", "hits")])
    down = Window.partitionBy("slice").orderBy(F.desc("cutoff"))
    table = sliced.join(F.broadcast(above), "slice").select(
        "cutoff", (F.sum("n").over(down) + F.col("n_above")).alias("flagged"),
        (F.sum("hits").over(down) + F.col("hits_above")).alias("found"))

    positives = F.lit(counts.agg(F.sum("hits")).first()[0] or 0)
    table = table.select("*", (F.col("found") / F.col("flagged")).alias("precision"),
                         F.try_divide(F.col("found"), positives).alias("recall"),
                         (2 * F.col("found") / (F.col("flagged") + positives)).alias("f1"))
    best = table.agg(F.max(F.struct("f1", "cutoff"))["cutoff"]).first()[0]
    return table.withColumn("is_best", F.col("cutoff") == F.lit(best).cast("double"))
