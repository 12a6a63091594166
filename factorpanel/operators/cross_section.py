"""Comparisons across all instruments: factors without group and size effects, ranks over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.sources.writers import stored_copy


def neutralise(rows: DataFrame, factor: str, group: str, exposure: str, name: str,
               date: str = "date") -> DataFrame:
    """``rows`` with what is left of a factor after group and exposure, date by date.

    The value is the residual of a least-squares fit per date with a constant for each group and
    one slope for the exposure. Taking the group means out of both sides first gives the same fit
    from sums, so no matrix is built. An exposure that doesn't vary within any group has no effect.
    None of the three columns may hold nulls. A date's rows meet in one task: as many as there are
    instruments that day.
    """
    peers, day = Window.partitionBy(date, group), Window.partitionBy(date)
    varies = F.min(exposure).over(peers) < F.max(exposure).over(peers)
    x, y = F.col("_x"), F.col("_y")
    slope = F.sum(x * y).over(day) / F.nullif(F.sum(x * x).over(day), F.lit(0.0))
    return (rows.repartition(date)
            .withColumn("_y", F.col(factor) - F.avg(factor).over(peers))
            .withColumn("_x", F.when(varies, F.col(exposure) - F.avg(exposure).over(peers))
                        .otherwise(0.0))
            .withColumn(name, y - F.coalesce(slope, F.lit(0.0)) * x)
            .drop("_x", "_y"))


def rank_all(rows: DataFrame, value: str, key: tuple[str, ...], name: str = "rank",
             total: str = "total") -> DataFrame:
    """``rows`` with the exact rank of each value among all rows, and the number of all rows.

    Equal values share a rank and the next rank skips. Rows are dealt over tasks by ranges of
    (value, key), so equal values are spread too, however many there are. Each range is ranked by
    itself; what the ranges before it hold is added from one summary row per range. ``value`` has
    no nulls; ``key`` names the rows.
    """
    within = F.rank().over(Window.partitionBy("_range").orderBy(value))
    ranked = stored_copy(rows.repartitionByRange(value, *key)
                         .withColumn("_range", F.spark_partition_id())
                         .withColumn("_within", within), "ranked-ranges")
    # One row per range from here on: how many rows lie before it, and where a value starts that
    # an earlier range ends with.
    in_order = Window.orderBy("_range")
    starts = (
        ranked.groupBy("_range").agg(
            F.count(F.lit(1)).alias("_rows"), F.min(value).alias("_least"),
            F.max(value).alias("_most"), F.max("_within").alias("_last"))
        .withColumn("_upto", F.sum("_rows").over(in_order))
        .withColumn("_before", F.col("_upto") - F.col("_rows"))
        .withColumn("_start", F.min(F.col("_before") + F.col("_last")).over(
            Window.partitionBy("_most")))
        .select("_range", "_least", "_before", F.sum("_rows").over(Window.partitionBy()).alias(total),
                F.when(F.lag("_most").over(in_order) == F.col("_least"),
                       F.lag("_start").over(in_order)).alias("_shared")))
    rank = F.when(F.col(value) == F.col("_least"), F.col("_shared"))
    return ranked.join(F.broadcast(starts), "_range").select(
        *rows.columns, F.coalesce(rank, F.col("_before") + F.col("_within")).alias(name), total)
