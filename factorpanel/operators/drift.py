"""How far the values of a delivery lie from those of the one before, column by column.

Each month's delivery is reduced to a summary of a few thousand values per column (a KLL quantile
sketch). Summaries are compared, not rows, so a new month never reads old deliveries again, and
summaries of parts of a month can be merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values kept per level of a sketch; a share read from it is off by 0.003 at most (99% sure).
SKETCH_VALUES = 2000
#: Steps of the shares at which two summaries are compared; adds 1 / STEPS to the error at most.
STEPS = 400


def summarise_deliveries(rows: DataFrame, columns: Sequence[str],
                         delivered: str = "lastupdated") -> DataFrame:
    """``month``, ``column_name``, ``row_count``, ``null_count`` and ``summary`` of each delivery.

    ``summary`` is null for a column without any value. NaN counts as a value above all others.
    """
    def of_column(c: str) -> Column:
        # An infinite value stands for NaN, which a sketch would leave out.
        value = F.when(F.isnan(c), F.lit(float("inf"))).otherwise(F.col(c).cast("double"))
        return F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                        F.count_if(F.col(c).isNull()).alias("null_count"),
                        F.kll_sketch_agg_double(value, SKETCH_VALUES).alias("summary")).alias(c)

    months = rows.groupBy(F.trunc(delivered, "month").alias("month")).agg(*map(of_column, columns))
    return (months.select("month", F.explode(F.array(*columns)).alias("_one"))
            .select("month", "_one.*")
            .withColumn("summary", F.when(F.col("null_count") < F.col("row_count"),
                                          F.col("summary"))))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per month and column from those of several parts of the month."""
    return summaries.groupBy("month", "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.kll_merge_agg_double("summary", SKETCH_VALUES).alias("summary")).withColumn(
        "summary", F.when(F.col("null_count") < F.col("row_count"), F.col("summary")))


def compare_deliveries(summaries: DataFrame) -> DataFrame:
    """Each month's ``distance`` from the latest earlier one that has values in the column.

    The distance is the greatest difference between the shares of values up to some bound
    (Kolmogorov and Smirnov's), from 0 to 1; null without values or without an earlier month.
    """
    earlier = F.last("summary", ignorenulls=True).over(
        Window.partitionBy("column_name").orderBy("month").rowsBetween(
            Window.unboundedPreceding, -1))
    both = F.col("summary").isNotNull() & F.col("_earlier").isNotNull()
    shares = F.array(*[F.lit(step / STEPS) for step in range(STEPS + 1)])

    def bounds(summary: str, share: str) -> Column:
        """The least value that each share of a delivery lies up to."""
        pairs = F.arrays_zip(F.kll_sketch_get_quantile_double(summary, shares).alias("bound"),
                             shares.alias("share"))
        return F.transform(pairs, lambda pair: F.struct(
            pair["bound"].alias("bound"), *[(pair["share"] if name == share else F.lit(0.0))
                                            .alias(name) for name in ("_now", "_before")]))

    points = summaries.withColumn("_earlier", earlier).select(
        "month", "column_name", "row_count", "null_count", F.explode_outer(F.when(both, F.concat(
            bounds("summary", "_now"), bounds("_earlier", "_before")))).alias("_point"))
    upto = Window.partitionBy("month", "column_name").orderBy("_point.bound")
    apart = F.abs(F.max("_point._now").over(upto) - F.max("_point._before").over(upto))
    return points.withColumn("_apart", apart).groupBy(
        "month", "column_name", "row_count", "null_count").agg(F.max("_apart").alias("distance"))
