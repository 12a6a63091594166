"""Make features alike in scale: clip outliers, centre, and divide by the spread.

The bounds come from exact quantiles. All values of all features are ranked together over range
partitions, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.cross_section import rank_all


def fit_scales(rows: DataFrame, columns: Sequence[str], tail: float = 0.01) -> DataFrame:
    """``name, low, high, mean, deviation`` of each column that has values.

    ``low`` and ``high`` are the quantiles at ``tail`` and 1 - ``tail``, interpolated between
    neighbouring values; ``mean`` and ``deviation`` (population) those of the clipped values.
    """
    long = rows.select(F.monotonically_increasing_id().alias("_row"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns])).alias("_one"))
    ranked = rank_all(long.where(F.col("_one.value").isNotNull()), "_one", ("_row",)).select(
        "_one.*", "rank")
    sizes = ranked.groupBy("name").agg(F.count(F.lit(1)).alias("_n"), F.min("rank").alias("_first"))

    def at(position: Column) -> Column:
        """The value at a place of its column in ascending order, from 0."""
        return F.max(F.when(F.col("rank") <= F.col("_first") + position, F.col("value")))

    bounds = ranked.join(F.broadcast(sizes), "name").groupBy("name", "_n").agg(*[
        at(rounded(share * (F.col("_n") - 1))).alias(f"{side}_{label}")
        for side, share in (("low", tail), ("high", 1 - tail))
        for label, rounded in (("under", F.floor), ("over", F.ceil))])

    def between(side: str, share: float) -> Column:
        place = share * (F.col("_n") - 1)
        under, over = F.col(f"{side}_under"), F.col(f"{side}_over")
        return (under + (over - under) * (place - F.floor(place))).alias(side)

    bounds = bounds.select("name", between("low", tail), between("high", 1 - tail))
    clipped = F.least(F.greatest("value", "low"), F.col("high"))
    return ranked.join(F.broadcast(bounds), "name").groupBy("name", "low", "high").agg(
        F.avg(clipped).alias("mean"), F.stddev_pop(clipped).alias("deviation"))


def scaled_features(scales: DataFrame, columns: Sequence[str]) -> Column:
    """A map from each column's name to its clipped and scaled value.

    ``scales`` comes from :func:`fit_scales` and has one row per column at most. Nulls, and columns
    without a scale or without spread, give 0.
    """
    known = {row["name"]: row for row in scales.where(F.col("name").isin(*columns)).collect()}

    def of_column(c: str) -> Column:
        scale = known.get(c)
        if scale is None or scale["low"] == scale["high"]:
            return F.lit(0.0)
        clipped = F.least(F.greatest(F.col(c), F.lit(scale["low"])), F.lit(scale["high"]))
        # least and greatest skip nulls, so a null value is told apart first.
        return F.when(F.col(c).isNull(), 0.0).otherwise(
            (clipped - scale["mean"]) / scale["deviation"])

    return F.create_map(*[x for c in columns for x in (F.lit(c), of_column(c))])
