"""Corporate actions: split events, their attachment to price bars, and split-adjusted closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ratio attached to a bar with no split (or a split of unknown size).
NO_SPLIT = 1.0


def split_events(actions: DataFrame) -> DataFrame:
    """``date, ticker, split`` for actions that are exactly ``split``; repeats kept.

    ``split`` is new shares per old share; a missing value stays null.
    """
    return actions.where(F.col("action") == "split").select(
        "date", "ticker", F.col("value").cast("double").alias("split"))


def attach_splits(bars: DataFrame, splits: DataFrame, default: float = NO_SPLIT) -> DataFrame:
    """Left-join split events to bars on ticker and date.

    A bar with no split gets ``default``; two splits on one day give two rows. Prices are not
    adjusted.
    """
    joined = bars.join(splits, ["ticker", "date"], "left")
    return joined.select(*bars.columns,
                         F.coalesce(F.col("split"), F.lit(default)).alias("split"))


def rebuild_adjusted_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """As-traded closes divided by the product of all later splits of the ticker.

    ``bars`` are current bars. Splits equal in ticker, date and ratio count once; a missing, zero
    or negative ratio doesn't count, nor does a split on the bar's own day. Bars and splits are
    stacked and walked from the newest date back, so no bar is paired with each of its splits.
    """
    ratios = (split_events(actions).where((F.col("split") > 0) & F.col("date").isNotNull())
              .distinct().groupBy("ticker", "date").agg(F.product("split").alias("_ratio")))
    stacked = bars.select("ticker", "date", "closeunadj", "close", F.lit(True).alias("_bar")) \
        .unionByName(ratios.withColumn("_bar", F.lit(False)), allowMissingColumns=True)
    newest_first = (Window.partitionBy("ticker")
                    .orderBy(F.desc_nulls_first("date"), F.desc("_bar"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    factor = F.coalesce(F.product("_ratio").over(newest_first), F.lit(NO_SPLIT))
    return (stacked.withColumn("split_factor", factor).where("_bar")
            .select("ticker", "date", "closeunadj", "close", "split_factor",
                    (F.col("closeunadj") / F.col("split_factor")).alias("close_rebuilt")))
