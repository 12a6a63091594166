"""Who held a ticker on a day, from the times in which each security was quoted under it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def holders_on(days: DataFrame, holdings: DataFrame) -> DataFrame:
    """``ticker``, ``day``, ``permaticker`` and ``holders`` for each ticker and day that was held.

    ``days`` has ``ticker`` and ``day``; ``holdings`` has ``permaticker, ticker, firstpricedate,
    lastpricedate``, where a null date sets no limit. A security counts once a day however many
    holdings it has; ``holders`` is their number that day. Null tickers and days match nothing.

    The years that each ticker's days fall into are joined first, so a day is only compared with
    the holdings of its own year, not with the whole past of a ticker that many have held.
    """
    days = days.select("ticker", "day").dropna().distinct().withColumn("_year", F.year("day"))
    held = holdings.select("ticker", "permaticker", "firstpricedate", "lastpricedate").distinct()
    in_year = days.select("ticker", "_year").distinct().join(held, "ticker").where(
        F.coalesce(F.year("firstpricedate") <= F.col("_year"), F.lit(True))
        & F.coalesce(F.year("lastpricedate") >= F.col("_year"), F.lit(True)))
    found = days.join(in_year, ["ticker", "_year"]).where(
        F.coalesce(F.col("firstpricedate") <= F.col("day"), F.lit(True))
        & F.coalesce(F.col("lastpricedate") >= F.col("day"), F.lit(True)))
    return found.select("ticker", "day", "permaticker").distinct().withColumn(
        "holders", F.count("permaticker").over(Window.partitionBy("ticker", "day")))
