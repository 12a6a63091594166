"""Price-bar operators: current versions, validity flags and feed unions.

A price feed delivers several versions of a bar: a preliminary one, later corrections, and exact
repeats. ``(ticker, date, lastupdated)`` decides every other column, so the current bar of a
(ticker, date) is its row with the greatest ``lastupdated``.

:func:`current_bars` reduces a feed with a grouped ``max_by`` aggregate rather than a
``row_number`` window. The aggregate is combined map-side before the shuffle, so a heavily
restated instrument or a large group of repeated rows collapses to one row per key inside each
input task instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_bars(bars: DataFrame, key: Sequence[str] = ("ticker", "date"),
                 version: str = "lastupdated") -> DataFrame:
    """One row per key: the row with the greatest ``version``; columns keep their order."""
    others = [c for c in bars.columns if c not in key and c != version]
    aggs = [F.max(version).alias(version)]
    aggs += [F.max_by(c, version).alias(c) for c in others]
    return bars.groupBy(*key).agg(*aggs).select(*bars.columns)


def valid_bar(close: str = "close", high: str = "high", low: str = "low") -> Column:
    """True when close is positive and high is not below low; a null high or low passes."""
    price_ok = F.coalesce(F.col(close) > 0, F.lit(False))
    range_ok = F.coalesce(F.col(high) >= F.col(low), F.lit(True))
    return price_ok & range_ok


def flag_valid(bars: DataFrame, name: str = "valid") -> DataFrame:
    """Append the validity flag of :func:`valid_bar`."""
    return bars.withColumn(name, valid_bar())


def union_feeds(feeds: dict[str, DataFrame], name: str = "feed") -> DataFrame:
    """Stack bar tables of several feeds, each marked with its feed name."""
    parts = [df.select(F.lit(label).alias(name), *df.columns) for label, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
