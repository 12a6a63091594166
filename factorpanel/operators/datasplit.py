"""Reproducible train / dev / test splits.

Each row (or each ticker) gets a number in [0, 1) from an MD5 hash of a seed and its key, so the
assignment depends only on the values: it is the same on every run, every partitioning and
every engine. Splitting by ticker keeps all rows of a company in one set, which avoids leaking a
company's future into its past across sets; prefer it for time-series models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.panel import DEFAULT_PANEL
from factorpanel.functions.text import subset_by_fraction, unit_hash

# Key of a labelled training row: the report version and the matched bar's date.
ROW_SPLIT_KEY = ("m_ticker", "per_type", "per_end_date", "last_changed_date", "date")


def assign_subsets(df: DataFrame, key: Sequence[str], seed: int = 42, train: float = 0.8,
                   dev: float = 0.1, name: str = "subset") -> DataFrame:
    """Append ``train``/``dev``/``test`` from the hash of ``<seed>:<key>``.

    Hashing a ticker key sends all rows of a ticker to the same set.
    """
    return df.withColumn(name, subset_by_fraction(unit_hash(seed, list(key)), train, dev))


def with_label_end(rows: DataFrame, bars: DataFrame, horizon: int = 5,
                   name: str = "label_end") -> DataFrame:
    """``rows`` with the last date that a label of the next ``horizon`` bars looks at.

    ``bars`` are current bars. Where fewer bars follow, the ticker's last one counts; a row without
    a bar on its date gets null.
    """
    series = DEFAULT_PANEL.series()
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = bars.select("ticker", "date", F.coalesce(
        F.lead("date", horizon).over(series), F.max("date").over(whole)).alias(name))
    return rows.join(ends, ["ticker", "date"], "left").select(*rows.columns, name)


def assign_periods(rows: DataFrame, end: str = "label_end", date: str = "date", train: float = 0.8,
                   dev: float = 0.1, name: str = "subset") -> DataFrame:
    """Append ``train``, ``dev`` or ``test`` by date, or ``purged``.

    The first dates, holding the share ``train`` of all rows, are for training, the next ones for
    development; no date is divided. A row is purged if the days from its date to ``end`` reach into
    a later set, whose outcome it would give away. A null ``end`` reaches no further than its date.
    """
    # One row per date, so these windows without a partition stay small.
    before = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    days = rows.groupBy(date).agg(F.count(F.lit(1)).alias("_rows")).select(
        date, (F.coalesce(F.sum("_rows").over(before), F.lit(0))
               / F.sum("_rows").over(everything)).alias("_earlier"))
    days = days.withColumn("_period", subset_by_fraction(F.col("_earlier"), train, dev))
    after_train = F.min(F.when(F.col("_period") != "train", F.col(date))).over(everything)
    after_dev = F.min(F.when(F.col("_period") == "test", F.col(date))).over(everything)
    days = days.select(date, "_period", F.when(F.col("_period") == "train", after_train).when(
        F.col("_period") == "dev", after_dev).alias("_next"))
    return rows.join(days, date).withColumn(name, F.when(
        F.col(end) >= F.col("_next"), "purged").otherwise(F.col("_period"))).select(
        *rows.columns, name)
