"""Typed inputs shared by the jobs: raw tables and the current bars of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorpanel.operators.bars import current_bars
from factorpanel.sources.readers import load, load_fundamentals


def raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A vendor table read with its declared schema."""
    return load(spark, data_dir, name, fmt)


def current(spark: SparkSession, data_dir: str, feed: str = "daily_bars",
            fmt: str = "parquet") -> DataFrame:
    """The current bars of a price feed: one row per (ticker, date), newest version."""
    return current_bars(load(spark, data_dir, feed, fmt))


def fundamentals(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The statements table, typed by its field catalog."""
    return load_fundamentals(spark, data_dir, load(spark, data_dir, "field_catalog", fmt), fmt)
