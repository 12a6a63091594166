"""Invariants over the bundled tables: history-only factors, complete and disjoint splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.plans import exports as ex
from factorpanel.plans import statements as st
from factorpanel.plans.inputs import current


def test_backward_factors_ignore_later_rows(spark, sf_small):
    bars = current(spark, sf_small).select("ticker", "date", "close", "volume")
    cutoff = bars.agg(F.percentile_approx("date", 0.5)).first()[0]

    def backward(df):
        return df.select("ticker", "date", fx.change("close").alias("c"),
                         fx.log_return("close").alias("l"),
                         fx.moving_average("volume", 20).alias("m"),
                         fx.cross_section_rank("close").alias("r"),
                         fx.observation_number().alias("o"))

    early = backward(bars.where(F.col("date") < cutoff))
    full = backward(bars).where(F.col("date") < cutoff)
    assert early.count() > 0
    assert early.exceptAll(full).count() == 0 and full.exceptAll(early).count() == 0


def test_factors_keep_every_row(spark, sf_small):
    bars = current(spark, sf_small)
    out = bars.select("ticker", "date", fx.forward_change("close", 3).alias("f"),
                      fx.cross_section_quantile("close", 4).alias("q"))
    assert out.count() == bars.count()


def test_ticker_split_is_complete_and_never_divides_a_ticker(spark, sf_mid):
    per_ticker = ex.split_by_ticker(spark, sf_mid)
    assert per_ticker.groupBy("ticker").count().where(F.col("count") > 1).count() == 0
    total = per_ticker.agg(F.sum("row_count")).first()[0]
    assert total == st.training_table(spark, sf_mid).count()


def test_row_split_puts_every_row_in_one_set(spark, sf_mid):
    rows = ex.split_rows(spark, sf_mid)
    assert rows.count() == st.training_table(spark, sf_mid).count()
    assert set(r["subset"] for r in rows.select("subset").distinct().collect()) <= {
        "train", "dev", "test"}
