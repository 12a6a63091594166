"""Odd catalogs, far-off dates, early splits, vendor-order CSV and large estimated overlaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorpanel.operators.fundamentals import catalog_codes
from factorpanel.operators.merge import merge_current, read_around
from factorpanel.operators.universe import approx_coverage_counts
from factorpanel.session import new_output_dir
from factorpanel.sources.readers import load, load_fundamentals, read_csv
from factorpanel.sources.schemas import BARS
from factorpanel.sources.writers import write_csv
from factorpanel.streaming.backtest_export import export_batch, tagged_union


def bar(ticker, day, close):
    return (ticker, day, close, close, close, close, 1.0, close, close, day)


def test_repeated_catalog_codes_hide_no_other(spark):
    catalog = spark.createDataFrame(
        [("TOT_REVNU", "Millions"), ("tot_revnu", "Millions"), ("Tot_Revnu", "Millions"),
         ("EBIT", "Millions")], "code string, unit string")
    assert catalog_codes(catalog, ["tot_revnu", "ebit"]) == {"TOT_REVNU", "EBIT"}


def test_split_before_its_bars_waits_for_them(spark):
    state, out = new_output_dir(spark, "state"), new_output_dir(spark, "export")
    splits = f"{state}/splits"
    day = dt.date(2020, 3, 2)
    actions = spark.createDataFrame([(day, "split", "AB", 2.0)],
                                    "date date, action string, ticker string, value double")
    none, bars = (spark.createDataFrame(rows, BARS) for rows in ([], [bar("AB", day, 5.0)]))
    export_batch(spark, tagged_union(none, actions), state, out, 0, f"{state}/0", splits)
    export_batch(spark, tagged_union(bars, actions.where("false")), state, out, 1, f"{state}/1",
                 splits)
    rows = spark.read.option("header", "true").csv(out).collect()
    assert [(r["ticker"], float(r["split"])) for r in rows] == [("AB", 2.0)]


def test_far_off_dates_and_missing_spans(spark):
    target = new_output_dir(spark, "bars")
    days = [dt.date(2020, 1, d) for d in range(1, 9)]
    merge_current(spark, target, spark.createDataFrame([bar("AB", d, 1.0) for d in days], BARS),
                  new_output_dir(spark, "staging"))
    touched = spark.createDataFrame(
        [("AB", dt.date(1, 1, 1)), ("AB", dt.date(9999, 12, 31)), ("AB", days[3])],
        "ticker string, date date")
    assert read_around(spark, target, BARS, touched, 2, 2).count() == len(days)
    assert read_around(spark, target, BARS, touched.where("date > '3000-01-01'"), 2, 2).count() == 0
    bare = new_output_dir(spark, "bars")
    spark.createDataFrame([bar("AB", days[0], 1.0)], BARS).withColumn(
        "bar_period", F.lit("2020-01")).write.partitionBy("bar_period").parquet(bare)
    with pytest.raises(RuntimeError):
        read_around(spark, bare, BARS, touched, 2, 2)


def test_statements_csv_in_file_order(spark, sf_small):
    folder = new_output_dir(spark, "csv")
    wanted = load_fundamentals(spark, sf_small)
    columns = sorted(wanted.columns)
    write_csv(wanted.select(columns), f"{folder}/fundamentals.csv", single_file=True)
    write_csv(load(spark, sf_small, "field_catalog"), f"{folder}/field_catalog.csv",
              single_file=True)
    got = load_fundamentals(spark, folder, fmt="csv")
    assert got.columns == columns and dict(got.dtypes) == dict(wanted.dtypes)
    assert got.count() == wanted.count()
    assert got.agg(F.sum("tot_revnu")).first()[0] == pytest.approx(
        wanted.agg(F.sum("tot_revnu")).first()[0])


def test_small_tables_are_written_and_read_by_several_tasks(spark, sf_small):
    by_day, whole = new_output_dir(spark, "by_day"), new_output_dir(spark, "whole")
    bars = load(spark, sf_small, "fund_bars")
    write_csv(bars.where("day(date) = 3"), by_day, partition_by=["date"])
    names = spark.read.text(by_day).select(
        F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task"))
    assert names.distinct().count() > 1
    write_csv(bars, whole, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert read_csv(spark, whole, BARS).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_estimated_coverage_of_large_sides_with_small_overlap(spark, seed):
    n, common = 150_000, 3_000
    side = lambda start: spark.range(start, start + n).select(
        F.concat(F.lit(f"{seed}-"), F.col("id").cast("string")).alias("ticker"))
    got = approx_coverage_counts(side(0), side(n - common), ("a", "b")).first()
    for value, exact in ((got["a_tickers"], n), (got["b_tickers"], n),
                         (got["common_tickers"], common)):
        assert abs(value - exact) <= 0.02 * exact
