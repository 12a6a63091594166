"""Written tables and samples, and the values of the user-written factor, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorpanel.operators.factor_sets import add_factors
from factorpanel.plans import exports as ex
from factorpanel.plans.panel_factors import average_true_range
from factorpanel.sources.readers import load, load_fundamentals, table_path
from factorpanel.sources.schemas import TABLE_SCHEMAS
from oracle import assert_same

SIDE_TABLES = ("shares", "market_values", "field_catalog", "price_tickers", "fund_tickers")


def test_backtest_export_reads_back_as_written(spark, sf_small, tmp_path):
    out = str(tmp_path / "export")
    ex.backtest_export(spark, sf_small, out)
    written = ex.read_csv_by_date(spark, out, ex.SPLIT_BARS_SCHEMA)
    assert assert_same(written, ex.BARS_WITH_SPLITS_SQL, sf_small) > 0


def test_side_tables_are_stored_whole(spark, odd_dir, tmp_path):
    out = str(tmp_path / "side")
    counts = {r["table"]: (r["rows"], r["columns"])
              for r in ex.load_side_tables(spark, odd_dir, out).collect()}
    assert set(counts) == set(SIDE_TABLES)
    for name in SIDE_TABLES:
        stored, given = spark.read.parquet(f"{out}/{name}"), load(spark, odd_dir, name)
        assert stored.schema.simpleString() == TABLE_SCHEMAS[name].simpleString()
        assert counts[name] == (given.count(), len(given.columns))
        assert stored.exceptAll(given).isEmpty() and given.exceptAll(stored).isEmpty()


def test_a_line_break_in_a_sample_stays_in_its_row(spark, sf_small, tmp_path):
    tables = str(tmp_path / "tables")
    fund = load_fundamentals(spark, sf_small).withColumn("comp_name", F.lit("Two\nlines, Inc."))
    fund.write.parquet(table_path(tables, "fundamentals"))
    for name in ("daily_bars", "field_catalog"):
        load(spark, sf_small, name).write.parquet(table_path(tables, name))
    rows = ex.sample_universe(spark, tables)
    assert assert_same(rows, ex.SAMPLE_ROW_COUNTS_SQL, tables) == 8


def test_average_true_range_by_hand(spark):
    day = dt.date(2020, 1, 1)
    bars = [(10.0, 8.0, 9.0), (9.5, 9.0, 9.2), (13.0, 12.0, 12.5), (12.0, 9.0, 10.0)]
    rows = spark.createDataFrame(
        [("A", day + dt.timedelta(i), *bar) for i, bar in enumerate(bars)],
        "ticker string, date date, high double, low double, close double")
    got = add_factors(rows, {"atr": average_true_range(3)}).orderBy("date").collect()
    # True ranges: 2 (no bar before), 0.5, 13 - 9.2 = 3.8 and 12.5 - 9 = 3.5.
    assert [r["atr"] for r in got] == pytest.approx([2.0, 1.25, 2.1, 2.6])
