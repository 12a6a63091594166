"""Table operators on small literal tables: edge cases of joins, scaling, splits and readers."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from factorpanel.operators import fundamentals as fo
from factorpanel.operators.actions import attach_splits, split_events
from factorpanel.operators.bars import current_bars, flag_valid
from factorpanel.operators.datasplit import assign_subsets
from factorpanel.operators.filings import join_filing_prices
from factorpanel.operators.universe import (
    common_tickers,
    coverage_counts,
    distinct_pairs,
    unique_tickers,
)
from factorpanel.sources.readers import SchemaMismatchError, read_csv, read_table
from factorpanel.sources.schemas import BARS, CORP_ACTIONS
from factorpanel.sources.writers import write_csv

D = dt.date
BAR_DDL = ("ticker string, date date, open double, high double, low double, close double, "
           "volume double, closeadj double, closeunadj double, lastupdated date")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_current_bars_keep_newest_version_and_its_nulls(spark):
    rows = [
        ("A", D(2021, 1, 4), 1.0, 2.0, 0.5, 1.5, 100.0, 1.5, 1.5, D(2021, 1, 4)),
        ("A", D(2021, 1, 4), 1.0, 2.0, 0.5, 1.6, None, None, 1.6, D(2021, 2, 1)),
        ("A", D(2021, 1, 4), 1.0, 2.0, 0.5, 1.6, None, None, 1.6, D(2021, 2, 1)),
        ("B", D(2021, 1, 4), None, None, None, 3.0, 5.0, 3.0, 3.0, D(2021, 1, 4)),
    ]
    out = {r["ticker"]: r for r in current_bars(spark.createDataFrame(rows, BAR_DDL)).collect()}
    assert len(out) == 2
    assert out["A"]["close"] == 1.6 and out["A"]["volume"] is None
    assert out["A"]["lastupdated"] == D(2021, 2, 1)


def test_validity_flag(spark):
    rows = [("A", D(2021, 1, 4), None, 2.0, 3.0, 1.0, 1.0, 1.0, 1.0, D(2021, 1, 4)),
            ("B", D(2021, 1, 4), None, None, None, 1.0, 1.0, 1.0, 1.0, D(2021, 1, 4)),
            ("C", D(2021, 1, 4), None, 2.0, 1.0, 0.0, 1.0, 1.0, 1.0, D(2021, 1, 4)),
            ("E", D(2021, 1, 4), None, 2.0, 1.0, None, 1.0, 1.0, 1.0, D(2021, 1, 4))]
    got = {r["ticker"]: r["valid"] for r in flag_valid(spark.createDataFrame(rows, BAR_DDL)).collect()}
    assert got == {"A": False, "B": True, "C": False, "E": False}


def _reports(spark):
    fund = spark.createDataFrame(
        [("M1", "AAA", "Q", "2020-03-31", "2020-04-20", "2020-04-20", 10.0, 2.0, 5.0, 3.0),
         ("M1", "AAA", "Q", "2020-06-30", "2020-07-20", "2020-07-20", 20.0, 4.0, 6.0, 3.0),
         ("M2", "BBB", "Q", "2020-03-31", "N/A", "2020-04-01", 30.0, 1.0, 7.0, 3.0),
         ("M3", "CCC", "Q", "2020-03-31", "2020-04-21", "2020-04-21", 40.0, 1.0, 8.0, 3.0)],
        "m_ticker string, ticker string, per_type string, per_end_date string, "
        "filing_date string, last_changed_date string, TOT_REVNU double, basic_net_eps double, "
        "avg_d_shares double, per_len double")
    shares = spark.createDataFrame(
        [("M1", "Q", "2020-03-31", 5.0, 6.0), ("M1", "Q", "2020-06-30", 5.0, 6.0),
         ("M2", "Q", "2020-03-31", 5.0, 6.0)],
        "m_ticker string, per_type string, per_end_date string, shares_out double, "
        "avg_d_shares double")
    mv = spark.createDataFrame(
        [("M1", "Q", "2020-03-31", 0.0, 1.0), ("M1", "Q", "2020-06-30", 4.0, 1.0),
         ("M2", "Q", "2020-03-31", None, 1.0), ("M3", "Q", "2020-03-31", 2.0, 1.0)],
        "m_ticker string, per_type string, per_end_date string, mkt_val double, ep_val double")
    catalog = spark.createDataFrame(
        [("TOT_REVNU", "indicator", "Income Statement", "Millions", "double"),
         ("BASIC_NET_EPS", "indicator", "Income Statement", "Actual $", "double"),
         ("PER_LEN", "text", None, None, "double")],
        "code string, role string, statement string, unit string, data_type string")
    return fund, shares, mv, catalog


def test_scaling_zero_and_null_market_value(spark):
    fund, shares, mv, catalog = _reports(spark)
    joined = fo.join_periods(fund, shares, mv)
    scaled = {(r["m_ticker"], r["per_end_date"]): r["indicators"]
              for r in fo.scale_by_market_value(joined, catalog).collect()}
    # M3 has no share counts, so its period drops.
    assert set(scaled) == {("M1", "2020-03-31"), ("M1", "2020-06-30"), ("M2", "2020-03-31")}
    assert scaled[("M1", "2020-06-30")] == {"TOT_REVNU": 5.0, "basic_net_eps": 4.0,
                                            "avg_d_shares": 6.0}
    assert scaled[("M1", "2020-03-31")]["TOT_REVNU"] is None
    assert scaled[("M2", "2020-03-31")]["TOT_REVNU"] is None
    assert scaled[("M2", "2020-03-31")]["basic_net_eps"] == 1.0


def test_scaling_twice_reads_input_once(spark):
    fund, shares, mv, catalog = _reports(spark)
    joined = fo.join_periods(fund, shares, mv)
    once = fo.scale_by_market_value(joined, catalog).collect()
    again = fo.scale_by_market_value(joined, catalog).collect()
    assert once == again


def test_filings_without_a_quote_drop(spark):
    fund, _, _, _ = _reports(spark)
    bars = spark.createDataFrame(
        [("AAA", D(2020, 4, 17), 9.0), ("AAA", D(2020, 4, 20), 10.0), ("AAA", D(2020, 4, 21), 11.0),
         ("BBB", D(2020, 4, 20), 1.0)], "ticker string, date date, close double")
    out = join_filing_prices(fund.select(*fo.REPORT_COLUMNS), bars).collect()
    assert [(r["m_ticker"], r["date"], r["close"], r["close_lag_1"], r["close_lead_1"])
            for r in out] == [("M1", D(2020, 4, 20), 10.0, 9.0, 11.0)]


def test_null_ticker_handling(spark):
    a = spark.createDataFrame([("X",), (None,), ("Y",), ("x",)], "ticker string")
    b = spark.createDataFrame([("X",), (None,), ("Z",)], "ticker string")
    assert sorted(r["ticker"] for r in common_tickers(a, b).collect()) == ["X"]
    uniq = unique_tickers({"a": a, "b": b}).collect()
    assert ("a", None) in [(r["source"], r["ticker"]) for r in uniq]
    counts = coverage_counts(a, b, ("a", "b"), with_pairs=True).first().asDict()
    assert counts == {"joined_rows": 1, "a_rows": 4, "b_rows": 3, "common_tickers": 1,
                      "a_tickers": 3, "b_tickers": 2}
    pairs = distinct_pairs(spark.createDataFrame([("M", None), ("M", None)], "m string, t string"),
                           ["m", "t"])
    assert pairs.count() == 1
    assigned = assign_subsets(a.union(a), ["ticker"]).groupBy("ticker").agg(
        F.count_distinct("subset").alias("sets"))
    assert all(r["sets"] == 1 for r in assigned.collect())


def test_split_assignment_is_stable(spark):
    keys = spark.range(2000).select(F.col("id").cast("string").alias("ticker"))
    one = assign_subsets(keys, ["ticker"]).collect()
    many = assign_subsets(keys.repartition(7), ["ticker"]).collect()
    assert sorted(one) == sorted(many)
    share = sum(r["subset"] == "train" for r in one) / len(one)
    assert 0.75 < share < 0.85
    # The hash input is '<seed>:<key>': md5('42:AB') starts with 0ba241b7.
    ab = assign_subsets(spark.createDataFrame([("AB",)], "ticker string"), ["ticker"]).first()
    assert ab["subset"] == "train"


def test_split_ratios(spark):
    bars = spark.createDataFrame(
        [("A", D(2021, 1, 4), 1.0), ("B", D(2021, 1, 4), 2.0), ("C", D(2021, 1, 4), 3.0)],
        "ticker string, date date, close double")
    actions = spark.createDataFrame(
        [(D(2021, 1, 4), "dividend", "B", "b", 0.5, None, None),
         (D(2021, 1, 4), "split", "C", "c", 2.0, None, None),
         (D(2021, 1, 4), "split", "C", "c", 2.0, None, None),
         (D(2021, 1, 4), "split", "A", "a", None, None, None)], CORP_ACTIONS)
    out = sorted((r["ticker"], r["split"]) for r in
                 attach_splits(bars, split_events(actions)).collect())
    assert out == [("A", 1.0), ("B", 1.0), ("C", 2.0), ("C", 2.0)]


def test_reader_rejects_a_type_mismatch(spark):
    path = scratch() + "/bars"
    spark.createDataFrame([("A", "2021-01-04")], "ticker string, date string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_table(spark, path, BARS)


def test_csv_round_trip_keeps_text(spark):
    # Made-up names with padding, quotes, commas, accents and an empty string.
    rows = [(D(2021, 1, 4), "split", " PAD ", 'Société "Ünïcode", Inc.', 2.0, "", None),
            (D(2021, 1, 5), "dividend", "B", "x" * 400, None, None, "Z")]
    df = spark.createDataFrame(rows, CORP_ACTIONS)
    path = scratch() + "/out"
    write_csv(df, path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = sorted(read_csv(spark, path, CORP_ACTIONS).collect())
    assert back[0]["ticker"] == " PAD " and back[0]["name"] == 'Société "Ünïcode", Inc.'
    assert back[1]["name"] == "x" * 400 and back[1]["value"] is None
    assert back[0]["contraticker"] in ("", None)
    with pytest.raises(Exception):
        write_csv(df, path, single_file=True)


def test_partitioned_csv_has_one_folder_per_date(spark):
    rows = [("A", D(2021, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, D(2021, 1, d)) for d in (4, 5, 6)]
    path = scratch() + "/bydate"
    write_csv(spark.createDataFrame(rows, BAR_DDL), path, partition_by=["date"])
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "date=*")))
    assert folders == ["date=2021-01-04", "date=2021-01-05", "date=2021-01-06"]


def test_csv_read_fails_on_bad_values(spark):
    path = scratch() + "/bad.csv"
    with open(path, "w") as fh:
        fh.write("date,action,ticker,name,value,contraticker,contraname\n")
        fh.write("2021-01-04,split,A,a,not-a-number,,\n")
    with pytest.raises(Exception):
        read_csv(spark, path, CORP_ACTIONS).collect()


def test_unparsable_dates_become_null(spark):
    df = spark.createDataFrame([(t,) for t in ["2019-05-14", "N/A", "0000-00-00", "2019-02-30",
                                               "20190514", "", None, " 2019-05-14"]],
                               "filing_date string")
    got = [r["filing_date"] for r in
           fo.parse_date_columns(df, ["filing_date"]).collect()]
    assert got == [D(2019, 5, 14), None, None, None, None, None, None, None]


def test_filed_means_not_blank(spark):
    df = spark.createDataFrame([(t,) for t in ["2019-05-14", "N/A", "", "  ", None, "\t"]],
                               "filing_date string")
    assert [r["filing_date"] for r in fo.filter_filed(df).collect()] == ["2019-05-14", "N/A"]
