"""Factor values on small literal panels, including the edge cases of each formula."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.operators.factor_sets import apply_stages, factor_table

D = dt.date


def five_rows(spark):
    rows = [
        ("ticker1", D(2020, 2, 10), 1.0, 34.0, 12.0),
        ("ticker1", D(2020, 2, 11), -0.5, 35.0, 9.0),
        ("ticker1", D(2020, 2, 12), 2.0, 34.0, 4.0),
        ("ticker2", D(2020, 2, 10), 1.0, 33.0, 17.0),
        ("ticker2", D(2020, 2, 11), 50.0, 34.5, 22.0),
    ]
    return spark.createDataFrame(rows, "ticker string, date date, s1 double, s2 double, s3 double")


def column(df, name):
    """Values of one column ordered by ticker then date."""
    return [r[name] for r in df.orderBy("ticker", "date").collect()]


def approx(values, expected, places=6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, abs_tol=10 ** -places), (values, expected)


def test_five_row_panel_time_series(spark):
    out = five_rows(spark).select(
        "ticker", "date",
        fx.change("s1").alias("c1"), fx.change("s2").alias("c2"),
        fx.forward_change("s1", 1).alias("f1"),
        fx.forward_log_return("s1", 1).alias("l1"), fx.forward_log_return("s2", 1).alias("l2"),
        fx.moving_average("s2", 2).alias("m2"))
    approx(column(out, "c1"), [None, -1.5, 2.5, None, 49.0])
    approx(column(out, "c2"), [None, 1.0, -1.0, None, 1.5])
    approx(column(out, "f1"), [-1.5, 2.5, None, 49.0, None])
    approx(column(out, "l1"), [None, None, None, 391.202301, None])
    approx(column(out, "l2"), [2.898754, -2.898754, None, 4.445176, None])
    approx(column(out, "m2"), [34.0, 34.5, 34.5, 33.0, 33.75])


def test_five_row_panel_cross_section(spark):
    out = five_rows(spark).select("ticker", "date", fx.cross_section_rank("s1").alias("r1"),
                                  fx.cross_section_rank("s2").alias("r2"))
    assert column(out, "r1") == [1, 1, 1, 1, 2]
    assert column(out, "r2") == [2, 2, 1, 1, 1]


def test_factor_of_factor_stages(spark):
    out = apply_stages(five_rows(spark), [
        {"chg": fx.change("s1")},
        {"rank_chg": fx.cross_section_rank("chg"), "ma2_chg": fx.moving_average("chg", 2)},
    ])
    assert column(out, "rank_chg") == [1, 1, 1, 1, 2]
    approx(column(out, "ma2_chg"), [None, -1.5, 0.5, None, 49.0])


def test_declared_table_keeps_only_inputs_and_factors(spark):
    out = factor_table(five_rows(spark), ["s2"], [
        {"ma2_s2": fx.moving_average("s2", 2), "ret_s2": fx.forward_log_return("s2", 1)},
        {"ma2_ret_s2": fx.moving_average("ret_s2", 2)},
        {"s2": F.col("s2")},
    ])
    assert out.columns == ["ticker", "date", "s2", "ma2_s2", "ret_s2", "ma2_ret_s2"]
    approx(column(out, "ma2_ret_s2"), [2.898754, 0.0, -2.898754, 4.445176, 4.445176])


def test_one_ticker_series_change(spark):
    rows = [("T", D(2020, 2, 10 + i), v) for i, v in enumerate([1.0, -0.5, 2.0, 1.0, 5.0])]
    df = spark.createDataFrame(rows, "ticker string, date date, s1 double")
    approx(column(df.select("ticker", "date", fx.change("s1").alias("w")), "w"),
           [None, -1.5, 2.5, -1.0, 4.0])


def test_single_row_history(spark):
    df = spark.createDataFrame([("A", D(2021, 1, 4), 10.0)], "ticker string, date date, close double")
    row = df.select(fx.lead_value("close", 1).alias("lead"), fx.lag_value("close", 1).alias("lag"),
                    fx.moving_average("close", 60).alias("ma"),
                    fx.forward_path("close", 3).alias("path")).first()
    assert row["lead"] is None and row["lag"] is None
    assert row["ma"] == 10.0
    assert row["path"] == [None, None, None]


def test_gap_rows_versus_calendar_frame(spark):
    # Ticker A trades on the 1st, 2nd and then the 20th: row offsets step over the gap.
    rows = [("A", D(2021, 3, 1), 1.0), ("A", D(2021, 3, 2), 2.0), ("A", D(2021, 3, 20), 4.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = df.select("ticker", "date", fx.lag_value("close", 1).alias("prev"),
                    fx.calendar_rolling_sum("close", 7).alias("week"),
                    fx.rolling_sum("close", 2).alias("two"))
    assert column(out, "prev") == [None, 1.0, 2.0]
    assert column(out, "week") == [1.0, 3.0, 4.0]
    assert column(out, "two") == [1.0, 3.0, 6.0]


def test_nulls_inside_frames(spark):
    rows = [("A", D(2021, 3, d), v) for d, v in [(1, None), (2, None), (3, 3.0), (4, None)]]
    df = spark.createDataFrame(rows, "ticker string, date date, x double")
    out = df.select("ticker", "date", fx.moving_average("x", 2).alias("m"),
                    fx.rolling_sum("x", 2).alias("s"), fx.trailing_mean("x", 1).alias("t"))
    assert column(out, "m") == [None, None, 3.0, 3.0]
    assert column(out, "s") == [None, None, 3.0, 3.0]
    assert column(out, "t") == [None, None, 3.0, 3.0]


def test_non_positive_prices_give_null_log_returns(spark):
    rows = [("A", D(2021, 3, d), v) for d, v in [(1, 10.0), (2, 0.0), (3, -5.0), (4, 20.0)]]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = df.select("ticker", "date", fx.log_return("close").alias("b"),
                    fx.forward_log_return("close", 1).alias("f"))
    assert column(out, "b") == [None, None, None, None]
    assert column(out, "f") == [None, None, None, None]


def test_ties_and_nulls_on_one_date(spark):
    rows = [("D", 5.0), ("C", None), ("B", 5.0), ("A", 1.0), ("E", None)]
    df = spark.createDataFrame([(t, D(2021, 1, 4), v) for t, v in rows],
                               "ticker string, date date, close double")
    out = df.select("ticker", fx.cross_section_rank("close").alias("r"),
                    fx.cross_section_dense_rank("close").alias("d"),
                    fx.cross_section_quantile("close", 2).alias("q")).orderBy("ticker")
    got = {r["ticker"]: (r["r"], r["d"], r["q"]) for r in out.collect()}
    # Nulls first (C, E), then 1.0 (A), then the tie at 5.0 (B, D), buckets by ticker.
    assert got == {"C": (1, 1, 1), "E": (1, 1, 1), "A": (3, 2, 1), "B": (4, 3, 2),
                   "D": (4, 3, 2)}


def test_quantile_bucket_sizes(spark):
    df = spark.createDataFrame([(f"T{i:02d}", D(2021, 1, 4), float(i)) for i in range(7)],
                               "ticker string, date date, close double")
    buckets = column(df.select("ticker", "date", fx.cross_section_quantile("close", 5).alias("b")),
                     "b")
    assert buckets == [1, 1, 2, 2, 3, 4, 5]
    few = df.where(F.col("close") < 3).select("ticker", "date",
                                              fx.cross_section_quantile("close", 5).alias("b"))
    assert column(few, "b") == [1, 2, 3]


def test_constant_cross_section_zscore_is_null(spark):
    rows = [("A", 7.0), ("B", 7.0), ("C", None)]
    df = spark.createDataFrame([(t, D(2021, 1, 4), v) for t, v in rows],
                               "ticker string, date date, volume double")
    out = df.select("ticker", "date", fx.cross_section_zscore("volume").alias("z"),
                    fx.cross_section_demean("volume").alias("d"))
    assert column(out, "z") == [None, None, None]
    assert column(out, "d") == [0.0, 0.0, None]


def test_zscore_values(spark):
    rows = [("A", 1.0), ("B", 3.0)]
    df = spark.createDataFrame([(t, D(2021, 1, 4), v) for t, v in rows],
                               "ticker string, date date, volume double")
    assert column(df.select("ticker", "date", fx.cross_section_zscore("volume").alias("z")),
                  "z") == [-1.0, 1.0]


def test_compare_and_invalid_arguments(spark):
    df = five_rows(spark).select("ticker", "date", fx.compare("s1", "s3", "<").alias("lt"))
    assert column(df, "lt") == [True, True, True, True, False]
    with pytest.raises(ValueError):
        fx.moving_average("s1", 0)
    with pytest.raises(ValueError):
        fx.lead_value("s1", 0)


def test_factors_ignore_input_order_and_partitioning(spark):
    base = five_rows(spark)
    shuffled = base.repartition(3).orderBy(F.rand(7))

    def cols(df):
        return df.select("ticker", "date", fx.change("s1").alias("c"),
                         fx.cross_section_rank("s2").alias("r"))

    assert sorted(cols(base).collect()) == sorted(cols(shuffled).collect())


def test_row_frames_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for t in ("A", "B"):
        for i in range(90):
            v = None if rng.random() < 0.15 else float(rng.randint(-50, 50))
            rows.append((t, D(2021, 1, 1) + dt.timedelta(days=i * 2), v))
    df = spark.createDataFrame(rows, "ticker string, date date, x double")
    out = df.select("ticker", "date", fx.rolling_sum("x", 30).alias("s30"),
                    fx.rolling_sum("x", 2).alias("s2"), fx.trailing_mean("x", 30).alias("m31"),
                    fx.lead_value("x", 3).alias("l3"))
    got = {(r["ticker"], r["date"]): r for r in out.collect()}
    for t in ("A", "B"):
        series = [v for tt, _, v in rows if tt == t]
        dates = [d for tt, d, _ in rows if tt == t]
        for i, day in enumerate(dates):
            def frame(n):
                return [v for v in series[max(0, i - n + 1): i + 1] if v is not None]
            r = got[(t, day)]
            assert r["s30"] == (sum(frame(30)) if frame(30) else None)
            assert r["s2"] == (sum(frame(2)) if frame(2) else None)
            m = frame(31)
            assert (r["m31"] is None) == (not m)
            if m:
                assert math.isclose(r["m31"], sum(m) / len(m), rel_tol=1e-12)
            assert r["l3"] == (series[i + 3] if i + 3 < len(series) else None)
