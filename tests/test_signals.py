"""Signal jobs against SQL, and their operators against plain computations on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.operators.cross_section import neutralise, rank_all
from factorpanel.operators.datasplit import assign_periods, with_label_end
from factorpanel.operators.exponential import exponential_factors
from factorpanel.plans import exports as ex
from factorpanel.plans import signals as sg
from oracle import assert_same

DAY = dt.date(2020, 1, 1)
JOBS = [
    (ex.split_by_time, ex.PURGED_PERIODS_SQL),
    (sg.neutralise_factor, sg.NEUTRAL_MOMENTUM_SQL),
    (sg.rank_all_moves, sg.ALL_MOVES_RANKED_SQL),
]


@pytest.mark.parametrize("job,sql", [pytest.param(j, s, id=j.__name__) for j, s in JOBS])
def test_job_matches_sql(spark, odd_dir, sf_mid, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
    assert assert_same(job(spark, sf_mid), sql, sf_mid) > 0


def test_neutral_factor_is_the_residual_of_a_fit(spark):
    rng = random.Random(2)
    rows = [(f"T{i}", DAY + dt.timedelta(i % 3), rng.gauss(0, 5), rng.choice("abcd"),
             rng.choice([1.5, 2.0, rng.gauss(3, 1)])) for i in range(90)]
    rows += [("ONLY", DAY, 3.0, "alone", 7.0), ("X", DAY + dt.timedelta(9), 1.0, "a", 2.0),
             ("Y", DAY + dt.timedelta(9), 4.0, "a", 2.0)]
    got = {(r["ticker"], r["date"]): r["left"] for r in neutralise(
        spark.createDataFrame(rows, "ticker string, date date, f double, g string, x double"),
        "f", "g", "x", "left").collect()}
    assert len(got) == len(rows) and got["ONLY", DAY] == 0
    for date in {r[1] for r in rows}:
        day = [r for r in rows if r[1] == date]
        groups = sorted({r[3] for r in day})
        matrix = np.array([[r[3] == g for g in groups] + [r[4]] for r in day], float)
        factor = np.array([r[2] for r in day])
        rest = factor - matrix @ np.linalg.lstsq(matrix, factor, rcond=None)[0]
        assert np.allclose(rest, [got[r[0], date] for r in day], atol=1e-8)


@pytest.mark.parametrize("values", [[1.0] * 600, [1.0] * 400 + [float(i) for i in range(-50, 150)],
                                    [i / 7 for i in range(300)], [2.0], []])
def test_ranks_hold_across_ranges(spark, values):
    """Most values are equal, so they fill several ranges."""
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame(list(enumerate(values)), "id long, v double").repartition(5)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = rank_all(rows, "v", ("id",)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    ordered = sorted(values)
    assert len(got) == len(values)
    assert all(r["rank"] == ordered.index(r["v"]) + 1 and r["total"] == len(values) for r in got)


def test_exponential_factors_carry_on_over_nulls(spark):
    closes = [None, 10.0, 12.0, None, -1.0, 5.0, 6.0, 6.6]
    bars = [("A", DAY + dt.timedelta(i), c) for i, c in enumerate(closes)]
    bars += [("B", DAY, None)]
    got = exponential_factors(spark.createDataFrame(
        bars[::-1], "ticker string, date date, close double")).orderBy("ticker", "date").collect()
    average = variance = before = None
    for row, close in zip(got, closes):
        if close is not None:
            average = close if average is None else 2 / 13 * close + 11 / 13 * average
        if close is not None and before is not None and close > 0 and before > 0:
            square = (100 * math.log(close / before)) ** 2
            variance = square if variance is None else 0.06 * square + 0.94 * variance
        before = close
        assert row["close_ewma_12"] == (average if average is None else pytest.approx(average))
        assert row["volatility"] == (
            None if variance is None else pytest.approx(math.sqrt(variance)))
    assert got[-1]["ticker"] == "B" and got[-1]["close_ewma_26"] is None


def test_a_long_history_stays_finite(spark):
    bars = spark.range(20_000).select(F.lit("A").alias("ticker"), F.date_add(
        F.lit(dt.date(1950, 1, 1)), F.col("id").cast("int")).alias("date"),
        F.lit(3.0).alias("close"))
    rows = exponential_factors(bars).agg(F.min("close_ewma_26"), F.max("close_ewma_26"),
                                         F.max("volatility")).first()
    assert tuple(rows) == pytest.approx((3.0, 3.0, 0.0))


def test_labels_that_reach_a_later_set_are_purged(spark):
    bars = spark.createDataFrame([("A", DAY + dt.timedelta(i)) for i in range(10)]
                                 + [("B", DAY + dt.timedelta(i)) for i in (0, 1)],
                                 "ticker string, date date")
    rows = with_label_end(bars, bars, horizon=2)
    ends = {(r["ticker"], (r["date"] - DAY).days): (r["label_end"] - DAY).days
            for r in rows.collect()}
    assert ends["A", 0] == 2 and ends["A", 8] == ends["A", 9] == 9 and ends["B", 0] == 1
    got = {(r["ticker"], (r["date"] - DAY).days): r["subset"] for r in assign_periods(rows).collect()}
    # Of 12 rows, 10 lie before day 8 (0.83) and 11 before day 9 (0.92).
    assert [got["A", i] for i in range(10)] == ["train"] * 6 + ["purged", "purged", "purged", "test"]
    assert got["B", 0] == got["B", 1] == "train"


def test_split_folders_hold_the_full_rows(spark, sf_mid, tmp_path):
    rows = ex.split_by_time(spark, sf_mid, out_dir=str(tmp_path / "sets"))
    counts = {r["subset"]: r["count"] for r in rows.groupBy("subset").count().collect()}
    for subset in ("train", "dev", "test"):
        stored = spark.read.parquet(str(tmp_path / "sets" / f"subset={subset}"))
        assert stored.count() == counts[subset] and "indicators" in stored.columns
