"""Silent tickers from a bar stream, and drift between deliveries, on made-up bars."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from factorpanel.operators.drift import compare_deliveries, merge_summaries, summarise_deliveries
from factorpanel.plans.signals import PRICE_COLUMNS, delivery_drift
from factorpanel.sources.schemas import BARS
from factorpanel.streaming.bar_ingest import bar_stream
from factorpanel.streaming.quote_gaps import (current_silences, silences_available,
                                              start_quote_watch)
from oracle import duck

DAY = dt.date(2020, 1, 1)


def silences_of(days):
    """Silences by ticker from the days on which each has a bar."""
    latest = max(max(d) for d in days.values())
    found = set()
    for ticker, dates in days.items():
        dates = sorted(set(dates))
        for last, resumed in zip(dates, [*dates[1:], None]):
            silent = (latest if resumed is None else resumed) - last
            if silent > 10:
                found.add((ticker, last, resumed, silent))
    return found


def land(spark, folder, bars):
    rows = [(t, DAY + dt.timedelta(d)) for t, d in bars]
    empty = spark.createDataFrame([], BARS)
    (empty.unionByName(spark.createDataFrame(rows, "ticker string, date date"),
                       allowMissingColumns=True)
     .select(BARS.fieldNames()).coalesce(1).write.mode("append").parquet(folder))


def as_days(rows):
    return {(r["ticker"], (r["last_date"] - DAY).days,
             r["resumed_date"] and (r["resumed_date"] - DAY).days, r["silent_days"])
            for r in rows.collect()}


def test_silences_follow_every_arrival(spark, tmp_path):
    source, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    land(spark, source, [("A", 0), ("A", 5), ("B", 0), ("B", 30), ("C", 25)])
    assert current_silences(spark, checkpoint).collect() == []
    got = as_days(silences_available(spark, source, checkpoint))
    assert got == {("A", 5, None, 25), ("B", 0, 30, 30)}
    # A is back, and a late bar cuts B's silence in two of which one is short.
    land(spark, source, [("A", 40), ("B", 10), ("B", 10), ("B", 30)])
    got = as_days(silences_available(spark, source, checkpoint))
    assert got == {("A", 5, 40, 35), ("B", 10, 30, 20), ("C", 25, None, 15)}
    # More late bars withdraw the rest of it.
    land(spark, source, [("B", 20), ("B", 38)])
    got = as_days(silences_available(spark, source, checkpoint))
    assert got == {("A", 5, 40, 35), ("C", 25, None, 15)}


def test_any_order_and_a_stop_give_the_same_silences(spark, tmp_path):
    rng = random.Random(6)
    days = {t: [d for d in range(300) if rng.random() < share]
            for t, share in (("A", 0.05), ("B", 0.1), ("C", 0.02), ("D", 0.5))}
    bars = [(t, d) for t, dates in days.items() for d in dates] * 2
    rng.shuffle(bars)
    source, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    for part in range(4):
        land(spark, source, bars[part::4])
    query = start_quote_watch(bar_stream(spark, source), checkpoint)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    assert as_days(silences_available(spark, source, checkpoint)) == silences_of(days)


DRIFT_SQL = """
WITH v AS (
  UNPIVOT (SELECT date_trunc('month', lastupdated) AS month, """ + ", ".join(PRICE_COLUMNS) + """
           FROM daily_bars) ON """ + ", ".join(PRICE_COLUMNS) + """ INTO NAME c VALUE x
)
, m AS (SELECT c, month, lag(month) OVER (PARTITION BY c ORDER BY month) AS old, count(*) AS n
        FROM v GROUP BY c, month)
, p AS (SELECT m.c, m.month, x, 1.0 / n AS now, 0.0 AS old FROM m JOIN v USING (c, month)
        WHERE m.old IS NOT NULL
        UNION ALL
        SELECT m.c, m.month, x, 0.0, 1.0 / b.n FROM m JOIN v ON v.c = m.c AND v.month = m.old
        JOIN m b ON b.c = m.c AND b.month = m.old)
, s AS (SELECT c, month, abs(sum(now - old) OVER (PARTITION BY c, month ORDER BY x)) AS d FROM p)
SELECT month, c, max(d) FROM s GROUP BY ALL
"""


def test_drift_is_near_the_exact_distance(spark, sf_mid):
    exact = {(m if type(m) is dt.date else m.date(), c): d for m, c, d in duck(DRIFT_SQL, sf_mid)[1]}
    got = {(r["month"], r["column_name"]): r["distance"]
           for r in delivery_drift(spark, sf_mid).collect() if r["distance"] is not None}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - float(exact[k])) for k in got) < 0.01


def test_summaries_of_parts_are_merged_and_compared(spark):
    month = dt.date(2020, 2, 1)
    old = [(dt.date(2020, 1, 5), float(i), None) for i in range(1000)]
    new = [(dt.date(2020, 2, 5), float(i), 1.0) for i in range(500, 1500)]
    none = [(dt.date(2020, 3, 5), None, 2.0)]

    def summary(rows):
        return summarise_deliveries(spark.createDataFrame(
            rows, "lastupdated date, a double, b double"), ["a", "b"])

    parts = summary(old).union(summary(new[::2])).union(summary(new[1::2])).union(summary(none))
    got = {(r["month"].month, r["column_name"]): tuple(r)[2:]
           for r in compare_deliveries(merge_summaries(parts)).collect()}
    assert got[1, "a"] == (1000, 0, None) and got[1, "b"] == (1000, 1000, None)
    assert got[month.month, "a"] == (1000, 0, pytest.approx(0.5, abs=0.01))
    assert got[2, "b"] == (1000, 0, None)
    assert got[3, "a"] == (1, 1, None) and got[3, "b"] == (1, 0, pytest.approx(1.0))


def test_small_batches_write_few_files(spark, tmp_path):
    source, checkpoint = str(tmp_path / "bars"), tmp_path / "checkpoint"
    land(spark, source, [(t, d) for t in "ABCDEFGH" for d in (0, 20)])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert silences_available(spark, source, str(checkpoint)).count() == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len(list((checkpoint / "stretches" / "0").glob("*.parquet"))) == 1
