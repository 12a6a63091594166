"""Upserts and streams on small literal feeds with late, repeated and out-of-order versions.

Each result is compared with a brute-force recomputation over all rows seen so far.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.operators import merge
from factorpanel.operators.actions import attach_splits, split_events
from factorpanel.operators.bars import current_bars
from factorpanel.operators.merge import merge_current, read_around, read_current
from factorpanel.plans.exports import SPLIT_BARS_SCHEMA, read_csv_by_date
from factorpanel.plans.inputs import fundamentals, raw
from factorpanel.plans.statements import build_training_table
from factorpanel.sources.schemas import BARS, CORP_ACTIONS
from factorpanel.streaming import backtest_export, backward_factors, bar_ingest, training_refresh

D = dt.date


def bar(t, day, close, updated, volume=1.0):
    return (t, D(2021, 1, day), close, close, close, close, volume, close, close,
            D(2021, 1, updated))


# Three deliveries of a made-up feed: a restated bar, an exact repeat, a late older version, and
# a bar inserted into the middle of a history.
DELIVERIES = [
    [bar("A", 4, 10.0, 4), bar("A", 5, 11.0, 5), bar("A", 7, 13.0, 7), bar("B", 4, 5.0, 4)],
    [bar("A", 5, 11.5, 9), bar("A", 5, 11.5, 9), bar("B", 5, None, 9), bar("A", 8, 14.0, 9)],
    [bar("A", 5, 11.2, 6), bar("A", 6, 12.0, 10), bar("A", 11, 15.0, 11)],
]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def frame(spark, rows):
    return spark.createDataFrame(rows, BARS)


def stop_at(call: int):
    """A stand-in for the swap of partitions that fails the given time it is called."""
    swap, calls = merge.replace_partitions, []

    def replace(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped between staging and swap")
        swap(*args, **kwargs)

    return replace


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_matches_brute_force_and_is_idempotent(spark):
    base = scratch()
    seen = []
    for i, delivery in enumerate(DELIVERIES):
        seen += delivery
        merge_current(spark, f"{base}/bars", frame(spark, delivery), f"{base}/staging/{i}")
        got = read_current(spark, f"{base}/bars", BARS)
        assert rows_of(got, BARS.fieldNames()) == rows_of(current_bars(frame(spark, seen)),
                                                          BARS.fieldNames())
    merge_current(spark, f"{base}/bars", frame(spark, DELIVERIES[0]), f"{base}/staging/again")
    again = read_current(spark, f"{base}/bars", BARS)
    assert rows_of(again, BARS.fieldNames()) == rows_of(current_bars(frame(spark, seen)),
                                                        BARS.fieldNames())


def test_replayed_batch_reuses_its_staging(spark, monkeypatch):
    base = scratch()
    merge_current(spark, f"{base}/bars", frame(spark, DELIVERIES[0]), f"{base}/staging/0")
    with monkeypatch.context() as patch:
        patch.setattr(merge, "replace_partitions", stop_at(1))
        with pytest.raises(RuntimeError):
            merge_current(spark, f"{base}/bars", frame(spark, DELIVERIES[1]), f"{base}/staging/1")
    # The target may have lost the months that were being replaced; only the staging copy has them.
    merge_current(spark, f"{base}/fresh", frame(spark, DELIVERIES[1]), f"{base}/staging/1")
    expected = current_bars(frame(spark, DELIVERIES[0] + DELIVERIES[1]))
    got = read_current(spark, f"{base}/fresh", BARS)
    assert rows_of(got, BARS.fieldNames()) == rows_of(expected, BARS.fieldNames())


def _land(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_stream_ingest_and_backward_factors_in_any_order(spark):
    base = scratch()
    _land(spark, f"{base}/source", list(reversed(DELIVERIES)), BARS)
    ingested = bar_ingest.ingest_available(spark, f"{base}/source", f"{base}/bars", f"{base}/ck")
    everything = frame(spark, [r for d in DELIVERIES for r in d])
    assert rows_of(ingested, BARS.fieldNames()) == rows_of(current_bars(everything),
                                                           BARS.fieldNames())
    factors = backward_factors.factors_available(spark, f"{base}/source", f"{base}/state")
    expected = current_bars(everything).select(
        "ticker", "date", "close", fx.change("close").alias("close_change"),
        fx.moving_average("close", 5).alias("close_ma5"))
    cols = ["ticker", "date", "close", "close_change", "close_ma5"]
    assert rows_of(factors, cols) == rows_of(expected, cols)


def test_backward_factors_resume_after_a_stop(spark):
    base = scratch()
    cols = ["ticker", "date", "close", "close_change", "close_ma5"]

    def expected(deliveries):
        seen = current_bars(frame(spark, [r for d in deliveries for r in d]))
        return seen.select("ticker", "date", "close", fx.change("close").alias("close_change"),
                           fx.moving_average("close", 5).alias("close_ma5"))

    _land(spark, f"{base}/source", DELIVERIES[:2], BARS)
    first = backward_factors.factors_available(spark, f"{base}/source", f"{base}/state")
    assert rows_of(first, cols) == rows_of(expected(DELIVERIES[:2]), cols)
    # The stream stopped; a later delivery restates a bar and inserts one mid-history, so the
    # restarted stream must pick up only the new file and refresh the bars after the insert.
    _land(spark, f"{base}/source", DELIVERIES[2:], BARS)
    resumed = backward_factors.factors_available(spark, f"{base}/source", f"{base}/state")
    assert rows_of(resumed, cols) == rows_of(expected(DELIVERIES), cols)
    # A restart with no new files changes nothing.
    again = backward_factors.factors_available(spark, f"{base}/source", f"{base}/state")
    assert rows_of(again, cols) == rows_of(expected(DELIVERIES), cols)


@pytest.mark.parametrize("granularity", ["month", "day"])
def test_streamed_export_matches_batch_export(spark, granularity):
    base = scratch()
    actions = [
        [(D(2021, 1, 5), "split", "A", "a", 2.0, None, None)],
        [(D(2021, 1, 5), "split", "A", "a", 2.0, None, None),
         (D(2021, 1, 4), "dividend", "B", "b", 0.1, None, None),
         (D(2021, 1, 8), "split", "A", "a", None, None, None)],
        [],
    ]
    _land(spark, f"{base}/bars", DELIVERIES, BARS)
    _land(spark, f"{base}/actions", [a for a in actions if a], CORP_ACTIONS)
    query = backtest_export.start_backtest_export(
        bar_ingest.bar_stream(spark, f"{base}/bars"),
        backtest_export.action_stream(spark, f"{base}/actions"), f"{base}/state", f"{base}/export",
        granularity)
    query.awaitTermination()
    got = read_csv_by_date(spark, f"{base}/export", SPLIT_BARS_SCHEMA)
    everything = frame(spark, [r for d in DELIVERIES for r in d])
    all_actions = spark.createDataFrame([r for a in actions for r in a], CORP_ACTIONS)
    expected = attach_splits(current_bars(everything), split_events(all_actions))
    cols = SPLIT_BARS_SCHEMA.fieldNames()
    assert rows_of(got, cols) == rows_of(expected, cols)
    assert got.where(F.col("split") == 2.0).count() == 2


SPLITS = [(D(2021, 1, 5), "split", "A", "a", 2.0, None, None),
          (D(2021, 1, 5), "split", "A", "a", 2.0, None, None)]


def _start(spark, job, base, checkpoint):
    """Start one of the bar streams; returns the query and a function that reads its result."""
    bars = bar_ingest.bar_stream(spark, f"{base}/source")
    if job == "bars":
        return (bar_ingest.start_bar_ingest(bars, f"{base}/bars", checkpoint),
                lambda: read_current(spark, f"{base}/bars", BARS))
    if job == "factors":
        return (backward_factors.start_backward_factors(
            bars, f"{base}/bars", f"{base}/factors", checkpoint),
            lambda: read_current(spark, f"{base}/factors", backward_factors.FACTOR_SCHEMA))
    return (backtest_export.start_backtest_export(
        bars, backtest_export.action_stream(spark, f"{base}/actions"), f"{base}/state",
        f"{base}/export", checkpoint=checkpoint),
        lambda: read_csv_by_date(spark, f"{base}/export", SPLIT_BARS_SCHEMA))


def _expected(spark, job, deliveries):
    seen = current_bars(frame(spark, [r for d in deliveries for r in d]))
    if job == "bars":
        return seen
    if job == "factors":
        return seen.select("ticker", "date", "close", fx.change("close").alias("close_change"),
                           fx.moving_average("close", 5).alias("close_ma5"))
    return attach_splits(seen, split_events(spark.createDataFrame(SPLITS, CORP_ACTIONS)))


@pytest.mark.parametrize("job, call", [("bars", 2), ("factors", 3), ("factors", 4),
                                       ("export", 3), ("export", 4)])
def test_stop_between_staging_and_swap_loses_nothing(spark, monkeypatch, job, call):
    base = scratch()
    _land(spark, f"{base}/source", DELIVERIES, BARS)
    _land(spark, f"{base}/actions", [SPLITS], CORP_ACTIONS)
    with monkeypatch.context() as patch:
        patch.setattr(merge, "replace_partitions", stop_at(call))
        with pytest.raises(StreamingQueryException):
            _start(spark, job, base, f"{base}/checkpoint")[0].awaitTermination()
    query, result = _start(spark, job, base, f"{base}/checkpoint")
    query.awaitTermination()
    expected = _expected(spark, job, DELIVERIES)
    assert rows_of(result(), expected.columns) == rows_of(expected, expected.columns)
    # Only the folders of the stopped and of the last batch are left.
    assert len([f for f in os.listdir(f"{base}/checkpoint/staging") if f[0] != "."]) <= 2


@pytest.mark.parametrize("job", ["bars", "factors", "export"])
def test_new_checkpoint_over_existing_state(spark, job):
    base = scratch()
    _land(spark, f"{base}/source", DELIVERIES[:2], BARS)
    _land(spark, f"{base}/actions", [SPLITS], CORP_ACTIONS)
    _start(spark, job, base, f"{base}/first")[0].awaitTermination()
    _land(spark, f"{base}/source", DELIVERIES[2:], BARS)
    query, result = _start(spark, job, base, f"{base}/second")
    query.awaitTermination()
    expected = _expected(spark, job, DELIVERIES)
    assert rows_of(result(), expected.columns) == rows_of(expected, expected.columns)


def test_training_refresh_fills_later_closes_across_a_stop(spark, sf_small, monkeypatch):
    base = scratch()
    reports = fundamentals(spark, sf_small)
    sides = [raw(spark, sf_small, n) for n in ("shares", "market_values", "field_catalog")]
    bars = raw(spark, sf_small, "daily_bars")
    filed = reports.select("ticker", F.expr("try_to_date(filing_date)").alias("date"))
    chosen = [r["ticker"] for r in bars.join(filed, ["ticker", "date"], "left_semi")
              .select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    reports, bars = (t.where(F.col("ticker").isin(chosen)) for t in (reports, bars))
    middle = bars.agg(F.percentile_approx(F.unix_date("date"), 0.5)).first()[0]
    reports.coalesce(1).write.parquet(f"{base}/reports")
    # The later half of every history arrives after the reports were matched.
    for late in (False, True):
        bars.where((F.unix_date("date") > middle) == late).coalesce(1).write.mode(
            "append").parquet(f"{base}/bars")

    def run():
        stream = (spark.readStream.schema(reports.schema).option("maxFilesPerTrigger", 1)
                  .parquet(f"{base}/reports"))
        training_refresh.start_training_refresh(
            stream, bar_ingest.bar_stream(spark, f"{base}/bars"), reports.schema, *sides,
            f"{base}/state").awaitTermination()

    with monkeypatch.context() as patch:
        patch.setattr(merge, "replace_partitions", stop_at(4))
        with pytest.raises(StreamingQueryException):
            run()
    expected = build_training_table(reports, *sides, current_bars(bars))
    columns = [c for c in expected.columns if c != "indicators"]

    def lines(df):
        return sorted(r[0] for r in df.select(F.to_json(F.struct(*columns))).collect())

    def stored():
        return training_refresh.read_training_table(spark, f"{base}/state", expected.schema)

    early = lines(stored())
    run()
    assert lines(stored()) == lines(expected) != early


def test_bars_without_reports_leave_the_training_table_as_it_is(spark, sf_small):
    base = scratch()
    reports = fundamentals(spark, sf_small)
    sides = [raw(spark, sf_small, n) for n in ("shares", "market_values", "field_catalog")]
    reports.coalesce(1).write.parquet(f"{base}/reports")
    raw(spark, sf_small, "daily_bars").coalesce(1).write.parquet(f"{base}/bars")

    def files():
        stream = spark.readStream.schema(reports.schema).parquet(f"{base}/reports")
        training_refresh.start_training_refresh(
            stream, bar_ingest.bar_stream(spark, f"{base}/bars"), reports.schema, *sides,
            f"{base}/state").awaitTermination()
        table = spark.read.parquet(f"{base}/state/table")
        return table.agg(F.min("date")).first()[0], sorted(table.inputFiles())

    filed_on, before = files()
    frame(spark, [("no filer", filed_on, *[1.0] * 7, filed_on)]).coalesce(1).write.mode(
        "append").parquet(f"{base}/bars")
    assert files() == (filed_on, before)


def test_read_around_reads_near_periods_and_widens_over_gaps(spark):
    base = scratch()
    start = D(2019, 1, 1)
    daily = [("A", start + dt.timedelta(days=i)) for i in range(0, 730)]
    # Ticker B trades ten days, pauses for a year and a half, then trades again.
    gapped = [("B", start + dt.timedelta(days=i)) for i in list(range(10)) + list(range(600, 610))]
    rows = [(t, day, 1.0, 1.0, 1.0, float(day.toordinal() % 97), 1.0, 1.0, 1.0, day)
            for t, day in daily + gapped]
    merge_current(spark, f"{base}/bars", frame(spark, rows), f"{base}/staging/0")

    recent = spark.createDataFrame([("A", start + dt.timedelta(days=729))], "ticker string, date date")
    near = read_around(spark, f"{base}/bars", BARS, recent, 4, 4)
    span = near.agg(F.min("date"), F.max("date")).first()
    assert (span[1] - span[0]).days < 70
    assert near.count() >= 5

    after_gap = spark.createDataFrame([("B", start + dt.timedelta(days=600))],
                                      "ticker string, date date")
    wide = read_around(spark, f"{base}/bars", BARS, after_gap, 4, 4)
    b_dates = sorted(r["date"] for r in wide.where(F.col("ticker") == "B").collect())
    assert b_dates[0] <= start + dt.timedelta(days=9)
    assert len([d for d in b_dates if d < start + dt.timedelta(days=600)]) >= 4


def test_read_around_gives_whole_histories_to_a_wide_batch(spark):
    base = scratch()
    days = [D(2019, 1, 1) + dt.timedelta(days=7 * i) for i in range(104)]
    rows = [("A", day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, day) for day in days]
    merge_current(spark, f"{base}/bars", frame(spark, rows), f"{base}/staging/0")
    touched = spark.createDataFrame([("A", day) for day in days[:60]], "ticker string, date date")
    assert read_around(spark, f"{base}/bars", BARS, touched, 4, 4).count() == len(days)


def test_merged_rows_move_between_tasks_once(spark):
    bars = frame(spark, DELIVERIES[0] + DELIVERIES[1]).withColumn(
        merge.PERIOD_COLUMN, merge.period_of("date"))
    newest = merge.newest_by_period(bars, ("ticker", "date"), "lastupdated", 1)
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert newest.count() == 6


def test_small_batch_writes_its_date_folders_from_all_cores(spark):
    base = scratch()
    days = [D(2021, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    rows = [(t, day, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, day) for t in "ABCDEFGH" for day in days]
    _land(spark, f"{base}/bars", [rows], BARS)
    _land(spark, f"{base}/actions", [SPLITS], CORP_ACTIONS)
    backtest_export.start_backtest_export(
        bar_ingest.bar_stream(spark, f"{base}/bars"),
        backtest_export.action_stream(spark, f"{base}/actions"), f"{base}/state",
        f"{base}/export").awaitTermination()
    files = glob.glob(f"{base}/export/date=*/*.csv")
    assert len(files) == len(days)
    # A file is named for the task that wrote it.
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1
    # The folders are written once, not copied from a staging folder.
    assert not glob.glob(f"{base}/state/checkpoint/staging/*/export")


def test_late_bars_leave_stored_periods_until_they_outgrow_them(spark, monkeypatch):
    monkeypatch.setattr(merge, "SMALL_TABLE", 0)
    base = scratch()
    seen = []

    def merged_files(number):
        seen.extend(DELIVERIES[number])
        merge_current(spark, f"{base}/bars", frame(spark, DELIVERIES[number]),
                      f"{base}/staging/{number}")
        got = read_current(spark, f"{base}/bars", BARS)
        assert rows_of(got, BARS.fieldNames()) == rows_of(current_bars(frame(spark, seen)),
                                                          BARS.fieldNames())
        return glob.glob(f"{base}/bars/{merge.PERIOD_COLUMN}=*/*.parquet")

    first = merged_files(0)
    assert merged_files(1) == first
    monkeypatch.setattr(merge, "MOST_LATE", 0)
    assert not set(merged_files(2)) & set(first)
    assert spark.read.parquet(f"{base}/bars").count() == current_bars(frame(spark, seen)).count()
    assert spark.read.parquet(merge.late_path(f"{base}/bars")).isEmpty()


@pytest.mark.parametrize("job, most_late", [("factors", 100), ("factors", 0.5), ("export", 100)])
def test_streams_over_late_rows(spark, monkeypatch, job, most_late):
    monkeypatch.setattr(merge, "SMALL_TABLE", 0)
    monkeypatch.setattr(merge, "MOST_LATE", most_late)
    base = scratch()
    _land(spark, f"{base}/source", DELIVERIES, BARS)
    _land(spark, f"{base}/actions", [SPLITS], CORP_ACTIONS)
    query, result = _start(spark, job, base, f"{base}/checkpoint")
    query.awaitTermination()
    expected = _expected(spark, job, DELIVERIES)
    assert rows_of(result(), expected.columns) == rows_of(expected, expected.columns)
