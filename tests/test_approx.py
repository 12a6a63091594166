"""Approximate jobs against exact counts and ranks, within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from factorpanel.operators.approx import approx_cut_points, refine_cut_points
from factorpanel.plans import coverage as cv
from factorpanel.plans.inputs import current, raw


def test_distinct_tickers_per_date_within_bound(spark, odd_dir):
    approx = cv.approx_tickers_per_date(spark, odd_dir)
    exact = raw(spark, odd_dir, "daily_bars").groupBy("date").agg(
        F.count_distinct("ticker").alias("exact"))
    both = approx.join(exact, "date", "full")
    assert both.where(F.col("approx_tickers").isNull() | F.col("exact").isNull()).count() == 0
    bad = both.where(F.abs(F.col("approx_tickers") - F.col("exact"))
                     > F.greatest(F.lit(2.0), F.col("exact") * 0.05))
    assert bad.count() == 0


def test_quintile_cut_points_within_rank_bound(spark, odd_dir):
    bars = current(spark, odd_dir).select("ticker", "date", "close").where(
        F.col("close").isNotNull())
    cuts = refine_cut_points(bars, approx_cut_points(bars, "close", 5), "close", 5)
    got = {r["date"]: r["_cuts"] for r in cuts.collect()}
    by_date: dict = {}
    for r in bars.collect():
        by_date.setdefault(r["date"], []).append(r["close"])
    assert set(got) == set(by_date)
    for day, values in by_date.items():
        n = len(values)
        reachable = {sum(v < x for v in values) for x in values} | {n}
        for j, cut in enumerate(got[day], start=1):
            target, bound = j * n / 5, 0.01 * n + 1
            below = sum(v < cut for v in values)
            best = min(abs(a - target) for a in reachable)
            # Ties can make every cut miss the bound; then the cut must be the best possible.
            assert abs(below - target) <= max(bound, best), (day, j, cut, sorted(values))


def test_quintile_job_buckets(spark, odd_dir):
    out = cv.approx_cross_section_quantile(spark, odd_dir)
    assert out.count() == current(spark, odd_dir).count()
    assert out.where(F.col("close").isNull() != F.col("close_quintile").isNull()).count() == 0
    assert out.where((F.col("close_quintile") < 1) | (F.col("close_quintile") > 5)).count() == 0


def test_coverage_estimates_within_bound(spark, odd_dir):
    approx = cv.approx_reconcile_coverage(spark, odd_dir).first().asDict()
    exact = cv.reconcile_coverage(spark, odd_dir).first().asDict()
    for name in ("statement_rows", "price_rows"):
        assert approx[name] == exact[name]
    for name in ("common_tickers", "statement_tickers", "price_feed_tickers"):
        bound = 2 if exact[name] < 100 else 0.02 * exact[name]
        assert abs(approx[name] - exact[name]) <= bound, name
