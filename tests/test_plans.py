"""Physical-plan checks: no cartesian products or Python UDFs, merged windows, pushdown, pruning."""

from __future__ import annotations

import pytest

from factorpanel.plans import coverage as cv
from factorpanel.plans import panel_factors as pf
from factorpanel.plans import statements as st
from factorpanel.plans.inputs import current


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    pf.close_change, pf.forward_close_path, pf.daily_factor_panel, pf.factor_of_factor,
    pf.top_ranked_per_date, pf.custom_factor, st.join_periods, st.filter_filed,
    cv.reconcile_coverage, cv.reconcile_masters, cv.filter_universe, cv.unique_tickers,
    cv.approx_reconcile_coverage, cv.union_price_feeds,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python_udf(spark, sf_small, job):
    plan = physical(job(spark, sf_small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_forward_path_is_one_window(spark, sf_small):
    plan = physical(pf.forward_close_path(spark, sf_small))
    assert plan.count("Window [") == 1


def test_current_bars_combine_before_the_shuffle(spark, sf_small):
    plan = physical(pf.close_change(spark, sf_small))
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan


def test_ticker_filter_reaches_the_scan(spark, sf_small):
    plan = physical(cv.filter_ticker(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,BDZK)]" in plan


def test_narrow_projection_reads_few_columns(spark, sf_small):
    df = st.select_fields(spark, sf_small)
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.output().size() == len(df.columns) < 249


def test_time_series_then_cross_section_shuffles(spark, sf_small):
    plan = physical(pf.daily_factor_panel(spark, sf_small))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 3


def test_bars_without_reports_drop_before_the_price_window(spark, sf_small):
    table = st.build_training_table(*st._inputs(spark, sf_small), current(spark, sf_small))
    plan = physical(table)
    assert plan.index("Window [") < plan.index("LeftSemi")
