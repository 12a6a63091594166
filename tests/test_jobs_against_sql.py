"""Every job compared with its SQL statement, run by DuckDB over the same Parquet tables.

The odd-rows tables carry nulls, repeated rows and repeated keys; the jobs that write many small
files run on the smallest scale.
"""

from __future__ import annotations

import pytest

from factorpanel.plans import coverage as cv
from factorpanel.plans import exports as ex
from factorpanel.plans import panel_factors as pf
from factorpanel.plans import statements as st
from oracle import assert_same

PANEL_JOBS = [
    (pf.close_change, pf.CLOSE_CHANGE_SQL),
    (pf.close_forward_change, pf.CLOSE_FORWARD_CHANGE_SQL),
    (pf.close_forward_log_return, pf.CLOSE_FORWARD_LOG_RETURN_SQL),
    (pf.close_log_return, pf.CLOSE_LOG_RETURN_SQL),
    (pf.moving_average, pf.VOLUME_MOVING_AVERAGE_SQL),
    (pf.trailing_mean, pf.VOLUME_TRAILING_MEAN_SQL),
    (pf.rolling_sum, pf.VOLUME_ROLLING_SUM_SQL),
    (pf.close_lead, pf.CLOSE_LEAD_SQL),
    (pf.forward_close_path, pf.FORWARD_CLOSE_PATH_SQL),
    (pf.close_context, pf.CLOSE_CONTEXT_SQL),
    (pf.close_long_context, pf.CLOSE_LONG_CONTEXT_SQL),
    (pf.observation_number, pf.OBSERVATION_NUMBER_SQL),
    (pf.calendar_rolling_sum, pf.CLOSE_WEEK_SUM_SQL),
    (pf.cross_section_rank, pf.CLOSE_RANK_SQL),
    (pf.cross_section_dense_rank, pf.CLOSE_DENSE_RANK_SQL),
    (pf.cross_section_quantile, pf.CLOSE_QUINTILE_SQL),
    (pf.cross_section_demean, pf.CLOSE_DEMEANED_SQL),
    (pf.cross_section_zscore, pf.VOLUME_ZSCORE_SQL),
    (pf.add_factors_demo, pf.ADDED_FACTORS_SQL),
    (pf.factor_of_factor, pf.CLOSE_CHANGE_RANK_AND_AVERAGE_SQL),
    (pf.declared_factor_table, pf.DECLARED_FACTOR_TABLE_SQL),
    (pf.nested_factor_table, pf.NESTED_FACTOR_CHAIN_SQL),
    (pf.compare_columns, pf.CLOSE_ABOVE_AVERAGE_SQL),
    (pf.factor_screen, pf.RISING_CLOSE_SQL),
    (pf.top_ranked_per_date, pf.TOP_RISERS_SQL),
    (pf.daily_factor_panel, pf.DAILY_FACTOR_PANEL_SQL),
]

STATEMENT_JOBS = [
    (st.join_periods, st.PERIOD_JOIN_SQL),
    (st.scaled_fundamentals, st.SCALED_STATEMENTS_SQL),
    (st.training_table, st.TRAINING_TABLE_SQL),
    (st.filing_prices, st.FILING_PRICES_SQL),
    (st.labelled_reports, st.LABELLED_REPORTS_SQL),
    (st.curated_feature_matrix, st.CURATED_FEATURE_MATRIX_SQL),
    (st.select_fields, st.SELECTED_FIELDS_SQL),
    (st.project_rename, st.SHARE_COUNTS_SQL),
    (st.filter_filed, st.FILED_REPORTS_SQL),
    (st.distinct_filers, st.DISTINCT_FILERS_SQL),
    (st.parse_dates, st.PARSED_FILING_DATES_SQL),
    (st.check_report_keys, st.REPEATED_PERIOD_KEYS_SQL),
    (st.load_fundamentals, st.PARSED_STATEMENT_DATES_SQL),
]

COVERAGE_JOBS = [
    (cv.filter_ticker, cv.FUND_TICKER_ROWS_SQL),
    (cv.filter_universe, cv.LIVE_EQUITY_BARS_SQL),
    (cv.unique_tickers, cv.UNIQUE_TICKERS_SQL),
    (cv.common_tickers, cv.COMMON_TICKERS_SQL),
    (cv.tickers_per_date, cv.ROWS_PER_DATE_SQL),
    (cv.dates_per_ticker, cv.DATES_PER_TICKER_SQL),
    (cv.join_masters, cv.JOINED_MASTERS_SQL),
    (cv.reconcile_masters, cv.MASTER_RECONCILIATION_SQL),
    (cv.reconcile_coverage, cv.COVERAGE_SQL),
    (cv.split_events, cv.SPLIT_EVENTS_SQL),
    (cv.union_price_feeds, cv.STACKED_FEEDS_SQL),
    (ex.read_prices, ex.DAILY_BARS_SQL),
    (ex.bars_with_splits, ex.BARS_WITH_SPLITS_SQL),
    (ex.load_daily_bars, ex.CURRENT_BARS_VALIDITY_SQL),
    (ex.csv_sink_single, ex.CORP_ACTIONS_SQL),
    (ex.split_rows, ex.ROW_SUBSETS_SQL),
    (ex.split_by_ticker, ex.TICKER_SUBSETS_SQL),
    (ex.sample_universe, ex.SAMPLE_ROW_COUNTS_SQL),
]

FILE_PER_DATE_JOBS = [
    (ex.backtest_export, ex.BARS_WITH_SPLITS_SQL),
    (ex.csv_sink_partitioned, ex.CURRENT_BARS_SQL),
]


def cases(pairs):
    return [pytest.param(job, sql, id=job.__name__) for job, sql in pairs]


@pytest.mark.parametrize("job,sql", cases(PANEL_JOBS + STATEMENT_JOBS + COVERAGE_JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", cases(STATEMENT_JOBS[:5]))
def test_statement_job_matches_sql_at_scale(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", cases(FILE_PER_DATE_JOBS))
def test_file_per_date_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_flagship_row_counts(spark, sf_small, sf_mid):
    assert st.training_table(spark, sf_small).count() > 0
    assert st.training_table(spark, sf_mid).count() >= st.training_table(spark, sf_small).count()
