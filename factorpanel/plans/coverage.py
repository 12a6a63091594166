"""Jobs about ticker coverage: universes, masters, vendor reconciliation and feed monitoring.

The ``*_SQL`` constants state the same results in standard SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.operators import universe as uo
from factorpanel.operators.actions import split_events as extract_splits
from factorpanel.operators.approx import approx_cross_section_quantile as approx_quantile
from factorpanel.operators.approx import approx_distinct_per_date
from factorpanel.operators.bars import current_bars, union_feeds
from factorpanel.operators.fundamentals import join_periods
from factorpanel.plans.inputs import current, fundamentals, raw
from factorpanel.plans.panel_factors import CURRENT_BARS_CTE
from factorpanel.session import work_dir

# Example ticker for the single-ticker pull.
DEFAULT_FUND_TICKER = "BDZK"

FUND_TICKER_ROWS_SQL = f"SELECT * FROM fund_bars WHERE ticker = '{DEFAULT_FUND_TICKER}'"


def filter_ticker(spark: SparkSession, data_dir: str, ticker: str = DEFAULT_FUND_TICKER) -> DataFrame:
    """Every delivered row of one ticker from the fund price feed."""
    return uo.filter_ticker(raw(spark, data_dir, "fund_bars"), ticker)


LIVE_EQUITY_BARS_SQL = CURRENT_BARS_CTE + """
SELECT * FROM cur WHERE ticker IN (
  SELECT ticker FROM price_tickers WHERE feed = 'equity_prices' AND isdelisted = 'N')
"""


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of the price vendor's live equities (a semi join on the universe table)."""
    return uo.filter_universe(current(spark, data_dir),
                              uo.live_equities(raw(spark, data_dir, "price_tickers")))


UNIQUE_TICKERS_SQL = """
SELECT DISTINCT 'daily_bars' AS source, ticker FROM daily_bars
UNION ALL
SELECT DISTINCT 'fundamentals' AS source, ticker FROM fundamentals
"""


def unique_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickers of the price feed and of the statements, each once per source."""
    return uo.unique_tickers({
        "daily_bars": raw(spark, data_dir, "daily_bars"),
        "fundamentals": fundamentals(spark, data_dir),
    })


COMMON_TICKERS_SQL = """
SELECT DISTINCT ticker FROM daily_bars
WHERE ticker IS NOT NULL AND ticker IN (SELECT ticker FROM fundamentals)
"""


def common_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers covered by both the price feed and the statements."""
    return uo.common_tickers(raw(spark, data_dir, "daily_bars"), fundamentals(spark, data_dir))


ROWS_PER_DATE_SQL = """
SELECT date, count(ticker) AS rows FROM daily_bars GROUP BY date ORDER BY date
"""


def tickers_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per trading date, sorted by date."""
    return uo.rows_per_date(raw(spark, data_dir, "daily_bars"))


DATES_PER_TICKER_SQL = """
SELECT ticker, count(DISTINCT date) AS dates FROM daily_bars GROUP BY ticker
"""


def dates_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each ticker's price history in distinct dates."""
    return uo.dates_per_ticker(raw(spark, data_dir, "daily_bars"))


JOINED_MASTERS_SQL = """
SELECT p.ticker, p.feed, p.permaticker, p.name, p.exchange, p.isdelisted, p.category,
       p.firstpricedate, p.lastpricedate, f.m_ticker, f.comp_name, f.exchange AS fund_exchange,
       f.active_ticker_flag, f.fye, f.comp_cik, f.sic_code
FROM price_tickers p JOIN fund_tickers f ON p.ticker = f.ticker
"""


def join_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both vendors' ticker masters joined on ticker, every pairing kept."""
    return uo.join_masters(raw(spark, data_dir, "price_tickers"), raw(spark, data_dir, "fund_tickers"))


MASTER_RECONCILIATION_SQL = """
SELECT
  (SELECT count(*) FROM price_tickers p JOIN fund_tickers f ON p.ticker = f.ticker) AS joined_rows,
  (SELECT count(*) FROM price_tickers) AS price_master_rows,
  (SELECT count(*) FROM fund_tickers) AS fund_master_rows,
  (SELECT count(DISTINCT ticker) FROM price_tickers
    WHERE ticker IN (SELECT ticker FROM fund_tickers)) AS common_tickers,
  (SELECT count(DISTINCT ticker) FROM price_tickers) AS price_master_tickers,
  (SELECT count(DISTINCT ticker) FROM fund_tickers) AS fund_master_tickers
"""


def reconcile_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows, rows per master and tickers shared or held by each master (one row).

    The joined rows themselves are :func:`join_masters`; their count comes from per-ticker
    counts without materialising the pairs.
    """
    return uo.coverage_counts(raw(spark, data_dir, "price_tickers"),
                              raw(spark, data_dir, "fund_tickers"),
                              ("price_master", "fund_master"), with_pairs=True)


_STATEMENT_SIDE_SQL = """
WITH st AS (
  SELECT f.ticker FROM fundamentals f
  JOIN shares s USING (m_ticker, per_type, per_end_date)
  JOIN market_values m USING (m_ticker, per_type, per_end_date)
)
"""

COVERAGE_SQL = _STATEMENT_SIDE_SQL + """
SELECT
  (SELECT count(DISTINCT ticker) FROM st WHERE ticker IN (SELECT ticker FROM daily_bars))
    AS common_tickers,
  (SELECT count(DISTINCT ticker) FROM st) AS statement_tickers,
  (SELECT count(DISTINCT ticker) FROM daily_bars) AS price_feed_tickers,
  (SELECT count(*) FROM st) AS statement_rows,
  (SELECT count(*) FROM daily_bars) AS price_rows
"""

COVERAGE_COLUMNS = ("common_tickers", "statement_tickers", "price_feed_tickers",
                    "statement_rows", "price_rows")


def _statement_side(spark: SparkSession, data_dir: str) -> DataFrame:
    # Scaling by market value changes no row count, so the period join alone is the side.
    return join_periods(fundamentals(spark, data_dir).select("m_ticker", "per_type",
                                                             "per_end_date", "ticker"),
                        raw(spark, data_dir, "shares"), raw(spark, data_dir, "market_values"))


def reconcile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers and rows of the scaled statements against the daily price feed (one row)."""
    return uo.coverage_counts(_statement_side(spark, data_dir), raw(spark, data_dir, "daily_bars"),
                              ("statement", "price_feed")).select(
        *COVERAGE_COLUMNS[:3], "statement_rows", F.col("price_feed_rows").alias("price_rows"))


def approx_reconcile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`reconcile_coverage`, with distinct tickers estimated by theta sketches."""
    return uo.approx_coverage_counts(_statement_side(spark, data_dir),
                                     raw(spark, data_dir, "daily_bars"),
                                     ("statement", "price_feed")).select(
        *COVERAGE_COLUMNS[:3], "statement_rows", F.col("price_feed_rows").alias("price_rows"))


def approx_tickers_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers quoted on each date (HyperLogLog++, 1% relative error)."""
    return approx_distinct_per_date(raw(spark, data_dir, "daily_bars"))


def approx_cross_section_quantile(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """Quintile of close per date from approximate cut points, without sorting each date."""
    work_dir(spark)
    return approx_quantile(current(spark, data_dir).select("ticker", "date", "close"), "close", q,
                           name="close_quintile")


SPLIT_EVENTS_SQL = """
SELECT date, ticker, value AS split FROM corp_actions WHERE action = 'split'
"""


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock splits as date, ticker and ratio."""
    return extract_splits(raw(spark, data_dir, "corp_actions"))


STACKED_FEEDS_SQL = """
SELECT 'equity' AS feed, * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1
UNION ALL
SELECT 'fund' AS feed, * FROM fund_bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1
"""


def union_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars of the equity and fund feeds stacked, each marked with its feed."""
    return union_feeds({
        "equity": current_bars(raw(spark, data_dir, "daily_bars")),
        "fund": current_bars(raw(spark, data_dir, "fund_bars")),
    })
