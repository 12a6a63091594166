"""Factor jobs over the current daily bars.

Each job reduces the equity feed to its current bars (newest version per ticker and date),
evaluates factors over each ticker's history ordered by date and/or over each date's cross
section, and returns one row per current bar. The ``*_SQL`` constants state the same results in
standard SQL over the raw tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.functions.panel import DEFAULT_PANEL, Panel
from factorpanel.operators.factor_sets import add_factors, apply_stages, factor_table, screen
from factorpanel.operators.filings import (
    LONG_CONTEXT_LAGS,
    LONG_CONTEXT_LEADS,
    price_context,
)
from factorpanel.plans.inputs import current
from factorpanel.sources.schemas import BAR_COLUMNS

# Current bars of the equity feed in SQL: per (ticker, date) the newest version.
CURRENT_BARS_CTE = """
WITH cur AS (
  SELECT * FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1
)
"""
_T = "OVER (PARTITION BY ticker ORDER BY date)"


def _rows(n: int) -> str:
    return f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"


def _ln(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN ln({x}) END"


# ----------------------------------------------------------------- single factors

CLOSE_CHANGE_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close, close - lag(close, 1) {_T} AS close_change FROM cur
"""


def close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of close per ticker, as a difference."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.change("close").alias("close_change"))


CLOSE_FORWARD_CHANGE_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close, lead(close, 1) {_T} - close AS close_fwd_change FROM cur
"""


def close_forward_change(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Change of close to the bar k rows later (a label)."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.forward_change("close", k).alias("close_fwd_change"))


CLOSE_FORWARD_LOG_RETURN_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close,
       100 * ({_ln(f"lead(close, 1) {_T}")} - {_ln("close")}) AS close_fwd_log_return
FROM cur
"""


def close_forward_log_return(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Forward log return of close over k bars, in percent (a label)."""
    return current(spark, data_dir).select(
        "ticker", "date", "close",
        fx.forward_log_return("close", k).alias("close_fwd_log_return"))


CLOSE_LOG_RETURN_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close,
       100 * ({_ln("close")} - {_ln(f"lag(close, 1) {_T}")}) AS close_log_return
FROM cur
"""


def close_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward log return of close from the previous bar, in percent."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.log_return("close").alias("close_log_return"))


VOLUME_MOVING_AVERAGE_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, volume, avg(volume) {_rows(59)} AS x_ma FROM cur
"""


def moving_average(spark: SparkSession, data_dir: str, x: str = "volume", n: int = 60) -> DataFrame:
    """Mean of column ``x`` over the last n bars of each ticker (``x_ma``)."""
    return current(spark, data_dir).select(
        "ticker", "date", x, fx.moving_average(x, n).alias("x_ma"))


VOLUME_TRAILING_MEAN_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, volume, avg(volume) {_rows(30)} AS volume_avg_30 FROM cur
"""


def trailing_mean(spark: SparkSession, data_dir: str, x: str = "volume", n: int = 30) -> DataFrame:
    """Mean of ``x`` over this bar and the n bars before it (``<x>_avg_<n>``)."""
    return current(spark, data_dir).select(
        "ticker", "date", x, fx.trailing_mean(x, n).alias(f"{x}_avg_{n}"))


VOLUME_ROLLING_SUM_SQL = CURRENT_BARS_CTE + f"""
SELECT *, sum(volume) {_rows(1)} AS volume_rolling_sum FROM cur
"""


def rolling_sum(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """All bar columns and the sum of volume over the last n bars."""
    return current(spark, data_dir).withColumn(
        "volume_rolling_sum", fx.rolling_sum("volume", n))


CLOSE_LEAD_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close, lead(close, 1) {_T} AS close_lead FROM cur
"""


def close_lead(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The close k bars ahead (a label)."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.lead_value("close", k).alias("close_lead"))


FORWARD_PATH_HORIZON = 179

FORWARD_CLOSE_PATH_SQL = CURRENT_BARS_CTE + "SELECT ticker, date, close, list_value(" + ", ".join(
    f"lead(close, {k}) {_T}" for k in range(1, FORWARD_PATH_HORIZON + 1)
) + ") AS forward_closes FROM cur"


def forward_close_path(spark: SparkSession, data_dir: str,
                       horizon: int = FORWARD_PATH_HORIZON) -> DataFrame:
    """The closes 1..horizon bars ahead of each bar as one array (a label)."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.forward_path("close", horizon).alias("forward_closes"))


def _shift_sql(leads: tuple[int, ...], lags: tuple[int, ...]) -> str:
    cols = [f"lead(close, {k}) {_T} AS close_lead_{k}" for k in leads]
    cols += [f"lag(close, {k}) {_T} AS close_lag_{k}" for k in lags]
    return CURRENT_BARS_CTE + "SELECT ticker, date, close, " + ", ".join(cols) + " FROM cur"


CLOSE_CONTEXT_SQL = _shift_sql((1, 5), (1, 5))
CLOSE_LONG_CONTEXT_SQL = _shift_sql(LONG_CONTEXT_LEADS, LONG_CONTEXT_LAGS)


def close_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes 1 and 5 bars before and after each bar."""
    return price_context(current(spark, data_dir))


def close_long_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes up to a quarter ahead and a year back of each bar."""
    return price_context(current(spark, data_dir), leads=LONG_CONTEXT_LEADS,
                         lags=LONG_CONTEXT_LAGS)


OBSERVATION_NUMBER_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close, CAST(row_number() {_T} AS INTEGER) AS observation FROM cur
"""


def observation_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each bar in its ticker's history, from 1."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.observation_number().alias("observation"))


CLOSE_WEEK_SUM_SQL = CURRENT_BARS_CTE + """
SELECT ticker, date, close,
       sum(close) OVER (PARTITION BY ticker ORDER BY date
                        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS close_sum_7d
FROM cur
"""


def calendar_rolling_sum(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Sum of close over the trailing calendar week (``days`` days back through today)."""
    return current(spark, data_dir).select(
        "ticker", "date", "close",
        fx.calendar_rolling_sum("close", days).alias(f"close_sum_{days}d"))


# ----------------------------------------------------------------- cross sections

CLOSE_RANK_SQL = CURRENT_BARS_CTE + """
SELECT ticker, date, close,
       CAST(rank() OVER (PARTITION BY date ORDER BY close ASC NULLS FIRST) AS INTEGER) AS rank_close
FROM cur
"""


def cross_section_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of close among the tickers of each date; ties share, nulls first."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.cross_section_rank("close").alias("rank_close"))


CLOSE_DENSE_RANK_SQL = CURRENT_BARS_CTE + """
SELECT ticker, date, close,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY close ASC NULLS FIRST) AS INTEGER)
         AS dense_rank_close
FROM cur
"""


def cross_section_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of close per date without gaps after ties."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.cross_section_dense_rank("close").alias("dense_rank_close"))


CLOSE_QUINTILE_SQL = CURRENT_BARS_CTE + """
SELECT *, CAST(ntile(5) OVER (PARTITION BY date ORDER BY close ASC NULLS FIRST, ticker ASC)
               AS INTEGER) AS close_bucketed
FROM cur
"""


def cross_section_quantile(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """All bar columns and the equal-count bucket 1..q of close per date."""
    return current(spark, data_dir).withColumn(
        "close_bucketed", fx.cross_section_quantile("close", q))


CLOSE_DEMEANED_SQL = CURRENT_BARS_CTE + """
SELECT ticker, date, close, close - avg(close) OVER (PARTITION BY date) AS close_demeaned FROM cur
"""


def cross_section_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus the mean close of the date."""
    return current(spark, data_dir).select(
        "ticker", "date", "close", fx.cross_section_demean("close").alias("close_demeaned"))


VOLUME_ZSCORE_SQL = CURRENT_BARS_CTE + """
SELECT ticker, date, volume,
       (volume - avg(volume) OVER (PARTITION BY date))
         / NULLIF(stddev_pop(volume) OVER (PARTITION BY date), 0) AS volume_zscore
FROM cur
"""


def cross_section_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume standardised across the tickers of each date (population deviation)."""
    return current(spark, data_dir).select(
        "ticker", "date", "volume", fx.cross_section_zscore("volume").alias("volume_zscore"))


# ----------------------------------------------------------------- factor sets

ADDED_FACTORS_SQL = CURRENT_BARS_CTE + f"""
SELECT *, avg(volume) {_rows(59)} AS volume_ma_60,
       close - lag(close, 1) {_T} AS close_change,
       lead(close, 1) {_T} - close AS close_fwd_change_1,
       lead(volume, 2) {_T} - volume AS volume_fwd_change_2
FROM cur
"""


def add_factors_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar panel with four factors appended in one pass."""
    return add_factors(current(spark, data_dir), {
        "volume_ma_60": fx.moving_average("volume", 60),
        "close_change": fx.change("close"),
        "close_fwd_change_1": fx.forward_change("close", 1),
        "volume_fwd_change_2": fx.forward_change("volume", 2),
    })


CLOSE_CHANGE_RANK_AND_AVERAGE_SQL = CURRENT_BARS_CTE + f"""
, chg AS (SELECT ticker, date, close, close - lag(close, 1) {_T} AS close_change FROM cur)
SELECT ticker, date, close, close_change,
       CAST(rank() OVER (PARTITION BY date ORDER BY close_change ASC NULLS FIRST) AS INTEGER)
         AS rank_close_change,
       avg(close_change) {_rows(1)} AS ma2_close_change
FROM chg
"""


def factor_of_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close change, its rank across tickers per date and its two-row average per ticker.

    The per-ticker stage comes first, so the plan shuffles once by ticker and once by date.
    """
    return apply_stages(current(spark, data_dir).select("ticker", "date", "close"), [
        {"close_change": fx.change("close")},
        {"ma2_close_change": fx.moving_average("close_change", 2)},
        {"rank_close_change": fx.cross_section_rank("close_change")},
    ]).select("ticker", "date", "close", "close_change", "rank_close_change", "ma2_close_change")


DECLARED_FACTOR_TABLE_SQL = CURRENT_BARS_CTE + f"""
, f AS (SELECT ticker, date, close, avg(close) {_rows(1)} AS ma2_close,
               100 * ({_ln(f"lead(close, 1) {_T}")} - {_ln("close")}) AS fwd_log_return_1
        FROM cur)
SELECT ticker, date, close, ma2_close, fwd_log_return_1,
       avg(fwd_log_return_1) {_rows(1)} AS ma2_fwd_log_return_1
FROM f
"""


def declared_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A declared table: input close, two factors of it and a factor of a factor."""
    return factor_table(current(spark, data_dir), ["close"], [
        {"ma2_close": fx.moving_average("close", 2),
         "fwd_log_return_1": fx.forward_log_return("close", 1)},
        {"ma2_fwd_log_return_1": fx.moving_average("fwd_log_return_1", 2)},
    ])


NESTED_FACTOR_CHAIN_SQL = CURRENT_BARS_CTE + f"""
, s1 AS (SELECT ticker, date, close, close - lag(close, 1) {_T} AS close_change FROM cur)
, s2 AS (SELECT *, avg(close_change) {_rows(4)} AS ma5_close_change FROM s1)
SELECT *, CAST(rank() OVER (PARTITION BY date ORDER BY ma5_close_change ASC NULLS FIRST)
               AS INTEGER) AS rank_ma5_close_change
FROM s2
"""


def nested_factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-deep chain: change of close, its five-bar average, that average's daily rank."""
    return factor_table(current(spark, data_dir), ["close"], [
        {"close_change": fx.change("close")},
        {"ma5_close_change": fx.moving_average("close_change", 5)},
        {"rank_ma5_close_change": fx.cross_section_rank("ma5_close_change")},
    ])


CLOSE_ABOVE_AVERAGE_SQL = CURRENT_BARS_CTE + f"""
, m AS (SELECT ticker, date, close, avg(close) {_rows(4)} AS ma5_close FROM cur)
SELECT *, close > ma5_close AS close_above_ma5 FROM m
"""


def compare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether close is above its five-bar average."""
    return apply_stages(current(spark, data_dir).select("ticker", "date", "close"), [
        {"ma5_close": fx.moving_average("close", 5)},
        {"close_above_ma5": fx.compare("close", "ma5_close", ">")},
    ])


RISING_CLOSE_SQL = CURRENT_BARS_CTE + f"""
, c AS (SELECT ticker, date, close, close - lag(close, 1) {_T} AS close_change FROM cur)
SELECT * FROM c WHERE close_change > 0
"""


def factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars on which the close rose, the change computed over the whole history first."""
    return screen(current(spark, data_dir).select("ticker", "date", "close"),
                  {"close_change": fx.change("close")}, F.col("close_change") > 0)


TOP_RISERS_SQL = CURRENT_BARS_CTE + f"""
, c AS (SELECT ticker, date, close - lag(close, 1) {_T} AS close_change FROM cur)
, r AS (SELECT ticker, date, close_change,
               CAST(rank() OVER (PARTITION BY date ORDER BY close_change DESC) AS INTEGER)
                 AS rank_change
        FROM c WHERE close_change IS NOT NULL)
SELECT * FROM r WHERE rank_change <= 10
"""


def top_ranked_per_date(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per date, the k tickers with the largest one-bar rise in close (ties may add rows).

    The rank filter lets Spark cut each date's rows to the top k before the final sort.
    """
    changes = current(spark, data_dir).select(
        "ticker", "date", fx.change("close").alias("close_change"))
    ranked = changes.where(F.col("close_change").isNotNull()).withColumn(
        "rank_change", fx.cross_section_rank("close_change", ascending=False))
    return ranked.where(F.col("rank_change") <= k)


DAILY_FACTOR_PANEL_SQL = CURRENT_BARS_CTE + f"""
, t AS (SELECT ticker, date, close, volume,
               100 * ({_ln("close")} - {_ln(f"lag(close, 1) {_T}")}) AS log_return_1,
               100 * ({_ln(f"lead(close, 5) {_T}")} - {_ln("close")}) AS fwd_log_return_5,
               avg(close) {_rows(19)} AS ma20_close
        FROM cur)
SELECT *,
  CAST(rank() OVER (PARTITION BY date ORDER BY log_return_1 ASC NULLS FIRST) AS INTEGER)
    AS rank_log_return,
  (volume - avg(volume) OVER (PARTITION BY date))
    / NULLIF(stddev_pop(volume) OVER (PARTITION BY date), 0) AS volume_zscore,
  CAST(ntile(5) OVER (PARTITION BY date ORDER BY close ASC NULLS FIRST, ticker) AS INTEGER)
    AS close_quintile
FROM t
"""


def daily_factor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward and forward log returns, a 20-bar average, and per-date rank, z-score, quintile.

    Time-series factors run in one window pass per ticker, then the three cross-section
    factors share one shuffle by date.
    """
    return apply_stages(current(spark, data_dir).select("ticker", "date", "close", "volume"), [
        {"log_return_1": fx.log_return("close"),
         "fwd_log_return_5": fx.forward_log_return("close", 5),
         "ma20_close": fx.moving_average("close", 20)},
        {"rank_log_return": fx.cross_section_rank("log_return_1"),
         "volume_zscore": fx.cross_section_zscore("volume"),
         "close_quintile": fx.cross_section_quantile("close", 5)},
    ])


# ----------------------------------------------------------------- user-written factors


def average_true_range(n: int = 14):
    """A user-written factor: mean true range over the last ``n`` bars.

    True range is the largest of high - low, |high - previous close| and |low - previous close|;
    it is written with built-in expressions only, so it runs inside Spark's generated code like
    the built-in factors.
    """
    def build(panel: Panel):
        prev = fx.lag_value("close", 1, panel)
        true_range = F.greatest(F.col("high") - F.col("low"),
                                F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))
        return fx.moving_average(true_range, n, panel)
    return build


def custom_factor(spark: SparkSession, data_dir: str, n: int = 14) -> DataFrame:
    """A user-written factor (average true range) beside built-in ones, in one pass."""
    return add_factors(current(spark, data_dir), {
        "close_change": fx.change("close"),
        f"atr_{n}": average_true_range(n),
        "ma5_close": fx.moving_average("close", 5),
    }, DEFAULT_PANEL).select(*BAR_COLUMNS, "close_change", f"atr_{n}", "ma5_close")


CLOSE_CHANGE_AND_AVERAGE_SQL = CURRENT_BARS_CTE + f"""
SELECT ticker, date, close, close - lag(close, 1) {_T} AS close_change,
       avg(close) {_rows(4)} AS close_ma5
FROM cur
"""
