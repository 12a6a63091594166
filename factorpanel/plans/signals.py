"""Signals over the daily panel: neutral factors, ranks of all moves, fading averages.

The ``*_SQL`` constants state the same results in standard SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.operators import comovement, cross_section, drift, exponential, reports
from factorpanel.plans.inputs import current, fundamentals, raw
from factorpanel.plans.panel_factors import CURRENT_BARS_CTE
from factorpanel.plans.research import POINT_IN_TIME_SQL
from factorpanel.session import new_output_dir
from factorpanel.sources.writers import stored_copy, write_table

NEUTRAL_MOMENTUM_SQL = f"""
WITH p AS (
  SELECT j.*, f.sector_code, lag(j.close, 20) OVER (PARTITION BY j.ticker ORDER BY j.date) AS old
  FROM ({POINT_IN_TIME_SQL}) j
  LEFT JOIN (SELECT DISTINCT m_ticker, per_end_date, last_changed_date, sector_code
             FROM fundamentals WHERE per_type = 'Q') f USING (m_ticker, per_end_date, last_changed_date)
)
, r AS (
  SELECT p.ticker, date, 100 * ln(close / old) AS factor, p.sector_code, ln(mkt_val) AS size
  FROM (SELECT * FROM p WHERE close > 0 AND old > 0 AND sector_code IS NOT NULL) p
  JOIN (SELECT DISTINCT m_ticker, per_end_date, mkt_val FROM market_values
        WHERE per_type = 'Q' AND mkt_val > 0) m USING (m_ticker, per_end_date)
)
, c AS (
  SELECT *, factor - avg(factor) OVER s AS y,
         CASE WHEN min(size) OVER s < max(size) OVER s THEN size - avg(size) OVER s ELSE 0 END AS x
  FROM r WINDOW s AS (PARTITION BY date, sector_code)
)
SELECT ticker, date, factor, sector_code, size,
       y - coalesce(sum(x * y) OVER d / nullif(sum(x * x) OVER d, 0), 0) * x AS neutral_factor
FROM c WINDOW d AS (PARTITION BY date)
"""


def neutralise_factor(spark: SparkSession, data_dir: str, lookback: int = 20) -> DataFrame:
    """Momentum over 20 bars without the part that sector and company size explain that day.

    Sector and size come from the latest quarterly report known on the date. Bars without a
    momentum, sector or market value are left out.
    """
    known = reports.latest_known_reports(current(spark, data_dir), fundamentals(spark, data_dir),
                                         ["sector_code"])
    old = fx.lag_value("close", lookback)
    factor = F.when((F.col("close") > 0) & (old > 0), 100 * F.ln(F.col("close") / old))
    values = (raw(spark, data_dir, "market_values")
              .where((F.col("per_type") == reports.QUARTER) & (F.col("mkt_val") > 0))
              .select("m_ticker", "per_end_date", F.ln("mkt_val").alias("size"))
              .dropDuplicates(["m_ticker", "per_end_date"]))
    rows = (known.withColumn("factor", factor)
            .where(F.col("factor").isNotNull() & F.col("sector_code").isNotNull())
            .join(values, ["m_ticker", "per_end_date"])
            .select("ticker", "date", "factor", "sector_code", "size"))
    return cross_section.neutralise(rows, "factor", "sector_code", "size", "neutral_factor")


ALL_MOVES_RANKED_SQL = CURRENT_BARS_CTE + """
, m AS (SELECT ticker, date, close / old AS move
        FROM (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS old
              FROM cur) WHERE close > 0 AND old > 0)
SELECT ticker, date, move, rank() OVER (ORDER BY move) AS rank_move,
       100 * (rank() OVER (ORDER BY move) - 1) / count(*) OVER () AS percentile
FROM m
"""


def rank_all_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily price move with its exact rank among all moves of all tickers and dates."""
    closes = current(spark, data_dir).select(
        "ticker", "date", "close", fx.lag_value("close", 1).alias("_old"))
    moves = closes.where((F.col("close") > 0) & (F.col("_old") > 0)).select(
        "ticker", "date", (F.col("close") / F.col("_old")).alias("move"))
    ranked = cross_section.rank_all(moves, "move", ("ticker", "date"), "rank_move", "_moves")
    return ranked.select("ticker", "date", "move", "rank_move",
                         (100 * (F.col("rank_move") - 1) / F.col("_moves")).alias("percentile"))


def exponential_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fading averages of the close and the volatility of each ticker, over its whole history."""
    return exponential.exponential_factors(current(spark, data_dir))


PRICE_COLUMNS = ("open", "high", "low", "close", "volume", "closeadj", "closeunadj")


def delivery_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each month's price deliveries lie from the month before, column by column.

    The summaries of all months are stored (in ``out_dir`` if given) and compared from there. Those
    of a new month can be added to them later, without the old rows.
    """
    summaries = drift.summarise_deliveries(raw(spark, data_dir, "daily_bars"), PRICE_COLUMNS)
    path = write_table(summaries, out_dir or new_output_dir(spark, "delivery_summaries"))
    return drift.compare_deliveries(spark.read.schema(summaries.schema).parquet(path))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tickers whose daily returns move most like each ticker's own."""
    closes = current(spark, data_dir).select(
        "ticker", "date", "close", fx.lag_value("close", 1).alias("_old"))
    returns = closes.where((F.col("close") > 0) & (F.col("_old") > 0)).select(
        "ticker", "date", F.ln(F.col("close") / F.col("_old")).alias("value"))
    return comovement.nearest_peers(stored_copy(returns, "returns"))
