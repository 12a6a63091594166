"""From data to decisions: model-ready features, a tested portfolio, and moves around filings.

The ``*_SQL`` constants state the same results in standard SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorpanel.functions import factors as fx
from factorpanel.functions.text import parse_iso_date
from factorpanel.operators import reports, scaling
from factorpanel.operators.datasplit import assign_subsets
from factorpanel.plans.inputs import current, fundamentals, raw
from factorpanel.plans.panel_factors import CURRENT_BARS_CTE
from factorpanel.plans.research import POINT_IN_TIME_SQL
from factorpanel.plans.statements import FILED_ON_SQL, curated_feature_matrix
from factorpanel.session import new_output_dir
from factorpanel.sources.schemas import CURATED_INDICATORS
from factorpanel.sources.writers import stored_copy, write_table


def model_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The curated feature matrix with outliers clipped, gaps filled and scales made alike.

    All scales are learned from the training tickers and stored under ``<out>/scales`` for later
    reports; the matrix lies under ``<out>/matrix``. ``label`` is the log return of the five bars after
    the filing, in percent.
    """
    out = out_dir or new_output_dir(spark, "model_matrix")
    rows = assign_subsets(curated_feature_matrix(spark, data_dir), ["ticker"])
    scales = scaling.fit_scales(rows.where("subset = 'train'"), CURATED_INDICATORS)
    write_table(scales, f"{out}/scales")
    stored = spark.read.schema(scales.schema).parquet(f"{out}/scales")
    later = F.when((F.col("close") > 0) & (F.col("close_lead_5") > 0),
                   100 * F.ln(F.col("close_lead_5") / F.col("close")))
    matrix = rows.select(
        "m_ticker", "ticker", "per_type", "per_end_date", "filing_date", "date", "subset",
        scaling.scaled_features(stored, CURATED_INDICATORS).alias("features"), later.alias("label"))
    write_table(matrix, f"{out}/matrix")
    return spark.read.schema(matrix.schema).parquet(f"{out}/matrix")


VALUE_PORTFOLIO_SQL = CURRENT_BARS_CTE + f"""
, d AS (SELECT max(date) AS date, row_number() OVER (ORDER BY max(date)) AS k FROM cur
        GROUP BY date_trunc('month', date))
, c AS (
  SELECT d.k, d.date, b.ticker, b.closeadj, p.net_income_loss / m.mkt_val AS yield,
         (SELECT arg_max(l.closeadj, l.date) FROM cur l WHERE l.ticker = b.ticker
          AND l.closeadj > 0 AND l.date <= n.date) / b.closeadj - 1 AS r
  FROM d JOIN d n ON n.k = d.k + 1 JOIN cur b ON b.date = d.date AND b.closeadj > 0
  JOIN ({POINT_IN_TIME_SQL}) p ON p.ticker = b.ticker AND p.date = b.date
    AND p.net_income_loss IS NOT NULL
  JOIN (SELECT DISTINCT m_ticker, per_end_date, mkt_val FROM market_values
        WHERE per_type = 'Q' AND mkt_val > 0) m
    ON m.m_ticker = p.m_ticker AND m.per_end_date = p.per_end_date
)
, h AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY yield DESC, ticker)
                  <= ceil(count(*) OVER (PARTITION BY k) / 5) AS held FROM c)
, s AS (
  SELECT date, count(*) AS candidates, count_if(held) AS holdings,
         count_if(held AND NOT EXISTS (FROM h o WHERE o.k = h.k - 1 AND o.ticker = h.ticker
                                       AND o.held)) / count_if(held) AS turnover,
         avg(r) FILTER (held) AS portfolio_return, avg(r) AS market_return
  FROM h GROUP BY date
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY date) AS portfolio_value FROM s
"""


def value_portfolio(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Each month hold the fifth of companies with the highest earnings yield; compare with all.

    Trades happen on each month's last date. Only reports known that day count.
    """
    bars = current(spark, data_dir).select("ticker", "date", "closeadj").where("closeadj > 0")
    month = F.trunc("date", "month")
    # One row per month, so this window without a partition stays small.
    dates = (raw(spark, data_dir, "daily_bars").groupBy(month.alias("_month"))
             .agg(F.max("date").alias("_day"))
             .withColumn("_number", F.row_number().over(Window.orderBy("_month")))
             .withColumn("_last", F.max("_number").over(Window.partitionBy())))
    # The last price of each month is also the latest one up to the month's last date.
    prices = (bars.groupBy("ticker", month.alias("_month"))
              .agg(F.max(F.struct("date", "closeadj")).alias("_latest"))
              .join(F.broadcast(dates), "_month")
              .select("ticker", "_number", "_last", "_day", "_latest.*"))
    series = Window.partitionBy("ticker").orderBy("_number")
    next_price = F.when(F.lead("_number").over(series) == F.col("_number") + 1,
                        F.lead("closeadj").over(series)).otherwise(F.col("closeadj"))
    held_over = prices.withColumn("_return", next_price / F.col("closeadj") - 1).where(
        (F.col("date") == F.col("_day")) & (F.col("_number") < F.col("_last")))
    held_over = stored_copy(held_over.select("ticker", "date", "_number", "_return"), "month-ends")
    known = reports.latest_known_reports(
        held_over.withColumn("close", F.lit(None).cast("double")), fundamentals(spark, data_dir),
        ["net_income_loss"])
    values = (raw(spark, data_dir, "market_values")
              .where((F.col("per_type") == reports.QUARTER) & (F.col("mkt_val") > 0))
              .select("m_ticker", "per_end_date", "mkt_val")
              .dropDuplicates(["m_ticker", "per_end_date"]))
    candidates = (known.where(F.col("net_income_loss").isNotNull())
                  .join(values, ["m_ticker", "per_end_date"])
                  .select("ticker", "date", (F.col("net_income_loss") / F.col("mkt_val"))
                          .alias("_yield")).join(held_over, ["ticker", "date"]))
    day = Window.partitionBy("date")
    place = F.row_number().over(day.orderBy(F.desc("_yield"), "ticker"))
    ranked = candidates.withColumn(
        "_held", place <= F.ceil(F.count(F.lit(1)).over(day) / parts))
    before = Window.partitionBy("ticker").orderBy("_number")
    kept = F.coalesce((F.lag("_number").over(before) == F.col("_number") - 1)
                      & F.lag("_held").over(before), F.lit(False))
    held = F.col("_held")
    months = ranked.withColumn("_kept", kept).groupBy("date").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(held).alias("holdings"),
        (F.count_if(held & ~F.col("_kept")) / F.count_if(held)).alias("turnover"),
        F.avg(F.when(held, F.col("_return"))).alias("portfolio_return"),
        F.avg("_return").alias("market_return"))
    return months.withColumn("portfolio_value", F.product(1 + F.col("portfolio_return")).over(
        Window.orderBy("date")))


FILING_DRIFT_SQL = CURRENT_BARS_CTE + f"""
, r AS (SELECT *, row_number() OVER t AS n, CASE WHEN close > 0 AND lag(close) OVER t > 0
               THEN 100 * ln(close / lag(close) OVER t) END AS ret
        FROM cur WINDOW t AS (PARTITION BY ticker ORDER BY date))
, a AS (SELECT ticker, date, n, ret - avg(ret) OVER (PARTITION BY date) AS abnormal FROM r)
, q AS (SELECT *, {FILED_ON_SQL} AS filed_on,
               {FILED_ON_SQL.replace("filing_date", "per_end_date")} AS ended
        FROM fundamentals WHERE per_type = 'Q'
        QUALIFY row_number() OVER (PARTITION BY m_ticker, per_end_date ORDER BY last_changed_date) = 1)
, e AS (SELECT q.ticker, q.filed_on, q.net_income_loss AS now,
               (SELECT arg_max({{'v': o.net_income_loss}}, o.per_end_date) FROM q o
                WHERE o.m_ticker = q.m_ticker AND year(o.ended) = year(q.ended) - 1
                  AND month(o.ended) = month(q.ended)).v AS before
        FROM q)
, o AS (SELECT CASE WHEN now > before THEN 'up' WHEN now <= before THEN 'down' ELSE 'unknown' END
               AS outcome, CAST(w.n - a.n AS INTEGER) AS bar_offset, w.abnormal
        FROM e JOIN a ON a.ticker = e.ticker AND a.date = e.filed_on
        JOIN a w ON w.ticker = a.ticker AND w.n BETWEEN a.n - 5 AND a.n + 20)
, m AS (SELECT outcome, bar_offset, count(abnormal) AS events, avg(abnormal) AS mean_abnormal
        FROM o WHERE abnormal IS NOT NULL GROUP BY ALL)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY outcome ORDER BY bar_offset) AS cumulative FROM m
"""


def filing_drift(spark: SparkSession, data_dir: str, before: int = 5,
                 after: int = 20) -> DataFrame:
    """Mean returns around quarterly filings, less the market's, by how profit changed in a year.

    The first version of each quarter counts, if its ticker was quoted on the filing date.
    """
    number = fx.observation_number()
    old = fx.lag_value("close", 1)
    moves = current(spark, data_dir).select("ticker", "date", number.alias("_bar"), F.when(
        (F.col("close") > 0) & (old > 0), 100 * F.ln(F.col("close") / old)).alias("_return"))
    moves = stored_copy(moves.select(
        "ticker", "date", "_bar", (F.col("_return") - F.avg("_return").over(
            Window.partitionBy("date"))).alias("_abnormal")), "abnormal-returns")
    ended = parse_iso_date("per_end_date")
    quarters = (fundamentals(spark, data_dir).where(F.col("per_type") == reports.QUARTER)
                .groupBy("m_ticker", "per_end_date").agg(F.min(F.struct(
                    "last_changed_date", "ticker", "filing_date", "net_income_loss")).alias("_first"))
                .select("m_ticker", "per_end_date", "_first.*",
                        (F.year(ended) * 12 + F.month(ended)).alias("_month")))
    year_before = quarters.where(F.col("_month").isNotNull()).groupBy(
        "m_ticker", (F.col("_month") + 12).alias("_month")).agg(
        F.max(F.struct("per_end_date", "net_income_loss"))["net_income_loss"].alias("_before"))
    now, then = F.col("net_income_loss"), F.col("_before")
    outcome = F.when(now > then, "up").when(now <= then, "down").otherwise("unknown")
    events = (quarters.join(year_before, ["m_ticker", "_month"], "left")
              .select("ticker", parse_iso_date("filing_date").alias("date"),
                      outcome.alias("outcome"))
              .join(moves.select("ticker", "date", "_bar"), ["ticker", "date"])
              .withColumn("bar_offset", F.explode(F.sequence(F.lit(-before), F.lit(after))))
              .select("ticker", "outcome", "bar_offset",
                      (F.col("_bar") + F.col("bar_offset")).alias("_bar")))
    means = (events.join(moves.where(F.col("_abnormal").isNotNull()), ["ticker", "_bar"])
             .groupBy("outcome", "bar_offset").agg(F.count(F.lit(1)).alias("events"),
                                                   F.avg("_abnormal").alias("mean_abnormal")))
    return means.withColumn("cumulative", F.sum("mean_abnormal").over(
        Window.partitionBy("outcome").orderBy("bar_offset")))
