"""Keep the training table current as statements and bars arrive, run after run.

Statements and bars land as files in two folders; each run is one micro-batch of a stream that
reads both (a batch may hold new files of either kind). Per run:

1. new bars merge into the current-bar table (month partitions, newest version wins);
2. new statement rows are stored under the run's number (repeats and restatements kept as rows);
3. the price context (closes 1 and 5 bars around) can change only within five rows of a changed
   bar, so the affected (ticker, date) keys are found with one window over the stored rows near
   the touched bars (read period by period, not whole histories);
4. every stored report whose (ticker, filing date) is affected, or that is new, is recomputed:
   period join, market-value scaling and price match against the rows near those dates, exactly
   as the batch job does (stored reports are partitioned by filing year, so only the affected
   years are read);
5. the output is partitioned by filing month; the months holding recomputed reports are swapped
   in through a staging copy that a replayed run reuses.

Reports matched earlier thus get their later closes filled in when those bars arrive, and a report
whose filing-date bar arrives late starts to match. Progress lives in the stream's checkpoint; a
replayed run rewrites the same folders with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factorpanel.functions.panel import DEFAULT_PANEL
from factorpanel.functions.text import parse_iso_date
from factorpanel.operators.filings import join_filing_prices
from factorpanel.operators.fundamentals import join_periods, scale_by_market_value
from factorpanel.operators.merge import (
    distinct_values,
    is_complete,
    mark_touched,
    merge_current,
    overwrite_partitions,
    period_of,
    read_around,
    read_partitioned,
)
from factorpanel.sources.schemas import BARS
from factorpanel.streaming.batches import start_batches, store_arrivals

# Rows around a bar that its price context reads (leads and lags of up to five rows).
CONTEXT_ROWS = 5
FILED_MONTH = "filed_month"
# Stored reports are partitioned by the year of their filing date, so a run reads only the
# years its affected filing dates fall in.
REPORT_PERIOD = "filed_year"
# Column of a batch that holds a statement row whole; null in the rows of bars.
REPORT = "_report"


def affected_keys(history: DataFrame, touched: DataFrame, reach: int = CONTEXT_ROWS) -> DataFrame:
    """(ticker, date) keys of current bars within ``reach`` rows of a touched bar."""
    w = DEFAULT_PANEL.series()
    flagged = mark_touched(history, touched).select(
        "ticker", "date", F.max("_touched").over(w.rowsBetween(-reach, reach)).alias("_hit"))
    return flagged.where(F.col("_hit")).select("ticker", "date")


def refresh_run(spark: SparkSession, batch: DataFrame, fundamentals_schema: T.StructType,
                shares: DataFrame, market_values: DataFrame, catalog: DataFrame,
                state_dir: str, run_id: int, staging: str, reports_dir: str,
                granularity: str = "month") -> None:
    """Apply one run's arrivals to the stored state and the training table."""
    bars_target = f"{state_dir}/bars"
    bars = batch.where(F.col(REPORT).isNull()).select(*BARS.fieldNames())
    reports = batch.where(F.col(REPORT).isNotNull()).select(f"{REPORT}.*")

    merge_current(spark, bars_target, bars, f"{staging}/bars", granularity=granularity)
    # A report without a usable filing date can never match a bar, so it is not kept.
    filed = reports.withColumn("_filed_on", parse_iso_date("filing_date")).where(
        F.col("_filed_on").isNotNull())
    store_arrivals(filed.withColumn(REPORT_PERIOD, period_of("_filed_on", "year"))
                   .drop("_filed_on"), run_id, reports_dir, REPORT_PERIOD)

    out_staging = f"{staging}/table"
    if is_complete(spark, out_staging):
        overwrite_partitions(spark, None, f"{state_dir}/table", out_staging, FILED_MONTH)
        return

    touched = bars.select("ticker", "date").distinct()
    around = read_around(spark, bars_target, BARS, touched, 2 * CONTEXT_ROWS, 2 * CONTEXT_ROWS,
                         granularity)
    new_keys = filed.select("ticker", F.col("_filed_on").alias("date"))
    near = affected_keys(around, touched).unionByName(new_keys).distinct().persist()
    try:
        years = distinct_values(near.select(period_of("date", "year").alias("y")), "y")
        stored = read_partitioned(spark, reports_dir, fundamentals_schema, REPORT_PERIOD, years)
        if stored is None:
            return  # no report was filed near these bars yet
        stored = stored.select(*fundamentals_schema.fieldNames(),
                               parse_iso_date("filing_date").alias("_filed_on"))
        keys = filing_keys(stored, near).persist()
        try:
            redo = stored.join(keys.withColumnRenamed("date", "_filed_on"),
                               ["ticker", "_filed_on"], "left_semi").drop("_filed_on")
            scaled = scale_by_market_value(join_periods(redo, shares, market_values), catalog)
            context = read_around(spark, bars_target, BARS, keys, CONTEXT_ROWS, CONTEXT_ROWS,
                                  granularity)
            replace_reports(spark, join_filing_prices(scaled, context), keys,
                            f"{state_dir}/table", out_staging)
        finally:
            keys.unpersist()
    finally:
        near.unpersist()


def filing_keys(reports: DataFrame, near: DataFrame) -> DataFrame:
    """The keys of ``near`` on which a report was filed; at no other can the table have a row.

    Most bars have no report, so what is read and rewritten for these keys is a small part.
    """
    filed = reports.select("ticker", F.col("_filed_on").alias("date")).distinct()
    return filed.join(near, ["ticker", "date"], "left_semi")


def replace_reports(spark: SparkSession, fresh: DataFrame, keys: DataFrame, target: str,
                    staging: str) -> None:
    """Put ``fresh`` in the place of the table's rows that have one of ``keys``."""
    fresh = fresh.withColumn(FILED_MONTH, F.date_format("date", "yyyy-MM"))
    months = distinct_values(keys.select(F.date_format("date", "yyyy-MM").alias("m")), "m")
    if not months:
        return
    table = read_partitioned(spark, target, fresh.schema, FILED_MONTH, months)
    kept = None if table is None else table.select(*fresh.columns).join(
        keys, ["ticker", "date"], "left_anti")
    content = fresh if kept is None else kept.unionByName(fresh)
    overwrite_partitions(spark, content.hint("rebalance", FILED_MONTH), target, staging,
                         FILED_MONTH)


def start_training_refresh(reports: DataFrame, bars: DataFrame, fundamentals_schema: T.StructType,
                           shares: DataFrame, market_values: DataFrame, catalog: DataFrame,
                           state_dir: str, granularity: str = "month",
                           checkpoint: str | None = None) -> StreamingQuery:
    """Start refreshing from the two arrival streams; processes what is available, then stops.

    ``granularity`` is the date period that partitions the stored bars (year, month or day).
    ``checkpoint`` is ``<state_dir>/checkpoint`` unless named; a new one reads both streams from
    the start again, over the state that is there.
    """
    # A report's many columns are packed into one, so that bars don't carry them all as nulls.
    arrivals = (reports.select(F.struct(*fundamentals_schema.fieldNames()).alias(REPORT))
                .unionByName(bars.select(*BARS.fieldNames()), allowMissingColumns=True))

    checkpoint = checkpoint or f"{state_dir}/checkpoint"

    def apply(batch: DataFrame, batch_id: int, staging: str) -> None:
        refresh_run(batch.sparkSession, batch, fundamentals_schema, shares, market_values,
                    catalog, state_dir, batch_id, staging, f"{checkpoint}/reports", granularity)

    return start_batches(arrivals, checkpoint, apply)


def read_training_table(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The refreshed training table without its partition column."""
    df = read_partitioned(spark, f"{state_dir}/table", schema, FILED_MONTH)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
