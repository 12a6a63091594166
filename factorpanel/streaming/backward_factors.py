"""Backward-looking daily factors kept current from a bar stream.

Each micro-batch first merges its bars into the current-bar table, then recomputes the factor
rows that can have changed. A backward factor of row r reads rows r-4 .. r of the ticker's
history, so a changed or inserted bar affects itself and the next four current rows of its
ticker; only those rows are recomputed, from the stored rows within four rows of the touched
bars (read period by period, see ``operators.merge.read_around``), and merged into the factor
table, where what was computed last wins. Late and restated bars therefore update every dependent
row, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factorpanel.functions import factors as fx
from factorpanel.functions.panel import DEFAULT_PANEL
from factorpanel.operators.merge import (
    REVISION_COLUMN,
    mark_touched,
    merge_current,
    read_around,
    read_current,
    upsert,
)
from factorpanel.sources.schemas import BARS
from factorpanel.streaming.bar_ingest import bar_stream
from factorpanel.streaming.batches import start_batches

# Rows of history a factor reads behind the current row (the five-bar average reads four).
LOOKBACK_ROWS = 4

FACTOR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("close_change", T.DoubleType()),
    T.StructField("close_ma5", T.DoubleType()),
])


def backward_factors(bars: DataFrame) -> dict:
    """The maintained factors, as expressions over current bars."""
    return {"close_change": fx.change("close"), "close_ma5": fx.moving_average("close", 5)}


def recompute_affected(history: DataFrame, touched: DataFrame,
                       lookback: int = LOOKBACK_ROWS) -> DataFrame:
    """Factor rows whose inputs include a touched bar.

    ``history``: current bars of the touched tickers; ``touched``: (ticker, date) keys of the
    batch. A row is affected when it or one of the ``lookback`` rows before it was touched.
    """
    w = DEFAULT_PANEL.series()
    marked = mark_touched(history, touched, ["close"])
    out = marked.select(
        "ticker", "date", "close", *[c.alias(n) for n, c in backward_factors(marked).items()],
        F.max("_touched").over(w.rowsBetween(-lookback, 0)).alias("_affected"))
    return out.where(F.col("_affected")).drop("_affected")


def update_factors(spark: SparkSession, batch: DataFrame, bars_target: str, factors_target: str,
                   staging: str, granularity: str = "month") -> None:
    """Merge one batch of bars, then replace the factor rows it can have changed."""
    merge_current(spark, bars_target, batch, f"{staging}/bars", granularity=granularity)
    touched = batch.select("ticker", "date")
    history = read_around(spark, bars_target, BARS, touched, LOOKBACK_ROWS, LOOKBACK_ROWS,
                          granularity)
    fresh = recompute_affected(history, touched).persist()
    try:
        upsert(spark, factors_target, fresh, f"{staging}/factors", version=REVISION_COLUMN,
               granularity=granularity)
    finally:
        fresh.unpersist()


def start_backward_factors(stream: DataFrame, bars_target: str, factors_target: str,
                           checkpoint: str, granularity: str = "month") -> StreamingQuery:
    """Start maintaining the factor table from a bar stream (processes what is available)."""
    def apply(batch: DataFrame, batch_id: int, staging: str) -> None:
        update_factors(batch.sparkSession, batch.select(*BARS.fieldNames()), bars_target,
                       factors_target, staging, granularity)

    return start_batches(stream, checkpoint, apply)


def factors_available(spark: SparkSession, source_dir: str, state_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Process every bar file not yet seen and return the factor table."""
    query = start_backward_factors(bar_stream(spark, source_dir, max_files_per_trigger),
                                   f"{state_dir}/bars", f"{state_dir}/factors",
                                   f"{state_dir}/checkpoint")
    query.awaitTermination()
    return read_current(spark, f"{state_dir}/factors", FACTOR_SCHEMA)
