"""The per-date CSV export of bars with split ratios, kept current from two streams.

Bars and corporate actions arrive as separate streams; they are tagged and unioned into one
stream so each micro-batch sees both. Per batch: bars merge into the current-bar table, split
events are stored by period under the batch's number (a replay rewrites them), and only the dates
that received a bar or a split are recomputed and swapped into the export, one CSV folder per
date. A date's folder is therefore rewritten whenever a newer version of one of its bars or a
new split for it arrives. The folders follow from the stored bars and splits alone, so they are
written once, without a staging copy: a replayed batch computes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factorpanel.operators import merge
from factorpanel.operators.actions import attach_splits, split_events
from factorpanel.operators.merge import (
    PERIOD_COLUMN,
    distinct_values,
    merge_current,
    period_of,
    read_current,
    read_partitioned,
)
from factorpanel.sources.readers import CSV_OPTIONS
from factorpanel.sources.schemas import BARS, CORP_ACTIONS
from factorpanel.streaming.batches import start_batches, store_arrivals

SPLIT_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                             T.StructField("ticker", T.StringType()),
                             T.StructField("split", T.DoubleType())])


def action_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of corporate-action rows from Parquet files landing in a folder."""
    return (spark.readStream.schema(CORP_ACTIONS)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def tagged_union(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """One stream holding both inputs, each row tagged with its kind."""
    return (bars.withColumn("_kind", F.lit("bar"))
            .unionByName(actions.select("date", "ticker", "action", "value")
                         .withColumn("_kind", F.lit("action")), allowMissingColumns=True))


def export_batch(spark: SparkSession, batch: DataFrame, state_dir: str, export_dir: str,
                 batch_id: int, staging: str, splits_dir: str,
                 granularity: str = "month") -> None:
    """Apply one micro-batch of bars and actions to the state and the export."""
    bars = batch.where(F.col("_kind") == "bar").select(*BARS.fieldNames())
    actions = batch.where(F.col("_kind") == "action").select("date", "action", "ticker", "value")
    merge_current(spark, f"{state_dir}/bars", bars, f"{staging}/bars", granularity=granularity)
    splits = split_events(actions)
    store_arrivals(splits.withColumn(PERIOD_COLUMN, period_of("date", granularity)), batch_id,
                   splits_dir, PERIOD_COLUMN)
    dates = bars.select("date").unionByName(splits.select("date")).distinct()
    periods = distinct_values(dates.select(period_of("date", granularity).alias("period")), "period")
    stored = read_current(spark, f"{state_dir}/bars", BARS, periods)
    known = read_partitioned(spark, splits_dir, SPLIT_SCHEMA, values=periods)
    known = splits if known is None else known
    # Splits that arrive before any bar of their period wait for it.
    touched = stored.join(F.broadcast(dates), "date", "left_semi")
    rows = attach_splits(touched, known.select("date", "ticker", "split"))
    merge.replace_partitions(rows.hint("rebalance", "date"), export_dir, "date", "csv", CSV_OPTIONS)


def start_backtest_export(bars: DataFrame, actions: DataFrame, state_dir: str,
                          export_dir: str, granularity: str = "month",
                          checkpoint: str | None = None) -> StreamingQuery:
    """Start keeping the export current; processes what is available, then stops.

    ``granularity`` is the date period that partitions the stored bars (year, month or day).
    ``checkpoint`` is ``<state_dir>/checkpoint`` unless named; a new one reads both streams from
    the start again, over the state that is there.
    """
    checkpoint = checkpoint or f"{state_dir}/checkpoint"

    def apply(batch: DataFrame, batch_id: int, staging: str) -> None:
        export_batch(batch.sparkSession, batch, state_dir, export_dir, batch_id, staging,
                     f"{checkpoint}/splits", granularity)

    return start_batches(tagged_union(bars, actions), checkpoint, apply)
