"""Keep a current-bar table up to date from a stream of bar deliveries.

Each micro-batch of the stream is merged into a month-partitioned table keyed by (ticker, date)
(see ``factorpanel.operators.merge``): a late row with a greater ``lastupdated`` wins, an older
version arriving after a newer one never replaces it, and exact repeats collapse. Progress lives
in the stream's checkpoint; a batch replayed after a stop merges to the same table, so a restart
loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorpanel.operators.merge import merge_current, read_current
from factorpanel.sources.schemas import BARS
from factorpanel.streaming.batches import start_batches


def bar_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of bar rows from Parquet files landing in a folder."""
    return (spark.readStream.schema(BARS).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def start_bar_ingest(stream: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True, granularity: str = "month") -> StreamingQuery:
    """Start merging a bar stream into ``target``; returns the running query.

    With ``available_now`` the query processes every file present at start, one micro-batch
    per trigger's worth of files, and then stops. ``granularity`` is the date period that
    partitions ``target`` (year, month or day); keep it fixed for the life of the table.
    """
    def merge_batch(batch: DataFrame, batch_id: int, staging: str) -> None:
        merge_current(batch.sparkSession, target, batch.select(*BARS.fieldNames()),
                      f"{staging}/bars", granularity=granularity)

    return start_batches(stream, checkpoint, merge_batch, available_now)


def ingest_available(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Merge every delivery file not yet applied, wait for it, and return the current bars."""
    query = start_bar_ingest(bar_stream(spark, source_dir, max_files_per_trigger), target,
                             checkpoint)
    query.awaitTermination()
    return read_current(spark, target, BARS)
