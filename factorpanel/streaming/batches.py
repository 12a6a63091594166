"""Run a stream's micro-batches with work folders that live and end with its checkpoint.

Batches are numbered from 0 again when a stream starts with a new checkpoint, so whatever is kept
under a batch's number must not outlive the checkpoint. Everything of that kind therefore lies
inside the checkpoint folder: staging copies, and arrivals that have no key to merge by (splits,
statement rows). Deleting the checkpoint deletes them too, and the stream, which then reads its
sources from the start, fills them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorpanel.session import hadoop_path

BATCH_COLUMN = "batch"
ADAPTIVE = "spark.sql.adaptive.enabled"
# A batch's tables are written as many small folders, which cost time by their number, not by their
# size. So adaptive execution may leave parts as small as this, to keep all cores at work.
SMALLEST_PART = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


class BatchFolders:
    """One staging folder per micro-batch, removed once the batch is committed.

    With ``keep``, the folders of so many batches before the current one stay. A stream starts a
    batch only after the one before it is committed. Only folders that this object has seen come
    into being are removed; the folder of a batch that an earlier run left unfinished is reused and
    stays.
    """

    def __init__(self, root: str, keep: int = 0):
        self.root = root
        self.keep = keep
        self.made: dict[int, str] = {}

    def open(self, spark: SparkSession, batch_id: int) -> str:
        """The folder of a batch; earlier batches' folders go."""
        for earlier in [b for b in self.made if b < batch_id - self.keep]:
            path, files = hadoop_path(spark, self.made.pop(earlier))
            files.delete(path, True)
        folder = f"{self.root}/{batch_id}"
        path, files = hadoop_path(spark, folder)
        if not files.exists(path):
            self.made[batch_id] = folder
        return folder


def start_batches(stream: DataFrame, checkpoint: str,
                  apply: Callable[[DataFrame, int, str], None],
                  available_now: bool = True) -> StreamingQuery:
    """Start a query that calls ``apply(batch, batch id, staging folder)`` for each micro-batch.

    The batch is kept in memory or on disk while ``apply`` runs, so its files are read once
    however many steps use it; a lost executor's part is read again.

    Spark turns adaptive execution off in the session of a stream. Inside ``apply`` it is as in the
    session that starts the query, so small batches don't run and write hundreds of tiny parts, but
    about one part per core.
    """
    folders = BatchFolders(f"{checkpoint}/staging")
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staging = folders.open(session, batch_id)
        of_stream = {name: session.conf.get(name) for name in (ADAPTIVE, SMALLEST_PART[0])}
        session.conf.set(ADAPTIVE, adaptive)
        session.conf.set(*SMALLEST_PART)
        rows = batch.persist()
        try:
            apply(rows, batch_id, staging)
        finally:
            rows.unpersist()
            for name, value in of_stream.items():
                session.conf.set(name, value)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def store_arrivals(rows: DataFrame, batch_id: int, folder: str, partition_col: str) -> None:
    """Keep a batch's rows in a table partitioned by ``partition_col``, then by batch.

    Writing the same batch again replaces its own rows and no others.
    """
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col, BATCH_COLUMN)
     .parquet(folder))
