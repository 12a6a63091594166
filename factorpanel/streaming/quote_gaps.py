"""Watch a bar stream for tickers that stop quoting, and for their return.

What is kept of the past are stretches: for each ticker the first and last date of every time in
which its bars followed each other closely. New bars lengthen a stretch, start one, or join two, in
whatever order they arrive; repeats and further versions change nothing. A silence is what lies
between two stretches, or after the last one. So a silence is reported while it lasts, and late bars
correct or withdraw it.

Each micro-batch writes the stretches anew beside those of the batch before, under its own number
inside the checkpoint folder. A batch that is repeated after a stop starts from the same stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorpanel.operators.merge import is_complete
from factorpanel.session import hadoop_path
from factorpanel.streaming.bar_ingest import bar_stream
from factorpanel.streaming.batches import BatchFolders, start_batches

STRETCHES = "ticker string, first date, last date"
LONGEST_PAUSE = 10  # days from one bar to the next that don't count as silence

# The silences of the daily feed once all of it has arrived, in SQL.
SILENCES_SQL = f"""
WITH d AS (SELECT DISTINCT ticker, date FROM daily_bars)
, n AS (SELECT ticker, date AS last_date,
               lead(date) OVER (PARTITION BY ticker ORDER BY date) AS resumed_date FROM d)
, s AS (SELECT *, CAST(coalesce(resumed_date, (SELECT max(date) FROM d)) - last_date AS INTEGER)
               AS silent_days FROM n)
SELECT * FROM s WHERE silent_days > {LONGEST_PAUSE}
"""


def join_stretches(stretches: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Stretches of a ticker at most ``pause`` days apart become one."""
    series = Window.partitionBy("ticker").orderBy("first", "last")
    so_far = F.max("last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.datediff("first", so_far) > pause, F.lit(True)).cast("int")
    return (stretches.withColumn("_apart", apart)
            .withColumn("_number", F.sum("_apart").over(
                series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("ticker", "_number").agg(F.min("first").alias("first"),
                                              F.max("last").alias("last")).drop("_number"))


def silences(stretches: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """One row per silence; ``resumed_date`` is null while it lasts.

    A ticker is silent after its last stretch if any ticker has a bar more than ``pause`` days later.
    """
    latest = F.lit(stretches.agg(F.max("last")).first()[0]).cast("date")
    resumed = F.lead("first").over(Window.partitionBy("ticker").orderBy("first"))
    return (stretches.select("ticker", F.col("last").alias("last_date"),
                             resumed.alias("resumed_date"))
            .withColumn("silent_days", F.datediff(F.coalesce("resumed_date", latest), "last_date"))
            .where(F.col("silent_days") > pause))


def start_quote_watch(stream: DataFrame, checkpoint: str, pause: int = LONGEST_PAUSE,
                      available_now: bool = True) -> StreamingQuery:
    """Start keeping the stretches of a stream of bars (``ticker`` and ``date``; others unused)."""
    versions = BatchFolders(f"{checkpoint}/stretches", keep=1)

    def add(batch: DataFrame, batch_id: int, staging: str) -> None:
        spark = batch.sparkSession
        version = versions.open(spark, batch_id)
        stretches = batch.select("ticker", F.col("date").alias("first"),
                                 F.col("date").alias("last")).dropna().distinct()
        if batch_id:
            stretches = stretches.unionByName(
                spark.read.schema(STRETCHES).parquet(f"{versions.root}/{batch_id - 1}"))
        join_stretches(stretches, pause).write.mode("overwrite").parquet(version)

    return start_batches(stream, checkpoint, add, available_now)


def current_silences(spark: SparkSession, checkpoint: str,
                     pause: int = LONGEST_PAUSE) -> DataFrame:
    """The silences as of the last finished micro-batch, also while the stream runs."""
    path, files = hadoop_path(spark, f"{checkpoint}/stretches")
    found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    done = [int(n) for n in found if n.isdigit() and is_complete(spark, f"{path}/{n}")]
    if not done:
        return silences(spark.createDataFrame([], STRETCHES), pause)
    return silences(spark.read.schema(STRETCHES).parquet(f"{checkpoint}/stretches/{max(done)}"),
                    pause)


def silences_available(spark: SparkSession, source_dir: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Process every bar file not yet seen and return all silences."""
    start_quote_watch(bar_stream(spark, source_dir, max_files_per_trigger),
                      checkpoint).awaitTermination()
    return current_silences(spark, checkpoint)
