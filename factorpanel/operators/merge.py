"""Upserts into partitioned Parquet tables without a table format.

A bar table keyed by (ticker, date) is stored partitioned by a period of the date (a year, a
month or a day; month by default), with one row per key. A batch of incoming rows is reduced to the
newest version per key (an aggregate, so repeats and restatements collapse before the shuffle) and
appended to the late rows of the table (``_late``, a few plain files). :func:`read_current` and
:func:`read_around` let only the newest version of a key through.

The late rows are merged into the periods that they touch when they outgrow the merged rows or lie in
many files; in a small table that is with every batch. The merged periods are written to a staging
folder named for the batch (plain files, so the partition folders are created only once, in the
target), which then replaces their folders (dynamic partition overwrite). So stored rows are written
anew only when the table has grown to a multiple, however many of its periods each batch touches.

Beside the partitions, a small span table (``_spans``: ticker, first and last stored date; one
row per ticker) lets :func:`read_around` fetch the rows near a batch's bars without scanning
whole histories.

If a run stops before the staging copy has replaced its periods, the replayed batch finds that copy
complete (its ``_SUCCESS`` marker) and repeats the replacement, so no stored row is lost. Merging the
same batch twice changes no row that is read, because the newest version of a key wins either way.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.operators.bars import current_bars
from factorpanel.session import folder_size

PERIOD_COLUMN = "bar_period"
VERSION_COLUMN = "lastupdated"
# Number of the append that stored a late row; 0 for merged rows. Tables without a version of their
# own are merged by it, so that what comes later wins.
REVISION_COLUMN = "_revision"

# Late rows are merged when they take this many times the bytes of the merged ones, or lie in more
# files than this. Up to so many bytes, a table is merged with every batch.
MOST_LATE = 2
MOST_LATE_FILES = 1000
SMALL_TABLE = 2_000_000

# Partition periods and the date patterns that name them, in Spark's and Python's notation.
PERIOD_PATTERNS = {"year": ("yyyy", "%Y"), "month": ("yyyy-MM", "%Y-%m"),
                   "day": ("yyyy-MM-dd", "%Y-%m-%d")}
PERIOD_DAYS = {"year": 365, "month": 30, "day": 1}


def period_of(date: str | Column, granularity: str = "month") -> Column:
    """Text naming the period of a date (``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``)."""
    return F.date_format(F.col(date) if isinstance(date, str) else date,
                         PERIOD_PATTERNS[granularity][0])


def period_name(day, granularity: str = "month") -> str:
    """The same period name for a Python date."""
    return day.strftime(PERIOD_PATTERNS[granularity][1])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path can be read (a folder with files, or a file)."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder written by a Spark job holds its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_col: str = PERIOD_COLUMN,
                     values: Sequence[str] | None = None) -> DataFrame | None:
    """Rows of a partitioned table, optionally only some partitions; None if there are none.

    Only the folders of the wanted partitions are listed (a glob on the partition folder
    names), so reading the touched months of a large table does not list the whole table.
    """
    if values is not None and not values:
        return None
    names = "*" if values is None else "{" + ",".join(values) + "}"
    full = T.StructType([f for f in schema.fields if f.name != partition_col]
                        + [T.StructField(partition_col, T.StringType(), True)])
    try:
        return (spark.read.schema(full).option("basePath", path)
                .parquet(f"{path}/{partition_col}={names}"))
    except AnalysisException:
        return None


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct non-null dates or periods of a column; the calendar bounds their number."""
    rows = df.select(column).distinct().collect()
    return sorted(r[column] for r in rows if r[column] is not None)


def overwrite_partitions(spark: SparkSession, df: DataFrame | None, target: str, staging: str,
                         partition_col: str = PERIOD_COLUMN) -> None:
    """Replace the partitions present in ``df`` inside ``target`` via a staging copy.

    Rows are written as they are dealt over tasks, so those of a partition should be in few of them.
    The staging folder belongs to one batch. When it is already complete (a replay after a stop)
    it is reused as written and ``df`` may be None; the final step only swaps partition folders.
    """
    if not is_complete(spark, staging):
        df.write.mode("overwrite").parquet(staging)
        staged = spark.read.schema(df.schema).parquet(staging)
    else:
        staged = spark.read.parquet(staging)
    replace_partitions(staged, target, partition_col)


def replace_partitions(rows: DataFrame, target: str, partition_col: str, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> None:
    """Replace the partitions of ``target`` that ``rows`` holds, and no others."""
    writer = (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy(partition_col))
    writer.format(fmt).options(**(options or {})).save(target)


def newest_by_period(rows: DataFrame, key: Sequence[str], version: str, periods: int) -> DataFrame:
    """The newest row per key, with each of the ``periods`` periods in one task or a few.

    Fewer periods than tasks are cut further by the first key column, so that all tasks have work.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.pmod(F.hash(key[0]), F.lit(max(1, tasks // periods)))
    dealt = rows.withColumn("_cut", cut).repartition(PERIOD_COLUMN, "_cut")
    return current_bars(dealt, (PERIOD_COLUMN, "_cut", *key), version).drop("_cut")


LATE_FOLDER = "_late"


def late_path(target: str) -> str:
    """Folder of a table's late rows; the leading underscore hides it from the table's readers."""
    return f"{target}/{LATE_FOLDER}"


def is_outgrown(spark: SparkSession, target: str) -> bool:
    """Whether the late rows of a table should be merged with the next batch."""
    whole, late = folder_size(spark, target), folder_size(spark, late_path(target))
    return (whole.bytes <= SMALL_TABLE or late.bytes >= MOST_LATE * (whole.bytes - late.bytes)
            or late.files > MOST_LATE_FILES)


def upsert(spark: SparkSession, target: str, incoming: DataFrame, staging: str,
           key: Sequence[str] = ("ticker", "date"), version: str = VERSION_COLUMN,
           granularity: str = "month") -> list[str]:
    """Upsert rows into a period-partitioned table; returns touched periods.

    An incoming row inserts a new key, replaces the stored row when its version is greater or
    equal, and is ignored otherwise. With ``REVISION_COLUMN`` as version, which ``incoming`` lacks,
    it always replaces the stored row.
    """
    arrived = incoming.withColumn(PERIOD_COLUMN, period_of(key[1], granularity))
    periods = distinct_values(arrived, PERIOD_COLUMN)
    if is_complete(spark, staging):
        overwrite_partitions(spark, None, target, staging)
        clear_late(spark, target)
        return periods
    if not periods:
        return []
    late = read_late(spark, target, arrived.schema)
    if version == REVISION_COLUMN:
        last = 0 if late is None else late.agg(F.max(REVISION_COLUMN)).first()[0] or 0
        arrived = arrived.withColumn(REVISION_COLUMN, F.lit(last + 1))
    fresh = current_bars(arrived, (PERIOD_COLUMN, *key), version)
    if not is_outgrown(spark, target):
        fresh.sortWithinPartitions(PERIOD_COLUMN).write.mode("append").parquet(late_path(target))
        return periods
    if late is not None:
        fresh = fresh.unionByName(late.select(*fresh.columns))
    outdated = periods if late is None else distinct_values(fresh, PERIOD_COLUMN)
    stored = read_partitioned(spark, target, fresh.schema, values=outdated)
    if stored is not None:
        fresh = fresh.unionByName(stored)
    merged = newest_by_period(fresh, key, version, len(outdated))
    if version == REVISION_COLUMN:
        merged = merged.withColumn(REVISION_COLUMN, F.lit(0))
    overwrite_partitions(spark, merged, target, staging)
    clear_late(spark, target)
    return periods


def clear_late(spark: SparkSession, target: str) -> None:
    """Leave no late rows in a table, once its periods hold them."""
    if is_complete(spark, late_path(target)):
        none = spark.createDataFrame([], T.StructType([T.StructField(PERIOD_COLUMN, T.StringType())]))
        none.write.mode("overwrite").parquet(late_path(target))


def merge_current(spark: SparkSession, target: str, incoming: DataFrame, staging: str,
                  key: Sequence[str] = ("ticker", "date"), version: str = VERSION_COLUMN,
                  granularity: str = "month") -> list[str]:
    """Upsert rows into a current-version table and its span table; returns touched periods."""
    periods = upsert(spark, target, incoming, staging, key, version, granularity)
    if periods:
        update_spans(spark, target, incoming, f"{staging}-spans", key)
    return periods


SPANS_FOLDER = "_spans"


def spans_path(target: str) -> str:
    """Folder of a table's span table; the leading underscore hides it from the table's readers."""
    return f"{target}/{SPANS_FOLDER}"


def update_spans(spark: SparkSession, target: str, batch: DataFrame, staging: str,
                 key: Sequence[str] = ("ticker", "date")) -> None:
    """Widen each ticker's (first_date, last_date) by the batch's dates; replay-safe."""
    t, d = key
    if not is_complete(spark, staging):
        spans = batch.groupBy(t).agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))
        if is_complete(spark, spans_path(target)):
            spans = (spark.read.parquet(spans_path(target)).unionByName(spans).groupBy(t)
                     .agg(F.min("first_date").alias("first_date"),
                          F.max("last_date").alias("last_date")))
        spans.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(spans_path(target))


def periods_covering(days: Sequence[dt.date], reach: int, granularity: str) -> list[str]:
    """Names of the periods that intersect any interval [day - reach, day + reach]."""
    intervals: list[list[dt.date]] = []
    for day in sorted(days):
        lo, hi = day - dt.timedelta(days=reach), day + dt.timedelta(days=reach)
        if intervals and lo <= intervals[-1][1] + dt.timedelta(days=1):
            intervals[-1][1] = max(intervals[-1][1], hi)
        else:
            intervals.append([lo, hi])
    names: set[str] = set()
    for lo, hi in intervals:
        day = lo
        while day <= hi:
            names.add(period_name(day, granularity))
            day = _next_period(day, granularity)
        names.add(period_name(hi, granularity))
    return sorted(names)


def _next_period(day: dt.date, granularity: str) -> dt.date:
    if granularity == "day":
        return day + dt.timedelta(days=1)
    if granularity == "month":
        return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)
    return dt.date(day.year + 1, 1, 1)


def read_around(spark: SparkSession, target: str, schema: T.StructType, touched: DataFrame,
                before: int, after: int, granularity: str = "month",
                start_days: int | None = None,
                key: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Stored rows of the touched tickers around the touched dates.

    For every touched (ticker, date) that is stored, the result holds all of that ticker's rows
    from ``before`` rows earlier to ``after`` rows later (or to the ends of its history), in
    contiguous runs. Only the periods within a reach of the touched dates are read; the reach
    starts at ``start_days`` calendar days (by default eight per row needed, enough for a
    sparsely quoted ticker) and grows fourfold only while some touched row lacks neighbours that
    its span says exist. A batch of recent bars therefore reads a few periods, not whole
    histories. A batch near whose dates half of the table lies gets the tickers' whole histories,
    in which no neighbour can be lacking. Touched dates beyond the stored ones, however far off,
    match no row. A table that has rows but no spans raises, because its neighbours cannot be told.
    """
    t, d = key
    if not is_complete(spark, spans_path(target)):
        if read_versions(spark, target, schema) is None:
            return spark.createDataFrame([], schema)
        raise RuntimeError(f"{target} has no complete span table; rebuild it with update_spans")
    ends = spark.read.parquet(spans_path(target)).agg(
        F.min("first_date").alias("first"), F.max("last_date").alias("last")).first()
    dates = distinct_values(touched.where(F.col(d).between(ends["first"], ends["last"])), d)
    tickers = F.broadcast(touched.select(t).distinct())
    marks = touched.select(t, d).distinct().withColumn("_touched", F.lit(True))
    spans = spark.read.parquet(spans_path(target))
    reach = start_days or 8 * max(before, after, 1)
    while True:
        periods = periods_covering(dates, reach, granularity)
        whole = bool(periods) and 2 * len(periods) * PERIOD_DAYS[granularity] >= (
            ends["last"] - ends["first"]).days
        rows = read_versions(spark, target, schema, None if whole else periods)
        if rows is None:
            return spark.createDataFrame([], schema)
        rows = newest_stored(rows.join(tickers, t, "left_semi"), schema, key)
        if whole:
            return rows.where(F.col(d).isNotNull())
        w = Window.partitionBy(t).orderBy(F.unix_date(F.col(d)))
        counted = (rows.join(marks, [t, d], "left")
                   .select(t, d, "_touched",
                           F.count(F.lit(1)).over(w.rangeBetween(-reach, -1)).alias("_before"),
                           F.count(F.lit(1)).over(w.rangeBetween(1, reach)).alias("_after"))
                   .where(F.col("_touched")))
        short = counted.join(spans, t).where(
            ((F.col("_before") < before) & (F.date_sub(F.col(d), reach) > F.col("first_date")))
            | ((F.col("_after") < after) & (F.date_add(F.col(d), reach) < F.col("last_date"))))
        if short.limit(1).count() == 0:
            return rows
        reach *= 4


def mark_touched(history: DataFrame, touched: DataFrame, columns: Sequence[str] = (),
                 key: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Keys and ``columns`` of ``history`` (one row per key), and ``_touched``: if ``touched`` has the key.

    Each ticker's rows are in one task, so series windows over the result don't move them again.
    """
    rows = history.select(*key, *columns, F.lit(True).alias("_stored"))
    marks = touched.select(*key, F.lit(True).alias("_touched"))
    return (rows.unionByName(marks, allowMissingColumns=True).repartition(key[0]).groupBy(*key)
            .agg(*[F.max(c).alias(c) for c in (*columns, "_stored", "_touched")])
            .where(F.col("_stored")).drop("_stored"))


def read_late(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame | None:
    """Rows that were appended since the table was merged, with period and revision."""
    if not is_complete(spark, late_path(target)):
        return None
    full = [f for f in schema.fields if f.name != PERIOD_COLUMN]
    return spark.read.schema(T.StructType([
        *full, T.StructField(REVISION_COLUMN, T.IntegerType()),
        T.StructField(PERIOD_COLUMN, T.StringType())])).parquet(late_path(target))


def read_versions(spark: SparkSession, target: str, schema: T.StructType,
                  periods: Sequence[str] | None = None) -> DataFrame | None:
    """Stored rows with their revision, superseded ones too; None if there are none."""
    columns = [*schema.fieldNames(), F.coalesce(REVISION_COLUMN, F.lit(0)).alias(REVISION_COLUMN)]
    merged = read_partitioned(spark, target, T.StructType(
        [*schema.fields, T.StructField(REVISION_COLUMN, T.IntegerType())]), values=periods)
    late = read_late(spark, target, schema)
    if late is not None and periods is not None:
        late = late.where(F.col(PERIOD_COLUMN).isin(list(periods)))
    found = [rows.select(*columns) for rows in (merged, late) if rows is not None]
    return functools.reduce(DataFrame.unionByName, found) if found else None


def newest_stored(rows: DataFrame, schema: T.StructType,
                  key: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """The newest of the stored rows per key: by version, or by revision if ``schema`` has none."""
    names = schema.fieldNames()
    version = VERSION_COLUMN if VERSION_COLUMN in names else REVISION_COLUMN
    return current_bars(rows.select(*dict.fromkeys([*names, version])), key, version).select(*names)


def read_current(spark: SparkSession, target: str, schema: T.StructType,
                 periods: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key of the stored table, optionally only of some periods."""
    rows = read_versions(spark, target, schema, periods)
    if rows is None:
        return spark.createDataFrame([], schema)
    return newest_stored(rows, schema)
