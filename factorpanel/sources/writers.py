"""Writers for tables, CSV exports and partitioned folders.

Writes run in parallel by default: each task writes its own part file. A single output file is
opt-in (``single_file=True``) and is produced with ``repartition(1)``, which keeps the upstream
stages parallel and only funnels the final rows into one writer task. Writers refuse to replace
an existing folder unless a mode says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorpanel.session import new_output_dir
from factorpanel.sources.readers import CSV_OPTIONS


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write a Parquet table, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write CSV with a header row.

    ``partition_by`` writes one folder per value (``<col>=<value>``), leaving that column out of
    the files. Rows are first dealt by these columns over ``spark.sql.shuffle.partitions`` writer
    tasks, so each folder receives one file and small tables are written in parallel too.
    ``single_file`` writes exactly one data file.
    """
    if single_file:
        df = df.repartition(1)
    elif partition_by:
        writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(writers, *partition_by)
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read from there.

    Steps that use it several times then share one computation, and a lost executor costs none.
    """
    path = write_table(df, new_output_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
