"""Read zipped CSV exports in place, one archive per year.

An archive's name ends with its year (``bars-2019.zip``), and each CSV file in it has a header row.
Every file is a partition of its own and is unpacked while it is read, block by block, so nothing is
written to disk and memory stays small. Archives of other years are not even opened: give the years
to :func:`read_archives`, or set ``spark.sql.python.filterPushdown.enabled`` and filter on the year's
date column.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import csv
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual)
from pyspark.sql.pandas.types import to_arrow_schema

PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
YEAR = re.compile(r"([0-9]{4})\.zip$")
BLOCK_BYTES = 8 << 20  # a single row must fit into a block


@dataclass
class ArchivedFile(InputPartition):
    archive: str
    member: str


class ArchiveReader(DataSourceReader):
    """Reads the files of all archives from ``first`` to ``last`` year."""

    def __init__(self, folder: str, schema: T.StructType, first: int, last: int, column: str):
        self.folder, self.schema = folder, schema
        self.first, self.last, self.column = first, last, column

    def partitions(self) -> list[ArchivedFile]:
        files, root = pafs.FileSystem.from_uri(self.folder)
        found = []
        for info in files.get_file_info(pafs.FileSelector(root)):
            year = YEAR.search(info.path)
            if year and self.first <= int(year[1]) <= self.last:
                with files.open_input_file(info.path) as file, zipfile.ZipFile(file) as archive:
                    found += [ArchivedFile(info.path, name) for name in archive.namelist()
                              if name.lower().endswith(".csv")]
        return found or [ArchivedFile("", "")]

    def read(self, partition: ArchivedFile) -> Iterator[pa.RecordBatch]:
        if not partition.archive:
            return
        files, _ = pafs.FileSystem.from_uri(self.folder)
        target = to_arrow_schema(self.schema)
        with (files.open_input_file(partition.archive) as file, zipfile.ZipFile(file) as archive,
              archive.open(partition.member) as member):
            yield from csv.open_csv(
                member, csv.ReadOptions(block_size=BLOCK_BYTES),
                csv.ParseOptions(newlines_in_values=True),
                # An empty field is null, a quoted empty one is empty text.
                csv.ConvertOptions(column_types=target, include_columns=target.names,
                                   null_values=[""], strings_can_be_null=True,
                                   quoted_strings_can_be_null=False))


class FilteredArchiveReader(ArchiveReader):
    """Also takes the years from filters on the date column that decides the archive."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            day = getattr(one, "value", None)
            if getattr(one, "attribute", None) == (self.column,) and isinstance(day, dt.date):
                if isinstance(one, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    self.first = max(self.first, day.year)
                if isinstance(one, (EqualTo, LessThan, LessThanOrEqual)):
                    self.last = min(self.last, day.year)
            yield one  # Spark still filters the rows


class ZippedCsv(DataSource):
    """The format ``zipped_csv``; a schema is required."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: T.StructType) -> ArchiveReader:
        kind = FilteredArchiveReader if self.options.get("pushdown") == "true" else ArchiveReader
        return kind(self.options["path"], schema, int(self.options.get("firstYear", 0)),
                    int(self.options.get("lastYear", 9999)), self.options.get("yearColumn", ""))


def read_archives(spark: SparkSession, folder: str, schema: T.StructType, year_column: str,
                  first_year: int = 0, last_year: int = 9999) -> DataFrame:
    """The rows of all archives of a folder (a path or URI), typed by ``schema``.

    ``year_column`` is the date column by whose year rows were dealt to archives. Columns are matched
    to each header by name; a missing one or a value that doesn't fit its type fails the read. Text
    comes back unchanged. A folder without archives gives no rows.
    """
    spark.dataSource.register(ZippedCsv)
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return (spark.read.format("zipped_csv").schema(schema)
            .option("firstYear", first_year).option("lastYear", last_year)
            .option("yearColumn", year_column)
            .option("pushdown", spark.conf.get(PUSHDOWN, "false")).load(uri))
