"""Zipped CSV exports: typed rows come back unchanged, and other years stay closed."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import types as T

from factorpanel.sources.archives import PUSHDOWN, read_archives

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("day", T.DateType()),
                       T.StructField("value", T.DoubleType())])
ROWS = [("plain", dt.date(2019, 1, 2), 0.1), ('a "quoted", one', dt.date(2019, 2, 3), None),
        ("two\nlines\r\nand more", dt.date(2020, 1, 1), 1e-300), ("  spaces ", dt.date(2020, 12, 31), -0.0),
        ("", None, 2.5), (None, dt.date(2021, 5, 5), 1 / 3), ("Łódź 東京", dt.date(2021, 5, 5), 1 / 3),
        (None, dt.date(2021, 5, 5), 1 / 3), ("name", dt.date(2021, 5, 6), 7.0)]


@pytest.fixture
def folder(tmp_path):
    for year in (2019, 2020, 2021):
        with zipfile.ZipFile(tmp_path / f"x-{year}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
            for part in (0, 1):
                text = io.StringIO()
                writer = csv.writer(text, quoting=csv.QUOTE_STRINGS)
                writer.writerow(["day", "name", "other", "value"])
                mine = [r for r in ROWS if (r[1].year if r[1] else 2020) == year]
                writer.writerows([d, n, 1, v] for n, d, v in mine[part::2])
                archive.writestr(f"{part}.csv", text.getvalue())
            archive.writestr("readme.txt", "not a table")
    return str(tmp_path)


def key(row):
    return tuple((x is not None, str(x)) for x in row)


def test_rows_come_back_unchanged(spark, folder):
    got = read_archives(spark, folder, SCHEMA, "day").collect()
    assert sorted(map(tuple, got), key=key) == sorted(ROWS, key=key)


def test_other_years_stay_closed(spark, folder):
    for year in (2019, 2021):
        with open(f"{folder}/x-{year}.zip", "w") as file:
            file.write("this fails when it is opened")
    chosen = read_archives(spark, folder, SCHEMA, "day", 2020, 2020)
    assert chosen.count() == 3
    spark.conf.set(PUSHDOWN, "true")
    try:
        bars = read_archives(spark, folder, SCHEMA, "day")
        some = bars.where("day >= '2020-06-01' and day < '2020-12-31' or false").count()
        late = bars.where("day > '2020-06-01' and day <= '2020-12-31'").count()
    finally:
        spark.conf.unset(PUSHDOWN)
    assert (some, late) == (0, 1)


def test_wrong_types_fail_and_no_archives_give_no_rows(spark, folder, tmp_path_factory):
    wrong = T.StructType([T.StructField("name", T.DoubleType())])
    with pytest.raises(Exception, match="name|CSV"):
        read_archives(spark, folder, wrong, "day").collect()
    empty = str(tmp_path_factory.mktemp("empty"))
    assert read_archives(spark, empty, SCHEMA, "day").collect() == []
