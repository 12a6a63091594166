"""Readers that bind declared schemas.

Vendor files arrive as Parquet or CSV. Every reader takes a path and a declared schema; a file
whose columns are missing or typed differently fails at read time instead of producing silently
wrong rows. Parquet reads keep column pruning and filter pushdown, so selecting two columns of
the 249-column statements table reads two column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.sources import schemas

# CSV dialect used for every file the library writes and reads back: a header row, ISO dates,
# quotes doubled inside quoted text, and whitespace kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Tables with free text, which may hold line breaks. Their CSV files cannot be split between tasks.
FREE_TEXT_TABLES = ("fundamentals", "shares", "market_values", "corp_actions", "price_tickers",
                    "fund_tickers")


class SchemaMismatchError(ValueError):
    """A file does not hold the declared columns and types."""


def _check_parquet_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    found = {f.name.lower(): f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        actual = found.get(field.name.lower())
        if actual is None:
            problems.append(f"{field.name}: missing")
        elif actual != field.dataType:
            problems.append(f"{field.name}: declared {field.dataType.simpleString()}, "
                            f"found {actual.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read a table with a declared schema; a type mismatch raises.

    ``fmt`` is ``parquet`` or ``csv``. Parquet footers are checked against the schema (only the
    footer is read). CSV files must carry a header whose names match the schema in order, and a
    value that does not parse as its declared type fails the read.
    """
    if fmt == "parquet":
        _check_parquet_schema(spark, path, schema)
        return spark.read.schema(schema).options(**options).parquet(path)
    if fmt == "csv":
        opts = {**CSV_OPTIONS, "enforceSchema": "false", "mode": "FAILFAST", **options}
        return spark.read.schema(schema).options(**opts).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table inside a folder of tables (``<dir>/<name>.<fmt>``)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def in_file_order(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> T.StructType:
    """A declared schema with its columns in the order of the file; missing ones come last."""
    columns = spark.read.format(fmt).option("header", "true").load(path).columns
    place = {c.lower(): i for i, c in enumerate(columns)}
    return T.StructType(sorted(
        schema.fields, key=lambda f: place.get(f.name.lower(), len(place))))


def load(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the declared vendor tables from a folder of tables.

    CSV columns are matched to the header by name, whatever their order in the file.
    """
    path, schema = table_path(data_dir, name, fmt), schemas.TABLE_SCHEMAS[name]
    found = in_file_order(spark, path, schema, fmt) if fmt == "csv" else schema
    return read_table(spark, path, found, fmt, **_text_options(name, fmt)).select(
        *schema.fieldNames())


def _text_options(name: str, fmt: str) -> dict[str, str]:
    return {"multiLine": "true"} if fmt == "csv" and name in FREE_TEXT_TABLES else {}


def catalog_entries(catalog: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    """(code, data_type) pairs of a field catalog for the given columns of a file."""
    rows = catalog.where(F.upper("code").isin([c.upper() for c in columns])).select(
        F.upper("code").alias("code"), "data_type").distinct().collect()
    return [(r["code"], r["data_type"]) for r in rows]


def load_fundamentals(spark: SparkSession, data_dir: str, catalog: DataFrame | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Read the statements table with the schema its field catalog declares.

    Columns come in the order of the file, whatever the order of the catalog.
    """
    if catalog is None:
        catalog = load(spark, data_dir, "field_catalog", fmt)
    path = table_path(data_dir, "fundamentals", fmt)
    columns = spark.read.format(fmt).option("header", "true").load(path).columns
    declared = schemas.fundamentals_schema(catalog_entries(catalog, columns))
    schema = in_file_order(spark, path, declared, fmt)
    return read_table(spark, path, schema, fmt, **_text_options("fundamentals", fmt))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read CSV written with a header row into typed rows of a declared schema."""
    return read_table(spark, path, schema, "csv", **options)
