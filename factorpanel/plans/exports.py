"""Jobs that write files: bar ingestion, CSV exports, samples and train/dev/test splits.

Each job writes to a new folder (below the session's work folder unless a path is given) and
returns what it wrote, read back through the library's own readers, so the returned rows are the
rows on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.operators.actions import attach_splits, split_events
from factorpanel.operators.bars import current_bars, flag_valid
from factorpanel.operators.datasplit import (ROW_SPLIT_KEY, assign_periods, assign_subsets,
                                             with_label_end)
from factorpanel.operators.universe import common_tickers, filter_tickers
from factorpanel.plans.inputs import current, fundamentals, raw
from factorpanel.plans.panel_factors import CURRENT_BARS_CTE
from factorpanel.plans.statements import TRAINING_TABLE_SQL, training_table
from factorpanel.session import new_output_dir
from factorpanel.sources.readers import read_csv
from factorpanel.sources.schemas import BARS, CORP_ACTIONS
from factorpanel.sources.writers import stored_copy, write_csv, write_table

SPLIT_BARS_SCHEMA = T.StructType(BARS.fields + [T.StructField("split", T.DoubleType(), True)])


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


def read_csv_by_date(spark: SparkSession, path: str, schema: T.StructType,
                     date: str = "date") -> DataFrame:
    """Read a CSV export written one folder per date; the date comes from the folder name."""
    data_schema = _without(schema, date)
    full = T.StructType(data_schema.fields + [T.StructField(date, T.DateType(), True)])
    return read_csv(spark, path, full).select(*schema.fieldNames())


# ----------------------------------------------------------------- bar ingestion


def load_daily_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current bars with a validity flag, stored; invalid current bars also go to quarantine.

    The feed is read with its declared schema (a type mismatch fails). Writes
    ``<out>/bars`` and ``<out>/quarantine`` and returns the stored bars.
    """
    out = out_dir or new_output_dir(spark, "load_daily_bars")
    flagged = flag_valid(current_bars(raw(spark, data_dir, "daily_bars")))
    write_table(flagged, f"{out}/bars")
    stored = spark.read.schema(flagged.schema).parquet(f"{out}/bars")
    write_table(stored.where(~F.col("valid")), f"{out}/quarantine")
    return stored


CURRENT_BARS_VALIDITY_SQL = CURRENT_BARS_CTE + """
SELECT *, coalesce(close > 0, false) AND coalesce(high >= low, true) AS valid FROM cur
"""


def load_side_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Side tables read with their declared schemas and stored for the jobs that join them.

    Returns one row per stored table: its name, row count and column count.
    """
    out = out_dir or new_output_dir(spark, "side_tables")
    counts = []
    for name in ("shares", "market_values", "field_catalog", "price_tickers", "fund_tickers"):
        df = raw(spark, data_dir, name)
        write_table(df, f"{out}/{name}")
        stored = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        counts.append(stored.agg(F.lit(name).alias("table"),
                                 F.count(F.lit(1)).alias("rows"),
                                 F.lit(len(df.columns)).alias("columns")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ----------------------------------------------------------------- CSV exports


def backtest_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current bars with each day's split ratio, written as CSV folders by date.

    The bars keep their prices unadjusted; a bar with no split gets ratio 1.0 and two splits on
    one day give two rows. The returned rows are those written, computed again from the inputs if
    they are used: that is cheaper than a second copy, or than reading thousands of small files.
    """
    bars = bars_with_splits(spark, data_dir)
    write_csv(bars, out_dir or new_output_dir(spark, "backtest_export"), partition_by=["date"])
    return bars


BARS_WITH_SPLITS_SQL = CURRENT_BARS_CTE + """
SELECT c.*, coalesce(s.value, 1.0) AS split
FROM cur c LEFT JOIN (SELECT * FROM corp_actions WHERE action = 'split') s
  ON c.ticker = s.ticker AND c.date = s.date
"""


def csv_sink_partitioned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current bars written as CSV, one folder per date, and read back."""
    out = out_dir or new_output_dir(spark, "bars_by_date")
    write_csv(current(spark, data_dir), out, partition_by=["date"])
    return read_csv_by_date(spark, out, BARS)


CURRENT_BARS_SQL = CURRENT_BARS_CTE + "SELECT * FROM cur"


def csv_sink_single(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corporate actions written as one CSV file with a header into a new folder, read back.

    Writing fails when the folder already exists.
    """
    out = out_dir or new_output_dir(spark, "corp_actions_csv")
    write_csv(raw(spark, data_dir, "corp_actions"), out, single_file=True)
    return read_csv(spark, out, CORP_ACTIONS, multiLine="true")


CORP_ACTIONS_SQL = "SELECT * FROM corp_actions"


# ----------------------------------------------------------------- samples and splits


def sample_tickers(fund: DataFrame, bars: DataFrame, n: int = 4) -> list[str]:
    """The first ``n`` tickers (by text) covered by both tables; at most ``n`` values."""
    rows = common_tickers(bars, fund).orderBy("ticker").limit(n).collect()
    return [r["ticker"] for r in rows]


def sample_universe(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Cut statements and bars to a short ticker list and write both as CSV.

    ``tickers`` defaults to four tickers both tables cover. Writing fails if an output folder
    exists. Returns rows kept per (source, ticker), counted from the written files.
    """
    out = out_dir or new_output_dir(spark, "sample_universe")
    fund, bars = fundamentals(spark, data_dir), raw(spark, data_dir, "daily_bars")
    chosen = list(tickers) if tickers is not None else sample_tickers(fund, bars)
    parts = []
    for name, df in (("fundamentals", fund), ("daily_bars", bars)):
        write_csv(filter_tickers(df, chosen), f"{out}/{name}")
        back = read_csv(spark, f"{out}/{name}", df.schema, multiLine="true")
        parts.append(back.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("source"), "ticker", "rows"))
    return parts[0].unionByName(parts[1])


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42,
               out_dir: str | None = None) -> DataFrame:
    """Assign each training row to train, dev or test by a hash of its key; write the sets.

    Returns the key columns and set of every written row.
    """
    out = out_dir or new_output_dir(spark, "split_rows")
    assigned = assign_subsets(training_table(spark, data_dir), ROW_SPLIT_KEY, seed)
    write_table(assigned, out, partition_by=["subset"])
    back = spark.read.schema(assigned.schema).parquet(out)
    return back.select(*ROW_SPLIT_KEY, "subset")


def split_by_ticker(spark: SparkSession, data_dir: str, seed: int = 42,
                    out_dir: str | None = None) -> DataFrame:
    """Assign whole tickers to train, dev or test; write the sets of full rows.

    Returns one row per ticker with its set and its row count, counted from the written sets.
    """
    out = out_dir or new_output_dir(spark, "split_by_ticker")
    assigned = assign_subsets(training_table(spark, data_dir), ["ticker"], seed)
    write_table(assigned, out, partition_by=["subset"])
    back = spark.read.schema(assigned.schema).parquet(out)
    return back.groupBy("ticker", "subset").agg(F.count(F.lit(1)).alias("row_count"))


def split_by_time(spark: SparkSession, data_dir: str, horizon: int = 5,
                  out_dir: str | None = None) -> DataFrame:
    """Assign training rows to train, dev or test by date; write the sets of full rows.

    Rows whose label reads bars of a later set are in none of the three. They go to a folder of
    their own (``subset=purged``), so that every row is accounted for. Returns the key columns,
    label end and set of every row, read from the written files.
    """
    out = out_dir or new_output_dir(spark, "split_by_time")
    rows = with_label_end(training_table(spark, data_dir), current(spark, data_dir), horizon)
    assigned = assign_periods(stored_copy(rows, "labelled_rows"))
    write_table(assigned, out, partition_by=["subset"])
    back = spark.read.schema(assigned.schema).parquet(out)
    return back.select("m_ticker", "ticker", "per_type", "per_end_date", "last_changed_date",
                       "date", "label_end", "subset")


def _unit_hash_sql(seed: int, parts: Sequence[str]) -> str:
    key = " || ':' || ".join(f"coalesce(CAST({p} AS VARCHAR), '\\N')" for p in parts)
    return f"CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS UBIGINT) / 4294967296.0"


def _subset_sql(u: str) -> str:
    return f"CASE WHEN {u} < 0.8 THEN 'train' WHEN {u} < 0.9 THEN 'dev' ELSE 'test' END"


def _training_rows_sql() -> str:
    return f"({TRAINING_TABLE_SQL}) t"


# The set of each training row, and per ticker its set and row count, in SQL.
ROW_SUBSETS_SQL = (f"SELECT {', '.join(ROW_SPLIT_KEY)}, "
                   f"{_subset_sql(_unit_hash_sql(42, ROW_SPLIT_KEY))} AS subset "
                   f"FROM {_training_rows_sql()}")

TICKER_SUBSETS_SQL = (f"SELECT ticker, {_subset_sql(_unit_hash_sql(42, ['ticker']))} AS subset, "
                      f"count(*) AS row_count FROM {_training_rows_sql()} GROUP BY ticker")

# The set of each training row by date, rows with a label that reaches into a later set purged.
PURGED_PERIODS_SQL = f"""
WITH c AS (SELECT DISTINCT ticker, date FROM daily_bars)
, e AS (SELECT ticker, date, coalesce(lead(date, 5) OVER (PARTITION BY ticker ORDER BY date),
                                      max(date) OVER (PARTITION BY ticker)) AS label_end FROM c)
, r AS (SELECT t.*, label_end FROM {_training_rows_sql()} LEFT JOIN e USING (ticker, date))
, d AS (SELECT date, coalesce(sum(count(*)) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING), 0) / sum(count(*)) OVER () AS u
        FROM r GROUP BY date)
SELECT m_ticker, ticker, per_type, per_end_date, last_changed_date, date, label_end, CASE
  WHEN u < 0.8 AND label_end >= (SELECT min(date) FROM d WHERE u >= 0.8) THEN 'purged'
  WHEN u < 0.9 AND label_end >= (SELECT min(date) FROM d WHERE u >= 0.9) THEN 'purged'
  ELSE {_subset_sql("u")} END AS subset
FROM r JOIN d USING (date)
"""

# Rows kept per source and ticker for the first four tickers both tables cover, in SQL.
SAMPLE_ROW_COUNTS_SQL = """
WITH t AS (
  SELECT DISTINCT ticker FROM daily_bars
  WHERE ticker IS NOT NULL AND ticker IN (SELECT ticker FROM fundamentals)
  ORDER BY ticker LIMIT 4
)
SELECT 'fundamentals' AS source, ticker, count(*) AS rows FROM fundamentals
WHERE ticker IN (SELECT ticker FROM t) GROUP BY ticker
UNION ALL
SELECT 'daily_bars' AS source, ticker, count(*) AS rows FROM daily_bars
WHERE ticker IN (SELECT ticker FROM t) GROUP BY ticker
"""


FUND_BARS_SQL = "SELECT * FROM fund_bars"
DAILY_BARS_SQL = "SELECT * FROM daily_bars"


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily price feed as delivered, read with its declared schema."""
    return raw(spark, data_dir, "daily_bars")


def bars_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars with the day's split ratio attached (1.0 without a split), not written."""
    return attach_splits(current(spark, data_dir), split_events(raw(spark, data_dir, "corp_actions")))
