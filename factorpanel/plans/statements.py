"""Jobs over company statements: period joins, scaling, filing-date prices and the training table.

The training table answers: for each filed report, what were its amounts relative to market value,
and where was the price 1 and 5 bars before and after the filing? It joins statements to share
counts and market values by fiscal period, divides every amount in millions by market value, and
matches each report to the current bar of its ticker on its filing date, with the closes around
it computed over the full history first.

The ``*_SQL`` constants state the same results in standard SQL over the raw tables.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.operators import fundamentals as fo
from factorpanel.operators.filings import attach_labels as attach
from factorpanel.operators.filings import bars_of_filers, join_filing_prices as match_filings
from factorpanel.operators.universe import distinct_pairs
from factorpanel.plans.inputs import current, fundamentals, raw
from factorpanel.session import new_output_dir
from factorpanel.sources.readers import read_csv
from factorpanel.sources.schemas import CURATED_INDICATORS, FUNDAMENTAL_DATE_COLUMNS
from factorpanel.sources.writers import write_csv, write_table

log = logging.getLogger(__name__)

REPORT_COLS_SQL = "f.m_ticker, f.ticker, f.per_type, f.per_end_date, f.filing_date, f.last_changed_date"

# Statements joined to share counts and market values by fiscal period, in SQL.
PERIOD_JOIN_SQL = f"""
SELECT {REPORT_COLS_SQL}, s.shares_out, s.avg_d_shares AS avg_d_shares_shrs, m.mkt_val, m.ep_val
FROM fundamentals f
JOIN shares s USING (m_ticker, per_type, per_end_date)
JOIN market_values m USING (m_ticker, per_type, per_end_date)
"""

# Reports with the scaled indicator map, in SQL: every double column of the statements (the
# catalog says which, plus the two uncatalogued share counts) except the period length becomes a
# map entry; entries the catalog marks in millions are divided by market value.
SCALED_REPORTS_CTE = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM fundamentals),
ftext AS (SELECT rid, COLUMNS(* EXCLUDE rid)::VARCHAR FROM f),
long AS (SELECT * FROM ftext UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS(* EXCLUDE rid)))),
ind AS (
  SELECT l.rid, l.k, CAST(l.v AS DOUBLE) AS v, c.unit
  FROM long l LEFT JOIN field_catalog c ON upper(l.k) = upper(c.code)
  WHERE (c.data_type = 'double' AND upper(l.k) <> 'PER_LEN')
     OR (c.code IS NULL AND l.k IN ('avg_d_shares', 'avg_b_shares'))
),
rep AS (
  SELECT row_number() OVER () AS xid, f.rid, {REPORT_COLS_SQL},
         s.shares_out, s.avg_d_shares AS avg_d_shares_shrs, m.mkt_val, m.ep_val
  FROM f
  JOIN shares s USING (m_ticker, per_type, per_end_date)
  JOIN market_values m USING (m_ticker, per_type, per_end_date)
),
scaled AS (
  SELECT r.xid, r.m_ticker, r.ticker, r.per_type, r.per_end_date, r.filing_date,
         r.last_changed_date, r.shares_out, r.avg_d_shares_shrs, r.mkt_val, r.ep_val,
         MAP(list(i.k ORDER BY i.k),
             list(CASE WHEN i.unit = 'Millions' THEN i.v / NULLIF(r.mkt_val, 0) ELSE i.v END
                  ORDER BY i.k)) AS indicators
  FROM rep r JOIN ind i ON i.rid = r.rid
  GROUP BY ALL
)
"""

SCALED_STATEMENTS_SQL = SCALED_REPORTS_CTE + """
SELECT * EXCLUDE (xid) FROM scaled
"""

# Current bars with the closes 1 and 5 rows around each, in SQL.
CLOSE_CONTEXT_CTE = """
, cur AS (
  SELECT * FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY lastupdated DESC) = 1
),
ctx AS (
  SELECT ticker, date, close,
         lead(close, 1) OVER w AS close_lead_1, lead(close, 5) OVER w AS close_lead_5,
         lag(close, 1) OVER w AS close_lag_1, lag(close, 5) OVER w AS close_lag_5
  FROM cur WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
"""

FILED_ON_SQL = ("CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                "THEN TRY_CAST(filing_date AS DATE) END")

TRAINING_TABLE_SQL = SCALED_REPORTS_CTE + CLOSE_CONTEXT_CTE + f"""
SELECT s.* EXCLUDE (xid, filed_on), c.date, c.close, c.close_lead_1, c.close_lead_5, c.close_lag_1,
       c.close_lag_5
FROM (SELECT *, {FILED_ON_SQL} AS filed_on FROM scaled) s
JOIN ctx c ON c.ticker = s.ticker AND c.date = s.filed_on
"""

FILING_PRICES_SQL = "WITH x AS (SELECT 1)" + CLOSE_CONTEXT_CTE + f"""
SELECT {REPORT_COLS_SQL}, c.date, c.close, c.close_lead_1, c.close_lead_5, c.close_lag_1,
       c.close_lag_5
FROM (SELECT *, {FILED_ON_SQL} AS filed_on FROM fundamentals) f
JOIN ctx c ON c.ticker = f.ticker AND c.date = f.filed_on
"""

LABELLED_REPORTS_SQL = SCALED_REPORTS_CTE + CLOSE_CONTEXT_CTE + f"""
, fp AS (
  SELECT f.m_ticker, f.per_type, f.per_end_date, c.date, c.close, c.close_lead_1,
         c.close_lead_5, c.close_lag_1, c.close_lag_5
  FROM (SELECT *, {FILED_ON_SQL} AS filed_on FROM fundamentals) f
  JOIN ctx c ON c.ticker = f.ticker AND c.date = f.filed_on
)
SELECT s.* EXCLUDE (xid), fp.date, fp.close, fp.close_lead_1, fp.close_lead_5, fp.close_lag_1,
       fp.close_lag_5
FROM scaled s JOIN fp USING (m_ticker, per_type, per_end_date)
"""

CURATED_FEATURE_MATRIX_SQL = "WITH x AS (SELECT 1)" + CLOSE_CONTEXT_CTE + """
, rep AS (
  SELECT f.*, m.mkt_val
  FROM fundamentals f
  JOIN shares s USING (m_ticker, per_type, per_end_date)
  JOIN market_values m USING (m_ticker, per_type, per_end_date)
),
filed AS (
  SELECT *, CASE WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(filing_date AS DATE) END AS filed_on FROM rep
)
SELECT r.m_ticker, r.ticker, r.per_type, r.per_end_date, r.filing_date, """ + ", ".join(
    f"r.{c}" if c in ("basic_net_eps", "diluted_net_eps") else f"r.{c} / NULLIF(r.mkt_val, 0) AS {c}"
    for c in CURATED_INDICATORS
) + """, r.mkt_val, c.date, c.close, c.close_lead_1, c.close_lead_5, c.close_lag_1, c.close_lag_5
FROM filed r JOIN ctx c ON c.ticker = r.ticker AND c.date = r.filed_on
"""

SELECTED_FIELDS_SQL = ("SELECT m_ticker, ticker, per_type, per_end_date, filing_date, "
                       + ", ".join(CURATED_INDICATORS) + " FROM fundamentals")

SHARE_COUNTS_SQL = """
SELECT m_ticker, per_type, per_end_date, shares_out, avg_d_shares AS avg_d_shares_shrs FROM shares
"""

FILED_REPORTS_SQL = """
SELECT m_ticker, ticker, per_type, per_end_date, filing_date, last_changed_date
FROM fundamentals WHERE filing_date IS NOT NULL AND NOT regexp_full_match(filing_date, '\\s*')
"""

DISTINCT_FILERS_SQL = """
SELECT DISTINCT m_ticker, ticker FROM fundamentals
WHERE filing_date IS NOT NULL AND NOT regexp_full_match(filing_date, '\\s*')
"""

PARSED_FILING_DATES_SQL = f"""
SELECT m_ticker, per_type, per_end_date, filing_date AS filing_date_text,
       {FILED_ON_SQL} AS filing_date
FROM fundamentals
"""

REPEATED_PERIOD_KEYS_SQL = """
SELECT m_ticker, per_type, per_end_date, count(*) AS n_rows,
       count(DISTINCT last_changed_date) AS n_versions
FROM fundamentals GROUP BY ALL HAVING count(*) > 1
"""

PARSED_STATEMENT_DATES_SQL = "SELECT m_ticker, ticker, per_type, " + ", ".join(
    f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN TRY_CAST({c} AS DATE) END AS {c}" for c in FUNDAMENTAL_DATE_COLUMNS
) + " FROM fundamentals"


# ----------------------------------------------------------------- builders on DataFrames


def build_scaled_reports(fund: DataFrame, shares: DataFrame, market_values: DataFrame,
                         catalog: DataFrame) -> DataFrame:
    """Period join followed by market-value scaling into the indicator map."""
    return fo.scale_by_market_value(fo.join_periods(fund, shares, market_values), catalog)


def build_training_table(fund: DataFrame, shares: DataFrame, market_values: DataFrame,
                         catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Scaled reports matched to the current bars around their filing dates.

    ``bars`` are current bars (one row per ticker and date).
    """
    return match_filings(build_scaled_reports(fund, shares, market_values, catalog),
                         bars_of_filers(bars, fund))


def _inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet"):
    return (fundamentals(spark, data_dir, fmt),
            *[raw(spark, data_dir, name, fmt)
              for name in ("shares", "market_values", "field_catalog")])


def _persist(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or new_output_dir(spark, name)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------- jobs


def training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table in parallel and return it as written."""
    fund, shares, mv, catalog = _inputs(spark, data_dir)
    table = build_training_table(fund, shares, mv, catalog, current(spark, data_dir))
    return _persist(spark, table, "training_table", out_dir)


def training_table_from_csv(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Build the training table from a folder of CSV exports and write it as CSV.

    Types come from the declared schemas and columns are matched to each header by name. The
    files written have one column per indicator; the result is read back from them, with the
    indicators gathered into their map again.
    """
    fund, shares, mv, catalog = _inputs(spark, data_dir, "csv")
    names = fo.indicator_columns(fund)
    table = build_training_table(fund, shares, mv, catalog,
                                 current(spark, data_dir, fmt="csv"))
    wide = table.select(*[c for c in table.columns if c != "indicators"],
                        *[F.col("indicators")[c].alias(c) for c in names])
    path = out_dir or new_output_dir(spark, "training_table_csv")
    write_csv(wide, path)
    written = read_csv(spark, path, wide.schema, multiLine="true")
    return written.withColumn("indicators", fo.indicator_map(names)).select(table.columns)


def scaled_fundamentals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the market-value-scaled statements and return them as written."""
    return _persist(spark, build_scaled_reports(*_inputs(spark, data_dir)),
                    "scaled_fundamentals", out_dir)


def join_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements joined to share counts and market values by fiscal period, unscaled."""
    fund, shares, mv, _ = _inputs(spark, data_dir)
    return fo.join_periods(fund, shares, mv).select(
        *fo.REPORT_COLUMNS, "shares_out", "avg_d_shares_shrs", "mkt_val", "ep_val")


def filing_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unscaled reports matched to the closes around their filing dates, saved as a table."""
    reports = fundamentals(spark, data_dir).select(*fo.REPORT_COLUMNS)
    table = match_filings(reports, bars_of_filers(current(spark, data_dir), reports))
    return _persist(spark, table, "filing_prices", out_dir)


def labelled_reports(spark: SparkSession, data_dir: str, filing_prices_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Scaled reports with the saved filing-date prices attached by fiscal period.

    Reads the saved filing-prices table from ``filing_prices_dir``, or saves one first.
    """
    saved = (spark.read.parquet(filing_prices_dir) if filing_prices_dir
             else filing_prices(spark, data_dir))
    labelled = attach(build_scaled_reports(*_inputs(spark, data_dir)), saved)
    return _persist(spark, labelled, "labelled_reports", out_dir)


def curated_feature_matrix(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The training table cut to the 24 curated indicators, written as a table.

    Only the curated columns are read from the statements, then scaled where the catalog marks
    them in millions.
    """
    fund, shares, mv, catalog = _inputs(spark, data_dir)
    narrow = fund.select(*fo.REPORT_COLUMNS, *CURATED_INDICATORS)
    joined = fo.scale_columns(fo.join_periods(narrow, shares, mv), catalog, CURATED_INDICATORS)
    reports = joined.select("m_ticker", "ticker", "per_type", "per_end_date", "filing_date",
                            *CURATED_INDICATORS, "mkt_val")
    table = match_filings(reports, bars_of_filers(current(spark, data_dir), narrow))
    return _persist(spark, table, "curated_feature_matrix", out_dir)


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identity and the 24 curated indicators, unchanged."""
    return fo.select_fields(fundamentals(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share counts by period, the clashing column renamed."""
    return fo.project_shares(raw(spark, data_dir, "shares"))


def filter_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows that carry a filing date."""
    return fo.filter_filed(fundamentals(spark, data_dir)).select(*fo.REPORT_COLUMNS)


def distinct_filers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (company, ticker) pairs with at least one filed report.

    Writes ``<out>/rows`` and, from the written pairs, their number to ``<out>/counts``.
    """
    out = out_dir or new_output_dir(spark, "distinct_filers")
    pairs = _persist(spark, distinct_pairs(fo.filter_filed(fundamentals(spark, data_dir)),
                                           ["m_ticker", "ticker"]), "", f"{out}/rows")
    write_table(pairs.agg(F.count(F.lit(1)).alias("pairs")), f"{out}/counts")
    return pairs


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing-date text beside its parsed date."""
    return fo.parse_filing_dates(fundamentals(spark, data_dir))


def check_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period keys held by more than one statement row, repeats told from restatements."""
    return fo.check_report_keys(fundamentals(spark, data_dir))


def load_fundamentals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statements read with the declared schema, date text turned into dates.

    Writes to ``<out>/counts`` how many values of each date column did not parse.
    """
    fund = fundamentals(spark, data_dir)
    out = out_dir or new_output_dir(spark, "load_fundamentals")
    write_table(fo.count_unparsed_dates(fund, FUNDAMENTAL_DATE_COLUMNS), f"{out}/counts")
    return fo.parse_date_columns(
        fund.select("m_ticker", "ticker", "per_type", *FUNDAMENTAL_DATE_COLUMNS),
        FUNDAMENTAL_DATE_COLUMNS)


def read_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements table as delivered, typed by its field catalog."""
    return fundamentals(spark, data_dir)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point: build the training table from a folder of tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="new folder for the training table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("training_table").getOrCreate()
    table = training_table(spark, args.data_dir, args.out)
    log.info("training table rows: %d", table.count())


if __name__ == "__main__":
    main()
