"""Research jobs against their SQL statements and against small rows made up for the tests."""

from __future__ import annotations

import pytest

from factorpanel.operators.fundamentals import fields_of_groups
from factorpanel.operators.universe import match_companies
from factorpanel.plans import statements as st
from factorpanel.session import new_output_dir
from factorpanel.sources.readers import CSV_OPTIONS
from oracle import assert_same


def test_column_with_several_codes_joins_each_group(spark):
    fund = spark.createDataFrame([("M", "Q", "2020-03-31", "2020-05-01", 2.5)],
                                 "m_ticker string, per_type string, per_end_date string, "
                                 "last_changed_date string, ebit double")
    catalog = spark.createDataFrame(
        [("EBIT", "indicator", "Income Statement"), ("ebit", "indicator", "Balance Sheet"),
         ("M_TICKER", "identifier", None)], "code string, role string, statement string")
    row = fields_of_groups(fund, catalog).first()
    assert row["income_statement"] == row["balance_sheet"] == {"ebit": 2.5}
    assert row["identifiers"] == {"m_ticker": "M"} and row["texts"] == {}


def test_companies_match_by_the_strongest_evidence(spark):
    companies = spark.createDataFrame(
        [("A", "AAA", "Alpha, Inc."), ("B", "BBB", "Béta"), ("C", None, "..."), ("D", "DDD", "Old")],
        "m_ticker string, ticker string, comp_name string")
    securities = spark.createDataFrame(
        [(1, "AAA", "ALPHA INC"), (2, "AAA", "Later holder"), (3, "ZZZ", "béta"), (4, "BBB", "Beta"),
         (5, None, "---"), (6, "DDD", "New"), (7, "DDD", None)],
        "permaticker long, ticker string, name string")
    got = {tuple(r) for r in match_companies(companies, securities).collect()}
    assert got == {("A", 1, "ticker and name"), ("B", 3, "name only"), ("C", None, "none"),
                   ("D", 6, "ticker only"), ("D", 7, "ticker only")}


def test_training_table_from_csv_equals_the_one_from_parquet(spark, sf_small):
    folder = new_output_dir(spark, "csv_inputs")
    for name in ("fundamentals", "shares", "market_values", "field_catalog", "daily_bars"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        # Columns in another order than declared.
        table.select(*reversed(table.columns)).write.options(**CSV_OPTIONS).csv(
            f"{folder}/{name}.csv")
    assert assert_same(st.training_table_from_csv(spark, folder), st.TRAINING_TABLE_SQL, sf_small)


def test_statement_jobs_store_their_counts(spark, odd_dir):
    out = new_output_dir(spark, "counts")
    pairs = st.distinct_filers(spark, odd_dir, f"{out}/filers")
    assert spark.read.parquet(f"{out}/filers/counts").first()["pairs"] == pairs.count() > 0
    dates = st.load_fundamentals(spark, odd_dir, f"{out}/dates")
    bad = spark.read.parquet(f"{out}/dates/counts").first()["filing_date"]
    given = st.read_fundamentals(spark, odd_dir).where("filing_date is not null").count()
    assert bad == given - dates.where("filing_date is not null").count()
