"""Which security a report, ticker or company name belongs to.

``REPORT_SECURITIES_SQL`` states the same result in standard SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.functions.text import parse_iso_date
from factorpanel.operators import names, ownership
from factorpanel.plans.inputs import fundamentals, raw
from factorpanel.plans.statements import FILED_ON_SQL

REPORT_KEY = ("m_ticker", "per_type", "per_end_date", "last_changed_date")

REPORT_SECURITIES_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(REPORT_KEY)}, ticker, filing_date, {FILED_ON_SQL} AS day
           FROM fundamentals)
, h AS (SELECT DISTINCT r.*, p.permaticker
        FROM r LEFT JOIN price_tickers p ON p.ticker = r.ticker
          AND coalesce(p.firstpricedate <= r.day, r.day IS NOT NULL)
          AND coalesce(p.lastpricedate >= r.day, r.day IS NOT NULL))
SELECT * EXCLUDE (day), count(permaticker) OVER (PARTITION BY {", ".join(REPORT_KEY)}) AS holders
FROM h
"""


def report_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with the securities that held its ticker on its filing date.

    A recycled ticker leads to the security of that day, not to today's. Reports whose ticker
    nobody held, or that have no ticker or filing date, keep one row with a null ``permaticker``.
    """
    reports = (fundamentals(spark, data_dir).select(*REPORT_KEY, "ticker", "filing_date")
               .dropDuplicates(list(REPORT_KEY)).withColumn("day", parse_iso_date("filing_date")))
    held = ownership.holders_on(reports, raw(spark, data_dir, "price_tickers"))
    return reports.join(held, ["ticker", "day"], "left").select(
        *REPORT_KEY, "ticker", "filing_date", "permaticker",
        F.coalesce("holders", F.lit(0)).cast("long").alias("holders"))


def match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies matched to the securities with the nearest names, at most two letters apart."""
    return names.match_names(raw(spark, data_dir, "fund_tickers"),
                             raw(spark, data_dir, "price_tickers"))
