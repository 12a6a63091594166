"""Joining reports to the prices around their filing dates.

The shifted prices are computed over each instrument's full current history first and matched
to filings second: filtering dates before a lead or lag would change what "1 bar later" means.
Only the narrow (ticker, date, close) projection of the bars enters the window, so the sort that
computes all shifts reads three columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.factors import lag_value, lead_value
from factorpanel.functions.panel import DEFAULT_PANEL, Panel
from factorpanel.functions.text import parse_iso_date
from factorpanel.sources.schemas import PERIOD_KEY

PRICE_CONTEXT_LEADS = (1, 5)
PRICE_CONTEXT_LAGS = (1, 5)
LONG_CONTEXT_LEADS = (1, 5, 20, 60)
LONG_CONTEXT_LAGS = (1, 5, 20, 60, 120, 240)


def shift_names(x: str, leads: Sequence[int], lags: Sequence[int]) -> list[str]:
    return [f"{x}_lead_{k}" for k in leads] + [f"{x}_lag_{k}" for k in lags]


def price_context(bars: DataFrame, x: str = "close", leads: Sequence[int] = PRICE_CONTEXT_LEADS,
                  lags: Sequence[int] = PRICE_CONTEXT_LAGS,
                  panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Key, value and the values ``k`` rows later (``<x>_lead_k``) and earlier (``<x>_lag_k``).

    ``bars`` holds one row per (ticker, date). All shifts share one window.
    """
    shifts = [lead_value(x, k, panel).alias(f"{x}_lead_{k}") for k in leads]
    shifts += [lag_value(x, k, panel).alias(f"{x}_lag_{k}") for k in lags]
    return bars.select(panel.ticker, panel.date, x, *shifts)


def bars_of_filers(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Bars of the tickers that filed a report; no other bar can match one.

    Whole histories stay or go, so rows before and after a bar remain the same. Apply it to current
    bars: where the filers are too many to broadcast, the join then shares the shuffle by ticker
    that the price context needs anyway, and where they are few, Spark moves it below the
    reduction to current bars by itself.
    """
    filers = reports.where(parse_iso_date("filing_date").isNotNull()).select("ticker").distinct()
    return bars.join(filers, "ticker", "left_semi").select(bars.columns)


def join_filing_prices(reports: DataFrame, bars: DataFrame,
                       report_columns: Sequence[str] | None = None,
                       panel: Panel = DEFAULT_PANEL) -> DataFrame:
    """Each report matched to the current bar of its ticker on its filing date.

    ``bars`` are current bars. The filing date must be ISO ``yyyy-MM-dd`` text naming a real
    day; a report with no such bar, or with a null or unparsable filing date, drops. Tickers
    compare exactly. Output: the report columns, then ``date, close`` and the four shifts.
    """
    cols = list(report_columns) if report_columns is not None else reports.columns
    shifts = shift_names("close", PRICE_CONTEXT_LEADS, PRICE_CONTEXT_LAGS)
    context = price_context(bars, panel=panel).select(
        F.col(panel.ticker).alias("ticker"), F.col(panel.date).alias("_filed_on"),
        *[F.col(c).alias(f"_ctx_{c}") for c in ["close", *shifts]])
    keyed = reports.withColumn("_filed_on", parse_iso_date("filing_date"))
    joined = keyed.join(context, ["ticker", "_filed_on"], "inner")
    return joined.select(*cols, F.col("_filed_on").alias("date"),
                         *[F.col(f"_ctx_{c}").alias(c) for c in ["close", *shifts]])


def attach_labels(scaled_reports: DataFrame, filing_prices: DataFrame) -> DataFrame:
    """Scaled reports joined to saved filing-date prices on the period key.

    Every pair with equal period key is a row, so repeated or restated periods multiply.
    """
    label_cols = ["date", "close", *shift_names("close", PRICE_CONTEXT_LEADS, PRICE_CONTEXT_LAGS)]
    labels = filing_prices.select(*PERIOD_KEY, *label_cols)
    return scaled_reports.join(labels, list(PERIOD_KEY), "inner").select(
        *scaled_reports.columns, *label_cols)
