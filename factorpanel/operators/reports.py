"""Report histories: what was known on a day, and sums over the last four quarters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.text import parse_iso_date
from factorpanel.sources.schemas import CURATED_INDICATORS

QUARTER = "Q"


def latest_known_reports(bars: DataFrame, fundamentals: DataFrame,
                         fields: Sequence[str] = CURATED_INDICATORS) -> DataFrame:
    """Each bar with the latest quarterly report that was known on its date.

    A report is known from the later of its filing and last-changed dates, and never if either is
    not a real day. Among the known ones the latest period wins, then the latest change, then the
    greatest company code. Reports without a ticker are known for none. Bars and reports are stacked by ticker and walked by date with a
    running maximum, so a bar is never paired with each earlier report. A bar without a known
    report keeps nulls.
    """
    order = ["per_end_date", "last_changed_date", "m_ticker"]
    columns = ["m_ticker", "per_end_date", "filing_date", "last_changed_date", *fields]
    filed, changed = parse_iso_date("filing_date"), parse_iso_date("last_changed_date")
    known = (fundamentals
             .where((F.col("per_type") == QUARTER) & F.col("ticker").isNotNull()
                    & filed.isNotNull() & changed.isNotNull())
             .select("ticker", F.greatest(filed, changed).alias("date"),
                     F.struct(*order, *[c for c in columns if c not in order]).alias("_report")))
    stacked = bars.select("ticker", "date", "close", F.lit(True).alias("_bar")).unionByName(
        known.withColumn("_bar", F.lit(False)), allowMissingColumns=True)
    so_far = (Window.partitionBy("ticker").orderBy("date", "_bar")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stacked.withColumn("_latest", F.max("_report").over(so_far)).where("_bar")
            .select("ticker", "date", "close", *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def trailing_year(fundamentals: DataFrame, sums: Sequence[str], growth_of: str) -> DataFrame:
    """Sums over the four quarters up to each quarter end, and one of them against a year before.

    The newest version of a quarter counts. A sum is ``<column>_ttm`` and null unless the twelve
    months hold exactly four quarters, none of them null. ``growth`` compares the sum of
    ``growth_of`` with the one a year before, and is null unless that one is above zero.
    """
    day = parse_iso_date("per_end_date")
    quarters = (fundamentals.where((F.col("per_type") == QUARTER) & day.isNotNull())
                .groupBy("m_ticker", "per_end_date")
                .agg(F.max(F.struct("last_changed_date", *sums)).alias("_newest"))
                .select("m_ticker", "per_end_date", "_newest.*",
                        (F.year(day) * 12 + F.month(day)).alias("_month")))
    by_month = Window.partitionBy("m_ticker").orderBy("_month")

    def four_quarters(x: str, months_back: int) -> Column:
        year = by_month.rangeBetween(-months_back - 11, -months_back)
        whole = (F.count(F.lit(1)).over(year) == 4) & (F.count(x).over(year) == 4)
        return F.when(whole, F.sum(x).over(year))

    return quarters.select(
        "m_ticker", "per_end_date", *[four_quarters(x, 0).alias(f"{x}_ttm") for x in sums],
        four_quarters(growth_of, 12).alias("_before")).select(
        "m_ticker", "per_end_date", *[f"{x}_ttm" for x in sums],
        F.when(F.col("_before") > 1e-9, F.col(f"{growth_of}_ttm") / F.col("_before") - 1)
        .alias("growth"))


def training_table_losses(fundamentals: DataFrame, shares: DataFrame, market_values: DataFrame,
                          bars: DataFrame, report_columns: Sequence[str],
                          period_key: Sequence[str]) -> DataFrame:
    """Every report with the first join of the training table that drops it, or ``kept``.

    The side tables and bars are reduced to distinct keys before the joins, so their repeats add
    no rows. Text compares exactly and null never matches.
    """
    def known(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn(flag, F.lit(True))

    day = parse_iso_date("filing_date")
    quoted = known(bars, ["ticker", "date"], "_traded").withColumnRenamed("date", "_filed_on")
    rows = (fundamentals.select(*report_columns, day.alias("_filed_on"))
            .join(known(shares, period_key, "_shares"), list(period_key), "left")
            .join(known(market_values, period_key, "_value"), list(period_key), "left")
            .join(known(bars, ["ticker"], "_quoted"), "ticker", "left")
            .join(quoted, ["ticker", "_filed_on"], "left"))
    outcome = (F.when(F.col("_shares").isNull(), "no shares")
               .when(F.col("_value").isNull(), "no market value")
               .when(F.col("_filed_on").isNull(), "no filing date")
               .when(F.col("ticker").isNull(), "no ticker")
               .when(F.col("_quoted").isNull(), "ticker not quoted")
               .when(F.col("_traded").isNull(), "no bar that day")
               .otherwise("kept"))
    return rows.select(*report_columns, outcome.alias("outcome"))
