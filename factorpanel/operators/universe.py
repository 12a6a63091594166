"""Ticker universes and coverage between the two vendors.

Coverage questions ("how many tickers do both vendors cover, how many rows does each side
hold") are answered by one grouped aggregation per question: rows of both sides are tagged,
counted per ticker with map-side combining, and the per-ticker counts are summed. Pair counts of
a join come from ``sum(n_left * n_right)``, so no many-to-many join is ever materialised for a
count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_ticker(df: DataFrame, ticker: str, column: str = "ticker") -> DataFrame:
    """Rows of one ticker; text compares exactly. The predicate reaches the scan."""
    return df.where(F.col(column) == F.lit(ticker))


def filter_tickers(df: DataFrame, tickers: Sequence[str], column: str = "ticker") -> DataFrame:
    """Rows whose ticker is one of a short list; null never matches."""
    return df.where(F.col(column).isin(list(tickers)))


def filter_universe(df: DataFrame, universe: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows whose ticker appears in a universe table; each row kept once (a semi join)."""
    keys = universe.select(F.col(column)).where(F.col(column).isNotNull())
    return df.join(keys, column, "left_semi")


def live_equities(price_tickers: DataFrame) -> DataFrame:
    """Tickers the price vendor lists as live equities."""
    return price_tickers.where((F.col("feed") == "equity_prices")
                               & (F.col("isdelisted") == "N")).select("ticker")


def unique_tickers(sources: dict[str, DataFrame], column: str = "ticker") -> DataFrame:
    """Distinct tickers of each source, labelled by source; a null ticker counts as a value."""
    parts = [df.select(F.lit(name).alias("source"), F.col(column).alias("ticker"))
             for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def common_tickers(left: DataFrame, right: DataFrame, column: str = "ticker") -> DataFrame:
    """Distinct non-null tickers present in both tables (exact text)."""
    lt = left.select(F.col(column).alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    rt = right.select(F.col(column).alias("ticker"))
    return lt.join(rt, "ticker", "left_semi")


def distinct_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct value combinations; a null is a value of its own."""
    return df.select(*columns).distinct()


def rows_per_date(df: DataFrame, date: str = "date", ticker: str = "ticker") -> DataFrame:
    """Rows with a non-null ticker per date, every version counted, sorted by date."""
    return df.groupBy(date).agg(F.count(ticker).alias("rows")).orderBy(date)


def dates_per_ticker(df: DataFrame, date: str = "date", ticker: str = "ticker") -> DataFrame:
    """Number of distinct dates of each ticker's history."""
    return df.groupBy(ticker).agg(F.count_distinct(date).alias("dates"))


def join_masters(left: DataFrame, right: DataFrame, column: str = "ticker",
                 right_prefix: str = "fund_") -> DataFrame:
    """Inner join of two masters on ticker, every duplicate pairing kept.

    Output: the key, the left columns, then the right columns; right columns whose names clash
    with left ones get ``right_prefix``.
    """
    left_cols = [c for c in left.columns if c != column]
    renamed = {c: (right_prefix + c if c in left_cols else c)
               for c in right.columns if c != column}
    r = right.withColumnsRenamed({c: n for c, n in renamed.items() if c != n})
    return left.join(r, column, "inner").select(column, *left_cols, *renamed.values())


def _side_counts(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    tagged = (left.select(F.col(column).alias("ticker"), F.lit(True).alias("_left"))
              .unionByName(right.select(F.col(column).alias("ticker"),
                                        F.lit(False).alias("_left"))))
    return tagged.groupBy("ticker").agg(F.count_if(F.col("_left")).alias("n_left"),
                                        F.count_if(~F.col("_left")).alias("n_right"))


def coverage_counts(left: DataFrame, right: DataFrame, names: tuple[str, str],
                    column: str = "ticker", with_pairs: bool = False) -> DataFrame:
    """One row comparing two tables by ticker.

    Columns ``<left>_rows``, ``<right>_rows`` (all rows), ``<left>_tickers``,
    ``<right>_tickers`` (distinct non-null tickers) and ``common_tickers``; with ``with_pairs``
    also ``joined_rows``, the row count of an inner join on ticker.
    """
    a, b = names
    per = _side_counts(left, right, column)
    known = F.col("ticker").isNotNull()
    aggs = []
    if with_pairs:
        aggs.append(F.coalesce(F.sum(F.when(known, F.col("n_left") * F.col("n_right"))),
                               F.lit(0)).cast("bigint").alias("joined_rows"))
    aggs += [
        F.coalesce(F.sum("n_left"), F.lit(0)).cast("bigint").alias(f"{a}_rows"),
        F.coalesce(F.sum("n_right"), F.lit(0)).cast("bigint").alias(f"{b}_rows"),
        F.count_if(known & (F.col("n_left") > 0) & (F.col("n_right") > 0))
         .cast("bigint").alias("common_tickers"),
        F.count_if(known & (F.col("n_left") > 0)).cast("bigint").alias(f"{a}_tickers"),
        F.count_if(known & (F.col("n_right") > 0)).cast("bigint").alias(f"{b}_tickers"),
    ]
    return per.agg(*aggs)


# Base-2 logarithm of the hashes a distinct-count sketch keeps (8 MB at most).
SKETCH_SIZE = 20


def approx_coverage_counts(left: DataFrame, right: DataFrame, names: tuple[str, str],
                           column: str = "ticker") -> DataFrame:
    """Like :func:`coverage_counts` but with distinct tickers estimated by theta sketches.

    One pass over the tagged rows builds a sketch per side; the common count is the estimate of
    the sketches' intersection. Row counts stay exact. A sketch keeps up to
    ``2**SKETCH_SIZE`` hashes, so counts are exact up to about that many tickers, and a small
    overlap of larger sides is still estimated from many shared hashes.
    """
    a, b = names
    tagged = (left.select(F.col(column).alias("ticker"), F.lit(True).alias("_left"))
              .unionByName(right.select(F.col(column).alias("ticker"),
                                        F.lit(False).alias("_left"))))
    sketches = tagged.agg(
        F.theta_sketch_agg(F.when(F.col("_left"), F.col("ticker")), SKETCH_SIZE).alias("_sa"),
        F.theta_sketch_agg(F.when(~F.col("_left"), F.col("ticker")), SKETCH_SIZE).alias("_sb"),
        F.count_if(F.col("_left")).cast("bigint").alias(f"{a}_rows"),
        F.count_if(~F.col("_left")).cast("bigint").alias(f"{b}_rows"),
    )
    return sketches.select(
        F.theta_sketch_estimate(F.theta_intersection("_sa", "_sb")).cast("bigint")
         .alias("common_tickers"),
        F.theta_sketch_estimate("_sa").cast("bigint").alias(f"{a}_tickers"),
        F.theta_sketch_estimate("_sb").cast("bigint").alias(f"{b}_tickers"),
        f"{a}_rows", f"{b}_rows",
    )


# Evidence that a company and a security are the same, strongest first.
EVIDENCE = ("ticker and name", "name only", "ticker only", "none")


def plain_name(name: str) -> Column:
    """Lower-case letters and digits of a name, accents kept; null if none are left."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", ""), F.lit(""))


def match_companies(companies: DataFrame, securities: DataFrame) -> DataFrame:
    """Each company with the securities that its ticker and name match best.

    ``companies`` has ``m_ticker, ticker, comp_name``, ``securities`` has ``permaticker, ticker,
    name``. Two equi-joins, on ticker and on name, find every pair with evidence; equally good
    matches all stay, and a company without any keeps one row with a null ``permaticker``.
    """
    left = companies.select("m_ticker", "ticker", plain_name("comp_name").alias("_name")).distinct()
    right = securities.select("permaticker", F.col("ticker").alias("_ticker"),
                              plain_name("name").alias("_other")).distinct()
    same_name = F.coalesce(F.col("_name") == F.col("_other"), F.lit(False))
    by_ticker = left.join(right, F.col("ticker") == F.col("_ticker")).select(
        "m_ticker", "permaticker", F.when(same_name, 0).otherwise(2).alias("_weakness"))
    by_name = left.join(right, F.col("_name") == F.col("_other")).select(
        "m_ticker", "permaticker", F.lit(1).alias("_weakness"))
    nothing = left.select("m_ticker", F.lit(None).cast("long").alias("permaticker"),
                          F.lit(3).alias("_weakness"))
    pairs = (by_ticker.unionByName(by_name).unionByName(nothing)
             .groupBy("m_ticker", "permaticker").agg(F.min("_weakness").alias("_weakness")))
    best = F.min("_weakness").over(Window.partitionBy("m_ticker"))
    return pairs.withColumn("_best", best).where("_weakness = _best").select(
        "m_ticker", "permaticker",
        F.element_at(F.array(*map(F.lit, EVIDENCE)), F.col("_weakness") + 1).alias("evidence"))
