"""Operators on company statements and their quarterly side tables.

A statement row is one version of a fiscal period, keyed by ``(m_ticker, per_type,
per_end_date)``. Side tables (share counts, market values) share that key, so all period joins
are equi-joins on the same three columns: Spark shuffles each table once on the key and the
second join reuses the first one's partitioning.

Scaling divides every amount the field catalog marks as ``Millions`` by the period's market
value. The indicators are gathered into one ``map<string, double>`` column keyed by the input
column name, so a report keeps its full, variable set of indicators in a fixed schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.functions.text import is_blank, parse_iso_date
from factorpanel.sources.schemas import CURATED_INDICATORS, PERIOD_KEY

# Report identity columns carried through joins, in output order.
REPORT_COLUMNS = ("m_ticker", "ticker", "per_type", "per_end_date", "filing_date",
                  "last_changed_date")

# Double columns of the statements table that are not indicators (the period length in months).
NON_INDICATOR_DOUBLES = ("per_len",)


def project_shares(shares: DataFrame) -> DataFrame:
    """Period key and share counts; ``avg_d_shares`` renamed so it cannot clash with statements."""
    return shares.select(*PERIOD_KEY, "shares_out",
                         F.col("avg_d_shares").alias("avg_d_shares_shrs"))


def project_market_values(market_values: DataFrame) -> DataFrame:
    """Period key, market value and enterprise value."""
    return market_values.select(*PERIOD_KEY, "mkt_val", "ep_val")


def join_periods(fundamentals: DataFrame, shares: DataFrame, market_values: DataFrame) -> DataFrame:
    """Inner-join statements to share counts and market values on the period key.

    Every matching combination is a row; a period missing from a side table drops (periods of
    a type the side tables never hold, such as fiscal years, therefore drop too). Adds
    ``shares_out, avg_d_shares_shrs, mkt_val, ep_val``.
    """
    return (fundamentals
            .join(project_shares(shares), list(PERIOD_KEY), "inner")
            .join(project_market_values(market_values), list(PERIOD_KEY), "inner"))


def indicator_columns(fundamentals: DataFrame,
                      exclude: Iterable[str] = NON_INDICATOR_DOUBLES) -> list[str]:
    """The double columns of a statements table except the non-indicators, in table order."""
    skip = {c.lower() for c in exclude}
    return [f.name for f in fundamentals.schema.fields
            if isinstance(f.dataType, T.DoubleType) and f.name.lower() not in skip]


def catalog_codes(catalog: DataFrame, candidates: Sequence[str], unit: str = "Millions") -> set[str]:
    """Upper-cased catalog codes with the given unit, among the candidate column names.

    Codes match ignoring case, and repeated codes count once. The candidates are pushed into the
    filter, so no more names than the table has columns reach the driver.
    """
    wanted = sorted({c.upper() for c in candidates})
    rows = (catalog.where((F.col("unit") == unit) & F.upper("code").isin(wanted))
            .select(F.upper("code").alias("code")).distinct().collect())
    return {r["code"] for r in rows}


def indicator_map(columns: Sequence[str], scaled: set[str] = frozenset(),
                  divisor: str = "mkt_val") -> Column:
    """``map<string,double>`` of the indicator columns keyed by name.

    Columns whose upper-cased name is in ``scaled`` are divided by ``divisor``; a null or zero
    divisor gives null. The others pass unchanged.
    """
    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def entry(c: str) -> str:
        key = "'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'"
        value = f"CAST({quoted(c)} AS DOUBLE)"
        if c.upper() in scaled:
            value = f"try_divide({value}, {quoted(divisor)})"
        return f"{key}, {value}"
    # One SQL expression for the whole map: a single call into the JVM however wide the table.
    return F.expr("map(" + ", ".join(entry(c) for c in columns) + ")")


def scale_by_market_value(joined: DataFrame, catalog: DataFrame,
                          indicators: Sequence[str] | None = None,
                          name: str = "indicators") -> DataFrame:
    """Report identity, side-table values and the scaled indicator map.

    ``joined`` is the output of :func:`join_periods`. The input columns are read as given, so
    calling this twice on the same input scales once.
    """
    cols = list(indicators) if indicators is not None else indicator_columns(
        joined.drop("shares_out", "avg_d_shares_shrs", "mkt_val", "ep_val"))
    scaled = catalog_codes(catalog, cols)
    return joined.select(*REPORT_COLUMNS, "shares_out", "avg_d_shares_shrs", "mkt_val", "ep_val",
                         indicator_map(cols, scaled).alias(name))


def scale_columns(joined: DataFrame, catalog: DataFrame, columns: Sequence[str],
                  divisor: str = "mkt_val") -> DataFrame:
    """Divide the chosen columns the catalog marks ``Millions`` by ``divisor``, in place."""
    scaled = catalog_codes(catalog, columns)
    return joined.withColumns({c: F.try_divide(F.col(c), F.col(divisor))
                               for c in columns if c.upper() in scaled})


def select_fields(fundamentals: DataFrame, fields: Sequence[str] = CURATED_INDICATORS,
                  keys: Sequence[str] = ("m_ticker", "ticker", "per_type", "per_end_date",
                                         "filing_date")) -> DataFrame:
    """Identifying columns and a feature subset (the 24 curated indicators by default)."""
    return fundamentals.select(*keys, *fields)


def filter_filed(fundamentals: DataFrame) -> DataFrame:
    """Reports whose filing date is neither null nor blank; any other text counts as filed."""
    return fundamentals.where(~is_blank("filing_date"))


def parse_filing_dates(fundamentals: DataFrame) -> DataFrame:
    """Raw filing-date text beside its parsed date (null when the text is not a real day)."""
    return fundamentals.select("m_ticker", "per_type", "per_end_date",
                               F.col("filing_date").alias("filing_date_text"),
                               parse_iso_date("filing_date").alias("filing_date"))


def parse_date_columns(fundamentals: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn ISO date text columns into dates in place; bad text becomes null."""
    return fundamentals.withColumns({c: parse_iso_date(c) for c in columns})


def count_unparsed_dates(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: per column, how many non-null texts did not parse as a date."""
    return raw.agg(*[F.count_if(F.col(c).isNotNull() & parse_iso_date(c).isNull()).alias(c)
                     for c in columns])


def check_report_keys(fundamentals: DataFrame) -> DataFrame:
    """Period keys held by more than one row: row count and number of distinct versions.

    ``n_versions == 1`` marks exact repeats; more versions mark restatements.
    """
    return (fundamentals.groupBy(*PERIOD_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("last_changed_date").alias("n_versions"))
            .where(F.col("n_rows") > 1))


# Groups of statement columns: output name, the catalog's role and, for indicators, its statement.
FIELD_GROUPS = {
    "identifiers": ("identifier", None),
    "texts": ("text", None),
    "income_statement": ("indicator", "Income Statement"),
    "balance_sheet": ("indicator", "Balance Sheet"),
    "cash_flow_statement": ("indicator", "Cash Flow Statement"),
    "supplementary_cash_flow": ("indicator", "Supplementary Cash Flow"),
}


def group_columns(fundamentals: DataFrame, catalog: DataFrame) -> dict[str, list[str]]:
    """The statement columns of every catalog group, in table order; codes match ignoring case."""
    names = {c.upper(): c for c in fundamentals.columns}
    rows = (catalog.where(F.upper("code").isin(list(names)))
            .select(F.upper("code").alias("code"), "role", "statement").distinct().collect())
    found = {(r["code"], r["role"], r["statement"] if r["role"] == "indicator" else None)
             for r in rows}
    return {group: [c for code, c in names.items() if (code, role, statement) in found]
            for group, (role, statement) in FIELD_GROUPS.items()}


def fields_of_groups(fundamentals: DataFrame, catalog: DataFrame,
                     groups: Sequence[str] = tuple(FIELD_GROUPS),
                     keys: Sequence[str] = ("m_ticker", "per_type", "per_end_date",
                                            "last_changed_date")) -> DataFrame:
    """Report keys and one map per group from lower-case column name to value.

    Ask for one group alone by its name, e.g. ``groups=["balance_sheet"]``; only its columns are
    read then. Indicators keep their doubles, identifiers and texts are given as text.
    """
    columns = group_columns(fundamentals, catalog)

    def as_map(group: str) -> Column:
        kind = "double" if FIELD_GROUPS[group][0] == "indicator" else "string"
        entries = [x for c in columns[group]
                   for x in (F.lit(c.lower()), F.col(f"`{c}`").cast(kind))]
        return F.create_map(*entries).cast(f"map<string,{kind}>").alias(group)
    return fundamentals.select(*keys, *[as_map(g) for g in groups])
