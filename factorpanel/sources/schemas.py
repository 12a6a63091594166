"""Declared schemas of the vendor tables.

Every reader binds one of these schemas instead of guessing types. The wide statements table is
described by its field catalog (one row per column with its data type), so its schema is built
from the catalog by rule; see :func:`fundamentals_schema`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

S, D, DT, I, L = T.StringType(), T.DoubleType(), T.DateType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Daily price bars; both price feeds (equities and funds) share this layout.
BARS = _struct(
    ("ticker", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", D), ("closeadj", D), ("closeunadj", D), ("lastupdated", DT),
)
BAR_COLUMNS = tuple(BARS.fieldNames())

# Descriptive columns shared by the statements vendor's quarterly side tables.
_SIDE_PREFIX = (
    ("ticker", S), ("m_ticker", S), ("comp_name", S), ("fye", I), ("per_type", S),
    ("per_end_date", S), ("active_ticker_flag", S),
)
SHARES = _struct(*_SIDE_PREFIX, ("shares_out", D), ("avg_d_shares", D))
MARKET_VALUES = _struct(*_SIDE_PREFIX, ("mkt_val", D), ("ep_val", D))

CORP_ACTIONS = _struct(
    ("date", DT), ("action", S), ("ticker", S), ("name", S), ("value", D),
    ("contraticker", S), ("contraname", S),
)

PRICE_TICKERS = _struct(
    ("ticker", S), ("feed", S), ("permaticker", L), ("name", S), ("exchange", S),
    ("isdelisted", S), ("category", S), ("firstpricedate", DT), ("lastpricedate", DT),
)

FUND_TICKERS = _struct(
    ("m_ticker", S), ("ticker", S), ("comp_name", S), ("exchange", S),
    ("active_ticker_flag", S), ("fye", I), ("comp_cik", S), ("sic_code", S),
)

FIELD_CATALOG = _struct(
    ("code", S), ("role", S), ("statement", S), ("unit", S), ("data_type", S),
)

# Statement columns the field catalog does not list; both are share counts held as doubles.
UNCATALOGUED_FUNDAMENTALS = (("avg_d_shares", D), ("avg_b_shares", D))

# Catalog data-type names and the Spark types they stand for.
CATALOG_TYPES = {"string": S, "integer": I, "long": L, "double": D, "date": DT}

# Key of one statement version: a fiscal period of a company.
PERIOD_KEY = ("m_ticker", "per_type", "per_end_date")

# Text columns of the statements table that hold ISO dates.
FUNDAMENTAL_DATE_COLUMNS = (
    "per_end_date", "filing_date", "last_changed_date", "shares_out_date",
    "rpt_0_date", "rpt_1_date", "rpt_2_date",
)

# The curated feature subset of the statements table used for narrow model inputs.
CURATED_INDICATORS = (
    "tot_revnu", "gross_profit", "tot_oper_exp", "oper_income", "pre_tax_income",
    "basic_net_eps", "diluted_net_eps", "ebitda", "ebit", "cash_sterm_invst", "rcv_tot",
    "tot_curr_asset", "tot_asset", "acct_pay", "tot_curr_liab", "tot_liab", "comm_stock_net",
    "tang_stock_holder_equity", "net_income_loss", "cash_flow_oper_activity",
    "cash_flow_invst_activity", "tot_comm_pref_stock_div_paid", "fin_activity_other",
    "wavg_shares_out",
)


def fundamentals_schema(catalog: Iterable[tuple[str, str]]) -> T.StructType:
    """Schema of the statements table from (code, data_type) catalog entries.

    Column names are the lower-cased catalog codes, typed by the catalog's data type, followed
    by the uncatalogued share-count columns.
    """
    fields = []
    for code, data_type in catalog:
        dtype = CATALOG_TYPES.get(str(data_type).lower())
        if dtype is None:
            raise ValueError(f"unknown catalog data type {data_type!r} for {code!r}")
        fields.append(T.StructField(code.lower(), dtype, True))
    names = {f.name for f in fields}
    fields += [T.StructField(n, t, True) for n, t in UNCATALOGUED_FUNDAMENTALS if n not in names]
    return T.StructType(fields)


TABLE_SCHEMAS = {
    "daily_bars": BARS,
    "fund_bars": BARS,
    "shares": SHARES,
    "market_values": MARKET_VALUES,
    "corp_actions": CORP_ACTIONS,
    "price_tickers": PRICE_TICKERS,
    "fund_tickers": FUND_TICKERS,
    "field_catalog": FIELD_CATALOG,
}
