"""Ticker holders and name matches against SQL and against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from factorpanel.operators.names import match_names, near_names, plain_company_name
from factorpanel.operators.ownership import holders_on
from factorpanel.plans import identities as idn
from oracle import assert_same


def test_report_securities_match_sql(spark, odd_dir, sf_mid):
    assert_same(idn.report_securities(spark, odd_dir), idn.REPORT_SECURITIES_SQL, odd_dir)
    assert assert_same(idn.report_securities(spark, sf_mid), idn.REPORT_SECURITIES_SQL, sf_mid) > 0


def test_holders_of_a_recycled_ticker(spark):
    def day(text):
        return text and dt.date.fromisoformat(text)

    held = [(1, "A", None, "2001-05-31"), (2, "A", "2001-06-01", "2010-01-01"),
            (2, "A", "2001-06-01", None), (3, "A", "2009-12-31", None), (4, None, None, None),
            (5, "a", None, None)]
    holdings = spark.createDataFrame([(p, t, day(a), day(b)) for p, t, a, b in held],
                                     "permaticker long, ticker string, firstpricedate date, "
                                     "lastpricedate date")
    asked = ["1990-01-01", "2001-05-31", "2001-06-01", "2009-12-31", None, "2030-01-01"]
    days = spark.createDataFrame([("A", day(d)) for d in asked] * 2 + [(None, day("2001-06-01"))],
                                 "ticker string, day date")
    got = sorted((str(r["day"]), r["permaticker"], r["holders"])
                 for r in holders_on(days, holdings).collect())
    assert got == [("1990-01-01", 1, 1), ("2001-05-31", 1, 1), ("2001-06-01", 2, 1),
                   ("2009-12-31", 2, 2), ("2009-12-31", 3, 2), ("2030-01-01", 2, 2),
                   ("2030-01-01", 3, 2)]


def edits(a, b):
    """Fewest characters to insert, delete or replace to turn one text into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    rng = random.Random(4)
    left = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(250)}
    right = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(250)}
    got = near_names(spark.createDataFrame([(n,) for n in [*left, None]], "name string"),
                     spark.createDataFrame([(n,) for n in [*right, None]], "name string")).collect()
    expected = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_names_lose_their_legal_form_once(spark):
    names = ["Acme, Inc.", "ACME Co Ltd", "Société Éclair S.A.", "Inc", "Alco", "...", None, "A 1 plc "]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string")
           .select(plain_company_name("n")).collect()]
    assert got == ["acme", "acmeco", "sociétééclair", None, "alco", None, None, "a1"]


def test_nearest_securities_are_kept(spark):
    companies = spark.createDataFrame(
        [("M1", "Globex Corp"), ("M2", "Initech"), ("M3", None), ("M4", "Globexx")],
        "m_ticker string, comp_name string")
    securities = spark.createDataFrame(
        [(1, "Globex"), (1, "Globey"), (2, "GLOBEX INC"), (3, "Glibexy"), (4, None)],
        "permaticker long, name string")
    got = {tuple(r) for r in match_names(companies, securities).collect()}
    assert got == {("M1", 1, 0), ("M1", 2, 0), ("M2", None, None), ("M3", None, None),
                   ("M4", 1, 1), ("M4", 2, 1)}
