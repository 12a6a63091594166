"""Most correlated peers against all pairs computed one by one, on made-up returns."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from factorpanel.operators.comovement import MOST_IN_BLOCK, count_blocks, nearest_peers
from factorpanel.plans.signals import similar_tickers

DAY = dt.date(2020, 1, 1)


def expected_peers(series, peers, least_days):
    found = {}
    for ticker, own in series.items():
        able = []
        for peer, other in series.items():
            days = sorted(own.keys() & other.keys())
            x, y = [own[d] for d in days], [other[d] for d in days]
            if peer != ticker and len(days) >= least_days and min(map(len, map(set, (x, y)))) > 1:
                able.append((-np.corrcoef(x, y)[0, 1], peer, len(days)))
        for rank, (value, peer, days) in enumerate(sorted(able)[:peers], 1):
            found[ticker, rank] = (peer, -value, days)
    return found


@pytest.mark.parametrize("block", [4, 128])
def test_peers_equal_all_pairs(spark, block):
    rng = random.Random(9)
    market = [rng.gauss(0, 0.02) for _ in range(90)]
    series = {f"T{i}": {d: market[d] * (i % 4) + rng.gauss(0, 0.02) for d in range(90)
                        if rng.random() < (0.9 if i else 0.2)} for i in range(14)}
    series["FLAT"] = {d: 0.01 for d in range(90)}
    rows = [(t, DAY + dt.timedelta(d), v) for t, days in series.items() for d, v in days.items()]
    got = nearest_peers(spark.createDataFrame(rows + [("T1", None, 1.0), (None, DAY, 1.0)],
                                              "ticker string, date date, value double"),
                        peers=3, least_days=50, block=block).collect()
    expected = expected_peers(series, 3, 50)
    assert {(r["ticker"], r["peer_rank"]) for r in got} == expected.keys()
    for r in got:
        peer, value, days = expected[r["ticker"], r["peer_rank"]]
        assert (r["peer"], r["common_days"]) == (peer, days)
        assert r["correlation"] == pytest.approx(value, abs=1e-9)


def test_histories_are_not_copied_more_often_with_more_tickers():
    assert [count_blocks(n) for n in (0, 100, 1_000)] == [1, 1, 8]
    assert count_blocks(10_000) == count_blocks(40_000) == 12
    assert 1_000_000 / count_blocks(1_000_000) <= MOST_IN_BLOCK


def test_job_shows_at_most_five_peers(spark, sf_small):
    rows = similar_tickers(spark, sf_small).collect()
    assert rows and all(1 <= r["peer_rank"] <= 5 and r["common_days"] >= 60 for r in rows)
