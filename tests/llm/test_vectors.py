"""Vector searches against a full comparison of every query with every row."""

from __future__ import annotations

import numpy as np
import pytest

from factorpanel.llm import bit_sliced, blocks, hashed_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"
QUERIES = "id % 7 = 0"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ties, odd rows and two lengths."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 24)).astype("f4") / 5
    x[100:400] = x[100]
    out = [(i, v.tolist(), "s") for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    out += [(910, None, ""), (911, [], ""), (912, [0.0] * 24, ""), (913, [nan] * 24, None),
            (914, [inf] + [0.0] * 23, ""), (917, [None] + [1.0] * 23, ""), (None, [1.0] * 24, ""),
            (924, [0.5, -2.0], ""), (925, [1.0, 1.0], ""), (926, [-1.0, -1.0], "")]
    return out


def expected(rows, k, zero, scale=None):
    good = [(i, np.array(v, float)) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and (zero or any(v))]
    if scale:
        good = [(i, np.floor(v * scale).astype(int)) for i, v in good]
    out = {}
    for q, a in good:
        if q % 7 == 0:
            scored = [(-(a * b).sum(), i) for i, b in good if i != q and len(a) == len(b)]
            out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def collected(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_bit_sliced_top_rows_are_exact(spark, rows, monkeypatch):
    monkeypatch.setattr(bit_sliced, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(bit_sliced, "QUERIES_PER_BLOCK", 50)
    got = collected(bit_sliced.top_rows(spark.createDataFrame(rows, SCHEMA), QUERIES))
    assert got == expected(rows, 10, zero=True, scale=1024)


def test_large_components_are_scored_exactly_or_raise(spark):
    """Made-up vectors; after scaling by 1024 some components are beyond 2**31."""
    rows = [(0, [2.2e6, 1.0], ""), (1, [2.1e6, -3.0], ""), (2, [0.5, 0.25], ""), (7, [-2.0, 5.0], "")]
    got = collected(bit_sliced.top_rows(spark.createDataFrame(rows, SCHEMA), QUERIES))
    assert got == expected(rows, 10, zero=True, scale=1024)
    for size, error in ((2.0 ** 22, "OverflowError"), (2.0 ** 60, "2\\*\\*62 or more")):
        rows = [(0, [size, size], ""), (1, [size, size], "")]
        with pytest.raises(Exception, match=error):
            bit_sliced.top_rows(spark.createDataFrame(rows, SCHEMA), QUERIES).collect()


def test_hashed_neighbours_recall(spark, rows, monkeypatch):
    monkeypatch.setattr(hashed_neighbours, "ROWS_PER_BLOCK", 500)
    got = collected(hashed_neighbours.nearest(spark.createDataFrame(rows, SCHEMA), QUERIES))
    want = expected(rows, 20, zero=False)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * sum(map(len, want.values()))
    scores = {i: np.array(v, float) for i, v, _ in rows if v and None not in v}
    for q, found in got.items():
        assert [s for _, s in found] == pytest.approx(
            [float((scores[q] * scores[i]).sum()) for i, _ in found])


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    tables = hashed_neighbours.SubstringTables(codes)
    for radius in (0, 5, 22, 27, 64):
        apart = np.bitwise_count(codes ^ codes[7])
        assert tables.within(codes[7], radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert bit_sliced.top_rows(empty, QUERIES).collect() == []
    assert hashed_neighbours.nearest(empty, QUERIES).collect() == []
    assert blocks.usable_vectors(empty, "vec_id", "embedding").columns == ["id", "vector"]
