"""Periodic runs against a search of every period, and odd rows."""

import random

import numpy as np

from factorpanel.llm.periodic_runs import collapse_runs, runs_of


def every_run(words, shortest=6, repetitions=4):
    """All maximal runs with their smallest period, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // repetitions + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(words[at:at + length - p] == words[at + p:at + length]
                          for p in range(1, period))
            if end > at and length >= max(shortest, repetitions * period) and not smaller:
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for turn in range(1500):
        words = rng.choices("ab" if turn % 2 else "abc", k=rng.randint(0, 50))
        if turn % 3 == 0:
            words = (words[:rng.randint(1, 9)] * 9)[:40] + words[:8]
        got = runs_of(np.array([ord(w) for w in words], np.int64))
        assert list(zip(*(x.tolist() for x in got))) == every_run(words)


def test_texts_are_collapsed_one_by_one(spark):
    texts = {
        1: "x " + "no more " * 5 + "y", 2: None, 3: "", 4: " \t\n ", 5: "ha ha ha ha ha ha",
        6: "ha ha ha ha ha", 7: "ha", 8: "           ",
        9: "a b c " * 3 + "a b c", 10: "ha ha ha ha ha ha"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").withColumnRenamed(
        "id", "runs_id").coalesce(1)
    rows = {r["runs_id"]: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    assert [tuple(r) for r in rows[1]["runs"]] == [(1, 10, 2)]
    assert rows[1]["collapsed"] == "x no more y"
    assert [rows[i]["collapsed"] for i in (2, 3, 4)] == [""] * 3
    assert rows[5]["collapsed"] == rows[10]["collapsed"] == "ha"
    assert rows[6]["collapsed"] == "ha ha ha ha ha" and rows[6]["runs"] == []
    assert rows[8]["collapsed"] == " "
    assert rows[9]["collapsed"] == "a b c"


def test_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([("a a a a a a a", "old")] * 2, "text string, collapsed string")
    assert [r["collapsed"] for r in collapse_runs(docs).collect()] == ["a", "a"]
    assert collapse_runs(docs.limit(0)).collect() == []


def test_a_long_text_with_a_long_period(spark):
    words = [f"w{i}" for i in range(3000)]
    docs = spark.createDataFrame([(" ".join(words * 5),)], "text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 15000, 3000)]
    assert row["collapsed"] == " ".join(words)
