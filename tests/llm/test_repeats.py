"""Repeated passages against a brute-force count of every string of the given length."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from factorpanel.llm import repeats
from factorpanel.llm.repeats import RunLengthIndex, remove_repeats


def brute_force(texts, size):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone[i:i + size] = True
        gone[-1] = False
        spans = int((gone & ~np.append(False, gone[:-1])).sum())
        out.append((bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), spans))
    return out


def made_up_texts(rng, size):
    """Invented texts with copies, near copies, shared passages, periods and odd rows."""
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(size // 4) for _ in range(3)]
    texts = [None, "", "short", "x" * (3 * size), "De " * size, "De " * (size + 7)]
    texts += [text(size // 2)] * 3
    for _ in range(30):
        t = text(rng.randint(1, size)) + rng.choice(shared) + text(rng.randint(1, size // 2))
        texts.append(t)
        cut = rng.randrange(len(t))
        texts.append(t[:cut] + rng.choice(["", "!", "zz"]) + t[cut + 1:])
    return texts


@pytest.mark.parametrize("size,variants", [(60, 2000), (150, 2000), (60, 3), (150, 4),
                                           (260, 3)])
def test_matches_brute_force(spark, documents, monkeypatch, size, variants):
    monkeypatch.setattr(repeats, "VARIANTS_PER_BATCH", variants)
    texts = made_up_texts(random.Random(size + variants), size)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"])
           for r in remove_repeats(documents(texts), min_bytes=size).collect()}
    for i, expected in enumerate(brute_force(texts, size)):
        assert got[i] == expected, i


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    a, b = "ab cd " * 3 + "unique tail of the first", "another text, alone"
    rows = [(None, a, "x"), (None, a, "y"), (7, b, "z"), (7, b + " too", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = remove_repeats(docs, min_bytes=25).collect()
    assert sorted(bytes(r["kept"]).decode() for r in got) == ["", "", b, b + " too"]
    assert [r["n_removed"] for r in got if r["doc_id"] is None] == [len(a)] * 2


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []


def test_index_gives_longest_other_match():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 40))) for _ in range(40)]
    starts, data = [], b""
    for t in texts:
        starts.append(len(data))
        data += t + b"\xff" * 8
    starts = np.array(starts)
    ends = starts + [len(t) for t in texts]
    index = RunLengthIndex(np.frombuffer(data, np.uint8), starts, ends)
    got = np.maximum(*index.matches())
    suffixes = [(t[i:], s + i) for t, s in zip(texts, starts) for i in range(len(t))]
    for suffix, at in suffixes:
        best = 0
        for other, place in suffixes:
            if place != at:
                n = 0
                while n < min(len(other), len(suffix)) and other[n] == suffix[n]:
                    n += 1
                best = max(best, n)
        assert got[at] == best
    assert index.runs < len(suffixes)
