"""Licence matches against Dice coefficients computed in Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from factorpanel.llm.licences import DICE, TEMPLATES, find_licences


def pairs(text):
    words = re.sub("[^a-z0-9]+", " ", text.lower()).strip().split(" ")
    return set(zip(words, words[1:]))


def expected(text):
    text = text or ""
    passages = {text, *re.split(r"\n\s*\n", text), *re.split(r"\n[^A-Za-z0-9]*\n", text),
                *text.split("\n")}
    out = []
    for p in passages:
        own = pairs(p)
        scored = [(2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name)
                  for name, t in TEMPLATES if own]
        best = min(((-d, name) for d, name in scored if d >= DICE), default=None)
        if best:
            out.append((*best, p))
    return [(name, -d, p) for d, name, p in sorted(out)]


def test_matches(documents):
    mit = TEMPLATES[2][1]
    texts = [None, "", "word", "Some prose.\nReleased under the MIT License.\nMore prose",
             "RELEASED under the mit licence", "Licensed under CC BY-NC 4.0.", f"Copyright\n\n{mit}",
             mit.replace(", ", ",\n"), mit.replace("Software", "Work"), "under the " * 500,
             "Released under the MIT License.\n" * 3,
             "This work is licensed under the GNU General Public License, version 3."]
    docs = documents(texts).withColumn("licences", F.lit(1))
    got = {r["doc_id"]: r["licences"] for r in find_licences(docs).collect()}
    for i, text in enumerate(texts):
        want = expected(text)
        assert [(m["licence"], m["passage"]) for m in got[i]] == [(n, p) for n, _, p in want]
        assert [m["dice"] for m in got[i]] == pytest.approx([d for _, d, _ in want])
    assert find_licences(documents([])).collect() == []


def test_headers_behind_comment_marks(documents):
    gpl = next(t for name, t in TEMPLATES if name == "GPL-3.0" and len(t) > 200).split(" ")
    lines = [" ".join(gpl[i:i + 9]) for i in range(0, len(gpl), 9)]
    warranty = ["This program is distributed in the hope that it will be useful,",
                "but WITHOUT ANY WARRANTY; without even the implied warranty of",
                "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."]
    texts = ["\n".join(f"{mark} {line}".rstrip() for line in ["A tool", "", *lines, "", *warranty])
             for mark in ("#", "//", " *", "--")]
    for row in find_licences(documents(texts)).collect():
        assert [m["licence"] for m in row["licences"]] == ["GPL-3.0"]
