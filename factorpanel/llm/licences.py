"""Find licence texts and notices by their word pairs.

A passage is compared with licence templates by the Dice coefficient of their sets of word pairs:
twice the shared pairs over the pairs of both. A coefficient of t is out of reach unless the sizes
differ by less than a factor of (2 - t) / t, so most templates are ruled out by the size alone.
Passages are the whole text, its paragraphs and its lines. Blank lines part paragraphs, and so do
lines with comment marks alone, as in the header of a source file. Only built-in expressions are used
and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICE = 0.8

#: Licence texts and the short notices that point to them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be "
            "included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the "
                "terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later "
                "version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def _pairs(passage: Column) -> Column:
    """The distinct pairs of neighbouring words, as hashes."""
    words = F.split(F.trim(F.regexp_replace(F.lower(passage), "[^a-z0-9]+", " ")), " ")
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
        lambda a, b: F.xxhash64(a, b)))


def find_licences(docs: DataFrame, text_column: str = "text",
                  templates: list[tuple[str, str]] | None = None, dice: float = DICE) -> DataFrame:
    """``docs`` with ``licences``: ``licence``, ``dice`` and ``passage`` of each match, best first.

    A passage matches at most one template, the most similar, and of equals the one whose
    identifier comes first. A null, empty or one-word text has no matches. Passages that repeat in a
    text count once. An input column named ``licences`` is replaced.
    """
    templates = TEMPLATES if templates is None else templates
    spark = docs.sparkSession
    known = spark.createDataFrame(templates, "licence string, text string").select(
        "licence", _pairs(F.col("text")).alias("pairs")).collect()
    text = F.coalesce(F.col(text_column), F.lit(""))
    low = min(len(t["pairs"]) for t in known) * dice / (2 - dice)
    high = max(len(t["pairs"]) for t in known) * (2 - dice) / dice
    passages = F.array_distinct(F.concat(
        F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n[^A-Za-z0-9]*\n"),
        F.split(text, "\n")))
    # Every pair adds two characters to a passage at least.
    passages = F.filter(passages, lambda p: F.length(p) >= 2 * low)

    def match(template, own: Column, size: Column, passage: Column) -> Column:
        total = size + len(template["pairs"])
        shared = F.size(F.array_intersect(own, F.array(*map(F.lit, template["pairs"]))))
        near = size.between(len(template["pairs"]) * dice / (2 - dice),
                            len(template["pairs"]) * (2 - dice) / dice)
        value = F.when(near, 2.0 * shared / total)
        return F.when(value >= dice, F.struct(
            (-value).alias("order"), F.lit(template["licence"]).alias("licence"),
            value.alias("dice"), passage.alias("passage")))

    paired = F.transform(passages, lambda p: F.struct(p.alias("passage"), _pairs(p).alias("pairs")))
    paired = F.filter(paired, lambda p: F.size(p["pairs"]).between(low, high))
    best = F.filter(F.transform(paired, lambda p: F.array_min(F.array(*[
        match(t, p["pairs"], F.size(p["pairs"]), p["passage"]) for t in known]))),
        lambda m: m.isNotNull())
    others = [c for c in docs.columns if c != "licences"]
    return docs.select(*others, F.transform(F.array_sort(best), lambda m: F.struct(
        m["licence"].alias("licence"), m["dice"].alias("dice"), m["passage"].alias("passage")))
        .alias("licences"))
