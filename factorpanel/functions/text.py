"""Scalar helpers for text fields: strict ISO dates, blank tests and reproducible hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorpanel.functions.panel import col

# Text accepted as a date: four-digit year, two-digit month and day, separated by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Marker that stands for a null component when keys are joined into hash input.
NULL_MARKER = "\\N"


def parse_iso_date(x: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text naming a real calendar day, else null, never an error.

    Null, empty, ``N/A``, ``0000-00-00``, ``2019-02-30`` and ``20190514`` all give null.
    """
    c = col(x)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_blank(x: str | Column) -> Column:
    """True for null, empty or all-whitespace text."""
    c = col(x)
    return c.isNull() | c.rlike(r"^\s*$")


def key_text(parts: Sequence[str | Column]) -> Column:
    """Key components joined with ``:``; nulls written as ``\\N``, dates as ISO text."""
    return F.concat_ws(":", *[F.coalesce(col(p).cast("string"), F.lit(NULL_MARKER))
                              for p in parts])


def unit_hash(seed: int, parts: Sequence[str | Column]) -> Column:
    """Reproducible number in [0, 1) from a seed and key components.

    The first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned integer, divided by
    2^32. It depends only on the values, never on partitioning or on the run.
    """
    text = F.concat(F.lit(f"{seed}:"), key_text(parts))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(2 ** 32)


def subset_by_fraction(u: Column, train: float = 0.8, dev: float = 0.1) -> Column:
    """``train`` below the first cut, ``dev`` below the second, ``test`` for the rest."""
    return (F.when(u < train, F.lit("train"))
            .when(u < train + dev, F.lit("dev"))
            .otherwise(F.lit("test")))
