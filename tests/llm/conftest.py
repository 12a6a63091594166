"""Helpers for tests of the corpus operators: small tables with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts or (id, text) pairs."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA)
    return make
