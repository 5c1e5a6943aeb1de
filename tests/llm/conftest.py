"""Small document tables for the corpus operators, odd rows included."""

from __future__ import annotations

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 0."""
    def build(texts, langs=None, sources=None):
        rows = [(i, t, (langs or {}).get(i, "en"), (sources or {}).get(i, f"s{i % 3}"), len(t) if t else None)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)
    return build
