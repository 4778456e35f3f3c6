"""Small tables built by the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Documents from texts or (doc_id, text) pairs, with a hot source."""

    def make(*texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "en", "src0" if k % 3 else f"src{k}", len(t or "")) for k, (i, t) in enumerate(rows)], SCHEMA
        )

    return make
