from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up texts with odd rows: NULLs, empty and long texts, repeated rows, clashing column names."""
    def make(texts, first=1, lang="en", source="a"):
        rows = [(first + i, t, lang, source, None if t is None else len(t), "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
    return make
