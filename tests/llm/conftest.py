"""Small made-up documents with the odd rows every corpus operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts: ids count up from 0, further columns are filled."""
    def make(texts, ids=None):
        ids = ids or range(len(texts))
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in zip(ids, texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
