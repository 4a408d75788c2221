"""Odd rows that every operator must take: nulls, empty and long texts, repeats, and an extra column."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
LONG = "the quick brown fox jumps over the lazy dog and runs away " * 3000


@pytest.fixture()
def odd_docs(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "no id here"), (None, None), (7, LONG),
            (8, "日本語 текст ελληνικά é"), (9, "12 34 !?"), (10, "some plain words in a row"), (11, "some plain words in a row")]
    return spark.createDataFrame([(i, t, "en" if i else None, None if i == 4 else "a", 0, 0.5) for i, t in rows], SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
