"""Small document tables with the cases that break operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table from (doc_id, text, source) rows, with columns whose names operators use inside."""
    def make(rows):
        rows = [(i, text, "en", source, None, "x", "x", "x", "x", "x") for i, text, source in rows]
        clashing = ", digest string, key string, size string, bits string, row string"
        return spark.createDataFrame(rows, DOCUMENT + clashing)
    return make


#: Made up: null, empty and blank texts, a repeated row, ties, and a text of 60,000 words.
ODD = [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one two three four five", "b"),
       (4, "one two three four five", "b"), (5, "One  two three four FIVE", None), (6, "word " * 60_000, "b"),
       (7, "ein Satz über Öl 😀 und mehr davon", "c"), (8, None, None)]


@pytest.fixture
def odd_documents(documents):
    return documents(ODD)


@pytest.fixture
def no_documents(documents):
    return documents([])
