"""Rows that corpus operators must cope with."""

from __future__ import annotations

import pytest

LONG = "alpha beta gamma delta " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, null, blank and long texts, repeated rows, and columns named like inner ones."""
    rows = [
        (1, "One two three four five six seven."),
        (2, None),
        (3, ""),
        (4, " \t\n "),
        (5, LONG),
        (6, "One two three four five six seven."),
        (6, "One two three four five six seven."),
        (None, "no id here"),
        (None, "no id here"),
        (None, None),
        (7, "É à b  c　d 日本語 e"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    extra = {name: "x" for name in ("id", "row", "document", "version", "digest", "rank", "copies", "first", "size")}
    from pyspark.sql import functions as F

    return docs.withColumns({"source": F.lit(None).cast("string"), **{k: F.lit(v) for k, v in extra.items()}})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
