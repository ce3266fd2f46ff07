"""Helpers for tests of the text operators; all texts here are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents with an extra column from {doc_id: text}."""
    def build(texts: dict, **columns):
        rows = [(i, t, *(v.get(i) for v in columns.values())) for i, t in texts.items()]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in columns)]))
    return build
