"""A small session helper for the training-data tests; the session itself is shared."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def texts(spark):
    """Make a documents table from ``(doc_id, text)`` rows."""
    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return make
