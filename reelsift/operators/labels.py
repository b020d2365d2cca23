"""Sentiment label codec: 'positive' -> 1, 'negative' -> 0, anything else -> null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def encode(sentiment: Column) -> Column:
    """Exact match only: case and surrounding spaces matter."""
    return F.when(sentiment == POSITIVE, F.lit(1)).when(sentiment == NEGATIVE, F.lit(0)).cast("int")


def decode(label: Column) -> Column:
    return F.when(label == 1, F.lit(POSITIVE)).when(label == 0, F.lit(NEGATIVE))
