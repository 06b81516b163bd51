"""Source identifier checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_plain_digits(c: Column) -> Column:
    """True when the text is non-empty and only ASCII digits; false for null."""
    return F.coalesce(c.rlike(r"\A[0-9]+\z"), F.lit(False))
