"""Text length rules of the published columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_length(c: Column) -> Column:
    """Length in characters once trailing spaces are dropped."""
    return F.length(F.rtrim(c))


def fits_length(c: Column, limit: int) -> Column:
    """True when the text fits a column of `limit` characters; null fits."""
    return F.coalesce(trimmed_length(c) <= limit, F.lit(True))
