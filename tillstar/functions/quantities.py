"""Quantity parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, white space around them allowed.
_INTEGER = r"(?U)\A\s*([+-]?[0-9]+)\s*\z"


def cast_quantity(raw: Column) -> Column:
    """32-bit integer from the quantity text; null unless a whole number that fits."""
    return F.when(raw.rlike(_INTEGER), F.regexp_extract(raw, _INTEGER, 1).try_cast("int"))
