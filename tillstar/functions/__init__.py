"""Column-level rules: each function maps a Column to a Column.

All of them are built from Spark's built-in expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from tillstar.functions.dates import calendar_columns, parse_sale_date
from tillstar.functions.ids import is_plain_digits
from tillstar.functions.prices import clean_price, price_marker
from tillstar.functions.quantities import cast_quantity
from tillstar.functions.text import fits_length, trimmed_length

__all__ = [
    "calendar_columns", "parse_sale_date", "is_plain_digits", "clean_price",
    "price_marker", "cast_quantity", "fits_length", "trimmed_length",
]
