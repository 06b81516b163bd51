"""The stores' price rule.

Prices arrive as free text. The rule keeps only ASCII digits and full stops
and reads what is left as a number: it converts no currency and drops signs,
so it is lossy by design ('-10.00' becomes 10, '12,50' becomes 1250).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import PRICE_TYPE

# At most one full stop and at least one digit, nothing else.
_NUMBER = r"\A[0-9]*\.?[0-9]*\z"


def clean_price(raw: Column) -> Column:
    """Decimal(18,6) unit price from the raw price text.

    Nothing left after stripping (including null or empty text) gives 0. A
    remainder with two full stops or no digit gives null, as does a value of
    10^12 or more. Values round half up to six decimal places.
    """
    kept = F.regexp_replace(raw, "[^0-9.]", "")
    return (
        F.when(raw.isNull() | (kept == ""), F.lit(0).cast(PRICE_TYPE))
        .when(kept.rlike(_NUMBER) & kept.rlike("[0-9]"), kept.try_cast(PRICE_TYPE))
        .otherwise(F.lit(None).cast(PRICE_TYPE))
    )


def price_marker(raw: Column) -> Column:
    """The non-numeric text of a price: currency codes, symbols and words.

    Removes ASCII digits, full stops, commas, plus and minus signs and white
    space, so '150USD' and 'USD 150' both give 'USD'.
    """
    return F.regexp_replace(raw, r"(?U)[0-9.,+\-\s]", "")
