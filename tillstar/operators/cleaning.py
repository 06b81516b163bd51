"""Clean, de-duplicate and validate raw feed records.

The feed arrives as text. Each record is cleaned column by column, copies
(records equal on every cleaned data column) collapse to their first landing,
and the first copies are judged: a record with a malformed shape, a bad ID, a
non-positive quantity or price, an unreadable date or over-long text is set
aside with a reason; the rest are the valid rows every load and report uses.

Law: feed rows = valid rows + rejected rows + later copies.

De-duplication is a single hash aggregation on the twelve cleaned columns
keeping the smallest landing number. Spark combines copies map-side before the
shuffle, so a group of copies holding a large share of the feed never lands
whole in one task. Landing details of the first copies, when needed, are
joined back on the (unique) landing number.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import (cast_quantity, clean_price, fits_length,
                                is_plain_digits, parse_sale_date)
from tillstar.schemas import (CLEAN_COLUMNS, FEED_DATA_COLUMNS, FEED_TEXT_LIMITS,
                              ID_COLUMNS, REJECT_REASONS)


def is_malformed() -> Column:
    """A record is malformed when any of its twelve raw data columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FEED_DATA_COLUMNS])


def clean_columns(feed: DataFrame) -> DataFrame:
    """Replace the twelve raw columns with their cleaned values.

    price, sale_date and quantity become typed; an empty location becomes
    null; every other text is kept exactly. Other columns pass through.
    """
    return feed.withColumns({
        "quantity": cast_quantity(F.col("quantity")),
        "price": clean_price(F.col("price")),
        "sale_date": parse_sale_date(F.col("sale_date")),
        "location": F.nullif(F.col("location"), F.lit("")),
    })


def first_copies(feed: DataFrame, carry: Iterable[str] = (), order_col: str = "row_seq",
                 id_columns: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """One row per group of copies among well-formed records.

    Copies are equal on all twelve cleaned columns, nulls equal to nulls. The
    row kept is the copy with the smallest `order_col` (unique per record);
    `carry` names extra columns taken from that copy, joined back on it.
    `copies_in_group` counts the group's rows. `id_columns` must be digits.
    """
    carry = [c for c in carry if c != order_col]
    cleaned = clean_columns(feed.where(~is_malformed()))
    # The reject code depends only on the group's columns; computing it inside
    # the aggregation reuses the cleaned values, where a filter written after
    # the aggregation would be moved below it and clean every row twice.
    grouped = cleaned.groupBy(*FEED_DATA_COLUMNS).agg(
        F.min(order_col).alias(order_col), F.count(F.lit(1)).alias("copies_in_group"),
        F.max(reject_code(id_columns)).alias("_reject_code"))
    firsts = grouped.select(order_col, *FEED_DATA_COLUMNS, "copies_in_group", "_reject_code")
    if not carry:
        return firsts
    # A min over a struct would force a sort-based aggregation on twelve text
    # keys; a hash aggregation plus a join on the unique landing number is cheaper.
    details = feed.select(order_col, *carry)
    return firsts.join(details, order_col).select(
        order_col, *FEED_DATA_COLUMNS, *carry, "copies_in_group", "_reject_code")


def ids_are_valid(id_columns: Iterable[str] = ID_COLUMNS) -> Column:
    """The given source IDs, by default all three, are non-empty ASCII digit strings."""
    return reduce(lambda a, b: a & b, [is_plain_digits(F.col(c)) for c in id_columns], F.lit(True))


def text_fits() -> Column:
    """All text columns fit their published column lengths."""
    return reduce(lambda a, b: a & b,
                  [fits_length(F.col(c), n) for c, n in FEED_TEXT_LIMITS.items()])


def reject_code(id_columns: Iterable[str] = ID_COLUMNS) -> Column:
    """0 for a valid de-duplicated row, else 1 + the index of its first failing check."""
    qty, price = F.col("quantity"), F.col("price")
    return (
        F.when(~ids_are_valid(id_columns), F.lit(1))
        .when(qty.isNull() | (qty <= 0), F.lit(2))
        .when(price.isNull() | (price <= 0), F.lit(3))
        .when(F.col("sale_date").isNull(), F.lit(4))
        .when(~text_fits(), F.lit(5))
        .otherwise(F.lit(0))
    )


def reason_of(code: Column) -> Column:
    """The rejection reason named by a reject code (null for 0)."""
    names = F.array(*[F.lit(r) for r in REJECT_REASONS[1:]])
    return F.when(code > 0, F.element_at(names, code))


def reject_reason() -> Column:
    """First failing check of a de-duplicated row, or null when it is valid."""
    return reason_of(reject_code())


def record_mark() -> Column:
    """What all copies of a cleaned record share, and no other record."""
    return F.sha2(F.to_json(F.struct(*FEED_DATA_COLUMNS)), 256)


def as_records(first: DataFrame) -> DataFrame:
    """First copies as the warehouse's `records`: their marks are longer than all else, so they are never stored."""
    return first.select("row_seq", record_mark().alias("record"), "sale_date",
                        F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("none")).alias("sale_month"))


def short_mark(record: Column) -> Column:
    """The first 128 bits of a record's mark: enough to tell records apart, and cheap to move.

    It is plainly never null, or joins would compute it a second time to test that.
    """
    return F.coalesce(F.unhex(F.substring(record, 1, 32)), F.lit(b""))


def dedup_rows(feed: DataFrame) -> DataFrame:
    """First copies of the well-formed feed records, cleaned."""
    return first_copies(feed).select(*CLEAN_COLUMNS)


def filter_valid_ids(deduped: DataFrame) -> DataFrame:
    """Keep rows whose sale, product and retailer IDs are plain digit strings."""
    return deduped.where(ids_are_valid())


def clean_sales(feed: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Clean stage: drop malformed records, clean, de-duplicate, check IDs."""
    firsts = first_copies(feed, carry)
    return firsts.where(F.col("_reject_code") != 1).select(
        *CLEAN_COLUMNS, *[c for c in carry if c != "row_seq"])


def validate_sales(cleaned: DataFrame) -> DataFrame:
    """Validation stage: positive quantity and price, a date, text that fits."""
    return cleaned.where(reject_reason().isNull())


def valid_rows(feed: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """The valid rows of a raw feed: clean_sales followed by validate_sales."""
    carry = list(carry)
    firsts = first_copies(feed, carry)
    return firsts.where(F.col("_reject_code") == 0).select(
        *CLEAN_COLUMNS, *[c for c in carry if c != "row_seq"])


def judged_first_copies(feed: DataFrame, carry: Iterable[str] = (),
                        id_columns: Iterable[str] = ID_COLUMNS) -> DataFrame:
    """First copies with `reason` (null for valid rows) and their group size."""
    return first_copies(feed, carry, id_columns=id_columns).withColumn("reason", reason_of(F.col("_reject_code"))).drop(
        "_reject_code")


def rejected_rows(feed: DataFrame, carry: Iterable[str] = ("src_file", "src_line")) -> DataFrame:
    """Every refused record once, with the first reason that applies.

    Malformed records are all reported; of the rest only first copies are
    judged, so a bad record sent twice is rejected once.
    """
    carry = list(carry)
    malformed = feed.where(is_malformed()).select(
        "row_seq", *carry, F.lit("malformed").alias("reason"))
    judged = judged_first_copies(feed, carry).where(F.col("reason").isNotNull())
    return malformed.unionByName(judged.select("row_seq", *carry, "reason"))


def feed_outcomes(feed: DataFrame, by: str) -> DataFrame:
    """Per value of `by` (a landing column): raw, valid, rejected and copies.

    Counts come from two aggregations and no join: raw and malformed counts
    from the feed, valid and rejected from the first copies (each tagged with
    its own landing column), copies as the remainder of the well-formed rows.
    """
    raw = feed.groupBy(by).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(is_malformed(), 1)).alias("malformed"))
    judged = judged_first_copies(feed, [by]).groupBy(by).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_first"),
        F.count(F.lit(1)).alias("firsts"))
    joined = raw.join(judged, by, "left").fillna(0, ["valid", "rejected_first", "firsts"])
    return joined.select(
        by, "raw", "valid",
        (F.col("malformed") + F.col("rejected_first")).alias("rejected"),
        (F.col("raw") - F.col("malformed") - F.col("firsts")).alias("copies"),
    )
