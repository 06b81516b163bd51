"""Incremental merges into an already published warehouse.

Existing rows are never changed. New dimension rows (attribute combinations
the dimension lacks, nulls matching nulls) get the next keys after the
largest existing one, in order of first appearance; new facts get the next
sale keys in landing order and find their keys by their own attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sequence import number_rows
from tillstar.operators.star import attach_key, date_rows, key_map, null_safe_match
from tillstar.session import store_small

PRODUCT_ATTRS = [("product_name", "name"), ("brand", "brand"), ("category", "category")]
RETAILER_ATTRS = [("retailer_name", "name"), ("channel", "channel"), ("location", "location")]


def next_keys(df: DataFrame, order_col: str, key_col: str, existing_keys: DataFrame,
              keys: DataFrame | None = None) -> DataFrame:
    """Number rows after the largest existing key (a scalar subquery, no collect); `keys` as for `number_rows`."""
    numbered = number_rows(df, [order_col], "_rank", keys=keys)
    top = existing_keys.select(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()
    return numbered.withColumn(key_col, F.col("_rank") + top).drop("_rank")


def new_dimension_rows(existing: DataFrame, valid: DataFrame, key_col: str,
                       attrs: list[tuple[str, str]]) -> DataFrame:
    """One new row per attribute combination of valid rows the dimension lacks."""
    feed_cols = [f for f, _ in attrs]
    dim_cols = [d for _, d in attrs]
    combos = (valid.groupBy(*feed_cols).agg(F.min("row_seq").alias("first_seq"))
              .select(*[F.col(f).alias(d) for f, d in attrs], "first_seq"))
    present = existing.select(*[F.col(d).alias(f"_e_{d}") for d in dim_cols])
    new = combos.join(present, null_safe_match(combos, present,
                                               [(d, f"_e_{d}") for d in dim_cols]), "left_anti")
    return next_keys(new, "first_seq", key_col, existing).select(key_col, *dim_cols)


def upsert_dimension(existing: DataFrame, valid: DataFrame, key_col: str,
                     attrs: list[tuple[str, str]]) -> DataFrame:
    """Existing rows, unchanged, plus the new rows."""
    return existing.unionByName(new_dimension_rows(existing, valid, key_col, attrs))


def product_dim_upsert(product_dim: DataFrame, valid: DataFrame) -> DataFrame:
    return upsert_dimension(product_dim, valid, "product_key", PRODUCT_ATTRS)


def retailer_dim_upsert(retailer_dim: DataFrame, valid: DataFrame) -> DataFrame:
    return upsert_dimension(retailer_dim, valid, "retailer_key", RETAILER_ATTRS)


def insert_missing_dates(date_dim: DataFrame, valid: DataFrame) -> DataFrame:
    """Calendar rows for valid sale dates that the date dimension lacks."""
    dates = valid.select("sale_date").distinct()
    return date_rows(dates.join(date_dim.select("sale_date"), "sale_date", "left_anti"))


def new_facts(valid: DataFrame, merged_products: DataFrame, merged_retailers: DataFrame,
              sales_fact: DataFrame) -> DataFrame:
    """Fact rows for the valid rows with their landing number, keyed after the existing facts."""
    pmap = key_map(merged_products, ["name", "brand", "category"], "product_key")
    rmap = key_map(merged_retailers, ["name", "channel", "location"], "retailer_key")
    facts = attach_key(valid, pmap, PRODUCT_ATTRS, "product_key")
    facts = attach_key(facts, rmap, RETAILER_ATTRS, "retailer_key")
    # Numbered last, so that no texts are stored and sorted.
    facts = next_keys(facts.select("row_seq", "product_key", "retailer_key", "sale_date", "quantity", "price"),
                      "row_seq", "sale_key", sales_fact, keys=valid.select("row_seq"))
    return facts.select("sale_key", "product_key", "retailer_key", "sale_date", "quantity", "price", "row_seq")


def incremental_merge(star: dict[str, DataFrame], valid: DataFrame) -> dict[str, DataFrame]:
    """Rows to append to each table so the warehouse absorbs the valid rows, which the caller has stored.

    Dimensions come first (facts look their keys up in the merged ones).
    """
    added_products = store_small(new_dimension_rows(star["product_dim"], valid, "product_key", PRODUCT_ATTRS))
    added_retailers = store_small(new_dimension_rows(star["retailer_dim"], valid, "retailer_key", RETAILER_ATTRS))
    products = star["product_dim"].unionByName(added_products)
    retailers = star["retailer_dim"].unionByName(added_retailers)
    return {
        "product_dim": added_products,
        "retailer_dim": added_retailers,
        "date_dim": insert_missing_dates(star["date_dim"], valid),
        "sales_fact": new_facts(valid, products, retailers, star["sales_fact"]),
    }
