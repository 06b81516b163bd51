"""Dimensional modelling: split valid rows into a star schema and key it.

Dimensions are the distinct attribute combinations of valid rows, ordered by
first appearance. Surrogate keys number them 1..n in that order; facts are
numbered 1..N in landing order. A fact finds its product and retailer keys by
its own attribute triple (nulls matching nulls), through a key map that keeps
the largest key per triple, so no fact is lost or multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar_columns
from tillstar.operators.sequence import number_rows
from tillstar.session import materialize, store_small

PRODUCT_SOURCE = {"id": "product_id", "name": "product_name", "attrs": ("brand", "category")}
RETAILER_SOURCE = {"id": "retailer_id", "name": "retailer_name", "attrs": ("channel", "location")}


def source_dimension(valid: DataFrame, spec: dict, order_col: str = "row_seq") -> DataFrame:
    """Distinct (id, name, attr_1, attr_2) of valid rows with their first landing."""
    cols = [spec["id"], spec["name"], *spec["attrs"]]
    return (valid.groupBy(*cols)
            .agg(F.min(order_col).alias("first_seq"))
            .withColumnRenamed(spec["name"], "name"))


def build_product_dim(valid: DataFrame) -> DataFrame:
    """Source-keyed product dimension: product_id, name, brand, category, first_seq."""
    return source_dimension(valid, PRODUCT_SOURCE)


def build_retailer_dim(valid: DataFrame) -> DataFrame:
    """Source-keyed retailer dimension: retailer_id, name, channel, location, first_seq."""
    return source_dimension(valid, RETAILER_SOURCE)


def date_rows(dates: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Calendar rows for a column of dates (one row per input row)."""
    d = F.col(date_col)
    return dates.select(d.alias("sale_date"),
                        *[c.alias(n) for n, c in calendar_columns(d).items()])


def build_date_dim(valid: DataFrame) -> DataFrame:
    """One calendar row per distinct sale date of the valid rows; gaps stay gaps."""
    return date_rows(valid.select("sale_date").distinct())


def build_fact_source(valid: DataFrame) -> DataFrame:
    """Fact rows with source numbers: one per valid row."""
    return valid.select("row_seq", "sale_id", "product_id", "retailer_id",
                        "sale_date", "quantity", "price")


def surrogate_keys(source_dim: DataFrame, key_col: str = "surrogate_key") -> DataFrame:
    """Number dimension rows 1..n by ascending first_seq; the source ID is dropped."""
    keyed = number_rows(source_dim, ["first_seq"], key_col)
    return keyed.drop(*[c for c in ("product_id", "retailer_id") if c in keyed.columns])


def dim_surrogate_keys(product_src: DataFrame, retailer_src: DataFrame) -> DataFrame:
    """Both dimensions keyed, in one shape: dimension, surrogate_key, name, attr_1, attr_2."""
    def shape(src: DataFrame, dim: str, a1: str, a2: str) -> DataFrame:
        return surrogate_keys(src).select(
            F.lit(dim).alias("dimension"), "surrogate_key", "name",
            F.col(a1).alias("attr_1"), F.col(a2).alias("attr_2"))
    return shape(product_src, "product", "brand", "category").unionByName(
        shape(retailer_src, "retailer", "channel", "location"))


def key_map(keyed_dim: DataFrame, attrs: list[str], key_col: str) -> DataFrame:
    """One key per attribute combination: the largest key among rows sharing it."""
    return keyed_dim.groupBy(*attrs).agg(F.max(key_col).alias(key_col))


def null_safe_match(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition equating columns with nulls matching nulls."""
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def attach_key(facts: DataFrame, kmap: DataFrame, pairs: list[tuple[str, str]],
               key_col: str) -> DataFrame:
    """Left-join a key map onto facts by attributes, nulls matching nulls.

    The map has one row per attribute combination, so no fact multiplies.
    Spark plans the null-safe equality as an equi-join (hash or broadcast);
    adaptive execution splits a hot key's partition if one attribute
    combination carries a large share of the facts.
    """
    renamed = kmap.select(*[F.col(r).alias(f"_k_{r}") for _, r in pairs], key_col)
    renamed_pairs = [(lc, f"_k_{r}") for lc, r in pairs]
    joined = facts.join(renamed, null_safe_match(facts, renamed, renamed_pairs), "left")
    return joined.drop(*[r for _, r in renamed_pairs])


def rekey_facts(valid: DataFrame, product_map: DataFrame, retailer_map: DataFrame) -> DataFrame:
    """Swap each valid row's source product and retailer numbers for surrogate keys.

    Maps are (name, attr_1, attr_2, key); the row matches on its own triple.
    """
    with_product = attach_key(
        valid, product_map.withColumnRenamed("surrogate_key", "product_key"),
        [("product_name", "name"), ("brand", "attr_1"), ("category", "attr_2")], "product_key")
    return attach_key(
        with_product, retailer_map.withColumnRenamed("surrogate_key", "retailer_key"),
        [("retailer_name", "name"), ("channel", "attr_1"), ("location", "attr_2")], "retailer_key")


def fact_surrogate_keys(valid: DataFrame, order_col: str = "row_seq",
                        stored: bool = False) -> DataFrame:
    """Number valid rows 1..N in landing order as sale_key."""
    return number_rows(valid, [order_col], "sale_key", stored=stored)


def build_star(valid: DataFrame, stored: bool = True) -> dict[str, DataFrame]:
    """The four published tables with surrogate keys, from the valid rows; facts keep their row_seq.

    `valid` should be stored (written or checkpointed) by the caller, as all
    four outputs read it; `stored=False` checkpoints it here.
    """
    if not stored:
        valid = materialize(valid)
    products = store_small(surrogate_keys(build_product_dim(valid), "product_key"))
    retailers = store_small(surrogate_keys(build_retailer_dim(valid), "retailer_key"))
    pmap = key_map(products.select("product_key", "name", F.col("brand").alias("attr_1"),
                                   F.col("category").alias("attr_2")),
                   ["name", "attr_1", "attr_2"], "product_key")
    rmap = key_map(retailers.select("retailer_key", "name", F.col("channel").alias("attr_1"),
                                    F.col("location").alias("attr_2")),
                   ["name", "attr_1", "attr_2"], "retailer_key")
    facts = attach_key(valid, pmap, [("product_name", "name"), ("brand", "attr_1"),
                                     ("category", "attr_2")], "product_key")
    facts = attach_key(facts, rmap, [("retailer_name", "name"), ("channel", "attr_1"),
                                     ("location", "attr_2")], "retailer_key")
    # Numbered last, so that no texts are sorted; each valid row is one fact.
    facts = number_rows(facts.select("row_seq", "product_key", "retailer_key", "sale_date", "quantity", "price"),
                        ["row_seq"], "sale_key", keys=valid.select("row_seq"))
    return {
        "product_dim": products.select("product_key", "name", "brand", "category"),
        "retailer_dim": retailers.select("retailer_key", "name", "channel", "location"),
        "date_dim": build_date_dim(valid),
        "sales_fact": facts.select("sale_key", "product_key", "retailer_key",
                                   "sale_date", "quantity", "price", "row_seq"),
    }
