"""Take over the facts of an older warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.merge import (PRODUCT_ATTRS, RETAILER_ATTRS, insert_missing_dates, new_dimension_rows,
                                      next_keys)
from tillstar.operators.star import attach_key, key_map
from tillstar.plans.load import publish_added, stage
from tillstar.plans.repair import judged_rows, set_aside
from tillstar.sources.warehouse import Warehouse, new_batch_id

_DIMENSIONS = {"product_dim": ("product_key", PRODUCT_ATTRS), "retailer_dim": ("retailer_key", RETAILER_ATTRS)}


def import_history(wh: Warehouse, old: dict[str, DataFrame], before: dt.date, source: str) -> DataFrame:
    """Add the facts dated before `before` of another warehouse's star tables to `wh`.

    A fact is refused, and set aside with the reason, if it lacks a value or refers
    to a product or retailer that isn't on exactly one sound row. Dimension rows
    are matched by their attributes, nulls with nulls; what `wh` lacks is added
    before the facts, and existing rows never change. All is checked and published
    together; raises PublishError, publishing nothing, if a check finds violations.

    `source` names the other warehouse: facts that an earlier import from it has
    judged are passed over. Returns the added facts with their old_sale_key.
    """
    base, batch = wh.latest(), new_batch_id()
    star = wh.read_all(base)
    seen = wh.read("imported_facts", base).where(F.col("source") == source).select(F.col("old_sale_key").alias("sale_key"))
    facts = judged_rows(old["sales_fact"].where(F.col("sale_date") < F.lit(before)).join(seen, "sale_key", "left_anti"),
                        "sales_fact")
    sound = {}
    for dim, (key, _) in _DIMENSIONS.items():
        sound[dim] = stage(wh, judged_rows(old[dim], dim).where("fault is null").drop("fault"), batch, f"sound_{dim}")
        found = sound[dim].select(F.col(key).alias("_key"))
        facts = facts.join(found, F.col(key) == F.col("_key"), "left").withColumn("fault", F.coalesce(
            "fault", F.when(F.col(key).isNotNull() & F.col("_key").isNull(), F.lit(f"{key} has no sound row")))).drop("_key")
    facts = stage(wh, facts, batch, "judged_facts")
    taken = facts.where("fault is null").drop("fault").withColumnRenamed("sale_key", "old_sale_key")

    added, numbered = {}, next_keys(taken, "old_sale_key", "sale_key", star["sales_fact"])
    for dim, (key, attrs) in _DIMENSIONS.items():
        named = sound[dim].join(taken.select(key), key, "left_semi").select(
            F.col(key).alias("row_seq"), *(F.col(d).alias(f) for f, d in attrs))
        added[dim] = stage(wh, new_dimension_rows(star[dim], named, key, attrs), batch, f"new_{dim}")
        new_keys = key_map(star[dim].unionByName(added[dim]), [d for _, d in attrs], key)
        keys = attach_key(named, new_keys, attrs, key).select(F.col("row_seq").alias("_old"), F.col(key).alias("_new"))
        numbered = numbered.join(keys, F.col(key) == F.col("_old"), "left").withColumn(key, F.col("_new")).drop("_old", "_new")
    numbered = stage(wh, numbered.select("old_sale_key", "sale_key", "product_key", "retailer_key", "sale_date", "quantity",
                                         "price"), batch, "imported")
    if facts.isEmpty():
        return numbered
    judged = numbered.select("old_sale_key", "sale_key").unionByName(
        facts.where("fault is not null").select(F.col("sale_key").alias("old_sale_key")), allowMissingColumns=True)
    publish_added(wh, base, base, batch, added | {
        "date_dim": insert_missing_dates(star["date_dim"], taken), "sales_fact": numbered,
        "set_aside": set_aside(facts, "sales_fact"),
        "imported_facts": judged.withColumn("source", F.lit(source))}, f"import from {source}")
    return numbered
