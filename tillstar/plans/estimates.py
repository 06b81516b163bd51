"""Cheap estimates at scale: distinct counts, quantiles and heavy hitters.

Quantiles use Greenwald-Khanna summaries, whose state stays small however many
rows a group has. Distinct counts have very many groups of few rows each, where
a sketch per group would be larger than its rows, so they are counted in two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_by_retailer_month(valid: DataFrame) -> DataFrame:
    """Row counts and distinct products per retailer name and month.

    Rows are first counted per product, combined before the shuffle, so a busy
    month of a large retailer is spread over its products.
    """
    month = ["retailer_name", "year", "month"]
    per_product = valid.groupBy("retailer_name", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                                "product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_product.groupBy(*month).agg(F.sum("n").alias("rows"), F.count("product_id").alias("products"))


def price_quantiles_by_category(valid: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile unit price per category."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return valid.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_top_products(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying more than `share` of all units, with their units.

    Units are summed per product with map-side combining, which is exact and
    as cheap as a sketch here: the state is one number per product. The
    total is a scalar subquery, so nothing is collected to the driver.
    """
    units = valid.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    total = valid.select(F.sum("quantity")).scalar()
    return units.where(F.col("units") > total * F.lit(share))
