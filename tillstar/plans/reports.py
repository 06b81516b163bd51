"""Reports over the published star warehouse.

Joins are inner on the keys: a fact with a null or unmatched key drops, and a
key repeated in a dimension joins each of its rows. Sums ignore null terms.

Each report first aggregates the facts by the keys it joins on. Spark combines
that aggregate map-side, so a key that carries a large share of the facts
(one best-selling product) is reduced before any shuffle, and the joins that
follow see one row per key instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.sequence import number_rows
from tillstar.schemas import REVENUE_TYPE


def revenue(price: str = "price", quantity: str = "quantity") -> Column:
    """Revenue of a sale: unit price times quantity, in decimal."""
    return F.col(price) * F.col(quantity)


def _sum_revenue(col: str = "_rev") -> Column:
    return F.sum(col).cast(REVENUE_TYPE)


def fact_totals(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination: revenue, units and fact count (pre-aggregation)."""
    return fact.groupBy(*keys).agg(
        F.sum(revenue()).cast(REVENUE_TYPE).alias("_rev"),
        F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_n"),
    )


def _dim(dim: DataFrame, key: str, cols: dict[str, str]) -> DataFrame:
    return dim.select(F.col(key), *[F.col(src).alias(dst) for dst, src in cols.items()])


def join_fact_product(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Facts with their product's name, brand and category (inner join on the key)."""
    return fact.join(product_dim.select("product_key", F.col("name").alias("product_name"),
                                        "brand", "category"), "product_key")


def join_fact_date_retailer(fact: DataFrame, date_dim: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Facts with their calendar row and retailer (inner joins on the keys)."""
    return (fact.join(date_dim, "sale_date")
            .join(retailer_dim.select("retailer_key", F.col("name").alias("retailer_name"),
                                      "channel", "location"), "retailer_key"))


def join_fact_product_retailer(fact: DataFrame, product_dim: DataFrame,
                               retailer_dim: DataFrame) -> DataFrame:
    """Facts with product and retailer attributes; both names kept apart."""
    return join_fact_product(fact, product_dim).join(
        retailer_dim.select("retailer_key", F.col("name").alias("retailer_name"),
                            "channel", "location"), "retailer_key")


def sales_by_product(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Revenue per product name, highest first (null totals first)."""
    totals = fact_totals(fact, ["product_key"])
    joined = totals.join(_dim(product_dim, "product_key", {"name": "name"}), "product_key")
    return (joined.groupBy("name").agg(_sum_revenue().alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales")))


def sales_by_month_channel(fact: DataFrame, date_dim: DataFrame,
                           retailer_dim: DataFrame) -> DataFrame:
    """Revenue and units per month of the year (years merged) and channel."""
    return _by_period_channel(fact, date_dim, retailer_dim, with_year=False)


def revenue_by_year_month_channel(fact: DataFrame, date_dim: DataFrame,
                                  retailer_dim: DataFrame) -> DataFrame:
    """Revenue and units per calendar month (years apart) and channel."""
    return _by_period_channel(fact, date_dim, retailer_dim, with_year=True)


def _by_period_channel(fact, date_dim, retailer_dim, with_year: bool) -> DataFrame:
    totals = fact_totals(fact, ["sale_date", "retailer_key"])
    dates = date_dim.select("sale_date")
    retailers = _dim(retailer_dim, "retailer_key", {"channel": "channel"})
    joined = totals.join(dates, "sale_date").join(retailers, "retailer_key")
    period = ([F.year("sale_date").alias("year")] if with_year else []) + \
        [F.month("sale_date").alias("month")]
    grouped = joined.groupBy(*period, "channel").agg(
        _sum_revenue().alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"))
    order = (["year"] if with_year else []) + ["month", "channel"]
    return grouped.orderBy(*[F.asc_nulls_last(c) for c in order])


def product_revenue_by_retailer_category(fact: DataFrame, product_dim: DataFrame,
                                         retailer_dim: DataFrame) -> DataFrame:
    """Revenue per (retailer name, category, product name)."""
    totals = fact_totals(fact, ["product_key", "retailer_key"])
    products = _dim(product_dim, "product_key", {"category": "category", "product_name": "name"})
    retailers = _dim(retailer_dim, "retailer_key", {"retailer_name": "name"})
    joined = totals.join(products, "product_key").join(retailers, "retailer_key")
    return joined.groupBy("retailer_name", "category", "product_name").agg(
        _sum_revenue().alias("total_sales"))


def rank_by_revenue(totals: DataFrame, partition: list[str]) -> Column:
    """1 + the number of groups with a higher total; a null total ranks highest."""
    w = Window.partitionBy(*partition).orderBy(F.desc_nulls_first("total_sales"))
    return F.rank().over(w).cast("int")


def rank_in_group(fact: DataFrame, product_dim: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Every product ranked by revenue within each retailer name and category."""
    totals = product_revenue_by_retailer_category(fact, product_dim, retailer_dim)
    return totals.withColumn("sales_rank", rank_by_revenue(totals, ["retailer_name", "category"]))


def top_product_by_retailer_category(fact: DataFrame, product_dim: DataFrame,
                                     retailer_dim: DataFrame) -> DataFrame:
    """Each retailer name's best-selling product per category, ties kept."""
    return top_per_group(product_revenue_by_retailer_category(fact, product_dim, retailer_dim))


def top_per_group(totals: DataFrame) -> DataFrame:
    """Keep rows whose total is the highest of their (retailer_name, category)."""
    ranked = totals.withColumn("_rank", rank_by_revenue(totals, ["retailer_name", "category"]))
    return (ranked.where(F.col("_rank") == 1).drop("_rank")
            .orderBy(*[F.asc_nulls_last(c) for c in ("retailer_name", "category", "product_name")]))


def retailer_revenue_ranking(fact: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Retailer names ranked by total revenue, ties sharing a rank."""
    totals = fact_totals(fact, ["retailer_key"])
    joined = totals.join(_dim(retailer_dim, "retailer_key", {"retailer_name": "name"}), "retailer_key")
    by_name = joined.groupBy("retailer_name").agg(_sum_revenue().alias("total_sales"))
    return rank_descending(by_name, "total_sales", "sales_rank")


def retailer_channel_mix(fact: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Each retailer name's revenue by channel, its share, and how many channels the name has.

    A name with several channels is merged by the reports that group by name.
    """
    totals = fact_totals(fact, ["retailer_key"])
    joined = totals.join(_dim(retailer_dim, "retailer_key", {"retailer_name": "name", "channel": "channel"}),
                         "retailer_key")
    by_channel = joined.groupBy("retailer_name", "channel").agg(_sum_revenue().alias("total_sales"))
    name = Window.partitionBy("retailer_name")  # one row per channel of the name
    return by_channel.select("*", _share(F.col("total_sales"), F.sum("total_sales").over(name)).alias("share"),
                             F.count(F.lit(1)).over(name).alias("channels"))


def rank_descending(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out` = 1 + the number of rows with a higher `value` (null highest).

    Rows are numbered in descending order with the bucketed numbering (no
    single-task window); a tie group's rank is its smallest number.
    """
    desc_key = F.coalesce(-F.col(value).cast("double"), F.lit(float("-inf")))
    keyed = df.withColumns({"_k": desc_key, "_neg": -F.col(value)})
    numbered = number_rows(keyed, ["_k", "_neg"], "_rn")
    firsts = numbered.groupBy("_neg").agg(F.min("_rn").alias(out))
    joined = numbered.join(firsts, numbered["_neg"].eqNullSafe(firsts["_neg"]))
    return joined.select(*[numbered[c] for c in df.columns], F.col(out).cast("int").alias(out))


def top_products_overall(fact: DataFrame, product_dim: DataFrame, top: int = 10) -> DataFrame:
    """The `top` product names by revenue; names tied at the cut are all kept.

    The cut is the `top`-th highest total, found by a distributed top-k
    (a limit after a sort); only names at or above it are ranked.
    """
    totals = sales_by_product(fact, product_dim).where(F.col("total_sales").isNotNull())
    cut = totals.orderBy(F.desc("total_sales")).limit(top).agg(F.min("total_sales")).scalar()
    kept = totals.where(F.col("total_sales") >= cut)
    ranked = kept.withColumn("sales_rank",
                             F.rank().over(Window.orderBy(F.desc("total_sales"))).cast("int"))
    return ranked.where(F.col("sales_rank") <= top)


def product_share_in_category(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Each product name's share of its category's revenue."""
    totals = fact_totals(fact, ["product_key"])
    joined = totals.join(_dim(product_dim, "product_key", {"category": "category", "name": "name"}),
                         "product_key")
    by_name = joined.groupBy("category", "name").agg(_sum_revenue().alias("total_sales"))
    return _with_share(by_name, ["category"])


def _with_share(totals: DataFrame, group: list[str]) -> DataFrame:
    """Add each row's share of its group's total (a grouped sum joined back,
    so a large group is summed map-side instead of sorted in one task)."""
    sums = totals.groupBy(*group).agg(F.sum("total_sales").alias("_group_total"))
    sums = sums.select(*[F.col(g).alias(f"_g_{g}") for g in group], "_group_total")
    cond = None
    for g in group:
        term = totals[g].eqNullSafe(sums[f"_g_{g}"])
        cond = term if cond is None else cond & term
    joined = totals.join(sums, cond)
    return joined.select(*[totals[c] for c in totals.columns],
                         _share(F.col("total_sales"), F.col("_group_total")).alias("share"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def channel_share_by_month(fact, date_dim, retailer_dim) -> DataFrame:
    """Each channel's share of every calendar month's revenue."""
    monthly = revenue_by_year_month_channel(fact, date_dim, retailer_dim).drop("total_quantity")
    return _with_share(monthly, ["year", "month"])


def month_over_month_growth_by_channel(fact, date_dim, retailer_dim) -> DataFrame:
    """Monthly revenue per channel with the previous calendar month's and the growth."""
    monthly = revenue_by_year_month_channel(fact, date_dim, retailer_dim).drop("total_quantity")
    month_index = F.col("year") * 12 + F.col("month") - 1
    cur = monthly.withColumn("_m", month_index)
    prev = cur.select(F.col("_m") + 1, "channel", "total_sales").toDF("_m", "_channel", "prev_sales")
    joined = cur.join(prev, (cur["_m"] == prev["_m"]) & cur["channel"].eqNullSafe(prev["_channel"]), "left")
    growth = F.when(F.col("prev_sales") != 0,
                    (F.col("total_sales") - F.col("prev_sales")).cast("double")
                    / F.col("prev_sales").cast("double"))
    return joined.select("year", "month", "channel", "total_sales", "prev_sales",
                         growth.alias("growth"))


def revenue_by_location(fact: DataFrame, retailer_dim: DataFrame) -> DataFrame:
    """Revenue and number of retailers with sales per channel and location."""
    totals = fact_totals(fact, ["retailer_key"])
    joined = totals.join(_dim(retailer_dim, "retailer_key",
                              {"channel": "channel", "location": "location"}), "retailer_key")
    return joined.groupBy("channel", "location").agg(
        _sum_revenue().alias("total_sales"),
        F.countDistinct("retailer_key").alias("retailers"))


def revenue_by_quarter_category(fact, date_dim, product_dim) -> DataFrame:
    """Revenue, units and sales per calendar quarter and product category."""
    totals = fact_totals(fact, ["sale_date", "product_key"])
    dates = _dim(date_dim, "sale_date", {"year": "year", "quarter": "quarter"})
    products = _dim(product_dim, "product_key", {"category": "category"})
    joined = totals.join(dates, "sale_date").join(products, "product_key")
    return joined.groupBy("year", "quarter", "category").agg(
        _sum_revenue().alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_n").cast("bigint").alias("sales"))


def revenue_by_weekday(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Revenue, units and sales per day of the week."""
    totals = fact_totals(fact, ["sale_date"])
    joined = totals.join(_dim(date_dim, "sale_date", {"day_of_week": "day_of_week"}), "sale_date")
    return joined.groupBy("day_of_week").agg(
        _sum_revenue().alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_n").cast("bigint").alias("sales"))


def running_revenue_by_retailer(fact: DataFrame) -> DataFrame:
    """Daily and running revenue per retailer key.

    The window is partitioned by retailer over daily totals, so a retailer's
    partition holds one row per day it sold, however many sales it had.
    """
    daily = (fact.where(F.col("retailer_key").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("retailer_key", "sale_date")
             .agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("daily_sales")))
    w = (Window.partitionBy("retailer_key").orderBy("sale_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_sales", F.sum("daily_sales").over(w).cast(REVENUE_TYPE))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Gap-free daily revenue and sale count; days without sales give zero.

    The calendar is generated from the first to the last sale date (a few
    thousand rows at most) and joined to the daily totals.
    """
    dated = fact.where(F.col("sale_date").isNotNull())
    daily = dated.groupBy("sale_date").agg(
        F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"),
        F.count(F.lit(1)).alias("sales"))
    span = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    out = days.join(daily, "sale_date", "left")
    return out.select(
        "sale_date",
        F.coalesce("total_sales", F.lit(0).cast(REVENUE_TYPE)).alias("total_sales"),
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"))


def unsold_products(product_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Product rows that no fact refers to."""
    sold = fact.where(F.col("product_key").isNotNull()).select("product_key").distinct()
    return product_dim.join(sold, "product_key", "left_anti")


def missing_sale_days(date_dim: DataFrame) -> DataFrame:
    """Days between the first and last calendar row that have no row."""
    span = date_dim.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("sale_date"))
    missing = days.join(date_dim.select("sale_date"), "sale_date", "left_anti")
    return missing.select("sale_date", F.date_format("sale_date", "EEEE").alias("day_of_week"))
