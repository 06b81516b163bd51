"""Reports computed straight from the raw feed.

They read the valid rows (the output of validation) or the raw records, and
answer data-quality questions: what was rejected and why, what repeats, how
text varies, and what the load would publish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import price_marker
from tillstar.operators.cleaning import feed_outcomes, rejected_rows
from tillstar.plans.reports import revenue, top_per_group
from tillstar.schemas import FEED_DATA_COLUMNS, REVENUE_TYPE


def feed_sales_by_product(valid: DataFrame) -> DataFrame:
    """Revenue per product name, as the product report gives after a full load."""
    return (valid.groupBy(F.col("product_name").alias("name"))
            .agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales")))


def feed_sales_by_month_channel(valid: DataFrame) -> DataFrame:
    """Revenue and units per month of the year and channel."""
    return (valid.groupBy(F.month("sale_date").alias("month"), "channel")
            .agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("channel")))


def feed_top_product_by_retailer_category(valid: DataFrame) -> DataFrame:
    """Each retailer name's top product per category, ties kept."""
    totals = valid.groupBy("retailer_name", "category", "product_name").agg(
        F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"))
    return top_per_group(totals)


def revenue_by_year_month_channel(valid: DataFrame) -> DataFrame:
    """Revenue and units per (year, month, channel) of valid rows."""
    return valid.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                         "channel").agg(
        F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"))


def product_price_history(valid: DataFrame) -> DataFrame:
    """Each (product number, unit price) with the dates it was first and last seen."""
    return valid.groupBy("product_id", "price").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def currency_text_prices(feed: DataFrame) -> DataFrame:
    """Feed rows per non-numeric price text ('USD', '$', 'N/A', ...)."""
    marked = feed.where(F.col("price").isNotNull()).select(price_marker(F.col("price")).alias("marker"))
    return marked.where(F.col("marker") != "").groupBy("marker").agg(F.count(F.lit(1)).alias("rows"))


def late_arrivals(valid: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Valid sales that landed more than `threshold_days` after the sale day.

    `valid` must carry src_file and loaded_at of each row.
    """
    days_late = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    return (valid.select("row_seq", "src_file", "sale_date", "loaded_at",
                         days_late.cast("int").alias("days_late"))
            .where(F.col("days_late") > threshold_days))


def reject_reason_summary(feed: DataFrame) -> DataFrame:
    """Rejected rows per landing file and reason."""
    return rejected_rows(feed, ["src_file"]).groupBy("src_file", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))


def source_file_reconciliation(feed: DataFrame) -> DataFrame:
    """Per landing file: raw rows = valid + rejected + later copies."""
    return feed_outcomes(feed, "src_file")


def feed_quality_profile(feed: DataFrame) -> DataFrame:
    """Nulls, empty texts, blank texts and distinct values of each raw column.

    The columns are unpivoted into (column, value) pairs and counted per
    distinct pair first, so frequent values are combined map-side.
    """
    pairs = feed.select(*FEED_DATA_COLUMNS).unpivot(
        [], FEED_DATA_COLUMNS, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when(v.rlike(r"(?U)\A\s+\z"), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count(v).alias("distinct_values"))
    # Columns of an empty feed have no pairs but still get their row.
    names = feed.sparkSession.createDataFrame([(c,) for c in FEED_DATA_COLUMNS], "column_name string")
    return names.join(profile, "column_name", "left").fillna(0)


def duplicate_sale_ids(valid: DataFrame) -> DataFrame:
    """Source sale numbers found on two or more valid rows."""
    return (valid.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_seq").alias("first_seq"),
        F.max("row_seq").alias("last_seq"))
        .where(F.col("rows") >= 2))


def product_spelling_variants(valid: DataFrame) -> DataFrame:
    """Product numbers with more than one (name, brand, category)."""
    triples = valid.select("product_id", "product_name", "brand", "category").distinct()
    return (triples.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_set("product_name")).alias("names"))
        .where(F.col("variants") > 1))


def retailer_attribute_variants(valid: DataFrame) -> DataFrame:
    """Retailer numbers with more than one (name, channel, location)."""
    triples = valid.select("retailer_id", "retailer_name", "channel", "location").distinct()
    return (triples.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_set("channel")).alias("channels"))
        .where(F.col("variants") > 1))


def lower_median_by(valid: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per key combination.

    Values are first counted per (key, value), so the window that accumulates
    counts holds one row per distinct value of a key, not one per row: a key
    on a large share of the rows does not overload a task.
    """
    counts = valid.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    cum = counts.select(*keys, value, F.sum("_n").over(w_cum).alias("_cum"),
                        F.sum("_n").over(w_all).alias("_total"))
    return (cum.where(F.col("_cum") >= F.ceil(F.col("_total") / 2))
            .groupBy(*keys).agg(F.min(value).alias("median_" + value)))


def price_outliers(valid: DataFrame, factor: int = 10) -> DataFrame:
    """Valid rows priced above `factor` times, or below 1/`factor` of, the
    product's lower median price."""
    medians = lower_median_by(valid, ["product_id"], "price")
    joined = valid.join(medians, "product_id")
    m, p = F.col("median_price"), F.col("price")
    return (joined.where((p > m * factor) | (p * factor < m))
            .select("row_seq", "product_id", "price", "median_price"))


def late_sales_restatement(valid: DataFrame) -> DataFrame:
    """How each sale month's revenue grew with the months in which its sales landed.

    months_late is 0 for sales that landed in their own month, and negative for
    sales dated after they landed. `valid` must carry loaded_at.
    """
    late = (F.year("loaded_at") - F.year("sale_date")) * 12 + F.month("loaded_at") - F.month("sale_date")
    added = valid.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                          late.alias("months_late")).agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("added_sales"))
    month = Window.partitionBy("year", "month")  # one row per landing month
    known = F.sum("added_sales").over(month.orderBy("months_late")).cast(REVENUE_TYPE)
    return added.withColumn("known_sales", known).withColumn(
        "known_share", F.col("known_sales").cast("double") / F.sum("added_sales").over(month).cast("double"))


def category_price_index(valid: DataFrame) -> DataFrame:
    """Yearly price index per category (Fisher's) over the products sold in this year and the one before.

    A product's price in a year is its lower median; quantities of both years
    weigh it, so a change in what was sold does not pass for a change in price.
    """
    item = ["category", "product_id", "year"]
    sales = valid.withColumn("year", F.year("sale_date"))
    yearly = lower_median_by(sales, item, "price").join(sales.groupBy(*item).agg(F.sum("quantity").alias("q")), item)
    history = Window.partitionBy("category", "product_id").orderBy("year")  # one row per year
    pairs = yearly.select("category", "year", F.col("median_price").alias("p"), "q", *[
        F.lag(c).over(history).alias(f"last_{name}") for c, name in (("year", "year"), ("median_price", "p"), ("q", "q"))])

    def ratio(quantity: str) -> Column:
        now, before = (F.sum(F.col(p) * F.col(quantity)).cast("double") for p in ("p", "last_p"))
        return now / before
    return pairs.where("last_year = year - 1").groupBy("category", "year").agg(
        F.count(F.lit(1)).alias("items"), F.sqrt(ratio("last_q") * ratio("q")).alias("price_index"))


def load_reconciliation(valid: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly revenue of the valid feed rows against the published facts."""
    zero = F.lit(0).cast(REVENUE_TYPE)

    def monthly(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("sale_date").isNotNull())
                .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
                .agg(F.coalesce(F.sum(revenue()), zero).cast(REVENUE_TYPE).alias(name)))

    joined = monthly(valid, "feed_sales").join(monthly(fact, "warehouse_sales"),
                                               ["year", "month"], "full")
    feed_sales = F.coalesce("feed_sales", zero)
    wh_sales = F.coalesce("warehouse_sales", zero)
    return joined.select("year", "month", feed_sales.alias("feed_sales"),
                         wh_sales.alias("warehouse_sales"),
                         (feed_sales - wh_sales).cast(REVENUE_TYPE).alias("difference"))


def retailer_dim_history(valid: DataFrame) -> DataFrame:
    """Retailers with periods of validity: what each was called, and where it sold, on any day.

    On a day with several sales the one that landed last counts. A version ends
    where the next sale day has other attributes, not on days without sales.
    """
    names = ["name", "channel", "location"]
    last = F.max(F.struct("row_seq", F.col("retailer_name").alias("name"), "channel", "location"))
    days = valid.groupBy("retailer_id", "sale_date").agg(last.alias("_last"), F.count("*").alias("sales"))
    order = Window.partitionBy("retailer_id").orderBy("sale_date")  # one row per sale day
    attributes = F.struct(*[F.col(f"_last.{c}") for c in names])
    begins = ~F.lag(attributes).over(order).eqNullSafe(attributes)
    versions = (days.select("retailer_id", "sale_date", "sales", attributes.alias("_now"), begins.alias("_begins"))
                .withColumn("_version", F.sum(F.col("_begins").cast("int")).over(order))
                .groupBy("retailer_id", "_version").agg(F.min("sale_date").alias("valid_from"),
                                                        F.first("_now").alias("_now"), F.sum("sales").alias("sales")))
    following = F.lead("valid_from").over(Window.partitionBy("retailer_id").orderBy("valid_from"))
    return versions.select("retailer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "_now.*", "sales")
