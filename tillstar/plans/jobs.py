"""Runnable jobs: each takes a session and the data folder and returns a DataFrame.

The data folder holds the landed feed (`sales_feed`), raw CSV upload lines
(`feed_lines`) and the published star tables, one Parquet dataset each.
Jobs that write (loads, quarantine, streams) write under the session's
shared checkpoint folder and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators import checks, cleaning, merge, star, totals
from tillstar.operators.components import identity_clusters
from tillstar.plans import estimates, feed_reports, history, load, repair, reports, withdrawal
from tillstar.schemas import STAR_TABLES
from tillstar.session import fresh_subdir, materialize
from tillstar.sources import csv_lines
from tillstar.sources.tables import read_feed, read_star, read_table, table_path
from tillstar.sources.warehouse import Warehouse, create_star_tables, new_batch_id

#: Merges into which the feed's landing files are dealt.
MERGE_BATCHES = 3


def _valid(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    return cleaning.valid_rows(read_feed(spark, data_dir), carry)


def _valid_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows computed once, for jobs that read them several times."""
    return materialize(_valid(spark, data_dir))


# ---- column rules over every feed row ------------------------------------

def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price text and the decimal unit price the price rule gives."""
    feed = read_feed(spark, data_dir)
    return feed.select("row_seq", F.col("price").alias("price_raw"),
                       cleaning.clean_price(F.col("price")).alias("price"))


def parse_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sale date text and the parsed date (null when unreadable)."""
    feed = read_feed(spark, data_dir)
    return feed.select("row_seq", F.col("sale_date").alias("sale_date_raw"),
                       cleaning.parse_sale_date(F.col("sale_date")).alias("sale_date"))


def cast_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quantity text and the integer quantity (null unless a whole 32-bit number)."""
    feed = read_feed(spark, data_dir)
    return feed.select("row_seq", F.col("quantity").alias("quantity_raw"),
                       cleaning.cast_quantity(F.col("quantity")).alias("quantity"))


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row with its columns cleaned."""
    return cleaning.clean_columns(read_feed(spark, data_dir)).select(*cleaning.CLEAN_COLUMNS)


# ---- load stages -----------------------------------------------------------

def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copies of the well-formed feed records."""
    return cleaning.dedup_rows(read_feed(spark, data_dir))


def filter_valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated rows whose three IDs are plain digit strings."""
    return cleaning.filter_valid_ids(cleaning.dedup_rows(read_feed(spark, data_dir)))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stage of the load."""
    return cleaning.clean_sales(read_feed(spark, data_dir))


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows: clean stage, then validation."""
    return _valid(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused feed rows with their reason, written to a quarantine table."""
    path = fresh_subdir(spark, "quarantine")
    cleaning.rejected_rows(read_feed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---- star schema with source keys ---------------------------------------------

def build_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_product_dim(_valid(spark, data_dir))


def build_retailer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_retailer_dim(_valid(spark, data_dir))


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_date_dim(_valid(spark, data_dir))


def sales_fact_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_fact_source(_valid(spark, data_dir))


def star_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four source-keyed outputs, from one materialised input."""
    path = fresh_subdir(spark, "valid_rows")
    _valid(spark, data_dir).write.parquet(path)
    valid = spark.read.parquet(path)
    outputs = {
        "product_dim": star.build_product_dim(valid),
        "retailer_dim": star.build_retailer_dim(valid),
        "date_dim": star.build_date_dim(valid),
        "sales_fact": star.build_fact_source(valid),
    }
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in outputs.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dim_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim_surrogate_keys(_valid_once(spark, data_dir))


def _dim_surrogate_keys(valid: DataFrame) -> DataFrame:
    return star.dim_surrogate_keys(star.build_product_dim(valid), star.build_retailer_dim(valid))


def _dim_key_map(valid: DataFrame) -> DataFrame:
    return _dim_surrogate_keys(valid).groupBy("dimension", "name", "attr_1", "attr_2").agg(
        F.max("surrogate_key").alias("surrogate_key"))


def dim_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dim_key_map(_valid_once(spark, data_dir))


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_surrogate_keys(_valid(spark, data_dir).select("row_seq"))


def rekey_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = _valid_once(spark, data_dir)
    kmap = _dim_key_map(valid)
    pmap = kmap.where(F.col("dimension") == "product").drop("dimension")
    rmap = kmap.where(F.col("dimension") == "retailer").drop("dimension")
    return star.rekey_facts(valid, pmap, rmap).select("row_seq", "product_key", "retailer_key")


# ---- reports over the published warehouse -------------------------------------

def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_star(spark, data_dir)


def join_fact_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.join_fact_product(s["sales_fact"], s["product_dim"])


def join_fact_date_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.join_fact_date_retailer(s["sales_fact"], s["date_dim"], s["retailer_dim"])


def join_fact_product_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.join_fact_product_retailer(s["sales_fact"], s["product_dim"], s["retailer_dim"])


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.sales_by_product(s["sales_fact"], s["product_dim"])


def sales_by_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.sales_by_month_channel(s["sales_fact"], s["date_dim"], s["retailer_dim"])


def top_product_by_retailer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.top_product_by_retailer_category(s["sales_fact"], s["product_dim"], s["retailer_dim"])


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.rank_in_group(s["sales_fact"], s["product_dim"], s["retailer_dim"])


def revenue_by_year_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.revenue_by_year_month_channel(s["sales_fact"], s["date_dim"], s["retailer_dim"])


def revenue_by_quarter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.revenue_by_quarter_category(s["sales_fact"], s["date_dim"], s["product_dim"])


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.revenue_by_weekday(s["sales_fact"], s["date_dim"])


def running_revenue_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_revenue_by_retailer(read_table(spark, data_dir, "sales_fact"))


def top_products_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.top_products_overall(s["sales_fact"], s["product_dim"])


def product_share_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.product_share_in_category(s["sales_fact"], s["product_dim"])


def month_over_month_growth_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.month_over_month_growth_by_channel(s["sales_fact"], s["date_dim"], s["retailer_dim"])


def channel_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.channel_share_by_month(s["sales_fact"], s["date_dim"], s["retailer_dim"])


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.revenue_by_location(s["sales_fact"], s["retailer_dim"])


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(read_table(spark, data_dir, "sales_fact"))


def retailer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.retailer_revenue_ranking(s["sales_fact"], s["retailer_dim"])


def retailer_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.retailer_channel_mix(s["sales_fact"], s["retailer_dim"])


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return reports.unsold_products(s["product_dim"], s["sales_fact"])


def missing_sale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_sale_days(read_table(spark, data_dir, "date_dim"))


# ---- integrity checks ---------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_star(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_primary_key(_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_star(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_lengths(_star(spark, data_dir))


def check_date_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_date_attributes(read_table(spark, data_dir, "date_dim"))


# ---- reports from the feed -------------------------------------------------------------

def feed_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_sales_by_product(_valid(spark, data_dir))


def feed_sales_by_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_sales_by_month_channel(_valid(spark, data_dir))


def feed_top_product_by_retailer_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_top_product_by_retailer_category(_valid(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.product_price_history(_valid(spark, data_dir))


def currency_text_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.currency_text_prices(read_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.late_arrivals(_valid(spark, data_dir, ["src_file", "loaded_at"]))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.reject_reason_summary(read_feed(spark, data_dir))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.feed_quality_profile(read_feed(spark, data_dir))


def source_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.source_file_reconciliation(read_feed(spark, data_dir))


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.duplicate_sale_ids(_valid(spark, data_dir))


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.product_spelling_variants(_valid(spark, data_dir))


def retailer_attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.retailer_attribute_variants(_valid(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows priced far from their product's usual price, with the price as typed."""
    found = feed_reports.price_outliers(_valid_once(spark, data_dir))
    typed = read_feed(spark, data_dir).select("row_seq", F.col("price").alias("price_raw"))
    return found.join(typed, "row_seq").select("row_seq", "product_id", "price", "price_raw", "median_price")


def retailer_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.retailer_dim_history(_valid(spark, data_dir))


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.late_sales_restatement(_valid(spark, data_dir, ["loaded_at"]))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.category_price_index(_valid_once(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_reports.load_reconciliation(_valid(spark, data_dir),
                                            read_table(spark, data_dir, "sales_fact"))


# ---- estimates and identity ----------------------------------------------------------

def approx_distinct_products_by_retailer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_products_by_retailer_month(_valid(spark, data_dir))


def price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.price_quantiles_by_category(_valid(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_products(_valid(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters(_valid(spark, data_dir), "product_id", "product_name")


def retailer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_clusters(_valid(spark, data_dir), "retailer_id", "retailer_name")


# ---- merges into the published warehouse ---------------------------------------------

def product_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.product_dim_upsert(read_table(spark, data_dir, "product_dim"), _valid(spark, data_dir))


def retailer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.retailer_dim_upsert(read_table(spark, data_dir, "retailer_dim"),
                                     _valid(spark, data_dir))


def insert_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date rows the published calendar lacks, appended to it in a warehouse of their own."""
    wh, batch = _published(spark, data_dir), new_batch_id()
    base = wh.latest()
    added = merge.insert_missing_dates(wh.read("date_dim", base), _valid(spark, data_dir))
    wh.write_batch({"date_dim": added}, batch)
    wh.publish(base.adding(batch, ["date_dim"]), "missing dates")
    return wh.read_batch("date_dim", batch)


def _published(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse over the data folder's star tables, which stay where they are."""
    wh = Warehouse(spark, fresh_subdir(spark, "warehouse"))
    wh.adopt({t: table_path(data_dir, t) for t in STAR_TABLES})
    return wh


def warehouse_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a warehouse over the published tables; the new facts."""
    wh = _published(spark, data_dir)
    added = load.merge_feed(spark, wh, read_feed(spark, data_dir))
    return added["sales_fact"]


def warehouse_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the published facts of 2022 by the feed's sales of that year; all facts afterwards."""
    wh = _published(spark, data_dir)
    load.reload_period(spark, wh, read_feed(spark, data_dir), dt.date(2022, 1, 1), dt.date(2023, 1, 1))
    return wh.read("sales_fact")


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a warehouse over the published tables; its facts afterwards."""
    wh = _published(spark, data_dir)
    repair.repair(wh)
    return wh.read("sales_fact")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then judge its refused rows again without the rule that sale numbers are digits."""
    feed = read_feed(spark, data_dir)
    wh = load.full_refresh(spark, feed, fresh_subdir(spark, "warehouse"))
    return repair.replay_quarantine(wh, feed, ["product_id", "retailer_id"])


def landing_file_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then withdraw the files that landed rows on the first day of a month; the facts that stay."""
    feed = read_feed(spark, data_dir)
    wh = load.full_refresh(spark, feed, fresh_subdir(spark, "warehouse"))
    withdrawal.withdraw_files(wh, feed, feed.where(F.dayofmonth("loaded_at") == 1))
    return wh.read("sales_fact")


def warehouse_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's sales from 2023 on, then take over earlier facts from the published tables; the facts added."""
    start = dt.date(2023, 1, 1)
    wh = load.full_refresh(spark, read_feed(spark, data_dir), fresh_subdir(spark, "warehouse"), since=start)
    return history.import_history(wh, read_star(spark, data_dir), start, "published tables")


def report_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store report totals for the published tables, merge the feed file by file group, and read the totals."""
    wh, feed = _published(spark, data_dir), read_feed(spark, data_dir)
    load.store_report_totals(wh)
    # One row per landing file: a window over the file list is small.
    files = feed.groupBy("src_file").agg(F.min("row_seq").alias("first")).select(
        "src_file", F.ntile(MERGE_BATCHES).over(Window.orderBy("first")).alias("batch"))
    files = materialize(files)
    for batch in range(1, MERGE_BATCHES + 1):
        load.merge_feed(spark, wh, feed.join(files.where(F.col("batch") == batch).select("src_file"), "src_file"))
    return totals.read_totals(wh.read("report_totals"))


# ---- full loads and the warehouse -------------------------------------------------------

def sales_load_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into a fresh warehouse; the published facts."""
    wh = load.full_refresh(spark, read_feed(spark, data_dir), fresh_subdir(spark, "warehouse"))
    return wh.read("sales_fact")


def csv_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV uploads into a fresh warehouse; the published facts."""
    lines = read_table(spark, data_dir, "feed_lines")
    wh = load.csv_refresh(spark, lines, fresh_subdir(spark, "warehouse"))
    return wh.read("sales_fact")


def star_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts of the latest finished publication."""
    return _published(spark, data_dir).read("sales_fact")


def star_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the namespace and the four tables over the data folder's tables."""
    return create_star_tables(
        spark, f"retail_star_{crc32(data_dir.rstrip('/').encode()):08x}",  # one namespace per data folder
        {t: table_path(data_dir, t) for t in STAR_TABLES})


def jdbc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star tables from the feed and publish them over JDBC."""
    from tillstar.sources import jdbc
    wh = load.full_refresh(spark, read_feed(spark, data_dir), fresh_subdir(spark, "warehouse"))
    return jdbc.publish(spark, wh.read_all(), jdbc.settings_from_env())


# ---- CSV uploads ---------------------------------------------------------------------

def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.header_check(read_table(spark, data_dir, "feed_lines")).drop("_names")


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.malformed_records(read_table(spark, data_dir, "feed_lines"))


def csv_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records written to a landing table, quarantined ones to another."""
    lines = read_table(spark, data_dir, "feed_lines")
    base = fresh_subdir(spark, "csv_landing")
    good, malformed = csv_lines.parse(lines)
    malformed.write.parquet(f"{base}/quarantine")
    good.write.parquet(f"{base}/records")
    return spark.read.parquet(f"{base}/records")


# ---- models -------------------------------------------------------------------------

def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records (well-formed, first copies) with blank categories predicted."""
    from tillstar.plans.imputation import impute_categories
    return impute_categories(materialize(cleaning.first_copies(read_feed(spark, data_dir))))


def retailer_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated revenue of the months that retailers failed to report."""
    from tillstar.plans import month_gaps
    return month_gaps.retailer_month_gaps(read_table(spark, data_dir, "retailer_months"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve months of revenue per channel after the warehouse's last month."""
    from tillstar.plans.forecast import forecast_monthly_revenue
    s = _star(spark, data_dir)
    monthly = reports.revenue_by_year_month_channel(s["sales_fact"], s["date_dim"], s["retailer_dim"])
    return forecast_monthly_revenue(monthly)
