"""Each job against its plain-SQL statement, run by DuckDB on the same tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from tillstar.operators import checks_sql, cleaning_sql, star_sql
from tillstar.plans import feed_reports_sql, jobs, reports_sql

CASES = {
    "clean_price": cleaning_sql.CLEAN_PRICE_SQL,
    "parse_sale_date": cleaning_sql.PARSE_SALE_DATE_SQL,
    "cast_quantity": cleaning_sql.CAST_QUANTITY_SQL,
    "clean_columns": cleaning_sql.CLEAN_COLUMNS_SQL,
    "dedup_rows": cleaning_sql.DEDUP_ROWS_SQL,
    "filter_valid_ids": cleaning_sql.FILTER_VALID_IDS_SQL,
    "clean_sales": cleaning_sql.CLEAN_SALES_SQL,
    "validate_sales": cleaning_sql.VALIDATE_SALES_SQL,
    "rejected_rows": cleaning_sql.REJECTED_ROWS_SQL,
    "build_product_dim": star_sql.BUILD_PRODUCT_DIM_SQL,
    "build_retailer_dim": star_sql.BUILD_RETAILER_DIM_SQL,
    "build_date_dim": star_sql.BUILD_DATE_DIM_SQL,
    "sales_fact_source_keys": star_sql.SALES_FACT_SOURCE_KEYS_SQL,
    "star_split": star_sql.STAR_SPLIT_SQL,
    "dim_surrogate_keys": star_sql.DIM_SURROGATE_KEYS_SQL,
    "dim_key_map": star_sql.DIM_KEY_MAP_SQL,
    "fact_surrogate_keys": star_sql.FACT_SURROGATE_KEYS_SQL,
    "rekey_facts": star_sql.REKEY_FACTS_SQL,
    "sales_load_full_refresh": star_sql.SALES_LOAD_FULL_REFRESH_SQL,
    "product_dim_upsert": star_sql.PRODUCT_DIM_UPSERT_SQL,
    "retailer_dim_upsert": star_sql.RETAILER_DIM_UPSERT_SQL,
    "insert_missing_dates": star_sql.INSERT_MISSING_DATES_SQL,
    "warehouse_incremental_merge": star_sql.WAREHOUSE_INCREMENTAL_MERGE_SQL,
    "warehouse_year_reload": star_sql.YEAR_RELOAD_SQL,
    "warehouse_repair": star_sql.REPAIRED_FACTS_SQL,
    "quarantine_replay": star_sql.QUARANTINE_REPLAY_SQL,
    "landing_file_withdrawal": star_sql.FILE_WITHDRAWAL_SQL,
    "warehouse_history_import": star_sql.HISTORY_IMPORT_SQL,
    "report_totals_merge": star_sql.REPORT_TOTALS_SQL,
    "join_fact_product": reports_sql.JOIN_FACT_PRODUCT_SQL,
    "join_fact_date_retailer": reports_sql.JOIN_FACT_DATE_RETAILER_SQL,
    "join_fact_product_retailer": reports_sql.JOIN_FACT_PRODUCT_RETAILER_SQL,
    "sales_by_product": reports_sql.SALES_BY_PRODUCT_SQL,
    "sales_by_month_channel": reports_sql.SALES_BY_MONTH_CHANNEL_SQL,
    "top_product_by_retailer_category": reports_sql.TOP_PRODUCT_BY_RETAILER_CATEGORY_SQL,
    "rank_in_group": reports_sql.RANK_IN_GROUP_SQL,
    "revenue_by_year_month_channel": reports_sql.REVENUE_BY_YEAR_MONTH_CHANNEL_SQL,
    "revenue_by_quarter_category": reports_sql.REVENUE_BY_QUARTER_CATEGORY_SQL,
    "revenue_by_weekday": reports_sql.REVENUE_BY_WEEKDAY_SQL,
    "running_revenue_by_retailer": reports_sql.RUNNING_REVENUE_BY_RETAILER_SQL,
    "top_products_overall": reports_sql.TOP_PRODUCTS_OVERALL_SQL,
    "product_share_in_category": reports_sql.PRODUCT_SHARE_IN_CATEGORY_SQL,
    "month_over_month_growth_by_channel": reports_sql.MONTH_OVER_MONTH_GROWTH_BY_CHANNEL_SQL,
    "channel_share_by_month": reports_sql.CHANNEL_SHARE_BY_MONTH_SQL,
    "revenue_by_location": reports_sql.REVENUE_BY_LOCATION_SQL,
    "daily_revenue": reports_sql.DAILY_REVENUE_SQL,
    "retailer_revenue_ranking": reports_sql.RETAILER_REVENUE_RANKING_SQL,
    "unsold_products": reports_sql.UNSOLD_PRODUCTS_SQL,
    "missing_sale_days": reports_sql.MISSING_SALE_DAYS_SQL,
    "check_not_null": checks_sql.CHECK_NOT_NULL_SQL,
    "check_primary_key": checks_sql.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": checks_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_lengths": checks_sql.CHECK_LENGTHS_SQL,
    "check_date_attributes": checks_sql.CHECK_DATE_ATTRIBUTES_SQL,
    "feed_sales_by_product": feed_reports_sql.FEED_SALES_BY_PRODUCT_SQL,
    "feed_sales_by_month_channel": feed_reports_sql.FEED_SALES_BY_MONTH_CHANNEL_SQL,
    "feed_top_product_by_retailer_category": feed_reports_sql.FEED_TOP_PRODUCT_BY_RETAILER_CATEGORY_SQL,
    "product_price_history": feed_reports_sql.PRODUCT_PRICE_HISTORY_SQL,
    "currency_text_prices": feed_reports_sql.CURRENCY_TEXT_PRICES_SQL,
    "late_arrivals": feed_reports_sql.LATE_ARRIVALS_SQL,
    "reject_reason_summary": feed_reports_sql.REJECT_REASON_SUMMARY_SQL,
    "source_file_reconciliation": feed_reports_sql.SOURCE_FILE_RECONCILIATION_SQL,
    "feed_quality_profile": feed_reports_sql.FEED_QUALITY_PROFILE_SQL,
    "duplicate_sale_ids": feed_reports_sql.DUPLICATE_SALE_IDS_SQL,
    "product_spelling_variants": feed_reports_sql.PRODUCT_SPELLING_VARIANTS_SQL,
    "retailer_attribute_variants": feed_reports_sql.RETAILER_ATTRIBUTE_VARIANTS_SQL,
    "retailer_dim_history": feed_reports_sql.RETAILER_DIM_HISTORY_SQL,
    "price_outliers": feed_reports_sql.PRICE_OUTLIERS_SQL,
    "load_reconciliation": feed_reports_sql.LOAD_RECONCILIATION_SQL,
    "retailer_channel_mix": reports_sql.RETAILER_CHANNEL_MIX_SQL,
    "late_sales_restatement": feed_reports_sql.LATE_SALES_RESTATEMENT_SQL,
    "category_price_index": feed_reports_sql.CATEGORY_PRICE_INDEX_SQL,
    "approx_top_products": feed_reports_sql.APPROX_TOP_PRODUCTS_SQL,
}

TABLES = ["sales_feed", "feed_lines", "product_dim", "retailer_dim", "date_dim", "sales_fact"]
_Q = decimal.Decimal("0.000001")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return decimal.Decimal(v).quantize(_Q)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rel = duck.sql(CASES[name])
    assert df.columns == rel.columns
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert got == want
