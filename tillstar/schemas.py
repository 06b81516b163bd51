"""Column names, table schemas and declared constraints of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve data columns of a raw feed record, in the order stores send them.
FEED_DATA_COLUMNS = [
    "sale_id", "product_id", "product_name", "brand", "category",
    "retailer_id", "retailer_name", "channel", "location",
    "quantity", "price", "sale_date",
]

# Landing metadata carried by every record of the landed feed table.
FEED_META_COLUMNS = ["row_seq", "src_file", "src_line", "loaded_at"]

# CSV header names of the twelve data columns, in the order above.
CSV_HEADER_NAMES = [
    "SaleID", "ProductID", "ProductName", "Brand", "Category",
    "RetailerID", "RetailerName", "Channel", "Location",
    "Quantity", "Price", "Date",
]

ID_COLUMNS = ["sale_id", "product_id", "retailer_id"]

PRICE_TYPE = T.DecimalType(18, 6)
REVENUE_TYPE = T.DecimalType(38, 6)

# Cleaned feed row: landing sequence plus the twelve cleaned data columns.
CLEAN_COLUMNS = ["row_seq"] + FEED_DATA_COLUMNS

PRODUCT_DIM = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
])

RETAILER_DIM = T.StructType([
    T.StructField("retailer_key", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("location", T.StringType()),
])

DATE_DIM = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("week_of_year", T.IntegerType()),
])

SALES_FACT = T.StructType([
    T.StructField("sale_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("retailer_key", T.LongType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", PRICE_TYPE),
])

STAR_SCHEMAS = {
    "product_dim": PRODUCT_DIM,
    "retailer_dim": RETAILER_DIM,
    "date_dim": DATE_DIM,
    "sales_fact": SALES_FACT,
}

_TEXT, _INT, _LONG = T.StringType(), T.IntegerType(), T.LongType()


def _table(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


# What the warehouse keeps beside the star tables.
WAREHOUSE_SCHEMAS = STAR_SCHEMAS | {
    # Refused feed records, each with the first reason that applies.
    "rejected_rows": _table(row_seq=_LONG, src_file=_TEXT, src_line=_INT, reason=_TEXT),
    # Landing files that loads have read.
    "merged_files": _table(src_file=_TEXT),
    # Landing files that were withdrawn, and that later merges and reloads pass over.
    "withdrawn_files": _table(src_file=_TEXT),
    # A hash of each record that loads have read and where its first copy landed, by month of sale ("none" without a date).
    # Loads keep the first copies themselves; only older warehouses hold stored hashes.
    "records": _table(row_seq=_LONG, record=_TEXT, sale_date=T.DateType(), sale_month=_TEXT),
    # Landing numbers of records that only withdrawn files delivered.
    "forgotten_records": _table(row_seq=_LONG),
    # Rows that a repair or an import took out or refused, and references that it emptied.
    "set_aside": _table(table_name=_TEXT, key_value=_TEXT, reason=_TEXT, row_json=_TEXT),
    "lost_references": _table(sale_key=_LONG, column_name=_TEXT, value=_TEXT),
    # Facts of other warehouses that imports have judged; refused ones have no sale_key.
    "imported_facts": _table(source=_TEXT, old_sale_key=_LONG, sale_key=_LONG),
    # Parts of the report totals, and facts that lack a dimension row so far.
    "report_totals": _table(report=_TEXT, product_name=_TEXT, month=_INT, channel=_TEXT, retailer_name=_TEXT,
                            category=_TEXT, facts=_LONG, sales=REVENUE_TYPE, sales_terms=_LONG,
                            quantity=_LONG, quantity_terms=_LONG),
    "waiting_facts": SALES_FACT,
}

# First copies of feed records, as loads keep them.
FIRST_COPIES = T.StructType([T.StructField(c, {"row_seq": _LONG, "quantity": _INT, "price": PRICE_TYPE,
                                               "sale_date": T.DateType()}.get(c, _TEXT)) for c in CLEAN_COLUMNS])

# Columns stored beside those that readers see: the landing number of a fact's feed row.
UNSEEN_COLUMNS = {"sales_fact": _table(row_seq=_LONG).fields}

# Dimensions first: facts refer to them.
STAR_TABLES = ["product_dim", "retailer_dim", "date_dim", "sales_fact"]

PRIMARY_KEYS = {
    "product_dim": "product_key",
    "retailer_dim": "retailer_key",
    "date_dim": "sale_date",
    "sales_fact": "sale_key",
}

# Columns that may not be null (besides the primary keys).
REQUIRED_COLUMNS = {
    "product_dim": ["name"],
    "retailer_dim": ["name"],
    "date_dim": ["sale_date", "day", "month", "year", "quarter", "day_of_week", "week_of_year"],
    "sales_fact": ["quantity", "price"],
}

# Declared maximum text lengths, in characters.
TEXT_LIMITS = {
    "product_dim": {"name": 255, "brand": 255, "category": 255},
    "retailer_dim": {"name": 255, "channel": 50, "location": 255},
    "date_dim": {"day_of_week": 9},
}

# Limits applied to feed text during validation, so every valid row fits the
# published columns.
FEED_TEXT_LIMITS = {
    "product_name": 255, "brand": 255, "category": 255,
    "retailer_name": 255, "channel": 50, "location": 255,
}

# Fact references: fact column -> (dimension table, dimension key).
FOREIGN_KEYS = {
    "product_key": ("product_dim", "product_key"),
    "retailer_key": ("retailer_dim", "retailer_key"),
    "sale_date": ("date_dim", "sale_date"),
}

# Rejection reasons, in the order they are tested.
REJECT_REASONS = [
    "malformed", "invalid_id", "invalid_quantity",
    "invalid_price", "invalid_date", "too_long",
]
