"""The load's cleaning rules stated once more in plain SQL (DuckDB dialect).

The tests run these statements over the same tables and compare them with
the Spark jobs. `feed_sql` wraps a final SELECT in the common steps: cleaned
rows, first copies with their landing details, the judged first copies and
the valid rows.
"""

_KEPT = r"regexp_replace(price, '[^0-9.]', '', 'g')"
_DMY = r"'([0-9]{1,2}| [1-9])-([0-9]{1,2})-([0-9]{2})'"
_YY = r"CAST(regexp_extract(sale_date, '-([0-9]{2})$', 1) AS INTEGER)"

CLEAN_PRICE_EXPR = f"""CASE WHEN price IS NULL OR {_KEPT} = '' THEN CAST(0 AS DECIMAL(18,6))
     WHEN regexp_full_match({_KEPT}, '[0-9]*\\.?[0-9]*') AND regexp_matches({_KEPT}, '[0-9]')
     THEN TRY_CAST({_KEPT} AS DECIMAL(18,6)) END"""

PARSE_DATE_EXPR = f"""CASE WHEN regexp_full_match(sale_date, {_DMY})
     THEN TRY_CAST(printf('%04d-%02d-%02d',
            CASE WHEN {_YY} < 69 THEN 2000 ELSE 1900 END + {_YY},
            CAST(regexp_extract(sale_date, '-([0-9]{{1,2}})-', 1) AS INTEGER),
            CAST(trim(regexp_extract(sale_date, '^([0-9]{{1,2}}| [1-9])-', 1)) AS INTEGER)) AS DATE)
     WHEN regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(sale_date AS DATE) END"""

CAST_QUANTITY_EXPR = r"""CASE WHEN regexp_full_match(quantity, '\s*[+-]?[0-9]+\s*')
     THEN TRY_CAST(regexp_extract(quantity, '[+-]?[0-9]+', 0) AS INTEGER) END"""

_DATA = ("sale_id, product_id, product_name, brand, category, retailer_id, retailer_name, "
         "channel, location, quantity, price, sale_date")

_MALFORMED = " OR ".join(f"{c} IS NULL" for c in _DATA.split(", "))

_IDS_OK = " AND ".join(f"coalesce(regexp_full_match({c}, '[0-9]+'), false)"
                       for c in ("sale_id", "product_id", "retailer_id"))

_TOO_LONG = " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in (
    ("product_name", 255), ("brand", 255), ("category", 255), ("retailer_name", 255),
    ("channel", 50), ("location", 255)))

FEED_STEPS = f"""cleaned AS (
  SELECT row_seq, src_file, src_line, loaded_at, price AS price_raw,
         sale_id, product_id, product_name, brand, category, retailer_id, retailer_name, channel,
         NULLIF(location, '') AS location,
         {CAST_QUANTITY_EXPR} AS quantity,
         {CLEAN_PRICE_EXPR} AS price,
         {PARSE_DATE_EXPR} AS sale_date,
         ({_MALFORMED}) AS malformed
  FROM sales_feed),
firsts AS (
  SELECT min(row_seq) AS row_seq, arg_min(src_file, row_seq) AS src_file,
         arg_min(src_line, row_seq) AS src_line, arg_min(loaded_at, row_seq) AS loaded_at,
         arg_min(price_raw, row_seq) AS price_raw, {_DATA}
  FROM cleaned WHERE NOT malformed
  GROUP BY {_DATA}),
judged AS (
  SELECT *, CASE WHEN NOT ({_IDS_OK}) THEN 'invalid_id'
                 WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
                 WHEN price IS NULL OR price <= 0 THEN 'invalid_price'
                 WHEN sale_date IS NULL THEN 'invalid_date'
                 WHEN {_TOO_LONG} THEN 'too_long' END AS reason
  FROM firsts),
valid AS (SELECT * FROM judged WHERE reason IS NULL)"""


def feed_sql(select: str, extra_ctes: str = "") -> str:
    """A statement over the common feed steps."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {FEED_STEPS}{more}\n{select}"


CLEAN_COLS = f"row_seq, {_DATA}"

CLEAN_PRICE_SQL = f"SELECT row_seq, price AS price_raw, {CLEAN_PRICE_EXPR} AS price FROM sales_feed"
PARSE_SALE_DATE_SQL = f"SELECT row_seq, sale_date AS sale_date_raw, {PARSE_DATE_EXPR} AS sale_date FROM sales_feed"
CAST_QUANTITY_SQL = f"SELECT row_seq, quantity AS quantity_raw, {CAST_QUANTITY_EXPR} AS quantity FROM sales_feed"
CLEAN_COLUMNS_SQL = feed_sql(f"SELECT {CLEAN_COLS} FROM cleaned")
DEDUP_ROWS_SQL = feed_sql(f"SELECT {CLEAN_COLS} FROM firsts")
CLEAN_SALES_SQL = feed_sql(f"SELECT {CLEAN_COLS} FROM judged WHERE reason IS DISTINCT FROM 'invalid_id'")
FILTER_VALID_IDS_SQL = CLEAN_SALES_SQL
VALIDATE_SALES_SQL = feed_sql(f"SELECT {CLEAN_COLS} FROM valid")
REJECTED_ROWS_SQL = feed_sql(
    "SELECT row_seq, src_file, src_line, 'malformed' AS reason FROM cleaned WHERE malformed "
    "UNION ALL SELECT row_seq, src_file, src_line, reason FROM judged WHERE reason IS NOT NULL")
