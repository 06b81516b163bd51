"""The star modelling and merges stated in plain SQL (DuckDB), for tests."""

from tillstar.operators.cleaning_sql import CLEAN_COLS, feed_sql

_CALENDAR = """day(d) AS day, month(d) AS month, year(d) AS year, quarter(d) AS quarter,
       dayname(d) AS day_of_week, weekofyear(d) AS week_of_year"""

BUILD_PRODUCT_DIM_SQL = feed_sql(
    "SELECT product_id, product_name AS name, brand, category, min(row_seq) AS first_seq "
    "FROM valid GROUP BY product_id, product_name, brand, category")
BUILD_RETAILER_DIM_SQL = feed_sql(
    "SELECT retailer_id, retailer_name AS name, channel, location, min(row_seq) AS first_seq "
    "FROM valid GROUP BY retailer_id, retailer_name, channel, location")
BUILD_DATE_DIM_SQL = feed_sql(
    f"SELECT d AS sale_date, {_CALENDAR} FROM (SELECT DISTINCT sale_date AS d FROM valid)")
SALES_FACT_SOURCE_KEYS_SQL = feed_sql(
    "SELECT row_seq, sale_id, product_id, retailer_id, sale_date, quantity, price FROM valid")
FACT_SURROGATE_KEYS_SQL = feed_sql(
    "SELECT row_seq, row_number() OVER (ORDER BY row_seq) AS sale_key FROM valid")

_KEYED = """pdim AS (SELECT product_id, product_name AS name, brand, category, min(row_seq) AS first_seq
          FROM valid GROUP BY ALL),
rdim AS (SELECT retailer_id, retailer_name AS name, channel, location, min(row_seq) AS first_seq
          FROM valid GROUP BY ALL),
keyed AS (
  SELECT 'product' AS dimension, row_number() OVER (ORDER BY first_seq) AS surrogate_key,
         name, brand AS attr_1, category AS attr_2 FROM pdim
  UNION ALL
  SELECT 'retailer', row_number() OVER (ORDER BY first_seq), name, channel, location FROM rdim),
kmap AS (SELECT dimension, name, attr_1, attr_2, max(surrogate_key) AS surrogate_key
         FROM keyed GROUP BY ALL),
facts AS (
  SELECT row_number() OVER (ORDER BY v.row_seq) AS sale_key, v.row_seq,
         p.surrogate_key AS product_key, r.surrogate_key AS retailer_key,
         v.sale_date, v.quantity, v.price
  FROM valid v
  LEFT JOIN kmap p ON p.dimension = 'product' AND p.name IS NOT DISTINCT FROM v.product_name
       AND p.attr_1 IS NOT DISTINCT FROM v.brand AND p.attr_2 IS NOT DISTINCT FROM v.category
  LEFT JOIN kmap r ON r.dimension = 'retailer' AND r.name IS NOT DISTINCT FROM v.retailer_name
       AND r.attr_1 IS NOT DISTINCT FROM v.channel AND r.attr_2 IS NOT DISTINCT FROM v.location)"""

DIM_SURROGATE_KEYS_SQL = feed_sql("SELECT * FROM keyed", _KEYED)
DIM_KEY_MAP_SQL = feed_sql("SELECT * FROM kmap", _KEYED)
REKEY_FACTS_SQL = feed_sql("SELECT row_seq, product_key, retailer_key FROM facts", _KEYED)
SALES_LOAD_FULL_REFRESH_SQL = feed_sql(
    "SELECT sale_key, product_key, retailer_key, sale_date, quantity, price FROM facts", _KEYED)
STAR_SPLIT_SQL = feed_sql("""
SELECT 'product_dim' AS table_name, count(*) AS rows FROM pdim
UNION ALL SELECT 'retailer_dim', count(*) FROM rdim
UNION ALL SELECT 'date_dim', count(DISTINCT sale_date) FROM valid
UNION ALL SELECT 'sales_fact', count(*) FROM valid""", _KEYED)

_UPSERT = """newp AS (
  SELECT product_name AS name, brand, category, min(row_seq) AS first_seq FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.name IS NOT DISTINCT FROM v.product_name
                    AND d.brand IS NOT DISTINCT FROM v.brand AND d.category IS NOT DISTINCT FROM v.category)
  GROUP BY ALL),
mergedp AS (
  SELECT product_key, name, brand, category FROM product_dim
  UNION ALL
  SELECT (SELECT coalesce(max(product_key), 0) FROM product_dim) + row_number() OVER (ORDER BY first_seq),
         name, brand, category FROM newp),
newr AS (
  SELECT retailer_name AS name, channel, location, min(row_seq) AS first_seq FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM retailer_dim d WHERE d.name IS NOT DISTINCT FROM v.retailer_name
                    AND d.channel IS NOT DISTINCT FROM v.channel AND d.location IS NOT DISTINCT FROM v.location)
  GROUP BY ALL),
mergedr AS (
  SELECT retailer_key, name, channel, location FROM retailer_dim
  UNION ALL
  SELECT (SELECT coalesce(max(retailer_key), 0) FROM retailer_dim) + row_number() OVER (ORDER BY first_seq),
         name, channel, location FROM newr)"""

PRODUCT_DIM_UPSERT_SQL = feed_sql("SELECT * FROM mergedp", _UPSERT)
RETAILER_DIM_UPSERT_SQL = feed_sql("SELECT * FROM mergedr", _UPSERT)
INSERT_MISSING_DATES_SQL = feed_sql(
    f"SELECT d AS sale_date, {_CALENDAR} FROM (SELECT DISTINCT sale_date AS d FROM valid "
    "WHERE sale_date NOT IN (SELECT sale_date FROM date_dim WHERE sale_date IS NOT NULL))")
_MERGED_FACTS = """SELECT (SELECT coalesce(max(sale_key), 0) FROM sales_fact) + row_number() OVER (ORDER BY v.row_seq) AS sale_key,
       (SELECT max(product_key) FROM mergedp p WHERE p.name IS NOT DISTINCT FROM v.product_name
          AND p.brand IS NOT DISTINCT FROM v.brand AND p.category IS NOT DISTINCT FROM v.category) AS product_key,
       (SELECT max(retailer_key) FROM mergedr r WHERE r.name IS NOT DISTINCT FROM v.retailer_name
          AND r.channel IS NOT DISTINCT FROM v.channel AND r.location IS NOT DISTINCT FROM v.location) AS retailer_key,
       v.sale_date, v.quantity, v.price
FROM valid v"""
WAREHOUSE_INCREMENTAL_MERGE_SQL = feed_sql(_MERGED_FACTS, _UPSERT)

# The merge of one year's valid rows only, beside the facts of other years.
YEAR_RELOAD_SQL = feed_sql(
    "SELECT * FROM sales_fact WHERE sale_date IS NULL OR year(sale_date) <> 2022 UNION ALL " + _MERGED_FACTS,
    _UPSERT).replace("valid AS (SELECT * FROM judged WHERE reason IS NULL)",
                     "valid AS (SELECT * FROM judged WHERE reason IS NULL AND year(sale_date) = 2022)")

REPAIRED_FACTS_SQL = """
WITH p AS (SELECT product_key FROM product_dim GROUP BY 1
           HAVING count(*) = 1 AND bool_and(name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
             AND coalesce(length(rtrim(brand, ' ')), 0) <= 255 AND coalesce(length(rtrim(category, ' ')), 0) <= 255)),
r AS (SELECT retailer_key FROM retailer_dim GROUP BY 1
      HAVING count(*) = 1 AND bool_and(name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
        AND coalesce(length(rtrim(channel, ' ')), 0) <= 50 AND coalesce(length(rtrim(location, ' ')), 0) <= 255))
SELECT sale_key, CASE WHEN product_key IN (SELECT product_key FROM p) THEN product_key END AS product_key,
       CASE WHEN retailer_key IN (SELECT retailer_key FROM r) THEN retailer_key END AS retailer_key,
       sale_date, quantity, price
FROM sales_fact WHERE quantity IS NOT NULL AND price IS NOT NULL"""

# The three reports over the merged tables.
REPORT_TOTALS_SQL = feed_sql("""
SELECT 'product' AS report, p.name AS product_name, NULL AS month, NULL AS channel, NULL AS retailer_name, NULL AS category,
       sum(f.price * f.quantity) AS total_sales, sum(f.quantity) AS total_quantity
FROM allf f JOIN mergedp p USING (product_key) GROUP BY p.name
UNION ALL
SELECT 'month_channel', NULL, month(f.sale_date), r.channel, NULL, NULL, sum(f.price * f.quantity), sum(f.quantity)
FROM allf f JOIN alld d USING (sale_date) JOIN mergedr r USING (retailer_key) GROUP BY 3, 4
UNION ALL
SELECT 'retailer_product', p.name, NULL, NULL, r.name, p.category, sum(f.price * f.quantity), sum(f.quantity)
FROM allf f JOIN mergedp p USING (product_key) JOIN mergedr r USING (retailer_key) GROUP BY 2, 5, 6""", f"""{_UPSERT},
allf AS (SELECT * FROM sales_fact UNION ALL {_MERGED_FACTS}),
alld AS (SELECT sale_date FROM date_dim UNION ALL
         SELECT DISTINCT sale_date FROM valid WHERE sale_date NOT IN (SELECT sale_date FROM date_dim))""")

# A sale number may be any text now; keys go on after those of the full load.
QUARANTINE_REPLAY_SQL = feed_sql("""
SELECT j.row_seq, j.old_reason, j.new_reason, n.sale_key, n.product_key, n.retailer_key
FROM again j LEFT JOIN newf n USING (row_seq)""", _KEYED + """,
again AS (
  SELECT row_seq, 'malformed' AS old_reason, 'malformed' AS new_reason FROM cleaned WHERE malformed
  UNION ALL
  SELECT row_seq, reason, CASE
    WHEN reason <> 'invalid_id' OR NOT (coalesce(regexp_full_match(product_id, '[0-9]+'), false)
                                        AND coalesce(regexp_full_match(retailer_id, '[0-9]+'), false)) THEN reason
    WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity' WHEN price IS NULL OR price <= 0 THEN 'invalid_price'
    WHEN sale_date IS NULL THEN 'invalid_date'
    WHEN greatest(length(rtrim(product_name, ' ')), length(rtrim(brand, ' ')), length(rtrim(category, ' ')),
                  length(rtrim(retailer_name, ' ')), length(rtrim(location, ' ')), length(rtrim(channel, ' ')) + 205) > 255
    THEN 'too_long' END
  FROM judged WHERE reason IS NOT NULL),
passed AS (SELECT f.* FROM firsts f JOIN again a USING (row_seq) WHERE a.new_reason IS NULL),
extra AS (
  SELECT 'product' AS dimension, name, attr_1, attr_2, row_number() OVER (ORDER BY first_seq)
         + (SELECT coalesce(max(surrogate_key), 0) FROM keyed WHERE dimension = 'product') AS surrogate_key
  FROM (SELECT product_name AS name, brand AS attr_1, category AS attr_2, min(row_seq) AS first_seq FROM passed GROUP BY ALL) x
  WHERE NOT EXISTS (SELECT 1 FROM kmap k WHERE k.dimension = 'product' AND k.name IS NOT DISTINCT FROM x.name
                    AND k.attr_1 IS NOT DISTINCT FROM x.attr_1 AND k.attr_2 IS NOT DISTINCT FROM x.attr_2)
  UNION ALL
  SELECT 'retailer', name, attr_1, attr_2, row_number() OVER (ORDER BY first_seq)
         + (SELECT coalesce(max(surrogate_key), 0) FROM keyed WHERE dimension = 'retailer')
  FROM (SELECT retailer_name AS name, channel AS attr_1, location AS attr_2, min(row_seq) AS first_seq FROM passed GROUP BY ALL) x
  WHERE NOT EXISTS (SELECT 1 FROM kmap k WHERE k.dimension = 'retailer' AND k.name IS NOT DISTINCT FROM x.name
                    AND k.attr_1 IS NOT DISTINCT FROM x.attr_1 AND k.attr_2 IS NOT DISTINCT FROM x.attr_2)),
allk AS (SELECT dimension, name, attr_1, attr_2, surrogate_key FROM kmap UNION ALL
         SELECT dimension, name, attr_1, attr_2, surrogate_key FROM extra),
newf AS (
  SELECT v.row_seq, (SELECT count(*) FROM valid) + row_number() OVER (ORDER BY v.row_seq) AS sale_key,
         p.surrogate_key AS product_key, r.surrogate_key AS retailer_key
  FROM passed v
  LEFT JOIN allk p ON p.dimension = 'product' AND p.name IS NOT DISTINCT FROM v.product_name
       AND p.attr_1 IS NOT DISTINCT FROM v.brand AND p.attr_2 IS NOT DISTINCT FROM v.category
  LEFT JOIN allk r ON r.dimension = 'retailer' AND r.name IS NOT DISTINCT FROM v.retailer_name
       AND r.attr_1 IS NOT DISTINCT FROM v.channel AND r.attr_2 IS NOT DISTINCT FROM v.location)""")

# Files with rows that landed on the first day of a month are withdrawn.
FILE_WITHDRAWAL_SQL = feed_sql("""
SELECT f.sale_key, f.product_key, f.retailer_key, f.sale_date, f.quantity, f.price
FROM facts f JOIN copies c USING (row_seq) WHERE c.delivered""", _KEYED + f""",
gone AS (SELECT DISTINCT src_file AS gone_file FROM sales_feed WHERE day(loaded_at) = 1),
copies AS (SELECT min(row_seq) AS row_seq, bool_or(gone_file IS NULL) AS delivered
           FROM cleaned LEFT JOIN gone ON src_file = gone_file WHERE NOT malformed
           GROUP BY {CLEAN_COLS.removeprefix("row_seq, ")})""")

# Facts before 2023 of the given tables join a warehouse of the feed's later sales.
HISTORY_IMPORT_SQL = feed_sql("""
SELECT t.sale_key AS old_sale_key,
       (SELECT count(*) FROM facts) + row_number() OVER (ORDER BY t.sale_key) AS sale_key,
       p.new_key AS product_key, r.new_key AS retailer_key, t.sale_date, t.quantity, t.price
FROM taken t LEFT JOIN moved p ON p.dimension = 'product' AND p.old_key = t.product_key
LEFT JOIN moved r ON r.dimension = 'retailer' AND r.old_key = t.retailer_key""", _KEYED + """,
sound AS (
  SELECT 'product' AS dimension, product_key AS old_key, min(name) AS name, min(brand) AS attr_1, min(category) AS attr_2
  FROM product_dim WHERE product_key IS NOT NULL GROUP BY product_key
  HAVING count(*) = 1 AND bool_and(name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
    AND coalesce(length(rtrim(brand, ' ')), 0) <= 255 AND coalesce(length(rtrim(category, ' ')), 0) <= 255)
  UNION ALL
  SELECT 'retailer', retailer_key, min(name), min(channel), min(location)
  FROM retailer_dim WHERE retailer_key IS NOT NULL GROUP BY retailer_key
  HAVING count(*) = 1 AND bool_and(name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
    AND coalesce(length(rtrim(channel, ' ')), 0) <= 50 AND coalesce(length(rtrim(location, ' ')), 0) <= 255)),
taken AS (
  SELECT * FROM sales_fact WHERE sale_date < DATE '2023-01-01' AND quantity IS NOT NULL
    AND (product_key IS NULL OR product_key IN (SELECT old_key FROM sound WHERE dimension = 'product'))
    AND (retailer_key IS NULL OR retailer_key IN (SELECT old_key FROM sound WHERE dimension = 'retailer'))),
used AS (
  SELECT * FROM sound WHERE dimension = 'product' AND old_key IN (SELECT product_key FROM taken)
  UNION ALL SELECT * FROM sound WHERE dimension = 'retailer' AND old_key IN (SELECT retailer_key FROM taken)),
lacking AS (
  SELECT dimension, name, attr_1, attr_2, min(old_key) AS first_key FROM used u
  WHERE NOT EXISTS (SELECT 1 FROM kmap k WHERE k.dimension = u.dimension AND k.name IS NOT DISTINCT FROM u.name
                    AND k.attr_1 IS NOT DISTINCT FROM u.attr_1 AND k.attr_2 IS NOT DISTINCT FROM u.attr_2)
  GROUP BY ALL),
allk AS (
  SELECT dimension, name, attr_1, attr_2, surrogate_key FROM kmap
  UNION ALL
  SELECT l.dimension, name, attr_1, attr_2, coalesce(top, 0) + row_number() OVER (PARTITION BY l.dimension ORDER BY first_key)
  FROM lacking l LEFT JOIN (SELECT dimension, max(surrogate_key) AS top FROM keyed GROUP BY 1) m USING (dimension)),
moved AS (
  SELECT u.dimension, u.old_key, k.surrogate_key AS new_key
  FROM used u JOIN allk k ON k.dimension = u.dimension AND k.name IS NOT DISTINCT FROM u.name
       AND k.attr_1 IS NOT DISTINCT FROM u.attr_1 AND k.attr_2 IS NOT DISTINCT FROM u.attr_2)""").replace(
    "valid AS (SELECT * FROM judged WHERE reason IS NULL)",
    "valid AS (SELECT * FROM judged WHERE reason IS NULL AND sale_date >= DATE '2023-01-01')")
