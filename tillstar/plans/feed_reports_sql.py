"""The feed reports stated in plain SQL (DuckDB), for tests."""

from tillstar.operators.cleaning_sql import feed_sql

_REV = "price * quantity"

FEED_SALES_BY_PRODUCT_SQL = feed_sql(
    f"SELECT product_name AS name, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales FROM valid "
    "GROUP BY 1 ORDER BY 2 DESC NULLS FIRST")
FEED_SALES_BY_MONTH_CHANNEL_SQL = feed_sql(
    f"SELECT CAST(month(sale_date) AS INTEGER) AS month, channel, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales, "
    "CAST(sum(quantity) AS BIGINT) AS total_quantity FROM valid GROUP BY 1, 2 ORDER BY 1, 2")
FEED_TOP_PRODUCT_BY_RETAILER_CATEGORY_SQL = feed_sql(f"""
SELECT retailer_name, category, product_name, total_sales FROM (
  SELECT *, rank() OVER (PARTITION BY retailer_name, category ORDER BY total_sales DESC NULLS FIRST) AS rk
  FROM (SELECT retailer_name, category, product_name, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales
        FROM valid GROUP BY 1, 2, 3)) WHERE rk = 1""")
PRODUCT_PRICE_HISTORY_SQL = feed_sql(
    "SELECT product_id, price, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS rows "
    "FROM valid GROUP BY 1, 2")
CURRENCY_TEXT_PRICES_SQL = """
SELECT marker, count(*) AS rows FROM (
  SELECT regexp_replace(price, '[0-9.,+\\-\\s]', '', 'g') AS marker FROM sales_feed WHERE price IS NOT NULL)
WHERE marker <> '' GROUP BY 1"""
LATE_ARRIVALS_SQL = feed_sql(
    "SELECT row_seq, src_file, sale_date, loaded_at, "
    "CAST(date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late FROM valid "
    "WHERE date_diff('day', sale_date, CAST(loaded_at AS DATE)) > 30")
REJECT_REASON_SUMMARY_SQL = feed_sql("""
SELECT src_file, reason, count(*) AS rejected FROM (
  SELECT src_file, 'malformed' AS reason FROM cleaned WHERE malformed
  UNION ALL SELECT src_file, reason FROM judged WHERE reason IS NOT NULL) GROUP BY 1, 2""")
SOURCE_FILE_RECONCILIATION_SQL = feed_sql("""
SELECT src_file, count(*) AS raw,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'copy') AS copies
FROM (SELECT c.src_file, CASE WHEN c.malformed THEN 'rejected'
                              WHEN j.row_seq IS NULL THEN 'copy'
                              WHEN j.reason IS NULL THEN 'valid' ELSE 'rejected' END AS status
      FROM cleaned c LEFT JOIN judged j USING (row_seq))
GROUP BY 1""")
FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s+')) AS blanks, "
    f"count(DISTINCT {c}) AS distinct_values FROM sales_feed"
    for c in ("sale_id", "product_id", "product_name", "brand", "category", "retailer_id",
              "retailer_name", "channel", "location", "quantity", "price", "sale_date"))
DUPLICATE_SALE_IDS_SQL = feed_sql(
    "SELECT sale_id, count(*) AS rows, min(row_seq) AS first_seq, max(row_seq) AS last_seq "
    "FROM valid GROUP BY 1 HAVING count(*) >= 2")
PRODUCT_SPELLING_VARIANTS_SQL = feed_sql("""
SELECT product_id, count(*) AS variants, list_sort(list_distinct(list(product_name))) AS names
FROM (SELECT DISTINCT product_id, product_name, brand, category FROM valid)
GROUP BY 1 HAVING count(*) > 1""")
RETAILER_ATTRIBUTE_VARIANTS_SQL = feed_sql("""
SELECT retailer_id, count(*) AS variants, list_sort(list_distinct(list(channel))) AS channels
FROM (SELECT DISTINCT retailer_id, retailer_name, channel, location FROM valid)
GROUP BY 1 HAVING count(*) > 1""")
PRICE_OUTLIERS_SQL = feed_sql("""
SELECT v.row_seq, v.product_id, v.price, v.price_raw, m.median_price FROM valid v JOIN (
  SELECT product_id, min(price) AS median_price FROM (
    SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY price) AS i,
           count(*) OVER (PARTITION BY product_id) AS n FROM valid)
  WHERE i >= ceil(n / 2.0) GROUP BY 1) m USING (product_id)
WHERE v.price > m.median_price * 10 OR v.price * 10 < m.median_price""")
LOAD_RECONCILIATION_SQL = feed_sql("""
SELECT year, month, coalesce(a.s, 0) AS feed_sales, coalesce(b.s, 0) AS warehouse_sales,
       CAST(coalesce(a.s, 0) - coalesce(b.s, 0) AS DECIMAL(38,6)) AS difference
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             CAST(sum(price * quantity) AS DECIMAL(38,6)) AS s FROM valid GROUP BY 1, 2) a
FULL JOIN (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
                  CAST(sum(price * quantity) AS DECIMAL(38,6)) AS s
           FROM sales_fact WHERE sale_date IS NOT NULL GROUP BY 1, 2) b USING (year, month)""")
APPROX_TOP_PRODUCTS_SQL = feed_sql("""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM valid GROUP BY 1
HAVING sum(quantity) > 0.01 * (SELECT sum(quantity) FROM valid)""")
LATE_SALES_RESTATEMENT_SQL = feed_sql("""
SELECT year, month, months_late, added_sales,
       CAST(sum(added_sales) OVER (PARTITION BY year, month ORDER BY months_late) AS DECIMAL(38,6)) AS known_sales,
       CAST(sum(added_sales) OVER (PARTITION BY year, month ORDER BY months_late) AS DOUBLE)
         / CAST(sum(added_sales) OVER (PARTITION BY year, month) AS DOUBLE) AS known_share
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             CAST(date_diff('month', sale_date, CAST(loaded_at AS DATE)) AS INTEGER) AS months_late,
             CAST(sum(price * quantity) AS DECIMAL(38,6)) AS added_sales FROM valid GROUP BY 1, 2, 3)""")
CATEGORY_PRICE_INDEX_SQL = feed_sql("""
SELECT category, year, count(*) AS items, sqrt(sum(p * q0) / sum(p0 * q0) * sum(p * q) / sum(p0 * q)) AS price_index
FROM (WITH yearly AS (
        SELECT category, product_id, year, sum(quantity) AS q,
               CAST(min(price) FILTER (WHERE i >= ceil(n / 2.0)) AS DOUBLE) AS p
        FROM (SELECT *, CAST(year(sale_date) AS INTEGER) AS year,
                     row_number() OVER (PARTITION BY category, product_id, year(sale_date) ORDER BY price) AS i,
                     count(*) OVER (PARTITION BY category, product_id, year(sale_date)) AS n FROM valid)
        GROUP BY 1, 2, 3)
      SELECT a.*, b.p AS p0, b.q AS q0 FROM yearly a JOIN yearly b
        ON a.category = b.category AND a.product_id = b.product_id AND b.year = a.year - 1)
GROUP BY 1, 2""")

RETAILER_DIM_HISTORY_SQL = feed_sql("""
SELECT retailer_id, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY retailer_id ORDER BY min(sale_date)) - 1 AS valid_to,
       any_value(name) AS name, any_value(channel) AS channel, any_value(location) AS location,
       CAST(sum(sales) AS BIGINT) AS sales
FROM (SELECT *, sum(CASE WHEN row(name, channel, location) IS DISTINCT FROM before THEN 1 ELSE 0 END)
        OVER (PARTITION BY retailer_id ORDER BY sale_date) AS version
      FROM (SELECT *, lag(row(name, channel, location)) OVER (PARTITION BY retailer_id ORDER BY sale_date) AS before
            FROM (SELECT retailer_id, sale_date, retailer_name AS name, channel, location,
                         count(*) OVER d AS sales, row_number() OVER (d ORDER BY row_seq DESC) AS i
                  FROM valid WINDOW d AS (PARTITION BY retailer_id, sale_date)) WHERE i = 1))
GROUP BY retailer_id, version""")
