"""The warehouse reports stated in plain SQL (DuckDB), for tests."""

_REV = "f.price * f.quantity"

SALES_BY_PRODUCT_SQL = f"""
SELECT p.name, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales
FROM sales_fact f JOIN product_dim p ON f.product_key = p.product_key
GROUP BY p.name ORDER BY total_sales DESC NULLS FIRST"""

SALES_BY_MONTH_CHANNEL_SQL = f"""
SELECT CAST(month(d.sale_date) AS INTEGER) AS month, r.channel,
       CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN date_dim d ON f.sale_date = d.sale_date
JOIN retailer_dim r ON f.retailer_key = r.retailer_key
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

REVENUE_BY_YEAR_MONTH_CHANNEL_SQL = f"""
SELECT CAST(year(d.sale_date) AS INTEGER) AS year, CAST(month(d.sale_date) AS INTEGER) AS month, r.channel,
       CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM sales_fact f JOIN date_dim d ON f.sale_date = d.sale_date
JOIN retailer_dim r ON f.retailer_key = r.retailer_key
GROUP BY 1, 2, 3"""

_PRC = f"""prc AS (
  SELECT r.name AS retailer_name, p.category, p.name AS product_name,
         CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales
  FROM sales_fact f JOIN product_dim p ON f.product_key = p.product_key
  JOIN retailer_dim r ON f.retailer_key = r.retailer_key
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY retailer_name, category
                              ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS sales_rank
  FROM prc)"""

RANK_IN_GROUP_SQL = f"WITH {_PRC} SELECT * FROM ranked"
TOP_PRODUCT_BY_RETAILER_CATEGORY_SQL = f"""WITH {_PRC}
SELECT retailer_name, category, product_name, total_sales FROM ranked WHERE sales_rank = 1
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST"""

REVENUE_BY_QUARTER_CATEGORY_SQL = f"""
SELECT d.year, d.quarter, p.category, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS sales
FROM sales_fact f JOIN date_dim d ON f.sale_date = d.sale_date
JOIN product_dim p ON f.product_key = p.product_key GROUP BY 1, 2, 3"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT d.day_of_week, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS sales
FROM sales_fact f JOIN date_dim d ON f.sale_date = d.sale_date GROUP BY 1"""

RUNNING_REVENUE_BY_RETAILER_SQL = f"""
WITH daily AS (
  SELECT retailer_key, sale_date, CAST(sum({_REV}) AS DECIMAL(38,6)) AS daily_sales
  FROM sales_fact f WHERE retailer_key IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(daily_sales) OVER (PARTITION BY retailer_key ORDER BY sale_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_sales
FROM daily"""

TOP_PRODUCTS_OVERALL_SQL = f"""
WITH t AS ({SALES_BY_PRODUCT_SQL})
SELECT * FROM (SELECT name, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
               FROM t WHERE total_sales IS NOT NULL) WHERE sales_rank <= 10"""

PRODUCT_SHARE_IN_CATEGORY_SQL = f"""
WITH t AS (SELECT p.category, p.name, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales
           FROM sales_fact f JOIN product_dim p ON f.product_key = p.product_key GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total_sales) OVER (PARTITION BY category) <> 0
               THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY category) AS DOUBLE)
          END AS share
FROM t"""

CHANNEL_SHARE_BY_MONTH_SQL = f"""
WITH t AS ({REVENUE_BY_YEAR_MONTH_CHANNEL_SQL})
SELECT year, month, channel, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY year, month) <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY year, month) AS DOUBLE)
       END AS share
FROM t"""

MONTH_OVER_MONTH_GROWTH_BY_CHANNEL_SQL = f"""
WITH t AS ({REVENUE_BY_YEAR_MONTH_CHANNEL_SQL})
SELECT c.year, c.month, c.channel, c.total_sales, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0
            THEN CAST(c.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM t c LEFT JOIN t p ON p.year * 12 + p.month + 1 = c.year * 12 + c.month
     AND p.channel IS NOT DISTINCT FROM c.channel"""

REVENUE_BY_LOCATION_SQL = f"""
SELECT r.channel, r.location, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales,
       count(DISTINCT r.retailer_key) AS retailers
FROM sales_fact f JOIN retailer_dim r ON f.retailer_key = r.retailer_key GROUP BY 1, 2"""

DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT sale_date, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales, count(*) AS sales
           FROM sales_fact f WHERE sale_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date FROM d)
SELECT days.sale_date, coalesce(d.total_sales, CAST(0 AS DECIMAL(38,6))) AS total_sales,
       coalesce(d.sales, 0) AS sales
FROM days LEFT JOIN d USING (sale_date)"""

RETAILER_REVENUE_RANKING_SQL = f"""
WITH t AS (SELECT r.name AS retailer_name, CAST(sum({_REV}) AS DECIMAL(38,6)) AS total_sales
           FROM sales_fact f JOIN retailer_dim r ON f.retailer_key = r.retailer_key GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS sales_rank FROM t"""

UNSOLD_PRODUCTS_SQL = """
SELECT * FROM product_dim p
WHERE NOT EXISTS (SELECT 1 FROM sales_fact f WHERE f.product_key = p.product_key)"""

MISSING_SALE_DAYS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS sale_date
              FROM date_dim)
SELECT sale_date, dayname(sale_date) AS day_of_week FROM days
WHERE sale_date NOT IN (SELECT sale_date FROM date_dim WHERE sale_date IS NOT NULL)"""

JOIN_FACT_PRODUCT_SQL = """
SELECT f.product_key, f.sale_key, f.retailer_key, f.sale_date, f.quantity, f.price,
       p.name AS product_name, p.brand, p.category
FROM sales_fact f JOIN product_dim p ON f.product_key = p.product_key"""

JOIN_FACT_DATE_RETAILER_SQL = """
SELECT f.retailer_key, f.sale_date, f.sale_key, f.product_key, f.quantity, f.price,
       d.day, d.month, d.year, d.quarter, d.day_of_week, d.week_of_year,
       r.name AS retailer_name, r.channel, r.location
FROM sales_fact f JOIN date_dim d ON f.sale_date = d.sale_date
JOIN retailer_dim r ON f.retailer_key = r.retailer_key"""

JOIN_FACT_PRODUCT_RETAILER_SQL = """
SELECT f.retailer_key, f.product_key, f.sale_key, f.sale_date, f.quantity, f.price,
       p.name AS product_name, p.brand, p.category, r.name AS retailer_name, r.channel, r.location
FROM sales_fact f JOIN product_dim p ON f.product_key = p.product_key
JOIN retailer_dim r ON f.retailer_key = r.retailer_key"""

RETAILER_CHANNEL_MIX_SQL = """
SELECT retailer_name, channel, total_sales,
       CASE WHEN sum(total_sales) OVER w <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER w AS DOUBLE) END AS share,
       count(*) OVER w AS channels
FROM (SELECT r.name AS retailer_name, r.channel, CAST(sum(f.price * f.quantity) AS DECIMAL(38,6)) AS total_sales
      FROM sales_fact f JOIN retailer_dim r USING (retailer_key) GROUP BY 1, 2)
WINDOW w AS (PARTITION BY retailer_name)"""
