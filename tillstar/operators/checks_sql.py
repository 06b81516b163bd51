"""The integrity checks stated in plain SQL (DuckDB), for tests."""

CHECK_NOT_NULL_SQL = """
SELECT 'product_dim' AS table_name, CAST(product_key AS VARCHAR) AS key_value, 'name' AS column_name
FROM product_dim WHERE name IS NULL
UNION ALL SELECT 'retailer_dim', CAST(retailer_key AS VARCHAR), 'name' FROM retailer_dim WHERE name IS NULL
""" + "".join(
    f"UNION ALL SELECT 'date_dim', CAST(sale_date AS VARCHAR), '{c}' FROM date_dim WHERE {c} IS NULL\n"
    for c in ("sale_date", "day", "month", "year", "quarter", "day_of_week", "week_of_year")) + """
UNION ALL SELECT 'sales_fact', CAST(sale_key AS VARCHAR), 'quantity' FROM sales_fact WHERE quantity IS NULL
UNION ALL SELECT 'sales_fact', CAST(sale_key AS VARCHAR), 'price' FROM sales_fact WHERE price IS NULL"""

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in (("product_dim", "product_key"), ("retailer_dim", "retailer_key"),
                 ("date_dim", "sale_date"), ("sales_fact", "sale_key")))

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT sale_key, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM sales_fact f "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} d WHERE d.{k} = f.{c})"
    for c, t, k in (("product_key", "product_dim", "product_key"),
                    ("retailer_key", "retailer_dim", "retailer_key"),
                    ("sale_date", "date_dim", "sale_date")))

CHECK_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, '{c}' AS column_name, "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length FROM {t} WHERE length(rtrim({c}, ' ')) > {n}"
    for t, k, c, n in (("product_dim", "product_key", "name", 255), ("product_dim", "product_key", "brand", 255),
                       ("product_dim", "product_key", "category", 255),
                       ("retailer_dim", "retailer_key", "name", 255),
                       ("retailer_dim", "retailer_key", "channel", 50),
                       ("retailer_dim", "retailer_key", "location", 255),
                       ("date_dim", "sale_date", "day_of_week", 9)))

CHECK_DATE_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"SELECT sale_date, '{c}' AS column_name, CAST({c} AS VARCHAR) AS stored, CAST({e} AS VARCHAR) AS expected "
    f"FROM date_dim WHERE {c} IS NULL OR CAST({c} AS VARCHAR) IS DISTINCT FROM CAST({e} AS VARCHAR)"
    for c, e in (("day", "day(sale_date)"), ("month", "month(sale_date)"), ("year", "year(sale_date)"),
                 ("quarter", "quarter(sale_date)"), ("day_of_week", "dayname(sale_date)"),
                 ("week_of_year", "weekofyear(sale_date)")))
