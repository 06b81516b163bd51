"""Estimates within their stated bounds; clusters equal to a union-find."""

from pyspark.sql import functions as F

from tillstar.operators.components import smallest_reachable
from tillstar.plans import jobs


def test_approx_distinct_within_five_percent(spark, odd_dir):
    est = jobs.approx_distinct_products_by_retailer_month(spark, odd_dir)
    valid = jobs.validate_sales(spark, odd_dir)
    exact = valid.groupBy("retailer_name", F.year("sale_date").alias("year"),
                          F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("product_id").alias("d"))
    joined = est.join(exact, ["retailer_name", "year", "month"], "full").collect()
    assert joined and all(r.rows == r.n for r in joined)
    assert all(abs(r.products - r.d) <= max(1, 0.05 * r.d) for r in joined)


def test_price_quantiles_within_one_percent_of_rank(spark, odd_dir):
    est = {r.category: r for r in jobs.price_quantiles_by_category(spark, odd_dir).collect()}
    prices = {}
    for r in jobs.validate_sales(spark, odd_dir).select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for cat, xs in prices.items():
        xs.sort()
        n = len(xs)
        for q, got in ((0.5, est[cat].p50), (0.9, est[cat].p90), (0.99, est[cat].p99)):
            ok = [i for i in range(1, n + 1) if abs(i - q * n) <= 0.01 * n + 1]
            assert got in {xs[i - 1] for i in ok}, (cat, q)


def test_heavy_hitters(spark, odd_dir):
    got = {r.product_id: r.units for r in jobs.approx_top_products(spark, odd_dir).collect()}
    valid = jobs.validate_sales(spark, odd_dir)
    total = valid.agg(F.sum("quantity")).collect()[0][0]
    units = {r.product_id: r.u for r in valid.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    assert all(p in got for p, u in units.items() if u > 0.01 * total)
    assert all(units[p] >= 0.009 * total and abs(u - units[p]) <= 0.001 * total for p, u in got.items())


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(("n", a))] = find(("o", b))
    comps = {}
    for a, _ in edges:
        comps.setdefault(find(("n", a)), set()).add(a)
    return {a: min(c) for c in comps.values() for a in c}


def test_connected_components_match_union_find(spark):
    # A chain that needs several rounds, a star, and a lone node.
    edges = [(f"p{i}", f"n{i // 2}") for i in range(12)] + [(f"p{i}", f"n{(i + 1) // 2}") for i in range(1, 12, 2)]
    edges += [("q1", "hub"), ("q2", "hub"), ("q3", "hub"), ("z", "alone")]
    # Names sort behind all IDs, so every label is an ID.
    df = spark.createDataFrame([(a, f"~{b}") for a, b in edges], "node string, other string")
    got = {r.node: r.label for r in smallest_reachable(df, *df.columns).collect() if r.node[0] != "~"}
    assert got == _union_find(edges)


def test_identity_clusters_on_odd_rows(spark, odd_dir):
    clusters = jobs.product_identity_clusters(spark, odd_dir)
    valid = jobs.validate_sales(spark, odd_dir)
    key = F.lower(F.regexp_replace("product_name", r"(?U)\A\s+|\s+\z", ""))
    edges = [(r.product_id, r.k) for r in valid.select("product_id", key.alias("k")).distinct().collect()]
    want = _union_find(edges)
    rows = clusters.collect()
    assert {r.product_id: r.cluster_id for r in rows} == want
    sizes = {}
    for a, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster_id] for r in rows)
