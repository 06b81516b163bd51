"""Cleaning, de-duplication, validation, rejection and star modelling."""

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import feed_rows
from tillstar.operators import cleaning, star
from tillstar.operators.sequence import number_rows
from tillstar.plans import feed_reports, reports
from tillstar.sources.tables import read_feed

# Made-up sales for the test: a cleaned duplicate, two product numbers
# sharing a name, a tie for first place, a zero price and an online shop
# without a location.
TIES = [
    ("1", "10", "Pen", "B1", "Office", "7", "Shop", "Online", "", "2", "5.00", "15-01-22"),
    ("1", "10", "Pen", "B1", "Office", "7", "Shop", "Online", "", "2", "5USD", "15-01-22"),
    ("2", "11", "Pen", "B1", "Office", "8", "Shop", "Offline", "Leeds", "2", "5.00", "15-01-23"),
    ("3", "12", "Ink", "B2", "Office", "7", "Shop", "Online", "", "1", "20.00", "20-01-23"),
    ("3", "12", "Pad", "B2", "Office", "7", "Shop", "Online", "", "1", "3.00", "01-02-23"),
    ("4", "13", "Cup", "B3", "Home", "7", "Shop", "Online", "", "1", "0", "01-02-23"),
]


def test_dedup_keeps_first_copy_of_cleaned_equal_rows(spark):
    feed = feed_rows(spark, TIES)
    deduped = cleaning.dedup_rows(feed).orderBy("row_seq").collect()
    assert [r.row_seq for r in deduped] == [1, 3, 4, 5, 6]


def test_rejection_reasons_and_law(spark):
    rows = TIES + [
        ("5", "14", "Cup", "B3", "Home", "7", "Shop", "Online", "", "0", "1.00", "01-02-23"),
        ("6", "R15", "Cup", "B3", "Home", "7", "Shop", "Online", "", "1", "1.00", "01-02-23"),
        ("7", "16", "Cup", "B3", "Home", "7", "Shop", "Online", "", "1", "1.00", "31-02-23"),
        ("8", "17", "x" * 256, "B3", "Home", "7", "Shop", "Online", "", "1", "1.00", "01-02-23"),
        ("9", "18", "Cup", None, "Home", "7", "Shop", "Online", "", "1", "1.00", "01-02-23"),
        ("9", "18", "Cup", None, "Home", "7", "Shop", "Online", "", "1", "1.00", "01-02-23"),
        ("10", "19", "Cup", "B3", "Home", "7", "Shop", "Online", "", "1", "1.2.3", "01-02-23"),
        ("10", "19", "Cup", "B3", "Home", "7", "Shop", "Online", "", "1", "1.2.3", "01-02-23"),
    ]
    feed = feed_rows(spark, rows)
    rejected = {r.row_seq: r.reason for r in cleaning.rejected_rows(feed).collect()}
    assert rejected == {6: "invalid_price", 7: "invalid_quantity", 8: "invalid_id",
                        9: "invalid_date", 10: "too_long", 11: "malformed", 12: "malformed",
                        13: "invalid_price"}
    valid = cleaning.valid_rows(feed).count()
    outcomes = cleaning.feed_outcomes(feed, "src_file").collect()[0]
    assert outcomes.raw == len(rows) == valid + len(rejected) + outcomes.copies
    assert (outcomes.valid, outcomes.rejected, outcomes.copies) == (valid, len(rejected), 2)


def test_feed_law_on_odd_rows(spark, odd_dir):
    feed = read_feed(spark, odd_dir)
    per_file = cleaning.feed_outcomes(feed, "src_file")
    bad = per_file.where(F.col("raw") != F.col("valid") + F.col("rejected") + F.col("copies"))
    assert bad.count() == 0
    totals = per_file.agg(*[F.sum(c).alias(c) for c in ("raw", "valid", "rejected")]).collect()[0]
    assert totals.raw == feed.count()
    assert totals.valid == cleaning.valid_rows(feed).count()
    assert totals.rejected == cleaning.rejected_rows(feed).count()


def test_star_from_tie_fixture(spark):
    valid = cleaning.valid_rows(feed_rows(spark, TIES))
    tables = star.build_star(valid)
    products = sorted((r.product_key, r.name) for r in tables["product_dim"].collect())
    assert products == [(1, "Pen"), (2, "Pen"), (3, "Ink"), (4, "Pad")]
    facts = tables["sales_fact"].orderBy("sale_key").collect()
    assert [f.product_key for f in facts] == [2, 2, 3, 4]  # both Pen sales take the later key
    assert all(f.retailer_key is not None for f in facts)  # null location still matches
    assert tables["retailer_dim"].count() == 2

    by_product = {r.name: r.total_sales for r in
                  reports.sales_by_product(tables["sales_fact"], tables["product_dim"]).collect()}
    assert by_product == {"Ink": Decimal("20"), "Pen": Decimal("20"), "Pad": Decimal("3")}
    by_month = sorted(tuple(r) for r in reports.sales_by_month_channel(
        tables["sales_fact"], tables["date_dim"], tables["retailer_dim"]).collect())
    assert by_month == [(1, "Offline", Decimal("10"), 2), (1, "Online", Decimal("30"), 3),
                        (2, "Online", Decimal("3"), 1)]
    top = sorted(tuple(r) for r in reports.top_product_by_retailer_category(
        tables["sales_fact"], tables["product_dim"], tables["retailer_dim"]).collect())
    assert top == [("Shop", "Office", "Ink", Decimal("20")), ("Shop", "Office", "Pen", Decimal("20"))]
    assert sorted(tuple(r) for r in feed_reports.feed_top_product_by_retailer_category(valid).collect()) == top


def test_number_rows_matches_a_global_row_number(spark):
    # Sparse, uneven keys over many buckets.
    df = spark.range(0, 5000).select((F.col("id") * F.col("id") % 100003 + F.col("id") * 1000003)
                                     .alias("k"))
    numbered = number_rows(df, ["k"], "n", buckets=7)
    got = [(r.k, r.n) for r in numbered.orderBy("k").collect()]
    keys = sorted(r.k for r in df.collect())
    assert got == [(k, i + 1) for i, k in enumerate(keys)]
    assert number_rows(df.limit(0), ["k"], "n").count() == 0


def test_rekey_keeps_every_row_once(spark, small_dir):
    from tillstar.plans import jobs
    valid = jobs.validate_sales(spark, small_dir)
    rekeyed = jobs.rekey_facts(spark, small_dir)
    assert rekeyed.count() == valid.count() == rekeyed.select("row_seq").distinct().count()
    assert rekeyed.where(F.col("product_key").isNull() | F.col("retailer_key").isNull()).count() == 0


def test_rank_descending_with_ties_and_nulls(spark):
    from decimal import Decimal as D
    from tillstar.plans.reports import rank_descending
    values = [D("5"), D("7"), None, D("7"), D("1"), None, D("5"), D("9")] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, total_sales decimal(38,6)")
    got = {r.id: r.sales_rank for r in rank_descending(df, "total_sales", "sales_rank").collect()}

    def higher(v):
        return sum(1 for w in values if (w is None and v is not None) or
                   (w is not None and v is not None and w > v))
    assert got == {i: 1 + higher(v) for i, v in enumerate(values)}


def test_hot_group_of_copies_collapses_to_one_row(spark):
    # Made-up feed: a third of the rows are copies of one sale, spread over
    # many partitions, some differing only in currency text.
    hot = ("1", "100", "Pen", "B1", "Office", "7", "Shop", "Online", "", "2", "5.00", "15-01-22")
    hot_usd = hot[:10] + ("5USD",) + hot[11:]
    rest = [(str(i + 2), str(200 + i % 50), f"Item {i % 50}", "B2", "Home", "8", "Mall", "Offline",
             "Leeds", "1", "2.50", "16-01-22") for i in range(400)]
    rows = [hot if i % 2 else hot_usd for i in range(200)] + rest
    feed = feed_rows(spark, rows).repartition(16)
    valid = cleaning.valid_rows(feed)
    firsts = {r.sale_id: r.row_seq for r in valid.collect()}
    assert len(firsts) == 401 and firsts["1"] == 1
    outcomes = cleaning.feed_outcomes(feed, "src_file").collect()[0]
    assert (outcomes.raw, outcomes.valid, outcomes.copies) == (600, 401, 199)


def test_facts_are_numbered_without_their_texts(spark, monkeypatch):
    sorted_columns = []

    def noted(df, order_cols, *args, **options):
        sorted_columns.append(set(df.columns))
        return number_rows(df, order_cols, *args, **options)

    monkeypatch.setattr(star, "number_rows", noted)
    valid = cleaning.valid_rows(feed_rows(spark, TIES))
    facts = star.build_star(valid, stored=False)["sales_fact"].orderBy("sale_key").collect()
    assert [(r.sale_key, r.row_seq) for r in facts] == [(1, 1), (2, 3), (3, 4), (4, 5)]
    assert not sorted_columns[-1] & {"product_name", "brand", "category", "retailer_name", "channel", "location"}
