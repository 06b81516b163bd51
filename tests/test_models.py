"""Category imputation, revenue forecast and estimates of unreported months, judged on held-out data."""

from pyspark.sql import functions as F

from tillstar.operators import cleaning
from tillstar.plans import reports
from tillstar.plans.forecast import forecast_monthly_revenue
from tillstar.plans.imputation import impute_categories, is_blank, predict_categories, train_category_model
from tillstar.plans.month_gaps import retailer_month_gaps
from tillstar.sources.tables import read_feed, read_star, read_table


def test_imputation_beats_the_majority_class_on_held_out_rows(spark, data_root):
    rows = cleaning.first_copies(read_feed(spark, f"{data_root}/sf0.01"))
    labelled = rows.where(~is_blank(F.col("category")))
    held = F.abs(F.xxhash64("row_seq")) % 5 == 0
    model = train_category_model(labelled.where(~held))
    scored = predict_categories(model, labelled.where(held))
    accuracy = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).collect()[0][0]
    majority = (labelled.where(~held).groupBy("category").count().orderBy(F.desc("count")).first()["count"]
                / labelled.where(~held).count())
    assert accuracy > 0.8 and accuracy > majority + 0.3


def test_imputation_keeps_all_rows_and_fills_every_blank_category(spark, data_root):
    rows = cleaning.first_copies(read_feed(spark, f"{data_root}/sf0.001"))
    filled = impute_categories(rows)
    assert filled.count() == rows.count()
    assert filled.where("imputed").count() == rows.where(is_blank(F.col("category"))).count() > 0
    assert filled.where(is_blank(F.col("category"))).count() == 0


def test_forecast_backtest_beats_the_flat_average(spark, data_root):
    star = read_star(spark, f"{data_root}/sf0.01")
    monthly = reports.revenue_by_year_month_channel(star["sales_fact"], star["date_dim"], star["retailer_dim"])
    month_index = F.col("year") * 12 + F.col("month")
    last = monthly.agg(F.max(month_index)).collect()[0][0]
    train, test = monthly.where(month_index <= last - 12), monthly.where(month_index > last - 12)
    fc = forecast_monthly_revenue(train)
    joined = fc.join(test, ["channel", "year", "month"]).where(F.col("channel").isNotNull())
    err = joined.agg(F.sum(F.abs(F.col("forecast_sales") - F.col("total_sales")))).collect()[0][0]
    avg = train.groupBy("channel").agg(F.avg("total_sales").alias("a"))
    flat = joined.join(avg, "channel").agg(F.sum(F.abs(F.col("a") - F.col("total_sales")))).collect()[0][0]
    assert joined.count() > 0
    assert float(err) < float(flat), (err, flat)
    assert fc.groupBy("channel").count().where("count != 12").count() == 0


def test_imputation_without_any_category_leaves_blanks(spark, data_root):
    rows = cleaning.first_copies(read_feed(spark, f"{data_root}/sf0.001")).withColumn("category", F.lit(""))
    filled = impute_categories(rows)
    assert filled.count() == rows.count() and filled.where("imputed or category != ''").count() == 0


def test_hidden_months_are_estimated_within_a_tenth(spark, data_root):
    months = read_table(spark, f"{data_root}/sf0.01", "retailer_months")
    hidden = F.pmod(F.xxhash64("month_key"), F.lit(10)) == 3
    gaps = retailer_month_gaps(months.withColumn("total_sales", F.when(~hidden, F.col("total_sales"))))
    found = gaps.join(months.where(hidden & F.col("total_sales").isNotNull()), ["retailer_key", "month_start"])
    close = F.abs(F.col("estimated_sales") - F.col("total_sales")) <= 0.1 * F.abs("total_sales")
    count, share, missing = found.agg(F.count("*"), F.avg(close.cast("int")), F.count_if(F.col("estimated_sales").isNull())).first()
    assert count > 150 and share >= 0.6 and missing == 0, (count, share, missing)


def test_gaps_lie_between_reported_months(spark):
    # Made-up totals for the test: a month without a row, one without a total, and one reported in two rows.
    rows = [(1, "A", "2020-01-01", 10), (1, "A", "2020-02-01", None), (1, "A", "2020-04-01", 4), (1, "A", "2020-04-15", 6),
            (2, "A", "2020-01-01", None), (2, "A", "2020-03-01", 5), (2, "A", "2020-05-01", None), (3, "B", "2020-01-01", None)]
    months = spark.createDataFrame(rows, "retailer_key long, channel string, month_start string, total_sales int")
    got = retailer_month_gaps(months.withColumns({"month_start": F.col("month_start").cast("date"),
                                                  "total_sales": F.col("total_sales").cast("decimal(18,6)")})).collect()
    assert sorted((r.retailer_key, r.month_start.month, r.estimated_sales) for r in got) == [(1, 2, 10.0), (1, 3, 10.0)]
