"""Estimate the revenue of months that a retailer failed to report.

Each channel has a curve: how a month compares with its retailers' usual months,
which holds both season and trend. A retailer follows the curve of its channel at
a height of its own, and the reported months around a gap tell that height.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months before and after a gap that tell the retailer's height above the curve.
NEIGHBOURS = 6


def retailer_month_gaps(months: DataFrame) -> DataFrame:
    """One row per month without a total between a retailer's first and last one.

    `months` has retailer_key, channel, month_start and total_sales. Rows of one
    retailer and month add up. Output: retailer_key, month_start, estimated_sales.
    """
    month = F.trunc("month_start", "month").alias("month_start")
    # As decimals sums don't depend on the order of rows.
    known = (months.where("total_sales is not null").groupBy("retailer_key", month)
             .agg(F.sum("total_sales").alias("sales"), F.min("channel").alias("channel")))
    whole = known.groupBy("retailer_key").agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last"), F.count("*").alias("reported"),
        F.avg("sales").alias("usual"), F.min("channel").alias("channel"))
    heights = known.drop("channel").join(whole.select("retailer_key", "usual", "channel"), "retailer_key")
    relative = F.when(F.col("usual") != 0, (F.col("sales") / F.col("usual")).cast("decimal(38,12)"))
    curve = heights.groupBy(F.col("channel").alias("_channel"), F.col("month_start").alias("_month")) \
        .agg(F.avg(relative).cast("double").alias("curve"))

    gapped = whole.where(F.months_between("last", "first") + 1 > F.col("reported"))
    dense = gapped.select("retailer_key", "channel", F.col("usual").cast("double").alias("usual"), F.explode(
        F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    rows = (dense.join(known.drop("channel"), ["retailer_key", "month_start"], "left")
            .join(curve, F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("month_start") == F.col("_month")), "left")
            .withColumn("curve", F.when(F.col("curve") > 0, F.col("curve")).otherwise(1.0)))
    around = Window.partitionBy("retailer_key").orderBy("month_start").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    height = F.coalesce(F.avg(F.col("sales").cast("double") / F.col("curve")).over(around), "usual")
    return rows.withColumn("estimated_sales", height * F.col("curve")).where("sales is null").select(
        "retailer_key", "month_start", "estimated_sales")
