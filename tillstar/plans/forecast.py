"""Forecast monthly revenue per channel beyond the end of the warehouse.

The model is a level times a seasonal index, fitted per channel from its
monthly revenue history (one row per channel and month, so every step is a
small grouped computation):

- level: the channel's mean monthly revenue over its history;
- index: for each calendar month, the mean revenue of that month over the
  mean of all months, shrunk towards 1 by n / (n + SHRINK) where n is the
  number of years that month was observed, so one unusual year moves the
  forecast only a little.

Months without sales count as zero. A backtest on the last twelve months
(see the tests) checks the model against a flat average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import REVENUE_TYPE

SHRINK = 3.0


def monthly_history(monthly: DataFrame) -> DataFrame:
    """Dense monthly revenue per channel: (channel, m, sales) with m = year*12 + month - 1."""
    rev = monthly.select("channel", (F.col("year") * 12 + F.col("month") - 1).alias("m"),
                         F.coalesce("total_sales", F.lit(0)).alias("sales"))
    ends = rev.groupBy("channel").agg(F.min("m").alias("lo")).withColumn(
        "hi", rev.select(F.max("m")).scalar())
    months = ends.select("channel", F.explode(F.sequence("lo", "hi")).alias("m"))
    sales = rev.select(F.col("channel").alias("_channel"), F.col("m").alias("_m"), "sales")
    joined = months.join(sales, months["channel"].eqNullSafe(sales["_channel"])
                         & (months["m"] == sales["_m"]), "left")
    return joined.select("channel", "m", F.coalesce("sales", F.lit(0)).alias("sales"))


def forecast_monthly_revenue(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the `horizon` months after the last month of `monthly`.

    `monthly` has year, month, channel and total_sales. Output: channel,
    year, month, forecast_sales, level and seasonal_index.
    """
    hist = monthly_history(monthly).withColumn("cal", F.col("m") % 12)
    level = hist.groupBy("channel").agg(F.avg("sales").alias("level"))
    by_cal = hist.groupBy("channel", "cal").agg(F.avg("sales").alias("cal_mean"),
                                                F.count(F.lit(1)).alias("years"))
    raw = F.when(F.col("level") != 0, F.col("cal_mean") / F.col("level")).otherwise(F.lit(1.0))
    weight = F.col("years") / (F.col("years") + F.lit(SHRINK))
    joined_levels = by_cal.join(level, by_cal["channel"].eqNullSafe(level["channel"]))
    index = joined_levels.select(
        by_cal["channel"].alias("_channel"), F.col("cal").alias("_cal"), "level",
        (F.lit(1.0) + (raw - 1.0) * weight).cast("double").alias("seasonal_index"))
    hi = hist.select(F.max("m")).scalar()
    steps = level.select("channel", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")).withColumn(
        "m", hi + F.col("k")).withColumn("cal", F.col("m") % 12).drop("level")
    joined = steps.join(index, steps["channel"].eqNullSafe(index["_channel"])
                        & (steps["cal"] == index["_cal"]), "left")
    idx = F.coalesce("seasonal_index", F.lit(1.0))
    return joined.select(
        "channel",
        F.floor(F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        (F.col("level").cast("double") * idx).cast(REVENUE_TYPE).alias("forecast_sales"),
        F.col("level").cast(REVENUE_TYPE).alias("level"),
        idx.alias("seasonal_index"))
