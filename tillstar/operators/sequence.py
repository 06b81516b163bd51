"""Gap-free numbering of rows in a global order, without a single-task window.

An unpartitioned `row_number()` sends every row to one task. Instead the
ordering key is cut into buckets at approximate quantiles (computed once, so
the cut points are constants of the plan and a recomputed task sees the same
buckets), rows are numbered within their bucket, and each bucket adds the
number of rows in all earlier buckets. The bucket-count table has one row per
bucket, so broadcasting it is bounded by the bucket count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import materialize

#: Error of a cut point, as a share of one bucket: buckets stay even however many there are.
BUCKET_ERROR = 0.1


def number_rows(df: DataFrame, order_cols: list[str], out_col: str,
                start: int = 1, buckets: int | None = None, stored: bool = False,
                keys: DataFrame | None = None) -> DataFrame:
    """Add `out_col` = start, start+1, ... in ascending order of `order_cols`.

    The first order column must be numeric and the order columns must
    identify rows uniquely, which makes the numbering deterministic (and so
    safe to recompute after a lost executor). `buckets` defaults to the
    session's shuffle partition count. `stored` says the input is already a
    cheap read of stored data, so it is not checkpointed again. `keys`, stored
    rows with the same values of the first order column, spares even that: the
    cut points and bucket counts come from them, and `df` is read once.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The cut points, the bucket counts and the numbering all read the input:
    # compute it once.
    if keys is None:
        df = keys = df if stored else materialize(df)
    lead = order_cols[0]
    cuts = sorted({c for c in keys.approxQuantile(lead, [i / n for i in range(1, n)], BUCKET_ERROR / n)
                   if math.isfinite(c)}) if n > 1 else []
    # Bucketizer needs at least one inner cut; any value keeps the order.
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket")
    bucketed, bucketed_keys = (bucketizer.transform(rows.withColumn("_key", F.col(lead).cast("double")))
                               for rows in (df, keys))
    counts = bucketed_keys.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = bucketed.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(
        out_col, (F.col("_offset") + F.row_number().over(within) - 1 + F.lit(start)).cast("bigint")
    ).drop("_key", "_bucket", "_offset")
