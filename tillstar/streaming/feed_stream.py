"""Stream the landed feed into valid rows, quarantine and running totals.

The feed lands as Parquet files, read in arrival order (`maxFilesPerTrigger`
keeps micro-batches small and ordered; files land in landing-number order).
Two restartable queries read the landing folder, both in the JVM:

1. First copies: rows are cleaned (stateless expressions) and aggregated per
   record (the twelve cleaned columns) in update mode, keeping the smallest
   landing number, the first copy's file, line and landing time (`min_by`)
   and the reject code. The state (one entry per distinct record, so a copy
   is recognised however late it lands) lives in RocksDB and the checkpoint,
   and copies are combined map-side within each micro-batch. A record whose
   smallest landing number is above every number of earlier micro-batches
   is new: it is judged and written as a valid or a rejected row.
2. Arrivals: malformed rows go straight to the quarantine, and rows are
   counted per hour of arrival.

Each micro-batch writes into folders named by its batch id, overwriting them
on a replay, and records the largest landing number it saw; with the
checkpoints a restart loses and repeats nothing. Running totals are sums of
the per-batch partials (a few rows per batch).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.cleaning import clean_columns, is_malformed, reason_of, reject_code, reject_reason
from tillstar.plans.reports import revenue
from tillstar.schemas import CLEAN_COLUMNS, FEED_DATA_COLUMNS, REVENUE_TYPE
from tillstar.session import path_exists

FEED_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in FEED_DATA_COLUMNS],
])

_CLEAN_TYPES = {"quantity": T.IntegerType(), "price": T.DecimalType(18, 6), "sale_date": T.DateType()}
VALID_SCHEMA = T.StructType([T.StructField("row_seq", T.LongType()),
                             *[T.StructField(c, _CLEAN_TYPES.get(c, T.StringType()))
                               for c in FEED_DATA_COLUMNS]])


def read_landed(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landed feed as a stream, files taken in arrival order."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


#: Most parts of a stream's state. Each opens and saves a store in every micro-batch,
#: and their number can't change once a checkpoint exists.
STATE_PARTITIONS = 48

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"
_ADAPTIVE = "spark.sql.adaptive.enabled"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB (on local disk, snapshotted to the
    checkpoint) rather than executor memory, unless a provider is chosen.
    The first-copy state holds one entry per distinct record ever seen."""
    current = spark.conf.get(_PROVIDER, None)
    if current in (None, _DEFAULT_PROVIDER):
        spark.conf.set(_PROVIDER, _ROCKSDB)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block with a setting of the session changed."""
    own = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, own)


def first_copy_updates(stream: DataFrame) -> DataFrame:
    """Per record updated in a micro-batch: its first copy and reject code."""
    # The time of a micro-batch is one value that a replay repeats: a record is new
    # while its first and last micro-batch are the same, in whatever order files land.
    cleaned = clean_columns(stream.where(~is_malformed())).withColumn("_batch_time", F.current_timestamp())
    return cleaned.groupBy(*FEED_DATA_COLUMNS).agg(
        F.min("row_seq").alias("row_seq"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new"),
        F.min_by("src_file", "row_seq").alias("src_file"),
        F.min_by("src_line", "row_seq").alias("src_line"),
        F.min_by("loaded_at", "row_seq").alias("loaded_at"),
        F.max(reject_code()).alias("_reject_code"))


def _put(df: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")


def _write_first_copies(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    # The updates feed several writes: store them once (by batch id, so a
    # replay overwrites) and read them back, rather than re-running the
    # stateful step for each write.
    _put(batch, out_dir, "_updates", batch_id)
    batch = spark.read.parquet(f"{out_dir}/_updates/batch_id={batch_id}")
    # Streams switch adaptive plans off for the sake of their state, which these writes don't touch.
    with _setting(spark, _ADAPTIVE, "true"):
        _write_judged(batch, batch_id, out_dir)


def _write_judged(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    new = batch.where("_new").withColumn("reason", reason_of(F.col("_reject_code")))
    valid = new.where(F.col("reason").isNull())
    _put(valid.select(*CLEAN_COLUMNS), out_dir, "valid", batch_id)
    _put(new.where(F.col("reason").isNotNull()).select("row_seq", "src_file", "src_line", "reason"),
         out_dir, "quarantine", batch_id)
    _put(valid.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                       "channel").agg(
        F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity")), out_dir, "monthly", batch_id)
    _put(new.groupBy(F.date_trunc("hour", "loaded_at").alias("window_start")).agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected")),
        out_dir, "judged_hourly", batch_id)


def _write_arrivals(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    # Stateless: each write re-reads the micro-batch's files.
    batch = batch.withColumn("_malformed", is_malformed())
    _put(batch.where("_malformed").select("row_seq", "src_file", "src_line",
                                          F.lit("malformed").alias("reason")),
         out_dir, "quarantine_malformed", batch_id)
    _put(batch.groupBy(F.date_trunc("hour", "loaded_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("_malformed"), 1)).alias("malformed")),
        out_dir, "arrivals", batch_id)


def run_feed_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                    checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Process everything landed so far, then stop; a later call resumes."""
    use_disk_backed_state(spark)
    landed = read_landed(spark, landing_dir, files_per_batch)
    parts = min(int(spark.conf.get(_PARTITIONS)), STATE_PARTITIONS)
    with _setting(spark, _PARTITIONS, str(parts)):
        firsts = (first_copy_updates(landed)
                  .writeStream.outputMode("update")
                  .foreachBatch(lambda df, bid: _write_first_copies(df, bid, out_dir))
                  .option("checkpointLocation", f"{checkpoint_dir}/first_copies")
                  .trigger(availableNow=True).start())
        # Side by side: one query's tasks fill the cores while the other saves its progress.
        arrivals = (landed.writeStream
                    .foreachBatch(lambda df, bid: _write_arrivals(df, bid, out_dir))
                    .option("checkpointLocation", f"{checkpoint_dir}/arrivals")
                    .trigger(availableNow=True).start())
        try:
            firsts.awaitTermination()
            arrivals.awaitTermination()
        finally:  # if one fails, the other must not go on alone
            firsts.stop()
            arrivals.stop()


def _read_output(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, f"{out_dir}/{name}"):  # nothing written yet
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")


def streamed_valid_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_output(spark, out_dir, "valid", VALID_SCHEMA).select(*CLEAN_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
            .unionByName(spark.read.parquet(f"{out_dir}/quarantine_malformed").drop("batch_id")))


def streamed_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue and units per (year, month, channel): the sum of batch partials."""
    parts = spark.read.parquet(f"{out_dir}/monthly")
    return parts.groupBy("year", "month", "channel").agg(
        F.sum("total_sales").cast(REVENUE_TYPE).alias("total_sales"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"))


def streamed_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows received, valid, rejected and repeated per hour of arrival.

    Copies are what remains of an hour's rows once valid and rejected ones
    (first copies judged, plus malformed rows) are counted.
    """
    arrivals = spark.read.parquet(f"{out_dir}/arrivals").groupBy("window_start").agg(
        F.sum("received").alias("received"), F.sum("malformed").alias("malformed"))
    judged = spark.read.parquet(f"{out_dir}/judged_hourly").groupBy("window_start").agg(
        F.sum("valid").alias("valid"), F.sum("rejected").alias("rejected_first"))
    joined = arrivals.join(judged, "window_start", "left").fillna(0, ["valid", "rejected_first"])
    rejected = F.col("rejected_first") + F.col("malformed")
    return joined.select(
        "window_start", F.col("received").cast("bigint").alias("received"),
        F.col("valid").cast("bigint").alias("valid"), rejected.cast("bigint").alias("rejected"),
        (F.col("received") - F.col("valid") - rejected).cast("bigint").alias("copies"))


def daily_revenue_watermarked(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Revenue and units per sale day and channel, closed by a watermark.

    Event time is the sale day. A day is emitted once the watermark (the
    latest sale day seen minus `delay`) passes its end; rows for a day that
    is already closed are dropped. Copies within the watermark are dropped, and
    so are sales dated after the day they landed: one mistyped year would
    close every day before it.
    """
    cleaned = clean_columns(stream.where(~is_malformed()))
    past = F.col("sale_date") <= F.to_date("loaded_at")
    valid = cleaned.where(reject_reason().isNull() & past).withColumn(
        "event_time", F.col("sale_date").cast("timestamp"))
    deduped = valid.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(FEED_DATA_COLUMNS)
    return (deduped.groupBy(F.window("event_time", "1 day"), "channel")
            .agg(F.sum(revenue()).cast(REVENUE_TYPE).alias("total_sales"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .select(F.to_date(F.col("window.start")).alias("sale_date"), "channel",
                    "total_sales", "total_quantity"))


def run_daily_revenue_watermarked(spark: SparkSession, landing_dir: str, out_dir: str,
                                  checkpoint_dir: str, delay: str = "7 days", files_per_batch: int = 1) -> DataFrame:
    """Run the watermarked daily aggregation over what has landed; closed days."""
    use_disk_backed_state(spark)
    query = (daily_revenue_watermarked(read_landed(spark, landing_dir, files_per_batch), delay)
             .writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_dir)
