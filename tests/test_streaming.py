"""Streaming ingest: restartable, and equal to the batch load."""

from pyspark.sql import functions as F

from tests.conftest import feed_rows
from tillstar.operators import cleaning
from tillstar.plans import feed_reports
from tillstar.streaming import feed_stream


def test_stream_with_restart_equals_batch(spark, tmp_path, odd_dir):
    from tillstar.sources.tables import read_feed
    feed = read_feed(spark, odd_dir)
    cuts = [0, 8000, 16000, 24000, None]
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))

    def land(i):
        part = feed.where(F.col("row_seq") >= cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("row_seq") < cuts[i + 1])
        part.orderBy("row_seq").coalesce(1).write.mode("append").parquet(landing)

    land(0)
    land(1)
    feed_stream.run_feed_stream(spark, landing, out, ckpt)  # stops after two files
    land(2)
    land(3)
    feed_stream.run_feed_stream(spark, landing, out, ckpt)  # resumes from the checkpoint

    valid = cleaning.valid_rows(feed)
    streamed = feed_stream.streamed_valid_rows(spark, out)
    assert streamed.count() == valid.count()
    assert streamed.exceptAll(valid).count() == 0 and valid.exceptAll(streamed).count() == 0
    monthly = feed_stream.streamed_monthly_revenue(spark, out)
    batch = feed_reports.revenue_by_year_month_channel(valid)
    assert monthly.exceptAll(batch).count() == 0 and batch.exceptAll(monthly).count() == 0
    hourly = feed_stream.streamed_hourly_counts(spark, out)
    totals = hourly.agg(*[F.sum(c).alias(c) for c in ("received", "valid", "rejected", "copies")]).collect()[0]
    assert totals.received == feed.count() == totals.valid + totals.rejected + totals.copies
    assert totals.rejected == cleaning.rejected_rows(feed).count()


def test_files_out_of_landing_order_lose_nothing(spark, tmp_path):
    # Made-up sales: the file with the highest numbers lands first, and a copy comes last.
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    sale = ("10", "Pen", "B1", "Office", "7", "Shop", "Online", "", "1", "5.00", "01-03-23")
    for seq, ids in ((50, ["1"]), (10, ["2", "3"]), (70, ["1"])):
        feed_rows(spark, [(i, *sale) for i in ids], start_seq=seq).write.mode("append").parquet(landing)
        feed_stream.run_feed_stream(spark, landing, out, ckpt)
    rows = feed_stream.streamed_valid_rows(spark, out).collect()
    assert sorted(int(r.sale_id) for r in rows) == [1, 2, 3]


def test_watermark_drops_days_already_closed(spark, tmp_path):
    # Made-up sales: the third lands after its day has been closed.
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    day = ("1", "10", "Pen", "B1", "Office", "7", "Shop", "Online", "", "1", "5.00")
    batches = [[(*day, "01-03-23")], [(*day[:1], "2", *day[2:], "20-03-23")],
               [(*day[:1], "3", *day[2:], "01-03-23")], [(*day[:1], "4", *day[2:], "30-03-23")]]
    for i, rows in enumerate(batches):
        feed_rows(spark, rows, start_seq=i + 1).write.mode("append").parquet(landing)
        feed_stream.run_daily_revenue_watermarked(spark, landing, out, ckpt, delay="2 days")
    closed = {(r.sale_date.day, r.total_sales) for r in spark.read.parquet(out).collect()}
    assert (1, 5) in closed and (20, 5) in closed  # the late copy of March 1st is dropped
    assert all(total == 5 for _, total in closed)


def test_small_totals_take_one_file_and_state_few_parts(spark, tmp_path, monkeypatch):
    # Made-up sales.
    monkeypatch.setattr(feed_stream, "STATE_PARTITIONS", 2)
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    rows = [(str(i), "10", "Pen", "B1", "Office", "7", "Shop", f"Channel {i}", "", "1", "5.00", "01-03-23") for i in range(9)]
    feed_rows(spark, rows).write.parquet(landing)
    own = spark.conf.get("spark.sql.shuffle.partitions")
    feed_stream.run_feed_stream(spark, landing, out, ckpt)
    assert spark.conf.get("spark.sql.shuffle.partitions") == own
    parts = {f.name for f in (tmp_path / "ckpt/first_copies/state/0").iterdir() if f.name.isdigit()}
    assert parts == {"0", "1"}
    assert len(list((tmp_path / "out/monthly").glob("batch_id=0/part-*"))) == 1
    assert feed_stream.streamed_monthly_revenue(spark, out).count() == 9
