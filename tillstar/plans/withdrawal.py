"""Withdraw faulty landing files from a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import clean_columns, is_malformed, record_mark, short_mark
from tillstar.plans.load import known_records, on_days, publish_added, stage
from tillstar.schemas import STAR_TABLES
from tillstar.sources.warehouse import Warehouse, new_batch_id


def _days(rows: DataFrame) -> str:
    """The condition that a row is dated as one of `rows`: days are few, however many sales there are."""
    return on_days(r[0] for r in rows.select("sale_date").distinct().collect())


def _marked(feed: DataFrame) -> DataFrame:
    """Where well-formed rows landed, with their dates and marks."""
    cleaned = clean_columns(feed.where(~is_malformed()))
    return cleaned.select("row_seq", "src_file", "src_line", "sale_date",
                          short_mark(record_mark()).alias("mark"))


def withdraw_files(wh: Warehouse, feed: DataFrame, files: DataFrame) -> None:
    """Take the landing files named in `files` (src_file) out, as if they had never been delivered.

    A sale stays, with its key, while any other file in `feed` delivered a copy of
    it, earlier or later. A refused row stays on the same terms, and then names the
    first place where it is still delivered. Dimension rows stay, as other systems
    may hold their keys. Only facts of days that lose a sale are written again;
    readers see the old ones until all is checked and published. Later merges and
    reloads pass over withdrawn files, and a second withdrawal changes nothing.

    `feed` holds all landed files that the warehouse was loaded from. Facts that no
    feed delivered, such as those of adopted tables, are never touched.
    """
    base, batch = wh.latest(), new_batch_id()
    earlier = wh.read("withdrawn_files", base)
    new = stage(wh, files.select("src_file").distinct().join(earlier, "src_file", "left_anti"), batch, "files")
    if new.isEmpty():
        return
    withdrawn = stage(wh, _marked(feed.join(new, "src_file", "left_semi")), batch, "withdrawn_rows")
    records = withdrawn.select("mark", "sale_date").distinct()
    # Where the first copy of each of these records lies from now on, if there is one. Copies agree on the date.
    # Inner joins with distinct marks: Spark would move semi joins below the marks, and then move whole rows.
    places = stage(wh, _marked(feed.join(new.unionByName(earlier), "src_file", "left_anti")).where(_days(withdrawn))
                   .join(records.select("mark"), "mark")
                   .groupBy("mark").agg(F.min(F.struct("row_seq", "src_file", "src_line")).alias("place")), batch, "places")
    lost = stage(wh, records.join(places, "mark", "left_anti"), batch, "lost_records")
    lost_sales = stage(wh, known_records(wh, base, _days(lost)).join(lost.select("mark"), "mark")
                       .select("row_seq", "sale_date"), batch, "lost_sales")
    facts = wh.read("sales_fact", base, unseen=True)
    in_days = _days(lost_sales.where("sale_date is not null"))

    refused = wh.read("rejected_rows", base)
    moved = (refused.join(new, "src_file", "left_semi").select("row_seq", "reason")
             .join(withdrawn.select("row_seq", "mark"), "row_seq").join(places, "mark").select("place.*", "reason"))
    kept = base.keeping("sales_fact", f"sale_date is null or not {in_days}") \
        .keeping("waiting_facts", f"sale_date is null or not {in_days}").without(["rejected_rows"])
    added = {t: wh.read(t, base).limit(0) for t in STAR_TABLES} | {
        "sales_fact": facts.where(in_days).join(lost_sales.select("row_seq"), "row_seq", "left_anti"),
        "forgotten_records": lost_sales.select("row_seq"),
        "rejected_rows": refused.join(new, "src_file", "left_anti").unionByName(moved),
        "withdrawn_files": new}
    publish_added(wh, base, kept, batch, added, "withdrawal", facts.where(in_days).drop("row_seq"))
