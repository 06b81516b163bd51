"""Repair a warehouse that was published without checks, and replay its quarantine."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import trimmed_length
from tillstar.operators.checks import run_all_checks, violation_counts
from tillstar.operators.cleaning import clean_columns, is_malformed, reason_of, reject_code
from tillstar.operators.merge import incremental_merge
from tillstar.operators.star import date_rows
from tillstar.plans.load import publish_added, stage
from tillstar.schemas import CLEAN_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, STAR_TABLES, TEXT_LIMITS
from tillstar.sources.warehouse import PublishError, Warehouse, new_batch_id


def _value_faults(table: str) -> Column:
    """The first fault of a row's own values, null if it has none."""
    key = PRIMARY_KEYS[table]
    faults = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in dict.fromkeys([key, *REQUIRED_COLUMNS[table]])]
    faults += [F.when(trimmed_length(F.col(c)) > n, F.lit(f"{c} is too long")) for c, n in TEXT_LIMITS.get(table, {}).items()]
    return F.coalesce(*faults)


def judged_rows(rows: DataFrame, table: str) -> DataFrame:
    """Rows of a star table with `fault`: a missing or too long value, or for dimensions a key on several rows."""
    rows = rows.withColumn("fault", _value_faults(table))
    if table == "sales_fact":
        return rows
    key = PRIMARY_KEYS[table]
    repeated = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(F.col(key).alias("_key"))
    return (rows.join(repeated, F.col(key) == F.col("_key"), "left")
            .withColumn("fault", F.coalesce("fault", F.when(F.col("_key").isNotNull(), F.lit(f"{key} is repeated"))))
            .drop("_key"))


def set_aside(rows: DataFrame, table: str) -> DataFrame:
    """Judged rows that have a fault, as the warehouse keeps them."""
    values = F.to_json(F.struct(*[c for c in rows.columns if c != "fault"]))
    return rows.where("fault is not null").select(
        F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).cast("string").alias("key_value"),
        F.col("fault").alias("reason"), values.alias("row_json"))


def _missing_keys(facts: DataFrame, key: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Keys that facts refer to and that no dimension row has: few, so joins with them needn't move the facts."""
    return (facts.select(key).where(F.col(key).isNotNull()).distinct()
            .join(dimension.select(F.col(dim_key).alias(key)), key, "left_anti").select(F.col(key).alias(f"_{key}")))


def repair(wh: Warehouse) -> None:
    """Make the published tables meet every constraint without losing revenue.

    Dimension rows with a fault and facts without quantity or price are set aside
    with the reason. Missing calendar rows are added. A reference to a product or
    retailer that isn't there becomes null, and its old value is kept in
    lost_references. Sound tables stay as they are. Raises PublishError, changing
    nothing, if a violation remains (such as a repeated sale key).
    """
    base = wh.latest()
    if not any(violation_counts(run_all_checks(wh.read_all(base))).values()):
        return
    batch = new_batch_id()
    judged = {t: stage(wh, judged_rows(wh.read(t, base, unseen=True), t), batch, t) for t in STAR_TABLES}
    sound = {t: rows.where("fault is null").drop("fault") for t, rows in judged.items()}
    facts, lost = sound["sales_fact"], []
    for key in ("product_key", "retailer_key"):
        dim, dim_key = FOREIGN_KEYS[key]
        missing = stage(wh, _missing_keys(facts, key, sound[dim], dim_key), batch, f"missing_{key}")
        lost.append(sound["sales_fact"].join(missing, F.col(key) == F.col(f"_{key}")).select(
            "sale_key", F.lit(key).alias("column_name"), F.col(key).cast("string").alias("value")))
        facts = facts.join(missing, F.col(key) == F.col(f"_{key}"), "left") \
            .withColumn(key, F.when(F.col(f"_{key}").isNull(), F.col(key))).drop(f"_{key}")
    dates = _missing_keys(facts, "sale_date", sound["date_dim"], "sale_date")
    written = sound | {
        "sales_fact": facts, "date_dim": sound["date_dim"].unionByName(date_rows(dates, "_sale_date")),
        "set_aside": reduce(DataFrame.unionByName, [set_aside(rows, t) for t, rows in judged.items()]),
        "lost_references": reduce(DataFrame.unionByName, lost)}
    wh.write_batch(written, batch)
    left = {k: n for k, n in violation_counts(run_all_checks({t: wh.read_batch(t, batch) for t in STAR_TABLES})).items() if n}
    if left:
        raise PublishError(f"the repair leaves violations, nothing published: {left}")
    # Report totals, if any, would have to start anew.
    wh.publish(base.without([*STAR_TABLES, "report_totals", "waiting_facts"]).adding(batch, written), "repair")


def replay_quarantine(wh: Warehouse, feed: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Judge quarantined feed rows again, now that only `id_columns` must be digits, and load those that pass.

    Returns one row per quarantined row: row_seq, old_reason, new_reason (null if
    it passes) and the keys of its new fact. Loaded rows leave the quarantine,
    the others get their new reason. Rows that `feed` lacks stay as they are.
    """
    base, batch = wh.latest(), new_batch_id()
    held = wh.read("rejected_rows", base)
    wanted = held.select("row_seq", F.col("reason").alias("old_reason"))
    rows = clean_columns(feed.withColumn("_malformed", is_malformed()))
    reason = F.when(F.col("_malformed"), F.lit("malformed")).otherwise(reason_of(reject_code(id_columns)))

    def judge(found: DataFrame, name: str) -> DataFrame:
        return stage(wh, found.select(*CLEAN_COLUMNS, "old_reason", reason.alias("new_reason")), batch, name)

    # Refused rows fail the usual rules, so sound ones needn't be moved to find them,
    # unless a load had other ID columns: what is missing is looked up among all rows.
    judged = judge(rows.where(F.col("_malformed") | (reject_code() > 0)).join(wanted, "row_seq"), "judged_again")
    missing = stage(wh, wanted.join(judged, "row_seq", "left_anti"), batch, "not_found")
    if not missing.isEmpty():
        judged = judged.unionByName(judge(rows.join(missing, "row_seq"), "judged_last"))
    added = incremental_merge(wh.read_all(base), judged.where("new_reason is null").select(*CLEAN_COLUMNS))
    added["sales_fact"] = stage(wh, added["sales_fact"], batch, "facts")
    verdicts = judged.select("row_seq", "old_reason", "new_reason")
    still = held.join(verdicts, "row_seq", "left").where("old_reason is null or new_reason is not null").select(
        "row_seq", "src_file", "src_line", F.coalesce("new_reason", "reason").alias("reason"))
    # A row may have landed elsewhere than the copy that was first read, so its place is noted again.
    stage(wh, judged.where("new_reason is null").select(*CLEAN_COLUMNS), batch, "first_copies")
    publish_added(wh, base, base.without(["rejected_rows"]).adding(batch, ["records"]), batch,
                  added | {"rejected_rows": still}, "quarantine replay")
    return verdicts.join(added["sales_fact"].select("row_seq", "sale_key", "product_key", "retailer_key"), "row_seq", "left")
