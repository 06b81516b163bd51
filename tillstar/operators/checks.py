"""Integrity checks of the star tables.

Parquet tables enforce no constraints, so each declared constraint is a job
that returns its violations; an empty result means the check passes. A load
publishes only when every check comes back empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar_columns, trimmed_length
from tillstar.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, TEXT_LIMITS


def key_text(table: str) -> Column:
    """The table's key as text: digits for numeric keys, yyyy-mm-dd for dates."""
    return F.col(PRIMARY_KEYS[table]).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table row and required column that is null."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = tables[table]
        # One pass per table: explode the names of the null columns of each row.
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                         lambda x: x.isNotNull())
        frames.append(
            df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
                    F.explode(nulls).alias("column_name")))
    return _union(frames)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values found on more than one row, and null keys, per table."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.where((F.col("occurrences") > 1) | F.col(key).isNull())
            .select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
                    "occurrences"))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Facts whose non-null reference matches no dimension row."""
    fact = tables["sales_fact"]
    frames = []
    for col, (dim, dim_key) in FOREIGN_KEYS.items():
        keys = tables[dim].select(F.col(dim_key).alias("_ref")).distinct()
        orphans = fact.where(F.col(col).isNotNull()).join(
            keys, F.col(col) == F.col("_ref"), "left_anti")
        frames.append(orphans.select("sale_key", F.lit(col).alias("column_name"),
                                     F.col(col).cast("string").alias("value")))
    return _union(frames)


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer than their declared column length."""
    frames = []
    for table, limits in TEXT_LIMITS.items():
        df = tables[table]
        over = F.filter(
            F.array(*[F.when(trimmed_length(F.col(c)) > n,
                             F.struct(F.lit(c).alias("column_name"),
                                      trimmed_length(F.col(c)).alias("length")))
                      for c, n in limits.items()]),
            lambda x: x.isNotNull())
        frames.append(
            df.where(reduce(lambda a, b: a | b,
                            [trimmed_length(F.col(c)) > n for c, n in limits.items()]))
            .select(F.lit(table).alias("table_name"), key_text(table).alias("key_value"),
                    F.explode(over).alias("_v"))
            .select("table_name", "key_value", "_v.column_name", F.col("_v.length").cast("int").alias("length")))
    return _union(frames)


def check_date_attributes(date_dim: DataFrame) -> DataFrame:
    """Calendar rows whose stored parts differ from those of their date, or are null."""
    expected = calendar_columns(F.col("sale_date"))
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(name).cast("string").alias("stored"),
                 expr.cast("string").alias("expected"))
        for name, expr in expected.items()])
    exploded = date_dim.select("sale_date", F.explode(pairs).alias("_p")).select(
        "sale_date", "_p.column_name", "_p.stored", "_p.expected")
    return exploded.where(F.col("stored").isNull()
                          | ~F.col("stored").eqNullSafe(F.col("expected")))


def run_all_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every check of a set of star tables, by name."""
    return {
        "not_null": check_not_null(tables),
        "primary_key": check_primary_key(tables),
        "foreign_keys": check_foreign_keys(tables),
        "lengths": check_lengths(tables),
    }


def check_added_rows(existing: dict[str, DataFrame], added: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every check of rows that are to join existing tables, by name.

    Only added rows are judged: their values, their keys against each other and
    against existing keys, and their references against both old and new
    dimension rows. Facts are numbered upwards, so existing facts are looked up
    only if an added key isn't beyond the largest of them.
    """
    taken = []
    for table, key in PRIMARY_KEYS.items():
        rows = added[table]
        if table == "sales_fact":
            top = existing[table].agg(F.max(key)).first()[0]
            rows = rows.where(F.col(key) <= F.lit(top))
            if top is None or rows.isEmpty():
                continue
        taken.append(rows.join(existing[table].select(key), key, "left_semi").select(
            F.lit(table).alias("table_name"), key_text(table).alias("key_value"), F.lit(2).cast("long").alias("occurrences")))
    merged = {t: existing[t].unionByName(added[t]) for t in PRIMARY_KEYS if t != "sales_fact"}
    return {
        "not_null": check_not_null(added),
        "primary_key": _union([check_primary_key(added), *taken]),
        "foreign_keys": check_foreign_keys(merged | {"sales_fact": added["sales_fact"]}),
        "lengths": check_lengths(added),
    }


def violation_counts(checks: dict[str, DataFrame]) -> dict[str, int]:
    """How many violations each check found, counted in one job."""
    found = _union([df.select(F.lit(name).alias("check")) for name, df in checks.items()])
    counts = {r["check"]: r["n"] for r in found.groupBy("check").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counts.get(name, 0) for name in checks}
