"""Two-state scans over ordered rows, split into blocks so no group is one task.

Some per-row facts depend on every earlier row of a group: whether a CSV line
starts inside a quoted field depends on all earlier lines of its file. Each
row is a function of the incoming state, one of four: keep, flip, set 0 or
set 1. Composing such functions only needs the last 'set' before a row and
the parity of the flips after it, which built-in window aggregates give.

The scan runs in fixed-size blocks of the order key: first within each block
(a window partitioned by group and block), then over the per-block summaries
of a group (one row per block), and the block's incoming state is joined
back. A group with a third of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _exclusive_compose(df: DataFrame, partition: list[str], order: str,
                       f0: str, f1: str, out0: str, out1: str) -> DataFrame:
    """Add (out0, out1): the composition of all earlier rows' functions,
    applied to incoming state 0 and 1. Rows are functions (f0, f1)."""
    is_set = F.col(f0) == F.col(f1)
    is_flip = (F.col(f0) == 1) & (F.col(f1) == 0)
    w_in = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_ex = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_flips_in", F.sum(is_flip.cast("int")).over(w_in))
    set_pos = F.when(is_set, F.col(order))
    staged = staged.withColumns({
        "_set_val": F.max_by(F.when(is_set, F.col(f0)), set_pos).over(w_ex),
        "_set_flips": F.max_by(F.when(is_set, F.col("_flips_in")), set_pos).over(w_ex),
        "_has_set": F.max(is_set.cast("int")).over(w_ex),
        "_flips_ex": F.coalesce(F.sum(is_flip.cast("int")).over(w_ex), F.lit(0)),
    })
    after_set = (F.col("_set_val") + F.col("_flips_ex") - F.col("_set_flips")) % 2
    def applied(s: int) -> Column:
        return F.when(F.col("_has_set") == 1, after_set).otherwise((F.lit(s) + F.col("_flips_ex")) % 2)
    return staged.withColumns({out0: applied(0).cast("int"), out1: applied(1).cast("int")}).drop(
        "_flips_in", "_set_val", "_set_flips", "_has_set", "_flips_ex")


def incoming_state(df: DataFrame, group: str, order: str, f0: str, f1: str,
                   initial: int = 0, block_size: int = 1 << 16) -> DataFrame:
    """Add `_state_in`: the state before each row, starting each group at `initial`.

    `f0`/`f1` are the state after the row given incoming state 0/1. `order`
    must be an integer column, unique within a group.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size))
    inner = _exclusive_compose(blocked, [group, "_block"], order, f0, f1, "_p0", "_p1")
    # The whole block's function: the last row's function after its prefix.
    last = F.max_by(F.struct("_p0", "_p1", F.col(f0).alias("_f0"), F.col(f1).alias("_f1")),
                    F.col(order))
    summary = inner.groupBy(group, "_block").agg(last.alias("_last")).select(
        group, "_block",
        F.when(F.col("_last._p0") == 0, F.col("_last._f0")).otherwise(F.col("_last._f1")).alias("_b0"),
        F.when(F.col("_last._p1") == 0, F.col("_last._f0")).otherwise(F.col("_last._f1")).alias("_b1"))
    starts = _exclusive_compose(summary, [group], "_block", "_b0", "_b1", "_q0", "_q1").select(
        group, "_block",
        (F.col("_q1") if initial else F.col("_q0")).alias("_block_in"))
    joined = inner.join(starts, [group, "_block"])
    state = F.when(F.col("_block_in") == 0, F.col("_p0")).otherwise(F.col("_p1"))
    return joined.withColumn("_state_in", state).drop("_p0", "_p1", "_block_in")


def last_marked_position(df: DataFrame, group: str, order: str, mark: Column,
                         out: str) -> DataFrame:
    """Add `out`: the largest `order` value at or before each row where `mark`
    holds, within its group (null if none). Uses the `_block` column that
    `incoming_state` leaves behind."""
    w_in = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    marked = df.withColumn("_mark_pos", F.when(mark, F.col(order)))
    within = marked.withColumn("_within", F.max("_mark_pos").over(w_in))
    per_block = marked.groupBy(group, "_block").agg(F.max("_mark_pos").alias("_bmax"))
    w_before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(group, "_block", F.max("_bmax").over(w_before).alias("_carried"))
    return (within.join(carried, [group, "_block"])
            .withColumn(out, F.coalesce("_within", "_carried"))
            .drop("_mark_pos", "_within", "_carried"))
