"""Intermediate tables of the corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import fresh_subdir


#: Rows of a narrow table that every task may hold (tens of megabytes).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back.

    Later steps read columns of the compressed copy, and a lost executor costs
    a read instead of the work behind it.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(narrow: DataFrame) -> DataFrame:
    """A stored table of a few numbers per row, to join with a wide one.

    Up to BROADCAST_ROWS rows it is sent to every task, so the wide table stays
    where it is; beyond that Spark shuffles both.
    """
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow
