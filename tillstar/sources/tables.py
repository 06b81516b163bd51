"""Reading the landed and published tables of a data folder.

Each table is one Parquet dataset named `<name>.parquet` under a base folder.
Reads are lazy, so filters and column selections of the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import FEED_DATA_COLUMNS, FEED_META_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed sales feed: landing metadata plus twelve raw text columns."""
    return read_table(spark, base_dir, "sales_feed").select(*FEED_META_COLUMNS, *FEED_DATA_COLUMNS)


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four published star tables."""
    return {name: read_table(spark, base_dir, name)
            for name in ("product_dim", "retailer_dim", "date_dim", "sales_fact")}
