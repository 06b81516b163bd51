"""Read .csv files as numbered lines, the form in which uploads are parsed.

Spark cuts large files into splits that tasks read side by side, so no task
knows how many lines come before its own. Each task numbers the lines that it
reads; counting them per split and adding up the splits of a file gives every
line its number without moving or sorting any text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.session import materialize


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as a URL, as Spark names the files it reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:/", store.makeQualified(location).toUri().toString())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a file, or of all .csv files below a folder: file_name, line_no and text.

    file_name is the path within the folder. Lines end with a line feed; a
    carriage return before it stays in the text.
    """
    root = _qualified(spark, path)
    found = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(path, lineSep="\n")
             .select(F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("row"), F.col("value").alias("text")))
    lines = materialize(found)
    splits = lines.groupBy("file", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # One row per split: even a file of a terabyte has only thousands.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    name = F.when(F.col("file") == root, F.element_at(F.split("file", "/"), -1)) \
        .otherwise(F.substr("file", F.lit(len(root.rstrip("/")) + 2)))
    plain = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))  # a plus sign stands for itself in paths
    return lines.join(splits, ["file", "split"]).select(
        plain.alias("file_name"), (F.col("before") + F.col("row") - F.col("first") + 1).cast("int").alias("line_no"), "text")
