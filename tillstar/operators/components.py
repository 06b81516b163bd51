"""Connected components in few rounds, and identity clusters built on them.

Each round rewires every node's neighbours to the smallest node nearby: first
the larger neighbours of each node, then the smaller ones. The links turn into
stars around the smallest node of each component after a number of rounds that
grows with the logarithm of a chain's length, not with the length itself. Each
step is a grouped minimum (combined map-side) and a join that adaptive
execution splits when a node has very many neighbours. Links are checkpointed
to the shared folder each round, so a lost executor repeats one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize


def _rewire(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    upper = both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
    least = upper.groupBy("a").agg(F.min("b").alias("m"))
    lower = upper.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.union(least.select("a", F.col("m").alias("b"))).distinct()


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: `node`, and `label`, the smallest node that it reaches.

    `links` holds pairs of comparable values in either direction; pairs with a
    null are ignored. A node linked only with itself has itself as label.
    """
    a, b = F.col(left), F.col(right)
    start = materialize(links.where(a.isNotNull() & b.isNotNull())
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    current, state = start.where("a > b"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, current = now, materialize(_rewire(current))
    nodes = start.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(current.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("label"))


def identity_clusters(valid: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """IDs grouped through shared name keys (trimmed, lower-cased names).

    Output: id_col, cluster_id (smallest ID of the component, by code point)
    and cluster_size (distinct IDs in it). Each ID is linked with the smallest
    ID of each of its names; an ID without a name is a cluster of its own.
    """
    key = F.lower(F.regexp_replace(F.col(name_col), r"(?U)\A\s+|\s+\z", ""))
    pairs = materialize(valid.select(F.col(id_col).alias("node"), key.alias("name")).distinct())
    first = pairs.where("name is not null").groupBy("name").agg(F.min("node").alias("first"))
    links = pairs.join(first, "name", "left").select("node", F.coalesce("first", "node").alias("first"))
    labels = materialize(smallest_reachable(links, "node", "first"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(id_col), F.col("label").alias("cluster_id"), "cluster_size")
