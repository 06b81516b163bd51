"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a number of words to give. Whole epochs come first: a source
that has to give its size or more gives every document once or more. What is
left is sampled: a document draws an exponential key whose rate is its quality,
and the documents with the smallest keys are taken until their words reach the
target. Better documents are thus likelier to be taken, without repeats.

The sample of a source is what lies below one threshold of the key, so a source
with a third of all rows needs no sort: sums by key range find the range that
holds the threshold, and only that range is put in order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.text_buffers import LETTERS, NOT_SPACE, flag_counts, text_function, words

KEY_RANGES = 4096
LOWEST_QUALITY = 0.1


def source_targets(sizes: list[int], weights: tuple[int, ...], share: float, most: float) -> list[float]:
    """Words for each source: `share` of all words by weight (repeating), none above `most` times its size."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), sum(weight)
    # Sources reach their limit in the order of limit by weight; the others share what is left.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weight[i]):
        targets[i] = min(most * sizes[i], left * weight[i] / open_)
        left, open_ = left - targets[i], open_ - weight[i]
    return targets


def _measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    found = words(data, offsets, NOT_SPACE)
    letters, filled = flag_counts(LETTERS[data], offsets), flag_counts(NOT_SPACE[data], offsets)
    quality = np.maximum(LOWEST_QUALITY, letters / np.maximum(1, filled))
    return pa.StructArray.from_arrays([pa.array(np.diff(found.bounds)), pa.array(quality)], names=["size", "quality"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """`docs` with size, source_size, target and copies: how often the mix takes each document.

    `docs` has doc_id, text and source. Sources take the weights in code-point
    order, a null source last. Size is the number of words; a null text has
    none. A document's quality is the share of letters in its characters. Rows
    equal in ID, text and source have one key and are taken together. Columns
    of `docs` with the name of a result are replaced.
    """
    results = ("size", "source_size", "target", "copies")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", "source"), 11) + 0.5) / float(1 << 53)
    keyed = (docs.drop(*results).withColumn("_m", text_function(_measure, "size long, quality double")(F.col("text")))
             .withColumn("size", F.col("_m.size")).withColumn("_key", -F.log(chance) / F.col("_m.quality")).drop("_m"))
    slim = stored(keyed.select("source", "size", "_key",
                               F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES).alias("range")), "mix")
    ranges = stored(slim.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    sizes = sorted(((r.source is None, r.source or "", r.words) for r in
                    ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()),
                   key=lambda r: (r[0], r[1].encode()))
    targets = source_targets([n for *_, n in sizes], weights, share, most)
    plan = docs.sparkSession.createDataFrame(pa.table({
        "_source": pa.array([None if missing else name for missing, name, _ in sizes], pa.string()),
        "source_size": pa.array([n for *_, n in sizes], pa.int64()), "target": pa.array(targets, pa.float64()),
        "_epochs": pa.array([math.floor(t / n + 1e-9) if n else 0 for (*_, n), t in zip(sizes, targets, strict=True)],
                            pa.int32())})) \
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))

    # A plan has one row per source, so it fits in every task.
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("words").over(order), F.lit(0))
    edge = (ranges.withColumn("_start", start).join(F.broadcast(plan), of_source)
            .where("_start < _rest and _start + words >= _rest")
            .select(F.col("source").alias("_s"), F.col("range").alias("_r"), "_start", "_rest"))
    inside = slim.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("range") == F.col("_r")))
    upto = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document that crosses the target is taken if more than half of it fits.
    limit = (inside.withColumn("_end", F.col("_start") + F.sum("size").over(upto))
             .groupBy("source").agg(
                 F.max(F.when(F.col("_end") - F.col("size") / 2 <= F.col("_rest"), F.col("_key"))).alias("_last"),
                 F.min("_r").alias("_r"))
             .select(F.col("source").alias("_s"), F.coalesce("_last", -F.log(1 - F.col("_r") / KEY_RANGES)).alias("_last")))
    plan = stored(plan.join(limit, F.col("_source").eqNullSafe(F.col("_s")), "left")
                  .select("_source", "source_size", "target", "_epochs", F.coalesce("_last", F.lit(-1.0)).alias("_last")),
                  "mix-plan")
    return (keyed.join(F.broadcast(plan), of_source)
            .withColumn("copies", F.col("_epochs") + (F.col("_key") <= F.col("_last")).cast("int"))
            .select(*[c for c in docs.columns if c not in results], *results))
