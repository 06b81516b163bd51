"""Uniform shuffle into shards of exact sizes.

How many rows each partition sends to each shard is drawn first, from the
multivariate hypergeometric distribution: the numbers that a shuffle of all
rows would give. Each partition then permutes its rows and deals them out by its
line of the matrix, the rows are exchanged, and each shard is permuted again. So
every order of all rows is equally likely, and no shard is a row too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

#: A shard is permuted in blocks of about so many rows; random keys decide the block.
BLOCK_ROWS = 20_000
_POSITION_BITS = 33  # monotonically_increasing_id: the partition above, the position below


def _hypergeometric(rng: np.random.Generator, good: int, other: int, draws: int) -> int:
    """How many of `draws` rows taken without putting back are good."""
    if good + other < 1_000_000_000:  # the largest urn that NumPy takes
        return int(rng.hypergeometric(good, other, draws)) if good + other else 0
    total = good + other
    low, high = max(0, draws - other), min(draws, good)
    mean = draws * good / total
    spread = 12 * int(np.sqrt(mean * (1 - good / total)) + 2)
    value = np.arange(max(low, int(mean) - spread), min(high, int(mean) + spread) + 1, dtype=np.float64)
    ratio = (good - value[:-1]) * (draws - value[:-1]) / ((value[:-1] + 1) * (other - draws + value[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(np.log(np.maximum(ratio, 1e-300)))])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(value[np.searchsorted(chance, rng.random() * chance[-1])])


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows from each partition (line) to each shard (column), for partition and shard sizes of one total."""
    rng, left = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(partitions), len(shards)), np.int64)
    for line, size in enumerate(partitions):
        rest = sum(left)
        for shard in range(len(shards)):
            rest -= left[shard]
            matrix[line, shard] = _hypergeometric(rng, left[shard], rest, size)
            left[shard] -= int(matrix[line, shard])
            size -= int(matrix[line, shard])
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. Every row is kept, repeated rows and
    nulls included; columns named shard or slot are replaced. With fewer rows
    than shards the last shards stay empty. The rows are stored once, because
    the draw holds for their partitions as they are.
    """
    spark = rows.sparkSession
    placed = stored(rows.drop("shard", "slot").withColumn("_at", F.monotonically_increasing_id()), "shuffle")
    part = F.shiftright("_at", _POSITION_BITS)
    sizes = sorted((r.part, r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in sizes)
    matrix = communication_matrix([n for _, n in sizes],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    lines = spark.createDataFrame(pa.table({
        "_part": pa.array([p for p, _ in sizes], pa.int64()),
        "_line": pa.array([list(map(int, m)) for m in matrix], pa.list_(pa.int64()))}))

    def deal(at: pa.Array, line: pa.Array) -> pa.Array:
        at = at.to_numpy()
        number, position = at >> _POSITION_BITS, at & ((1 << _POSITION_BITS) - 1)
        shard = np.zeros(len(at), np.int32)
        for p in np.unique(number):
            mine = np.flatnonzero(number == p)
            counts = np.array(line[int(mine[0])].as_py())
            order = np.random.default_rng([seed, int(p)]).permutation(int(counts.sum()))
            shard[mine] = np.searchsorted(np.cumsum(counts), order[position[mine]], "right")
        return pa.array(shard)

    # A line for each partition: their number is bounded by the tasks of one stage.
    dealt = (placed.join(F.broadcast(lines), part == F.col("_part"))
             # Marked as non-deterministic so that the join below doesn't make Spark deal twice.
             .withColumn("shard", F.arrow_udf(deal, "int").asNondeterministic()("_at", "_line")).drop("_part", "_line"))
    blocks = max(1, round(total / shards / BLOCK_ROWS))
    key = F.xxhash64(F.lit(seed), "_at")
    dealt = dealt.withColumn("_key", key).withColumn("_block", F.pmod(F.shiftright("_key", 20), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_block").orderBy("_key", "_at")
    return (dealt.withColumn("_rank", F.row_number().over(within)).join(offsets, ["shard", "_block"])
            .withColumn("slot", F.col("_offset") + F.col("_rank") - 1)
            .select(*[c for c in placed.columns if c != "_at"], "shard", "slot"))
