"""Hard negatives for contrastive training, by inner products with coordinate pruning.

An anchor's positives are its nearest vectors of the same label. For each
positive, the hard negatives are the nearest vectors of other labels that are
clearly less similar, within a band below the positive's score.

Both are one search: the best few vectors whose score lies within a range. It
runs over buckets of vectors of similar length. A score of at least t asks for
an angle of at most arccos(t / lengths) between two vectors, and so bounds the
coordinates of what can reach it: in a bucket's sorted coordinate lists, each
of an anchor's largest coordinates (its focus) has a feasible range. Only vectors
in all ranges are scored; where the ranges hold most of a bucket, the whole
bucket is scored at once. t rises with every bucket, and buckets too short to
reach it are skipped.

Anchors and vectors are dealt out in blocks of bounded size, and each block of
anchors meets each block of vectors in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

QUERY_BLOCK = 4_096
VECTOR_BLOCK = 65_536
BUCKET = 2_048
#: Anchors scored at once against a whole bucket.
SLAB = 256
FOCUS = 3
#: Scoring single vectors pays off if the tightest range holds less than this share of a bucket.
SELECTIVE = 0.1
_NONE = np.iinfo(np.int64).max


def _matrix(values: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = values.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    result = np.zeros((len(lists), width))
    result[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] \
        = lists.flatten().to_numpy()
    return result


def feasible_ranges(directions: np.ndarray, focus: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest focus coordinates of directions whose cosine with `directions` is `bound` or more."""
    own = np.arccos(np.clip(np.take_along_axis(directions, focus, 1), -1, 1))
    reach = np.arccos(np.clip(bound, -1, 1))[:, None]
    slack = 1e-7
    return np.cos(np.minimum(np.pi, own + reach)) - slack, np.cos(np.maximum(0, own - reach)) + slack


class _Best:
    """The best `k` vectors found so far for each query; ties go to the smaller ID."""

    def __init__(self, count: int, k: int):
        self.score = np.full((count, k), -np.inf)
        self.id = np.full((count, k), _NONE)

    def offer(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Rows of candidates, one for each of the queries `rows`."""
        score, ids = np.hstack([self.score[rows], score]), np.hstack([self.id[rows], ids])
        order = np.lexsort((ids, -score), axis=1)[:, :self.score.shape[1]]
        self.score[rows] = np.take_along_axis(score, order, 1)
        self.id[rows] = np.take_along_axis(ids, order, 1)


def _search_block(queries: pa.Table, vectors: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best `k` of `vectors` for each of `queries` whose score lies within its range."""
    width = max([0, *(v for t in (queries, vectors) for v in t["values"].combine_chunks().value_lengths().to_pylist())])
    asked = _matrix(queries["values"], width)
    low, high = (queries[n].to_numpy().astype(np.float64) for n in ("low", "high"))
    own, label = queries["anchor_id"].to_numpy(), queries["label"].to_numpy()
    size = np.linalg.norm(asked, axis=1)
    directions = asked / np.maximum(size, 1e-300)[:, None]
    focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
    best = _Best(len(asked), k)

    vectors = vectors.sort_by([("length", "descending"), ("vec_id", "ascending")])
    for first in range(0, len(vectors), BUCKET):
        bucket = vectors.slice(first, BUCKET).sort_by("vec_id")
        values, ids, labels = _matrix(bucket["values"], width), bucket["vec_id"].to_numpy(), bucket["label"].to_numpy()
        length = np.linalg.norm(values, axis=1)
        need = np.maximum(low, best.score[:, -1])
        reach = size * length.max()
        open_ = np.flatnonzero(need <= reach + 1e-6 * np.abs(reach))
        bound = np.where(need > 0, need / np.maximum(reach, 1e-300), -1.0)[open_]
        places = values / np.maximum(length, 1e-300)[:, None]
        order = np.argsort(places, axis=0)
        lists = np.take_along_axis(places, order, 0)
        least, largest = feasible_ranges(directions[open_], focus[open_], bound)
        begin, end = np.zeros((2, len(open_), focus.shape[1]), np.int64)
        for axis in np.unique(focus[open_]):
            at = np.nonzero(focus[open_] == axis)
            begin[at] = np.searchsorted(lists[:, axis], least[at])
            end[at] = np.searchsorted(lists[:, axis], largest[at], "right")
        held = end - begin
        tight = held.min(axis=1, initial=len(values)) < SELECTIVE * len(values)

        for i in np.flatnonzero(tight):  # few vectors are feasible: intersect the ranges, score what is left
            q, axes = open_[i], focus[open_[i]]
            lead = held[i].argmin()
            near = order[begin[i, lead]:end[i, lead], axes[lead]]
            near = near[((places[near][:, axes] >= least[i]) & (places[near][:, axes] <= largest[i])).all(axis=1)]
            score = values[near] @ asked[q]
            fits = ((labels[near] == label[q]) == same_label) & (ids[near] != own[q]) & (score >= need[q]) \
                & (score <= high[q])
            if fits.any():
                best.offer(np.array([q]), score[None, fits], ids[near][None, fits])

        for slab in np.split(open_[~tight], range(SLAB, int((~tight).sum()), SLAB)):
            score = asked[slab] @ values.T
            fits = ((labels == label[slab, None]) == same_label) & (ids != own[slab, None]) \
                & (score >= need[slab, None]) & (score <= high[slab, None])
            some = fits.any(axis=1)
            # Scores are whole numbers: a fraction that falls with the ID breaks ties and keeps the order.
            ranked = np.where(fits[some], score[some] - np.arange(len(ids)) / len(ids), -np.inf)
            top = np.argpartition(-ranked, min(k, len(ids)) - 1, axis=1)[:, :k]
            chosen = np.take_along_axis(ranked, top, 1)
            best.offer(slab[some], np.ceil(chosen), np.where(np.isfinite(chosen), ids[top], _NONE))

    row, place = np.nonzero(np.isfinite(best.score))
    return pa.table({"anchor_id": own[row], "positive_id": queries["positive_id"].take(pa.array(row)),
                     "vec_id": best.id[row, place], "score": best.score[row, place].astype(np.int64)})


def best_in_range(queries: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The `k` best vectors within each query's range of scores: anchor_id, positive_id, vec_id, score, rank.

    `queries` has anchor_id, positive_id, label, values, low and high; `vectors`
    has vec_id, label, values, length and block (see `length_blocks`).
    """
    blocks = vectors.agg(F.max("block")).first()[0]
    parts = -(-queries.count() // QUERY_BLOCK)
    if blocks is None or not parts:
        blocks, parts = 0, 1
    part = F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int")
    longest = vectors.groupBy("block").agg(F.max("length").alias("longest"))
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    asked = (queries.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
             .join(longest, "block").where(F.col("low") <= norm * F.col("longest") * (1 + 1e-9) + 1e-6).drop("longest"))
    given = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = asked.groupBy("part", "block").cogroup(given.groupBy("part", "block")).applyInArrow(
        lambda left, right: _search_block(left, right, k, same_label),
        "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def length_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, values (whole numbers), length and block: blocks of bounded size hold vectors of similar length.

    Rows without ID, label or vector and those with a component that is null or
    not finite are left out. Of rows with one ID the smallest stays.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    whole = (vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
             .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), values.alias("values")).alias("v"))
             .groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*")
             .withColumn("length", F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))))
    whole = stored(whole, "vectors")
    blocks = max(1, -(-whole.count() // VECTOR_BLOCK))
    # The ID parts vectors of one length, so that many copies of a vector fill several blocks.
    return stored(whole.repartitionByRange(blocks, F.desc("length"), "vec_id")
                  .withColumn("block", F.spark_partition_id()), "vector-blocks")


def hard_negatives(vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and positive the best negatives: anchor_id, positive_id, rank, negative_id and both scores.

    `vectors` has vec_id, label and embedding; `anchor` is a condition on these
    that chooses the anchors. Components are multiplied by `scale` and rounded
    down, so that scores (inner products) are exact up to 2^42. Positives are the
    best `positives` other rows of the anchor's label; negatives are the best
    `negatives` rows of other labels with a score within `band` percent of the
    positive's. Ties go to the smaller vec_id. Shorter vectors count as padded
    with zeros. Other columns are ignored; an empty table gives an empty result.
    """
    whole = length_blocks(vectors, scale)
    anchors = stored(whole.where(anchor).select(F.col("vec_id").alias("anchor_id"), "label", "values"), "anchors")
    limit = float(1 << 62)
    near = stored(best_in_range(
        anchors.select("anchor_id", F.lit(None).cast("long").alias("positive_id"), "label", "values",
                       F.lit(-limit).alias("low"), F.lit(limit).alias("high")), whole, positives, True), "positives")
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    asked = near.join(anchors, "anchor_id").select(
        "anchor_id", "positive_id", "label", "values", F.ceil(F.col("positive_score") * band[0] / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * band[1] / 100).cast("double").alias("high")).where("low <= high")
    return best_in_range(asked, whole, negatives, False).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
