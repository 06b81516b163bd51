"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document is its set of distinct five-word shingles (lower-cased A-Z, words
between white space); with fewer words, the whole sequence is the only shingle.
Two documents are linked when their sets have a Jaccard similarity of 0.75 or
more, and a component is whatever links reach.

1. Each set becomes a HyperMinHash sketch: the shingle hashes are dealt to 128
   buckets, and a bucket keeps its smallest hash as a leading-zero count (6
   bits) and 10 mantissa bits. An empty bucket borrows from the others in an
   order of its own, so that short documents keep the property that two buckets
   agree with the probability of the similarity.
2. Equal sets fall together; one document stands for them. Sketches are cut into
   32 bands of 4 registers: two documents at 0.75 share none of the bands with
   a probability of 5 in a million.
3. Documents that share a band are compared by the Jaccard estimate, corrected
   for registers that agree by chance. Pairs are never listed: a search through
   the group spans it with at most one link per member, and stops at once when
   all are reached, as in a large group of copies.
4. What is linked by estimates is a family. The full shingle sets of a family
   are intersected exactly, again leaving one link per member at most.

Groups beyond a fixed number of members are dealt out as pairs of blocks, so no
task holds an unbounded group and no comparison is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import sent_if_small, stored
from tillstar.llm.text_buffers import LOWER, NOT_SPACE, chunks, gram_hashes, hand_back_memory, hashes, row_keys, words
from tillstar.operators.components import smallest_reachable

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
#: Estimates have a standard error of 0.04 at a similarity of 0.75; six of them below it.
CANDIDATE_SIMILARITY = 0.52
#: Members of a group, and shingles of their sets, that one block holds; larger groups are dealt out in pairs of blocks.
SKETCH_BLOCK = 20_000
SET_BLOCK = 1_000
SHINGLE_BLOCK = 1_000_000

_VALUE_BITS = 41  # a 48-bit hash without the 7 bits that choose the bucket
_BORROW = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: sorted (row << 48 | 48-bit hash), and where each row starts."""
    data = LOWER[data]
    found = words(data, offsets, NOT_SPACE)
    word, row = hashes(data, found.start, found.end), found.row
    grams = gram_hashes(word, SHINGLE_WORDS)
    whole = row[:len(grams)] == row[SHINGLE_WORDS - 1:]
    keys = [row_keys(row[:len(grams)][whole], grams[whole])]
    counts = np.diff(found.bounds)
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == size)
        if len(short):
            at = found.bounds[short]
            keys.append(row_keys(short, gram_hashes(word, size)[at]))
    key = np.unique(np.concatenate(keys))
    return key, np.searchsorted(key, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))


def _sketches(key: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each text; 0 throughout for a text without shingles."""
    registers = np.zeros((len(bounds) - 1, REGISTERS), np.uint16)
    slot = key >> np.uint64(_VALUE_BITS)
    first = np.flatnonzero(np.diff(slot, prepend=np.uint64(1 << 63)))
    value = (key[first] & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.float64)
    fraction, length = np.frexp(value)
    mantissa = np.maximum(0, (2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    registers.reshape(-1)[slot[first].astype(np.int64)] = \
        ((_VALUE_BITS + 1 - length).astype(np.uint16) << MANTISSA_BITS) | mantissa
    known = registers.copy()
    rows = np.flatnonzero((registers == 0).any(axis=1) & (np.diff(bounds) > 0))
    for step in range(REGISTERS):
        if not len(rows):
            break
        borrowed = known[rows][:, _BORROW[:, step]]
        registers[rows] = np.where(registers[rows] == 0, borrowed, registers[rows])
        rows = rows[(registers[rows] == 0).any(axis=1)]
    return registers


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, set_key (null without shingles), sketch."""
    schema = "doc_id long, n_shingles long, set_key binary, sketch binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                key, bounds = _shingles(chunk.data, chunk.offsets)
                count = np.diff(bounds)
                own = key & np.uint64((1 << 48) - 1)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(v)]) for v in
                        (own, own * own * np.uint64(0x9E3779B97F4A7C15))]
                marks = np.stack([count.astype(np.uint64), *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)], axis=1)
                registers = _sketches(key, bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.last - chunk.first).cast(pa.int64()),
                    pa.array(count.astype(np.int64)),
                    pa.array([m.tobytes() if n else None for m, n in zip(marks, count, strict=True)], pa.binary()),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ], names=["doc_id", "n_shingles", "set_key", "sketch"])
            hand_back_memory()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def similarity_estimate(sketches: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """Jaccard estimates of one sketch against many, without agreements by chance."""
    agree = (sketches == one).mean(axis=1)
    chance = 0.7213 / (1 << MANTISSA_BITS) * sizes * size / np.maximum(1, sizes + size) ** 2
    return (agree - chance) / (1 - chance)


def _spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join whatever `linked(member, others)` joins, at most one per member."""
    rest, left, right = np.arange(count), [], []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            member = queue.pop()
            near = linked(member, rest)
            reached = rest[near]
            rest = rest[~near]
            left += [member] * len(reached)
            right += reached.tolist()
            queue += reached.tolist()
    return left, right


def _link_table(ids: np.ndarray, links: tuple[list[int], list[int]]) -> pa.Table:
    hand_back_memory()
    left, right = (np.asarray(x, np.int64) for x in links)
    return pa.table({"a": pa.array(ids[left]), "b": pa.array(ids[right])})


def _link_by_sketch(group: pa.Table) -> pa.Table:
    ids, sizes = group["doc_id"].to_numpy(), group["n_shingles"].to_numpy()
    sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    return _link_table(ids, _spanning_links(len(ids), lambda i, rest: similarity_estimate(
        sketches[rest], sketches[i], sizes[rest], sizes[i]) >= CANDIDATE_SIMILARITY))


def _link_by_sets(group: pa.Table) -> pa.Table:
    ids, keys, rows, sizes, base = group["doc_id"].to_numpy(), [], [], [], 0
    for chunk in chunks(group["text"].combine_chunks()):
        key, bounds = _shingles(chunk.data, chunk.offsets)
        keys.append(key & np.uint64((1 << 48) - 1))
        sizes.append(np.diff(bounds))
        rows.append(np.repeat(np.arange(chunk.first, chunk.last), sizes[-1]))
    key, row, size = np.concatenate(keys), np.concatenate(rows), np.concatenate(sizes)
    _, column, seen = np.unique(key, return_inverse=True, return_counts=True)
    shared = seen > 1  # a shingle of one document alone is in no intersection
    place = np.cumsum(shared) - 1
    held = shared[column]
    column, row = place[column[held]], row[held]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = max(1, (2 << 20) // len(ids))
    for base in range(0, int(shared.sum()), width):
        at = slice(*np.searchsorted(column, [base, base + width]))
        part = np.zeros((len(ids), min(width, int(shared.sum()) - base)), np.float32)
        part[row[at], column[at] - base] = 1
        common += part @ part.T

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        both = common[one, others].astype(np.int64)
        return 100 * both >= SIMILARITY_PERCENT * (size[one] + size[others] - both)

    return _link_table(ids, _spanning_links(len(ids), linked))


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal each group out over its number of blocks so that each two members meet in some (group, one, other)."""
    n = F.ceil(blocks).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), n).cast("int")
    return (members.withColumn("_block", block)
            .withColumn("_with", F.explode(F.sequence(F.lit(0), n - 1)))
            .withColumn("_one", F.least("_block", "_with")).withColumn("_other", F.greatest("_block", "_with"))
            .drop("_block", "_with"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that links reach, and kept marks the
    row that has it. Without text or words a row has no shingles and stands
    alone. Rows with one doc_id count as one document. A row without doc_id
    takes its component from equal or similar texts and is kept only when
    there is none. An empty table gives an empty result.
    """
    sketched = stored(sketch_documents(docs, id_col, text_col), "sketches")
    classes = stored(
        sketched.where("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first"))
        .select("set_key", "first.*"), "classes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("sketch"), i * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS))))
    banded = classes.select("doc_id", F.explode(bands).alias("band"))
    mark = F.xxhash64("doc_id")
    groups = (banded.groupBy("band").agg(F.count("*").alias("members"), F.bit_xor(mark).alias("mark"),
                                         F.min("doc_id").alias("least"))
              .where("members > 1")
              .groupBy("members", "mark", "least").agg(F.min("band").alias("band")))  # equal groups once
    met = banded.join(groups.select("band", "members"), "band").join(classes.drop("set_key"), "doc_id")
    likely = _in_blocks(met, F.col("members") / SKETCH_BLOCK).groupBy("band", "_one", "_other") \
        .applyInArrow(_link_by_sketch, "a long, b long")
    families = smallest_reachable(likely, "a", "b")

    sizes = (families.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("label")
             .agg(F.greatest(F.count("*") / SET_BLOCK, F.sum("n_shingles") / SHINGLE_BLOCK).alias("blocks")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    members = stored(families.join(sizes, "label").withColumnRenamed("node", "doc_id"), "families")
    full = texts.join(sent_if_small(members), "doc_id")
    links = _in_blocks(full, F.col("blocks")).groupBy("label", "_one", "_other") \
        .applyInArrow(_link_by_sets, "a long, b long")
    reached = smallest_reachable(links, "a", "b").withColumnRenamed("node", "first")

    component = classes.select("set_key", F.col("doc_id").alias("first")).join(reached, "first", "left") \
        .select("set_key", F.coalesce("label", "first").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "set_key").join(component, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
