"""Words of Arrow text columns as NumPy arrays.

Jobs that read every word of a corpus run on the UTF-8 bytes of an Arrow batch.
A word is a run of bytes of one class, so one table lookup and two comparisons
find all words of thousands of texts at once; 64-bit hashes stand for the words.
Every byte of 0x80 and above belongs to one class, so characters stay whole.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: A chunk has fewer rows than this, so a row number fits in 16 bits.
CHUNK_ROWS = 1 << 16

_BYTES = np.arange(256, dtype=np.uint8)
#: Each byte, A to Z in lower case.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: All but white space (space and 0x09 to 0x0D).
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and all characters beyond ASCII.
LETTERS = ((LOWER >= 0x61) & (LOWER <= 0x7A)) | (_BYTES >= 0x80)
#: ASCII digits and letters, and all characters beyond ASCII.
ALPHANUMERIC = LETTERS | ((_BYTES >= 0x30) & (_BYTES <= 0x39))

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


class Chunk(NamedTuple):
    """Rows `first` to `last` (exclusive) of a batch: their bytes, and where each text starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Bytes [start, end) of each word; bounds[i]:bounds[i + 1] are the words of row i."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of rows of about `limit` bytes; a null is an empty text."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1] \
        if len(filled) else np.zeros(1, np.int64)
    buffer = filled.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(filled):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS - 1, len(filled))
        yield Chunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Words:
    """The runs of bytes for which `members` (256 flags) holds; a run ends with its text."""
    inside = members[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    tails = offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64; kept for the next chunk."""
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(pow(_BASE, -1, 1 << 64), len(data) + 1)[start])


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive values, for every start that has one."""
    count = max(0, len(values) - size + 1)
    total = np.zeros(count, np.uint64)
    for shift in range(size):
        total = total * _GRAM_BASE + values[shift:shift + count]
    return mix(total)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]; 0 for an empty range."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def flag_counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row have a flag."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def row_keys(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Row number and 48 bits of a hash in one sortable value."""
    return row.astype(np.uint64) << np.uint64(48) | values >> np.uint64(16)


def hand_back_memory() -> None:
    """Return freed memory to the system: Python workers live on between tasks, beside the executor's heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only; other allocators do it by themselves
    if trim:
        trim(0)


def text_function(measure: Callable[[np.ndarray, np.ndarray], pa.StructArray], schema: str,
                  limit: int = CHUNK_BYTES):
    """A Spark function of a text column: `measure` gets bytes and offsets of about `limit` bytes of texts at once.

    It is marked as non-deterministic only so that a filter on its result does
    not make Spark compute it twice.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(chunk.data, chunk.offsets) for chunk in chunks(texts, limit)]
        hand_back_memory()
        return pa.concat_arrays(parts or [measure(np.zeros(0, np.uint8), np.zeros(1, np.int64))])

    return F.arrow_udf(run, schema).asNondeterministic()
