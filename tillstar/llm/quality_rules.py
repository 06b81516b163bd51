"""Quality rules as a ledger: each rule is evaluated once, policies come later.

The ledger holds a document's measurements and one failure bit per rule. A
policy is a version name and the rules that reject; applying it, or asking what
each of its rules removes alone, only takes bitwise operations on the ledger,
so no text is read again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_buffers import (
    NOT_SPACE,
    flag_counts,
    gram_hashes,
    hashes,
    row_keys,
    row_sums,
    text_function,
    words,
)

WINDOW_WORDS = 8

#: Rule name to the condition under which a document fails. Bit i belongs to the i-th rule;
#: new rules go to the end, so stored ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}

#: Policy version to the rules that reject a document under it.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "short_words", "long_words", "capitals"),
    "v1_strict": tuple(RULES),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_NOT_NEWLINE = np.arange(256) != 0x0A
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def _repeated(key: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    _, inverse, seen = np.unique(key, return_inverse=True, return_counts=True)
    return seen[inverse] > 1


def _measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    found = words(data, offsets, NOT_SPACE)
    row = found.row
    grams = gram_hashes(hashes(data, found.start, found.end), WINDOW_WORDS)
    whole = np.flatnonzero(row[:len(grams)] == row[WINDOW_WORDS - 1:])
    twice = whole[_repeated(row_keys(row[whole], grams[whole]))]
    edges = np.zeros(len(row) + 1, np.int64)
    edges[twice] += 1
    edges[twice + WINDOW_WORDS] -= 1

    lines = words(data, offsets, _NOT_NEWLINE)
    filled = np.searchsorted(found.start, lines.start) < np.searchsorted(found.start, lines.end)
    line = row_keys(lines.row[filled], hashes(data, lines.start[filled], lines.end[filled]))
    rows = np.arange(len(offsets), dtype=np.uint64) << np.uint64(48)
    n_lines = np.bincount(lines.row[filled], minlength=len(offsets) - 1)
    distinct = np.diff(np.searchsorted(np.unique(line), rows))

    values = (np.diff(found.bounds), flag_counts(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
              flag_counts(_SYMBOLS[data], offsets), n_lines, n_lines - distinct,
              row_sums(np.cumsum(edges)[:-1] > 0, found.bounds), flag_counts(_CAPITALS[data], offsets))
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], names=list(_MEASURES))


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` without its text column, with the measurements and `failures`, a bit per rule of RULES.

    A null text counts as empty: all measurements are 0 and `few_words` fails.
    Columns of `docs` with the name of a measurement are replaced.
    """
    measured = text_function(_measure, ", ".join(f"{m} long" for m in _MEASURES))(F.col(text_col))
    kept = [c for c in docs.columns if c not in (*_MEASURES, "failures", text_col)]
    ledger = docs.select(*kept, measured.alias("_m")).select(*kept, "_m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that reject under a policy version."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row is kept under a policy version."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: `failed` documents, and `regained` if only this rule were dropped."""
    hit = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    patterns = ledger.groupBy(hit.alias("hit")).count()
    names = list(RULES)
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy])))
    failed = F.when(F.col("hit").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)
    alone = F.when(F.col("hit") == F.col("r.bit"), F.col("count")).otherwise(0)
    return patterns.select("hit", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(failed).alias("failed"), F.sum(alone).alias("regained"))
