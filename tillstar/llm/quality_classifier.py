"""Quality classifier: a linear support vector machine on naive Bayes features.

A document's n-grams (one to three tokens) are indicators, scaled by the log
ratio of their frequency in good and bad documents. A linear model with hinge
loss is fitted on them by dual coordinate descent, and its margins are turned
into probabilities on documents that the descent did not see.

A token is the form of a word, not the word: which kinds of characters it has
(capitals, small letters, digits, full stops, exclamation marks, symbols, a line
break behind it), its length class, and whether it repeats one of the two words
before it. So the model carries over to languages and words it never saw.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.samples import labelled_texts, logistic_weights
from tillstar.llm.text_buffers import NOT_SPACE, gram_hashes, hashes, text_function, words

#: The model is fitted on about so many labelled documents at most.
TRAINING_DOCUMENTS = 10_000
FEATURE_BITS = 16
LONGEST_GRAM = 3
PASSES = 15
COST = 1.0


class QualityModel(NamedTuple):
    """Weight of each feature, and the line from margins to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    level: float


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint16)
    for bit, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                   b".,;:", b"!?", b"#*$%&|<>", b"\n", bytes(range(0x80, 0x100)))):
        kinds[list(members)] |= 1 << bit
    return kinds


_KINDS = _character_kinds()


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams as feature numbers, and where each text starts."""
    found = words(data, offsets, NOT_SPACE)
    if not len(found.start):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    row, word = found.row, hashes(data, found.start, found.end)
    token = np.bitwise_or.reduceat(_KINDS[data], found.start).astype(np.uint64)
    token |= np.minimum(7, (found.end - found.start) >> 2).astype(np.uint64) << np.uint64(8)
    for back in (1, 2):
        same = np.zeros(len(word), bool)
        same[back:] = (word[back:] == word[:-back]) & (row[back:] == row[:-back])
        token |= same.astype(np.uint64) << np.uint64(10 + back)
    keys = []
    for size in range(1, LONGEST_GRAM + 1):
        gram = gram_hashes(token + np.uint64(size << 16), size)
        whole = row[:len(gram)] == row[size - 1:]
        keys.append(row[:len(gram)][whole] << FEATURE_BITS | (gram[whole] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    key = np.unique(np.concatenate(keys))
    return key & (1 << FEATURE_BITS) - 1, np.searchsorted(key, np.arange(len(offsets)) << FEATURE_BITS)


def _list_of_grams(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    gram, bounds = _grams(data, offsets)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(bounds.astype(np.int32), gram.astype(np.int32))], names=["grams"])


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge loss with squared weights, one dual variable at a time; the bias is a feature of value 1."""
    weights, bias = np.zeros(len(ratio)), 0.0
    dual = np.zeros(len(rows))
    norm = [1 + float(ratio[r] @ ratio[r]) for r in rows]
    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            values = ratio[rows[i]]
            margin = signs[i] * (weights[rows[i]] @ values + bias)
            new = min(COST, max(0.0, dual[i] + (1 - margin) / norm[i]))
            if new != dual[i]:
                change = (new - dual[i]) * signs[i]
                weights[rows[i]] += change * values
                bias += change
                dual[i] = new
    return weights * ratio, bias


def fit_quality(docs: DataFrame, labels: DataFrame, fold: Column, bound: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on labelled documents (`labels.quality`) within `fold`; without both labels every score is the share of 1."""
    grams = text_function(_list_of_grams, "grams array<int>")(F.col("text"))
    sample = labelled_texts(docs, labels, "quality", fold, bound).select("doc_id", "label", grams.alias("g")) \
        .select("doc_id", "label", "g.grams").toPandas().sort_values("doc_id", kind="stable")
    rows, good = [np.asarray(r, np.int64) for r in sample["grams"]], sample["label"].to_numpy(np.float64)
    size = 1 << FEATURE_BITS
    if len(set(good)) < 2:
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0, 4 * float(good.mean()) - 2 if len(good) else 0.0)
    held = np.arange(len(rows)) % 5 == 0
    if len(set(good[~held])) < 2:
        held[:] = False
    counts = [np.bincount(np.concatenate([r for r, k in zip(rows, (good == label) & ~held, strict=True) if k]),
                          minlength=size) + 1.0 for label in (1, 0)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    learn = np.flatnonzero(~held)
    weights, bias = _descend([rows[i] for i in learn], 2 * good[learn] - 1, ratio)
    check = np.flatnonzero(held) if held.any() else learn
    margins = np.array([[weights[rows[i]].sum() + bias, 1.0] for i in check])
    slope, level = logistic_weights(margins, good[check])
    return QualityModel(weights.astype(np.float32), bias, max(0.0, float(slope)), float(level))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good, 0 to 1; a null text counts as empty."""
    def measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        gram, bounds = _grams(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(model.weights[gram], dtype=np.float64)])
        margin = sums[bounds[1:]] - sums[bounds[:-1]] + model.bias
        score = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.level, -30, 30)))
        return pa.StructArray.from_arrays([pa.array(score)], names=["score"])

    return text_function(measure, "score double")(text)["score"]
