"""Language identification of mixed-language text by a linear-chain conditional random field.

Every run of letters is a word, and every word gets a language. A word's
features are its byte pairs and triples, which include its borders and so its
affixes, and the word itself (the lexicon). Learned transitions weigh how often
a text changes its language between words. Probabilities come from an exact
forward-backward pass; a document's language is the one with the most expected
words.

Training texts carry one language each. To learn transitions, short passages of
different documents are joined into texts whose language changes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.samples import by_hash
from tillstar.llm.text_buffers import LETTERS, LOWER, Words, hashes, text_function, words

#: The model is fitted on one passage from each of about so many documents, drawn from all languages alike ...
TRAINING_DOCUMENTS = 6_000
#: ... but on so many of each language at least, if there are so many.
LEAST_PER_LANGUAGE = 300
PASSAGE_WORDS = 25
PASSAGES_PER_TEXT = 4
PASSES = 60
TABLE_BITS = 16
#: Words in a block of the forward-backward pass; long texts are many blocks side by side.
BLOCK = 32
#: Text that a task labels at once; the pass needs some hundred times as much memory.
CHUNK_BYTES = 1 << 18
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages, feature weights (features x languages) and transition weights."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """The words, per byte its pair and triple features, and per word its lexicon feature."""
    found = words(data, offsets, LETTERS)
    padded = np.zeros(len(data) + 2, np.int32)
    padded[1:-1] = np.where(LETTERS[data], LOWER[data], 0)
    pairs = padded[:-2] << 8 | padded[1:-1]
    triples = ((pairs << 8 | padded[2:]).astype(np.int64) * 0x9E3779B1 >> 12).astype(np.int32)
    triples = (triples & (1 << TABLE_BITS) - 1) + (1 << TABLE_BITS)
    lexicon = (hashes(LOWER[data], found.start, found.end) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return found, [pairs, triples], lexicon + (2 << TABLE_BITS)


def _emissions(weights: np.ndarray, found: Words, grams: list[np.ndarray], lexicon: np.ndarray) -> np.ndarray:
    scores = weights[lexicon].astype(np.float64)
    for label in range(weights.shape[1]):
        column = np.ascontiguousarray(weights[:, label])
        sums = np.concatenate([[0.0], np.cumsum(sum(column[g] for g in grams), dtype=np.float64)])
        scores[:, label] += sums[found.end] - sums[found.start]
    return scores


def _scaled(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray,
                     pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each word's label probabilities, and if asked the expected transitions.

    `bounds` cuts the words into texts. All texts run at once, in blocks: a
    product of matrices carries a block from its border to the next.
    """
    size, step = scores.shape[1], np.exp(transitions)
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    length = np.diff(bounds)
    blocks = -(-length // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    text = np.repeat(np.arange(len(length)), blocks)
    start = bounds[text] + (np.arange(first[-1]) - first[text]) * BLOCK
    at = start[:, None] + np.arange(BLOCK)
    real = at < bounds[text + 1][:, None]
    at = np.minimum(at, max(0, len(scores) - 1))

    carry = np.broadcast_to(np.eye(size), (len(start), size, size))
    for i in range(BLOCK):
        moved = (carry.reshape(-1, size) @ step).reshape(carry.shape) * emit[at[:, i]][:, None, :]
        carry = np.where(real[:, i][:, None, None], _scaled(moved, (1, 2)), carry)
    alpha = np.full((len(start), size), 1 / size)
    beta = np.full((len(start), size), 1 / size)
    for i in range(1, int(blocks.max(initial=0))):
        here = first[:-1][blocks > i] + i
        alpha[here] = _scaled(np.einsum("nk,nkl->nl", alpha[here - 1], carry[here - 1]))
        back = first[1:][blocks > i] - 1 - i
        beta[back] = _scaled(np.einsum("nkl,nl->nk", carry[back + 1], beta[back + 1]))

    before = np.empty((BLOCK, len(start), size))
    for i in range(BLOCK):
        before[i] = alpha
        alpha = np.where(real[:, i][:, None], _scaled((alpha @ step) * emit[at[:, i]]), alpha)
    result, expected = np.zeros_like(emit), np.zeros((size, size))
    for i in reversed(range(BLOCK)):
        ahead = emit[at[:, i]] * beta
        use = real[:, i]
        result[at[use, i]] = _scaled((before[i][use] @ step) * ahead[use])
        if pairs:
            joint = before[i][use][:, :, None] * step * ahead[use][:, None, :]
            expected += _scaled(joint, (1, 2)).sum(axis=0)
        beta = np.where(use[:, None], _scaled(ahead @ step.T), beta)
    return result, expected if pairs else None


def fit_languages(docs: DataFrame, fold: Column, bound: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on rows of `docs` (doc_id, text, lang) within `fold` that have a text and a language."""
    known = docs.where(fold & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    parts = F.split(F.trim("text"), r"\s+")
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.size("parts") - PASSAGE_WORDS + 1)).cast("int") + 1
    sample = (by_hash(known, ["doc_id", "text"], bound, "lang", LEAST_PER_LANGUAGE).withColumn("parts", parts)
              .select("doc_id", "lang", F.array_join(F.slice("parts", begin, PASSAGE_WORDS), " ").alias("text"))
              .toPandas().sort_values(["doc_id", "text"]))
    languages = tuple(sorted(set(sample["lang"])))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((3 << TABLE_BITS, len(languages))), np.zeros((len(languages),) * 2))
    order = np.random.default_rng(5).permutation(len(sample))
    pieces = [t.encode() + b" " for t in sample["text"].to_numpy()[order]]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    found, grams, lexicon = _features(data, ends)
    truth = np.searchsorted(languages, sample["lang"].to_numpy()[order])[found.row]
    bounds = found.bounds[np.append(np.arange(0, len(pieces), PASSAGES_PER_TEXT), len(pieces))]

    count, size = len(truth), len(languages)
    word_of = np.repeat(np.arange(count), found.end - found.start)
    inside = np.flatnonzero(LETTERS[data])
    index = np.concatenate([lexicon, *(g[inside] for g in grams)])
    owner = np.concatenate([np.arange(count), word_of, word_of])
    weights, transitions = np.zeros((3 << TABLE_BITS, size)), np.zeros((size, size))
    squares = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
    same_text = np.ones(count, bool)
    same_text[bounds[:-1][bounds[:-1] < count]] = False
    seen = np.zeros((size, size))
    np.add.at(seen, (truth[:-1][same_text[1:]], truth[1:][same_text[1:]]), 1)
    for _ in range(PASSES):  # gradient ascent on the penalised likelihood, with a step size per weight
        chance, expected = forward_backward(_emissions(weights, found, grams, lexicon), bounds, transitions, True)
        error = -chance
        error[np.arange(count), truth] += 1
        slope = np.stack([np.bincount(index, error[owner, k], len(weights)) for k in range(size)], axis=1)
        for values, gradient, square in ((weights, slope / count - 1e-6 * weights, squares[0]),
                                         (transitions, (seen - expected) / count - 1e-4 * transitions, squares[1])):
            square += gradient ** 2
            values += 0.3 * gradient / np.sqrt(square)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct: lang_pred, score (expected share of its words), n_words, and each language's share.

    Texts that are null or have no letter are `und` with score 0; so is every
    text if the model knows no language.
    """
    names = [*model.languages, UNDETERMINED]

    def measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        found, grams, lexicon = _features(data, offsets)
        chance, _ = forward_backward(_emissions(model.weights, found, grams, lexicon), found.bounds, model.transitions)
        sums = np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])
        count = np.diff(found.bounds)
        share = (sums[found.bounds[1:]] - sums[found.bounds[:-1]]) / np.maximum(1, count)[:, None]
        best = np.where(count > 0, share.argmax(axis=1), len(model.languages))
        return pa.StructArray.from_arrays(
            [pa.array(names).take(pa.array(best)), pa.array(np.minimum(1, share.max(axis=1))), pa.array(count),
             pa.ListArray.from_arrays(np.arange(len(share) + 1, dtype=np.int32) * share.shape[1], share.reshape(-1))],
            names=["lang_pred", "score", "n_words", "shares"])

    schema = "lang_pred string, score double, n_words long, shares array<double>"
    nothing = F.lit(None).cast("array<double>")
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                       F.lit(0).cast("long").alias("n_words"), nothing.alias("shares"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), text_function(measure, schema, CHUNK_BYTES)(text)) \
        .otherwise(unknown)
