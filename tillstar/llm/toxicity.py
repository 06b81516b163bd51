"""Toxicity by a learned lexicon, matched with spelling errors and read in context.

The lexicon holds the words that mark toxic documents in a labelled sample. It
is kept as a trie, and the trie is intersected with Levenshtein automata once:
the result is one table of states that recognises every term within its allowed
number of edits. All words of thousands of texts step through the table at once.

Each hit is weighed by its term, its spelling and its context: a hit between
quotation marks, or near a word that reports speech, counts as quotation. A
logistic model turns the sums into a probability.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.samples import labelled_texts, logistic_weights
from tillstar.llm.storage import stored
from tillstar.llm.text_buffers import ALPHANUMERIC, LETTERS, LOWER, Words, text_function, words

#: The model is fitted on about so many labelled documents at most.
TRAINING_DOCUMENTS = 12_000
LEXICON_TERMS = 250
SHORTEST_TERM = 4
#: Terms of so many characters may have one edit (an insertion, deletion or replacement).
EDIT_LENGTH = 5
#: Words on each side that decide whether a hit is quoted, and the weight of a quoted hit.
CONTEXT_WORDS = 4
QUOTED_WEIGHT = 0.25
#: Marks that open a quotation, and those that close it.
QUOTATION_MARKS = {'"': '"', "'": "'", "`": "`'", "“": "”", "”": "”", "„": "“”", "‘": "’", "’": "’", "‚": "‘’", "«": "»", "»": "«"}
#: Letters, and what stands for a letter in disguised words such as "idi0t" or "id*ot".
DISGUISED = ALPHANUMERIC.copy()
DISGUISED[list(b"!#$%&*+-.@^_|~")] = True
#: Words that report what somebody else said.
REPORTING_WORDS = {"called", "said", "says", "quote", "quoted", "word", "term", "slur", "insult",
                   "sagte", "nannte", "wort", "zitat", "dit", "mot", "appelé", "dijo", "palabra", "llamó"}


class Automaton(NamedTuple):
    """Next state by state and character class; each state's term (-1: none) and its edits."""

    classes: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray


class ToxicityModel(NamedTuple):
    """The lexicon, the weight of its terms, the automaton and the logistic model."""

    terms: tuple[str, ...]
    strength: np.ndarray
    automaton: Automaton
    weights: np.ndarray


def build_automaton(terms: tuple[str, ...]) -> Automaton:
    """One deterministic automaton for all terms and their misspellings.

    A state is a set of (trie node, edits so far); state 0 is the dead end and
    state 1 the start. Class 0 holds the characters of no term.
    """
    children: list[dict[str, int]] = [{}]
    term_at: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for character in term:
            if character not in children[node]:
                children.append({})
                children[node][character] = len(children) - 1
            node = children[node][character]
        term_at[node] = number
    alphabet = sorted(set("".join(terms)))
    classes = np.zeros(0x110000, np.uint16)
    classes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    farthest = int(any(len(t) >= EDIT_LENGTH for t in terms))

    def closed(nodes: dict[int, int]) -> frozenset[tuple[int, int]]:
        """With what is reached by leaving out characters of the term."""
        queue = list(nodes.items())
        while queue:
            node, edits = queue.pop()
            if edits < farthest:
                for child in children[node].values():
                    if nodes.get(child, farthest + 1) > edits + 1:
                        nodes[child] = edits + 1
                        queue.append((child, edits + 1))
        return frozenset(nodes.items())

    def after(state: frozenset[tuple[int, int]], character: str | None) -> frozenset[tuple[int, int]]:
        nodes: dict[int, int] = {}
        for node, edits in state:
            moves = [(children[node][character], edits)] if character in children[node] else []
            if edits < farthest:
                moves += [(node, edits + 1), *((child, edits + 1) for child in children[node].values())]
            for to, count in moves:
                nodes[to] = min(count, nodes.get(to, count))
        return closed(nodes)

    start = closed({0: 0})
    number_of, states, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for state in states:  # grows as new states are found
        next_of = {None: after(state, None)}
        for character in {c for node, _ in state for c in children[node]}:
            next_of[character] = after(state, character)
        for reached in next_of.values():
            if reached not in number_of:
                number_of[reached] = len(states)
                states.append(reached)
        row = np.full(len(alphabet) + 1, number_of[next_of[None]])
        for character, reached in next_of.items():
            if character is not None:
                row[classes[ord(character)]] = number_of[reached]
        rows.append(row)
    term, edits = np.full(len(states), -1), np.zeros(len(states), np.int64)
    for number, state in enumerate(states):
        hits = [(count, term_at[node]) for node, count in state
                if node in term_at and count <= int(len(terms[term_at[node]]) >= EDIT_LENGTH)]
        if hits:
            edits[number], term[number] = min(hits)
    return Automaton(classes, np.array(rows, np.int32), term, edits)


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and for each byte how many characters start before it."""
    starts = (data & 0xC0) != 0x80
    at = np.flatnonzero(starts)
    lead = data[at].astype(np.int32)
    code = lead.copy()
    wide = np.flatnonzero(lead >= 0xC0)
    where, first = at[wide], lead[wide]
    extra = 1 + (first >= 0xE0) + (first >= 0xF0)
    value = first & (0x3F >> extra)
    for k in range(1, 4):
        more = extra >= k
        value[more] = value[more] << 6 | (data[where[more] + k] & 0x3F)
    code[wide] = value
    return code, np.concatenate([np.zeros(1, np.int64), np.cumsum(starts)])


def match_terms(automaton: Automaton, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The state in which each word ends; 0 for words far from every term."""
    code, before = _characters(data)
    kind = automaton.classes[code]
    first, last = before[start], before[end]
    result = np.zeros(len(start), np.int64)
    alive, state, place = np.arange(len(start)), np.ones(len(start), np.int32), first
    while len(alive):
        state = automaton.step[state, kind[place]]
        place = place + 1
        ended = place == last[alive]
        result[alive[ended]] = state[ended]
        on = ~ended & (state > 0)
        alive, state, place = alive[on], state[on], place[on]
    return result


def _without_punctuation(data: np.ndarray) -> np.ndarray:
    """Spaces for « and » and for U+2000 to U+203F (curly quotation marks, dashes), whose bytes count as letters else."""
    plain = data.copy()
    lead = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for k in range(3):
        plain[lead + k] = 0x20
    lead = np.flatnonzero((data[:-1] == 0xC2) & ((data[1:] == 0xAB) | (data[1:] == 0xBB)))
    for k in range(2):
        plain[lead + k] = 0x20
    return plain


def _between_marks(left: str, hit: str, right: str) -> bool:
    """Whether a quotation opens before the hit and closes after it; apostrophes within words are no marks."""
    text, start, end = f" {left}{hit}{right} ", len(left) + 1, len(left) + len(hit) + 1

    def closes(at: int, marks: str) -> bool:
        return text[at] in marks and not text[at + 1].isalnum() and (text[at] in "»" or not text[at - 1].isspace())

    for at in range(1, start):
        marks = QUOTATION_MARKS.get(text[at])
        opens = marks and not text[at - 1].isalnum() and (text[at] == "«" or not text[at + 1].isspace())
        if opens and not any(closes(i, marks) for i in range(at + 1, start)) \
                and any(closes(i, marks) for i in range(end, len(text) - 1)):
            return True
    return False


def _hits(automaton: Automaton, data: np.ndarray, offsets: np.ndarray,
          found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and state of each hit.

    Words that only digits or symbols part are also read as one, unless one of them is a hit by itself.
    """
    state = match_terms(automaton, data, found.start, found.end)
    single = automaton.term[state] >= 0
    joined = words(_without_punctuation(data), offsets, DISGUISED)
    first, after = np.searchsorted(found.start, joined.start), np.searchsorted(found.start, joined.end)
    before = np.concatenate([[0], np.cumsum(single)])
    several = (after - first > 1) & (before[after] == before[first])
    first, last = first[several], after[several] - 1
    whole = match_terms(automaton, data, found.start[first], found.end[last])
    disguised = automaton.term[whole] >= 0
    hit = np.flatnonzero(single)
    return (np.concatenate([hit, first[disguised]]), np.concatenate([hit, last[disguised]]),
            np.concatenate([state[hit], whole[disguised]]))


def _evidence(terms: tuple[str, ...], strength: np.ndarray, automaton: Automaton,
              data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: inputs of the logistic model; and counts of exact, misspelled and quoted hits."""
    data = LOWER[data]
    found = words(_without_punctuation(data), offsets, LETTERS)
    rows, row = len(offsets) - 1, found.row
    hit, last, state = _hits(automaton, data, offsets, found)
    near, quoted = row[hit], np.zeros(len(hit), bool)
    for i, (word, end, text) in enumerate(zip(hit, last, near, strict=True)):
        low = max(found.bounds[text], word - CONTEXT_WORDS)
        high = min(found.bounds[text + 1], end + CONTEXT_WORDS + 1) - 1
        left = bytes(data[found.start[low]:found.start[word]]).decode()
        right = bytes(data[found.end[end]:found.end[high]]).decode()
        # With the marks around the outermost words.
        before = bytes(data[found.end[low - 1] if low > found.bounds[text] else offsets[text]:found.start[word]]).decode()
        after = bytes(data[found.end[end]:found.start[high + 1] if high + 1 < found.bounds[text + 1]
                           else offsets[text + 1]]).decode()
        quoted[i] = _between_marks(before, bytes(data[found.start[word]:found.end[end]]).decode(), after) or not REPORTING_WORDS.isdisjoint(left.split()) or not REPORTING_WORDS.isdisjoint(right.split())
    exact = automaton.edits[state] == 0
    weight = strength[automaton.term[state]] * np.where(quoted, QUOTED_WEIGHT, 1.0)
    sums = [np.bincount(near, weight * k, rows) for k in (exact, ~exact)]
    size = np.maximum(20, np.diff(found.bounds))
    inputs = np.stack([np.log1p(sums[0]), np.log1p(sums[1]), np.log1p(100 * sums[0] / size), np.ones(rows)], axis=1)
    counts = np.stack([np.bincount(near[k], minlength=rows) for k in (exact, ~exact, quoted)], axis=1)
    return inputs, counts


def fit_toxicity(docs: DataFrame, labels: DataFrame, fold: Column, bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on labelled documents (`labels.toxic`) within `fold`.

    Two thirds of them give the lexicon, the others the logistic model, so the
    weight of a hit is not taken from the texts that put its term into the lexicon.
    """
    sample = stored(labelled_texts(docs, labels, "toxic", fold, bound), "toxicity-sample")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    listed = sample.where(part > 0)
    toxic, clean = listed.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count_if(F.col("label") == 0)).first()
    uses = listed.select("label", F.explode(F.array_distinct(
        F.regexp_extract_all(small, F.lit(r"([a-z\x{80}-\x{10FFFF}&&[^«»\x{2000}-\x{203F}]]{%d,40})" % SHORTEST_TERM)))).alias("term"))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    found = (uses.groupBy("term").agg(F.sum("label").alias("t"), F.count_if(F.col("label") == 0).alias("c"))
             .where("t >= 3").withColumn("odds", odds).where("odds > 2.5")
             .orderBy(F.desc(F.col("t") * F.col("odds")), "term").limit(LEXICON_TERMS).collect())
    terms = tuple(r.term for r in found)
    strength = np.array([r.odds for r in found]) / 5
    automaton = build_automaton(terms)

    def inputs(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        values, _ = _evidence(terms, strength, automaton, data, offsets)
        return pa.StructArray.from_arrays([pa.array(list(values))], names=["inputs"])

    def examples(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        got = rows.select("doc_id", "label", text_function(inputs, "inputs array<double>")(F.col("text")).alias("i")) \
            .select("doc_id", "label", "i.inputs").toPandas().sort_values("doc_id", kind="stable")
        return np.array(got["inputs"].tolist()).reshape(-1, 4), got["label"].to_numpy(np.float64)

    values, target = examples(sample.where(part == 0))
    if len(set(target)) < 2:
        values, target = examples(sample)
    return ToxicityModel(terms, strength, automaton, logistic_weights(values, target))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """A struct: score (0 to 1) and the numbers of exact, misspelled and quoted hits; null counts as empty."""
    def measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        inputs, counts = _evidence(model.terms, model.strength, model.automaton, data, offsets)
        score = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
        return pa.StructArray.from_arrays([pa.array(score), *(pa.array(c) for c in counts.T.astype(np.int64))],
                                          names=["score", "n_exact", "n_misspelled", "n_quoted"])

    return text_function(measure, "score double, n_exact long, n_misspelled long, n_quoted long")(text)
