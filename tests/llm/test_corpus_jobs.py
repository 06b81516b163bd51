"""Corpus jobs against brute force, round trips and held-out labels, on small texts made up for the tests."""

import hashlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    quality_rules,
    samples,
    sharding,
    surrogates,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, source string, shard int"


def _texts(count=60, seed=1):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefghijklmnopqrst") * rng.randint(1, 3) for _ in range(rng.randint(0, 60)))
            for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows included: null and empty texts, nulls elsewhere, a repeated row, a very long text, a clashing column."""
    texts = _texts()
    texts += [t + " tail" for t in texts[:20]] + [None, "", "One", "One", " \n\t", "é ü 漢字 " * 30_000]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None)], DOCS)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_near_duplicates_equal_all_pairs(docs):
    named = docs.where("doc_id is not null")
    sets = {r.doc_id: _shingles(r.text) for r in named.collect()}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = near_duplicates.near_duplicates(named).collect()
    assert len(got) == named.count()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (label[i], len(sets[i])) for i in sets}


def test_shards_are_exact_and_keep_every_row(docs):
    got = sharding.shuffle_into_shards(docs, 7).toPandas()
    assert len(got) == docs.count() and np.ptp(got.groupby("shard").size().to_numpy()) <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_communication_matrix_has_the_given_sums():
    matrix = sharding.communication_matrix([5, 0, 12], [6, 6, 5], seed=2)
    assert matrix.sum(axis=1).tolist() == [5, 0, 12] and matrix.sum(axis=0).tolist() == [6, 6, 5]


def test_mix_meets_its_targets(docs):
    assert mixing.source_targets([100, 100, 100], (3, 1, 2), 1.5, 2.0) == pytest.approx([200, 250 / 3, 500 / 3])
    got = mixing.mix_sources(docs).toPandas()
    taken = (got["copies"] * got["size"]).groupby(got["source"].fillna("~")).sum()
    target = got.groupby(got["source"].fillna("~"))["target"].first()
    assert len(got) == docs.count() and got["copies"].max() <= 2
    assert ((taken - target).abs() <= got["size"].max()).all()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_fm_index_finds_every_phrase(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abc") for _ in range(n))) for i, n in enumerate((12, 3, 15, 10))] + [(9, None)]
    texts = [" ".join(rng.choice("abcd") for _ in range(40)) + " " + items[i % 4][1] for i in range(30)] + [None, ""]
    windows = {}
    for item, text in items[:4]:
        words = text.split()
        for at in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(str(item))
    phrases = decontamination.benchmark_phrases(spark.createDataFrame(items, "item_id long, text string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "text", decontamination.benchmark_overlap(F.col("text"), phrases).alias("o")).collect()
    for row in rows:
        words, hit, found = (row.text or "").split(), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= owners
        assert (row.o.n_words, row.o.n_hit, row.o.n_items) == (len(words), len(hit), len(found))
        assert row.o.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        if hit:
            assert row.o.cleaned.split() == [w for i, w in enumerate(words) if i not in hit]


def test_rule_ledger_and_ablation(spark):
    texts = ["one two three", "word " * 40, " ".join(f"w{i}" for i in range(50)), " ".join(f"word{i} #" for i in range(50)), None]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {r.doc_id for r in ledger.where(quality_rules.passes("v1")).collect()}
    assert kept == {2}
    effect = {r.rule: (r.failed, r.regained) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert effect["symbols"] == (1, 1) and effect["few_words"] == (2, 2) and effect["repeated_words"] == (1, 1)


def test_surrogates_keep_form_and_identity(spark):
    # The people, numbers and addresses are made up.
    text = ("Mr Smith wrote to anna.lee@mail.com and Anna.Lee@mail.com, then Anna Smith called "
            "+1 (017) 555-7713 or 017-555-7713 from 10.1.2.3 with 4111 1111 1111 1111.")
    rows = [(1, text), (2, None), (3, ""), (4, "Version 2.0 of nothing personal")]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), "test key").collect()}
    new = got[1].text
    assert got[1].n_surrogates == 8 and [got[i].text for i in (2, 3, 4)] == [None, "", rows[3][1]]
    assert not re.search("Smith|lee@|Anna|555-7713|10.1.2.3|4111 1111 1111 1111", new)
    mails = re.findall(r"\S+@[\w.]+", new)
    surnames = re.findall(r"Mr (\w+)|then \w+ (\w+)", new)
    assert mails[0] == mails[1] and surnames[0][0] == surnames[1][1]
    phones = re.search(r"\+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4})", new)
    assert phones[1] == phones[3] and phones[2] == phones[4]


def test_surrogates_cover_whole_names_and_later_mentions(spark):
    # The people are made up, or known to everybody.
    texts = ["Anna Maria Smith came. Smith said so, SMITH's friend too, and Anna left.", "Mr John Robert Smith paid.",
             "We met Dr. Smith and Smith-led teams.", "Then John F. Kennedy spoke. The Kennedy plan won.",
             "Kevin Miller. Miller agreed.", "Frau Prof. Dr. Schmidt rief Charles de Gaulle an.",
             "Иван Иванов и Анна Иванова. Иванова ушла.", "Ask Anna Smith Anna.Smith@mail.com The end. The Smithy stays."]
    rows = surrogates.replace_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test key").collect()
    got = {r.doc_id: r.text for r in rows}
    left = r"(?i)\b(Anna|Maria|Smith|John|Robert|F\.|Kennedy|Kevin|Miller|Schmidt|Charles|Gaulle|Иван|Иванова?)\b"
    assert not {i: t for i, t in got.items() if re.search(left, t)}
    smith = re.fullmatch(r"\w+ \w+ (\w+) came\. (\w+) said so, (\w+)'s friend too, and \w+ left\.", got[0])
    assert smith[1] == smith[2] == smith[3].capitalize()
    assert re.fullmatch(rf"Mr \w+ \w+ {smith[1]} paid\.", got[1])
    assert got[2] == f"We met Dr. {smith[1]} and {smith[1]}-led teams."
    assert re.fullmatch(r"Then \w+ \w\. (\w+) spoke\. The \1 plan won\.", got[3])
    assert re.fullmatch(r"Frau Prof\. Dr\. \w+ rief \w+ de \w+ an\.", got[5])
    assert re.fullmatch(r"\w+ (\w+) и \w+ \1а\. \1а ушла\.", got[6])
    assert re.fullmatch(r"Ask \w+ \w+ [\w.]+@[\w.]+ The end\. The Smithy stays\.", got[7])
    assert {r.doc_id: r.n_surrogates for r in rows}[0] == 4


def test_archives_split_anywhere():
    rng = random.Random(5)
    payloads = [rng.randbytes(rng.choice([0, 9, 4000, 90_000])) for _ in range(40)]
    data = b"".join(warc.encode_record(i, f"http://x/{i}", p, None, "2024") for i, p in enumerate(payloads))
    for width in (700, 50_001, len(data)):
        records = [r for at in range(0, len(data), width) for r in warc.read_range(io.BytesIO(data), at, at + width)]
        assert [r.block.partition(b"\r\n\r\n")[2] for r in records] == payloads


def test_pages_survive_archiving(spark):
    pages = [(3, "u", "same"), (1, None, "same"), (1, "v", "same"), (2, "w", None), (5, "x", "é"), (None, "y", "same")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(archives).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "response", None, 4), (1, "revisit", 1, 4), (3, "revisit", 1, 4), (None, "revisit", 1, 4),
        (2, "response", None, 0), (5, "response", None, 2)], key=str)


def test_automaton_allows_one_edit():
    automaton = toxicity.build_automaton(("idiot", "scum"))
    found = {}
    for word in ("idiot", "idi0t", "idot", "idioot", "xidiot", "idt", "scum", "scam", "id"):
        data = np.frombuffer(word.encode(), np.uint8)
        state = toxicity.match_terms(automaton, data, np.array([0]), np.array([len(data)]))[0]
        found[word] = (int(automaton.term[state]), int(automaton.edits[state]))
    assert found["idiot"] == (0, 0) and found["scum"] == (1, 0)
    assert all(found[w] == (0, 1) for w in ("idi0t", "idot", "idioot", "xidiot"))
    assert all(found[w][0] == -1 for w in ("idt", "scam", "id"))


@pytest.fixture(scope="module")
def toxicity_hits(spark):
    """The numbers of hits in texts, for a lexicon of two terms."""
    terms = ("idiot", "moron")
    model = toxicity.ToxicityModel(terms, np.ones(2), toxicity.build_automaton(terms), np.array([1.0, 1.0, 0.0, -1.0]))

    def hits(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
        return [tuple(r.t)[1:] for r in rows.select("id", toxicity.toxicity_of(F.col("text"), model).alias("t"))
                .orderBy("id").collect()]
    return hits


def test_disguised_terms_are_found(toxicity_hits):
    # Insults made up for the test.
    got = toxicity_hits(["you idi0t", "m0ron!", "an id*ot, he is", "idiot-free moron.", "version 2.0 of a-b", None])
    assert [g[:2] for g in got] == [(0, 1), (0, 1), (0, 1), (2, 0), (0, 0), (0, 0)]


def test_apostrophes_are_no_quotation(toxicity_hits):
    # Insults made up for the test.
    abuse = ["you're a moron and don't know", "you’re a moron and don’t know", "c'est l'idiot qu'il faut", '"No" you moron "yes"']
    quotes = ['it was "you moron" again', "it was 'you moron' again", "it was “moron” again", "« idiot » again", "„Idiot“ again"]
    assert [g[2] for g in toxicity_hits(abuse)] == [0] * 4
    assert [g[2] for g in toxicity_hits(quotes)] == [1] * 5


def test_samples_hold_rare_groups(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30, "rare").otherwise("usual").alias("lang"),
                                      F.when(F.col("id") < 30, "zwölf Boxkämpfer").otherwise("the quick fox").alias("text"))
    model = language_id.fit_languages(rows, F.lit(True), bound=100)
    assert model.languages == ("rare", "usual")
    labels = rows.select("doc_id", (F.col("lang") == "rare").cast("int").alias("toxic"))
    drawn = samples.labelled_texts(rows, labels, "toxic", F.lit(True), 100).groupBy("label").count().collect()
    counts = {r.label: r["count"] for r in drawn}
    assert counts[1] == 30 and counts[0] < 2_000


def test_forward_backward_equals_all_paths():
    import itertools
    rng = np.random.default_rng(6)
    scores, moves = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    got, _ = language_id.forward_backward(scores, np.array([0, 5, 5, 7]), moves)
    for low, high in ((0, 5), (5, 7)):
        want = np.zeros((high - low, 2))
        for path in itertools.product((0, 1), repeat=high - low):
            weight = np.exp(moves[:, path[0]]).sum() * np.exp(
                sum(scores[low + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
            want[np.arange(len(path)), path] += weight
        assert np.allclose(got[low:high], want / want.sum(axis=1, keepdims=True))
