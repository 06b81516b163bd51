"""Stages of the corpus pipeline on small tables made up for the tests."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "s", len(text)) for i, text in rows], DOCS)


def test_near_duplicates_go_by_row(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(3, a), (7, a), (3, c), (1, c), (None, a + " end"), (None, b), (None, b + " end"), (5, b)]
    got = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, _documents(spark, rows), "").collect()]
    assert sorted(text[0] for text in got) == ["a", "b", "c"]


def test_unlabelled_corpus_stays(spark):
    rows = [(1, "some words"), (2, "noch mehr"), (3, "123 456"), (None, "et encore")]
    got = corpus_pipeline.keep_clear_languages(spark, _documents(spark, rows), "").collect()
    assert {r.text for r in got} == {"some words", "noch mehr", "et encore"}
