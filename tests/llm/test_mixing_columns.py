"""Mixing keeps the columns of its input, whatever they are called."""

from tillstar.llm.mixing import mix_sources


def test_columns_named_like_inner_ones(spark):
    rows = [(i, "some words here", "ab"[i % 2], i, "x") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epochs int, size string")
    got = mix_sources(docs)
    assert got.columns == ["doc_id", "text", "source", "epochs", "size", "source_size", "target", "copies"]
    assert sorted((r.doc_id, r.epochs, r.size) for r in got.collect()) == [(i, i, 3) for i in range(10)]
