"""Trained models judged on rows that they did not learn from."""

import pytest

from tillstar.llm import jobs


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.95),
                                                     ("document_toxicity", "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = getattr(jobs, job)(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored[label]).mean() >= least


def test_held_out_languages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    scored = jobs.document_languages(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (scored["lang_pred"] == scored["lang"]).mean() >= 0.98
