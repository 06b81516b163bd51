"""Surrogates in other scripts, crowded number spaces, and odd tables. All people and addresses are made up."""

import re

import pytest
from pyspark.sql import functions as F

from tillstar.llm import surrogates


def test_no_letters_of_other_scripts_stay(spark):
    texts = {1: "Mr Παπαδόπουλος came", 2: "write to 李雷@例子.cn now", 3: "Anna Nguyễn paid", 4: "Mr محمد paid",
             5: "Dr 李小龙 paid", 6: "mail שלום@דואר.com or", 7: "Mrs Ölçüoğlu left", 8: "+12345 points", 9: "f" * 20 + "0" * 300}
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], "doc_id long, text string, _found int, `_new.a` string")
    rows = surrogates.replace_personal_data(df, "test key").collect()
    got = {r.doc_id: r.text for r in rows}
    assert {(r._found, r["_new.a"]) for r in rows} == {(7, "x")} and rows[0].__fields__ == [*df.columns, "n_surrogates"]
    for i, word in {1: "Παπαδόπουλος", 2: "李雷@例子", 3: "Nguyễn", 4: "محمد", 5: "李小龙", 6: "שלום@דואר", 7: "Ölçüoğlu"}.items():
        pairs = {word[at:at + 3] for at in range(max(1, len(word) - 2))}
        assert not [p for p in pairs if p in got[i]], (i, got[i])
    assert re.fullmatch(r"Mr [\u0370-\u03ff]{12} came", got[1]) and re.fullmatch(r"Mr [\u0600-\u06ff]{4} paid", got[4])
    assert re.fullmatch(r"write to [\u4e00-\u9fff]{2}@[\u4e00-\u9fff]{2}\.example now", got[2])
    assert got[8] == texts[8] and re.fullmatch("[0-9a-f]{320}", got[9]) and got[9] != texts[9]


def test_a_full_space_ends_with_an_error(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "MAX_ATTEMPTS", 3)
    digits = spark.range(10).select(F.lit("phone").alias("kind"), F.col("id").cast("string").alias("core"))
    with pytest.raises(ValueError, match="kind phone with 1 characters"):
        surrogates._distinct_surrogates(digits, "test key")


def test_an_empty_table_and_a_very_long_text(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "text string"), "k").count() == 0
    long = "nothing here, " * 50_000 + "ask anna@mail.com"
    row = surrogates.replace_personal_data(spark.createDataFrame([(long,)], "text string"), "k").first()
    assert row.n_surrogates == 1 and row.text.startswith(long[:-17]) and "anna@mail" not in row.text
