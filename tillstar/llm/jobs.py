"""The corpus jobs over a data folder: each takes (spark, data_dir) and covers its whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    surrogates,
    toxicity,
    warc,
)
from tillstar.llm.samples import id_remainder
from tillstar.session import env_setting
from tillstar.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents; `kept` marks the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements, failure bits and the current policy's verdict for each document."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base, kept = quality_rules.passes("base"), quality_rules.passes("v1")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & kept).alias("kept"), "failures", "n_lines", "n_capitals")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    remainder = id_remainder("doc_id", 5)
    model = language_id.fit_languages(docs, remainder != 0)
    return docs.select("doc_id", (remainder == 0).alias("held_out"),
                       language_id.language_of(F.col("text"), model).alias("_l")) \
        .select("doc_id", "held_out", "_l.lang_pred", "_l.score", "_l.n_words")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document; a fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    remainder = id_remainder("doc_id", 5)
    model = quality_classifier.fit_quality(docs, read_table(spark, data_dir, "labels"), remainder > 0)
    return docs.select("doc_id", (remainder == 0).alias("held_out"),
                       quality_classifier.quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a third of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    remainder = id_remainder("doc_id", 3)
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), remainder.isin(0, 2))
    scored = docs.select("doc_id", (remainder == 1).alias("held_out"),
                         toxicity.toxicity_of(F.col("text"), model).alias("_t"))
    return scored.select("doc_id", "held_out", "_t.score", (F.col("_t.score") >= 0.7).cast("int").alias("predicted"),
                         "_t.n_exact", "_t.n_misspelled", "_t.n_quoted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which of its items."""
    phrases = decontamination.benchmark_phrases(read_table(spark, data_dir, "benchmark"))
    overlap = decontamination.benchmark_overlap(F.col("text"), phrases)
    return read_table(spark, data_dir, "documents").select("doc_id", overlap.alias("_o")).select(
        "doc_id", "_o.n_words", "_o.n_hit", "_o.n_items", "_o.items_sha256",
        (F.col("_o.n_hit") > 0).alias("contaminated"), "_o.spans")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back; equal pages are stored once."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(archives).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because later documents have them too, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.

    TILLSTAR_SURROGATE_KEY holds the secret key; without it every run draws its own.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, env_setting("TILLSTAR_SURROGATE_KEY") or secrets.token_hex(16))
