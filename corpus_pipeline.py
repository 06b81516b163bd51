"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, data_dir) and returns a table with the columns of
`documents` (doc_id, text, lang, source, n_chars); the last one adds the shard
and the slot of each document. `run` writes every stage's result to the shared
folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import decontamination, language_id, mixing, near_duplicates, sharding
from tillstar.llm.samples import id_remainder
from tillstar.llm.storage import sent_if_small, stored
from tillstar.sources.tables import read_table

#: The share of a document's words that its main language needs. Below it no language is clear.
CLEAR_LANGUAGE = 0.33
SHARDS = 40


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the model recognises; texts without letters go.

    If no document has a known language to learn from, all texts with letters stay.
    """
    model = language_id.fit_languages(docs, id_remainder("doc_id", 5) != 0)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (docs.withColumn("_l", language_id.language_of(F.col("text"), model))
            .where((F.col("_l.lang_pred") != language_id.UNDETERMINED) & (F.col("_l.score") >= CLEAR_LANGUAGE))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, whatever its doc_id: IDs can be missing or repeat."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    verdicts = near_duplicates.near_duplicates(rows, id_col="_row")
    dropped = stored(verdicts.where("not kept").select(F.col("doc_id").alias("_row")), "dropped")
    return rows.join(sent_if_small(dropped), "_row", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur in the benchmark; those that are nothing else go."""
    phrases = decontamination.benchmark_phrases(read_table(spark, data_dir, "benchmark"))
    overlap = docs.withColumn("_o", decontamination.benchmark_overlap(F.col("text"), phrases))
    cleaned = F.col("_o.cleaned")
    values = {"text": F.coalesce(cleaned, "text"),
              "n_chars": F.when(cleaned.isNotNull(), F.length(cleaned)).otherwise(F.col("n_chars")).cast("long")}
    return overlap.where("_o.n_hit = 0 or _o.n_hit < _o.n_words").select(
        *(values[c].alias(c) if c in values else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return (mixing.mix_sources(docs).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in random order in shards of equal size."""
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language identification", keep_clear_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
