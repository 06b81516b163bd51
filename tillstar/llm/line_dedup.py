"""Remove lines that many documents share, all but in the last document.

Lines are known by a 128-bit hash of their trimmed, lower-cased text. The hashes
seen so far lie in sorted runs. A new batch of documents is merge-anti-joined
with the runs: what is left are lines never seen before, and they become a run of
their own. When a level holds a few runs, they are merged into one run of the
next level, so that a batch meets few runs however many came before.

Batches come in descending order of document ID. The document that brings a line
first is thus the last one that has it, and keeps it.

Runs are tables bucketed and sorted by hash: a join shuffles the new batch only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.session import fresh_subdir

WHITE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BATCHES = 6
#: Runs of one level that are merged into one of the next.
FANOUT = 3
#: Lines in a bucket of a run, if a batch's lines were all new.
BUCKET_LINES = 4_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class LineRuns:
    """Levelled runs of line hashes; each line stands in one run, with what its first batch knew of it."""

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.folder = fresh_subdir(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, lines: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "line").write.format("parquet").bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch with one row per `line`; returns the rows whose line had not been seen before."""
        for run in self.runs():
            lines = lines.join(run.select("line").hint("merge"), "line", "left_anti")
        new = self._write(lines)
        self.levels[0].append(new)
        for level, runs in enumerate(self.levels):
            if len(runs) == FANOUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(_union(runs)))
                self.levels[level] = []
        return new


def _line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, UPPER.lower())


def shared_lines(lines: DataFrame, least_documents: int, batches: int) -> DataFrame:
    """`line` and `last_doc` of each line in at least so many documents.

    `lines` (stored: doc_id, line) is read in `batches` parts of descending doc_id.
    """
    cuts = sorted({int(c) for c in lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)})
    runs = LineRuns(lines.sparkSession, max(1, -(-lines.count() // BUCKET_LINES)))
    again = []
    upper = None
    for lower in [*reversed(cuts), None]:
        part = lines
        if lower is not None:
            part = part.where(F.col("doc_id") > lower)
        if upper is not None:
            part = part.where((F.col("doc_id") <= upper) if lower is not None
                              else F.col("doc_id").isNull() | (F.col("doc_id") <= upper))
        upper = lower
        # Rows without an ID are one document together, before all others.
        seen = stored(part.groupBy("line").agg(
            (F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("documents"),
            F.max("doc_id").alias("last_doc")), "batch-lines")
        new = runs.add(seen)
        again.append(seen.join(new.select("line").hint("merge"), "line", "left_anti").select("line", "documents"))
    more = stored(_union(again).groupBy("line").agg(F.sum("documents").alias("more")), "repeated-lines")
    return _union(runs.runs()).join(more, "line", "left") \
        .where(F.col("documents") + F.coalesce("more", F.lit(0)) >= least_documents).select("line", "last_doc")


def drop_shared_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20,
                      batches: int = BATCHES) -> DataFrame:
    """`docs` with n_lines, n_dropped and kept_text: the text without lines that other documents keep.

    Lines are compared without white space at their ends and without the case of
    A to Z. A line of at least `least_length` characters that occurs in
    `least_documents` documents stays only in the one with the largest doc_id. A
    null or empty text is one empty line. Rows with the same doc_id are one
    document; rows without are one too, and keep a line only if no other document
    has it. Columns of `docs` with the name of a result are replaced.
    """
    results = ("n_lines", "n_dropped", "kept_text")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    mark = F.xxhash64("text")
    places = (docs.where(F.length("text") >= least_length)
              .select(F.col("doc_id").cast("long").alias("doc_id"), mark.alias("mark"), F.posexplode(lines).alias("at", "raw"))
              .where(F.length("raw") >= least_length)
              .select("doc_id", "mark", "at", _line_key(F.col("raw")).alias("key")).where(F.length("key") >= least_length)
              .select("doc_id", "mark", "at", F.unhex(F.md5("key")).alias("line")))
    places = stored(places, "lines")
    shared = stored(shared_lines(places.select("doc_id", "line"), least_documents, batches), "shared-lines")
    dropped = stored(
        places.join(shared, "line").where("doc_id is distinct from last_doc")
        .groupBy("doc_id", "mark").agg(F.collect_set("at").alias("_dropped"))
        .withColumnsRenamed({"doc_id": "_doc", "mark": "_mark"}), "dropped-lines")
    split = docs.drop(*results).withColumn("_lines", lines)
    # Equal rows share their places, so a document is found by its ID and a hash of its text.
    found = split.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (mark == F.col("_mark")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return found.select(
        *(c for c in docs.columns if c not in results), F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(text).alias("kept_text"))
