"""Parse raw CSV upload files held as one row per physical line.

Per file, lines are read in line order with one trailing carriage return
removed. Line 1 is the header. Fields are comma-separated; a field that
starts with a double quote runs to its closing quote, a doubled quote inside
is one quote, and a quoted field may continue on later lines (joined by one
line feed). Empty lines outside quotes are skipped. Fields bind to header
names, so column order is free and extra columns are dropped.

Everything runs as Spark expressions: Java regular expressions (possessive,
so linear) tell whether a line ends inside quotes and split records into
fields, and a blocked prefix scan finds where each record starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordered_state import incoming_state, last_marked_position
from tillstar.session import materialize
from tillstar.schemas import CSV_HEADER_NAMES, FEED_DATA_COLUMNS

# Text parsed from the start of a field ends inside an open quoted field.
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]|"")*+\z'
# One field, preceded by its separating comma (a comma is prepended to records).
_FIELD = r',("(?:[^"]|"")*+"[^,]*+|"(?:[^"]|"")*+\z|[^,]*+)'
# A quoted field: its content, and any text after the closing quote.
_QUOTED = r'(?s)\A"((?:[^"]|"")*+)"?(.*)\z'


def strip_cr(text: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def split_record(record: Column) -> Column:
    """Array of field values of one CSV record."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, _QUOTED, 2))).otherwise(f)
    return F.transform(raw, unquote)


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header text, missing required names, extra names, ok."""
    required = F.array(*[F.lit(n) for n in CSV_HEADER_NAMES])
    header = lines.where(F.col("line_no") == 1).select(
        "file_name", strip_cr(F.col("text")).alias("header"))
    names = split_record(F.col("header"))
    return header.select(
        "file_name", "header",
        F.filter(required, lambda n: ~F.array_contains(names, n)).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(required, n)).alias("extra"),
        names.alias("_names"),
    ).select(
        "file_name", "header", "missing", "extra",
        ((F.size("missing") == 0) & (F.size("_names") == F.size(F.array_distinct("_names")))).alias("ok"),
        "_names")


def _placed_lines(lines: DataFrame, block_size: int) -> DataFrame:
    """Body lines with the record each belongs to and its field count there.

    A line's fields are counted for both incoming states; a continuation line
    starts inside the previous line's last field, so a record's field count
    is the sum over its lines minus one per continuation line.
    """
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", strip_cr(F.col("text")).alias("t"))
    continued = F.concat(F.lit('"'), F.col("t"))
    body = body.withColumns({
        "_f0": F.col("t").rlike(_ENDS_IN_QUOTES).cast("int"),
        "_f1": continued.rlike(_ENDS_IN_QUOTES).cast("int"),
    })
    stated = incoming_state(body, "file_name", "line_no", "_f0", "_f1", 0, block_size)
    begins = (F.col("_state_in") == 0) & (F.col("t") != "")
    placed = last_marked_position(stated, "file_name", "line_no", begins, "record_start")
    kept = placed.where((F.col("_state_in") == 1) | begins).where(F.col("record_start").isNotNull())
    from_field_start = F.size(F.regexp_extract_all(F.concat(F.lit(","), F.col("t")), F.lit(_FIELD), 0))
    from_inside = F.size(F.regexp_extract_all(F.concat(F.lit(","), continued), F.lit(_FIELD), 0)) - 1
    return kept.select("file_name", "line_no", "t", "record_start",
                       F.when(F.col("_state_in") == 0, from_field_start).otherwise(from_inside).alias("_n"))


def _record_fields(placed: DataFrame) -> DataFrame:
    """Field count of every record, without gathering its lines."""
    return placed.groupBy("file_name", "record_start").agg(
        F.sum("_n").cast("int").alias("fields")).withColumnRenamed("record_start", "line_no")


def _assemble(placed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text of the wanted records (file_name, line_no): their lines joined by line feeds."""
    keys = wanted.select("file_name", F.col("line_no").alias("record_start"))
    lines = placed.join(keys, ["file_name", "record_start"], "left_semi")
    grouped = lines.groupBy("file_name", "record_start").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "t"))).alias("_parts"))
    return grouped.select(
        "file_name", F.col("record_start").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["t"]), "\n").alias("record"))


def records(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """All records of the body lines: file_name, line_no (where it starts), record text."""
    placed = _placed_lines(lines, block_size)
    return _assemble(placed, _record_fields(placed))


def _checked_records(lines: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    placed = materialize(_placed_lines(lines, block_size))
    headers = header_check(lines).select("file_name", "ok", F.size("_names").alias("expected"), "_names")
    counted = _record_fields(placed).join(headers, "file_name", "left")
    return placed, counted


def parse(lines: DataFrame, block_size: int = 1 << 16) -> tuple[DataFrame, DataFrame]:
    """What `ingest` and `malformed_records` give, with the lines parsed once for both."""
    placed, counted = _checked_records(lines, block_size)
    return _good_records(placed, counted), _bad_records(counted)


def malformed_records(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Quarantined records: file_name, line_no, reason, fields, expected."""
    return _bad_records(_checked_records(lines, block_size)[1])


def _bad_records(counted: DataFrame) -> DataFrame:
    reason = (F.when(~F.coalesce(F.col("ok"), F.lit(False)), F.lit("bad_header"))
              .when(F.col("fields") != F.col("expected"), F.lit("malformed")))
    return counted.select("file_name", "line_no", reason.alias("reason"), "fields",
                          "expected").where(F.col("reason").isNotNull())


def ingest(lines: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Feed records of well-formed files: file_name, line_no and the twelve values.

    Only records with the header's field count are assembled. An unclosed quote
    swallows the rest of its file; unless it opens in the last column, the field
    count tells, and that text is never gathered.
    """
    return _good_records(*_checked_records(lines, block_size))


def _good_records(placed: DataFrame, counted: DataFrame) -> DataFrame:
    good = counted.where(F.col("ok") & (F.col("fields") == F.col("expected")))
    recs = _assemble(placed, good).join(good.select("file_name", "line_no", "_names"),
                                        ["file_name", "line_no"])
    parsed = recs.withColumn("fields", split_record(F.col("record")))

    def value(name: str) -> Column:
        pos = F.array_position(F.col("_names"), name)
        return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))
    return parsed.select("file_name", "line_no",
                         *[value(h).alias(c) for h, c in zip(CSV_HEADER_NAMES, FEED_DATA_COLUMNS)])
