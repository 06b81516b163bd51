"""CSV upload parsing, checked against Python's csv module line by line."""

import csv

from pyspark.sql import functions as F

from tillstar.sources import csv_lines

HEADER = "SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date"
ROW = "1,101,Pen,B1,Office,7,Shop,Online,,2,5.00,15-01-22"

# Made-up upload files for the test, with the defects raw uploads show.
FILES = {
    "a.csv": [HEADER, ROW, '2,102,"Pen, blue",B1,Office,7,Shop,Online,,1,"1,50",15-01-22',
              '3,103,"say ""hi"", ok",B1,Office,7,Shop,Offline,Leeds,1,2.00,15-01-22',
              "", '4,104,"two', "", 'line""s",B1,Office,7,Shop,Online,,1,3.00,15-01-22',
              "5,105,short,record", ROW + ",extra", '6,106,ab"c,B1,Office,7,Shop,Online,,1,1,15-01-22',
              '7,107,"q"tail,B1,Office,7,Shop,Online,,1,1,15-01-22', "", ""],
    "b.csv": [h + "\r" for h in [
        "Quantity,Channel,ProductID,RetailerName,Brand,Date,ProductName,Category,RetailerID,Location,SaleID,Price,Notes",
        '2,Online,101,Shop,B1,15-01-22,Pen,Office,7,,9,5.00,"note, with comma"',
        '3,Offline,102,Shop,B2,15-01-22,"Ink', 'pot",Office,8,Leeds,10,4.00,']],
    "c.csv": [HEADER.lower(), ROW],
    "d.csv": [HEADER.replace(",Location", ""), ROW],
    "e.csv": [HEADER + ",Notes,Notes", ROW + ",x,y"],
    "f.csv": [HEADER, '8,108,"never closed,B1', ROW, ROW],
}


def _lines(spark):
    rows = [(f, i + 1, t) for f, lines in FILES.items() for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, text string")


def _python_records(lines):
    """(start line, fields) of each record after the header, by the csv module."""
    body = [t[:-1] if t.endswith("\r") else t for t in lines[1:]]
    reader = csv.reader([t + "\n" for t in body[:-1]] + body[-1:])
    out = []
    while True:
        prev = reader.line_num
        try:
            rec = next(reader)
        except StopIteration:
            return out
        if rec:
            out.append((prev + 2, rec))


def test_records_and_fields_match_the_csv_module(spark):
    parsed = (csv_lines.records(_lines(spark), block_size=2)
              .withColumn("fields", csv_lines.split_record(F.col("record"))).collect())
    got = sorted((r.file_name, r.line_no, tuple(r.fields)) for r in parsed)
    want = sorted((f, start, tuple(rec)) for f, lines in FILES.items()
                  for start, rec in _python_records(lines))
    assert got == want


def test_header_check(spark):
    checks = {r.file_name: r for r in csv_lines.header_check(_lines(spark)).collect()}
    assert checks["a.csv"].ok and checks["b.csv"].ok and checks["f.csv"].ok
    assert checks["b.csv"].extra == ["Notes"] and checks["b.csv"].missing == []
    assert not checks["c.csv"].ok and len(checks["c.csv"].missing) == 12
    assert not checks["d.csv"].ok and checks["d.csv"].missing == ["Location"]
    assert not checks["e.csv"].ok and checks["e.csv"].extra == ["Notes", "Notes"]


def test_ingest_binds_by_name_and_quarantines(spark):
    lines = _lines(spark)
    good = {(r.file_name, r.line_no): r for r in csv_lines.ingest(lines).collect()}
    assert good[("a.csv", 3)].product_name == "Pen, blue" and good[("a.csv", 3)].price == "1,50"
    assert good[("a.csv", 4)].product_name == 'say "hi", ok'
    assert good[("a.csv", 6)].product_name == "two\n\nline\"s"
    assert good[("b.csv", 2)].sale_id == "9" and good[("b.csv", 2)].location == ""
    assert good[("b.csv", 3)].product_name == "Ink\npot"
    assert good[("a.csv", 11)].product_name == 'ab"c' and good[("a.csv", 12)].product_name == "qtail"
    bad = {(r.file_name, r.line_no): (r.reason, r.fields, r.expected)
           for r in csv_lines.malformed_records(lines).collect()}
    assert bad[("a.csv", 9)] == ("malformed", 4, 12)
    assert bad[("a.csv", 10)] == ("malformed", 13, 12)
    assert bad[("c.csv", 2)][0] == bad[("d.csv", 2)][0] == bad[("e.csv", 2)][0] == "bad_header"
    assert bad[("f.csv", 2)][0] == "malformed"  # an unclosed quote swallows the rest of the file
    assert set(good) | set(bad) == {(f, s) for f, ls in FILES.items() for s, _ in _python_records(ls)}


def test_field_counts_without_assembly_match_the_csv_module(spark):
    placed = csv_lines._placed_lines(_lines(spark), block_size=2)
    got = {(r.file_name, r.line_no): r.fields for r in csv_lines._record_fields(placed).collect()}
    want = {(f, start): len(rec) for f, lines in FILES.items() for start, rec in _python_records(lines)}
    assert got == want
