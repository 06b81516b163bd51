"""Reading .csv files as numbered lines, and the load from a folder of them."""

import pytest
from tillstar.sources.csv_files import read_lines

HEADER = "SaleID,ProductID,ProductName,Brand,Category,RetailerID,RetailerName,Channel,Location,Quantity,Price,Date"


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key, value in zip(before, ("200", "1"), strict=True):
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lines_keep_their_numbers_across_splits(spark, tmp_path, small_splits):
    tmp_path = tmp_path / "new uploads"
    tmp_path.mkdir()
    files = {"a b.csv": [f"line {i} é\r" for i in range(300)], "sub/c%20d.csv": ["", "x", "", "y" * 1000, "z"], "e+f.csv": ["1"], "g.csv": []}
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes("".join(f"{t}\n" for t in lines).encode())
    (tmp_path / "notes.txt").write_text("not an upload")
    got = sorted((r.file_name, r.line_no, r.text) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == sorted((f, i, t) for f, lines in files.items() for i, t in enumerate(lines, 1))
    single = read_lines(spark, str(tmp_path / "a b.csv"))
    assert [single.count(), single.first().file_name] == [300, "a b.csv"]
