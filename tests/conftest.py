import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

FEED_DATA_COLUMNS = __import__("tillstar.schemas", fromlist=["x"]).FEED_DATA_COLUMNS
build_session = __import__("tillstar.session", fromlist=["x"]).build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "tillstar-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


def feed_rows(spark, rows, start_seq=1, src_file="f1.csv"):
    """A feed DataFrame from tuples of the twelve raw data values."""
    import datetime as dt
    data = [(start_seq + i, src_file, i + 2, dt.datetime(2024, 1, 1, 12, 0), *r)
            for i, r in enumerate(rows)]
    schema = ("row_seq bigint, src_file string, src_line int, loaded_at timestamp, "
              + ", ".join(f"{c} string" for c in FEED_DATA_COLUMNS))
    return spark.createDataFrame(data, schema)
