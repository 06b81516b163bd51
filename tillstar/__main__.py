"""Command line: run a full load into a warehouse folder.

    python -m tillstar load-feed  DATA_DIR WAREHOUSE_DIR   # from the landed feed table
    python -m tillstar load-csv   CSV_PATH WAREHOUSE_DIR   # from a .csv file or a folder of them
    python -m tillstar merge-feed DATA_DIR WAREHOUSE_DIR   # append new landing files

DATA_DIR holds sales_feed as a Parquet dataset. Prints the row counts of the
published tables.
"""

from __future__ import annotations

import argparse

from tillstar.plans import load
from tillstar.schemas import STAR_TABLES
from tillstar.session import build_session
from tillstar.sources.tables import read_feed
from tillstar.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["load-feed", "load-csv", "merge-feed"])
    parser.add_argument("data_dir", metavar="source")
    parser.add_argument("warehouse_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--ids", default="SaleID,ProductID,RetailerID",
                        help="header names of the CSV columns that must be digits")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "load-feed":
        wh = load.full_refresh(spark, read_feed(spark, args.data_dir), args.warehouse_dir)
    elif args.command == "load-csv":
        wh = load.csv_folder_refresh(spark, args.data_dir, args.warehouse_dir, args.ids.split(","))
    else:
        wh = Warehouse(spark, args.warehouse_dir)
        load.merge_feed(spark, wh, read_feed(spark, args.data_dir))
    for table in STAR_TABLES:
        print(f"{table}\t{wh.read(table).count()}")


if __name__ == "__main__":
    main()
