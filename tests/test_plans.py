"""Plan shape: no Python in the hot path, no single-task window over facts,
filters and column pruning reaching the scans."""

import contextlib
import io

import pytest

from tillstar.plans import jobs

# Jobs that number rows: their only single-partition step is the running sum
# over one row per bucket, bounded by the bucket count.
NUMBERING = {"fact_surrogate_keys", "rekey_facts"}


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "validate_sales", "rejected_rows", "sales_by_product", "sales_by_month_channel",
    "top_product_by_retailer_category", "fact_surrogate_keys", "rekey_facts",
    "source_file_reconciliation", "price_outliers", "csv_feed_ingest", "feed_quality_profile",
])
def test_no_python_and_no_single_partition_window(spark, small_dir, name):
    plan = _formatted(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    if name not in NUMBERING:
        assert "SinglePartition" not in plan


def test_report_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _formatted(jobs.sales_by_product(spark, small_dir))
    assert "ReadSchema: struct<product_key:bigint,quantity:int,price:decimal(18,6)>" in plan
    assert "PushedFilters: [IsNotNull(product_key)]" in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_validation_reads_only_the_feed_columns_it_needs(spark, small_dir):
    plan = _formatted(jobs.validate_sales(spark, small_dir))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "HashAggregate" in plan and "SortAggregate" not in plan
