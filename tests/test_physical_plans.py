"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from spendmill.operators.daily import daily_cost
from spendmill.operators.hierarchy import build_compartment_paths
from spendmill.queries import discover_queries, sql
from spendmill.reports.spend import rank_resources_by_cost
from spendmill.session import scale_shuffle_partitions
from spendmill.sources.locations import Extract
from spendmill.tables import COMPARTMENTS, COST_ROWS
from tests.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    ROOT,
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    run_sql,
    session_settings,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    config_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    with session_settings(spark, dict.fromkeys(config_keys, "10000")):
        yield


def get_scanned_columns(plan: str, table: str) -> list[list[str]]:
    """Return the columns read by each scan of the table."""
    schemas = re.findall(rf"/{table}\.parquet\].*ReadSchema: struct<(.*)>", plan)
    return [re.findall(r"(\w+):", schema) for schema in schemas]


def test_daily_cost_uses_one_scan_and_one_shuffle_of_partial_sums(spark, extracts):
    extract = Extract(spark, extracts["sample"])
    paths_df = build_compartment_paths(extract.read(COMPARTMENTS), ROOT)
    plan = get_executed_plan(daily_cost(extract.read(COST_ROWS), paths_df))

    [shuffle] = re.findall(r"Exchange hashpartitioning.*\n.*", plan)
    assert "partial_sum" in shuffle and "compartmentpath" not in shuffle
    assert [len(columns) for columns in get_scanned_columns(plan, "cost_rows")] == [22]


def test_shuffle_partitions_scale_with_table_size(spark, extracts):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        charges_df = Extract(spark, extracts["sample"]).read(COST_ROWS)
        with scale_shuffle_partitions(charges_df):
            plan = get_executed_plan(charges_df.groupBy("region").count())
    assert int(re.search(r"hashpartitioning\(region#\d+, (\d+)\)", plan)[1]) > 20


@pytest.mark.parametrize("name", ["files_not_loaded", "failure_backlog"])
def test_file_listing_reports_do_not_read_file_content(spark, extracts, name):
    plan = get_executed_plan(discover_queries()[name](spark, extracts["sample"]))
    assert get_scanned_columns(plan, "report_files") == [
        ["object_name", "last_modified"]
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("uncovered_cost_rows", 1),
        ("approx_heavy_compartments", 2),
        ("top_level_showback", 4),
    ],
)
def test_raw_table_is_scanned_once_with_column_pruning(spark, extracts, name, columns):
    plan = get_executed_plan(discover_queries()[name](spark, extracts["sample"]))
    assert [len(scanned) for scanned in get_scanned_columns(plan, "cost_rows")] == [
        columns
    ]


def test_top_resources_are_limited_before_shuffle(spark, extracts):
    plan = get_executed_plan(
        rank_resources_by_cost(Extract(spark, extracts["sample"]).read(COST_ROWS), 20)
    )
    assert "SortAggregate" not in plan
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_daily_cost",
        "duplicate_charges",
        "correction_chains",
        "failed_loads",
        "load_latency",
        "job_reliability",
        "stream_daily_cost",
        "stream_unknown_compartments",
    ],
)
def test_results_match_reference_without_broadcasts_or_partition_coalescing(
    spark, extracts, name
):
    with session_settings(spark, NO_BROADCASTS | NO_COALESCING):
        actual = collect_sorted(discover_queries()[name](spark, extracts["awkward"]))
    assert_same_rows(
        actual, collect_sorted(run_sql(extracts["awkward"], sql.statement(name)))
    )
