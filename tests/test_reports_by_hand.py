"""Tests for reports using small synthetic datasets and manually calculated expected results."""

from datetime import date, timedelta

from spendmill.reports import allocation, contents, files, listings, runs, spend
from spendmill.settings import DAILY_COST_JOB, LOAD_JOB
from spendmill.sources.run_log import RUNS
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COMPARTMENTS,
    COST_ROWS,
    LOAD_FAILURES,
    LOADED_FILES,
    REPORT_FILES,
)
from tests.support import (
    NO_COALESCING,
    NOW,
    ROOT,
    assert_same_rows,
    charge,
    compartment,
    make_df,
    hours_ago,
    make_listing_item,
    make_file_entry,
    record,
    report,
    collect_sorted,
    session_settings,
)


def test_failure_causes_groups_by_normalized_error_message(spark):
    failures = [
        ("a.csv.gz", "HTTP 503 after 3 tries for 2025/a.csv.gz"),
        (None, "HTTP 503 after 12 tries for 2025/06/b.csv.gz"),
        ("b.csv.gz", "HTTP 404 after 1 tries for b.csv.gz"),
        ("a.csv.gz", "CRC check failed 0x1a2b != 0x0"),
        ("b.csv.gz", "CRC check failed 0xffff != 0x99"),
        ("c.csv.gz", "E-4020: load failed\nCaused by: connection reset"),
        ("c.csv.gz", "E-4020: load failed\nCaused by: Not a gzipped file (b'ab')"),
        ("d.csv.gz", None),
    ]
    failures_df = make_df(
        spark,
        LOAD_FAILURES,
        [dict(zip(LOAD_FAILURES.columns, row)) for row in failures],
    )
    causes_df = files.failure_causes(
        failures_df, make_df(spark, LOADED_FILES, [{"filename": "a.csv.gz"}])
    )

    expected = [
        ("HTTP 503 after # tries for <file>", True, 2, 1, 0),
        ("HTTP 404 after # tries for <file>", False, 1, 1, 1),
        ("CRC check failed <hex> != <hex>", False, 2, 2, 1),
        ("E-4020: load failed\nCaused by: connection reset", True, 1, 1, 1),
        (
            "E-4020: load failed\nCaused by: Not a gzipped file (<bytes>)",
            False,
            1,
            1,
            1,
        ),
        (None, None, 1, 1, 1),
    ]
    assert_same_rows(collect_sorted(causes_df.drop("last_error")), expected)


def test_listing_summary_detects_missing_middle_page(spark):
    complete = [
        make_listing_item(f"c{page}", page=page, listed_at=hours_ago(1))
        for page in (1, 4, 8)
    ]
    incomplete = [make_listing_item(f"c{page}", page=page) for page in (1, 8)]
    summary_df = listings.listing_summary(
        make_df(spark, COMPARTMENT_LISTINGS, complete + incomplete)
    )
    actual = collect_sorted(
        summary_df, "pages", "last_page", "pages_change", "live_items_change"
    )
    assert actual == [(2, 8, -1, -1), (3, 8, None, None)]


def test_rejected_records_flags_files_over_reject_limit(spark):
    reports = [
        make_file_entry(f"{n}.csv.gz", report(*[record(region="x" * 4001)] * n))
        for n in (2, 3)
    ]
    result_df = contents.rejected_records(
        make_df(spark, REPORT_FILES, reports), reject_limit=2
    )
    assert (
        collect_sorted(result_df, "file_rejects", "over_limit")
        == [(2, False)] * 2 + [(3, True)] * 3
    )


def test_unfinished_runs_are_classified_by_later_runs_of_same_job(spark):
    run_rows = [
        (LOAD_JOB, 1, hours_ago(9), None, "RUNNING"),
        (LOAD_JOB, 2, hours_ago(8), hours_ago(7.5), "FAILED"),
        (DAILY_COST_JOB, 3, hours_ago(7), None, "RUNNING"),
        (LOAD_JOB, 4, hours_ago(6), hours_ago(5.5), "SUCCESS"),
        (LOAD_JOB, 5, hours_ago(5), hours_ago(4.5), "SUCCESS"),
        (LOAD_JOB, 6, hours_ago(1) - timedelta(seconds=0.5), None, "RUNNING"),
        (LOAD_JOB, 7, hours_ago(1), None, "RUNNING"),
    ]
    runs_df = make_df(spark, RUNS, [dict(zip(RUNS.columns, run)) for run in run_rows])
    with session_settings(spark, NO_COALESCING):
        result_df = runs.unfinished_runs(runs_df, NOW)
    assert collect_sorted(
        result_df, "run_id", "open_seconds", "state", "recovered_at"
    ) == [
        (1, 32400, "ABANDONED", hours_ago(5.5)),
        (3, 25200, "RUNNING", None),
        (6, 3600.5, "HUNG", None),
        (7, 3600, "RUNNING", None),
    ]


def test_shared_cost_is_allocated_in_proportion_to_positive_direct_cost(spark):
    direct_costs = {"a": 30, "b": 10, "refunded": -5}
    charges = [
        *(
            charge(cost, resourceid="r", compartmentid=name)
            for name, cost in direct_costs.items()
        ),
        *(charge(12, compartmentid="a"), charge(-4, resourceid="r")),
        charge(7, subaccountid="only tax"),
    ]
    result_df = allocation.allocate_shared_cost(make_df(spark, COST_ROWS, charges))
    expected = [("a", 30, 6.0), ("b", 10, 2.0), ("refunded", -5, 0.0), (None, 0, 7.0)]
    assert_same_rows(
        collect_sorted(result_df, "compartmentid", "direct_cost", "allocated_cost"),
        expected,
    )


def test_cost_rolls_up_compartment_hierarchy(spark):
    nodes = [
        compartment(ROOT, None),
        compartment("a"),
        compartment("b", "a"),
        compartment("c"),
    ]
    costs = {"a": 1, "b": 2, "c": 4, "unknown": 3}
    charges = [charge(cost, compartmentid=name) for name, cost in costs.items()]
    report_args = (
        make_df(spark, COST_ROWS, charges),
        make_df(spark, COMPARTMENTS, nodes),
        ROOT,
    )

    rollup = collect_sorted(
        allocation.subtree_cost_rollup(*report_args), "compartment_id", "subtree_cost"
    )
    assert dict(rollup) == {ROOT: 7, "a": 3, "b": 2, "c": 4}
    showback = collect_sorted(
        allocation.top_level_showback(*report_args), "top_id", "share"
    )
    assert dict(showback) == {"a": 0.3, "c": 0.4, None: 0.3}


def test_resource_is_counted_once_per_compartment_path(spark):
    nodes = [
        compartment(ROOT, None, name="R"),
        *(compartment(n, name="Twin") for n in "ab"),
    ]
    charges = [
        charge(2**n, compartmentid=name, resourceid="r") for n, name in enumerate("abx")
    ]
    input_dfs = make_df(spark, COST_ROWS, charges), make_df(spark, COMPARTMENTS, nodes)
    result_df = spend.cost_by_day_and_service(*input_dfs, ROOT)
    expected = [("R / Twin", 3, 1), (None, 4, 1)]
    assert (
        collect_sorted(result_df, "compartmentpath", "effective_cost", "resources")
        == expected
    )


def test_top_resources_uses_latest_resource_name_per_month(spark):
    charges = [
        charge(5, "2025-06-01", resourceid="b", resourcename="old"),
        charge(1, "2025-06-09", resourceid="b", resourcename="new"),
        charge(6, resourceid="a"),
        charge(2, resourceid="c"),
        charge(1, "2025-07-01", resourceid="b", resourcename="newer"),
        charge(99),
    ]
    result_df = spend.top_resources(make_df(spark, COST_ROWS, charges), count=2)
    assert collect_sorted(
        result_df, "month", "position", "resourceid", "effective_cost", "resourcename"
    ) == [
        (date(2025, 6, 1), 1, "a", 6, None),
        (date(2025, 6, 1), 2, "b", 6, "new"),
        (date(2025, 7, 1), 1, "b", 1, "newer"),
    ]


def test_cost_by_tag_counts_charge_under_each_tag(spark):
    tags = ['{"env": "prod", "app": "x"}', '{"env": "prod"}', "not json"]
    charges = [
        charge(2**n, tags=text, resourceid=f"r{n}") for n, text in enumerate(tags)
    ]
    result_df = allocation.cost_by_tag(make_df(spark, COST_ROWS, charges))
    expected = [("app", "x", 1, 1), ("env", "prod", 3, 2)]
    assert (
        collect_sorted(result_df, "tag_key", "tag_value", "effective_cost", "resources")
        == expected
    )
