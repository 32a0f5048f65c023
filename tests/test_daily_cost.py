"""Tests for publishing the daily cost snapshot."""

from datetime import date

import pytest

from spendmill.operators.daily import DAILY_COLUMNS
from spendmill.plans import daily
from spendmill.plans.compartments import refresh_compartments
from spendmill.plans.daily import merge_daily_cost, rebuild_daily_cost
from spendmill.plans.load import load_reports
from spendmill.reports.validation import daily_cost_reconciliation
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COST_ROWS,
    DAILY_COST,
    MERGED_FILES,
    REPORT_FILES,
)
from tests.support import (
    NO_BROADCASTS,
    NOW,
    ROOT,
    TENANCY,
    charge,
    make_df,
    make_listing_item,
    make_file_entry,
    record,
    report,
    collect_sorted,
    session_settings,
    append_rows,
)


def snapshot(warehouse) -> list[tuple]:
    return collect_sorted(warehouse.read(DAILY_COST), *DAILY_COLUMNS)


def set_compartment_name(warehouse, name: str) -> None:
    listing_df = make_df(
        warehouse.spark, COMPARTMENT_LISTINGS, [make_listing_item("a", name=name)]
    )
    refresh_compartments(warehouse, listing_df, TENANCY)


def test_strict_rebuild_rejects_invalid_charge_dates(warehouse):
    append_rows(warehouse, COST_ROWS, [charge(), {}])
    before = collect_sorted(rebuild_daily_cost(warehouse, ROOT, strict=True))
    append_rows(warehouse, COST_ROWS, [charge(day="2025-06-31")])

    with pytest.raises(daily.InvalidChargeDaysError) as exc_info:
        rebuild_daily_cost(warehouse, ROOT, strict=True)

    assert collect_sorted(exc_info.value.offenders) == [
        ("chargeperiodstart", "2025-06-31", 1)
    ]
    assert snapshot(warehouse) == before and len(before) == 2
    assert collect_sorted(warehouse.runs(), "run_id", "status")[-1] == (4, "FAILED")


def test_snapshot_with_mismatched_totals_is_not_published(
    spark, warehouse, monkeypatch
):
    append_rows(warehouse, COST_ROWS, [charge(compartmentid="a")])
    duplicate_paths_df = spark.createDataFrame(
        [("a", "A")] * 2, ["compartmentid", "compartmentpath"]
    )
    monkeypatch.setattr(daily, "path_lookup", lambda _compartments: duplicate_paths_df)

    with pytest.raises(daily.TotalsMismatchError):
        rebuild_daily_cost(warehouse, ROOT)
    assert snapshot(warehouse) == []


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_merge_matches_rebuild_and_is_idempotent(spark, warehouse, settings):
    append_rows(
        warehouse,
        COST_ROWS,
        [charge(1, "2025-05-01"), charge(2), charge(4, region="x"), {}],
    )
    rebuild_daily_cost(warehouse, ROOT)
    may_paths = warehouse.view().paths(DAILY_COST, ["2025-05"])
    lines = [
        record(**charge(8)),
        record(**charge(16, "2025-07-01")),
        record(effectivecost=32),
    ]
    files_df = make_df(
        spark, REPORT_FILES, [make_file_entry("a.csv.gz", report(*lines))]
    )
    load_reports(warehouse, files_df, 1, NOW)

    with session_settings(spark, settings):
        upserted_rows = collect_sorted(
            merge_daily_cost(warehouse, ROOT), "daily_effectivecost", "is_new"
        )

    assert upserted_rows == [(10, False), (16, True), (32, False)]
    assert warehouse.view().paths(DAILY_COST, ["2025-05"]) == may_paths
    assert merge_daily_cost(warehouse, ROOT).isEmpty()
    assert collect_sorted(warehouse.read(MERGED_FILES), "filename") == [("a.csv.gz",)]
    assert snapshot(warehouse) == collect_sorted(rebuild_daily_cost(warehouse, ROOT))


def test_merge_updates_historical_paths_after_compartment_rename(warehouse):
    append_rows(warehouse, COST_ROWS, [charge(compartmentid="a")])
    for name in ("before", "after"):
        set_compartment_name(warehouse, name)
        merge_daily_cost(warehouse, ROOT)
        assert (
            warehouse.read(DAILY_COST).first().compartmentpath
            == f"TENANCY_ROOT / {name}"
        )


def test_missing_days_are_reported_and_backfilled_by_next_merge(warehouse):
    append_rows(
        warehouse, COST_ROWS, [charge(1, "2025-06-01"), charge(2, "2025-06-02")]
    )
    partial_df = rebuild_daily_cost(warehouse, ROOT, before=date(2025, 6, 2))

    reconciliation_df = daily_cost_reconciliation(warehouse.read(COST_ROWS), partial_df)
    assert collect_sorted(reconciliation_df, "effectivecost_gap", "agrees") == [
        (0, True),
        (2, False),
    ]
    merge_daily_cost(warehouse, ROOT)
    assert len(snapshot(warehouse)) == 2
