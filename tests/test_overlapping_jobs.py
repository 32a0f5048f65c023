"""Test concurrent loads, streams and table maintenance. All reports are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from spendmill.plans.daily import merge_daily_cost
from spendmill.plans.load import LoadOptions, load_reports
from spendmill.plans.upkeep import compact_raw_cost, find_unused_folders
from spendmill.queries.drills import Stopped
from spendmill.sources.folders import Folder
from spendmill.sources.report_files import watch_folder
from spendmill.sources.warehouse import ConcurrentRunError, Run, Warehouse
from spendmill.streaming.ingest import stream_reports
from spendmill.tables import COST_ROWS, DAILY_COST, LOADED_FILES, REPORT_FILES
from tests.support import (
    NOW,
    ROOT,
    charge,
    make_df,
    make_file_entry,
    record,
    report,
    collect_sorted,
    append_rows,
    write_folder,
)

SINGLE_CHARGE_REPORT = report(record(**charge()))


def load(warehouse: Warehouse, names: str, audit=None):
    files_df = make_df(
        warehouse.spark,
        REPORT_FILES,
        [make_file_entry(f"{n}.csv.gz", SINGLE_CHARGE_REPORT) for n in names],
    )
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    return load_reports(reopened_warehouse, files_df, 1, NOW, LoadOptions(audit=audit))


def assert_loaded_exactly_once(warehouse: Warehouse, names: str) -> None:
    expected = [(f"{name}.csv.gz",) for name in names]
    assert collect_sorted(warehouse.read(LOADED_FILES), "filename") == expected
    assert collect_sorted(warehouse.read(COST_ROWS), "object_name") == expected


def test_loads_racing_to_commit_load_each_file_exactly_once(warehouse, monkeypatch):
    barrier = Barrier(2, timeout=120)
    original_publish = Folder.publish_json

    def publish_after_barrier(folder: Folder, name: str, value: dict) -> None:
        if name == "versions/000000000001.json":
            barrier.wait()
        original_publish(folder, name, value)

    monkeypatch.setattr(Folder, "publish_json", publish_after_barrier)
    with ThreadPoolExecutor() as executor:
        results = list(executor.map(lambda names: load(warehouse, names), ["ab", "ac"]))

    assert_loaded_exactly_once(warehouse, "abc")
    assert sorted(result.rows().count() for result in results) == [1, 2]


def test_load_is_not_retried_after_concurrent_load_of_other_files(warehouse):
    concurrent_loads = []
    load(
        warehouse, "a", audit=lambda _df: concurrent_loads.append(load(warehouse, "b"))
    )
    assert_loaded_exactly_once(warehouse, "ab")
    assert len(concurrent_loads) == 1


def test_stream_succeeds_despite_concurrent_batch_load(spark, warehouse, tmp_path):
    folder = write_folder(
        tmp_path / "reports",
        [make_file_entry(f"{n}.csv.gz", SINGLE_CHARGE_REPORT) for n in "ab"],
    )
    options = LoadOptions(audit=lambda _df: load(warehouse, "bc"))
    stream_reports(warehouse, watch_folder(spark, folder), options).awaitTermination()
    assert_loaded_exactly_once(warehouse, "abc")


def test_concurrent_loads_and_compactions_do_not_conflict(warehouse, monkeypatch):
    for name in "ab":
        load(warehouse, name)
    merge_daily_cost(warehouse, ROOT)
    load(warehouse, "c", audit=lambda _df: compact_raw_cost(warehouse))
    original_compact = Run.compact

    def compact_with_concurrent_load(*args) -> None:
        original_compact(*args)
        if load(warehouse, "d").counts.files_loaded:
            raise Stopped
        load(warehouse, "e")

    monkeypatch.setattr(Run, "compact", compact_with_concurrent_load)
    with pytest.raises(Stopped):
        compact_raw_cost(warehouse)
    assert_loaded_exactly_once(warehouse, "abcd")
    compact_raw_cost(warehouse)

    assert_loaded_exactly_once(warehouse, "abcde")
    assert len(warehouse.read(COST_ROWS).inputFiles()) == 2
    merge_daily_cost(warehouse, ROOT)
    assert collect_sorted(warehouse.read(DAILY_COST), "daily_effectivecost") == [(5,)]


def test_only_one_of_two_conflicting_compactions_commits(warehouse):
    for cost in (1, 2):
        append_rows(warehouse, COST_ROWS, [charge(cost)])
    with pytest.raises(ConcurrentRunError), warehouse.run("slow") as slow_run:
        slow_run.compact(COST_ROWS, slow_run.view.pieces(COST_ROWS))
        compact_raw_cost(warehouse)
    assert collect_sorted(warehouse.read(COST_ROWS), "effectivecost") == [(1,), (2,)]


def test_find_unused_folders_excludes_in_progress_runs(warehouse):
    def check_unused_folders(_df) -> None:
        load(warehouse, "b")
        assert all(
            path.endswith("part=remainder") for path in find_unused_folders(warehouse)
        )

    load(warehouse, "a", audit=check_unused_folders)
