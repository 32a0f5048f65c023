"""The load, on real folders. All reports are made up, and the broken ones are broken on purpose."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spendmill.plans.daily import merge_daily_cost
from spendmill.plans.load import (
    LoadOptions,
    load_reports,
    quarantine_rejects,
    retry_failed_files,
)
from spendmill.plans.reload import reload_rewritten_reports
from spendmill.queries.drills import Stopped
from spendmill.reports.files import duplicate_report_files
from spendmill.settings import REJECT_LIMIT, utc_now
from spendmill.sources import report_files
from spendmill.sources.report_files import Volume, list_folder, watch_folder
from spendmill.sources.report_records import (
    LARGE_FILE_SETTING,
    read_charges,
    stream_records,
)
from spendmill.sources.tasks import files as file_tasks
from spendmill.sources.tasks import reports as report_tasks
from spendmill.sources.warehouse import Warehouse
from spendmill.streaming.ingest import stream_reports
from spendmill.tables import (
    COST_ROWS,
    DAILY_COST,
    LOAD_FAILURES,
    LOADED_FILES,
    REPORT_FILES,
)
from tests.support import (
    NOW,
    ROOT,
    charge,
    make_df,
    hours_ago,
    make_file_entry,
    record,
    report,
    collect_sorted,
    session_settings,
    write_folder,
)

SINGLE_CHARGE_REPORT = report(record(effectivecost=1))
TRUNCATED_REPORT = SINGLE_CHARGE_REPORT[:-5]


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "cost reports"


def ledger(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted(warehouse.read(LOADED_FILES), "filename", "rows_loaded")


def raw_rows(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted(warehouse.read(COST_ROWS).groupBy("object_name").count())


def test_list_folder_is_recursive_and_preserves_file_names(spark, warehouse, folder):
    names = [
        "top.csv.gz",
        "a b/c+d%20[1]*.csv.gz",
        "1/2/3/4/5/é.csv.gz",
        "day=1/x.csv.gz",
    ]
    # This hour is ambiguous in the session time zone because of the DST fall-back.
    last_modified = datetime(2024, 11, 3, 6, 30, 0, 123000)
    write_folder(
        folder,
        [make_file_entry(name, SINGLE_CHARGE_REPORT, last_modified) for name in names],
    )

    listing_df = list_folder(spark, str(folder))

    actual = collect_sorted(listing_df, "object_name", "last_modified", "size_bytes")
    assert actual == [
        (name, last_modified, len(SINGLE_CHARGE_REPORT)) for name in sorted(names)
    ]
    assert load_reports(warehouse, listing_df, 1, last_modified).counts == (4, 0, 4)


@pytest.mark.parametrize("route", ["batch", "stream"])
def test_hidden_and_empty_files_are_loaded(spark, warehouse, folder, route):
    row_counts = {
        ".d.csv.gz": 1,
        "_b.csv.gz": 1,
        "_late/c.csv.gz": 1,
        "a.csv.gz": 1,
        "empty.csv.gz": 0,
    }
    reports_dir = write_folder(
        folder,
        [
            make_file_entry(name, SINGLE_CHARGE_REPORT * n)
            for name, n in row_counts.items()
        ],
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        if route == "batch":
            load_reports(warehouse, reports_dir, 1, NOW)
        else:
            stream_reports(
                warehouse, watch_folder(spark, reports_dir)
            ).awaitTermination()
    assert ledger(warehouse) == list(row_counts.items())


def test_list_folder_rejects_unsupported_filesystem(spark):
    with pytest.raises(Exception, match="unheard-of"):
        list_folder(spark, "unheard-of://store/reports")


def test_files_are_balanced_across_tasks_by_size(spark, folder, monkeypatch):
    monkeypatch.setattr(report_files, "_MOST_TASK_BYTES", 10_100)
    sizes = Random(1).sample([10_000] * 6 + [1] * 60, 66)
    write_folder(
        folder,
        [make_file_entry(f"{n}.csv.gz", bytes(size)) for n, size in enumerate(sizes)],
    )
    digests_df = report_files.compute_file_digests(
        list_folder(spark, str(folder)).coalesce(1)
    )
    partition_sizes_df = digests_df.groupBy(F.spark_partition_id()).sum("size_bytes")
    assert [size for _, size in collect_sorted(partition_sizes_df)] == [10_010] * 6


def test_rows_from_truncated_large_file_are_rolled_back(spark, warehouse, monkeypatch):
    monkeypatch.setattr(report_tasks, "_HELD_BYTES", 0)
    large_report = report(*[record(effectivecost=2, tags="x" * 1000)] * 3000)
    reports = [
        make_file_entry("cut.csv.gz", large_report[:-5]),
        make_file_entry("good.csv.gz", SINGLE_CHARGE_REPORT),
    ]
    files_df = make_df(spark, REPORT_FILES, reports)

    assert (
        stream_records(files_df).count() > 2000 and read_charges(files_df).count() == 1
    )
    assert load_reports(warehouse, files_df, 1, NOW).counts == (1, 1, 1)
    assert ledger(warehouse) == raw_rows(warehouse) == [("good.csv.gz", 1)]


def test_reload_rewrites_only_affected_partitions_and_is_idempotent(warehouse, folder):
    may, june, july = (report(record(**charge(n, f"2025-0{n}-01"))) for n in (5, 6, 7))
    reports_dir = write_folder(
        folder, [make_file_entry("a.csv.gz", may), make_file_entry("b.csv.gz", june)]
    )
    load_reports(warehouse, reports_dir, 1, NOW)
    merge_daily_cost(warehouse, ROOT)
    may_paths = warehouse.view().paths(COST_ROWS, ["2025-05"])
    write_folder(folder, [make_file_entry("b.csv.gz", july, utc_now())])

    assert reload_rewritten_reports(warehouse, reports_dir).counts == (1, 0, 1)
    version = warehouse.view().version(COST_ROWS)
    assert reload_rewritten_reports(warehouse, reports_dir).counts == (0, 0, 0)

    assert warehouse.view().version(COST_ROWS) == version
    assert warehouse.view().paths(COST_ROWS, ["2025-05", "2025-06"]) == may_paths
    assert (
        ledger(warehouse) == raw_rows(warehouse) == [("a.csv.gz", 1), ("b.csv.gz", 1)]
    )
    merge_daily_cost(warehouse, ROOT)
    assert collect_sorted(warehouse.read(DAILY_COST), "daily_effectivecost") == [
        (5,),
        (7,),
    ]


def test_loads_only_reports_within_lookback_window(warehouse, folder):
    files = [
        make_file_entry("on the limit.csv.gz", SINGLE_CHARGE_REPORT, hours_ago(24)),
        make_file_entry(
            "outside.csv.gz",
            SINGLE_CHARGE_REPORT,
            hours_ago(24) - timedelta(microseconds=1),
        ),
        make_file_entry("no bytes.csv.gz", b""),
        *(
            make_file_entry(name, SINGLE_CHARGE_REPORT)
            for name in ("x.CSV.GZ", "x.csv", "x.csv.gz.tmp")
        ),
    ]
    reports_dir = write_folder(folder, files)

    load_reports(warehouse, reports_dir, 1, NOW)
    assert ledger(warehouse) == [("no bytes.csv.gz", 0), ("on the limit.csv.gz", 1)]
    assert collect_sorted(
        load_reports(warehouse, reports_dir, 90, NOW).rows(), "object_name"
    ) == [("outside.csv.gz",)]
    assert load_reports(warehouse, reports_dir, 90, NOW).counts == (0, 0, 0)


def test_failed_file_is_logged_and_loads_on_retry_once_fixed(spark, warehouse, folder):
    names = ["good.csv.gz", "gone.csv.gz"]
    write_folder(
        folder,
        [
            make_file_entry("bad.csv.gz", TRUNCATED_REPORT),
            *(make_file_entry(n, SINGLE_CHARGE_REPORT) for n in names),
        ],
    )
    listing_df = list_folder(spark, str(folder))
    (folder / "gone.csv.gz").unlink()

    assert load_reports(warehouse, listing_df, 1, NOW).counts == (1, 2, 1)
    write_folder(
        folder,
        [
            make_file_entry("bad.csv.gz", SINGLE_CHARGE_REPORT),
            make_file_entry("new.csv.gz", SINGLE_CHARGE_REPORT),
        ],
    )
    outcomes_df = retry_failed_files(warehouse, str(folder), now=NOW)

    assert collect_sorted(outcomes_df) == [
        ("bad.csv.gz", 1, "LOADED", 1),
        ("gone.csv.gz", 1, "NOT_LISTED", None),
    ]
    assert (
        ledger(warehouse)
        == raw_rows(warehouse)
        == [("bad.csv.gz", 1), ("good.csv.gz", 1)]
    )
    assert warehouse.read(LOAD_FAILURES).dropna().count() == 2


def test_missing_folder_fails_the_run(warehouse, folder):
    with pytest.raises(Exception, match="FileNotFoundError"):
        load_reports(warehouse, str(folder))
    assert collect_sorted(warehouse.runs(), "status") == [("FAILED",)]


@pytest.mark.parametrize("finished_batches", [0, 2])
def test_interrupted_load_preserves_committed_batches(
    spark, warehouse, folder, finished_batches
):
    files = [
        make_file_entry(f"{n}.csv.gz", SINGLE_CHARGE_REPORT, hours_ago(9 - n))
        for n in range(3)
    ]
    listing_df = list_folder(spark, write_folder(folder, files))
    expected_counts = [(file["object_name"], 1) for file in files]

    def interrupt_load(batch_df) -> None:
        if batch_df.first().object_name == f"{finished_batches}.csv.gz":
            raise Stopped

    with pytest.raises(Stopped):
        load_reports(
            warehouse,
            listing_df,
            1,
            NOW,
            LoadOptions(batch_bytes=1, audit=interrupt_load),
        )
    assert (
        ledger(warehouse) == raw_rows(warehouse) == expected_counts[:finished_batches]
    )

    restart_result = load_reports(Warehouse(spark, warehouse.root), listing_df, 1, NOW)
    assert restart_result.counts.files_loaded == 3 - finished_batches
    assert ledger(warehouse) == raw_rows(warehouse) == expected_counts


def test_task_retry_does_not_duplicate_rows(warehouse, folder, monkeypatch):
    original_read_each = file_tasks.read_each

    def fail_first_attempt(batches, **kwargs):
        yield from original_read_each(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")

    monkeypatch.setattr(file_tasks, "read_each", fail_first_attempt)
    write_folder(
        folder,
        [
            make_file_entry("a.csv.gz", SINGLE_CHARGE_REPORT),
            make_file_entry("b.csv.gz", TRUNCATED_REPORT),
        ],
    )

    assert load_reports(warehouse, str(folder), 1, NOW).counts == (1, 1, 1)
    assert ledger(warehouse) == raw_rows(warehouse) == [("a.csv.gz", 1)]


def test_large_file_is_split_across_tasks(spark, warehouse, folder, monkeypatch):
    monkeypatch.setattr(report_files, "_MOST_TASK_BYTES", 500_000)
    random_bytes = Random(1).randbytes
    large_report = report(
        *(record(effectivecost=n, tags=random_bytes(900).hex()) for n in range(3000))
    )
    files = {
        "large.csv.gz": large_report,
        "broken.csv.gz": large_report[:-5],
        "small.csv.gz": SINGLE_CHARGE_REPORT,
    }
    write_folder(folder, [make_file_entry(*file) for file in files.items()])

    with session_settings(spark, {LARGE_FILE_SETTING: "1000"}):
        result = load_reports(warehouse, str(folder), 1, NOW)

    assert collect_sorted(
        result.outcomes(), "object_name", "rows_loaded", "effective_cost"
    ) == [
        ("broken.csv.gz", None, None),
        ("large.csv.gz", 3000, Decimal(sum(range(3000)))),
        ("small.csv.gz", 1, 1),
    ]
    output_files_df = (
        result.rows()
        .filter("object_name = 'large.csv.gz'")
        .select("_metadata.file_name")
    )
    assert output_files_df.distinct().count() > 2


def test_task_count_scales_with_data_volume_not_cluster_size():
    spark_stub = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=4000))
    gigabyte, terabyte = 1024**3, 1024**4
    assert Volume().tasks(spark_stub) == Volume(10, 1000, 100).tasks(spark_stub) == 1
    assert Volume(1000, gigabyte, gigabyte // 100).tasks(spark_stub) == 64
    assert Volume(10_000, terabyte, terabyte // 100).tasks(spark_stub) == 16_384
    assert Volume(10**8, 10**9, 10).tasks(spark_stub) == 20_000


def test_rejected_records_are_skipped_and_can_be_quarantined(warehouse, folder):
    oversized_record = record(region="x" * 4001)
    valid_record = record(region="x" * 4000, tags="x" * 32767)
    thousand_rejects = report(*[oversized_record] * 999, header=oversized_record)
    files = {
        "few.csv.gz": report(valid_record, oversized_record, record(tags="x" * 32768)),
        "many.csv.gz": report(valid_record, oversized_record)
        + thousand_rejects * (REJECT_LIMIT // 1000),
    }
    write_folder(folder, [make_file_entry(*file) for file in files.items()])

    outcomes_df = load_reports(warehouse, str(folder), 1, NOW).outcomes()
    assert collect_sorted(outcomes_df, "status", "rows_rejected") == [
        ("FAILED", None),
        ("LOADED", 2),
    ]
    assert raw_rows(warehouse) == [("few.csv.gz", 1)]

    (folder / "many.csv.gz").unlink()
    quarantined_df = quarantine_rejects(warehouse, str(folder))
    assert collect_sorted(quarantined_df, "record_no", "column_name", "record")[0] == (
        2,
        "region",
        oversized_record,
    )


def test_detects_duplicate_files_in_folder(spark, warehouse, folder):
    files = {
        "b.csv.gz": SINGLE_CHARGE_REPORT,
        "a.csv.gz": SINGLE_CHARGE_REPORT,
        "c.csv.gz": TRUNCATED_REPORT,
    }
    listing_df = list_folder(
        spark, write_folder(folder, [make_file_entry(*file) for file in files.items()])
    )
    duplicates_df = duplicate_report_files(listing_df, warehouse.read(LOADED_FILES))
    assert collect_sorted(duplicates_df, "object_name", "original_name") == [
        ("a.csv.gz", "a.csv.gz"),
        ("b.csv.gz", "a.csv.gz"),
    ]
