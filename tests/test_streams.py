"""Tests for streaming queries with incremental input, restarts and micro-batch replay."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendmill.plans.load import load_reports
from spendmill.queries import sql
from spendmill.session import scale_state_partitions
from spendmill.sources.locations import Extract
from spendmill.sources.parquet import scan_stream
from spendmill.sources.report_files import watch_folder
from spendmill.streaming import ingest, monitors
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COMPARTMENTS,
    COST_ROWS,
    DISTINCT_CHARGES,
    HOURLY_FAILURES,
    LIVE_DAILY_COST,
    LOAD_FAILURES,
    LOADED_FILES,
    UNKNOWN_COMPARTMENTS,
    Table,
)
from tests.support import (
    NOW,
    ROOT,
    TENANCY,
    make_arrow_table,
    assert_same_rows,
    make_file_entry,
    read_extract,
    record,
    report,
    collect_sorted,
    run_sql,
    session_settings,
    write_folder,
)


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash between publishing a batch and committing it to the checkpoint."""
    last_commit = max(Path(warehouse.root).glob("checkpoints/*/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def extract(extracts) -> str:
    return extracts["awkward"]


@pytest.fixture
def compartments(spark, extract) -> DataFrame:
    return Extract(spark, extract).read(COMPARTMENTS)


@pytest.fixture
def feed(spark, extract, warehouse, tmp_path):
    """Stream a table in random order as three files, with a crash and restart before the last."""

    def stream_table(
        table: Table, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> None:
        rows = read_extract(extract)[table.name]
        input_dir = tmp_path / "arrivals"
        Random(5).shuffle(rows)
        input_dir.mkdir()

        def run_batches(*batch_ids: int) -> None:
            for batch_id in batch_ids:
                pq.write_table(
                    make_arrow_table(table, rows[batch_id::3]),
                    input_dir / f"{batch_id}.parquet",
                )
            stream_df = scan_stream(
                spark, table, str(input_dir), maxFilesPerTrigger="1"
            )
            with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
                start_query(stream_df).awaitTermination()

        run_batches(0, 1)
        delete_last_checkpoint_commit(warehouse)
        run_batches(2)

    return stream_table


def assert_matches_reference_query(
    result_df: DataFrame, extract: str, query_name: str
) -> None:
    expected = run_sql(extract, sql.statement(query_name))
    assert_same_rows(
        collect_sorted(result_df, *expected.column_names), collect_sorted(expected)
    )


def test_daily_cost(feed, warehouse, extract, compartments):
    feed(
        COST_ROWS,
        lambda df: monitors.stream_daily_cost(warehouse, df, compartments, ROOT),
    )
    assert_matches_reference_query(
        warehouse.read(LIVE_DAILY_COST), extract, "stream_daily_cost"
    )


def test_unknown_compartments(feed, warehouse, extract, compartments):
    start_monitor = monitors.stream_unknown_compartments
    feed(COST_ROWS, lambda df: start_monitor(warehouse, df, compartments))
    assert_matches_reference_query(
        warehouse.read(UNKNOWN_COMPARTMENTS), extract, "stream_unknown_compartments"
    )


def test_hourly_failures(feed, warehouse, extract):
    feed(LOAD_FAILURES, lambda df: monitors.stream_hourly_failures(warehouse, df))
    assert_matches_reference_query(
        warehouse.read(HOURLY_FAILURES), extract, "stream_failures_by_hour"
    )


def test_distinct_charges(feed, warehouse, extract):
    feed(COST_ROWS, lambda df: ingest.stream_distinct_charges(warehouse, df))

    charges = read_extract(extract)["cost_rows"]
    with_reference = {
        tuple(row.values()) for row in charges if row["referencenumber"] is not None
    }
    without_reference = [
        tuple(row.values()) for row in charges if row["referencenumber"] is None
    ]
    assert_same_rows(
        collect_sorted(warehouse.read(DISTINCT_CHARGES)),
        [*with_reference, *without_reference],
    )


def test_distinct_charges_scans_source_once(spark, warehouse, extract):
    source = Extract(spark, extract)
    query = ingest.stream_distinct_charges(warehouse, source.stream(COST_ROWS))
    query.awaitTermination()
    input_row_count = sum(batch.numInputRows for batch in query.recentProgress)
    assert input_row_count == source.read(COST_ROWS).count()


def test_state_partitions_scale_with_backlog_unless_configured(spark):
    conf_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    backlog_df = session.range(1000, numPartitions=500)
    with scale_state_partitions(backlog_df):
        assert session.conf.get(conf_key) == "8"

    session.conf.unset(conf_key)
    with scale_state_partitions(backlog_df):
        assert session.conf.get(conf_key) == "500"
    assert session.conf.get(conf_key, None) is None


def test_compartment_upsert(feed, warehouse, extract, compartments):
    with warehouse.run("test") as run:
        run.replace(COMPARTMENTS, compartments)
    feed(
        COMPARTMENT_LISTINGS,
        lambda df: ingest.stream_compartments(warehouse, df, TENANCY),
    )

    result_df = warehouse.read(COMPARTMENTS).selectExpr(
        "*", "page IS NOT NULL AS from_listing"
    )
    assert_matches_reference_query(result_df, extract, "stream_compartment_upsert")


def test_streaming_and_batch_loads_share_loaded_files_table(spark, warehouse, tmp_path):
    # Synthetic reports; one is intentionally truncated.
    valid_report = report(record(effectivecost=1))
    folder = tmp_path / "cost reports"

    def run_stream() -> None:
        ingest.stream_reports(
            warehouse, watch_folder(spark, str(folder))
        ).awaitTermination()

    write_folder(
        folder,
        [
            make_file_entry("1/a b%20.csv.gz", valid_report),
            make_file_entry("1/bad.csv.gz", valid_report[:-5]),
        ],
    )
    run_stream()
    delete_last_checkpoint_commit(warehouse)
    write_folder(folder, [make_file_entry("2/b.csv.gz", valid_report)])
    assert load_reports(warehouse, str(folder), 1, NOW).counts.files_loaded == 1
    write_folder(
        folder, [make_file_entry("3/c.csv.gz", valid_report, NOW.replace(year=2001))]
    )
    run_stream()

    expected_files = [("1/a b%20.csv.gz",), ("2/b.csv.gz",), ("3/c.csv.gz",)]
    assert collect_sorted(warehouse.read(COST_ROWS), "object_name") == expected_files
    assert collect_sorted(warehouse.read(LOADED_FILES), "filename") == expected_files
    assert set(collect_sorted(warehouse.read(LOAD_FAILURES), "filename")) == {
        ("1/bad.csv.gz",)
    }
