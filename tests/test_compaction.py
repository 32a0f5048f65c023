"""Tests that raw rows are partitioned by month and compacted with no data loss, shuffle or spill."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendmill.plans.upkeep import compact_raw_cost, find_unused_folders
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import COST_ROWS
from tests.support import charge, make_df, session_settings, append_rows, write_extract

DAYS = ["2025-05-20", "2025-06-02", "2025-05-03", "2025-06-31", "2025-06-01"]


def make_charges_df(spark, num_rows: int):
    """Build unsorted May and June charges in four partitions, with no upstream shuffle."""
    expressions = {
        "chargeperiodstart": "format_string('2025-%02d-%02dT10:00Z', 5 + id % 2, 1 + id * 7 % 29)",
        "referencenumber": "md5(string(id))",
    }
    columns = (
        f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in COST_ROWS.columns.items()
    )
    return spark.range(num_rows, numPartitions=4).selectExpr(*columns)


def append(warehouse, df) -> None:
    with warehouse.run("job") as run:
        run.append(COST_ROWS, df)


def count_tasks_by_stage(spark, action) -> list[list[int]]:
    """Run the action and return each job's task counts by stage. A shuffle adds a stage to a job."""
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    stages = (
        tracker.getJobInfo(job).stageIds
        for job in sorted(get_job_ids() - previous_job_ids)
    )
    return [[tracker.getStageInfo(stage).numTasks for stage in ids] for ids in stages]


def read_period_starts_by_file(df) -> list[list[str]]:
    files = (pq.ParquetFile(urlparse(uri).path) for uri in df.inputFiles())
    return [file.read(["chargeperiodstart"])[0].to_pylist() for file in files]


def test_appending_raw_rows_does_not_shuffle(spark, warehouse):
    assert count_tasks_by_stage(
        spark, lambda: append(warehouse, make_charges_df(spark, 400))
    ) == [[4], [2]]

    may, june = read_period_starts_by_file(warehouse.read(COST_ROWS))
    assert len(may) == len(june) == 200 and may == sorted(may) and june == sorted(june)


def test_compaction_uses_one_task_per_month_without_shuffle(spark, warehouse):
    for _ in range(2):
        append(warehouse, make_charges_df(spark, 400))

    assert count_tasks_by_stage(spark, lambda: compact_raw_cost(warehouse)) == [[2]]

    may, june = read_period_starts_by_file(warehouse.read(COST_ROWS))
    assert len(may) == len(june) == 400 and may == sorted(may) and june == sorted(june)


def test_large_month_is_split_across_tasks_and_sorted_within_splits(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("spendmill.sources.warehouse._SPLIT_BYTES", 64 * 1024)
    for _ in range(3):
        append(warehouse, make_charges_df(spark, 8000))
    before = Counter(warehouse.read(COST_ROWS).select("referencenumber").collect())
    assert len(warehouse.view().read(COST_ROWS, ["2025-06"]).inputFiles()) == 12

    compact_raw_cost(warehouse)

    starts_by_file = read_period_starts_by_file(
        warehouse.view().read(COST_ROWS, ["2025-06"])
    )
    sorted_run_counts = [
        1 + sum(map(str.__gt__, starts, starts[1:])) for starts in starts_by_file
    ]
    assert sorted_run_counts == [6, 6]
    assert (
        Counter(warehouse.read(COST_ROWS).select("referencenumber").collect()) == before
    )


def test_compaction_preserves_adopted_and_loaded_rows_across_partitions(
    spark, tmp_path
):
    yearly_rows = [charge(day=f"{year}-01-15") for year in range(1970, 2020)]
    duplicate_rows = [*(charge(day=day) for day in DAYS), {}] * 2
    extract_dir = write_extract(tmp_path, cost_rows=yearly_rows + duplicate_rows)
    existing_files = {COST_ROWS: [f"{extract_dir}/cost_rows.parquet"]}
    warehouse = Warehouse.adopt(spark, str(tmp_path / "warehouse"), existing_files)
    append_rows(
        warehouse,
        COST_ROWS,
        [*duplicate_rows, charge(day="2025-07-01", object_name="report")],
    )
    before = Counter(warehouse.read(COST_ROWS).collect())

    compact_raw_cost(warehouse)

    after = warehouse.view()
    assert Counter(after.read(COST_ROWS).collect()) == before
    assert len(after.read(COST_ROWS).inputFiles()) == len(yearly_rows) + 4
    assert [
        after.read(COST_ROWS, [partition]).count()
        for partition in ("2025-05", "undated")
    ] == [8, 8]
    compact_raw_cost(warehouse)
    assert warehouse.view().pieces(COST_ROWS) == after.pieces(COST_ROWS)


def test_replacing_raw_rows_with_empty_df_truncates_table(spark, warehouse):
    append_rows(warehouse, COST_ROWS, [charge()])
    with warehouse.run("job") as run:
        assert run.replace(COST_ROWS, make_df(spark, COST_ROWS, [])).isEmpty()
    assert warehouse.view().pieces(COST_ROWS) == []


def test_writing_raw_rows_cleans_up_temp_files_and_restores_settings(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        settings = spark.conf.getAll
        append(warehouse, make_charges_df(spark, 8))
        with pytest.raises(Exception, match="no space"):
            append(
                warehouse,
                make_charges_df(spark, 1).withColumn("tags", F.raise_error("no space")),
            )
        assert spark.conf.getAll == settings

    assert (
        set(checkpoint_dir.iterdir()) == initial_paths
        and find_unused_folders(warehouse) == []
    )
    assert warehouse.read(COST_ROWS).count() == 8
