"""Recovery drills that inject a failure or rerun a job and return the state visible to readers.

They exercise the jobs' crash recovery guarantees on a location's own data and file system.
"""

from contextlib import suppress
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.operators.listings import DELETED
from spendmill.operators.pending import find_pending_reports
from spendmill.plans.compartments import refresh_compartments
from spendmill.plans.daily import rebuild_daily_cost
from spendmill.plans.load import LoadOptions, load_reports, with_raw_totals
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS
from spendmill.sources.locations import open_location, create_scratch_warehouse
from spendmill.sources.report_files import measure_volume
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COMPARTMENTS,
    COST_ROWS,
    DAILY_COST,
    LOADED_FILES,
    REFRESH_RUNS,
    REPORT_FILES,
)


class Stopped(BaseException):
    """Simulates a killed process by bypassing the job's error handling and leaving its run open."""


class InjectedError(RuntimeError):
    """An error that a drill raises inside a job."""


def load_rerun_idempotent(spark: SparkSession, path: str) -> DataFrame:
    """Run loads with lookbacks of 1, 90 and 90 days and return the metrics for each run.

    The ledger prevents a file from being loaded twice, so the third load adds nothing. Failed files
    are not recorded in the ledger, so they remain pending and fail again.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES)
    reports = location.read(REPORT_FILES)
    summaries = []
    for run_no, days_back in enumerate(
        (HOURLY_LOOKBACK_DAYS, BACKFILL_DAYS, BACKFILL_DAYS), start=1
    ):
        counts = load_reports(warehouse, reports, days_back, location.now).counts
        metrics = {
            "files_due": counts.files_loaded + counts.files_failed,
            **counts._asdict(),
        }
        summary = warehouse.read(LOADED_FILES).select(
            F.lit(run_no).alias("run_no"),
            F.lit(days_back).alias("days_back"),
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in metrics.items()
            ),
            F.count("*").alias("ledger_files"),
        )
        summaries.append(summary)
    return reduce(DataFrame.unionByName, summaries)


def load_restart_after_stop(spark: SparkSession, path: str) -> DataFrame:
    """Kill a backfill between write and commit, restart it and return the ledger.

    The job is killed after writing about half the input. For each file in the final ledger,
    `rows_added` is its row count in the raw table, which should match an uninterrupted run.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES)
    reports = location.read(REPORT_FILES)
    old_ledger = warehouse.read(LOADED_FILES)

    pending_volume = measure_volume(
        find_pending_reports(reports, old_ledger, BACKFILL_DAYS, location.now)
    )
    with suppress(Stopped):
        options = LoadOptions(
            batch_bytes=pending_volume.total_bytes // 2, audit=_simulate_kill
        )
        load_reports(warehouse, reports, BACKFILL_DAYS, location.now, options)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    load_reports(reopened_warehouse, reports, BACKFILL_DAYS, location.now)
    ledger = reopened_warehouse.read(LOADED_FILES).withColumn(
        "object_name", F.col("filename")
    )
    old_files = old_ledger.select("filename", F.lit(True).alias("is_old"))
    file_totals = with_raw_totals(ledger, reopened_warehouse.read(COST_ROWS)).join(
        old_files, "filename", "left"
    )
    return file_totals.select(
        "filename",
        F.isnull("is_old").alias("is_new"),
        F.col("raw_rows").alias("rows_added"),
    )


def refresh_compartments_rollback(spark: SparkSession, path: str) -> DataFrame:
    """Fail a refresh after its upserts, retry it and return each run's log entry and table counts.

    The failed run is logged with its error and item count, and leaves the table unchanged.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COMPARTMENTS, REFRESH_RUNS)
    listings = location.read(COMPARTMENT_LISTINGS)
    summaries = []
    for run_no, audit in enumerate((_inject_failure, None), start=1):
        with suppress(InjectedError):
            refresh_compartments(warehouse, listings, location.tenancy, audit=audit)
        summary = warehouse.read(COMPARTMENTS).select(
            F.lit(run_no).alias("run_no"),
            F.lit(warehouse.log.last_id()).alias("run_id"),
            F.count("*").alias("total_compartments"),
            F.count_if(F.col("lifecycle_state") == DELETED).alias(
                "deleted_compartments"
            ),
        )
        summaries.append(summary)
    runs_with_counts = warehouse.runs().join(
        reduce(DataFrame.unionByName, summaries), "run_id"
    )
    return runs_with_counts.select(
        "run_no",
        "run_id",
        "status",
        "rows_loaded",
        "total_compartments",
        "deleted_compartments",
        "error_message",
    )


def rebuild_daily_cost_restart(spark: SparkSession, path: str) -> DataFrame:
    """Kill and restart a snapshot rebuild, and return the published totals at each stage.

    Stage 1 is the previous night's snapshot, covering days before yesterday. In stage 2, a rebuild
    is killed between write and publish, so readers still see stage 1. Stage 3 is the restart.
    """
    location = open_location(spark, path)
    root_id = location.tenancy.root_id
    warehouse = create_scratch_warehouse(location, COST_ROWS, COMPARTMENTS)

    rebuild_daily_cost(
        warehouse, root_id, before=location.now.date() - timedelta(days=1)
    )
    stage_totals = [_read_published_totals(warehouse, stage=1)]

    with suppress(Stopped):
        rebuild_daily_cost(warehouse, root_id, audit=_simulate_kill)
    stage_totals.append(_read_published_totals(warehouse, stage=2))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    rebuild_daily_cost(reopened_warehouse, root_id)
    stage_totals.append(_read_published_totals(reopened_warehouse, stage=3))
    return reduce(DataFrame.unionByName, stage_totals)


def _read_published_totals(warehouse: Warehouse, stage: int) -> DataFrame:
    snapshot = warehouse.read(DAILY_COST).withColumn("stage", F.lit(stage))
    return snapshot.groupBy("stage", "billingcurrency").agg(
        F.count("*").alias("daily_rows"),
        F.max("cost_day").alias("last_day"),
        total("daily_effectivecost").alias("effective_cost"),
    )


def _simulate_kill(_staged_df: DataFrame) -> None:
    raise Stopped


def _inject_failure(_staged_df: DataFrame) -> None:
    raise InjectedError("the run was made to fail before publishing")
