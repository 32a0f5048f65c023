"""Dry runs of the jobs that write to the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.plans import reload, upkeep
from spendmill.plans.load import (
    LOADED,
    load_reports,
    retry_failed_files,
    with_raw_totals,
)
from spendmill.reports.validation import raw_table_layout
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS
from spendmill.sources.locations import open_location, create_scratch_warehouse
from spendmill.tables import COST_ROWS, LOAD_FAILURES, LOADED_FILES, REPORT_FILES


def load_reports_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Backfill the last 90 days of reports and return the rows added to the raw table.

    This populates a new raw table. Each row records its source file; failed files add no rows.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES)
    return load_reports(
        warehouse, location.read(REPORT_FILES), BACKFILL_DAYS, location.now
    ).rows()


def load_reports_incremental(spark: SparkSession, path: str) -> DataFrame:
    """Load the last 24 hours of reports and return the outcome for each file.

    This is the hourly job. Outcomes include row counts and cost if LOADED, or the error if FAILED.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES)
    return load_reports(
        warehouse, location.read(REPORT_FILES), HOURLY_LOOKBACK_DAYS, location.now
    ).outcomes()


def load_retry_failed_files(spark: SparkSession, path: str) -> DataFrame:
    """Retry failed files that have never loaded successfully and return the outcome for each.

    Uses a 90-day lookback, since the hourly load stops retrying files that are over a day old.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES, LOAD_FAILURES)
    return retry_failed_files(
        warehouse, location.read(REPORT_FILES), BACKFILL_DAYS, location.now
    )


def reload_rewritten_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reload reports that changed after loading and return the ledger with raw table totals.

    Each file's outcome is RELOADED, FAILED (existing rows retained) or KEPT (file unchanged).
    """
    location = open_location(spark, path).traced()
    warehouse = create_scratch_warehouse(location, COST_ROWS, LOADED_FILES)
    result = reload.reload_rewritten_reports(
        warehouse, location.read(REPORT_FILES), location.now
    )
    ledger = warehouse.read(LOADED_FILES).withColumn("object_name", F.col("filename"))
    ledger_with_status = ledger.join(
        result.attempts().select("object_name", "status"), "object_name", "left"
    )
    outcome = F.when(F.col("status") == LOADED, "RELOADED").otherwise(F.col("status"))
    return with_raw_totals(ledger_with_status, warehouse.read(COST_ROWS)).select(
        "filename",
        F.coalesce(outcome, F.lit("KEPT")).alias("outcome"),
        "load_date",
        "rows_loaded",
        "raw_rows",
        "effective_cost",
    )


def compact_raw_cost(spark: SparkSession, path: str) -> DataFrame:
    """Compact the raw table and return the control totals and file layout per charge month."""
    warehouse = create_scratch_warehouse(open_location(spark, path), COST_ROWS)
    upkeep.compact_raw_cost(warehouse)
    return raw_table_layout(warehouse.read(COST_ROWS))
