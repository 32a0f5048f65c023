"""Queries on the load status, failures and contents of report files."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.plans.load import quarantine_rejects
from spendmill.reports import contents, files, ledger
from spendmill.sources.locations import open_location, create_scratch_warehouse
from spendmill.tables import (
    COMPARTMENTS,
    COST_ROWS,
    LOAD_FAILURES,
    LOADED_FILES,
    REPORT_FILES,
)


def list_pending_files(spark: SparkSession, path: str) -> DataFrame:
    """List the reports that a backfill would load, oldest first."""
    location = open_location(spark, path)
    return files.list_pending_files(
        location.read(REPORT_FILES), location.read(LOADED_FILES), location.now
    )


def files_not_loaded(spark: SparkSession, path: str) -> DataFrame:
    """Count the reports missing from the ledger, by age."""
    location = open_location(spark, path)
    return files.files_not_loaded(
        location.read(REPORT_FILES), location.read(LOADED_FILES), location.now
    )


def failed_loads(spark: SparkSession, path: str) -> DataFrame:
    """Return the full failure log, ranked from newest to oldest."""
    return files.failed_loads(open_location(spark, path).read(LOAD_FAILURES))


def failure_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Return each file that has ever failed, with its latest error and current status."""
    location = open_location(spark, path)
    tables = map(location.read, (LOAD_FAILURES, REPORT_FILES, LOADED_FILES))
    return files.failure_backlog(*tables, location.now)


def failure_causes(spark: SparkSession, path: str) -> DataFrame:
    """Summarize failures by error type, with the number of files each type still blocks."""
    location = open_location(spark, path)
    return files.failure_causes(
        location.read(LOAD_FAILURES), location.read(LOADED_FILES)
    )


def load_latency(spark: SparkSession, path: str) -> DataFrame:
    """Return the load latency of each day's reports."""
    location = open_location(spark, path)
    return files.load_latency(location.read(REPORT_FILES), location.read(LOADED_FILES))


def duplicate_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Find byte-identical reports with different names."""
    location = open_location(spark, path)
    return files.duplicate_report_files(
        location.read(REPORT_FILES), location.read(LOADED_FILES)
    )


def report_file_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Return the result of a dry-run load for each report."""
    return contents.dry_run_results(open_location(spark, path).read(REPORT_FILES))


def report_rejected_records(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine records with oversized fields and return their positions and rejection details."""
    location = open_location(spark, path)
    quarantined_df = quarantine_rejects(
        create_scratch_warehouse(location), location.read(REPORT_FILES)
    )
    return quarantined_df.drop("reason", "record")


def report_conversion_errors(spark: SparkSession, path: str) -> DataFrame:
    """Count unparseable numeric and timestamp values in the reports, by column."""
    return contents.conversion_errors(open_location(spark, path).read(REPORT_FILES))


def report_header_alignment(spark: SparkSession, path: str) -> DataFrame:
    """Check whether each report has the expected columns in the expected order."""
    return contents.header_alignment(open_location(spark, path).read(REPORT_FILES))


def pending_load_quality(spark: SparkSession, path: str) -> DataFrame:
    """Profile the next hourly load's data: counts, dates, unparsed values and coverage."""
    location = open_location(spark, path)
    tables = map(location.read, (REPORT_FILES, LOADED_FILES, COMPARTMENTS))
    return contents.pending_load_quality(*tables, location.now)


def late_charge_impact(spark: SparkSession, path: str) -> DataFrame:
    """Report how late-arriving charges in pending reports would restate earlier days."""
    location = open_location(spark, path)
    tables = map(location.read, (REPORT_FILES, LOADED_FILES, COST_ROWS))
    return contents.late_charge_impact(*tables, location.now)


def ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile each file's row count in the raw table against the ledger."""
    location = open_location(spark, path).traced()
    return ledger.ledger_reconciliation(
        location.read(LOADED_FILES), location.read(COST_ROWS)
    )


def rewritten_report_impact(spark: SparkSession, path: str) -> DataFrame:
    """Return the row and cost differences between rewritten reports and their loaded versions."""
    location = open_location(spark, path).traced()
    return ledger.rewritten_report_impact(
        *map(location.read, (REPORT_FILES, LOADED_FILES, COST_ROWS))
    )
