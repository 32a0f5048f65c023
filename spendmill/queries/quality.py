"""Data quality checks and audits for the loaded cost data."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators.daily import compute_daily_sums
from spendmill.reports import audits, validation
from spendmill.sources.locations import open_location
from spendmill.tables import (
    COMPARTMENTS,
    COST_ROWS,
    LOAD_FAILURES,
    LOADED_FILES,
    SCHEDULED_JOBS,
)


def final_sanity_check(spark: SparkSession, path: str) -> DataFrame:
    """Report each table's row count and whether all scheduled jobs are enabled."""
    location = open_location(spark, path)
    tables = map(
        location.read, (COST_ROWS, LOADED_FILES, LOAD_FAILURES, SCHEDULED_JOBS)
    )
    snapshot = location.published_snapshot() or compute_daily_sums(
        location.read(COST_ROWS)
    )
    return validation.table_counts(*tables, snapshot)


def uncovered_cost_rows(spark: SparkSession, path: str) -> DataFrame:
    """Count charges that reference a compartment missing from the compartment table."""
    location = open_location(spark, path)
    return validation.uncovered_cost_rows(
        location.read(COST_ROWS), location.read(COMPARTMENTS)
    )


def daily_cost_missing_path(spark: SparkSession, path: str) -> DataFrame:
    """Count daily rows that have no compartment path, by cause."""
    location = open_location(spark, path)
    return validation.daily_cost_missing_path(
        location.read(COST_ROWS), location.read(COMPARTMENTS), location.tenancy.root_id
    )


def load_quality(spark: SparkSession, path: str) -> DataFrame:
    """Report row counts, date range, unparsed values and compartment coverage by billing account."""
    location = open_location(spark, path)
    return validation.load_quality(
        location.read(COST_ROWS), location.read(COMPARTMENTS)
    )


def duplicate_charges(spark: SparkSession, path: str) -> DataFrame:
    """Find duplicate charges in the raw table, with either identical or conflicting values."""
    return audits.duplicate_charges(open_location(spark, path).read(COST_ROWS))


def correction_chains(spark: SparkSession, path: str) -> DataFrame:
    """Trace each correction to its original charge and return the chain's net amount."""
    return audits.correction_chains(open_location(spark, path).read(COST_ROWS))


def missing_cost_days(spark: SparkSession, path: str) -> DataFrame:
    """Find date ranges with no charges for each sub-account and region."""
    return audits.missing_cost_days(open_location(spark, path).read(COST_ROWS))


def tags_truncation(spark: SparkSession, path: str) -> DataFrame:
    """Find resources whose tags exceed the daily snapshot's length limit."""
    return audits.tags_truncation(open_location(spark, path).read(COST_ROWS))
