"""Dry runs of the streaming jobs. Each processes all available data and then stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.functions.times import charge_day
from spendmill.plans.load import get_load_attempts, with_raw_totals
from spendmill.session import scale_state_partitions
from spendmill.sources.locations import open_location, create_scratch_warehouse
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
    REPORT_FILES,
    UNKNOWN_COMPARTMENTS,
)


def stream_load_reports(spark: SparkSession, path: str) -> DataFrame:
    """Load reports from a stream and return each file's status and raw table totals."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, LOADED_FILES)
    ingest.stream_reports(warehouse, location.stream(REPORT_FILES)).awaitTermination()
    view = warehouse.view()
    attempts = get_load_attempts(
        view.appended(LOADED_FILES), view.appended(LOAD_FAILURES)
    )
    return with_raw_totals(attempts, view.read(COST_ROWS)).select(
        "object_name",
        "status",
        F.col("raw_rows").alias("rows_loaded"),
        "effective_cost",
    )


def stream_compartment_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Upsert compartments from a stream of listing pages and return the updated table."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COMPARTMENTS)
    pages = location.stream(COMPARTMENT_LISTINGS)
    ingest.stream_compartments(warehouse, pages, location.tenancy).awaitTermination()
    return warehouse.read(COMPARTMENTS).select(
        "compartment_id",
        "parent_id",
        "name",
        "description",
        "lifecycle_state",
        "last_refresh_ts",
        F.col("page").isNotNull().alias("from_listing"),
    )


def stream_dedupe_charges(spark: SparkSession, path: str) -> DataFrame:
    """Deduplicate a stream of charges and return the row count and cost by day and currency."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location)
    with scale_state_partitions(location.read(COST_ROWS)):
        ingest.stream_distinct_charges(
            warehouse, location.stream(COST_ROWS)
        ).awaitTermination()
    deduplicated_df = warehouse.read(DISTINCT_CHARGES)
    daily_groups = deduplicated_df.groupBy(
        charge_day().alias("cost_day"), "billingcurrency"
    )
    return daily_groups.agg(
        F.count("*").alias("kept_rows"), total("effectivecost").alias("effective_cost")
    )


def stream_daily_cost(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate a stream of charges by day, service and path, and return the totals."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location)
    monitors.stream_daily_cost(
        warehouse,
        location.stream(COST_ROWS),
        location.read(COMPARTMENTS),
        location.tenancy.root_id,
    ).awaitTermination()
    return warehouse.read(LIVE_DAILY_COST)


def stream_unknown_compartments(spark: SparkSession, path: str) -> DataFrame:
    """Watch a stream of charges for unknown compartments; give the list with their cost."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location)
    monitors.stream_unknown_compartments(
        warehouse, location.stream(COST_ROWS), location.read(COMPARTMENTS)
    ).awaitTermination()
    return warehouse.read(UNKNOWN_COMPARTMENTS)


def stream_failures_by_hour(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate a stream of load failures and return hourly attempt and file counts."""
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location)
    monitors.stream_hourly_failures(
        warehouse, location.stream(LOAD_FAILURES)
    ).awaitTermination()
    return warehouse.read(HOURLY_FAILURES)
