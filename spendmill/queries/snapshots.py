"""Dry runs of the jobs that produce the daily snapshot, and snapshot validation checks."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.operators.daily import DAILY_KEYS, DAILY_SUMS, count_invalid_charge_days
from spendmill.plans import daily
from spendmill.plans.cycle import run_cycle
from spendmill.plans.deploy import QUALITY_GATES, GateFailedError, deploy
from spendmill.plans.load import load_reports
from spendmill.reports import validation
from spendmill.settings import HOURLY_LOOKBACK_DAYS, SCHEDULE
from spendmill.sources.locations import open_location, create_scratch_warehouse
from spendmill.sources.parquet import empty_df
from spendmill.tables import (
    COMPARTMENT_LISTINGS,
    COMPARTMENTS,
    COST_ROWS,
    DAILY_COST,
    LOADED_FILES,
    REPORT_FILES,
    SCHEDULED_JOBS,
)

_DAY_PATH_KEYS = ["cost_day", "compartmentpath", "billingcurrency"]
_GATE_SCHEMA = (
    "allowed_percent int, gate_no int, checked bigint, bad bigint, status string, "
    "jobs_enabled boolean"
)


def rebuild_daily_cost(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the daily snapshot from the raw table and return the published result.

    The snapshot lets dashboards avoid scanning the raw table. It holds five sums grouped by day,
    resource and other keys, along with the compartment path.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COST_ROWS, COMPARTMENTS)
    return daily.rebuild_daily_cost(warehouse, location.tenancy.root_id)


def daily_cost_date_gate(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the snapshot in strict mode and return any charge periods that fail validation.

    Charges without a valid date would be missing from daily charts, so strict mode keeps the
    previous snapshot if it finds any. An empty result means the new snapshot was published.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COST_ROWS, COMPARTMENTS)
    try:
        daily.rebuild_daily_cost(warehouse, location.tenancy.root_id, strict=True)
    except daily.InvalidChargeDaysError as error:
        return error.offenders
    return count_invalid_charge_days(empty_df(spark, COST_ROWS))


def daily_cost_incremental_merge(spark: SparkSession, path: str) -> DataFrame:
    """Build the snapshot, load and merge the last day of reports, and return the changed groups.

    An incremental merge matches a full rebuild without rescanning the existing raw rows.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COST_ROWS, LOADED_FILES)
    daily.rebuild_daily_cost(warehouse, location.tenancy.root_id)
    load_reports(
        warehouse, location.read(REPORT_FILES), HOURLY_LOOKBACK_DAYS, location.now
    )
    upserted_df = daily.merge_daily_cost(warehouse, location.tenancy.root_id)
    return upserted_df.select(*DAILY_KEYS, "is_new", *DAILY_SUMS)


def scheduled_cycle(spark: SparkSession, path: str) -> DataFrame:
    """Run the three scheduled jobs once and return the new snapshot's cost by day and path.

    The snapshot is built last, so it reflects both the new reports and the updated paths.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(
        location, COST_ROWS, LOADED_FILES, COMPARTMENTS
    )
    inputs = map(location.read, (REPORT_FILES, COMPARTMENT_LISTINGS))
    run_cycle(warehouse, *inputs, location.tenancy, location.now)
    daily_groups = warehouse.read(DAILY_COST).groupBy(*_DAY_PATH_KEYS)
    return daily_groups.agg(total("daily_effectivecost").alias("effective_cost"))


def deploy_from_scratch(spark: SparkSession, path: str) -> DataFrame:
    """Deploy using only reports and listings, and return the snapshot's cost by day and path.

    The phases are the compartment refresh, a one-day test load, the backfill and the snapshot
    build. Metrics are logged for each phase.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location)
    inputs = map(location.read, (REPORT_FILES, COMPARTMENT_LISTINGS))
    deploy(warehouse, *inputs, location.tenancy, location.now)
    daily_groups = warehouse.read(DAILY_COST).groupBy(*_DAY_PATH_KEYS)
    return daily_groups.agg(
        total("daily_effectivecost").alias("effective_cost"),
        total("daily_billedcost").alias("billed_cost"),
    )


def deployment_gates(spark: SparkSession, path: str) -> DataFrame:
    """Deploy with error thresholds of 0% and 25% and return the result of each quality gate.

    The first FAILED gate aborts its deployment: later gates are SKIPPED and the scheduled jobs
    remain disabled.
    """
    location = open_location(spark, path)
    gate_results = []
    for allowed_percent in (0, 25):
        warehouse = create_scratch_warehouse(location)
        failed_phase = None
        inputs = (
            *map(location.read, (REPORT_FILES, COMPARTMENT_LISTINGS)),
            location.tenancy,
            location.now,
        )
        try:
            phase_metrics = deploy(warehouse, *inputs, allowed_percent=allowed_percent)
        except GateFailedError as error:
            phase_metrics, failed_phase = error.phases, error.phase
        jobs_enabled = warehouse.read(SCHEDULED_JOBS).filter("enabled").count() == len(
            SCHEDULE
        )
        for gate_no, phase in enumerate(QUALITY_GATES, start=1):
            metrics = phase_metrics.get(phase, {})
            status = (
                "FAILED"
                if phase == failed_phase
                else "PASSED" if metrics else "SKIPPED"
            )
            counts = metrics.get("checked"), metrics.get("bad")
            gate_results.append(
                (allowed_percent, gate_no, *counts, status, jobs_enabled)
            )
    return spark.createDataFrame(gate_results, _GATE_SCHEMA)


def publish_dashboard_table(spark: SparkSession, path: str) -> DataFrame:
    """Publish a snapshot view, run a load and a cycle, and return raw and view totals per stage.

    The view matches the raw table in stage 1 and becomes stale after the load in stage 2. The cycle
    in stage 3 brings it up to date without being passed the view name.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(
        location, COST_ROWS, LOADED_FILES, COMPARTMENTS
    )
    reports, listings = map(location.read, (REPORT_FILES, COMPARTMENT_LISTINGS))
    view_name = f"trial_daily_cost_{uuid4().hex}"

    def read_stage_costs(stage: int) -> DataFrame:
        raw_df = warehouse.read(COST_ROWS).select("billingcurrency", "effectivecost")
        view_df = spark.table(view_name).select(
            "billingcurrency", "daily_effectivecost"
        )
        return raw_df.unionByName(view_df, allowMissingColumns=True).withColumn(
            "stage", F.lit(stage)
        )

    daily.rebuild_daily_cost(warehouse, location.tenancy.root_id)
    warehouse.publish_view(DAILY_COST, view_name)
    try:
        stage_costs = read_stage_costs(1)
        load_reports(warehouse, reports, HOURLY_LOOKBACK_DAYS, location.now)
        stage_costs = stage_costs.unionByName(read_stage_costs(2))
        run_cycle(warehouse, reports, listings, location.tenancy, location.now)
        stage_costs = stage_costs.unionByName(read_stage_costs(3))
    finally:
        spark.sql(f"DROP VIEW {view_name}")
    return stage_costs.groupBy("stage", "billingcurrency").agg(
        total("effectivecost").alias("raw_cost"),
        total("daily_effectivecost").alias("dashboard_cost"),
    )


def cost_crosscheck(spark: SparkSession, path: str) -> DataFrame:
    """Compare total cost in the raw table and the snapshot, building the snapshot if missing."""
    location = open_location(spark, path)
    snapshot = location.published_snapshot() or rebuild_daily_cost(spark, path)
    return validation.cost_crosscheck(location.read(COST_ROWS), snapshot)


def daily_cost_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile all five sums between the raw table and the snapshot, by day and currency."""
    location = open_location(spark, path)
    snapshot = location.published_snapshot() or rebuild_daily_cost(spark, path)
    return validation.daily_cost_reconciliation(location.read(COST_ROWS), snapshot)
