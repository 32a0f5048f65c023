"""Enable, disable and run one cycle of the three recurring jobs.

Scheduling is left to cron or an orchestrator.
"""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.plans.compartments import refresh_compartments
from spendmill.plans.daily import merge_daily_cost, rebuild_daily_cost
from spendmill.plans.load import ReportSource, load_reports
from spendmill.session import tuned
from spendmill.settings import (
    COMPARTMENT_JOB,
    DAILY_COST_JOB,
    HOURLY_LOOKBACK_DAYS,
    LOAD_JOB,
    SCHEDULE,
    Tenancy,
)
from spendmill.sources.parquet import single_row_df
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import SCHEDULED_JOBS

SWITCH_JOB = "switch_jobs"

# Jobs in the same step write to different tables and run concurrently.
_STEPS = [[LOAD_JOB, COMPARTMENT_JOB], [DAILY_COST_JOB]]


def switch_jobs(
    warehouse: Warehouse, job_names: Collection[str], enabled: bool
) -> None:
    """Upsert the enabled flag and schedule of the given recurring jobs."""
    entries = [
        F.struct(F.lit(name), F.lit(enabled), F.lit(SCHEDULE[name]))
        for name in job_names
    ]
    updated_jobs = single_row_df(warehouse.spark).select(F.inline(F.array(*entries)))
    with warehouse.run(SWITCH_JOB) as run:
        unchanged_jobs = run.view.read(SCHEDULED_JOBS).filter(
            ~F.col("job_name").isin(*job_names)
        )
        run.replace(SCHEDULED_JOBS, unchanged_jobs.union(updated_jobs))


def get_disabled_jobs(warehouse: Warehouse) -> set[str]:
    """Return the names of the disabled recurring jobs."""
    jobs = warehouse.read(SCHEDULED_JOBS).filter(F.col("job_name").isin(*SCHEDULE))
    return {job["job_name"] for job in jobs.filter(~F.col("enabled")).collect()}


def run_cycle(
    warehouse: Warehouse,
    reports: ReportSource,
    listings: DataFrame,
    tenancy: Tenancy,
    now: datetime | None = None,
    job_names: Collection[str] = tuple(SCHEDULE),
    *,
    min_items: int = 0,
    strict: bool = False,
    merge: bool = False,
) -> None:
    """Load the last day's reports and refresh the compartments, then refresh the daily snapshot.

    Only enabled jobs in `job_names` run, and each logs its own run. A failed job doesn't block the
    others, which use its last committed table; all errors are raised together at the end. A
    listing with fewer than `min_items` live items is rejected. The snapshot is fully rebuilt, or
    updated incrementally with `merge`. With `strict`, it is not published if a charge period is
    not a valid date.
    """
    refresh_snapshot = merge_daily_cost if merge else rebuild_daily_cost
    jobs = {
        LOAD_JOB: partial(load_reports, warehouse, reports, HOURLY_LOOKBACK_DAYS, now),
        COMPARTMENT_JOB: partial(
            refresh_compartments, warehouse, listings, tenancy, min_items=min_items
        ),
        DAILY_COST_JOB: partial(
            refresh_snapshot, warehouse, tenancy.root_id, strict=strict
        ),
    }
    enabled_jobs = set(job_names) - get_disabled_jobs(warehouse)
    wrap_target = inheritable_thread_target(warehouse.spark)
    errors = {}
    with tuned(warehouse.spark), ThreadPoolExecutor() as pool:
        for step in _STEPS:
            futures = {
                name: pool.submit(wrap_target(jobs[name]))
                for name in step
                if name in enabled_jobs
            }
            errors |= {
                name: error
                for name, future in futures.items()
                if (error := future.exception())
            }
    if errors:
        raise ExceptionGroup(f"failed jobs: {', '.join(errors)}", list(errors.values()))
