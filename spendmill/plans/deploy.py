"""Initial deployment: build the dashboard table from reports and listings, validating each phase."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.plans.compartments import refresh_compartments
from spendmill.plans.cycle import switch_jobs
from spendmill.plans.daily import rebuild_daily_cost
from spendmill.plans.load import FAILED, ReportSource, load_reports
from spendmill.reports.tree import hierarchy_summary
from spendmill.reports.validation import (
    load_quality,
    table_counts,
    count_unattributed_rows,
)
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS, SCHEDULE, Tenancy
from spendmill.sources.warehouse import Warehouse
from spendmill.tables import COST_ROWS, LOAD_FAILURES, LOADED_FILES, SCHEDULED_JOBS

log = logging.getLogger(__name__)

# Maps each phase that ends in a quality gate to a description of what the gate counts as bad.
QUALITY_GATES = {
    "compartments": "compartments lack a path",
    "test_load": "rows lack a day or name an unknown compartment",
    "backfill": "files failed",
    "snapshot": "snapshot rows lack a path",
}

PhaseMetrics = dict[str, dict]

# Called with the name and metrics of each completed phase. Raising aborts the deployment.
PhaseCheck = Callable[[str, dict], None]


class GateFailedError(RuntimeError):
    """The quality gate for `phase` aborted the deployment. `phases` holds the metrics so far."""

    def __init__(self, phase: str, phase_metrics: PhaseMetrics):
        counts = "{bad} of {checked}".format_map(phase_metrics[phase])
        super().__init__(
            f"stopped after the phase {phase}: {counts} {QUALITY_GATES[phase]}"
        )
        self.phase = phase
        self.phases = phase_metrics


def deploy(
    warehouse: Warehouse,
    reports: ReportSource,
    listings: DataFrame,
    tenancy: Tenancy,
    now: datetime | None = None,
    check: PhaseCheck | None = None,
    allowed_percent: float | None = None,
) -> PhaseMetrics:
    """Reset and reload the warehouse, and return the metrics for each phase. Safe to rerun.

    Each of the `QUALITY_GATES` reports `checked` and `bad` counts for the written tables. With
    `allowed_percent`, a gate raises `GateFailedError` if nothing was checked or the bad
    percentage exceeds that threshold. One day is loaded before the backfill, so that misaligned
    columns abort the deployment before 90 days of data are loaded. Recurring jobs are enabled last.
    """
    phase_metrics: PhaseMetrics = {}

    def finish_phase(phase: str, *summaries: DataFrame, **counts: int) -> None:
        metrics = phase_metrics[phase] = counts
        for summary in summaries:
            metrics |= summary.first().asDict()
        log.info("%s: %s", phase, metrics)
        if phase in QUALITY_GATES and allowed_percent is not None:
            checked_count = metrics["checked"]
            bad_count = metrics["bad"]
            if not checked_count or 100 * bad_count > allowed_percent * checked_count:
                raise GateFailedError(phase, phase_metrics)
        if check:
            check(phase, metrics)

    def compute_raw_quality() -> DataFrame:
        return load_quality(warehouse.read(COST_ROWS), compartments, keys=[])

    warehouse.reset()

    compartments = refresh_compartments(warehouse, listings, tenancy)
    missing_path_counts = _compute_gate_counts(compartments, F.isnull("hierarchy_path"))
    finish_phase("compartments", missing_path_counts, hierarchy_summary(compartments))

    test_load = load_reports(warehouse, reports, HOURLY_LOOKBACK_DAYS, now)
    unattributed_counts = count_unattributed_rows(
        warehouse.read(COST_ROWS), compartments
    )
    finish_phase(
        "test_load",
        unattributed_counts,
        compute_raw_quality(),
        **test_load.counts._asdict(),
    )

    backfill = load_reports(warehouse, reports, BACKFILL_DAYS, now)
    failure_counts = _compute_gate_counts(
        backfill.attempts(), F.col("status") == FAILED
    )
    finish_phase(
        "backfill", failure_counts, compute_raw_quality(), **backfill.counts._asdict()
    )

    # The rebuild raises without publishing if the snapshot total doesn't match the raw table total.
    snapshot = rebuild_daily_cost(warehouse, tenancy.root_id)
    finish_phase(
        "snapshot", _compute_gate_counts(snapshot, F.isnull("compartmentpath"))
    )

    switch_jobs(warehouse, SCHEDULE, enabled=True)
    tables = map(
        warehouse.view().read, (COST_ROWS, LOADED_FILES, LOAD_FAILURES, SCHEDULED_JOBS)
    )
    finish_phase("final", table_counts(*tables, snapshot))
    return phase_metrics


def _compute_gate_counts(df: DataFrame, is_bad: Column) -> DataFrame:
    return df.agg(F.count("*").alias("checked"), F.count_if(is_bad).alias("bad"))
