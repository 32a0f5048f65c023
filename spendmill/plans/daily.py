"""Publish the daily cost snapshot from the raw table by full rebuild or incremental merge."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.functions.times import charge_day
from spendmill.operators.daily import (
    DAILY_COLUMNS,
    RUN_COLUMNS,
    merge_daily_sums,
    daily_cost,
    compute_daily_sums,
    count_invalid_charge_days,
    filter_stale_paths,
)
from spendmill.operators.hierarchy import build_compartment_paths, path_lookup
from spendmill.plans.compartments import has_paths
from spendmill.session import scale_shuffle_partitions
from spendmill.settings import DAILY_COST_JOB
from spendmill.sources.scratch import materialize
from spendmill.sources.warehouse import (
    Audit,
    ConcurrentRunError,
    Run,
    View,
    Warehouse,
    get_affected_partitions,
)
from spendmill.tables import (
    COMPARTMENTS,
    COST_ROWS,
    DAILY_COST,
    LOADED_FILES,
    MERGED_FILES,
)


class TotalsMismatchError(RuntimeError):
    """The total of a written snapshot doesn't match the total of its source rows."""


class InvalidChargeDaysError(ValueError):
    """Some charge periods are not valid dates. `offenders` lists all invalid values."""

    def __init__(self, message: str, invalid_days: DataFrame):
        super().__init__(message)
        self.offenders = invalid_days


def rebuild_daily_cost(
    warehouse: Warehouse,
    root_id: str,
    *,
    before: date | None = None,
    strict: bool = False,
    audit: Audit | None = None,
) -> DataFrame:
    """Rebuild the snapshot from the full raw table and return it.

    Readers see the previous snapshot until the new one is written and its total is reconciled.
    Charges whose period is not a valid date get a null day, or fail the run if `strict` is set.
    With `before`, only charges that start before that date are included, which keeps incomplete
    days off dashboards. `audit` is called with the new snapshot before it is published.
    """
    with warehouse.run(DAILY_COST_JOB) as run:
        cost_rows = run.view.read(COST_ROWS)
        if strict:
            _validate_charge_days(cost_rows)
        if before:
            months = {segment.part or "" for segment in run.view.pieces(COST_ROWS)}
            segments = run.view.pieces(
                COST_ROWS, [m for m in months if m <= f"{before:%Y-%m}"]
            )
            cost_rows = warehouse.read_pieces(COST_ROWS, segments).filter(
                charge_day() < before
            )
        else:
            _record_watermark(run)
        rows = _with_run_columns(
            daily_cost(cost_rows, _get_path_lookup(run.view, root_id)), run
        )
        with scale_shuffle_partitions(cost_rows):
            snapshot = run.replace(DAILY_COST, rows)
        _reconcile_totals(run, snapshot, expected=cost_rows.select("effectivecost"))
        if audit:
            audit(snapshot)
    return snapshot.select(*DAILY_COLUMNS)


def merge_daily_cost(
    warehouse: Warehouse, root_id: str, *, strict: bool = False
) -> DataFrame:
    """Merge files loaded since the last snapshot write, and return the inserted or updated groups.

    The result matches a full rebuild, but older raw rows aren't read, and only months with new
    charges or changed paths are rewritten. `is_new` flags the inserted rows. Falls back to a
    rebuild if there is no snapshot to merge into. `strict` fails the run if a new charge period
    is not a valid date.
    """
    if not _can_merge(warehouse.view()):
        rebuilt = rebuild_daily_cost(warehouse, root_id, strict=strict)
        return rebuilt.withColumn("is_new", F.lit(True))
    with warehouse.run(DAILY_COST_JOB) as run:
        if not _can_merge(run.view):
            raise ConcurrentRunError("the raw table was rewritten as the merge began")
        _record_watermark(run)
        watermarks = run.view.notes(DAILY_COST)
        new_rows = run.view.appended(COST_ROWS, watermarks[COST_ROWS.name])
        new_files = run.view.appended(LOADED_FILES, watermarks[COST_ROWS.name])
        if strict:
            _validate_charge_days(new_rows)
        with scale_shuffle_partitions(new_rows):
            new_sums = materialize(
                _with_run_columns(compute_daily_sums(new_rows), run), "added"
            )
        paths = _get_path_lookup(run.view, root_id)

        months = get_affected_partitions(DAILY_COST, new_sums)
        if run.view.version(COMPARTMENTS) != watermarks[COMPARTMENTS.name]:
            stale_rows = filter_stale_paths(run.view.read(DAILY_COST), paths)
            months |= get_affected_partitions(DAILY_COST, stale_rows)
        existing = run.view.read(DAILY_COST, months)

        with scale_shuffle_partitions(existing):
            merged = run.replace_parts(
                DAILY_COST, merge_daily_sums(existing, new_sums, paths)
            )
        run.append(MERGED_FILES, new_files.withColumn("run_id", F.lit(run.id)))
        expected = existing.select("daily_effectivecost").union(
            new_rows.select("effectivecost")
        )
        _reconcile_totals(run, merged, expected)
    upserted = merged.filter(F.col("last_run") == run.id)
    return upserted.select(
        *DAILY_COLUMNS, (F.col("first_run") == run.id).alias("is_new")
    )


def _can_merge(tables: View) -> bool:
    """Return whether the snapshot covered the full raw table and only appends have occurred since."""
    watermarks = tables.notes(DAILY_COST)
    last_rewrite_version = max(map(tables.rewritten, (COST_ROWS, LOADED_FILES)))
    return bool(watermarks) and last_rewrite_version <= watermarks[COST_ROWS.name]


def _get_path_lookup(tables: View, root_id: str) -> DataFrame:
    compartments = tables.read(COMPARTMENTS)
    return (
        path_lookup(compartments)
        if has_paths(tables)
        else build_compartment_paths(compartments, root_id)
    )


def _with_run_columns(rows: DataFrame, run: Run) -> DataFrame:
    return rows.withColumns(
        {name: F.lit(run.id).cast("bigint") for name in RUN_COLUMNS}
    )


def _validate_charge_days(cost_rows: DataFrame) -> None:
    invalid_days = materialize(count_invalid_charge_days(cost_rows), "invalid-days")
    if most_frequent := invalid_days.orderBy(F.desc("bad_rows")).first():
        column, value, row_count = most_frequent
        raise InvalidChargeDaysError(
            f"{column} is {value!r}, no date, in {row_count} rows", invalid_days
        )


def _reconcile_totals(run: Run, actual: DataFrame, expected: DataFrame) -> None:
    """Check that the written cost total matches the sum of `expected`, and record the row count."""
    amounts = actual.select("daily_effectivecost").unionByName(
        expected.toDF("expected"), allowMissingColumns=True
    )
    row_count, actual_total, expected_total = amounts.agg(
        F.count("daily_effectivecost"), total("daily_effectivecost"), total("expected")
    ).first()
    if actual_total != expected_total:
        raise TotalsMismatchError(
            f"the snapshot adds up to {actual_total}, its input to {expected_total}"
        )
    run.record.rows_loaded = row_count


def _record_watermark(run: Run) -> None:
    """Record the snapshot's source table versions as the watermark for the next merge."""
    run.record.notes = {
        table.name: run.view.version(table) for table in (COST_ROWS, COMPARTMENTS)
    }
