"""Load each report file into the raw cost table exactly once.

A file's rows and its ledger entry are committed atomically in one run, so an interruption leaves
either both or neither. A failed file is not added to the ledger and stays pending for the next load.
"""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import zero_if_null, sum_counts_if
from spendmill.functions.times import hour_start, moment
from spendmill.operators.pending import (
    modified_within,
    filter_not_failed,
    filter_not_loaded,
    filter_report_files,
    with_modified_time,
)
from spendmill.reports.contents import rejected_records
from spendmill.settings import (
    BACKFILL_DAYS,
    HOURLY_LOOKBACK_DAYS,
    LOAD_JOB,
    REJECT_LIMIT,
    utc_now,
)
from spendmill.sources.report_files import Volume, list_folder, volume_aggregates
from spendmill.sources.report_records import (
    get_file_statuses,
    is_charge,
    stream_records,
    cast_report_columns,
    drop_failed_file_records,
)
from spendmill.sources.warehouse import (
    Audit,
    ConcurrentRunError,
    Segment,
    Run,
    View,
    Warehouse,
)
from spendmill.tables import COST_ROWS, LOAD_FAILURES, LOADED_FILES, QUARANTINE, Table

BACKFILL_JOB = "load_costs_backfill"
RETRY_JOB = "load_costs_retry"
BATCH_JOB = "load_batch"
QUARANTINE_JOB = "quarantine_rejects"

LOADED = "LOADED"
FAILED = "FAILED"

# The path of a report folder, or a DataFrame listing its files.
ReportSource = str | DataFrame


@dataclass(frozen=True)
class LoadOptions:
    """Batching and validation options for a load.

    Files are committed oldest first in batches of about `batch_bytes` of stored size, so an
    interruption loses at most one batch. A file with more than `reject_limit` rejected records
    fails. `audit` is called with each batch's rows after they are written and before the commit.
    """

    batch_bytes: int = 500 * 1024**3
    reject_limit: int = REJECT_LIMIT
    audit: Audit | None = None


class LoadCounts(NamedTuple):
    files_loaded: int = 0
    files_failed: int = 0
    rows_added: int = 0


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. Details are read from the table segments it wrote."""

    warehouse: Warehouse
    counts: LoadCounts = LoadCounts()
    written: tuple[tuple[Table, Segment], ...] = ()

    def plus(self, other: "LoadResult") -> "LoadResult":
        counts = LoadCounts(*map(sum, zip(self.counts, other.counts)))
        return LoadResult(self.warehouse, counts, self.written + other.written)

    def rows(self, table: Table = COST_ROWS) -> DataFrame:
        """Return the rows this load appended to `table` (the raw table by default)."""
        segments = (
            segment for segment_table, segment in self.written if segment_table is table
        )
        return self.warehouse.read_pieces(table, segments)

    def attempts(self) -> DataFrame:
        return get_load_attempts(self.rows(LOADED_FILES), self.rows(LOAD_FAILURES))

    def outcomes(self) -> DataFrame:
        """Return one row per attempted file: counts and cost if it loaded, or the error if it failed."""
        files = with_raw_totals(self.attempts(), self.rows())
        return files.select(
            "object_name",
            "status",
            "rows_loaded",
            "rows_rejected",
            F.when(F.col("status") == LOADED, F.col("effective_cost")).alias(
                "effective_cost"
            ),
            "error_message",
        )


def load_reports(
    warehouse: Warehouse,
    reports: ReportSource,
    days_back: float = BACKFILL_DAYS,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Load the reports that were modified in the last `days_back` days and aren't in the ledger.

    `reports` is a folder, which is listed recursively, or a file listing. The hourly job uses a
    one-day lookback and the backfill uses 90 days. A failed file is logged and doesn't affect the
    other files.
    """
    with warehouse.run(
        LOAD_JOB if days_back <= HOURLY_LOOKBACK_DAYS else BACKFILL_JOB
    ) as run:
        in_lookback = modified_within(days_back, now or utc_now())
        recent_files = list_reports(warehouse, reports).filter(in_lookback)
        result = _load_in_batches(warehouse, recent_files, options)
        run.record.rows_loaded = result.counts.rows_added
    return result


def load_new_reports(
    warehouse: Warehouse, reports: ReportSource, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load reports of any age that are new or have been modified since they failed.

    Intended for frequent polling: unchanged failed files are not reread, and no run is logged
    when there is nothing to load.
    """
    files = filter_not_failed(
        list_reports(warehouse, reports), warehouse.read(LOAD_FAILURES)
    )
    return _load_in_batches(warehouse, files, options)


def retry_failed_files(
    warehouse: Warehouse,
    reports: ReportSource,
    days_back: float = BACKFILL_DAYS,
    now: datetime | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Retry failed files that have never loaded, and return the `outcome` for each.

    The outcome is LOADED, FAILED, AGED_OUT (not modified in the last `days_back` days) or
    NOT_LISTED (no longer listed as a report). The failure log retains all earlier attempts.
    """
    in_lookback = modified_within(days_back, now or utc_now())
    with warehouse.run(RETRY_JOB) as run:
        files = list_reports(warehouse, reports)
        backlog = (
            run.view.read(LOAD_FAILURES)
            .filter(F.col("filename").isNotNull())
            .groupBy("filename")
            .agg(F.count("*").alias("earlier_attempts"))
            .join(run.view.read(LOADED_FILES), "filename", "left_anti")
        )
        retry_files = files.join(
            backlog, F.col("object_name") == F.col("filename"), "left_semi"
        )
        result = _load_in_batches(warehouse, retry_files.filter(in_lookback), options)
        run.record.rows_loaded = result.counts.rows_added
    attempts = result.attempts().withColumnRenamed("object_name", "filename")
    outcome = (
        F.when(F.col("last_modified").isNull(), "NOT_LISTED")
        .when(~in_lookback, "AGED_OUT")
        .otherwise(F.col("status"))
    )
    return (
        with_modified_time(backlog, files)
        .join(attempts, "filename", "left")
        .select("filename", "earlier_attempts", outcome.alias("outcome"), "rows_loaded")
    )


def load_batch(
    warehouse: Warehouse,
    files: DataFrame,
    options: LoadOptions = LoadOptions(),
    volume: Volume | None = None,
) -> LoadResult:
    """Load the listed files that aren't in the ledger, and commit them atomically.

    Uses optimistic concurrency. If a concurrent load commits different files, this batch is
    committed after it unchanged. If the files overlap, the batch is retried with those still pending.
    """
    while True:
        with suppress(ConcurrentRunError):
            with warehouse.run(BATCH_JOB) as run:
                pending = filter_not_loaded(files, run.view.read(LOADED_FILES))
                result = ingest_files(run, pending, options, volume)
                run.still_valid = partial(_none_loaded, run.appended(LOADED_FILES))
            return result


def ingest_files(
    run: Run,
    files: DataFrame,
    options: LoadOptions,
    volume: Volume | None = None,
    load_date: datetime | None = None,
) -> LoadResult:
    """Read the listed files in a single pass and append their records within `run`.

    Accepted records go to the raw table. The ledger gets one row per loaded file, including empty
    files, and the failure log one row per failed file. Pass `volume` to skip measuring the files.
    """
    # Capture the time before reading, so a file modified later isn't treated as already failed.
    error_time = moment(utc_now())
    records = cast_report_columns(
        stream_records(files, options.reject_limit, volume, store_may_fail=True)
    )
    file_statuses = get_file_statuses(
        run.append_with_remainder(COST_ROWS, records, is_charge())
    )
    is_failed = F.col("error_message").isNotNull()
    *metrics, partial_file_count = file_statuses.agg(
        F.count_if(~is_failed),
        F.count_if(is_failed),
        sum_counts_if("rows_loaded"),
        F.count_if("void_records"),
    ).first()
    counts = LoadCounts(*metrics)
    if partial_file_count:
        run.append(
            COST_ROWS, drop_failed_file_records(run.withdraw(COST_ROWS), file_statuses)
        )
    if options.audit:
        options.audit(run.appended(COST_ROWS))

    timestamp_cols = {
        "load_date": moment(load_date or utc_now()),
        "error_time": error_time,
    }
    entries = file_statuses.withColumns(
        {"filename": F.col("object_name"), **timestamp_cols}
    )
    if counts.files_loaded:
        run.append(LOADED_FILES, entries.filter(~is_failed).hint("rebalance"))
    if counts.files_failed:
        run.append(LOAD_FAILURES, entries.filter(is_failed).hint("rebalance"))
    run.record.rows_loaded = counts.rows_added
    written = tuple(
        (table, segment)
        for table, segments in run.added.items()
        for segment in segments
    )
    return LoadResult(run.view.warehouse, counts, written)


def get_load_attempts(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one row per file load attempt, combining ledger and failure log entries."""
    loaded = ledger.withColumn("status", F.lit(LOADED))
    failed = failures.withColumn("status", F.lit(FAILED))
    return loaded.unionByName(failed, allowMissingColumns=True).select(
        F.col("filename").alias("object_name"),
        "status",
        "rows_loaded",
        "rows_rejected",
        "error_message",
    )


def with_raw_totals(files: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Add `raw_rows` and `effective_cost`, aggregated from the raw table by `object_name`."""
    totals = cost_rows.groupBy("object_name").agg(
        F.count("*").alias("raw_rows"), F.sum("effectivecost").alias("effective_cost")
    )
    return files.join(totals, "object_name", "left").withColumns(
        {
            "raw_rows": F.coalesce("raw_rows", F.lit(0)),
            "effective_cost": zero_if_null("effective_cost"),
        }
    )


def quarantine_rejects(warehouse: Warehouse, reports: ReportSource) -> DataFrame:
    """Overwrite the quarantine table with the rejected records of all reports, loaded or not."""
    with warehouse.run(QUARANTINE_JOB) as run:
        return run.replace(
            QUARANTINE, rejected_records(list_reports(warehouse, reports))
        )


def list_reports(warehouse: Warehouse, reports: ReportSource) -> DataFrame:
    files = (
        list_folder(warehouse.spark, reports) if isinstance(reports, str) else reports
    )
    return filter_report_files(files)


def _none_loaded(entries: DataFrame, tables: View) -> bool:
    return tables.read(LOADED_FILES).join(entries, "filename", "left_semi").isEmpty()


def _load_in_batches(
    warehouse: Warehouse, files: DataFrame, options: LoadOptions
) -> LoadResult:
    pending = filter_not_loaded(files, warehouse.read(LOADED_FILES))
    result = LoadResult(warehouse)
    for time_filter, volume in _split_into_time_ranges(pending, options.batch_bytes):
        result = result.plus(
            load_batch(warehouse, files.filter(time_filter), options, volume)
        )
    return result


def _split_into_time_ranges(
    pending: DataFrame, batch_bytes: int
) -> Iterator[tuple[Column, Volume]]:
    """Split pending files, oldest first, into whole-hour ranges that support predicate pushdown."""
    modified = F.col("last_modified")
    by_hour = pending.groupBy(hour_start(modified))
    hourly_stats = sorted(
        by_hour.agg(
            F.min(modified), F.max(modified), *volume_aggregates(pending)
        ).collect()
    )
    start, volume = None, Volume()
    for hour, min_modified, max_modified, *metrics in hourly_stats:
        start = start or min_modified
        volume = volume.plus(Volume(*metrics))
        if volume.total_bytes >= batch_bytes or hour == hourly_stats[-1][0]:
            yield modified.between(moment(start), moment(max_modified)), volume
            start, volume = None, Volume()
