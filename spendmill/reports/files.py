"""File ingestion status reports, based on the folder listing, the ledger and the failure log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.times import seconds_between
from spendmill.operators.joins import lookup_group_totals
from spendmill.operators.ordering import with_global_row_number
from spendmill.operators.pending import (
    find_pending_reports,
    modified_within,
    filter_not_loaded,
    filter_report_files,
    with_ledger_entry,
    with_modified_time,
)
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS
from spendmill.sources.report_files import compute_file_digests
from spendmill.sources.scratch import materialize
from spendmill.tables import LOAD_FAILURES

# Masks for the variable parts of error messages, applied in order.
_ERROR_MASKS = [
    (r"""[^\s'"]*(?:/[^\s'"]*|\.csv\.gz)""", "<file>"),
    (
        r"(?i)\b(?:0x[0-9a-f]+|(?=[0-9-]*[a-f])(?=[a-f-]*[0-9])[0-9a-f-]{12,})\b",
        "<hex>",
    ),
    (r"""\bb(?:'.*'|".*")""", "<bytes>"),
    (r"(?i)(?<![a-z]-|(?:http|status|code|answered|errno):? )\b[0-9]+", "#"),
]
_TRANSIENT_ERROR_PATTERN = (
    r"(?i)timed? ?out|connection|slow down|throttl|unavailable|temporar|try again"
    r"|no (?:room|space) left|could not be renewed|\b(?:408|429|5[0-9][0-9])\b"
)


def list_pending_files(files: DataFrame, ledger: DataFrame, now: datetime) -> DataFrame:
    """List the reports a backfill would load, oldest first, flagging those in the hourly window."""
    pending = find_pending_reports(files, ledger, BACKFILL_DAYS, now).select(
        "object_name", "last_modified"
    )
    numbered = with_global_row_number(
        pending, ["last_modified", "object_name"], "load_order"
    )
    return numbered.withColumn(
        "in_last_day", modified_within(HOURLY_LOOKBACK_DAYS, now)
    )


def files_not_loaded(files: DataFrame, ledger: DataFrame, now: datetime) -> DataFrame:
    """Return one row counting the reports missing from the ledger, by lookback window.

    Reports that have `aged_out` can only be loaded with a longer lookback than the backfill's.
    """
    in_hourly_window = modified_within(HOURLY_LOOKBACK_DAYS, now)
    in_backfill_window = modified_within(BACKFILL_DAYS, now)
    return filter_not_loaded(filter_report_files(files), ledger).agg(
        F.count("*").alias("files_not_loaded"),
        F.count_if(in_hourly_window).alias("in_last_day"),
        F.count_if(in_backfill_window & ~in_hourly_window).alias("in_backfill_only"),
        F.count_if(~in_backfill_window).alias("aged_out"),
        F.min("last_modified").alias("oldest_modified"),
    )


def failed_loads(failures: DataFrame) -> DataFrame:
    """Rank failed attempts by descending error time, nulls first; ties share a rank."""
    # Add a tiebreaker so that many rows with the same timestamp can be split across tasks.
    attempts = failures.withColumn("attempt", F.monotonically_increasing_id())
    numbered = with_global_row_number(
        attempts, [F.desc_nulls_first("error_time"), "attempt"], "row_no"
    )
    ranked = lookup_group_totals(numbered, ["error_time"], position=F.min("row_no"))
    return ranked.select("position", *LOAD_FAILURES.columns)


def failure_backlog(
    failures: DataFrame, files: DataFrame, ledger: DataFrame, now: datetime
) -> DataFrame:
    """Return the attempt count, last error and `state` of every file that has ever failed.

    The state is LOADED (in the ledger), NOT_LISTED (no longer in the folder), RETRYING (retried by
    every hourly load) or STRANDED (outside the hourly lookback window, so it needs a manual retry).
    """
    per_file = (
        failures.filter(F.col("filename").isNotNull())
        .groupBy("filename")
        .agg(
            F.count("*").alias("attempts"),
            F.min("error_time").alias("first_error"),
            F.max("error_time").alias("last_error"),
            F.max(F.struct("error_time", "error_message"))["error_message"].alias(
                "last_message"
            ),
        )
    )
    loaded = ledger.select("filename", F.lit(True).alias("is_loaded"))
    state = (
        F.when(F.col("is_loaded"), "LOADED")
        .when(F.isnull("last_modified"), "NOT_LISTED")
        .when(modified_within(HOURLY_LOOKBACK_DAYS, now), "RETRYING")
        .otherwise("STRANDED")
    )
    return (
        with_modified_time(per_file, files)
        .join(loaded, "filename", "left")
        .select(*per_file.columns, state.alias("state"))
    )


def failure_causes(failures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group the failure log by cause to distinguish transient outages from persistent file errors.

    The `cause` is the full message with paths, hexadecimal values and numbers masked; error and
    status codes are preserved. `is_passing` flags transient errors that a retry may resolve.
    `files_not_loaded` counts the affected files that are still missing from the ledger.
    """
    cause = F.replace(
        "error_message", F.coalesce("filename", F.lit("")), F.lit("<file>")
    )
    for pattern, mask in _ERROR_MASKS:
        cause = F.regexp_replace(cause, pattern, mask)
    per_file = failures.groupBy(
        cause.alias("cause"), F.col("filename").alias("object_name")
    ).agg(F.count("*").alias("attempts"), F.max("error_time").alias("last_error"))
    is_missing = F.col("object_name").isNotNull() & ~F.col("is_loaded")
    return (
        with_ledger_entry(per_file, ledger)
        .groupBy("cause")
        .agg(
            F.col("cause").rlike(_TRANSIENT_ERROR_PATTERN).alias("is_passing"),
            F.sum("attempts").alias("attempts"),
            F.count("object_name").alias("files"),
            F.count_if(is_missing).alias("files_not_loaded"),
            F.max("last_error").alias("last_error"),
        )
    )


def load_latency(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return load latency and counts of loaded and rewritten reports per arrival day.

    A file rewritten after loading is excluded from the latency. Its new content is never loaded.
    """
    latencies = with_ledger_entry(filter_report_files(files), ledger).select(
        "object_name",
        "is_loaded",
        F.col("last_modified").cast("date").alias("modified_day"),
        seconds_between(F.col("last_modified"), F.col("load_date")).alias("wait"),
    )
    # Find the median by row number; Spark's built-in would collect a day's latencies in one task.
    has_latency = F.col("wait") >= 0
    row_no = F.col("row_no")
    numbered = with_global_row_number(
        latencies, ["modified_day", "wait", "object_name"], "row_no"
    )
    median_position = (
        F.min(F.when(has_latency, row_no)) + F.max(F.when(has_latency, row_no))
    ) / 2
    middle_latency = F.when(F.abs(row_no - F.col("middle")) < 1, F.col("wait"))
    return (
        lookup_group_totals(numbered, ["modified_day"], middle=median_position)
        .groupBy("modified_day")
        .agg(
            F.count("*").alias("files"),
            F.count_if("is_loaded").alias("loaded"),
            F.count_if(~has_latency).alias("changed_after_load"),
            F.avg(middle_latency).cast("double").alias("median_wait_seconds"),
            F.max(F.when(has_latency, F.col("wait")))
            .cast("double")
            .alias("max_wait_seconds"),
        )
    )


def duplicate_report_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find byte-identical reports stored under different names, which the ledger can't detect.

    Loading each copy would duplicate the charges. The oldest file in a group is treated as the
    original. Empty files are not considered duplicates.
    """
    digests = compute_file_digests(filter_report_files(files)).filter(
        F.col("size_bytes") > 0
    )
    files_with_counts = lookup_group_totals(
        materialize(digests, "digests"),
        ["digest"],
        copies=F.count("*"),
        original_name=F.min(F.struct("last_modified", "object_name"))["object_name"],
    )
    return with_ledger_entry(
        files_with_counts.filter(F.col("copies") > 1), ledger
    ).select("object_name", "original_name", "copies", "size_bytes", "is_loaded")
