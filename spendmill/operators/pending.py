"""Select which listed files to load, using only file names and timestamps."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.times import moment

REPORT_SUFFIX = ".csv.gz"


def filter_report_files(files: DataFrame) -> DataFrame:
    """Return files whose names end with the report suffix (case-sensitive)."""
    return files.filter(F.col("object_name").endswith(REPORT_SUFFIX))


def modified_within(days: float, now: datetime) -> Column:
    """Return a predicate for files modified at or after `now` minus `days`."""
    return F.col("last_modified") >= moment(now - timedelta(days=days))


def filter_not_loaded(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exclude files whose exact name is in the ledger, even if they were rewritten after loading."""
    loaded_names = ledger.select(F.col("filename").alias("object_name"))
    return files.join(loaded_names, "object_name", "left_anti")


def find_pending_reports(
    files: DataFrame, ledger: DataFrame, days_back: float, now: datetime
) -> DataFrame:
    """Return reports modified in the last `days_back` days that have not been loaded."""
    return filter_not_loaded(
        filter_report_files(files).filter(modified_within(days_back, now)), ledger
    )


def filter_not_failed(files: DataFrame, failures: DataFrame) -> DataFrame:
    """Return files that have not failed since they were last modified."""
    latest_failures = failures.groupBy("filename").agg(
        F.max("error_time").alias("error_time")
    )
    failed_since_modified = F.expr(
        "object_name = filename AND error_time >= last_modified"
    )
    return files.join(latest_failures, failed_since_modified, "left_anti")


def find_rewritten_reports(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return reports of any age that were modified after they were loaded."""
    modified_after_load = F.expr("object_name = filename AND last_modified > load_date")
    return filter_report_files(files).join(ledger, modified_after_load, "left_semi")


def with_ledger_entry(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add each file's `is_loaded` flag and `load_date` from the ledger."""
    entries = ledger.select("filename", "load_date")
    joined = files.join(entries, F.col("object_name") == F.col("filename"), "left")
    return joined.withColumn("is_loaded", F.col("filename").isNotNull()).drop(
        "filename"
    )


def with_modified_time(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add `last_modified` from the report matching `filename`, or null if it is not listed."""
    modified_times = filter_report_files(files).select(
        F.col("object_name").alias("filename"), "last_modified"
    )
    return df.join(modified_times, "filename", "left")
