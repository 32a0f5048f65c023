"""Pre-load validation of report file contents."""

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import zero_if_null, sum_counts_if, total
from spendmill.functions.times import charge_day
from spendmill.operators.joins import null_safe_join
from spendmill.operators.pending import find_pending_reports, filter_report_files
from spendmill.reports.validation import load_quality
from spendmill.settings import BACKFILL_DAYS, HOURLY_LOOKBACK_DAYS, REJECT_LIMIT
from spendmill.sources.parquet import single_row_df
from spendmill.sources.report_records import (
    PARSERS,
    is_charge,
    read_charges,
    read_headers,
    read_records,
    read_rejects,
    read_file_statuses,
)
from spendmill.tables import REPORT_COLUMNS


def dry_run_results(files: DataFrame, reject_limit: int = REJECT_LIMIT) -> DataFrame:
    """Return how many rows a load would add and reject per report, or the error it would log."""
    return read_file_statuses(filter_report_files(files), reject_limit)


def rejected_records(files: DataFrame, reject_limit: int = REJECT_LIMIT) -> DataFrame:
    """Return full records that have an oversized field, with the reason and file's reject count."""
    reason = F.format_string(
        "%s is too long: %d characters", "column_name", "field_length"
    )
    return read_rejects(filter_report_files(files)).select(
        "object_name",
        "record_no",
        "column_name",
        "field_length",
        "file_rejects",
        (F.col("file_rejects") > reject_limit).alias("over_limit"),
        reason.alias("reason"),
        "record",
    )


def conversion_errors(files: DataFrame) -> DataFrame:
    """Count values that are blank, parsed or silently nulled, per numeric and timestamp column.

    Covers the records that a load would accept from all reports, whether already loaded or not.
    """
    typed_columns = [
        name for name, data_type in REPORT_COLUMNS.items() if data_type in PARSERS
    ]
    records = read_records(filter_report_files(files)).filter(is_charge())
    column, text = F.col("column_name"), F.col("text")

    def is_parseable(data_type: str) -> Column:
        has_type = column.isin(
            [name for name in typed_columns if REPORT_COLUMNS[name] == data_type]
        )
        return F.when(has_type, PARSERS[data_type](text).isNotNull())

    outcome = (
        F.when(text.isNull(), "blank")
        .when(F.coalesce(*map(is_parseable, PARSERS)), "converted")
        .otherwise("unconvertible")
    )
    values = records.unpivot([], typed_columns, "column_name", "text")
    counts = values.groupBy(column, outcome.alias("outcome")).count()
    all_columns = single_row_df(files.sparkSession).select(
        F.explode(F.lit(typed_columns)).alias("column_name")
    )
    totals = [
        sum_counts_if("count", F.col("outcome") == name).alias(name)
        for name in ("blank", "converted", "unconvertible")
    ]
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy(column)
        .agg(*totals)
    )


def header_alignment(files: DataFrame) -> DataFrame:
    """Check each report's header against the expected column names and order.

    Loads ignore the header and map fields by position, so swapped or added columns would silently
    misalign values. `first_mismatch` is 1-based; case and surrounding spaces are ignored.
    """

    def is_mismatch(field: Column, expected: Column) -> Column:
        # Null (not a mismatch) past the end of either array. `lower` would also change non-ASCII.
        return (
            F.translate(F.trim(field), string.ascii_uppercase, string.ascii_lowercase)
            != expected
        )

    headers = read_headers(filter_report_files(files))
    compared = headers.withColumn(
        "differs", F.zip_with("fields", _report_column_names(), is_mismatch)
    )
    is_aligned = (F.col("header_fields") == len(REPORT_COLUMNS)) & (
        F.col("mismatches") == 0
    )
    return compared.select(
        "object_name",
        F.col("header_fields").try_cast("int").alias("header_fields"),
        F.size(F.array_remove(F.array_compact("differs"), False)).alias("mismatches"),
        F.nullif(F.array_position("differs", True), F.lit(0))
        .cast("int")
        .alias("first_mismatch"),
    ).withColumn("aligned", is_aligned)


def pending_load_quality(
    files: DataFrame, ledger: DataFrame, compartments: DataFrame, now: datetime
) -> DataFrame:
    """Run `load_quality` on the rows that the hourly load would add, without loading them."""
    pending = find_pending_reports(files, ledger, HOURLY_LOOKBACK_DAYS, now)
    return load_quality(read_charges(pending), compartments)


def late_charge_impact(
    files: DataFrame,
    ledger: DataFrame,
    cost_rows: DataFrame,
    now: datetime,
    grace_days: int = 2,
) -> DataFrame:
    """Compute how late-arriving charges in the pending reports would restate past daily costs.

    A charge is late if it is dated more than `grace_days` before its file was last modified.
    `current_cost` is the raw table's current total for that day.
    """
    keys = ["cost_day", "billingcurrency"]
    late_costs = (
        read_charges(find_pending_reports(files, ledger, BACKFILL_DAYS, now))
        .withColumn("cost_day", charge_day())
        .withColumn("lag", F.datediff(F.col("last_modified").cast("date"), "cost_day"))
        .filter(F.col("lag") > grace_days)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
            total("effectivecost").alias("late_cost"),
        )
    )
    current_costs = (
        cost_rows.withColumn("cost_day", charge_day())
        .groupBy(*keys)
        .agg(F.sum("effectivecost").alias("current_cost"))
    )
    return null_safe_join(late_costs, current_costs, keys, "left").withColumn(
        "current_cost", zero_if_null("current_cost")
    )


def _report_column_names() -> Column:
    return F.lit(list(REPORT_COLUMNS))
