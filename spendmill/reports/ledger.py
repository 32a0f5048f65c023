"""Reconciliation of the raw table against the ledger and the source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import difference, zero_if_null, sum_counts_if, total
from spendmill.functions.fingerprints import charge_fingerprint
from spendmill.operators.joins import lookup
from spendmill.operators.pending import find_rewritten_reports
from spendmill.sources.report_records import (
    get_file_statuses,
    is_charge,
    stream_records,
    cast_report_columns,
)
from spendmill.sources.scratch import materialize

_GROUP_KEYS = ["object_name", "billingcurrency"]


def ledger_reconciliation(ledger: DataFrame, cost_rows: DataFrame) -> DataFrame:
    """Compare ledger and raw table row counts for every file name that appears in either.

    The status is OK, MISSING_ROWS, SURPLUS_ROWS, NO_COUNT (no row count was recorded) or
    NOT_IN_LEDGER, which also applies to rows with a null file name.
    """
    counts = cost_rows.groupBy(F.col("object_name").alias("filename")).count()
    joined = ledger.withColumn("is_entered", F.lit(True)).join(
        counts, "filename", "full"
    )
    raw_rows = F.coalesce("count", F.lit(0))
    row_delta = raw_rows - F.col("rows_loaded")
    status = (
        F.when(F.isnull("is_entered"), "NOT_IN_LEDGER")
        .when(F.isnull("rows_loaded"), "NO_COUNT")
        .when(row_delta < 0, "MISSING_ROWS")
        .when(row_delta > 0, "SURPLUS_ROWS")
        .otherwise("OK")
    )
    return joined.select(
        "filename",
        "load_date",
        F.col("rows_loaded").alias("recorded_rows"),
        raw_rows.alias("raw_rows"),
        row_delta.alias("difference"),
        status.alias("status"),
    )


def rewritten_report_impact(
    files: DataFrame, ledger: DataFrame, cost_rows: DataFrame
) -> DataFrame:
    """Compute the per-currency impact of reloading each report that was rewritten after its load.

    Identical rows are matched one to one; the rest count as removed or added. Rows are compared by
    fingerprint to reduce the shuffle. A file that is no longer `readable` only has its old metrics,
    and a file with no rows gets a null currency.
    """
    diff_columns = [
        *_GROUP_KEYS,
        charge_fingerprint().alias("fingerprint"),
        "effectivecost",
    ]
    records = cast_report_columns(stream_records(find_rewritten_reports(files, ledger)))
    records = materialize(records.select("verdict", *diff_columns), "rewritten")
    readable_column = F.isnull("error_message").alias("readable")
    reports = get_file_statuses(records).select("object_name", readable_column)

    old_charges = lookup(cost_rows, reports, "object_name", "left_semi").select(
        *diff_columns
    )
    new_charges = lookup(
        records.filter(is_charge()),
        reports.filter("readable"),
        "object_name",
        "left_semi",
    )
    all_charges = old_charges.withColumn("is_new", F.lit(False)).unionByName(
        new_charges.drop("verdict").withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    row_delta = F.col("new_rows") - F.col("old_rows")
    per_charge = all_charges.groupBy(*_GROUP_KEYS, "fingerprint").agg(
        F.count_if(~is_new).alias("old_rows"),
        F.count_if(is_new).alias("new_rows"),
        total("effectivecost", ~is_new).alias("old_cost"),
        total("effectivecost", is_new).alias("new_cost"),
    )
    changes = per_charge.groupBy(*_GROUP_KEYS).agg(
        *(sum_counts_if(name).alias(name) for name in ("old_rows", "new_rows")),
        sum_counts_if(-row_delta, row_delta < 0).alias("rows_removed"),
        sum_counts_if(row_delta, row_delta > 0).alias("rows_added"),
        *(total(name).alias(name) for name in ("old_cost", "new_cost")),
    )

    def count_or_zero(name: str):
        return F.coalesce(name, F.lit(0))

    is_readable = F.col("readable")
    old_cost = zero_if_null("old_cost")
    new_cost = zero_if_null("new_cost")
    return reports.join(changes, "object_name", "left").select(
        *_GROUP_KEYS,
        "readable",
        count_or_zero("old_rows").alias("old_rows"),
        *(
            F.when(is_readable, count_or_zero(n)).alias(n)
            for n in ("new_rows", "rows_removed", "rows_added")
        ),
        old_cost.alias("old_cost"),
        F.when(is_readable, new_cost).alias("new_cost"),
        F.when(is_readable, difference(new_cost, old_cost)).alias("cost_change"),
    )
