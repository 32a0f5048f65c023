"""Data quality checks for table completeness and cross-table consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import safe_divide, sum_counts_if, total
from spendmill.functions.times import charge_day
from spendmill.operators.daily import DAILY_SUMS, group_by_daily_keys
from spendmill.operators.hierarchy import with_levels
from spendmill.settings import SCHEDULE


def table_counts(
    cost_rows: DataFrame,
    ledger: DataFrame,
    failures: DataFrame,
    scheduled_jobs: DataFrame,
    snapshot: DataFrame,
) -> DataFrame:
    """Return one row with each table's row count and whether all three recurring jobs are enabled.

    `failed_files` counts failed attempts, so a file that failed twice counts twice.
    """

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    enabled_jobs = scheduled_jobs.filter(
        F.col("job_name").isin(*SCHEDULE) & F.col("enabled")
    )
    return cost_rows.agg(F.count("*").alias("target_rows")).withColumns(
        {
            "logged_files": count_rows(ledger),
            "failed_files": count_rows(failures),
            "daily_rows": count_rows(snapshot),
            "jobs_enabled": count_rows(enabled_jobs) == len(SCHEDULE),
        }
    )


def raw_table_layout(cost_rows: DataFrame) -> DataFrame:
    """Return control totals and data file counts per charge month of a stored raw table."""
    charges = cost_rows.withColumns({"day": charge_day(), "file": F.input_file_name()})
    return charges.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("charge_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        total("effectivecost").alias("effective_cost"),
        total("billedcost").alias("billed_cost"),
        F.count_distinct("file").alias("data_files"),
    )


def cost_crosscheck(cost_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the total effective cost of the raw table and the snapshot, rounded to cents.

    Totals span all currencies. They differ if the snapshot is stale or has lost or duplicated rows.
    """

    def compute_grand_total(source: str, df: DataFrame, amount_col: str) -> DataFrame:
        rounded_total = F.round(F.sum(amount_col), 2).cast("decimal(38,2)")
        return df.select(
            F.lit(source).alias("source"), rounded_total.alias("total_effective_cost")
        )

    return compute_grand_total("RAW_TABLE", cost_rows, "effectivecost").unionByName(
        compute_grand_total("MV", snapshot, "daily_effectivecost")
    )


def daily_cost_reconciliation(cost_rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Reconcile the snapshot's five sums with the raw table per day and currency.

    Each gap is raw minus snapshot. Use this to find the affected days when grand totals differ.
    """
    raw = cost_rows.withColumn("cost_day", charge_day())
    combined = raw.select(
        "cost_day", "billingcurrency", *DAILY_SUMS.values()
    ).unionByName(
        snapshot.select("cost_day", "billingcurrency", *DAILY_SUMS),
        allowMissingColumns=True,
    )
    diffs = {
        f"{raw_col}_gap": total(F.coalesce(raw_col, -F.col(snapshot_col)))
        for snapshot_col, raw_col in DAILY_SUMS.items()
    }
    return (
        combined.groupBy("cost_day", "billingcurrency")
        .agg(
            total("effectivecost").alias("effective_cost"),
            *(diff.alias(name) for name, diff in diffs.items()),
        )
        .withColumn("agrees", F.forall(F.array(*diffs), lambda diff: diff == 0))
    )


def uncovered_cost_rows(cost_rows: DataFrame, compartments: DataFrame) -> DataFrame:
    """One row: how many charges name an unknown compartment, none at all, or a known one.

    `uncovered_rows` should be near 0. If it grows, the compartment refresh is behind or can't see a
    part of the tree.
    """
    per_id = _with_known_compartment_flag(
        cost_rows.groupBy("compartmentid").count(), compartments
    )
    return per_id.agg(
        sum_counts_if("count", ~F.col("is_covered")).alias("uncovered_rows"),
        F.count_if(~F.col("is_covered")).alias("uncovered_ids"),
        sum_counts_if("count", F.col("is_covered").isNull()).alias("rows_without_id"),
        sum_counts_if("count", F.col("is_covered")).alias("covered_rows"),
    )


def count_unattributed_rows(cost_rows: DataFrame, compartments: DataFrame) -> DataFrame:
    """Return one row counting all charges (`checked`) and the unattributed ones (`bad`).

    A charge is unattributed if it has no charge day or its compartment id is unknown.
    """
    counts = cost_rows.groupBy(
        "compartmentid", charge_day().isNull().alias("undated")
    ).count()
    is_unattributed = F.col("undated") | ~F.col("is_covered")
    return _with_known_compartment_flag(counts, compartments).agg(
        sum_counts_if("count").alias("checked"),
        sum_counts_if("count", is_unattributed).alias("bad"),
    )


def daily_cost_missing_path(
    cost_rows: DataFrame, compartments: DataFrame, root_id: str
) -> DataFrame:
    """Return snapshot row counts and cost by `path_status`: OK, or why the path is missing.

    The compartment id is null (NO_ID), unknown (UNKNOWN_ID), or stored but disconnected from the
    root (UNREACHABLE). Dashboards that filter by path exclude all three.
    """
    per_id = (
        group_by_daily_keys(cost_rows)
        .agg(F.sum("effectivecost").alias("cost"))
        .groupBy("compartmentid", "billingcurrency")
        .agg(F.count("*").alias("rows"), F.sum("cost").alias("cost"))
    )
    levels = with_levels(compartments, root_id)
    status = (
        F.when(F.col("compartmentid").isNull(), "NO_ID")
        .when(F.col("compartment_id").isNull(), "UNKNOWN_ID")
        .when(F.col("hierarchy_level").isNull(), "UNREACHABLE")
        .otherwise("OK")
    )
    return (
        per_id.join(levels, F.col("compartmentid") == F.col("compartment_id"), "left")
        .groupBy(status.alias("path_status"), "billingcurrency")
        .agg(F.sum("rows").alias("daily_rows"), total("cost").alias("effective_cost"))
    )


def load_quality(
    cost_rows: DataFrame,
    compartments: DataFrame,
    keys: Sequence[str] = ("billingaccountid",),
) -> DataFrame:
    """Report row counts, date range, unparsed values and compartment coverage, grouped by `keys`.

    Misaligned columns show up as invalid start times and null amounts, because the load stores
    null for values it can't cast. `coverage` is the fraction of rows with an id whose id is known.
    """
    period_start = F.col("chargeperiodstart")
    error_checks = {
        "null_start_rows": period_start.isNull(),
        "bad_start_rows": period_start.isNotNull() & F.isnull("day"),
        "null_effective_rows": F.isnull("effectivecost"),
        "null_billed_rows": F.isnull("billedcost"),
        "null_period_rows": F.isnull("billingperiodstart")
        | F.isnull("billingperiodend"),
    }
    error_counts = [
        F.count_if(is_invalid).alias(name) for name, is_invalid in error_checks.items()
    ]
    counts = (
        cost_rows.withColumn("day", charge_day())
        .groupBy(*keys, "compartmentid", "day")
        .agg(F.count("*").alias("rows"), *error_counts)
    )
    is_covered = F.col("is_covered")
    return (
        _with_known_compartment_flag(counts, compartments)
        .groupBy(*keys)
        .agg(
            sum_counts_if("rows").alias("total_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("days_present"),
            *(sum_counts_if(name).alias(name) for name in error_checks),
            safe_divide(
                sum_counts_if("rows", is_covered),
                sum_counts_if("rows", is_covered.isNotNull()),
            ).alias("coverage"),
        )
    )


def _with_known_compartment_flag(
    counts: DataFrame, compartments: DataFrame
) -> DataFrame:
    """Add `is_covered`: whether the id matches a compartment in any state; null for a null id."""
    known_ids = compartments.select("compartment_id")
    joined = counts.join(
        known_ids, F.col("compartmentid") == F.col("compartment_id"), "left"
    )
    is_covered = F.when(
        F.col("compartmentid").isNotNull(), F.col("compartment_id").isNotNull()
    )
    return joined.withColumn("is_covered", is_covered)
