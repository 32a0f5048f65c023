"""Spend aggregations for the cost dashboards."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import difference, safe_divide, total, reduce_precision
from spendmill.functions.times import charge_day, charge_month
from spendmill.operators.hierarchy import build_compartment_paths
from spendmill.operators.joins import (
    null_safe_join,
    lookup,
    measure_bytes,
    split_by_candidate_keys,
)
from spendmill.sources.scratch import materialize

_RESOURCE_MONTH_KEYS = ["month", "billingcurrency", "resourceid"]


def cost_by_day_and_service(
    cost_rows: DataFrame, compartments: DataFrame, root_id: str
) -> DataFrame:
    """Aggregate cost and distinct resources by day, service, region, path and charge category.

    This is the main dashboard dataset. Compartments with the same path are grouped together. Cost
    outside the hierarchy gets a null path, so the totals match the raw table.
    """
    # Paths can be long, so group by their hash and join them back after the aggregation.
    path_hash = F.unhex(F.md5("compartmentpath"))
    paths = build_compartment_paths(compartments, root_id).withColumn(
        "path_id", path_hash
    )
    join = partial(lookup, n_bytes=measure_bytes(paths))
    charges = join(cost_rows, paths.drop("compartmentpath"), "compartmentid")
    group_keys = [
        "servicename",
        "region",
        "path_id",
        "chargecategory",
        "billingcurrency",
    ]
    totals = charges.groupBy(charge_day().alias("cost_day"), *group_keys).agg(
        total("effectivecost").alias("effective_cost"),
        total("billedcost").alias("billed_cost"),
        total("listcost").alias("list_cost"),
        F.count_distinct("resourceid").alias("resources"),
    )
    joined = join(
        totals, paths.drop("compartmentid").distinct(), "path_id", skewed_like=charges
    )
    return joined.select(
        *(name.replace("path_id", "compartmentpath") for name in totals.columns)
    )


def monthly_cost_subtotals(cost_rows: DataFrame) -> DataFrame:
    """Roll up monthly cost at `depth` 0 (total), 1 (service category), 2 (service) and 3 (region).

    Rolled-up columns are null; `depth` distinguishes a subtotal from an actual null value.
    """
    keys = ["month", "billingcurrency"]
    dimensions = ["servicecategory", "servicename", "region"]
    # Grouping sets duplicate every input row once per depth, so pre-aggregate by resource.
    per_resource = (
        cost_rows.withColumn("month", charge_month())
        .groupBy(*keys, *dimensions, "resourceid")
        .agg(
            F.sum("effectivecost").alias("effective"),
            F.sum("billedcost").alias("billed"),
        )
    )
    grouping_sets = [
        [*keys, *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    subtotals = per_resource.groupingSets(grouping_sets, *keys, *dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        total("effective").alias("effective_cost"),
        total("billed").alias("billed_cost"),
        F.count_distinct("resourceid").alias("resources"),
    )
    return subtotals.select(
        *keys, "depth", *dimensions, "effective_cost", "billed_cost", "resources"
    )


def top_resources(cost_rows: DataFrame, count: int = 20) -> DataFrame:
    """Return the top `count` resources by cost per month and currency, breaking ties by lowest id.

    The name and compartment come from the resource's latest charge of the month.
    """
    top_n = materialize(rank_resources_by_cost(cost_rows, count), "dearest")
    # Finding the latest charge requires a sort, so prefilter to the top resources' charges.
    charges, _ = split_by_candidate_keys(
        cost_rows.withColumn("month", charge_month()), top_n, _RESOURCE_MONTH_KEYS
    )
    last_charge = F.max(F.struct("chargeperiodstart", "resourcename", "compartmentid"))
    latest_charges = charges.groupBy(*_RESOURCE_MONTH_KEYS).agg(
        last_charge.alias("latest")
    )
    return null_safe_join(top_n, latest_charges, _RESOURCE_MONTH_KEYS, "inner").select(
        *top_n.columns, "latest.resourcename", "latest.compartmentid"
    )


def rank_resources_by_cost(cost_rows: DataFrame, count: int) -> DataFrame:
    """Return the `top_resources` ranking without the name and compartment columns."""
    per_resource = (
        cost_rows.withColumn("month", charge_month())
        .dropna(subset=["month", "resourceid"])
        .groupBy(*_RESOURCE_MONTH_KEYS)
        .agg(total("effectivecost").alias("effective_cost"))
    )
    # Spark applies the limit in every task before the shuffle, so no task sorts a whole month.
    window = Window.partitionBy("month", "billingcurrency")
    position = F.row_number().over(
        window.orderBy(F.desc("effective_cost"), "resourceid")
    )
    ranked = per_resource.select(
        *_RESOURCE_MONTH_KEYS, position.alias("position"), "effective_cost"
    )
    return ranked.filter(F.col("position") <= count)


def month_over_month(cost_rows: DataFrame) -> DataFrame:
    """Compare monthly cost per compartment and service with the previous month.

    Cost missing from either month is treated as 0. The table's first month has no baseline and is
    excluded.
    """
    series_keys = ["compartmentid", "servicename", "billingcurrency"]
    monthly = materialize(
        cost_rows.groupBy(*series_keys, charge_month().alias("month")).agg(
            F.sum("effectivecost").alias("cost")
        ),
        "monthly",
    )
    first_month, last_month = monthly.agg(F.min("month"), F.max("month")).first()
    # Emit each total twice: for its own month, and as the next month's previous cost.
    comparison = (
        monthly.withColumn("months_ago", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("month", F.add_months("month", "months_ago"))
        .filter(
            (F.col("month") > F.lit(first_month))
            & (F.col("month") <= F.lit(last_month))
        )
        .groupBy(*series_keys, "month")
        .agg(
            total("cost", F.col("months_ago") == 0).alias("effective_cost"),
            total("cost", F.col("months_ago") == 1).alias("previous_cost"),
        )
    )
    return comparison.withColumn(
        "cost_change", difference("effective_cost", "previous_cost")
    ).withColumn("change_ratio", safe_divide("cost_change", F.abs("previous_cost")))


def cost_trend(cost_rows: DataFrame) -> DataFrame:
    """Return daily cost per compartment with month-to-date and trailing seven-calendar-day totals.

    Days without charges produce no row and don't contribute to the totals.
    """
    series_keys = ["compartmentid", "billingcurrency"]
    mtd_window = Window.partitionBy(*series_keys, F.trunc("cost_day", "month")).orderBy(
        "cost_day"
    )
    week_window = (
        Window.partitionBy(*series_keys)
        .orderBy(F.unix_date("cost_day"))
        .rangeBetween(-6, 0)
    )
    # Apply the seven-day window first so the month-to-date window can reuse its shuffle.
    return (
        _aggregate_daily_cost(cost_rows, series_keys)
        .withColumn("trailing_7_days", F.sum("effective_cost").over(week_window))
        .withColumn("month_to_date", F.sum("effective_cost").over(mtd_window))
        .select(
            *series_keys,
            "cost_day",
            "effective_cost",
            "month_to_date",
            "trailing_7_days"
        )
    )


def cost_spikes(
    cost_rows: DataFrame,
    factor: int = 3,
    lookback_days: int = 28,
    min_history_days: int = 7,
) -> DataFrame:
    """Return the days on which a resource's usage cost exceeded `factor` times its baseline.

    The baseline is the lower median cost of the days with charges in the previous `lookback_days`.
    """
    series_keys = ["resourceid", "billingcurrency"]
    usage = cost_rows.filter(
        (F.col("chargecategory") == "Usage") & F.col("resourceid").isNotNull()
    )
    window = Window.partitionBy(*series_keys).orderBy(F.unix_date("cost_day"))
    history = F.collect_list("effective_cost").over(
        window.rangeBetween(-lookback_days, -1)
    )
    history_days = F.size("history")
    median_cost = F.get(F.sort_array("history"), F.shiftright(history_days - 1, 1))
    return (
        _aggregate_daily_cost(usage, series_keys)
        .withColumn("history", history)
        .withColumns({"usual_cost": median_cost, "history_days": history_days})
        .filter((F.col("history_days") >= min_history_days) & (F.col("usual_cost") > 0))
        .filter(F.col("effective_cost") > reduce_precision("usual_cost") * factor)
        .drop("history")
    )


def _aggregate_daily_cost(cost_rows: DataFrame, series_keys: list[str]) -> DataFrame:
    """Aggregate to one row per series and charge day, which bounds window partition sizes."""
    return (
        cost_rows.groupBy(*series_keys, charge_day().alias("cost_day"))
        .agg(total("effectivecost").alias("effective_cost"))
        .filter(F.col("cost_day").isNotNull())
    )
