"""Dashboard metrics computed from mergeable sketches whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.functions.times import charge_day, charge_month
from spendmill.operators.joins import with_group_totals

# 2^14 registers per sketch: a standard error of 0.8 percent in 8 KB.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_resources(cost_df: DataFrame) -> DataFrame:
    """Estimate distinct resource counts per service by day, by month and overall.

    HyperLogLog sketches are built once at the daily grain and merged for the coarser grains.
    """
    # Hash IDs first because the sketch ignores empty strings.
    daily_sketches = (
        _dated_resource_charges(cost_df)
        .groupBy("servicename", "day")
        .agg(
            F.hll_sketch_agg(F.xxhash64("resourceid"), _SKETCH_BITS).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    period_starts = {
        "DAY": F.col("day"),
        "MONTH": F.trunc("day", "month"),
        "ALL": F.lit(None),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("servicename", "grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("resources"),
            F.sum("rows").alias("charge_rows"),
        )
    )


def estimate_cost_percentiles(cost_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily resource cost for each service and currency."""
    keys = ["servicename", "billingcurrency"]
    quantiles = F.percentile_approx(
        "cost", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _dated_resource_charges(cost_df)
        .groupBy(*keys, "resourceid", "day")
        .agg(total("effectivecost").cast("double").alias("cost"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("resource_days"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitter_compartments(
    cost_df: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return compartments that account for at least `min_percent` of a month's charge rows.

    Partial counts per compartment are as small as a frequency sketch would be and need no second
    scan to verify candidates, so `estimated_rows` is exact.
    """
    counts = (
        cost_df.filter(F.col("compartmentid").isNotNull())
        .groupBy(charge_month().alias("month"), "compartmentid")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("month").isNotNull())
    )
    totals_df = with_group_totals(counts, ["month"], month_rows=F.sum("estimated_rows"))
    return totals_df.filter(
        F.col("estimated_rows") * 100 >= F.col("month_rows") * min_percent
    )


def _dated_resource_charges(cost_df: DataFrame) -> DataFrame:
    dated_df = cost_df.withColumn("day", charge_day())
    return dated_df.filter(F.col("resourceid").isNotNull() & F.col("day").isNotNull())
