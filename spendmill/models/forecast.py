"""Forecast daily usage cost per service."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import zero_if_null
from spendmill.functions.times import charge_day
from spendmill.sources.scratch import materialize

_HALF_LIFE_DAYS = 28
_LEVEL_DAYS = 14


def forecast_service_cost(
    cost_df: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    min_history_days: int = 28,
) -> DataFrame:
    """Return predicted and actual cost for `horizon_days` days from `start_date`.

    Only earlier days are used for training, and a service needs charges on at least
    `min_history_days` of them. The prediction is a seasonal baseline (the recency-weighted median
    per weekday) plus the median residual of the last two weeks. Medians make the forecast robust
    to spikes and monthly lump sums.
    """
    series_keys = ["servicename", "billingcurrency"]
    day = F.col("cost_day")
    cost = F.col("actual_cost").cast("double")
    age = F.datediff(F.lit(start_date), day)
    end_date = F.lit(start_date + timedelta(days=horizon_days - 1))
    is_past = age > 0

    daily_df = materialize(
        cost_df.filter(F.col("chargecategory") == "Usage")
        .dropna(subset=series_keys)
        .groupBy(*series_keys, charge_day().alias("cost_day"))
        .agg(F.sum("effectivecost").alias("cost")),
        "charged-days",
    )
    gap_filled_df = (
        daily_df.groupBy(*series_keys)
        .agg(F.count_if(is_past).alias("history"), F.min(day).alias("since"))
        .filter(F.col("history") >= min_history_days)
        .select(
            *series_keys, F.explode(F.sequence("since", end_date)).alias("cost_day")
        )
        .join(daily_df, [*series_keys, "cost_day"], "left")
        .select(*series_keys, day, zero_if_null("cost").alias("actual_cost"))
    )

    weight = F.floor(F.pow(2.0, 30 - age / _HALF_LIFE_DAYS)) + 1
    baseline = F.percentile(cost, 0.5, F.when(is_past, weight).otherwise(0))
    recent_residual = F.when(age.between(1, _LEVEL_DAYS), cost - F.col("pattern"))
    level_shift = F.median(recent_residual).over(Window.partitionBy(*series_keys))
    return (
        gap_filled_df.withColumn(
            "pattern", baseline.over(Window.partitionBy(*series_keys, F.weekday(day)))
        )
        .withColumn("predicted_cost", F.col("pattern") + level_shift)
        .filter(~is_past)
        .drop("pattern")
    )
