"""Approximate aggregations, forecasts and ML predictions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spendmill.models import cost_centers, estimates, forecast, usage_patterns
from spendmill.sources.locations import open_location
from spendmill.tables import COST_ROWS


def approx_active_resources(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the distinct count of charged resources per service by day, by month and overall."""
    return estimates.estimate_active_resources(
        open_location(spark, path).read(COST_ROWS)
    )


def approx_cost_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Return approximate percentiles of daily resource cost for each service."""
    return estimates.estimate_cost_percentiles(
        open_location(spark, path).read(COST_ROWS)
    )


def approx_heavy_compartments(spark: SparkSession, path: str) -> DataFrame:
    """Find heavy-hitter compartments, which account for at least 1% of a month's charges."""
    return estimates.find_heavy_hitter_compartments(
        open_location(spark, path).read(COST_ROWS)
    )


def forecast_service_cost(spark: SparkSession, path: str) -> DataFrame:
    """Backtest each service's cost forecast against its actual cost for the last 14 days."""
    location = open_location(spark, path)
    horizon_days = 14
    start_date = location.now.date() - timedelta(days=horizon_days)
    return forecast.forecast_service_cost(
        location.read(COST_ROWS), start_date, horizon_days
    )


def cluster_resource_usage(spark: SparkSession, path: str) -> DataFrame:
    """Group resources into four clusters by their day-of-week cost pattern."""
    return usage_patterns.cluster_resource_usage(
        open_location(spark, path).read(COST_ROWS)
    )


def predict_cost_center(spark: SparkSession, path: str) -> DataFrame:
    """Predict cost centers for untagged resources and for a holdout set of tagged resources."""
    return cost_centers.predict_cost_center(open_location(spark, path).read(COST_ROWS))
