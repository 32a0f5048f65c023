"""Cost reports for dashboards, finance and allocation."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.reports import allocation, billing, spend
from spendmill.sources.locations import open_location
from spendmill.tables import COMPARTMENTS, COST_ROWS


def cost_by_day_and_service(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate cost by day, service, region, compartment path and charge type."""
    location = open_location(spark, path)
    return spend.cost_by_day_and_service(
        location.read(COST_ROWS), location.read(COMPARTMENTS), location.tenancy.root_id
    )


def monthly_cost_subtotals(spark: SparkSession, path: str) -> DataFrame:
    """Roll up monthly cost, with subtotals at each level from service category down to region."""
    return spend.monthly_cost_subtotals(open_location(spark, path).read(COST_ROWS))


def top_resources(spark: SparkSession, path: str) -> DataFrame:
    """Return the top 20 resources by cost for each month and currency."""
    return spend.top_resources(open_location(spark, path).read(COST_ROWS))


def month_over_month(spark: SparkSession, path: str) -> DataFrame:
    """Return the month-over-month cost change by compartment and service."""
    return spend.month_over_month(open_location(spark, path).read(COST_ROWS))


def cost_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return daily, month-to-date and rolling seven-day cost per compartment."""
    return spend.cost_trend(open_location(spark, path).read(COST_ROWS))


def cost_spikes(spark: SparkSession, path: str) -> DataFrame:
    """Find days when a resource cost more than three times its median over the prior four weeks."""
    return spend.cost_spikes(open_location(spark, path).read(COST_ROWS))


def billing_period_statement(spark: SparkSession, path: str) -> DataFrame:
    """Sum billed cost by account, billing period and charge category for invoice reconciliation."""
    return billing.billing_period_statement(open_location(spark, path).read(COST_ROWS))


def savings_against_list(spark: SparkSession, path: str) -> DataFrame:
    """Return savings from discounts and commitments relative to list price."""
    return billing.savings_against_list(open_location(spark, path).read(COST_ROWS))


def commitment_utilization(spark: SparkSession, path: str) -> DataFrame:
    """Return the paid, used and unused cost of each commitment by month."""
    return billing.commitment_utilization(open_location(spark, path).read(COST_ROWS))


def overage_cost(spark: SparkSession, path: str) -> DataFrame:
    """Return monthly overage cost and quantity per sub-account and SKU."""
    return billing.overage_cost(open_location(spark, path).read(COST_ROWS))


def unit_price_changes(spark: SparkSession, path: str) -> DataFrame:
    """Return the history of list price changes for each SKU, with the old and new prices."""
    return billing.unit_price_changes(open_location(spark, path).read(COST_ROWS))


def subtree_cost_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Return each compartment's monthly cost, both excluding and including its descendants."""
    location = open_location(spark, path)
    return allocation.subtree_cost_rollup(
        location.read(COST_ROWS), location.read(COMPARTMENTS), location.tenancy.root_id
    )


def top_level_showback(spark: SparkSession, path: str) -> DataFrame:
    """Return each top-level compartment's share of the monthly cost."""
    location = open_location(spark, path)
    return allocation.top_level_showback(
        location.read(COST_ROWS), location.read(COMPARTMENTS), location.tenancy.root_id
    )


def cost_by_tag(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate monthly cost by tag key and value."""
    return allocation.cost_by_tag(open_location(spark, path).read(COST_ROWS))


def untagged_cost(spark: SparkSession, path: str) -> DataFrame:
    """Return the resource cost that has no cost center tag, by compartment."""
    return allocation.untagged_cost(open_location(spark, path).read(COST_ROWS))


def resource_compartment_history(spark: SparkSession, path: str) -> DataFrame:
    """Return each resource's compartment history, with the start and end of each assignment."""
    return allocation.resource_compartment_history(
        open_location(spark, path).read(COST_ROWS)
    )


def allocate_shared_cost(spark: SparkSession, path: str) -> DataFrame:
    """Return monthly direct and allocated shared cost (taxes, credits, etc.) per compartment."""
    return allocation.allocate_shared_cost(open_location(spark, path).read(COST_ROWS))
