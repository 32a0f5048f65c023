"""Billing and pricing reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import (
    difference,
    parse_amount,
    safe_divide,
    total,
    reduce_precision,
)
from spendmill.functions.times import charge_day, charge_month

# Charge categories that are itemized on a billing statement.
CHARGE_CATEGORIES = ["Usage", "Purchase", "Tax", "Credit", "Adjustment"]


def billing_period_statement(cost_rows: DataFrame) -> DataFrame:
    """Return billed cost per account and billing period by category, for invoice reconciliation.

    `other_cost` covers unknown and null categories. `prior_period_cost` is the part of the total
    that was incurred before the period began and billed late.
    """
    category = F.col("chargecategory")
    is_other = category.isNull() | ~category.isin(CHARGE_CATEGORIES)
    is_late = charge_day() < F.col("billingperiodstart").cast("date")
    keys = ["billingaccountid", "subaccountid", "billingperiodstart", "billingcurrency"]
    return cost_rows.groupBy(*keys).agg(
        *(
            total("billedcost", category == name).alias(f"{name.lower()}_cost")
            for name in CHARGE_CATEGORIES
        ),
        total("billedcost", is_other).alias("other_cost"),
        total("billedcost").alias("total_cost"),
        total("billedcost", is_late).alias("prior_period_cost"),
    )


def savings_against_list(cost_rows: DataFrame) -> DataFrame:
    """Return discount and commitment savings against usage list prices, by month and service.

    Rows missing either amount would distort the rate, so they only count toward `incomplete_rows`.
    """
    is_complete = F.col("listcost").isNotNull() & F.col("effectivecost").isNotNull()
    list_cost = total("listcost", is_complete)
    effective_cost = total("effectivecost", is_complete)
    savings = difference(list_cost, effective_cost)
    return (
        cost_rows.filter(F.col("chargecategory") == "Usage")
        .groupBy(
            charge_month().alias("month"),
            "servicename",
            "pricingcategory",
            "billingcurrency",
        )
        .agg(
            list_cost.alias("list_cost"),
            effective_cost.alias("effective_cost"),
            savings.alias("savings"),
            safe_divide(savings, list_cost).alias("savings_rate"),
            F.count_if(~is_complete).alias("incomplete_rows"),
        )
    )


def commitment_utilization(cost_rows: DataFrame) -> DataFrame:
    """Return the purchased, used and unused cost per commitment and month.

    `utilization` is used / (used + unused). It excludes the purchase, which is billed up front
    rather than as the commitment is consumed.
    """
    is_used = F.col("chargesubcategory") == "Used Commitment"
    used = total("effectivecost", is_used)
    unused = total("effectivecost", F.col("chargesubcategory") == "Unused Commitment")
    return (
        cost_rows.filter(F.col("commitmentdiscountid").isNotNull())
        .groupBy(
            "commitmentdiscountid", charge_month().alias("month"), "billingcurrency"
        )
        .agg(
            total("billedcost", F.col("chargecategory") == "Purchase").alias(
                "purchased_cost"
            ),
            used.alias("used_cost"),
            unused.alias("unused_cost"),
            F.count_distinct(F.when(is_used, F.col("resourceid"))).alias("resources"),
            safe_divide(used, reduce_precision(used) + reduce_precision(unused)).alias(
                "utilization"
            ),
        )
    )


def overage_cost(cost_rows: DataFrame) -> DataFrame:
    """Aggregate the charges flagged as overage by month, sub-account and SKU.

    The raw table stores overage cost and quantity as strings. Each is summed where it parses as a
    number, and `unreadable_rows` counts the rows where either does not.
    """
    amounts = {
        "cost": parse_amount(F.trim("costoverage")),
        "quantity": parse_amount(F.trim("billedquantityoverage")),
    }
    return (
        cost_rows.filter(F.col("overageflag") == "Y")
        .withColumns(amounts)
        .groupBy(
            charge_month().alias("month"), "subaccountid", "skuid", "billingcurrency"
        )
        .agg(
            F.count("*").alias("overage_rows"),
            total("cost").alias("overage_cost"),
            total("quantity").alias("overage_quantity"),
            F.count_if(F.isnull("cost") | F.isnull("quantity")).alias(
                "unreadable_rows"
            ),
        )
    )


def unit_price_changes(cost_rows: DataFrame) -> DataFrame:
    """Find the days on which a SKU's maximum list price changed from its previous priced day.

    Only usage charges are included. The daily maximum keeps price tiers from appearing as changes.
    """
    series_keys = ["skuid", "billingcurrency"]
    daily_prices = (
        cost_rows.filter(F.col("chargecategory") == "Usage")
        .filter(F.col("skuid").isNotNull() & F.col("listunitprice").isNotNull())
        .groupBy(*series_keys, charge_day().alias("change_day"))
        .agg(F.max("listunitprice").alias("new_price"))
        .filter(F.col("change_day").isNotNull())
    )
    window = Window.partitionBy(*series_keys).orderBy("change_day")
    return (
        daily_prices.select(
            *series_keys,
            "change_day",
            F.lag("change_day").over(window).alias("previous_day"),
            F.lag("new_price").over(window).alias("old_price"),
            "new_price",
        )
        .filter(F.col("old_price") != F.col("new_price"))
        .withColumn(
            "change_ratio",
            safe_divide(difference("new_price", "old_price"), "old_price"),
        )
    )
