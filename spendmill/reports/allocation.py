"""Cost allocation reports by compartment hierarchy and by tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import zero_if_null, safe_divide, sum_counts_if, total
from spendmill.functions.tags import cost_center, parse_tags
from spendmill.functions.times import charge_day, charge_month
from spendmill.operators.hierarchy import with_ancestors, with_top_level
from spendmill.operators.joins import lookup_group_totals, with_group_totals
from spendmill.sources.scratch import materialize

_PERIOD_KEYS = ["month", "billingcurrency"]


def subtree_cost_rollup(
    cost_rows: DataFrame, compartments: DataFrame, root_id: str
) -> DataFrame:
    """Return each reachable compartment's own monthly cost and the total for its subtree.

    The subtree total is the cost a compartment's owner is accountable for. Charges outside the
    hierarchy are excluded, even from the root's total.
    """
    ancestors = with_ancestors(compartments, root_id, ["compartment_id"])
    # Explode only the monthly totals by ancestor; they are partially aggregated before the shuffle.
    ancestor_costs = (
        _aggregate_monthly_cost(cost_rows)
        .join(ancestors, "compartment_id")
        .select("*", F.posexplode("ancestors").alias("distance", "ancestor"))
    )
    return ancestor_costs.groupBy(
        F.col("ancestor.compartment_id").alias("compartment_id"),
        *_PERIOD_KEYS,
        (F.col("hierarchy_level") - F.col("distance")).alias("hierarchy_level"),
    ).agg(
        total("cost", F.col("distance") == 0).alias("own_cost"),
        total("cost").alias("subtree_cost"),
    )


def top_level_showback(
    cost_rows: DataFrame, compartments: DataFrame, root_id: str
) -> DataFrame:
    """Return the monthly cost and share of each top-level compartment, including its descendants.

    Charges made directly to the root are attributed to the root. Cost outside the hierarchy has a
    null `top_id`, so each month's shares sum to 1.
    """
    top_level_lookup = with_top_level(compartments, root_id).select(
        "compartment_id",
        F.col("top.compartment_id").alias("top_id"),
        F.col("top.name").alias("top_name"),
    )
    top_level_costs = (
        _aggregate_monthly_cost(cost_rows)
        .join(top_level_lookup, "compartment_id", "left")
        .groupBy(*_PERIOD_KEYS, "top_id", "top_name")
        .agg(total("cost").alias("effective_cost"))
    )
    return (
        with_group_totals(top_level_costs, _PERIOD_KEYS, whole=F.sum("effective_cost"))
        .withColumn("share", safe_divide("effective_cost", "whole"))
        .drop("whole")
    )


def allocate_shared_cost(cost_rows: DataFrame) -> DataFrame:
    """Compute each compartment's direct cost and allocated shared cost for monthly chargeback.

    Charges missing a resource or a compartment, such as tax, credits and unused commitments, are
    shared. They are allocated within their month, sub-account and currency, in proportion to
    positive direct cost. If there is none, they stay on a null-compartment row to preserve totals.
    """
    pool_keys = ["month", "subaccountid", "billingcurrency"]
    owner = F.when(F.isnotnull("resourceid"), F.col("compartmentid")).alias(
        "compartmentid"
    )
    per_owner = cost_rows.withColumn("month", charge_month()).groupBy(*pool_keys, owner)
    costs = materialize(per_owner.agg(total("effectivecost").alias("cost")), "owners")

    is_shared = F.isnull("compartmentid")
    is_eligible = ~is_shared & (F.col("cost") > 0)
    totals = {"shared": total("cost", is_shared), "base": total("cost", is_eligible)}
    share = F.when(is_shared, 1.0).when(is_eligible, safe_divide("cost", "base"))
    return (
        lookup_group_totals(costs, pool_keys, **totals)
        .filter(~is_shared | (F.col("base") == 0))
        .select(
            *pool_keys,
            "compartmentid",
            zero_if_null(F.when(~is_shared, F.col("cost"))).alias("direct_cost"),
            F.coalesce(share * F.col("shared"), F.lit(0.0)).alias("allocated_cost"),
        )
    )


def cost_by_tag(cost_rows: DataFrame) -> DataFrame:
    """Return monthly cost and resource counts per tag key and value, for team and app allocation.

    A charge counts in full under each of its tags, so costs are only additive within one tag key.
    Tags are parsed untruncated, and only string values in a valid JSON object are included.
    """
    resource_costs = cost_rows.groupBy(
        charge_month().alias("month"), "billingcurrency", "resourceid", "tags"
    ).agg(F.sum("effectivecost").alias("cost"))
    return (
        resource_costs.filter(F.col("tags").isNotNull())
        .select("*", F.explode(parse_tags()).alias("tag_key", "tag_value"))
        .groupBy(*_PERIOD_KEYS, "tag_key", "tag_value")
        .agg(
            total("cost").alias("effective_cost"),
            F.count_distinct("resourceid").alias("resources"),
        )
    )


def untagged_cost(cost_rows: DataFrame) -> DataFrame:
    """Return each compartment's resource cost that has no cost center tag and can't be allocated.

    Charges without a resource, such as taxes, can't be tagged and are excluded. `malformed_rows`
    counts rows whose tags are non-null but not a valid JSON object.
    """
    keys = ["compartmentid", "billingcurrency"]
    resource_costs = (
        cost_rows.filter(F.col("resourceid").isNotNull())
        .groupBy(*keys, "resourceid", "tags")
        .agg(F.sum("effectivecost").alias("cost"), F.count("*").alias("rows"))
        .withColumn("parsed", parse_tags())
    )
    is_untagged = cost_center(F.col("parsed")).isNull()
    is_malformed = F.col("tags").isNotNull() & F.col("parsed").isNull()
    return resource_costs.groupBy(*keys).agg(
        total("cost").alias("effective_cost"),
        total("cost", is_untagged).alias("untagged_cost"),
        safe_divide(total("cost", is_untagged), total("cost")).alias("untagged_share"),
        F.count_distinct(F.when(is_untagged, F.col("resourceid"))).alias(
            "untagged_resources"
        ),
        sum_counts_if("rows", is_malformed).alias("malformed_rows"),
    )


def resource_compartment_history(cost_rows: DataFrame) -> DataFrame:
    """Return each resource's compartment intervals, numbered by date, to trace cost across moves.

    The last charge of each day determines the resource's compartment. Days without charges don't
    end an interval, and returning to an earlier compartment starts a new one.
    """
    daily_compartments = (
        cost_rows.withColumn("day", charge_day())
        .dropna(subset=["resourceid", "compartmentid", "day"])
        .groupBy("resourceid", "day")
        .agg(F.max(F.struct("chargeperiodstart", "compartmentid")).alias("last_charge"))
        .select("resourceid", "day", "last_charge.compartmentid")
    )
    window = Window.partitionBy("resourceid").orderBy("day")
    has_moved = ~F.col("compartmentid").eqNullSafe(F.lag("compartmentid").over(window))
    return (
        daily_compartments.withColumns(
            {"moved": has_moved, "is_last": F.lead("day").over(window).isNull()}
        )
        .withColumn("spell_no", F.count_if("moved").over(window).cast("int"))
        .groupBy("resourceid", "spell_no", "compartmentid")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("charged_days"),
            F.bool_or("is_last").alias("is_current"),
        )
    )


def _aggregate_monthly_cost(cost_rows: DataFrame) -> DataFrame:
    """Pre-aggregate cost by compartment, month and currency to avoid skew in later joins."""
    compartment = F.col("compartmentid").alias("compartment_id")
    return cost_rows.groupBy(
        compartment, charge_month().alias("month"), "billingcurrency"
    ).agg(F.sum("effectivecost").alias("cost"))
