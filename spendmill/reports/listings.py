"""Reports on landed compartment listings and the impact of refreshing from the latest one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.amounts import total
from spendmill.functions.times import moment
from spendmill.operators.hierarchy import with_paths
from spendmill.operators.listings import (
    ACTIVE,
    DELETED,
    ROOT_VALUES,
    is_live,
    deduplicate_live_items,
    get_latest_listing_time,
)
from spendmill.sources.parquet import single_row_df
from spendmill.sources.scratch import materialize

_NODE_COLUMNS = ["compartment_id", "parent_id", "name"]


def listing_summary(listings: DataFrame) -> DataFrame:
    """Summarize each landed listing's pages and the items a refresh would count, keep or skip.

    A listing with fewer `pages` or live items than the previous one was probably truncated, and
    applying it would mark all missing compartments as deleted. Page numbers are not contiguous, so
    `last_page` can't be used to detect this.
    """
    per_id = listings.groupBy("listed_at", "page", "compartment_id").agg(
        F.count("*").alias("items"),
        F.count_if(is_live()).alias("live"),
        F.count_if(~F.col("lifecycle_state").eqNullSafe(ACTIVE)).alias("inactive"),
    )
    live_id = F.when(F.col("live") > 0, F.col("compartment_id"))
    per_listing = per_id.groupBy("listed_at").agg(
        F.count_distinct("page").alias("pages"),
        F.max("page").alias("last_page"),
        F.sum("items").alias("items"),
        F.sum("inactive").alias("inactive_items"),
        F.sum(F.col("items") - F.col("inactive") - F.col("live")).alias(
            "inaccessible_items"
        ),
        F.sum("live").alias("live_items"),
        F.count_distinct(live_id).alias("live_compartments"),
    )
    window = Window.orderBy("listed_at")
    changes = {
        f"{n}_change": F.col(n) - F.lag(n).over(window) for n in ("pages", "live_items")
    }
    return per_listing.withColumns(changes)


def compartment_changes(
    compartments: DataFrame, listings: DataFrame, root_id: str
) -> DataFrame:
    """Preview the next refresh, returning one row per compartment that it would change.

    `change` is the first of DELETED, NEW, REVIVED, MOVED and RENAMED that applies. Rows include the
    stored and listed parent and name. The root is excluded because every refresh rewrites it.
    """
    listed_at = moment(get_latest_listing_time(listings))
    items = deduplicate_live_items(
        listings.filter(F.col("listed_at") == listed_at), root_id
    )
    new_compartments = items.select(
        "compartment_id", F.struct("parent_id", "name").alias("new")
    )
    old_compartments = compartments.filter(F.col("compartment_id") != root_id).select(
        "compartment_id",
        F.struct("parent_id", "name", "lifecycle_state", "last_refresh_ts").alias(
            "old"
        ),
    )

    def has_changed(field: str) -> Column:
        return ~F.col(f"old.{field}").eqNullSafe(F.col(f"new.{field}"))

    was_deleted = F.col("old.lifecycle_state") == DELETED
    can_soft_delete = ~was_deleted & (F.col("old.last_refresh_ts") < listed_at)
    change = (
        F.when(F.isnull("new"), F.when(can_soft_delete, DELETED))
        .when(F.isnull("old"), "NEW")
        .when(was_deleted, "REVIVED")
        .when(has_changed("parent_id"), "MOVED")
        .when(has_changed("name"), "RENAMED")
    )
    value_columns = [
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for field in ("parent_id", "name")
        for side in ("old", "new")
    ]
    return (
        old_compartments.join(new_compartments, "compartment_id", "full")
        .select("compartment_id", change.alias("change"), *value_columns)
        .filter(F.col("change").isNotNull())
    )


def path_change_cost_impact(
    cost_rows: DataFrame, compartments: DataFrame, listings: DataFrame, root_id: str
) -> DataFrame:
    """Return the historical cost that would move to a new path if the latest listing were applied.

    The daily snapshot uses current paths for all days, so renaming or moving a compartment restates
    the history of its whole subtree. This report previews the size of that restatement.
    """
    keys = ["compartmentid", "billingcurrency"]
    return (
        cost_rows.groupBy(*keys)
        .agg(
            F.count("*").alias("charge_rows"),
            total("effectivecost").alias("effective_cost"),
        )
        .join(_find_changed_paths(compartments, listings, root_id), "compartmentid")
        .select(*keys, "old_path", "new_path", "charge_rows", "effective_cost")
    )


def _find_changed_paths(
    compartments: DataFrame, listings: DataFrame, root_id: str
) -> DataFrame:
    """Traverse the stored and refreshed hierarchies together and return IDs whose path differs."""
    latest_listing = listings.filter(
        F.col("listed_at") == moment(get_latest_listing_time(listings))
    )
    root = single_row_df(listings.sparkSession).select(
        *map(F.lit, (root_id, None, ROOT_VALUES["name"]))
    )
    items = (
        deduplicate_live_items(latest_listing, root_id)
        .select(*_NODE_COLUMNS)
        .union(root)
    )
    upserted = (
        compartments.select(*_NODE_COLUMNS)
        .join(items, "compartment_id", "left_anti")
        .union(items)
    )

    old_tree = compartments.withColumn("is_new", F.lit(False))
    new_tree = materialize(upserted, "upserted").withColumn("is_new", F.lit(True))
    trees = old_tree.unionByName(new_tree, allowMissingColumns=True)
    old_path = F.max(F.when(~F.col("is_new"), F.col("hierarchy_path")))
    new_path = F.max(F.when(F.col("is_new"), F.col("hierarchy_path")))
    return (
        with_paths(trees, root_id, within=["is_new"])
        .groupBy(F.col("compartment_id").alias("compartmentid"))
        .agg(
            old_path.alias("old_path"), F.coalesce(new_path, old_path).alias("new_path")
        )
        .filter(~F.col("old_path").eqNullSafe(F.col("new_path")))
    )
