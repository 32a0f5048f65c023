"""Structure and data quality reports for the stored compartment hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.operators.chains import PathAggregator, traverse_links
from spendmill.operators.hierarchy import (
    HIERARCHY_COLUMNS,
    parent_link,
    with_ancestors,
    with_levels,
    with_paths,
)
from spendmill.operators.joins import lookup, lookup_group_totals
from spendmill.operators.ordering import with_global_row_number
from spendmill.sources.scratch import materialize


def tree_report(compartments: DataFrame, root_id: str) -> DataFrame:
    """Return all compartments with their level and path, for manual inspection.

    `position` orders rows by level, path, name and id. Compartments unreachable from the root have
    a null level and path, and sort first so they stand out.
    """
    hierarchy = with_paths(
        compartments, root_id, keep=["tenancy_id", "lifecycle_state"]
    )
    order = [
        *map(F.asc_nulls_first, HIERARCHY_COLUMNS),
        F.asc_nulls_last("name"),
        "compartment_id",
    ]
    return with_global_row_number(hierarchy, order, "position").select(
        "position",
        "compartment_id",
        "parent_id",
        "tenancy_id",
        "name",
        *HIERARCHY_COLUMNS,
        "lifecycle_state"
    )


def hierarchy_quality(compartments: DataFrame, root_id: str) -> DataFrame:
    """Return one row with the compartment count, missing path count and maximum depth.

    `passed` means the hierarchy is ready for dashboards: it is non-empty and every row has a path.
    """
    return hierarchy_summary(with_levels(compartments, root_id))


def hierarchy_summary(hierarchy: DataFrame) -> DataFrame:
    """Compute `hierarchy_quality` from precomputed levels. A row with a level also has a path."""
    missing_count = F.count_if(F.isnull("hierarchy_level"))
    return hierarchy.agg(
        F.count("*").alias("total_compartments"),
        missing_count.alias("missing_path"),
        missing_count.alias("missing_level"),
        F.max("hierarchy_level").alias("max_depth"),
        ((F.count("*") > 0) & (missing_count == 0)).alias("passed"),
    )


def compartment_ancestors(compartments: DataFrame, root_id: str) -> DataFrame:
    """Build a closure table with one row per reachable compartment and ancestor.

    Ancestors include the compartment itself and the root. Joining the table to cost data lets a
    dashboard select a whole subtree by a single `ancestor_id`.
    """
    hierarchy = with_ancestors(compartments, root_id, ["compartment_id", "name"])
    return hierarchy.select(
        "*", F.posexplode("ancestors").alias("distance", "ancestor")
    ).select(
        "compartment_id",
        F.col("ancestor.compartment_id").alias("ancestor_id"),
        "distance",
        (F.col("hierarchy_level") - F.col("distance")).alias("ancestor_level"),
        F.col("ancestor.name").alias("ancestor_name"),
    )


def unreachable_compartments(compartments: DataFrame, root_id: str) -> DataFrame:
    """Return the compartments unreachable from the root, with the cause and the id to fix.

    `cut_id` identifies the row without a parent (NO_PARENT), the parent missing from the table
    (UNKNOWN_PARENT) or the minimum id in a cycle (ON_CYCLE, BELOW_CYCLE). `affected` counts the
    compartments with the same `cut_id`.
    """
    nodes = compartments.select("compartment_id", "parent_id")
    aggs = {
        "least_id": PathAggregator(F.col("compartment_id"), lambda ids: F.least(*ids))
    }
    traversals = traverse_links(
        nodes, "compartment_id", parent_link(root_id), aggs, around_cycles=True
    )
    unreachable = materialize(
        _find_missing_parents(traversals, root_id).unionByName(
            _find_cycles(traversals)
        ),
        "cut-off",
    )
    return lookup_group_totals(unreachable, ["cut_id"], affected=F.count("*"))


def _find_missing_parents(traversals: DataFrame, root_id: str) -> DataFrame:
    orphans = traversals.filter(
        F.isnull("onward") & (F.col("dangling") | (F.col("end") != root_id))
    )
    return orphans.select(
        "compartment_id",
        F.when(F.col("dangling"), "UNKNOWN_PARENT")
        .otherwise("NO_PARENT")
        .alias("cause"),
        F.col("end").alias("cut_id"),
    )


def _find_cycles(traversals: DataFrame) -> DataFrame:
    """Return the compartments on or below a cycle, with the cycle's minimum id.

    A non-terminating traversal points to a cycle member, whose own traversal stays in that cycle.
    """
    non_terminating = traversals.filter(F.col("onward").isNotNull())
    cycle_ids = non_terminating.selectExpr(
        "compartment_id AS onward", "least_id AS cut_id"
    )
    members = non_terminating.selectExpr(
        "onward AS compartment_id", "true AS is_member"
    ).distinct()
    cause = F.when(F.col("is_member"), "ON_CYCLE").otherwise("BELOW_CYCLE")
    return (
        lookup(non_terminating, cycle_ids, "onward", "inner")
        .join(members, "compartment_id", "left")
        .select("compartment_id", cause.alias("cause"), "cut_id")
    )
