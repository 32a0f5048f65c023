"""Compartment refresh dry runs and hierarchy reports."""

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators.hierarchy import HIERARCHY_COLUMNS
from spendmill.plans import compartments as job
from spendmill.reports import audits, listings, tree
from spendmill.sources.locations import open_location, create_scratch_warehouse
from spendmill.tables import COMPARTMENT_LISTINGS, COMPARTMENTS, COST_ROWS


def refresh_compartments(spark: SparkSession, path: str) -> DataFrame:
    """Apply the latest listing and return the updated compartment table.

    Listed compartments are upserted and missing ones are soft-deleted. Rows are never removed,
    because historical charges still need their paths.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COMPARTMENTS)
    df = job.refresh_compartments(
        warehouse, location.read(COMPARTMENT_LISTINGS), location.tenancy
    )
    return df.drop("times_deleted", "listed_at", "page", "pos")


def refresh_compartments_replay(spark: SparkSession, path: str) -> DataFrame:
    """Replay pending listings in order and return each compartment's state and deletion count.

    After an outage, this produces the same result as the missed refreshes would have, including
    compartments that were created and deleted during the outage.
    """
    location = open_location(spark, path)
    warehouse = create_scratch_warehouse(location, COMPARTMENTS)
    df = job.catch_up_compartments(
        warehouse, location.read(COMPARTMENT_LISTINGS), location.tenancy
    )
    id_columns = ["compartment_id", "parent_id", "name"]
    return df.select(
        *id_columns,
        "lifecycle_state",
        *HIERARCHY_COLUMNS,
        "last_refresh_ts",
        "times_deleted"
    )


def tree_report(spark: SparkSession, path: str) -> DataFrame:
    """Return every compartment with its level and path, in tree order."""
    location = open_location(spark, path)
    return tree.tree_report(location.read(COMPARTMENTS), location.tenancy.root_id)


def hierarchy_quality(spark: SparkSession, path: str) -> DataFrame:
    """Report compartment path coverage and hierarchy depth."""
    location = open_location(spark, path)
    return tree.hierarchy_quality(location.read(COMPARTMENTS), location.tenancy.root_id)


def compartment_ancestors(spark: SparkSession, path: str) -> DataFrame:
    """Return all compartment-ancestor pairs, for filtering by subtree."""
    location = open_location(spark, path)
    return tree.compartment_ancestors(
        location.read(COMPARTMENTS), location.tenancy.root_id
    )


def unreachable_compartments(spark: SparkSession, path: str) -> DataFrame:
    """Return compartments that have no path, with the missing parent or cycle responsible."""
    location = open_location(spark, path)
    return tree.unreachable_compartments(
        location.read(COMPARTMENTS), location.tenancy.root_id
    )


def compartment_listing_summary(spark: SparkSession, path: str) -> DataFrame:
    """Return each landed listing's size, to catch truncation before it causes soft deletes."""
    return listings.listing_summary(
        open_location(spark, path).read(COMPARTMENT_LISTINGS)
    )


def compartment_changes(spark: SparkSession, path: str) -> DataFrame:
    """Preview the changes that the next refresh would make to the compartment table."""
    location = open_location(spark, path)
    return listings.compartment_changes(
        location.read(COMPARTMENTS),
        location.read(COMPARTMENT_LISTINGS),
        location.tenancy.root_id,
    )


def path_change_cost_impact(spark: SparkSession, path: str) -> DataFrame:
    """Return the historical cost that the next refresh would reassign to a different path."""
    location = open_location(spark, path)
    tables = map(location.read, (COST_ROWS, COMPARTMENTS, COMPARTMENT_LISTINGS))
    return listings.path_change_cost_impact(*tables, location.tenancy.root_id)


def cost_of_deleted_compartments(spark: SparkSession, path: str) -> DataFrame:
    """Return the cost of deleted compartments, before and after their deletion."""
    location = open_location(spark, path)
    return audits.cost_of_deleted_compartments(
        location.read(COST_ROWS), location.read(COMPARTMENTS)
    )


def compartment_name_drift(spark: SparkSession, path: str) -> DataFrame:
    """Find compartment names on charges that differ from those in the compartment table."""
    location = open_location(spark, path)
    return audits.compartment_name_drift(
        location.read(COST_ROWS), location.read(COMPARTMENTS), location.tenancy.root_id
    )
