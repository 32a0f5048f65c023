"""Update the compartment table from listings of the account hierarchy."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.functions.times import moment
from spendmill.operators.hierarchy import (
    HIERARCHY_COLUMNS,
    with_last_known_hierarchy,
    with_hierarchy,
)
from spendmill.settings import Tenancy
from spendmill.sources.parquet import single_row_df
from spendmill.sources.scratch import materialize
from spendmill.tables import COMPARTMENTS

ACTIVE = "ACTIVE"
DELETED = "DELETED"

# Every refresh writes this root row, overriding any listing item with the root ID.
ROOT_VALUES = {
    "name": "TENANCY_ROOT",
    "description": "Root tenancy node",
    "lifecycle_state": ACTIVE,
    "inactive_status": 0,
    "is_accessible": 1,
}

_FETCH_ORDER = ["listed_at", "page", "pos"]


def is_live() -> Column:
    """Return a predicate for listing items that are active and accessible."""
    return (F.col("lifecycle_state") == ACTIVE) & (F.col("is_accessible") == 1)


def count_listing_items(listings: DataFrame) -> DataFrame:
    """Count the live `items` for each `listed_at`, including duplicates."""
    return listings.groupBy("listed_at").agg(F.count_if(is_live()).alias("items"))


def get_latest_listing_time(listings: DataFrame) -> datetime | None:
    return listings.agg(F.max("listed_at")).first()[0]


def deduplicate_live_items(listings: DataFrame, root_id: str) -> DataFrame:
    """Return the last fetched live item per compartment and listing, excluding the root."""
    return _get_last_fetched(
        _filter_live_items(listings, root_id), ["compartment_id", "listed_at"]
    )


def apply_listings(
    existing: DataFrame,
    listings: DataFrame,
    listing_times: Sequence[datetime],
    tenancy: Tenancy,
    has_paths: bool = False,
) -> DataFrame:
    """Return the table after one refresh per listing in `listing_times`, ordered oldest first.

    A refresh upserts the deduplicated live items and the root, soft-deletes rows missing from the
    listing, and derives levels and paths. Rows that become unreachable keep their last known path,
    which is derived from the existing table unless it already `has_paths`.

    All refreshes are computed together. Step 0 is the existing table and step n is the nth listing.
    Each step in which a compartment appears creates a version that is valid until the next version.
    For example, an existing compartment listed only in step 3 has one version for steps 0 to 2,
    deleted in step 1, and a live version from step 3 on.
    """
    timeline = F.array(*map(moment, listing_times))
    is_selected = F.col("listed_at").isin(*map(moment, listing_times))
    items = _union_by_name(
        deduplicate_live_items(listings.filter(is_selected), tenancy.root_id),
        _build_root_items(existing.sparkSession, tenancy, timeline),
    )
    versions = _union_by_name(
        existing.withColumn("step", F.lit(0)),
        _to_compartment_rows(items, tenancy).withColumn(
            "step", F.array_position(timeline, F.col("listed_at"))
        ),
    )
    versions = materialize(
        _with_validity_ranges(versions, timeline, len(listing_times)), "versions"
    )
    current = _apply_soft_deletes(
        versions.filter(F.col("last_step") == len(listing_times))
    )
    trees = versions.withColumn("tree_no", F.explode(F.sequence("step", "last_step")))
    return _resolve_hierarchy(current, trees, tenancy, has_paths)


def upsert_items(
    existing: DataFrame, items: DataFrame, tenancy: Tenancy, has_paths: bool = False
) -> DataFrame:
    """Upsert possibly out-of-order listing items, keeping the last fetched row per compartment.

    Nothing is soft-deleted, since the items may be only part of a listing.
    """
    candidates = _union_by_name(
        existing,
        _to_compartment_rows(_filter_live_items(items, tenancy.root_id), tenancy),
    )
    latest = _get_last_fetched(candidates.drop(*HIERARCHY_COLUMNS), ["compartment_id"])
    existing_hierarchy = existing.select("compartment_id", *HIERARCHY_COLUMNS)
    merged = materialize(
        latest.join(existing_hierarchy, "compartment_id", "left"), "merged"
    )
    trees = _union_by_name(
        existing.withColumn("tree_no", F.lit(0)), merged.withColumn("tree_no", F.lit(1))
    )
    return _resolve_hierarchy(merged, trees, tenancy, has_paths)


def upsert_root(existing: DataFrame, tenancy: Tenancy, now: datetime) -> DataFrame:
    """Upsert the root row and derive paths. Used to refresh before any listing has landed."""
    root = _to_compartment_rows(
        _build_root_items(existing.sparkSession, tenancy, F.array(moment(now))), tenancy
    )
    non_root = existing.filter(F.col("compartment_id") != tenancy.root_id)
    return with_hierarchy(
        _union_by_name(non_root, root.drop("listed_at")), tenancy.root_id
    )


def _resolve_hierarchy(
    df: DataFrame, trees: DataFrame, tenancy: Tenancy, has_paths: bool
) -> DataFrame:
    """Derive levels and paths, skipping tree 0 (the existing table) if it already has paths."""
    unresolved = trees.filter(F.col("tree_no") > 0) if has_paths else trees
    return with_last_known_hierarchy(df, unresolved, tenancy.root_id).select(
        *COMPARTMENTS.columns
    )


def _with_validity_ranges(
    versions: DataFrame, timeline: Column, num_steps: int
) -> DataFrame:
    """Add the `last_step` each version is valid for, and `deleted_at` if deleted in that range."""
    window = Window.partitionBy("compartment_id")
    last_step = F.lead("step", default=num_steps + 1).over(window.orderBy("step")) - 1
    last_refresh_step = F.size(
        F.filter(timeline, lambda ts: ts <= F.col("last_refresh_ts"))
    )
    # Never delete a row whose state is null or whose refresh timestamp is later than the listing.
    should_delete = (F.col("lifecycle_state") != DELETED) & (
        last_refresh_step < F.col("last_step")
    )
    prior_deletions = F.coalesce(F.max("times_deleted").over(window), F.lit(0))
    total_deletions = prior_deletions + F.count("deleted_at").over(window)
    existing_hierarchy = {name: F.max(name).over(window) for name in HIERARCHY_COLUMNS}
    return (
        versions.withColumn("last_step", last_step)
        .withColumn(
            "deleted_at", F.when(should_delete, F.get(timeline, last_refresh_step))
        )
        .withColumns(
            {"times_deleted": total_deletions.cast("int"), **existing_hierarchy}
        )
    )


def _apply_soft_deletes(versions: DataFrame) -> DataFrame:
    """Soft-delete versions with a `deleted_at`. Items from older listings cannot restore them."""
    tombstone_values = {
        "lifecycle_state": F.lit(DELETED),
        "last_refresh_ts": F.col("deleted_at"),
        "listed_at": F.col("deleted_at"),
        "page": F.lit(None),
        "pos": F.lit(None),
    }
    is_deleted = F.col("deleted_at").isNotNull()
    return versions.withColumns(
        {
            name: F.when(is_deleted, value).otherwise(F.col(name))
            for name, value in tombstone_values.items()
        }
    )


def _filter_live_items(listings: DataFrame, root_id: str) -> DataFrame:
    return listings.filter(is_live() & (F.col("compartment_id") != root_id))


def _get_last_fetched(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = F.max_by(values, F.struct(*_FETCH_ORDER))
    return df.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def _build_root_items(
    spark: SparkSession, tenancy: Tenancy, timeline: Column
) -> DataFrame:
    values = {name: F.lit(value) for name, value in ROOT_VALUES.items()}
    listing_times = single_row_df(spark).select(F.explode(timeline).alias("listed_at"))
    return listing_times.withColumns(
        {
            "compartment_id": F.lit(tenancy.root_id),
            "time_created": F.col("listed_at"),
            **values,
        }
    )


def _to_compartment_rows(items: DataFrame, tenancy: Tenancy) -> DataFrame:
    return items.withColumns(
        {
            "tenancy_id": F.lit(tenancy.root_id),
            "region_name": F.lit(tenancy.region),
            "last_refresh_ts": F.col("listed_at"),
        }
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
