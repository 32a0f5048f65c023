"""Refresh the compartment table from landed listings of the account hierarchy."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spendmill.functions.times import moment
from spendmill.operators.hierarchy import with_hierarchy
from spendmill.operators.listings import (
    apply_listings,
    count_listing_items,
    upsert_root,
)
from spendmill.settings import COMPARTMENT_JOB, Tenancy, utc_now
from spendmill.sources.warehouse import Audit, Run, View, Warehouse
from spendmill.tables import COMPARTMENTS


class ListingTooSmallError(ValueError):
    """A listing has so few items that applying it would wrongly delete most of the hierarchy."""


def refresh_compartments(
    warehouse: Warehouse,
    listings: DataFrame,
    tenancy: Tenancy,
    *,
    min_items: int = 0,
    audit: Audit | None = None,
) -> DataFrame:
    """Apply the latest listing and return the new table.

    Upserts, soft deletes and paths are committed atomically; on error the table is unchanged.
    A listing with fewer than `min_items` live items fails the run. `audit` is called with the new
    table before it is published.
    """
    with warehouse.run(COMPARTMENT_JOB) as run:
        latest = count_listing_items(listings).orderBy(F.desc("listed_at")).first()
        if latest:
            compartments = _apply_listing_runs(
                [run], [latest], listings, tenancy, min_items
            )
        else:
            run.record.rows_loaded = 0
            existing = run.view.read(COMPARTMENTS)
            compartments = run.replace(
                COMPARTMENTS, upsert_root(existing, tenancy, utc_now())
            )
        if audit:
            audit(compartments)
    return compartments


def catch_up_compartments(
    warehouse: Warehouse,
    listings: DataFrame,
    tenancy: Tenancy,
    *,
    min_items: int = 0,
    listings_per_write: int = 24,
) -> DataFrame:
    """Apply, in order, every listing newer than the last one applied, and return the new table.

    The result and run log are the same as with one refresh per listing, but the table is written
    only once per batch of `listings_per_write` listings.
    """
    watermark = get_last_applied_time(warehouse, tenancy)
    while True:
        pending = (
            listings.filter(F.col("listed_at") > moment(watermark))
            if watermark
            else listings
        )
        item_counts = (
            count_listing_items(pending).orderBy("listed_at").take(listings_per_write)
        )
        if item_counts:
            with ExitStack() as stack:
                runs = [
                    stack.enter_context(warehouse.run(COMPARTMENT_JOB))
                    for _ in item_counts
                ]
                _apply_listing_runs(runs, item_counts, listings, tenancy, min_items)
            watermark = item_counts[-1]["listed_at"]
        if len(item_counts) < listings_per_write:
            break
    tables = warehouse.view()
    compartments = tables.read(COMPARTMENTS)
    return (
        compartments
        if has_paths(tables)
        else with_hierarchy(compartments, tenancy.root_id)
    )


def get_last_applied_time(warehouse: Warehouse, tenancy: Tenancy) -> datetime | None:
    """Return the fetch time of the last listing applied to the compartment table."""
    root = (
        warehouse.read(COMPARTMENTS)
        .filter(F.col("compartment_id") == tenancy.root_id)
        .first()
    )
    return root["listed_at"] if root else None


def has_paths(tables: View) -> bool:
    """Return whether the compartment table has levels and paths. Only an imported one may lack them."""
    return bool(tables.version(COMPARTMENTS)) or not tables.paths(COMPARTMENTS)


def _apply_listing_runs(
    runs: Sequence[Run],
    item_counts: Sequence[Row],
    listings: DataFrame,
    tenancy: Tenancy,
    min_items: int,
) -> DataFrame:
    """Apply one listing per run. The last run writes the table and is closed first."""
    for run, (listed_at, item_count) in zip(runs, item_counts, strict=True):
        run.record.rows_loaded = item_count
        if item_count < min_items:
            raise ListingTooSmallError(
                f"the listing of {listed_at} has only {item_count} live items"
            )
    listing_times = [row["listed_at"] for row in item_counts]
    tables = runs[-1].view
    updated = apply_listings(
        tables.read(COMPARTMENTS), listings, listing_times, tenancy, has_paths(tables)
    )
    return runs[-1].replace(COMPARTMENTS, updated)
