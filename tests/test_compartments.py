"""Tests for the compartment refresh."""

from random import Random

import pytest

from spendmill.plans.compartments import (
    ListingTooSmallError,
    catch_up_compartments,
    refresh_compartments,
)
from spendmill.reports.tree import compartment_ancestors, hierarchy_quality
from spendmill.sources.locations import Extract, create_scratch_warehouse
from spendmill.tables import COMPARTMENT_LISTINGS, COMPARTMENTS
from tests import awkward, brute_force
from tests.support import (
    ROOT,
    TENANCY,
    assert_same_rows,
    compartment,
    make_df,
    hours_ago,
    make_listing_item,
    collect_sorted,
    write_extract,
)


def refresh_from_listing(
    warehouse, hour_offset: int, items: list[dict], **options
) -> dict[str, tuple]:
    """Apply a listing and return each compartment's lifecycle state and hierarchy path."""
    listing_rows = [row | {"listed_at": hours_ago(-hour_offset)} for row in items]
    listing_df = make_df(warehouse.spark, COMPARTMENT_LISTINGS, listing_rows)
    refreshed_rows = refresh_compartments(
        warehouse, listing_df, TENANCY, **options
    ).collect()
    return {
        row.compartment_id: (row.lifecycle_state, row.hierarchy_path)
        for row in refreshed_rows
    }


def test_compartment_lifecycle(warehouse):
    initial_items = [
        make_listing_item("a", name="earlier", page=2, pos=9),
        make_listing_item("a", page=10),
        make_listing_item("b", "a", name=None),
        make_listing_item("hidden", is_accessible=0),
        make_listing_item(ROOT, ROOT),
    ]
    assert refresh_from_listing(warehouse, 1, initial_items) == {
        ROOT: ("ACTIVE", "TENANCY_ROOT"),
        "a": ("ACTIVE", "TENANCY_ROOT / A"),
        "b": ("ACTIVE", "TENANCY_ROOT / A / "),
    }

    after_parent_deleted = refresh_from_listing(
        warehouse, 2, [make_listing_item("b", "a")]
    )
    assert after_parent_deleted["a"] == ("DELETED", "TENANCY_ROOT / A")
    assert after_parent_deleted["b"] == ("ACTIVE", "TENANCY_ROOT / A / B")

    with_cycle = refresh_from_listing(
        warehouse,
        3,
        [
            make_listing_item("a", "b"),
            make_listing_item("b", "a"),
            make_listing_item("c", "b"),
        ],
    )
    assert with_cycle["a"] == ("ACTIVE", "TENANCY_ROOT / A")
    assert with_cycle["c"] == ("ACTIVE", None)
    assert collect_sorted(warehouse.runs(), "run_id", "rows_loaded") == [
        (1, 4),
        (2, 1),
        (3, 3),
    ]


def test_listing_without_live_items_soft_deletes_all_but_root_unless_min_items_set(
    warehouse,
):
    refresh_from_listing(warehouse, 1, [make_listing_item("a")])
    before = collect_sorted(warehouse.read(COMPARTMENTS))
    inaccessible_items = [make_listing_item("a", is_accessible=0)]

    with pytest.raises(ListingTooSmallError):
        refresh_from_listing(warehouse, 2, inaccessible_items, min_items=1)
    assert collect_sorted(warehouse.read(COMPARTMENTS)) == before

    after = refresh_from_listing(warehouse, 2, inaccessible_items)
    assert (after[ROOT][0], after["a"][0]) == ("ACTIVE", "DELETED")


def test_initial_refresh_with_empty_listing_returns_only_root(warehouse):
    assert refresh_from_listing(warehouse, 1, []) == {ROOT: ("ACTIVE", "TENANCY_ROOT")}


@pytest.mark.parametrize(("seed", "listings_per_write"), [(2, 2), (3, 5)])
def test_catch_up_matches_sequential_refreshes(
    spark, tmp_path, seed, listings_per_write
):
    stored_rows = awkward.compartments(Random(seed))
    items = awkward.listings(Random(seed))
    extract = Extract(
        spark,
        write_extract(tmp_path, compartments=stored_rows, compartment_listings=items),
    )
    warehouse = create_scratch_warehouse(extract, COMPARTMENTS)
    listings_df = extract.read(COMPARTMENT_LISTINGS)

    for _ in range(2):
        catch_up_compartments(
            warehouse, listings_df, TENANCY, listings_per_write=listings_per_write
        )

    listing_times = sorted({row["listed_at"] for row in items})
    columns = ["compartment_id", "lifecycle_state", "hierarchy_path", "times_deleted"]
    expected = brute_force.apply_refreshes(stored_rows, items, listing_times).values()
    assert_same_rows(
        collect_sorted(warehouse.read(COMPARTMENTS), *columns),
        [tuple(row[name] for name in columns) for row in expected],
    )
    live_item_times = [row["listed_at"] for row in items if brute_force.is_live(row)]
    assert collect_sorted(warehouse.runs(), "run_id", "status", "rows_loaded") == [
        (run_id, "SUCCESS", live_item_times.count(time))
        for run_id, time in enumerate(listing_times, start=1)
    ]


def test_catch_up_without_listings_backfills_hierarchy_of_adopted_table(
    spark, tmp_path
):
    extract = Extract(
        spark, write_extract(tmp_path, compartments=map(compartment, [ROOT, "a"]))
    )
    warehouse = create_scratch_warehouse(extract, COMPARTMENTS)
    compartments_df = catch_up_compartments(
        warehouse, extract.read(COMPARTMENT_LISTINGS), TENANCY
    )
    assert (
        collect_sorted(compartments_df, "hierarchy_level") == [(0,), (1,)]
        and warehouse.runs().isEmpty()
    )


def test_hierarchy_has_no_depth_limit(spark):
    chain = [compartment(str(n), str(n - 1) if n > 1 else ROOT) for n in range(1, 301)]
    compartments_df = make_df(spark, COMPARTMENTS, [compartment(ROOT, "300"), *chain])

    assert tuple(hierarchy_quality(compartments_df, ROOT).first()) == (
        301,
        0,
        0,
        300,
        True,
    )
    assert compartment_ancestors(compartments_df, ROOT).count() == 301 * 302 // 2


def test_no_paths_resolve_when_root_is_missing(spark):
    compartments_df = make_df(
        spark, COMPARTMENTS, [compartment("a"), compartment("b", "a")]
    )
    assert tuple(hierarchy_quality(compartments_df, ROOT).first()) == (
        2,
        2,
        2,
        None,
        False,
    )
