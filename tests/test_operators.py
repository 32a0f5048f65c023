"""Test the generic operators: link traversal, skewed joins and row numbering."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from spendmill.operators import chains, joins
from spendmill.operators.chains import PathAggregator, traverse_links
from spendmill.operators.joins import lookup, split_by_candidate_keys, with_group_totals
from spendmill.operators.ordering import get_top_n_rows, with_global_row_number
from spendmill.sources.scratch import materialize
from tests.support import (
    NO_BROADCASTS,
    NO_COALESCING,
    get_executed_plan,
    collect_sorted,
    session_settings,
)

TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def reference_walk(links: dict[int, int | None], start: int) -> tuple:
    """Return `end`, `steps`, `dangling` and the visited nodes, or all None on reaching a cycle."""
    visited = [start]
    while links[visited[-1]] in links:
        if len(visited) > len(links):
            return None, None, None, None
        visited.append(links[visited[-1]])
    last_link = links[visited[-1]]
    if last_link is None:
        return visited[-1], len(visited) - 1, False, visited
    return last_link, len(visited), True, visited


def run_follow_links(spark, links: dict[int, int | None], **options) -> list:
    links_df = spark.createDataFrame(list(links.items()), "node int, link int")
    route_agg = PathAggregator(
        F.col("node").cast("string"), lambda parts: F.concat_ws(" ", *parts)
    )
    return traverse_links(
        links_df, "node", F.col("link"), {"route": route_agg}, **options
    ).collect()


def assert_walks_match_reference(spark, links: dict[int, int | None]) -> None:
    actual = {
        row.node: (
            (row.end, row.steps, row.dangling, list(map(int, row.route.split())))
            if row.onward is None
            else (None, None, None, None)
        )
        for row in run_follow_links(spark, links)
    }
    assert actual == {node: reference_walk(links, node) for node in links}


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_traversal_matches_reference_on_random_graph(spark, settings):
    rng = Random(3)
    backward_links = {node: node - rng.randint(1, 3) for node in range(300)}
    overrides = {node: rng.choice([None, node, node + 2]) for node in range(0, 300, 23)}
    with session_settings(spark, settings):
        assert_walks_match_reference(spark, backward_links | overrides)


@pytest.mark.parametrize("last_link", [None, -1])
@pytest.mark.parametrize("length", [4, 5, 6, 25, 26])
def test_chain_ending_near_iteration_boundary_is_not_flagged_as_cycle(
    spark, length, last_link
):
    chain = {node: node - 1 for node in range(1, length)}
    assert_walks_match_reference(spark, {0: last_link, **chain, 100: 101, 101: 100})


def test_cyclic_traversals_stop_on_a_cycle_node(spark):
    cycle = {node: (node + 1) % 40 for node in range(40)}
    tail = {node: node - 1 for node in range(40, 140)}
    traversals = run_follow_links(spark, cycle | tail | {200: 200}, around_cycles=True)
    assert {row.onward for row in traversals} == {*cycle, 200}


@pytest.fixture
def passes(monkeypatch) -> list:
    """Capture the DataFrames materialized by each traversal iteration."""
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(chains, "materialize", materialize_spy)
    return materialized_dfs


def test_finished_traversals_are_not_reprocessed_and_cyclic_paths_stay_bounded(
    spark, passes
):
    chain = {0: None} | {node: node - 1 for node in range(1, 200)}
    assert_walks_match_reference(spark, chain | {1000: 1001, 1001: 1000})

    rows = [row for df in passes if "route" in df.columns for row in df.collect()]
    assert sum(row.node == 1 for row in rows) == 1
    assert max(len(row.route.split()) for row in rows if row.node == 1000) <= 25


def test_children_of_hot_parent_key_are_spread_across_tasks(spark, passes, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 200)
    link = F.expr("CASE WHEN id % 3 = 1 THEN 0 END")
    with session_settings(spark, NO_BROADCASTS | NO_COALESCING):
        traversals_df = traverse_links(spark.range(3000, numPartitions=6), "id", link)
    assert traversals_df.filter("end = 0 AND steps = 1").count() == 1000
    assert passes[0].select(F.input_file_name()).distinct().count() > 2


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with key 0 in a third of the rows and null in another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END"
    return spark.range(3000, numPartitions=6).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(40).selectExpr("id AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_is_salted_above_broadcast_threshold(
    spark, facts, dimension, how, monkeypatch
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 200)
    expected = collect_sorted(facts.join(dimension, "key", how))
    assert collect_sorted(lookup(facts, dimension, "key", how)) == expected

    with session_settings(spark, NO_BROADCASTS):
        salted_df = lookup(facts, dimension, "key", how)
        assert collect_sorted(salted_df) == expected
        assert re.search(
            r"SortMergeJoin \[key#\d+L, _salt", get_executed_plan(salted_df)
        )


def test_lookup_salts_only_hot_keys(spark, facts, dimension, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 200)
    with session_settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined_df = lookup(facts, dimension, "key").select(
            "key", F.spark_partition_id()
        )
        partitions_per_key = Counter(key for key, _ in set(joined_df.collect()))
    assert {key for key, count in partitions_per_key.items() if count > 1} == {0, None}


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_split_by_candidate_keys_preserves_rows_without_false_negatives(
    spark, facts, settings
):
    keys_df = spark.createDataFrame([(7,), (7,), (None,)], "key bigint")
    with session_settings(spark, settings):
        candidates_df, unmatched_df = split_by_candidate_keys(facts, keys_df, ["key"])

    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(facts)
    assert unmatched_df.filter("key = 7 OR key IS NULL").isEmpty()
    assert unmatched_df.isEmpty() == bool(settings)


def test_group_totals_split_skewed_group_across_tasks(spark, facts):
    with session_settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        totals_df = with_group_totals(facts, ["key"], size=F.count("*"))
        assert "skew=true" in get_executed_plan(totals_df)
    assert collect_sorted(totals_df.select("key", "size").distinct()) == collect_sorted(
        facts.groupBy("key").count()
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, facts):
    with session_settings(spark, NO_COALESCING):
        rows = with_global_row_number(
            facts, [F.desc_nulls_first("key"), "id"], "no"
        ).collect()

    sorted_rows = sorted(
        rows, key=lambda row: (row.key is not None, -(row.key or 0), row.id)
    )
    assert [row.no for row in sorted_rows] == list(range(1, 3001))


def test_get_top_n_rows(facts):
    assert collect_sorted(get_top_n_rows(facts.select("id"), ["id"], 2)) == [
        (1, 2999),
        (2, 2998),
    ]
