"""Traverse links (child to parent, correction to charge) to their terminal node, at any depth.

A recursive query needs one iteration per level and never terminates on a cycle. This module uses
pointer jumping: each iteration concatenates the path segments found so far, so it needs O(log depth)
iterations, keeps one row per input row, and detects cycles. Terminated paths are not rewritten, and
skewed join keys are salted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.operators.joins import (
    fits_broadcast,
    lookup,
    measure_bytes,
    size_in_memory,
)
from spendmill.sources.scratch import materialize

# Broadcast joins avoid a shuffle, so an iteration can run several; two iterations cover 23 levels.
_BROADCAST_HOPS = 4

# Up to this depth, values are aggregated without first checking that the path terminates.
_SHALLOW_DEPTH = 16

_TERMINATED_CONDITION = "onward IS NULL"


class PathAggregator(NamedTuple):
    """An aggregation of each row's `own` value along a path.

    `combine` receives the values of consecutive path segments, nearest first and null past the end
    of the path. It must be associative.
    """

    own: Column
    combine: Callable[[Sequence[str]], Column]


def farthest(values: Sequence[str]) -> Column:
    """Return the last non-null value along the path."""
    return F.coalesce(*reversed(values))


def traverse_links(
    rows: DataFrame,
    node_col: str,
    link: Column,
    aggregators: Mapping[str, PathAggregator] | None = None,
    *,
    within: Sequence[str] = (),
    around_cycles: bool = False,
) -> DataFrame:
    """Follow `link` from each row to the row with the matching `node_col`, until a link is null.

    The `within` columns partition the rows into independent graphs, and `node_col` must be unique
    in each. Returns the input rows with the aggregated values and these columns:

    - `end` and `steps`: the last node reached and the number of links followed;
    - `dangling`: whether traversal stopped anywhere other than a row with a null link;
    - `onward`: null unless the path enters a cycle and never terminates.

    With `around_cycles`, cyclic paths are extended until each has covered its full cycle. Their
    `onward` values are then exactly the nodes that lie on a cycle. Otherwise, their aggregated
    values are null.
    """
    position_aggs = {
        "end": PathAggregator(F.coalesce(link, node_col), farthest),
        "steps": PathAggregator(link.isNotNull().cast("bigint"), _null_safe_sum),
        "dangling": PathAggregator(link.isNotNull(), farthest),
        "onward": PathAggregator(link, lambda links: F.col(links[-1])),
    }
    aggregators = aggregators or {}
    all_aggs = position_aggs | aggregators
    initial_df = rows.withColumns({name: agg.own for name, agg in all_aggs.items()})
    n_bytes = measure_bytes(initial_df.select(node_col, *within, *all_aggs))
    state = _TraversalState(
        node_col, within, all_aggs, initial_df, n_bytes
    ).lengthened()

    while state.may_yet_end() and (
        around_cycles or not aggregators or state.reach < _SHALLOW_DEPTH
    ):
        state = state.lengthened()
    if around_cycles:
        while state.reach < state.open_count:
            state = state.lengthened()
        return state.all()
    paths = (
        _aggregate_terminating_paths(state, aggregators)
        if state.may_yet_end()
        else state.all()
    )
    return paths.withColumns(
        {
            name: F.expr(f"IF({_TERMINATED_CONDITION}, {name}, NULL)")
            for name in aggregators
        }
    )


@dataclass(frozen=True)
class _TraversalState:
    """Paths from the current iteration (`latest`) and those that terminated earlier (`ended`).

    Each active path has visited `reach` rows. `n_bytes` is an upper bound on the size of all paths.
    """

    node: str
    within: Sequence[str]
    values: Mapping[str, PathAggregator]
    latest: DataFrame
    n_bytes: int
    ended: Sequence[DataFrame] = ()
    reach: int = 1
    open_count: int = 0
    longest_ended: int = 0

    def all(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.ended, self.latest)

    def may_yet_end(self) -> bool:
        """Return whether any active path could still terminate.

        Such a path would have a suffix of `reach - 1` links among the terminated paths.
        """
        return bool(self.open_count) and self.longest_ended >= self.reach - 1

    def to_their_ends(self) -> Self:
        return self.lengthened().to_their_ends() if self.may_yet_end() else self

    def lengthened(self) -> Self:
        """Run one iteration, extending each active path with the path from its next node."""
        paths, terminated = self.latest, self.ended
        if self.reach > 1:
            paths, terminated = paths.filter(f"NOT {_TERMINATED_CONDITION}"), [
                *terminated,
                paths.filter(_TERMINATED_CONDITION),
            ]
        segment = f"struct({', '.join(self.values)})"
        segments_df = self.all().selectExpr(self._key(self.node), f"{segment} AS next")
        hops = _BROADCAST_HOPS if fits_broadcast(segments_df, self.n_bytes) else 1

        passthrough_cols = [name for name in paths.columns if name not in self.values]
        joined_df = paths.selectExpr(*passthrough_cols, f"{segment} AS next")
        segment_cols = []
        for hop in range(hops):
            hop_exprs = f"next AS stretch{hop}", self._key("next.onward")
            keyed_df = joined_df.selectExpr(
                *passthrough_cols, *segment_cols, *hop_exprs
            )
            joined_df = lookup(keyed_df, segments_df, "key", n_bytes=self.n_bytes)
            segment_cols.append(f"stretch{hop}")
        combined_cols = (
            agg.combine(
                [f"{segment}.{name}" for segment in [*segment_cols, "next"]]
            ).alias(name)
            for name, agg in self.values.items()
        )
        latest_df = materialize(
            joined_df.select(*passthrough_cols, *combined_cols), "walks"
        )

        max_terminated_steps = F.expr(
            f"coalesce(max(steps) FILTER (WHERE {_TERMINATED_CONDITION}), 0)"
        )
        size = size_in_memory([self.node, *self.within, *self.values])
        n_bytes, *progress = latest_df.agg(
            size, F.count("onward"), max_terminated_steps
        ).first()
        graph_spec = (self.node, self.within, self.values)
        depth = self.reach * (hops + 1)
        return _TraversalState(
            *graph_spec, latest_df, self.n_bytes + n_bytes, terminated, depth, *progress
        )

    def _key(self, node_col: str) -> str:
        join_key = (
            f"struct({node_col} AS node, {', '.join(self.within)})"
            if self.within
            else node_col
        )
        return f"{join_key} AS key"


def _aggregate_terminating_paths(
    state: _TraversalState, agg_cols: Collection[str]
) -> DataFrame:
    """Detect cycles in a deep graph from links alone, then aggregate only the terminating paths."""
    position_aggs = {
        name: agg for name, agg in state.values.items() if name not in agg_cols
    }
    link_state = replace(
        state, values=position_aggs, latest=state.all().drop(*agg_cols), ended=()
    )
    cyclic_df = link_state.to_their_ends().latest.filter(f"NOT {_TERMINATED_CONDITION}")
    join_keys = [state.node, *state.within]
    acyclic_df = materialize(
        state.latest.join(cyclic_df, join_keys, "left_anti"), "walks"
    )
    terminated_df = replace(state, latest=acyclic_df).to_their_ends().all()
    return terminated_df.unionByName(
        state.latest.join(cyclic_df, join_keys, "left_semi")
    )


def _null_safe_sum(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"coalesce({column}, 0)" for column in columns))
