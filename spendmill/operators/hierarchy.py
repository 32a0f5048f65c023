"""Resolve each compartment's position in the hierarchy.

The hierarchy includes every row that reaches the root via `parent_id`, regardless of row state. The
root's own parent is ignored. Depth is unlimited, and rows on or below a cycle are unreachable. Each
`with_` function returns at least `compartment_id`, `parent_id` and `hierarchy_level` (root: 0).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.operators.chains import PathAggregator, farthest, traverse_links

PATH_SEPARATOR = " / "
HIERARCHY_COLUMNS = ["hierarchy_level", "hierarchy_path"]


def parent_link(root_id: str) -> Column:
    return F.when(F.col("compartment_id") != root_id, F.col("parent_id"))


def with_levels(compartments: DataFrame, root_id: str) -> DataFrame:
    """Compute `hierarchy_level` only. Unreachable rows keep their existing level, if any."""
    existing_cols = [name for name in compartments.columns if name == "hierarchy_level"]
    return _traverse_to_root(compartments, root_id, existing_cols)


def with_paths(
    compartments: DataFrame,
    root_id: str,
    *,
    keep: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `hierarchy_path` by joining names from the root down, treating nulls as empty strings.

    Unreachable rows keep their existing level and path, if any, to preserve cost attribution.
    `within` partitions the rows into independent trees; `keep` lists columns to pass through.
    """
    existing_cols = [name for name in compartments.columns if name in HIERARCHY_COLUMNS]
    path_agg = PathAggregator(
        F.coalesce("name", F.lit("")),
        lambda parts: F.concat_ws(PATH_SEPARATOR, *reversed(parts)),
    )
    return _traverse_to_root(
        compartments,
        root_id,
        ["name", *keep, *existing_cols],
        within,
        hierarchy_path=path_agg,
    )


def with_ancestors(
    compartments: DataFrame, root_id: str, fields: Sequence[str]
) -> DataFrame:
    """Add `ancestors`: an array of `fields` structs, ordered from the row itself up to the root."""
    ancestors_agg = PathAggregator(
        F.array(F.struct(*fields)),
        lambda parts: F.concat(*(F.coalesce(part, F.array()) for part in parts)),
    )
    return _traverse_to_root(compartments, root_id, fields, ancestors=ancestors_agg)


def with_top_level(compartments: DataFrame, root_id: str) -> DataFrame:
    """Add `top`: the ID and name of the level-1 ancestor, or of the row itself at levels 0 and 1."""
    is_root = F.col("compartment_id") == root_id
    node = F.struct("compartment_id", "name")
    hierarchy_df = _traverse_to_root(
        compartments,
        root_id,
        ["name"],
        top=PathAggregator(F.when(~is_root, node), farthest),
    )
    return hierarchy_df.withColumn("top", F.when(is_root, node).otherwise(F.col("top")))


def with_last_known_hierarchy(
    compartments: DataFrame, snapshots: DataFrame, root_id: str
) -> DataFrame:
    """Set each row's level and path from the latest snapshot in which it reached the root.

    `snapshots` holds successive table versions, numbered by `tree_no`; all are traversed together.
    """
    last_known_df = (
        with_paths(snapshots.drop(*HIERARCHY_COLUMNS), root_id, within=["tree_no"])
        .filter(F.col("hierarchy_level").isNotNull())
        .groupBy("compartment_id")
        .agg(F.max_by(F.struct(*HIERARCHY_COLUMNS), "tree_no").alias("last_place"))
    )
    return (
        compartments.join(last_known_df, "compartment_id", "left")
        .withColumns(
            {name: F.coalesce(f"last_place.{name}", name) for name in HIERARCHY_COLUMNS}
        )
        .drop("last_place")
    )


def with_hierarchy(compartments: DataFrame, root_id: str) -> DataFrame:
    """Update the level and path of rows that reach the root, preserving all other columns."""
    return with_last_known_hierarchy(
        compartments, compartments.withColumn("tree_no", F.lit(0)), root_id
    )


def path_lookup(hierarchy_df: DataFrame) -> DataFrame:
    """Return `compartmentid` and `compartmentpath` for joining to charges, with one row per ID."""
    return hierarchy_df.filter(F.col("hierarchy_path").isNotNull()).select(
        F.col("compartment_id").alias("compartmentid"),
        F.col("hierarchy_path").alias("compartmentpath"),
    )


def build_compartment_paths(compartments: DataFrame, root_id: str) -> DataFrame:
    """Build the path lookup table from a compartment table."""
    return path_lookup(with_paths(compartments, root_id))


def _traverse_to_root(
    compartments: DataFrame,
    root_id: str,
    keep: Sequence[str],
    within: Sequence[str] = (),
    **aggregators: PathAggregator,
) -> DataFrame:
    """Follow parent links, setting the level and aggregated values for rows that reach the root."""
    columns = {
        name: F.col(name) for name in ["compartment_id", "parent_id", *within, *keep]
    }
    prefixed_aggs = {f"found_{name}": value for name, value in aggregators.items()}
    traversed_df = traverse_links(
        compartments.select(*columns),
        "compartment_id",
        parent_link(root_id),
        prefixed_aggs,
        within=within,
    )
    reaches_root = (F.col("end") == root_id) & ~F.col("dangling")
    results = {name: F.col(f"found_{name}") for name in aggregators}
    for name, value in {
        "hierarchy_level": F.col("steps").cast("int"),
        **results,
    }.items():
        columns[name] = (
            F.when(reaches_root, value).otherwise(columns.get(name)).alias(name)
        )
    return traversed_df.select(*columns.values())
