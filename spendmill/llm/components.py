"""Connected components by hooking and pointer jumping, materializing each step to shared storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize


def empty_components(spark: SparkSession) -> DataFrame:
    """Return an empty mapping of `node` to `root`, its component's minimum. Roots have no row."""
    return spark.range(0).selectExpr("id AS node", "id AS root").filter("false")


def with_component_root(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add `root_col` with the component root of the node in `node_col`."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias(root_col)
    )
    return lookup(df, roots, node_col).withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by edges (`first`, `second`) in a logarithmic number of passes."""
    edges = materialize(edges, "links")
    if not components.isEmpty():
        edges = _contract_edges(edges, components)
    while not edges.isEmpty():
        by_larger_node = edges.groupBy(F.greatest("first", "second").alias("node"))
        parents = by_larger_node.agg(F.min(F.least("first", "second")).alias("root"))
        components = _compress_paths(
            components.unionByName(parents.filter("root < node"))
        )
        edges = _contract_edges(edges, components)
    return components


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("first", "second"):
        edges = (
            with_component_root(edges, components, endpoint, "root")
            .drop(endpoint)
            .withColumnRenamed("root", endpoint)
        )
    return materialize(edges.filter(F.col("first") != F.col("second")), "links")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root, halving the depth in each pass."""
    while True:
        parents = materialize(parents, "components")
        grandparents = with_component_root(parents, parents, "root", "above")
        if grandparents.filter("above != root").isEmpty():
            return parents
        parents = grandparents.selectExpr("node", "above AS root")
