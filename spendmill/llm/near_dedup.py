"""Near-duplicate detection using Order MinHash, banded alignment and connected components.

Produces the same clusters as aligning every candidate pair in every bucket, without ever expanding
a bucket into all of its pairs:

1. Collapse texts with the same word sequence into one node.
2. Align each node with the most central node that it shares a bucket with. This resolves duplicate
   groups of any size with one alignment per member.
3. Refine large buckets that still span several clusters: two nodes can only align if they share one
   of their rarest shingles (the prefix filter of Xiao et al., 2008). This resolves texts that only
   share a passage or derive from the same original.
4. In each bucket, align a few pivots outside the largest cluster with the nodes of other clusters,
   then remove the pivots. Repeat until no bucket spans more than one cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.llm.alignment import ROUNDING_TOLERANCE, meets_alignment_threshold
from spendmill.llm.components import (
    merge_components,
    empty_components,
    with_component_root,
)
from spendmill.llm.documents import doc_key, text_or_empty
from spendmill.llm.order_minhash import OrderMinHash
from spendmill.llm.workers import Batches, map_batches, apply_text_udf, iter_text_chunks
from spendmill.operators.joins import lookup
from spendmill.session import scale_shuffle_partitions, tuned
from spendmill.sources.scratch import materialize

# Approximate number of pivots per unresolved bucket in each pass: initial and maximum.
_FIRST_PIVOTS, _MOST_PIVOTS = 16, 1024

# Up to this bucket size, aligning the members is cheaper than counting their shingles.
_SMALL_BUCKET_SIZE = 4

# A pivot's candidates are distributed across tasks in batches of this size.
_CANDIDATES_PER_BATCH = 256


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: OrderMinHash | None = None
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and `doc_key` for each input row.

    Two texts are linked if an alignment of their word shingles matches at least `threshold` of the
    longer text's shingles. Matching ignores case and whitespace but is order-sensitive. Texts
    shorter than a shingle, including null and empty ones, are linked only to equal texts. Each
    cluster (`class_id`) is a connected component of the resulting graph.

    The row with the smallest id is kept and provides the `class_id`. A row with a null id is kept
    only if every id in its cluster is null. Duplicate rows are all counted and get the same result.
    Long texts are aligned in full, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    minhash = minhash or OrderMinHash()
    sketch = apply_text_udf(
        spark, minhash.sketch, "struct<fingerprint: binary, buckets: array<long>>"
    )
    with tuned(spark), scale_shuffle_partitions(docs):
        sketches = docs.select(doc_key(), sketch.alias("sketch")).select(
            "doc_key", "sketch.*"
        )
        sketches = materialize(sketches, "sketches")
        nodes = _build_distinct_nodes(sketches)
        members = _get_bucket_members(nodes)
        texts = _materialize_candidate_texts(docs, nodes, members)
        clusters = _cluster_candidates(members, texts, minhash, threshold)
        return _build_dedup_results(sketches, nodes, clusters)


def _build_distinct_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct fingerprint and select its canonical row as `best`."""
    keep_priority = F.struct(F.isnull("doc_key.doc_id").alias("lacks_id"), "doc_key")
    nodes = sketches.groupBy("fingerprint").agg(
        F.min(keep_priority).alias("best"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. `central` sums those buckets' sizes per node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("central")
    members = lookup(entries, shared_buckets, "bucket", "inner").select(
        "bucket", "node", centrality
    )
    return materialize(members, "members")


def _materialize_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Materialize the candidate texts so that later passes don't rescan the corpus."""
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize(
        candidates.select("best.doc_key", "node", "buckets"), "candidates"
    )
    texts = lookup(
        docs.select(doc_key(), text_or_empty()), candidates, "doc_key", "inner"
    )
    return materialize(texts.drop("doc_key").dropDuplicates(["node"]), "texts")


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, minhash: OrderMinHash, threshold: float
) -> DataFrame:
    verify_pairs = partial(
        _links_among, texts=texts, minhash=minhash, threshold=threshold
    )
    clusters = merge_components(
        empty_components(texts.sparkSession),
        verify_pairs(_pair_with_central_pivots(members)),
    )

    members = _refine_buckets(
        _find_unresolved_buckets(members, clusters), texts, minhash, threshold
    )
    iteration = 0
    while not (members := _find_unresolved_buckets(members, clusters)).isEmpty():
        pairs = _generate_pivot_pairs(
            members.withColumn("is_pivot", _is_pivot(iteration)), threshold
        )
        clusters = merge_components(clusters, verify_pairs(pairs))
        members = members.filter(~_is_pivot(iteration)).drop(
            "root", "main", "members", "outsiders"
        )
        iteration += 1
    return clusters


def _pair_with_central_pivots(members: DataFrame) -> DataFrame:
    """Pair each `node` with the most central `pivot` across all of its buckets."""
    most_central = F.max(F.struct("central", "node")).alias("centre")
    centres = materialize(members.groupBy("bucket").agg(most_central), "centres")
    by_node = lookup(members, centres, "bucket").groupBy("node")
    return by_node.agg(F.max("centre")["node"].alias("pivot")).filter("pivot != node")


def _find_unresolved_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of buckets that span several clusters.

    `main` is the bucket's largest cluster, and `outsiders` counts the members of its other clusters.
    """
    with_roots = with_component_root(members, clusters, "node", "root")
    cluster_counts = with_roots.groupBy("bucket", "root").count()
    bucket_stats = cluster_counts.groupBy("bucket").agg(
        F.max_by("root", "count").alias("main"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    unresolved = materialize(bucket_stats.filter("outsiders > 0"), "open-buckets")
    return materialize(lookup(with_roots, unresolved, "bucket", "inner"), "members")


def _refine_buckets(
    members: DataFrame, texts: DataFrame, minhash: OrderMinHash, threshold: float
) -> DataFrame:
    """Re-bucket the nodes of large buckets, keeping small buckets that contain any other node."""
    is_small = F.col("members") <= _SMALL_BUCKET_SIZE
    # Small buckets have no shingle statistics, so use bounds that always pass the overlap filter.
    small_buckets = members.filter(is_small)
    default_cols = ["bucket", "node", "1 AS size", "1L AS reach"]
    nodes = materialize(
        members.filter(~is_small).select("node", "root").distinct(), "open-nodes"
    )
    if nodes.isEmpty():
        return small_buckets.selectExpr(*default_cols)
    flagged = lookup(
        small_buckets, nodes.selectExpr("node", "true AS is_covered"), "node"
    )
    covered_count = F.count("is_covered").over(Window.partitionBy("bucket"))
    retained = (
        flagged.withColumn("covered", covered_count)
        .filter("covered < members")
        .selectExpr(*default_cols)
    )
    return retained.unionByName(
        _bucket_by_rare_shingles(nodes, texts, minhash, threshold)
    )


def _bucket_by_rare_shingles(
    nodes: DataFrame, texts: DataFrame, minhash: OrderMinHash, threshold: float
) -> DataFrame:
    """Assign each node a `bucket` per shingle that could be the rarest it shares with a match.

    Only shingles that occur in several clusters are considered. If a given shingle is the rarest
    shared one, an alignment matches at most `reach` of the node's `size` shingles: that shingle and
    the more frequent ones.
    """
    shingles = apply_text_udf(texts.sparkSession, minhash.shingle_lists, "array<long>")
    node_shingles = lookup(texts, nodes, "node", "inner").select(
        "node", "root", shingles.alias("shingles")
    )
    entries = materialize(node_shingles, "shingles").select(
        "node",
        "root",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    spans_clusters = (F.min("root") < F.max("root")).alias("crosses")
    shingle_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), spans_clusters
    )
    shared_shingles = materialize(
        shingle_stats.filter("crosses").drop("crosses"), "crossing"
    )
    max_overlap = F.count("*").over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    with_overlap = lookup(entries, shared_shingles, "bucket", "inner").withColumn(
        "reach", max_overlap
    )
    prefix_shingles = with_overlap.filter(
        _meets_threshold(F.col("reach"), F.col("size"), threshold)
    )
    return materialize(
        prefix_shingles.select("bucket", "node", "size", "reach").distinct(), "members"
    )


def _is_pivot(iteration: int) -> Column:
    """Sample pivots from outside each bucket's largest cluster.

    A node gets the same random value in all its buckets, so they mostly generate the same pairs.
    """
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(iteration), "node"), 11) / 2**53
    target_pivots = min(_FIRST_PIVOTS * 4**iteration, _MOST_PIVOTS)
    return (F.col("root") != F.col("main")) & (
        uniform * F.col("outsiders") < target_pivots
    )


def _generate_pivot_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each `pivot` with same-bucket nodes in other clusters that pass the overlap filter."""

    def is_candidate_pair(pivot: Column) -> Column:
        max_overlap = F.least("reach", pivot.reach)
        size = F.greatest("size", pivot.size)
        is_canonical_order = ~F.col("is_pivot") | (pivot.node < F.col("node"))
        return (
            (pivot.root != F.col("root"))
            & is_canonical_order
            & _meets_threshold(max_overlap, size, threshold)
        )

    pivot_list = F.collect_list(F.struct("node", "root", "size", "reach")).alias(
        "pivots"
    )
    pivots = materialize(
        members.filter("is_pivot").groupBy("bucket").agg(pivot_list), "pivots"
    )
    candidate_pivot = F.explode(F.filter("pivots", is_candidate_pair)["node"]).alias(
        "pivot"
    )
    return (
        lookup(members, pivots, "bucket", "inner")
        .select("node", candidate_pivot)
        .distinct()
    )


def _meets_threshold(overlap: Column, size: Column, threshold: float) -> Column:
    return overlap >= size * threshold - ROUNDING_TOLERANCE


def _links_among(
    pairs: DataFrame, texts: DataFrame, minhash: OrderMinHash, threshold: float
) -> DataFrame:
    """Return the pairs that share a sketch and meet the alignment threshold.

    Partitions are sorted so that each pivot's text precedes the texts of its candidates.
    """
    batch_id = F.expr(f"monotonically_increasing_id() DIV {_CANDIDATES_PER_BATCH}")
    candidates = materialize(
        pairs.sortWithinPartitions("pivot").withColumn("lot", batch_id), "pairs"
    )
    pivot_rows = (
        candidates.select("pivot", "lot").distinct().withColumn("node", F.col("pivot"))
    )
    rows = (
        candidates.unionByName(pivot_rows)
        .join(texts, "node")
        .repartition("pivot", "lot")
    )
    sorted_rows = rows.sortWithinPartitions(
        "pivot", "lot", F.col("node") != F.col("pivot")
    )
    align = partial(_align_with_pivots, minhash=minhash, threshold=threshold)
    return map_batches(sorted_rows, align, "first long, second long")


def _align_with_pivots(
    batches: Batches, minhash: OrderMinHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    pivot_shingles = pivot_sketches = None
    for chunk in iter_text_chunks(batches):
        shingles, counts = minhash.shingles(chunk["text"])
        sketches = chunk["buckets"].flatten().to_numpy().reshape(-1, minhash.sketches)
        pivots = chunk["pivot"].to_numpy()
        nodes = chunk["node"].to_numpy()
        is_match = np.zeros(len(chunk), bool)
        for row, node_shingles in enumerate(np.split(shingles, np.cumsum(counts)[:-1])):
            if nodes[row] == pivots[row]:
                pivot_shingles = node_shingles
                pivot_sketches = sketches[row]
            elif (sketches[row] == pivot_sketches).any():
                is_match[row] = meets_alignment_threshold(
                    pivot_shingles, node_shingles, threshold
                )
        yield pa.record_batch({"first": pivots[is_match], "second": nodes[is_match]})


def _build_dedup_results(
    sketches: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    with_roots = with_component_root(nodes.drop("buckets"), clusters, "node", "root")
    agg_exprs = F.min("best")["doc_key"].alias("keeper"), F.sum("copies").alias(
        "class_size"
    )
    cluster_stats = materialize(
        with_roots.groupBy("root").agg(*agg_exprs).filter("class_size > 1"), "classes"
    )
    assignments = lookup(with_roots, cluster_stats, "root", "inner").select(
        "fingerprint", "keeper", "class_size"
    )
    canonical_key = F.coalesce("keeper", "doc_key")
    return lookup(sketches, materialize(assignments, "grouped"), "fingerprint").select(
        "doc_key.doc_id",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (canonical_key == F.col("doc_key")).alias("kept"),
        "doc_key",
    )
