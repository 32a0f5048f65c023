"""Join helpers that handle skewed keys.

An input is broadcast only if its measured size is within `BROADCAST_LIMIT_SETTING`. A measured
input is read twice, so it should be a materialized table.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.spendmill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 64

# A key with more than _ROWS_PER_TASK rows is hot and gets one task per that many rows. Only the
# top _MAX_HOT_KEYS are salted; adaptive query execution (AQE) splits any remaining skew.
_ROWS_PER_TASK = 2_000_000
_MAX_HOT_KEYS = 10_000

# Streaming keys can't be counted in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 32


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    skewed_like: DataFrame | None = None,
    n_bytes: int | None = None,
) -> DataFrame:
    """Join batch or streaming facts to a dimension that has one row per key.

    A dimension within the broadcast limit is broadcast to avoid shuffling the facts. Otherwise,
    hot keys are salted. If the facts are expensive to compute, pass `skewed_like` to detect hot
    keys from that DataFrame instead. Pass `n_bytes`, a known upper bound on the dimension's size,
    to skip measuring it.
    """
    if fits_broadcast(dimension, n_bytes):
        return facts.join(F.broadcast(dimension), key, how)
    if facts.isStreaming:
        num_salts = F.lit(_STREAM_SALT_BUCKETS)
    else:
        hot_keys = F.broadcast(
            _find_hot_keys(facts if skewed_like is None else skewed_like, key)
        )
        facts, dimension = (
            null_safe_join(df, hot_keys, [key], "left") for df in (facts, dimension)
        )
        num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dim.hint("merge"), [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def split_by_candidate_keys(
    facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the facts, without a shuffle, into rows that may match `keys_df` and rows that don't.

    This lets unmatched rows skip an expensive step that wouldn't change them. The candidates may
    include false positives: keys are compared by hash, and all facts are returned as candidates
    if there are too many hashes to broadcast.
    """
    hashes = keys_df.select(F.xxhash64(*keys).alias("_hash"))
    if not fits_broadcast(hashes):
        return facts, facts.limit(0)
    hashes = F.broadcast(hashes)
    condition = F.xxhash64(*keys) == F.col("_hash")
    return facts.join(hashes, condition, "left_semi"), facts.join(
        hashes, condition, "left_anti"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window function would process each group in a single task. Aggregating first and joining
    back lets AQE broadcast the totals or split skewed partitions.
    """
    totals = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(rows, totals, keys, "left")


def lookup_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `with_group_totals`, for a materialized table whose hot keys can be counted and salted."""
    keyed = rows.withColumn("_group", F.struct(*keys))
    totals = keyed.groupBy("_group").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(keyed, materialize(totals, "group-totals"), "_group").drop("_group")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the top hot keys, including null, with their salt bucket counts in `_salts`."""
    hot_keys = rows.groupBy(key).count().filter(F.col("count") > _ROWS_PER_TASK)
    top_keys = hot_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    num_salts = F.ceil(F.col("count") / _ROWS_PER_TASK).cast("int")
    return materialize(top_keys.select(key, num_salts.alias("_salts")), "hot-keys")


def size_in_memory(columns: Iterable[str]) -> Column:
    """Return an aggregate expression that estimates the broadcast size in bytes.

    File sizes are a poor estimate because paths compress tenfold in Parquet.
    """
    lengths = [f"coalesce(octet_length(CAST({name} AS string)), 0)" for name in columns]
    return F.expr(
        f"coalesce(sum({' + '.join([f'{_BYTES_PER_HASH_ENTRY}L', *lengths])}), 0)"
    )


def measure_bytes(rows: DataFrame) -> int:
    return rows.select(size_in_memory(rows.columns)).first()[0]


def fits_broadcast(rows: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether `rows` fits the broadcast limit, using `n_bytes` as its size if given."""
    spark = rows.sparkSession
    limit = spark.conf.get(
        BROADCAST_LIMIT_SETTING, None
    ) or _get_default_broadcast_limit(spark.sparkContext)
    return (measure_bytes(rows) if n_bytes is None else n_bytes) <= int(limit)


@cache
def _get_default_broadcast_limit(sc: SparkContext) -> int:
    """Cap the default limit by driver heap size, since a broadcast uses several times its size there."""
    max_heap_bytes = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(_DEFAULT_BROADCAST_LIMIT, max_heap_bytes // 16)
