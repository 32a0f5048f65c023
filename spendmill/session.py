"""Spark session performance tuning. None of these settings affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cycle of the jobs generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load writes a few months and the load results at once; concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Late charges are always accepted, so aggregation state never expires. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Above this limit, the overhead of small shuffle blocks outweighs the cost of spilling.
_MAX_PARTITIONS = 20_000

# Above this limit, a task spends too long opening small files sequentially.
_MAX_FILES_PER_SPLIT = 256


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. Cluster config and `settings` override the tuning defaults."""
    builder = SparkSession.builder.appName("spendmill")
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    _set_conf_defaults(spark, TUNING_CONF)
    return spark


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_CONF
) -> Iterator[None]:
    """Apply any `settings` the session hasn't already set, and unset them on exit."""
    added_keys = _set_conf_defaults(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def splits_of(spark: SparkSession, split_bytes: int) -> Iterator[None]:
    """Read files within the block in full splits of `split_bytes`, even if that leaves cores idle.

    This bounds the data a task holds at once, so it temporarily overrides the session's settings.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": str(split_bytes // _MAX_FILES_PER_SPLIT),
        # A union of single-partition inputs would otherwise run as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    previous = {
        key: value
        for key in settings
        if (value := spark.conf.get(key, None)) is not None
    }
    for key in previous:
        spark.conf.set(key, settings[key])
    try:
        with tuned(spark, settings):
            yield
    finally:
        # Skip unchanged values: another thread's block may have set them and will revert them.
        for key, value in previous.items() - settings.items():
            spark.conf.set(key, value)


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Start shuffles within the block with one partition per input split of a stored table.

    This keeps partition sizes stable as the table grows. AQE coalesces the small partitions.
    """
    return _scale_partitions(
        df, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )


def scale_state_partitions(backlog: DataFrame) -> AbstractContextManager[None]:
    """Use one state partition per input split of `backlog` for streams started within the block.

    The partition count is fixed at a stream's first start. An explicit session value overrides it.
    """
    return _scale_partitions(backlog, "spark.sql.shuffle.partitions")


def _scale_partitions(df: DataFrame, conf_key: str) -> AbstractContextManager[None]:
    spark = df.sparkSession
    n_splits = min(df.select().rdd.getNumPartitions(), _MAX_PARTITIONS)
    n_partitions = str(
        max(n_splits, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return tuned(spark, {conf_key: n_partitions})


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
