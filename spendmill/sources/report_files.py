"""List report files and distribute reading them across the cluster.

A listing has one row per file with its `object_name` (the path relative to the report folder) and
`last_modified`. It also has either a `content` column with the file's bytes, or the `folder` from
which a task can stream the file, together with its `size_bytes`.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendmill.sources.folders import full_path
from spendmill.sources.parquet import single_row_df
from spendmill.sources.scratch import materialize
from spendmill.sources.tasks import files as tasks
from spendmill.tables import TIMESTAMP

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Reports are stored in year/month/day folders, so the listing is repartitioned at each level.
_PARALLEL_LISTING_DEPTH = 3

# Per-task limits on compressed bytes and file count. Files are about 10x larger when decompressed.
_MIN_BYTES_PER_TASK = 256 * 1024
_MOST_TASK_BYTES = 64 * 1024 * 1024
_MAX_FILES_PER_TASK = 5000

# Each load task writes a file, so cap small tasks to avoid many small files on a large cluster.
_MAX_SMALL_TASKS = 64


class Volume(NamedTuple):
    """File count, total stored size and largest file size for a listing."""

    files: int = 0
    total_bytes: int = 0
    largest_bytes: int = 0

    def plus(self, other: "Volume") -> "Volume":
        largest = max(self.largest_bytes, other.largest_bytes)
        return Volume(
            self.files + other.files, self.total_bytes + other.total_bytes, largest
        )

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count required by the per-task limits, or more to use idle cores."""
        max_useful_tasks = min(
            self.total_bytes // _MIN_BYTES_PER_TASK, _MAX_SMALL_TASKS
        )
        required_tasks = max(
            self.total_bytes / _MOST_TASK_BYTES, self.files / _MAX_FILES_PER_TASK, 1
        )
        return max(
            min(spark.sparkContext.defaultParallelism, max_useful_tasks),
            math.ceil(required_tasks),
        )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a report folder recursively on the executors, without opening any files.

    Every file is listed regardless of name or size; Spark's file sources would skip empty files
    and names starting with `_` or `.`. The listing fails if Arrow cannot access the file system.
    """
    uri = _to_arrow_uri(spark, folder)
    entries_df = single_row_df(spark).selectExpr(
        "'' AS object_name",
        f"CAST(NULL AS {TIMESTAMP}) AS last_modified",
        "CAST(NULL AS bigint) AS size_bytes",
        "false AS is_file",
    )
    for level in range(_PARALLEL_LISTING_DEPTH + 1):
        if level:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "object_name"
            )
        list_fn = partial(
            tasks.list_entries, folder=uri, recursive=level == _PARALLEL_LISTING_DEPTH
        )
        entries_df = _map_in_arrow(entries_df, list_fn, tasks.ENTRY_SCHEMA)
    files_df = materialize(entries_df.where("is_file").drop("is_file"), "listing")
    return files_df.withColumn("folder", F.lit(uri))


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits the `watched_folder` path once per trigger for its sink to list.

    This lets streaming and batch loads share the same file discovery logic.
    """
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return rate_reader.load().select(F.lit(folder).alias("watched_folder"))


def file_size_bytes(files: DataFrame) -> Column:
    """Return a column with each listed file's size in bytes, or 0 for a missing file."""
    if "size_bytes" in files.columns:
        return F.col("size_bytes")
    return F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")


def volume_aggregates(files: DataFrame) -> list[Column]:
    """Return the aggregate expressions for the fields of a `Volume`."""
    size = file_size_bytes(files)
    return [
        F.count("*"),
        F.coalesce(F.sum(size), F.lit(0)),
        F.coalesce(F.max(size), F.lit(0)),
    ]


def measure_volume(files: DataFrame) -> Volume:
    return Volume(*files.agg(*volume_aggregates(files)).first())


def map_files(
    files: DataFrame,
    read: tasks.FileReader,
    schema: pa.Schema,
    volume: Volume | None = None,
) -> DataFrame:
    """Distribute the listed files across partitions and return the rows `read` yields for each."""
    num_partitions = (volume or measure_volume(files)).tasks(files.sparkSession)
    source_col = "content" if "content" in files.columns else "folder"
    # Assign files round-robin, largest first, so partition sizes differ by about one file's size.
    sorted_df = files.sortWithinPartitions(file_size_bytes(files).desc(), "object_name")
    partition_id = (
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    ) % num_partitions
    assigned_df = sorted_df.select(
        "object_name",
        "last_modified",
        source_col,
        partition_id.cast("int").alias("turn"),
    )
    partitioned_df = assigned_df.repartitionById(num_partitions, "turn").drop("turn")
    return _map_in_arrow(
        partitioned_df, partial(tasks.read_each, read=read, schema=schema), schema
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return the `size_bytes` and SHA-256 `digest` of each listed file that still exists."""
    if "content" not in files.columns:
        return map_files(files, tasks.read_digest, tasks.DIGEST_SCHEMA)
    return files.where(F.col("content").isNotNull()).select(
        "object_name",
        "last_modified",
        file_size_bytes(files).alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
    )


def _map_in_arrow(rows: DataFrame, map_fn: Callable, schema: pa.Schema) -> DataFrame:
    return rows.mapInArrow(map_fn, from_arrow_schema(schema, prefer_timestamp_ntz=True))


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, _, path = full_path(spark.sparkContext, folder).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{quote(path.removeprefix('//'), safe='/:@')}"
