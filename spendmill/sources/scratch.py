"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from spendmill.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder.

    Its contents are deleted when the application or an enclosing `short_lived_scratch` block exits.
    """
    parent = _scoped_scratch_folder.get() or _get_app_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate lineage and get accurate size stats."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when the block exits.

    Streaming jobs cannot defer cleanup until the application ends.
    """
    with Folder(spark.sparkContext, get_shared_folder(spark)).temporary(
        "spendmill"
    ) as path:
        token = _scoped_scratch_folder.set(path)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


@cache
def _get_app_folder(sc: SparkContext, shared_folder: str) -> str:
    return Folder(sc, shared_folder).make_until_exit("spendmill")
