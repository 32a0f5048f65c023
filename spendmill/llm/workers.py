"""Run this package's Arrow functions on executors, processing text in bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import spendmill
from spendmill.llm.documents import text_or_empty
from spendmill.llm.words import lengths_to_offsets
from spendmill.sources.folders import Folder
from spendmill.sources.scratch import get_shared_folder

# Intermediate arrays are several times larger than the text; this size keeps them in CPU cache.
CHUNK_BYTES = 1 << 20

# Spark defaults to 64 MiB, and the executor and its Python worker each hold two off-heap copies.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply a function from this package with `mapInArrow`."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF that returns one value per text."""
    _prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_bounds(texts)]
        )
        pa.default_memory_pool().release_unused()
        return values

    return F.arrow_udf(apply_in_chunks, return_type)(text_or_empty())


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _chunk_bounds(batch["text"]))
        pa.default_memory_pool().release_unused()


def _chunk_bounds(texts: pa.Array) -> list[slice]:
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(texts)])
    ]


def _prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and distribute the package.

    The setting is not restored afterwards because plans are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    _distribute_package(spark.sparkContext, get_shared_folder(spark))


@cache
def _distribute_package(sc: SparkContext, shared_dir: str) -> None:
    """Make the package importable on executors so that worker caches persist across tasks."""
    package_dir = Path(spendmill.__file__).parent
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(sc, Folder(sc, shared_dir).make_until_exit("spendmill-code"))
    zip_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.qualified()}/{zip_name}")
