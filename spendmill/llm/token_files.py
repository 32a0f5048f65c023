"""On-disk format for a tokenized corpus: range-coded blocks of whole documents, by ascending id.

`blocks/` has one Parquet row per block; see `range_coder` for the format of `code`. Parquet is only
a container that provides Spark's commit protocol, splittable files and support for any storage
backend. `shards/` holds the starting token offset of each task's blocks. It is written last, so a
partially written corpus can't be read.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_id, text_or_empty
from spendmill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from spendmill.llm.tokenizing import TokenizerFile, pack_token_ids
from spendmill.llm.words import lengths_to_offsets
from spendmill.llm.workers import Batches, map_batches, iter_text_chunks
from spendmill.operators.joins import lookup
from spendmill.session import scale_shuffle_partitions

_BLOCK_SCHEMA = (
    "shard int, shard_offset long, n_tokens long, "
    "doc_ids array<long>, doc_lengths array<long>, code binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Each row holds megabytes of compressed data, so the writer must check its size after every row.
_WRITER_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to a new folder.

    A block is flushed after the document that brings it to `block_tokens`, so a very long document
    produces a larger block. Null or empty text is encoded as just `end_id`. Duplicate rows are all
    written, rows with the same id are sorted by text, and null ids sort last. Other columns are
    ignored, and empty input produces a readable, empty corpus.
    """
    spark = docs.sparkSession
    order = F.asc_nulls_last("doc_id")
    texts = docs.select(doc_id(), text_or_empty())
    shards = texts.repartitionByRange(order).sortWithinPartitions(order, "text")
    encode = partial(
        _encode_shard, tokenizer=tokenizer, end_id=end_id, block_tokens=block_tokens
    )
    blocks = map_batches(
        shards.withColumn("shard", F.spark_partition_id()), encode, _BLOCK_SCHEMA
    )
    with scale_shuffle_partitions(docs):
        blocks.write.options(**_WRITER_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus into `doc_id`, `start` (global offset), `n_tokens` and `ids` per document."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    blocks = _read_blocks(spark, path)
    decoded = map_batches(blocks, _decode_blocks, f"shard int, {_DOCUMENT_SCHEMA}")
    start = (F.col("shard_start") + F.col("start")).alias("start")
    joined = lookup(decoded, shards, "shard", skewed_like=blocks)
    return joined.select("doc_id", start, "n_tokens", "ids")


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _encode_shard(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for docs in _tokenize_into_blocks(batches, tokenizer, end_id, block_tokens):
        id_lists = docs["ids"].combine_chunks()
        ids = id_lists.flatten().to_numpy()
        list_offsets = pa.array([0, len(docs)], pa.int32())
        yield pa.record_batch(
            {
                "shard": docs["shard"].combine_chunks()[:1],
                "shard_offset": [shard_offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays(
                    list_offsets, docs["doc_id"].combine_chunks()
                ),
                "doc_lengths": pa.ListArray.from_arrays(
                    list_offsets, id_lists.value_lengths()
                ),
                "code": [encode_block(ids)],
            }
        )
        shard_offset += len(ids)


def _tokenize_into_blocks(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, block_tokens: int
) -> Iterator[pa.Table]:
    """Yield one table of documents per block, with `text` replaced by `ids`."""
    buffered, remaining_tokens = [], block_tokens
    for chunk in iter_text_chunks(batches):
        ids, lengths = tokenizer.encode(chunk["text"], end_id)
        offsets = lengths_to_offsets(lengths)
        id_lists = pa.LargeListArray.from_arrays(offsets, ids)
        docs = chunk.drop_columns("text").append_column("ids", id_lists)
        start = 0
        while start < len(docs):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_tokens)),
                len(docs),
            )
            buffered.append(docs[start:stop])
            remaining_tokens -= offsets[stop] - offsets[start]
            start = stop
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_tokens = [], block_tokens
    if buffered:
        yield pa.Table.from_batches(buffered)


def _decode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids = decode_block(block["code"].as_py())
            lengths = block["doc_lengths"].values.to_numpy()
            if lengths.sum() != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths don't add up to the block's"
                )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(block["shard"], len(lengths)),
                    "doc_id": block["doc_ids"].values,
                    "start": block["shard_offset"].as_py()
                    + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": pack_token_ids(ids, lengths),
                }
            )
