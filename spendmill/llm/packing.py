"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of 5,000 tokens becomes sequences of 4096, 512, 256, 128 and 8. Each batch is sampled from
a single length bucket, so no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.llm.documents import doc_id, text_or_empty
from spendmill.llm.prefix_sums import with_prefix_sum
from spendmill.llm.tokenizing import TokenizerFile, pack_token_ids
from spendmill.llm.words import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
)
from spendmill.llm.workers import Batches, map_batches, iter_text_chunks
from spendmill.operators.joins import lookup
from spendmill.sources.scratch import materialize

_PIECE_SCHEMA = "part int, place long, doc_id long, start long, length long, doc_tokens long, ids binary"


def build_power_of_two_sequences(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Return `sequence_id`, `length`, `ids`, `doc_id`, `start` and `doc_tokens` per sequence.

    Each document is terminated with `end_id` and split into pieces of `max_length`, then one piece
    per set bit of the remainder, longest first. A null or empty text yields one sequence containing
    only `end_id`. Rows are processed independently, including duplicates and rows with null ids.
    Other columns are ignored, and empty input produces empty output.

    Sequence ids are contiguous from 0, ordered by descending length and then by input order.
    Assigning them shuffles only counts, not token ids.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    texts = docs.select(doc_id(), text_or_empty())
    split_docs = partial(
        _split_into_pieces, tokenizer=tokenizer, end_id=end_id, max_length=max_length
    )
    pieces = materialize(map_batches(texts, split_docs, _PIECE_SCHEMA), "pieces")

    # Pieces with the same length and partition get consecutive sequence ids.
    piece_counts = materialize(pieces.groupBy("length", "part").count(), "runs")
    id_offsets = with_prefix_sum(
        piece_counts, [], [F.desc("length"), "part"], F.col("count"), "first_id"
    )
    offset_by_length = F.map_from_entries(
        F.collect_list(F.struct("length", "first_id"))
    )
    partition_offsets = materialize(
        id_offsets.groupBy("part").agg(offset_by_length.alias("first_ids")), "first-ids"
    )
    with_offsets = lookup(pieces, partition_offsets, "part")
    sequence_id = F.expr("first_ids[length] + place AS sequence_id")
    return with_offsets.select(
        sequence_id, "length", "ids", "doc_id", "start", "doc_tokens"
    )


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new Parquet directory, partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)


def _split_into_pieces(
    batches: Batches, tokenizer: TokenizerFile, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    emitted_counts = np.zeros(len(bucket_lengths), np.int64)
    for chunk in iter_text_chunks(batches):
        token_ids, doc_tokens = tokenizer.encode(chunk["text"], end_id)
        # Shape (documents, buckets): the piece count, and the first piece's index in its bucket.
        counts = doc_tokens[:, None] // bucket_lengths
        counts[:, 1:] %= 2
        first_indices = emitted_counts + np.cumsum(counts, axis=0) - counts
        emitted_counts += counts.sum(axis=0)

        doc_idx, bucket_idx = np.divmod(
            lengths_to_segment_ids(counts.ravel()), len(bucket_lengths)
        )
        lengths = bucket_lengths[bucket_idx]
        yield pa.record_batch(
            {
                "part": np.full(
                    len(doc_idx), TaskContext.get().partitionId(), np.int32
                ),
                "place": first_indices[doc_idx, bucket_idx]
                + lengths_to_positions(counts.ravel()),
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": lengths_to_offsets(lengths)[:-1]
                - lengths_to_offsets(doc_tokens)[doc_idx],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pack_token_ids(token_ids, lengths),
            }
        )
