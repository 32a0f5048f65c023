import zlib

import numpy as np
import pytest

from spendmill.llm.packing import build_power_of_two_sequences, write_length_buckets
from spendmill.llm.queries import power_of_two_pieces
from tests.llm.corpora import documents, reference_token_ids, read_tokenizer_file
from tests.support import assert_same_rows, collect_sorted


def reference_greedy_packing(rows: list[tuple], max_length: int) -> list[tuple]:
    sequences = []
    for doc_id, text, _ in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        start = 0
        while remaining := len(ids) - start:
            length = min(max_length, 2 ** (remaining.bit_length() - 1))
            sequences.append(
                (doc_id, start, length, len(ids), ids[start : start + length].tobytes())
            )
            start += length
    return sequences


def test_every_token_is_packed_exactly_once(spark, rows, as_if_large):
    actual = build_power_of_two_sequences(
        documents(spark, rows), read_tokenizer_file(), 2, 256
    ).toArrow()

    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
    assert_same_rows(
        collect_sorted(actual, *columns), reference_greedy_packing(rows, 256)
    )
    sorted_by_id = actual.sort_by("sequence_id")
    assert sorted_by_id["sequence_id"].to_pylist() == list(range(len(actual)))
    assert sorted_by_id["length"].to_pylist() == sorted(
        actual["length"].to_pylist(), reverse=True
    )


def test_output_is_partitioned_by_length(spark, tmp_path):
    sequences_df = build_power_of_two_sequences(
        documents(spark, [(1, "a " * 10)]), read_tokenizer_file(), 2
    )
    write_length_buckets(sequences_df, str(tmp_path / "buckets"))
    partition_dirs = {path.name for path in tmp_path.glob("buckets/length=*")}
    assert partition_dirs == {"length=8", "length=2", "length=1"}


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        build_power_of_two_sequences(
            documents(spark, []), read_tokenizer_file(), 2, 1000
        )


def test_query_returns_checksum_per_sequence(spark, sample_folder, sample_rows):
    result_df = power_of_two_pieces(spark, sample_folder)
    expected = [
        (*metadata, zlib.crc32(ids), 0)
        for *metadata, ids in reference_greedy_packing(sample_rows, 4096)
    ]
    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"]
    assert_same_rows(collect_sorted(result_df, *columns), expected)
