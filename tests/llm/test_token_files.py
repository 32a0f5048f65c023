"""Tests for tokenization, range coding and token files. Some blocks are deliberately corrupted."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmill.llm.queries import token_file_round_trip
from spendmill.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from spendmill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    random_text,
    read_tokenizer_file,
    unpack_token_ids,
)
from tests.support import collect_sorted

TEXT_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u2003aZJé'sΣİ1.,<~語😀\u0301\u030c",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(
    max_size=20
)
TOKENIZERS = {
    name: read_tokenizer_file(name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
}


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, lengths = TOKENIZERS[name].encode(pa.array(texts, pa.string()), end_id=1)
    expected = [[*reference_token_ids(text, name), 1] for text in texts]
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(
    st.sampled_from([0, 1, 2, 511, 512, 513, 5000]),
    st.sampled_from([1, 2, 300, ID_LIMIT]),
)
def test_block_encoding_round_trips(num_tokens, vocab_size):
    ids = np.random.default_rng(num_tokens).zipf(1.2, num_tokens) % vocab_size
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_round_trips_max_vocab_and_rare_token_after_long_run():
    for ids in (
        np.random.default_rng(0).permutation(ID_LIMIT),
        np.append(np.zeros(200_000), 7),
    ):
        assert (decode_block(encode_block(ids)) == ids).all()
    with pytest.raises(ValueError, match="below"):
        encode_block(np.array([ID_LIMIT]))


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compresses_markov_source_of_each_order(order):
    """Each source uses 64 token IDs and is only predictable with a context of its own order."""
    rng = np.random.default_rng(0)
    transitions = rng.integers(64, size=(64, 64))
    ids = [0, 1]
    for noise, is_noise in zip(
        rng.integers(64, size=200_000), rng.random(200_000) < 0.1
    ):
        context = [0, 0, *ids[len(ids) - order :]][-2:]
        ids.append(noise if is_noise else transitions[*context])
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 2


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(50) % 7)
    bit_flipped = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in [*bit_flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_files_contain_all_rows_in_doc_id_order(spark, rows, tmp_path, as_if_large):
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        read_tokenizer_file(),
        1,
        block_tokens=300,
    )
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))
    ids_per_doc = [[*reference_token_ids(text), 1] for _, text, _ in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert [(*row[:3], unpack_token_ids(row.ids)) for row in actual] == expected


def test_blocks_decode_independently(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 40) for doc_id in range(30)}
    docs_df = documents(spark, texts.items())
    write_token_files(
        docs_df, str(tmp_path), read_tokenizer_file(), 1, block_tokens=400
    )

    blocks = pq.read_table(tmp_path / "blocks").to_pylist()
    assert len(blocks) > 4
    for block in blocks:
        ids_per_doc = [
            [*reference_token_ids(texts[doc_id]), 1] for doc_id in block["doc_ids"]
        ]
        assert decode_block(block["code"]).tolist() == sum(ids_per_doc, [])
        assert block["n_tokens"] - len(ids_per_doc[-1]) < 400


def test_round_trip_query_checksums_match_reference(spark, sample_folder, sample_rows):
    ids_per_doc = [
        np.array([*reference_token_ids(text), 1], "<u4") for _, text, _ in sample_rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(sample_rows, offsets, ids_per_doc)
    ]
    assert (
        sorted(collect_sorted(token_file_round_trip(spark, sample_folder))) == expected
    )
