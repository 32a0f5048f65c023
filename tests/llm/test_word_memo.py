"""Tests that the word cache returns correct results even when entries are not retained."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendmill.llm import word_memo
from spendmill.llm.word_memo import WordCache


def assert_upper_case(cache: WordCache, words: list[str]) -> None:
    actual = cache(pa.array(words, pa.string())).to_pylist()
    assert actual == [word.upper().encode() for word in words]


def test_each_word_is_computed_once():
    computed_words = []

    def compute(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(compute)
    for words in [], ["a", "é", ""], ["b", "", "a\0"], ["a", "b", "é"], []:
        assert_upper_case(cache, words)
    assert computed_words == ["a", "é", "", "b", "a\0"]


def test_full_cache_returns_all_results(monkeypatch):
    monkeypatch.setattr(WordCache, "_CAPACITY", 4)
    cache = WordCache(pc.utf8_upper)
    for min_length in [*range(0, 80, 5), 0]:
        assert_upper_case(
            cache, ["x" * length for length in range(min_length, min_length + 9)]
        )


def test_hash_collisions_return_correct_results(monkeypatch):
    monkeypatch.setattr(
        word_memo, "hashes_of", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = WordCache(pc.utf8_upper)
    for words in ["a", "b"], ["b", "c", "a", "b"]:
        assert_upper_case(cache, words)
