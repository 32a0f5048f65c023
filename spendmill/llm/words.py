"""Dictionary-encode the words in a batch of texts for counting, sorting and hashing in NumPy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multiplier of Fibonacci hashing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_32_MASK = np.uint64(0xFFFFFFFF)
HIGH_32_MASK = ~LOW_32_MASK


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    Text i consists of `vocabulary[code] for code in codes[offsets[i] : offsets[i + 1]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, equivalent to matching `WORD_PATTERN`."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Self:
        """Encode lists of words, dropping empty strings."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        codes = encoded.indices.to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return hashes_of(self.vocabulary)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])


def hashes_of(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given contiguous segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given contiguous segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_repeated_hashes(
    hashes: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices sorted by hash and a duplicate flag for each entry after the first.

    A duplicate has the same segment ID and high 32 hash bits as the previous entry. Packing the
    index into the low 32 bits lets a plain sort replace a stable argsort, which is ten times slower.
    """
    keys = np.sort(hashes & HIGH_32_MASK | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & LOW_32_MASK).astype(np.int64)
    return order, (keys[1:] ^ keys[:-1] <= LOW_32_MASK) & (
        np.diff(segment_ids[order]) == 0
    )


def combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit hash. The result is order-dependent."""
    mixed = (state ^ values) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))
