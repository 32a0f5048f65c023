"""Worker-local cache of expensive per-word results, using flat buffers instead of Python objects."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendmill.llm.words import HIGH_32_MASK, LOW_32_MASK, hashes_of, lengths_to_offsets


class WordCache:
    """Bounded cache of the bytes that `compute` returns for each word in an array.

    Words are looked up by hash and verified bytewise, so a collision only causes recomputation.
    When full, the cache evicts its newer half, since frequent words tend to be seen first.
    """

    _CAPACITY = 1 << 20
    _LONGEST_KEPT = 64

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words, self._results = (
            _ByteStringPool(self._CAPACITY, self._LONGEST_KEPT) for _ in range(2)
        )
        # Sorted entries, each with a word's hash in the high 32 bits and its slot in the low 32.
        self._index = np.empty(0, np.uint64)

    def __call__(self, vocabulary: pa.Array) -> pa.LargeBinaryArray:
        words = vocabulary.cast(pa.large_binary())
        hashes = hashes_of(vocabulary) & HIGH_32_MASK
        slots = self._places(hashes)
        is_miss = pc.not_equal(self._words.take(slots), words).fill_null(True)
        miss_indices = np.flatnonzero(is_miss)
        computed = self._compute(vocabulary.take(miss_indices)).cast(pa.large_binary())
        results = pc.replace_with_mask(self._results.take(slots), is_miss, computed)
        self._remember(hashes[miss_indices], words.take(miss_indices), computed)
        return results

    def _places(self, hashes: np.ndarray) -> pa.Array:
        """Return the candidate slot for each hash, or all nulls if the cache is empty."""
        if not len(self._index):
            return pa.nulls(len(hashes), pa.uint64())
        # Search in ascending order for better CPU cache locality.
        order = np.argsort(hashes)
        entries = np.empty_like(hashes)
        entries[order] = self._index.take(
            np.searchsorted(self._index, hashes[order]), mode="clip"
        )
        return pa.array(entries & LOW_32_MASK)

    def _remember(self, hashes: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        half_capacity = self._CAPACITY // 2
        lengths = np.maximum(pc.binary_length(words), pc.binary_length(results))
        cacheable = np.flatnonzero(lengths <= self._LONGEST_KEPT)[:half_capacity]
        if len(self._index) + len(cacheable) > self._CAPACITY:
            self._index = self._index[self._index & LOW_32_MASK < half_capacity]
        first = len(self._index)
        self._words.put(first, words.take(cacheable))
        self._results.put(first, results.take(cacheable))
        entries = np.sort(
            hashes[cacheable]
            | np.arange(first, first + len(cacheable), dtype=np.uint64)
        )
        self._index = np.insert(
            self._index, np.searchsorted(self._index, entries), entries
        )


class _ByteStringPool:
    """Contiguous storage for byte strings. Only the used part of each buffer consumes memory."""

    def __init__(self, capacity: int, max_length: int):
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._data = np.empty(capacity * max_length, np.uint8)
        self._count = 0

    def put(self, first: int, values: pa.Array) -> None:
        """Replace all entries from slot `first` onward. `values` must be an unsliced array."""
        offsets = self._offsets[first] + lengths_to_offsets(
            pc.binary_length(values).to_numpy()
        )
        start, end = offsets[0], offsets[-1]
        self._count = first + len(values)
        self._offsets[first : self._count + 1] = offsets
        self._data[start:end] = np.frombuffer(
            values.buffers()[2], np.uint8, end - start
        )

    def take(self, slots: pa.Array) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self._count, buffers).take(
            slots
        )
