"""Order MinHash (Marçais et al., 2019): sketches that are sensitive to shingle order.

Each shingle is labelled with its occurrence index so that repeats are distinct. A sketch selects
the few labelled shingles with the smallest hashes and lists them in text order.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spendmill.llm.words import (
    GOLDEN_RATIO_64,
    HIGH_32_MASK,
    LOW_32_MASK,
    EncodedWords,
    combine_hashes,
    find_repeated_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
)


@dataclass(frozen=True)
class OrderMinHash:
    """Builds `sketches` sketches of `depth` shingles, each of `shingle_words` lowercased words.

    Two texts with an aligned fraction s match on a given sketch with a probability of about
    `(s / (2 - s)) ** depth` or more. With the defaults, the false negative rate is at most
    1 in 1,000 at s = 0.8, and 1 in 10 ** 8 at s = 0.9.
    """

    shingle_words: int = 5
    depth: int = 4
    sketches: int = 32
    seed: int = 0

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingle hashes, and the shingle count of each text.

        A text with too few words, including an empty one, is padded to a single shingle.
        """
        words = EncodedWords.split(texts)
        words = EncodedWords(
            pc.utf8_lower(words.vocabulary), words.codes, words.offsets
        )
        lengths = np.maximum(words.counts, self.shingle_words)
        offsets = lengths_to_offsets(lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        word_indices = np.repeat(offsets[:-1], words.counts) + lengths_to_positions(
            words.counts
        )
        padded[word_indices] = words.hashes()

        counts = lengths - self.shingle_words + 1
        starts = np.repeat(offsets[:-1], counts) + lengths_to_positions(counts)
        shingles = np.zeros(len(starts), np.uint64)
        for word_offset in range(self.shingle_words):
            shingles = combine_hashes(shingles, padded[starts + word_offset])
        return shingles, counts

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of shingle hashes for each text."""
        shingles, counts = self.shingles(texts)
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a 128-bit `fingerprint` of each text's words, and its sketches as `buckets`."""
        shingles, counts = self.shingles(texts)
        labelled = _hash_with_occurrence_index(shingles, counts)
        offsets = lengths_to_offsets(counts)
        positions = np.arange(len(labelled), dtype=np.uint64)
        buckets = np.empty((len(texts), self.sketches), np.uint64)
        for sketch_idx in range(self.sketches):
            multiplier = np.uint64(xxh3_64_intdigest(b"%d" % sketch_idx, self.seed) | 1)
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            ranks = labelled * multiplier
            ranks &= HIGH_32_MASK
            ranks |= positions
            selected_positions = np.empty((self.depth, len(texts)), np.int64)
            for min_positions in selected_positions:
                min_positions[:] = (
                    np.minimum.reduceat(ranks, offsets[:-1]) & LOW_32_MASK
                )
                ranks[min_positions] |= HIGH_32_MASK
            bucket = np.full(len(texts), multiplier)
            for shingle_positions in np.sort(selected_positions, axis=0):
                bucket = combine_hashes(bucket, labelled[shingle_positions])
            buckets[:, sketch_idx] = bucket

        fingerprints = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        bucket_offsets = np.arange(len(texts) + 1, dtype=np.int32) * self.sketches
        bucket_lists = pa.ListArray.from_arrays(
            bucket_offsets, buckets.view(np.int64).ravel()
        )
        columns = [pa.array(fingerprints, pa.binary()), bucket_lists]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "buckets"])


def _hash_with_occurrence_index(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each shingle with the number of its earlier occurrences in the same text."""
    order, is_repeat = find_repeated_hashes(shingles, lengths_to_segment_ids(counts))
    run_starts = np.flatnonzero(~is_repeat) + 1
    occurrence_idx = np.empty(len(shingles), np.uint64)
    occurrence_idx[order] = lengths_to_positions(
        np.diff(run_starts, prepend=0, append=len(shingles))
    )
    return combine_hashes(shingles, occurrence_idx * GOLDEN_RATIO_64)
