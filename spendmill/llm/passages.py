"""Represent texts as bags of passages, each with word-level histogram features."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendmill.llm.words import (
    EncodedWords,
    combine_hashes,
    find_repeated_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    lengths_to_positions,
)

PASSAGE_WORDS = 64

# Classes for a word's first and last byte. Class 0 covers all other ASCII symbols.
_BYTE_CLASSES = [
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'()[]-",
    bytes(range(0x80, 0x100)),
]
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (k for k, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)

# Bins per histogram: word hash; first and last byte class; word length; and distance to the
# previous occurrence in the text of the same word, and of the same trigram.
_WORD_BINS = 128
_LENGTH_BINS = 16
_DISTANCE_BINS = 12
_BIN_COUNTS = [
    _WORD_BINS,
    _NUM_BYTE_CLASSES**2,
    _LENGTH_BINS,
    _DISTANCE_BINS,
    _DISTANCE_BINS,
]
NUM_FEATURES = sum(_BIN_COUNTS)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `NUM_FEATURES` counts per passage, and the passage count of each text.

    Texts are split evenly into passages of at most `PASSAGE_WORDS` words. An empty text yields one
    passage.
    """
    words = EncodedWords.split(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_ids = lengths_to_segment_ids(words.counts)
    index_in_bag = (
        lengths_to_positions(words.counts)
        * bag_sizes[text_ids]
        // words.counts[text_ids]
    )
    passage_ids = lengths_to_offsets(bag_sizes)[text_ids] + index_in_bag
    num_passages = bag_sizes.sum()
    histograms = [
        np.bincount(
            passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        for num_bins, bin_ids in zip(
            _BIN_COUNTS, _compute_word_bins(words, text_ids), strict=True
        )
    ]
    return np.hstack(histograms).astype(np.uint8), bag_sizes


def _compute_word_bins(words: EncodedWords, text_ids: np.ndarray) -> list[np.ndarray]:
    hashes = words.hashes()
    trigram_hashes = np.zeros(len(hashes), np.uint64)
    positions = lengths_to_positions(words.counts)
    for lag in range(3):
        trigram_hashes = combine_hashes(
            trigram_hashes, np.roll(hashes, lag) * (positions >= lag)
        )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    return [
        (hashes % _WORD_BINS).astype(np.int64),
        _compute_word_shapes(words.vocabulary)[words.codes],
        np.minimum(lengths - 1, _LENGTH_BINS - 1)[words.codes],
        _compute_distance_bins(hashes, text_ids),
        _compute_distance_bins(trigram_hashes, text_ids),
    ]


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    offsets = lengths_to_offsets(pc.binary_length(vocabulary).to_numpy())
    utf8_bytes = np.append(
        np.frombuffer(vocabulary.buffers()[2], np.uint8, offsets[-1]), np.uint8(0)
    )
    return (
        _BYTE_TO_CLASS[utf8_bytes[offsets[:-1]]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[utf8_bytes[offsets[1:] - 1]]
    )


def _compute_distance_bins(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Bin by bit length of the distance to the previous occurrence in the text, or 0 if none."""
    order, is_repeat = find_repeated_hashes(hashes, text_ids)
    bins = np.zeros(len(hashes), np.int64)
    bins[order[1:]] = np.frexp(np.diff(order) * is_repeat)[1]
    return np.minimum(bins, _DISTANCE_BINS - 1)
