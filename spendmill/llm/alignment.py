"""Banded sequence alignment for checking similarity by longest common subsequence (LCS)."""

from math import ceil

import numpy as np

# Columns per tile, one bit each. Processing the band in tiles keeps memory linear in the input.
_TILE_SIZE = 2048

# Prevents floating-point error in a product such as 0.8 * 15 from requiring an extra match.
ROUNDING_TOLERANCE = 1e-6


def meets_alignment_threshold(
    first: np.ndarray, second: np.ndarray, threshold: float
) -> bool:
    """Check whether the LCS of two non-empty arrays covers at least `threshold` of the longer."""
    min_matches = ceil(threshold * max(len(first), len(second)) - ROUNDING_TOLERANCE)
    # Removing unshared items and the common prefix and suffix preserves the optimal alignment.
    first, second = _filter_shared_items(first, second), _filter_shared_items(
        second, first
    )
    for _ in ("start", "end"):
        prefix_len = _common_prefix_length(first, second)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
        min_matches = min_matches - prefix_len
    if min(len(first), len(second)) < min_matches:
        return False

    # An alignment outside this band skips too many items to meet the threshold.
    max_band = max(len(first), len(second)) - min_matches
    rows = first.tolist()
    columns = second.tolist()
    band = min(_TILE_SIZE, max_band)
    while banded_lcs_length(rows, columns, band) < min_matches:
        if band >= max_band:
            return False
        band = min(4 * band, max_band)
    return True


def banded_lcs_length(
    rows: list[int], columns: list[int], band: int, tile_size: int = _TILE_SIZE
) -> int:
    """Return the LCS length, restricted to the tiles within `band` of the diagonal.

    Uses the bit-parallel LCS recurrence (Hyyrö, 2004): a zero bit marks a column where the LCS
    length increases, and each row propagates a carry to the next tile.
    """
    carries, matches = bytearray(len(rows)), 0
    for tile_start in range(0, len(columns), tile_size):
        items = columns[tile_start : tile_start + tile_size]
        masks = {}
        for bit, item in enumerate(items):
            masks[item] = masks.get(item, 0) | 1 << bit
        width = len(items)
        state = full_mask = (1 << width) - 1
        for row in range(
            max(tile_start - band, 0), min(tile_start + width + band, len(rows))
        ):
            match_bits = state & masks.get(rows[row], 0)
            total = state + match_bits + carries[row]
            carries[row] = total >> width
            state = (total & full_mask) | (state ^ match_bits)
        matches += width - state.bit_count()
    return matches


def _filter_shared_items(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    others = np.sort(others)
    return items[others.take(np.searchsorted(others, items), mode="clip") == items]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
