"""Exact sequence alignment for verifying candidate matches found by hashing."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

_INITIAL_BAND_WIDTH = 32


def least_edits(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999), which encodes each column of the distance matrix as
    bitmasks of positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = (full_mask + 1) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
    return min_distance


def has_common_subsequence(left: np.ndarray, right: np.ndarray, min_len: int) -> bool:
    """Return whether the sequences have a common subsequence of at least ``min_len`` symbols.

    Drops symbols unique to either side and strips the common prefix and suffix, then runs a banded
    alignment on the rest. The band doubles until a match is found or a wider band cannot help.
    """
    if min(len(left), len(right)) < min_len:
        return False
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    for _ in ("front", "back"):
        shorter_len = min(len(left), len(right))
        matched = int(
            np.argmin(np.append(left[:shorter_len] == right[:shorter_len], False))
        )
        left = left[matched:][::-1]
        right = right[matched:][::-1]
        min_len = min_len - matched
    if min_len <= 0 or min(len(left), len(right)) < min_len:
        return min_len <= 0
    band = _INITIAL_BAND_WIDTH
    max_band = max(len(left), len(right)) - min_len
    while _banded_lcs_length(left, right, min(band, max_band)) < min_len:
        if band >= max_band:
            return False
        band *= 2
    return True


def _banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return the longest common subsequence length, matching positions at most ``band`` apart."""
    lcs = np.zeros(len(right) + 1, np.int32)
    for row, symbol in enumerate(left[: len(right) + band]):
        low = max(row - band, 0)
        high = min(row + band + 1, len(right))
        scores = np.maximum(
            lcs[low + 1 : high + 1], lcs[low:high] + (right[low:high] == symbol)
        )
        np.maximum.accumulate(scores, out=lcs[low + 1 : high + 1])
    return int(lcs.max())
