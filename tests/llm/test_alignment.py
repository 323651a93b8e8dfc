"""Test the optimized alignment algorithms against textbook dynamic programming versions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wattmill.llm.alignment import has_common_subsequence, least_edits

sequences = st.lists(st.integers(0, 3), max_size=90)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_symbol in left:
        prev_row, row = row, [0]
        for j, right_symbol in enumerate(right):
            row.append(
                max(
                    prev_row[j] + (left_symbol == right_symbol),
                    prev_row[j + 1],
                    row[-1],
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(sequences, sequences)
def test_least_edits_matches_reference(pattern, text):
    assert least_edits(pattern, text) == reference_edit_distance(pattern, text)


@settings(deadline=None, max_examples=300)
@given(sequences, sequences)
def test_has_common_subsequence_up_to_lcs_length(left, right):
    lcs_length = reference_lcs_length(left, right)
    assert has_common_subsequence(np.array(left), np.array(right), lcs_length)
    assert not has_common_subsequence(np.array(left), np.array(right), lcs_length + 1)


def test_alignment_band_widens_for_moved_block():
    symbols = np.arange(1_000)
    assert has_common_subsequence(symbols, np.roll(symbols, 150), 850)
    assert not has_common_subsequence(symbols, np.roll(symbols, 150), 851)
