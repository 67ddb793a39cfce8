"""Check whether two sequences meet an edit similarity threshold using banded alignment."""

from collections.abc import Hashable, Sequence

import numpy as np

from tillflow.llm.order_minhash import with_occurrences

# Number of alignment matrix rows computed together in one bit vector.
_STRIP_ROWS = 2048


def meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Return whether 1 - edit distance / max length is at least ``threshold``. The result is exact.

    Counting unmatched elements rejects most dissimilar pairs early. The band then starts narrow and
    widens only as needed, up to the maximum diagonal offset of an alignment within the threshold.
    """
    max_length = max(len(left), len(right))
    length_diff = abs(len(left) - len(right))
    max_distance = int((1 - threshold) * max_length + 1e-9)
    common = np.intersect1d(
        with_occurrences(left), with_occurrences(right), assume_unique=True
    )
    if max_length - len(common) > max_distance:
        return False
    rows = left.tolist()
    columns = right.tolist()
    band = length_diff + 64
    max_band = (max_distance + length_diff) // 2
    while banded_edit_distance(rows, columns, min(band, max_band)) > max_distance:
        if band >= max_band:
            return False
        band *= 8
    return True


def banded_edit_distance(
    rows: Sequence[Hashable],
    columns: Sequence[Hashable],
    band: int,
    strip_rows: int = _STRIP_ROWS,
) -> int:
    """Return the edit distance if it is at most ``band``, and otherwise an upper bound on it.

    Runs Myers' bit-vector algorithm in strips over the columns near the diagonal. ``deltas`` holds
    the differences between adjacent cells of the last completed row. The ``v_*`` and ``h_*`` bit
    vectors mark positive and negative vertical and horizontal deltas.
    """
    deltas = [1] * len(columns)
    for strip_start in range(0, len(rows), strip_rows):
        strip = rows[strip_start : strip_start + strip_rows]
        match_masks: dict[Hashable, int] = {}
        for row, element in enumerate(strip):
            match_masks[element] = match_masks.get(element, 0) | 1 << row
        last_bit = len(strip) - 1
        ones = v_pos = (2 << last_bit) - 1
        v_neg = 0
        for column in range(
            max(0, strip_start - band),
            min(len(columns), strip_start + len(strip) + band),
        ):
            delta = deltas[column]
            eq_mask = match_masks.get(columns[column], 0) | v_neg | (delta < 0)
            diag_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos | eq_mask) & ones
            h_pos = v_neg | ones ^ (diag_zero | v_pos)
            h_neg = v_pos & diag_zero
            deltas[column] = (h_pos >> last_bit) - (h_neg >> last_bit)
            h_pos = h_pos << 1 | (delta > 0)
            h_neg = h_neg << 1 | (delta < 0)
            v_pos = (h_neg | ones ^ (diag_zero | h_pos)) & ones
            v_neg = h_pos & diag_zero
    return len(rows) + sum(deltas)
