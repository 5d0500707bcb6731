"""Check whether two strings are within a bounded number of insertions, deletions or substitutions."""

from bisect import bisect_left


def is_within_edit_distance(first: str, second: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most `max_distance`.

    Uses Hyyrö's (2003) banded bit-parallel algorithm. A single integer encodes the
    `2 * max_distance + 1` diagonals centred on the main diagonal and shifts down one row per column.
    """
    longer, shorter = sorted((first, second), key=len, reverse=True)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return False
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]

    width = 2 * max_distance + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (max_distance + distance)
    rows = [None] * max_distance + list(longer)
    vert_pos = band_mask >> max_distance << max_distance
    vert_neg = 0
    for column, character in enumerate(shorter):
        matches = sum(
            1 << bit
            for bit, other in enumerate(rows[column : column + width])
            if other == character
        )
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        # Values never decrease along a diagonal, so exit early once the final cell's diagonal exceeds the limit.
        distance += not diag_zero & final_diagonal
        if distance > max_distance:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _common_prefix_length(longer: str, shorter: str) -> int:
    return bisect_left(
        range(1, len(shorter) + 1),
        True,
        key=lambda length: longer[:length] != shorter[:length],
    )
