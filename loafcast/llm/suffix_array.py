"""Suffix array and longest common prefix (LCP) array construction for the bytes of one shard."""

import numpy as np

from loafcast.llm.arrays import uint64_windows, run_start_mask

# Number of bytes in the initial sort key. Each takes nine bits so that the end sentinel sorts before any byte.
_INITIAL_DEPTH = 7


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first `depth` bytes form a group. Sorting a group by the rank of the suffix
    `depth` bytes later doubles the depth. Singleton groups are already sorted and are skipped from then on.
    """
    size = len(data)
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[offset : offset + size]

    sorted_suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    active_indices = np.arange(size)
    suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(active_indices):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys[sort_order])
        group_ranks = np.maximum.accumulate(active_indices * is_group_start) + 1
        sorted_suffixes[active_indices], ranks[suffixes] = suffixes, group_ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        active_indices = active_indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << 32 | ranks[np.minimum(suffixes + depth, size)]
        depth *= 2
    return sorted_suffixes


def lcp_array(data: np.ndarray, sorted_suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in `sorted_suffixes` (Kasai et al., 2001).

    In text order, the end position of the common prefix never decreases. It stays the same while a suffix
    and its predecessor both advance by one byte, so only the other (irreducible) positions compare bytes.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[sorted_suffixes[1:]] = sorted_suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    irreducible_positions = np.flatnonzero(~is_reducible)
    prefix_ends = np.zeros(size, np.int64)
    prefix_ends[irreducible_positions] = irreducible_positions + _match_lengths(
        data, irreducible_positions, predecessors[irreducible_positions]
    )
    return (np.maximum.accumulate(prefix_ends) - np.arange(size))[sorted_suffixes]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    windows = uint64_windows(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    while len(active_pairs):
        offsets = lengths[active_pairs]
        difference = (
            windows[left[active_pairs] + offsets]
            ^ windows[right[active_pairs] + offsets]
        )
        lengths[active_pairs] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        )
        active_pairs = active_pairs[
            (difference == 0) & (offsets + 8 < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
