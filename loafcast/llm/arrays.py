"""Hashing and grouping on numpy arrays, for use inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any group of their bits is evenly spread."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hashes that agree only where both the hash and the salt do."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_RATIO_64)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position and the end, the next eight bytes as a little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range. Short ones, as most words are, need no Python call."""
    ahead = uint64_windows(data)
    lengths = ends - starts
    hashes = salt_hashes(
        ahead[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    medium = np.flatnonzero((lengths > 8) & (lengths <= 16))
    hashes[medium] = mix64(hashes[medium] ^ ahead[ends[medium] - 8])
    long = np.flatnonzero(lengths > 16)
    raw = data.tobytes()
    cuts = map(slice, starts[long].tolist(), ends[long].tolist())
    hashes[long] = np.fromiter(
        map(xxh3_64_intdigest, map(raw.__getitem__, cuts)), np.uint64, len(long)
    )
    return hashes


def hash_windows(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each position that leaves room, one hash of the values at the ascending offsets from it."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the group that each element lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Each element's place within its group, from 0."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group; 0 for an empty one."""
    filled = np.flatnonzero(np.diff(bounds))
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before. The first always does."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The groups as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
