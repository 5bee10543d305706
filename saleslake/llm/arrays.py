"""Vectorized NumPy utilities for batches of texts: hashing, ragged arrays and table lookups."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def keyed_hash(keys: np.ndarray | int, values: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash per key and value: the SplitMix64 output at index ``values`` for the seed ``keys``."""
    state = (np.atleast_1d(values).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    state = state + np.atleast_1d(keys).astype(np.uint64, copy=False)
    state ^= state >> np.uint64(30)
    state *= FIRST_MULTIPLIER
    state ^= state >> np.uint64(27)
    state *= SECOND_MULTIPLIER
    state ^= state >> np.uint64(31)
    return state


def hashes_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a uniformly distributed float in [0, 1)."""
    return (hashes >> np.uint64(11)) * 2.0**-53


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each with a total size below ``limit`` when its last item is excluded."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def build_list_array(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values, mask=null_mask
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow list array, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, right-padding each row with zeros to ``width``."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < list_lengths(lists)[:, None]] = values
    return matrix


class LookupTable:
    """An immutable mapping between non-negative integers, with vectorized lookups that need no probing.

    Uses perfect hashing: keys are split into small buckets, and each bucket tries multipliers until one maps all of
    its keys to free slots.
    """

    def __init__(self, mapping: dict[int, int], default: int):
        keys = np.fromiter(mapping, np.uint64, len(mapping))
        bits = max(len(keys).bit_length(), 2)
        self._default = default
        self._bucket_shift = np.uint64(65 - bits)
        self._slot_shift = np.uint64(63 - bits)
        self._multipliers = np.ones(1 << (bits - 1), np.uint64)

        occupancy = np.zeros(2 << bits, np.int64)
        pending_keys = keys
        while len(pending_keys):
            buckets = self._buckets(pending_keys)
            self._multipliers[buckets] = keyed_hash(
                self._multipliers[buckets], buckets
            ) | np.uint64(1)
            slots = self._slots(pending_keys)
            has_collision = (occupancy + np.bincount(slots, minlength=len(occupancy)))[
                slots
            ] > 1
            needs_retry = np.isin(buckets, buckets[has_collision])
            occupancy[slots[~needs_retry]] = 1
            pending_keys = pending_keys[needs_retry]

        self._keys = np.zeros(len(occupancy), np.uint64)
        self._values = np.full(len(occupancy), default, np.int32)
        self._keys[self._slots(keys)], self._values[self._slots(keys)] = keys, list(
            mapping.values()
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.int64, copy=False).view(np.uint64)
        slots = self._slots(keys)
        return np.where(
            self._keys.take(slots) == keys, self._values.take(slots), self._default
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> self._bucket_shift).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (~keys * self._multipliers.take(self._buckets(keys))) >> self._slot_shift
        ).view(np.int64)
