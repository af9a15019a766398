"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997), vectorized across partitions."""

import numpy as np
import pyarrow as pa

from spreadlake.llm.arrays import sizes_to_bounds, flatten_bytes, is_run_start


def key_matrix(strings: pa.Array, width: int, reverse: bool = False) -> np.ndarray:
    """Encode strings of at most `width` bytes as rows of order-preserving 8-byte sort keys.

    Rows are zero-padded. With `reverse`, each string is read backward.
    """
    data, bounds = flatten_bytes(strings)
    sizes = np.diff(bounds)
    matrix = np.zeros((len(sizes), (width // 8 + 1) * 8), np.uint8)
    target = matrix[::-1] if reverse else matrix
    step = -1 if reverse else 1
    target[np.arange(matrix.shape[1]) < sizes[::step, None]] = np.frombuffer(
        data, np.uint8
    )[::step]
    return matrix.view(np.uint64).byteswap(inplace=True)


def multikey_quicksort(
    keys: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Sort the row indices in `order` within each group; `is_group_start` marks each group's first row.

    Each pass splits every unsorted partition three ways around a random pivot's key at the partition's
    current depth. Only rows equal to the pivot advance to the next key, so a shared prefix is read once.
    """
    order = order.copy()
    rng = np.random.default_rng(0)
    positions = np.arange(len(order))
    depths = np.zeros(len(order), np.int64)
    while True:
        is_unsorted = ~(is_group_start & np.roll(is_group_start, -1)) & (
            depths < keys.shape[1]
        )
        positions = positions[is_unsorted]
        depths = depths[is_unsorted]
        is_group_start = is_group_start[is_unsorted]
        if not len(positions):
            return order
        rows = order[positions]
        group_starts = np.flatnonzero(is_group_start)
        sizes = np.diff(group_starts, append=len(rows))
        values = keys[rows, depths]
        pivots = np.repeat(values[group_starts + rng.integers(sizes)], sizes)
        subpartition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        permutation = _partition_permutation(subpartition_ids, len(sizes))
        order[positions] = rows[permutation]
        depths = (depths + (values == pivots))[permutation]
        is_group_start = is_run_start(subpartition_ids[permutation])


def _partition_permutation(
    subpartition_ids: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return the permutation that orders each partition's rows as less than, equal to, then greater than its pivot."""
    counts = np.bincount(subpartition_ids, minlength=3 * n_partitions)
    offsets = sizes_to_bounds(counts)
    sides = subpartition_ids % 3
    permutation = np.empty(len(subpartition_ids), np.int64)
    for side in range(3):
        indices = np.flatnonzero(sides == side)
        shift = offsets[side:-1:3] - sizes_to_bounds(counts[side::3])[:-1]
        permutation[np.repeat(shift, counts[side::3]) + np.arange(len(indices))] = (
            indices
        )
    return permutation


def common_prefix_lengths(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP array: the leading bytes each row in `order` shares with the previous one (-1 for the first)."""
    lcp = np.full(len(order), 8 * keys.shape[1])
    lcp[:1] = -1
    pending = np.arange(1, len(order))
    for depth in range(keys.shape[1]):
        difference = keys[order[pending], depth] ^ keys[order[pending - 1], depth]
        differs = difference != 0
        unequal_bytes = (
            difference[differs].astype(">u8").view(np.uint8).reshape(-1, 8) != 0
        )
        lcp[pending[differs]] = 8 * depth + unequal_bytes.argmax(axis=1)
        pending = pending[~differs]
    return lcp
