"""NumPy and Arrow helpers for ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to roughly `target_size`. Items are never split."""
    starts = np.flatnonzero(changes(offsets(sizes)[:-1] // target_size))
    for start, stop in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, stop)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first item and wherever any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def range_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of `length` items that is true inside the given half-open ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def runs(mask: np.ndarray, split_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each maximal run of true values, splitting runs before each split point."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[split_points] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def build_struct_lists(
    row_count: int, rows: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row. `rows` holds each struct's row index and must be sorted ascending."""
    bounds = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of lists into their flattened values, treating null lists as empty."""
    return offsets(lists.value_lengths().fill_null(0).to_numpy())


def flatten_struct_lists(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of row indices followed by one array per named field."""
    structs = lists.flatten()
    return [
        row_indices(list_offsets(lists)),
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in names),
    ]
