"""NumPy helpers for ragged arrays, represented as flat values plus row start ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    run_start_mask = np.zeros(len(columns[0]), bool)
    run_start_mask[:1] = True
    for values in columns:
        run_start_mask[1:] |= values[1:] != values[:-1]
    return run_start_mask


def is_in_multi_row_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Flag the rows that belong to a run of two or more rows."""
    return ~(run_start_mask & np.append(run_start_mask[1:], True))


def run_bounds(run_start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) index of each run."""
    bounds = np.append(np.flatnonzero(run_start_mask), len(run_start_mask))
    return bounds[:-1], bounds[1:]


def merge_spans(
    num_rows: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans into a sorted list for each of ``num_rows`` rows."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    # Offset each row past the previous one so a single cumulative maximum works for all rows.
    row_offsets = rows * (int(ends.max(initial=0)) + 1)
    max_ends = np.maximum.accumulate(ends[order] + row_offsets) - row_offsets
    run_start_mask = is_run_start(rows)
    run_start_mask[1:] |= starts[1:] > max_ends[:-1]
    run_starts, run_ends = run_bounds(run_start_mask)
    spans = pa.StructArray.from_arrays(
        [starts[run_starts], max_ends[run_ends - 1]], ["start", "end"]
    )
    return to_list_array(
        np.searchsorted(rows[run_starts], np.arange(num_rows + 1)), spans
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and value of every list element, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return offsets_to_row_indices(lengths_to_offsets(lengths)), lists.flatten()


def flatten_spans(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into row indices, starts and ends."""
    rows, spans = flatten_lists(lists)
    return rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
