"""Helpers for converting between Arrow batches and NumPy arrays within a task, in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**22


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every index below the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to allocate several per-byte index arrays for."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), MAX_SLICE_BYTES
    )


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers, treating nulls as empty. The data is zero-copy if there are no nulls."""
    values = texts.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a data buffer and offsets without copying `data`."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a list-of-structs array from list offsets and the given fields."""
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        pa.StructArray.from_arrays([*fields.values()], [*fields]),
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, yielding each batch with its group offsets.

    Unlike a grouped map, this yields thousands of small groups at once.
    """
    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        is_group_start = np.arange(combined.num_rows) == 0
        for key in keys:
            is_group_start[1:] |= (
                np.diff(combined[key].dictionary_encode("encode").indices.to_numpy())
                != 0
            )
        group_starts = np.flatnonzero(is_group_start)
        if len(group_starts) > 1:
            yield combined.slice(0, group_starts[-1]), group_starts
        pending_group = combined.slice(group_starts[-1]) if len(group_starts) else None
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
