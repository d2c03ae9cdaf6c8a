"""Helpers to limit Arrow batch sizes within a task and view their buffers as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of `data` between `offsets`, without copying `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding the last row, is less than `limit`."""
    boundaries = [
        0,
        *(
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
        ).tolist(),
        len(sizes),
    ]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    )


def chunk_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string array into slices of approximately `max_bytes`."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each as soon as its total size reaches `limit`."""
    buffered, remaining = [], limit
    for batch in batches:
        while batch.num_rows:
            cumulative_sizes = np.cumsum(get_row_sizes(batch))
            split_index = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, batch.num_rows
            )
            buffered.append(batch[:split_index])
            batch = batch[split_index:]
            remaining = remaining - cumulative_sizes[split_index - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], limit
    if buffered:
        yield pa.concat_batches(buffered)
