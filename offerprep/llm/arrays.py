"""Array helpers that keep per-task memory usage bounded."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_bytes`` without splitting any text. An oversized text gets its own slice."""
    return (
        texts[chunk]
        for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def iter_text_blocks(
    batches: Iterable[pa.Array], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield a task's texts in blocks. After each, release freed memory that Arrow's allocator would retain."""
    for texts in batches:
        for block in iter_text_slices(texts, max_bytes):
            yield block
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def unpack_binary(array: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data as a flat array of ``dtype`` values, and each row's offset into it."""
    array = array.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets_buffer, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray, dtype: str) -> pa.Array:
    """Pack values into a binary array with one row per offset range. The inverse of ``unpack_binary``."""
    values = np.ascontiguousarray(values, dtype)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
