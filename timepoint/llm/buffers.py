"""Viewing Arrow batches of texts as flat arrays inside a task."""

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into runs of about `limit` bytes, which bounds the memory of the work on each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """All batches of a task, cut by the size of their `text`."""
    release_memory()
    yield from (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], limit)
    )
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive tasks, and each allocator would keep its own peak."""
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some non-null texts end to end, and the offsets of their edges."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def to_binary_array(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of `data` between consecutive `edges`, without a copy."""
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, end to end."""
    edges = sizes_to_offsets(sizes)
    return np.repeat(firsts - edges[:-1], sizes) + np.arange(edges[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
