"""Helpers for Arrow batches inside Spark tasks: size-bounded chunking and NumPy views."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.llm.corpus import sanitized_text

MAX_CHUNK_BYTES = 2 * 2**20


def chunk_by_size(sizes: pa.Array, max_size: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes.to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory to the operating system when it finishes.

    Spark reuses Python workers across stages, and their allocators retain freed memory. Without this, an
    idle worker would stay at its peak memory usage, holding memory that the JVM needs.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        # With the system pool, Arrow and NumPy reuse each other's freed memory, and one release covers both.
        previous_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from task(batches)
        finally:
            # release_unused() acts on the current default pool, so the order of these calls matters.
            system_pool.release_unused()
            pa.set_memory_pool(previous_pool)
            previous_pool.release_unused()

    return wrapper


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the sanitized text column in chunks of up to ``max_bytes``, never splitting a document."""

    @releasing_memory
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_by_size(pc.binary_length(texts), max_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitized_text())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flat_view(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return list_array.flatten(), sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets. This is the inverse of :func:`flat_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct array from the given fields, in argument order."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
