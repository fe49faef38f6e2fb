"""Helpers for processing Arrow batches in bounded memory.

A Spark batch can hold thousands of rows or tens of megabytes, so a burst of large messages reaches Python at once.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa

# Values take at least ten times as much memory once converted to Python objects.
MAX_SLICE_BYTES = 2**20


def slice_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive zero-copy slices of at most `max_bytes`. A single-row slice may exceed the limit."""
    if len(batch) <= 1 or batch.nbytes <= max_bytes:
        yield batch
    else:
        mid = len(batch) // 2
        yield from slice_batch(batch[:mid], max_bytes)
        yield from slice_batch(batch[mid:], max_bytes)


def map_slices(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply an element-wise `func` to `values` one small slice at a time and concatenate the results."""
    result = pa.concat_arrays(
        [func(chunk) for chunk in slice_batch(values, MAX_SLICE_BYTES)]
    )
    release_memory()
    return result


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Spark reuses Python workers, which would otherwise stay at peak size."""
    pa.default_memory_pool().release_unused()
