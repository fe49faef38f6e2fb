"""Working on Arrow batches inside tasks, a slice of bounded size at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.llm.rows import sanitize_text

# Working arrays take some tens of bytes for each byte of text, so this bounds a task's memory.
SLICE_BYTES = 2**20


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of non-null texts with about `size` bytes each. A text is never cut."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size, prepend=-1))
    for first, last in pairwise([*cuts, len(texts)]):
        yield texts[first:last]


def map_texts(
    text: Column | str,
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_BYTES,
) -> Column:
    """A column that `compute` makes from slices of texts, in which null has become empty."""

    @F.arrow_udf(returns)
    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(piece) for piece in iter_text_slices(texts, size)]
        )

    return over_slices(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit keys evenly and one to one. The constants are those of the SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The probability that belongs to each log-odds, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
