"""Integer-valued vectors and exact arithmetic for components of any magnitude."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.columns import null_as_false

MAX_LONG = 2**63 - 1
# Every double of at least this magnitude is an integer.
MIN_INTEGRAL_DOUBLE = 2.0**52
# NumPy dtypes, fastest first, each with a safe upper bound for exact integer representation.
EXACT_INTEGER_LIMITS = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are non-null and finite. Never returns null."""
    return null_as_false(
        F.forall(vector, lambda component: F.abs(component.cast("double")) < math.inf)
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if the vector is not finite.

    Results are kept as doubles because a finite component can still overflow a long.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < MIN_INTEGRAL_DOUBLE, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.when(is_finite(vector), F.transform(vector, quantize_component))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with at least `min_width` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    """Zero-pad each matrix to match the widest one."""
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def unbounded(values: np.ndarray) -> np.ndarray:
    """Convert integer values to arbitrary-precision Python ints, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def max_norm(vectors: np.ndarray) -> float:
    """Return the maximum L2 norm along the last axis, with a lower bound of 1."""
    with np.errstate(over="ignore"):
        return float(np.linalg.norm(vectors.astype(np.float64), axis=-1).max(initial=1))


def cast_to_exact_dtype(max_value: float, *arrays: np.ndarray) -> list[np.ndarray]:
    """Cast the arrays to the fastest dtype that exactly represents every integer up to `max_value`."""
    for dtype, limit in EXACT_INTEGER_LIMITS.items():
        if max_value < limit:
            return [values.astype(dtype) for values in arrays]
    return list(map(unbounded, arrays))


def align_for_inner_products(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Pad two matrices to the same width and cast them so that inner products of their rows are exact."""
    return cast_to_exact_dtype(
        max_norm(left) * max_norm(right), *pad_to_same_width(left, right)
    )


def saturate_to_long(values: np.ndarray) -> np.ndarray:
    """Cast exact integers to longs, clamping overflow to +/-MAX_LONG to preserve ordering."""
    return (
        values.clip(-MAX_LONG, MAX_LONG) if values.dtype == object else values
    ).astype(np.int64)


def fail_on_overflow(score: Column) -> Column:
    """Pass an output score through, failing the job on overflow instead of returning an incorrect value."""
    return F.when(F.abs(score) < MAX_LONG, score).otherwise(
        F.raise_error("a score does not fit 64 bits")
    )
