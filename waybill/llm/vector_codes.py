"""Vector compression by product quantisation, using Orchard's nearest-neighbour search (Orchard, 1991).

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. Every centroid has a list of neighbours sorted by distance. The search scans the list of the
current best centroid, at distance d, skipping visited centroids and switching lists when it finds a closer one. It
stops at the first neighbour beyond 2d, which cannot be closer by the triangle inequality, so the result is exact.

Training uses all rows. Each iteration is one pass with map-side aggregation per centroid, so the shuffle carries only
codebook-sized partial sums, however skewed the assignments are. Encoding requires no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import literal, with_materialized_columns
from waybill.llm.rows import pack_row, unpack_row
from waybill.llm.vectors import (
    MAX_LONG,
    cast_to_exact_dtype,
    is_finite,
    max_norm,
    to_matrix,
    saturate_to_long,
    unbounded,
)

# A centroid index must fit in one byte. Together, these limits bound the size of the codebooks sent to every task.
MAX_ENTRIES, MAX_WIDTH = 256, 2**15
# Number of vector components searched at once, chosen to keep the working arrays in the CPU cache.
SLICE_VALUES = 2**18
# Partial sums are shuffled as signed digits of this many bits to avoid overflow at any row count or magnitude.
DIGIT_BITS = 32


class OrchardIndex:
    """Sorted neighbour lists for all codebooks. `measured` counts the distance computations made by searches."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.reach = max_norm(entries)
        self.measured = 0
        (codebooks,) = cast_to_exact_dtype(4 * self.reach * self.reach, entries)
        pairwise = np.array(
            [[_squared_norms(cb - centroid) for centroid in cb] for cb in codebooks],
            codebooks.dtype,
        )
        self.neighbours = np.argsort(pairwise, axis=2, kind="stable")
        self.between = np.take_along_axis(pairwise, self.neighbours, axis=2)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index and squared distance. Ties go to the lower index.

        The search is vectorised across subvectors. Distances are squared, so the 2d bound becomes a factor of 4.
        """
        n_subspaces, k, sub_dim = self.entries.shape
        max_dist = 2 * (self.reach + max_norm(parts))
        points, entries, pairwise = cast_to_exact_dtype(
            max_dist * max_dist, parts, self.entries, self.between.ravel()
        )
        points = points.reshape(-1, sub_dim)
        entries = entries.reshape(-1, sub_dim)
        neighbours = self.neighbours.ravel()
        offsets = np.tile(np.arange(n_subspaces) * k, len(parts))
        best_idx = self._first_guesses(parts).ravel()
        active = np.arange(len(points))
        cursor = np.zeros(len(points), np.intp)
        best_dist = _squared_norms(points - entries[offsets + best_idx])
        visited = np.zeros((len(points), k), bool)
        visited[active, best_idx] = True
        while len(active):
            flat_idx = (offsets[active] + best_idx[active]) * k + cursor[active]
            within_bound = pairwise[flat_idx] <= 4 * best_dist[active]
            active = active[within_bound]
            candidate = neighbours[flat_idx[within_bound]]
            cursor[active] += 1
            is_new = ~visited[active, candidate]
            pending = active[is_new]
            candidate = candidate[is_new]
            visited[pending, candidate] = True
            dist = _squared_norms(
                points.take(pending, axis=0)
                - entries.take(offsets[pending] + candidate, axis=0)
            )
            is_better = (dist < best_dist[pending]) | (
                (dist == best_dist[pending]) & (candidate < best_idx[pending])
            )
            improved = pending[is_better]
            best_idx[improved], best_dist[improved], cursor[improved] = (
                candidate[is_better],
                dist[is_better],
                0,
            )
            active = active[cursor[active] < k]
        self.measured += int(np.count_nonzero(visited))
        return best_idx.reshape(-1, n_subspaces), best_dist.reshape(-1, n_subspaces)

    def _first_guesses(self, parts: np.ndarray) -> np.ndarray:
        """Pick a starting centroid with a similar component sum for each subvector. The choice only affects speed."""
        guesses = []
        for sums, targets in zip(
            self.entries.astype(float).sum(axis=2),
            parts.sum(axis=2, dtype=float).T,
            strict=True,
        ):
            order = np.argsort(sums)
            guesses.append(order[np.searchsorted(sums[order][:-1], targets)])
        return np.stack(guesses, axis=1)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _split_subvectors(
    vectors: pa.Array, shape: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield batches of vectors, zero-padded and split into subvectors to match the codebook shape."""
    n_subspaces, _, sub_dim = shape
    batch_size = max(1, SLICE_VALUES // (n_subspaces * sub_dim))
    for start in range(0, len(vectors), batch_size):
        rows = to_matrix(vectors[start : start + batch_size], n_subspaces * sub_dim)
        require(
            rows.shape[1] == n_subspaces * sub_dim,
            "a vector is longer than those that the codebooks were made for",
        )
        yield rows.reshape(-1, n_subspaces, sub_dim)


@dataclass(frozen=True)
class Codebooks:
    """Integer-valued centroids, stored with shape (subspaces, centroids, subvector dimension)."""

    entries: np.ndarray

    @classmethod
    def train(
        cls, df: DataFrame, parts: int = 16, entries: int = 64, iterations: int = 2
    ) -> "Codebooks":
        """Train codebooks on the integer-valued `vector` column. Materialize `df` first, as each iteration scans it.

        Centroids are initialised from the `entries` rows with the lowest `vec_id`, or all rows if there are fewer.
        Null ids sort last and ties are broken by vector. Each k-means iteration moves a centroid to the floored mean
        of its assigned subvectors and leaves unused centroids unchanged. Null vectors and those with a null or
        non-finite component are skipped. The rest, including duplicates, are zero-padded to the longest vector and
        to a multiple of `parts`. Other columns are ignored, and empty input produces empty codebooks.
        """
        require(
            parts >= 1 and iterations >= 0,
            "there must be a part at least, and no negative number of rounds",
        )
        require(
            1 <= entries <= MAX_ENTRIES,
            f"a codebook has from 1 to {MAX_ENTRIES} entries",
        )
        valid_df = df.select("vec_id", "vector").filter(is_finite("vector"))
        sub_dim = math.ceil(
            (valid_df.agg(F.max(F.size("vector"))).first()[0] or 1) / parts
        )
        require(
            parts * sub_dim <= MAX_WIDTH,
            f"vectors may have at most {MAX_WIDTH} components",
        )
        seeds = (
            valid_df.orderBy(F.asc_nulls_last("vec_id"), "vector")
            .limit(entries)
            .toArrow()["vector"]
        )
        codebooks = cls(
            unbounded(
                to_matrix(seeds, parts * sub_dim)
                .reshape(-1, parts, sub_dim)
                .swapaxes(0, 1)
            )
        )
        for _ in range(iterations if len(seeds) else 0):
            codebooks = codebooks._refined(valid_df)
        return codebooks

    def encode(self, df: DataFrame) -> DataFrame:
        """Return rows with a finite `vector`, adding `code` (one byte per subvector) and the squared `error`.

        Existing `code` and `error` columns are overwritten; all others are preserved. Encoding is deterministic
        and exact for components of any magnitude. `error` is null if it overflows a long.
        """
        entries = self.entries
        valid_df = df.filter(is_finite("vector"))
        require(
            entries.size or valid_df.isEmpty(),
            "codebooks without entries can encode nothing",
        )

        @F.arrow_udf("code binary, error long")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = OrchardIndex(entries) if entries.size else None
            for vectors in batches:
                yield pa.concat_arrays(
                    [
                        _encode(index, parts)
                        for parts in _split_subvectors(vectors, entries.shape)
                    ]
                )

        packed_df = with_materialized_columns(
            pack_row(valid_df, vector=F.col("vector")), found=encode_udf("vector")
        )
        return unpack_row(packed_df.select("row", "found.*"), "code", "error")

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector of doubles from its code. Return null for a null code."""
        codebooks = literal(
            self.entries.astype(float).tolist(), "array<array<array<double>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return F.get(
                codebook,
                F.conv(F.hex(F.substring(code, subspace + 1, F.lit(1))), 16, 10).cast(
                    "int"
                ),
            )

        return F.flatten(F.transform(codebooks, lookup_centroid))

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components. Codes are comparable only if digests match."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def _refined(self, valid_df: DataFrame) -> "Codebooks":
        entries = self.entries
        digits_df = valid_df.select("vector").mapInArrow(
            lambda batches: _sum_by_centroid(entries, batches),
            "slot long, place int, digit long",
        )
        totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), object)
        digit_sums = digits_df.groupBy("slot", "place").sum("digit").toArrow()
        slot, place, digit = (column.to_numpy() for column in digit_sums.columns)
        np.add.at(
            totals.reshape(-1), slot, unbounded(digit) << unbounded(place * DIGIT_BITS)
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        return Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), entries))


def _encode(index: OrchardIndex, parts: np.ndarray) -> pa.Array:
    labels, distances = index.nearest(parts)
    (distances,) = cast_to_exact_dtype(
        int(distances.max()) * distances.shape[1], distances
    )
    errors = saturate_to_long(distances.sum(axis=1))
    codes = pa.Array.from_buffers(
        pa.binary(parts.shape[1]),
        len(parts),
        [None, pa.py_buffer(labels.astype(np.uint8))],
    )
    columns = [codes.cast(pa.binary()), pa.array(errors, mask=errors == MAX_LONG)]
    return pa.StructArray.from_arrays(columns, ["code", "error"])


def _sum_by_centroid(
    entries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's subvector sums per centroid as signed digits, with the count as an extra component."""
    n_subspaces, k, sub_dim = entries.shape
    index = OrchardIndex(entries)
    totals = np.zeros((n_subspaces * k, sub_dim + 1), object)
    for parts in (
        parts
        for batch in batches
        for parts in _split_subvectors(batch["vector"], entries.shape)
    ):
        assignments = (index.nearest(parts)[0] + np.arange(n_subspaces) * k).ravel()
        augmented = np.pad(
            parts.reshape(-1, sub_dim), ((0, 0), (0, 1)), constant_values=1
        )
        (augmented,) = cast_to_exact_dtype(max_norm(parts) * len(parts), augmented)
        sums = np.zeros(totals.shape, augmented.dtype)
        np.add.at(sums, assignments, augmented)
        totals += unbounded(sums)
    remaining = totals.ravel()
    half_base = 2 ** (DIGIT_BITS - 1)
    for place in count():
        if not len(slots := np.flatnonzero(remaining)):
            return
        digit = (remaining + half_base) % (2 * half_base) - half_base
        places = np.full(len(slots), place, np.int32)
        yield pa.record_batch(
            {"slot": slots, "place": places, "digit": digit[slots].astype(np.int64)}
        )
        remaining = (remaining - digit) >> DIGIT_BITS
