"""Exact top-k inner product search with pivot-table pruning (Micó, Oncina and Vidal, 1994).

The table stores each vector's distance to a set of pivots. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on their distance d. Since
q·x = (|q|² + |x|² - d²) / 2, this gives an upper bound on their score. Candidates are
scored in descending order of that bound until none can enter the top k.

Each task searches a block of queries against a shard of the table, so task memory is bounded and only the pivots
are broadcast. Pruning works well on clustered data and poorly on uniform high-dimensional data. The result is
exact either way.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import with_materialized_columns
from waybill.llm.batches import lists
from waybill.llm.vectors import (
    align_for_inner_products,
    is_finite,
    to_matrix,
    pad_to_same_width,
    saturate_to_long,
    fail_on_overflow,
)
from waybill.operators.skew import top_n_per_group
from waybill.sources.storage import materialize

# Distances are stored in single precision; this tolerance loosens bounds by far more than the rounding error.
DISTANCE_TOLERANCE = 1e-6
# Distances are clipped to this value. Clipping only shrinks the difference between two, so bounds stay valid.
MAX_DISTANCE = 1e30
INITIAL_BATCH_SIZE = 64
MAX_TASKS = 2**16


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Materialize the valid ids and vectors, with a `serial` salt that distributes even duplicate rows uniformly."""
    vectors = with_materialized_columns(
        df.select("vec_id", "vector"), vector=F.col("vector")
    )
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & is_finite("vector"))
    salt = F.xxhash64(F.monotonically_increasing_id()).alias("serial")
    return materialize(valid_df.select(F.col("vec_id").cast("long"), "vector", salt))


@dataclass(frozen=True)
class PivotTable:
    """A search index of materialized integer vectors and their distances to the pivots."""

    rows: DataFrame
    size: int
    pivots: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, num_pivots: int = 32, sample_rows: int = 4096
    ) -> "PivotTable":
        """Index the `vec_id` and `vector` columns, selecting well-separated pivots from at most `sample_rows` rows.

        Components are integers of any magnitude. Rows with a null id, a null vector, or a null or non-finite
        component are dropped. Shorter vectors are treated as zero-padded. Other columns are ignored.
        """
        require(
            num_pivots >= 1 and sample_rows >= 1, "the table needs a pivot at least"
        )
        valid_df = _prepare_vectors(vectors)
        num_rows = valid_df.count()
        sample = valid_df.filter(
            F.pmod("serial", F.lit(num_rows // sample_rows + 1)) == 0
        ).limit(sample_rows)
        pivots = _select_pivots(
            to_matrix(sample.select("vector").toArrow()["vector"]), num_pivots
        )

        @F.arrow_udf("array<float>")
        def pivot_distances(batch: pa.Array) -> pa.Array:
            return lists(
                np.arange(len(batch) + 1) * len(pivots),
                _pivot_distances(to_matrix(batch), pivots).ravel(),
            )

        return cls(
            materialize(valid_df.withColumn("distances", pivot_distances("vector"))),
            num_rows,
            pivots,
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        shard_values: int = 2**20,
        block_values: int = 2**21,
    ) -> DataFrame:
        """Return up to `k` top-scoring matches per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        Queries have the same schema as the indexed rows and never match their own id. Ties go to the smaller id.
        Duplicate indexed rows are separate candidates, while duplicate queries are deduplicated. The result is
        empty if either side is empty. `shard_values` and `block_values` set the approximate number of vector
        components in each task's table shard and query block. The job fails if a returned score overflows a long.
        """
        valid_queries = _prepare_vectors(queries.select("vec_id", "vector").distinct())
        num_dims = max(1, self.pivots.shape[1])
        num_shards = max(1, math.ceil(self.size * num_dims / shard_values))
        num_blocks = max(1, math.ceil(valid_queries.count() * num_dims / block_values))

        def group_by_tile(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucketed = df.withColumn(
                bucket_col, F.pmod("serial", F.lit(num_buckets)).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            # An explicit partition count stops Spark from coalescing tiles that are small but compute-heavy.
            return replicated.repartition(
                min(2 * num_shards * num_blocks, MAX_TASKS), "shard", "block"
            ).groupBy("shard", "block")

        pivots = self.pivots
        shard_top_k = (
            group_by_tile(valid_queries, "block", num_blocks, "shard", num_shards)
            .cogroup(group_by_tile(self.rows, "shard", num_shards, "block", num_blocks))
            .applyInArrow(
                lambda block, shard: _search_tile(block, shard, pivots, k),
                "query_id long, vec_id long, loss long",
            )
        )
        global_top_k = top_n_per_group(
            shard_top_k, ["query_id"], ["loss", "vec_id"], k, "rank"
        )
        return global_top_k.select(
            "query_id",
            "rank",
            "vec_id",
            fail_on_overflow(-F.col("loss")).alias("score"),
        )


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = pad_to_same_width(vectors, pivots)
    distances = np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )
    return distances.clip(max=MAX_DISTANCE).astype(np.float32)


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    sample = sample.astype(np.float64)
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)


class PivotTableShard:
    """An in-memory shard of the pivot table. `evaluated` counts the candidates scored rather than pruned."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.by_pivot = np.ascontiguousarray(distances.T)
        self.squared = np.square(vectors.astype(np.float64)).sum(axis=1)
        self.farthest = distances.max()
        self.evaluated = 0
        self._gaps = np.empty_like(self.by_pivot)

    def best(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores. A bound equal to the k-th score is not pruned, as it may win the tie."""
        bounds = self._upper_bounds(query, query_distances)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        kth_score = -np.inf
        for batch in _growing_batches(np.argsort(-bounds)):
            if bounds[batch[0]] < kth_score:
                break
            batch = batch[(bounds[batch] >= kth_score) & (self.ids[batch] != query_id)]
            batch_scores = saturate_to_long(self.vectors.take(batch, axis=0) @ query)
            self.evaluated += len(batch)
            ids = np.append(ids, self.ids[batch[batch_scores >= kth_score]])
            scores = np.append(scores, batch_scores[batch_scores >= kth_score])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            kth_score = scores[-1] if len(scores) == k else kth_score
        return ids, scores

    def _upper_bounds(
        self, query: np.ndarray, query_distances: np.ndarray
    ) -> np.ndarray:
        diffs = np.abs(
            np.subtract(self.by_pivot, query_distances[:, None], out=self._gaps),
            out=self._gaps,
        )
        min_distances = (
            diffs.max(axis=0).astype(np.float64)
            - DISTANCE_TOLERANCE * (self.farthest + query_distances.max())
        ).clip(min=0)
        return (
            (self.squared + np.square(query.astype(np.float64)).sum())
            * (1 + DISTANCE_TOLERANCE)
            - min_distances**2
        ) / 2


def _growing_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    start, size = 0, INITIAL_BATCH_SIZE
    while start < len(indices):
        yield indices[start : start + size]
        start, size = start + size, 4 * size


def _search_tile(
    query_block: pa.Table, shard_rows: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(shard_rows):
        raw_queries = to_matrix(query_block["vector"])
        queries, vectors = align_for_inner_products(
            raw_queries, to_matrix(shard_rows["vector"])
        )
        shard = PivotTableShard(
            shard_rows["vec_id"].to_numpy(), vectors, to_matrix(shard_rows["distances"])
        )
        query_rows = zip(
            query_block["vec_id"].to_numpy(),
            queries,
            _pivot_distances(raw_queries, pivots),
            strict=True,
        )
        for query_id, query, query_distances in query_rows:
            ids, scores = shard.best(query_id, query, query_distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, -scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "loss"]
    )
