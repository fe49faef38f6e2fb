"""Hard-negative mining with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each shard keeps one sorted list of candidates per dimension. For each anchor, the lists are scanned in lockstep,
descending where the anchor's component is positive and ascending where it is negative, and each new candidate is
scored. The values at the current depth give a *threshold*, an upper bound on the score of any unseen candidate. One
scan finds the top k in several score ranges (*windows*), stopping when the threshold is strictly below the k-th
score of each.

Mining runs two such searches: one for positives among rows with the anchor's label, then one for negatives among all
other rows, with one window per positive. Blocks of anchors are paired with shards of candidates, so task memory is
bounded, a hot label just gets more shards, and no vectors are broadcast. Early termination saves a lot of work in low
dimensions but little on uniformly distributed high-dimensional data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import (
    null_as_false,
    named,
    with_materialized_columns,
    record,
)
from waybill.llm.rows import broadcast_or_salted_join
from waybill.llm.vectors import (
    align_for_inner_products,
    is_finite,
    to_matrix,
    saturate_to_long,
    fail_on_overflow,
)
from waybill.operators.skew import MAX_TOP_N_ROWS, top_n_per_group
from waybill.sources.storage import materialize

TILE_KEY = ("pool", "shard", "block")
RESULT_COLUMNS = ("anchor", "window", "vec_id", "loss")
# Lists are scanned in chunks that double in size, keeping the termination check cheap relative to scoring.
INITIAL_SCAN_DEPTH = 16
MAX_TASKS = 2**16


@dataclass(frozen=True)
class HardNegativeConfig:
    """Settings for the number of positives per anchor and negatives per positive.

    A negative must score between `least_percent` and `most_percent` of its positive's score. Each task holds one
    shard and one block of about `tile_values` vector components each; this setting never affects the result.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    tile_values: int = 2**20

    def __post_init__(self) -> None:
        counts = (self.positives, self.negatives)
        require(
            1 <= min(counts) and max(counts) <= MAX_TOP_N_ROWS,
            f"counts must be from 1 to {MAX_TOP_N_ROWS}",
        )
        require(
            0 <= self.least_percent <= self.most_percent <= 100,
            "the percentages must ascend from 0 to 100",
        )
        require(self.tile_values >= 1, "a tile must hold something")

    def mine(self, df: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchors in a DataFrame of `vec_id`, `label` and an integer-valued `vector`.

        Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.
        Scores are exact inner products, ranked in descending order with ties broken by the smaller id. Anchors with
        no positives and positives with no negatives (such as those scoring below 0) produce no rows.

        Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
        treated as zero-padded. Duplicate rows each count as a candidate but are deduplicated as anchors, and a
        positive never has its anchor's id. Other columns are ignored, and empty input produces empty output.
        Components may have any magnitude; the job fails only if a positive's score overflows a long.
        """
        input_df = df.select(
            F.col("vec_id").cast("long"),
            "label",
            "vector",
            null_as_false(is_anchor).alias("is_anchor"),
        )
        valid_df = (
            with_materialized_columns(input_df, vector=F.col("vector"))
            .dropna(subset=["vec_id", "label"])
            .filter(is_finite("vector"))
        )
        candidates_df = materialize(
            valid_df.withColumn("serial", F.monotonically_increasing_id())
        )
        grouped_anchors = candidates_df.filter("is_anchor").groupBy(
            "vec_id", "label", "vector"
        )
        anchors_df = materialize(grouped_anchors.agg(F.min("serial").alias("serial")))
        positives_df = materialize(self._positives(anchors_df, candidates_df))
        triplets_df = self._negatives(anchors_df, positives_df, candidates_df).join(
            positives_df, ["anchor", "window"]
        )
        return triplets_df.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    def _positives(self, anchors_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Find each anchor's positives and assign each a 0-based `window` index for the negative search."""
        unbounded = F.lit(None).cast("long")
        queries_df = anchors_df.withColumn(
            "windows", F.array(record(low=unbounded, high=unbounded))
        )
        top_k_df = self._search(
            queries_df,
            candidates_df,
            self.positives,
            pool=F.col("label"),
            differing="vec_id",
        )
        score = fail_on_overflow(-F.col("loss"))
        positive_cols = named(
            window=F.col("rank") - 1, positive_id=F.col("vec_id"), positive_score=score
        )
        anchor_ids_df = anchors_df.select(
            *named(anchor=F.col("serial"), anchor_id=F.col("vec_id"))
        )
        return top_k_df.select("anchor", *positive_cols).join(anchor_ids_df, "anchor")

    def _negatives(
        self, anchors_df: DataFrame, positives_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        one_percent = F.col("positive_score").cast("decimal(19, 0)") / 100
        low = F.ceil(one_percent * self.least_percent)
        high = F.floor(one_percent * self.most_percent)
        window = record(window="window", low=low.cast("long"), high=high.cast("long"))
        grouped_positives = positives_df.groupBy(F.col("anchor").alias("serial"))
        queries_df = materialize(
            anchors_df.join(
                grouped_positives.agg(
                    F.sort_array(F.collect_list(window)).alias("windows")
                ),
                "serial",
            )
        )
        top_k_df = self._search(
            queries_df, candidates_df, self.negatives, pool=F.lit(0), differing="label"
        )
        return top_k_df.withColumns(
            {"negative_id": F.col("vec_id"), "negative_score": -F.col("loss")}
        )

    def _search(
        self,
        anchors_df: DataFrame,
        candidates_df: DataFrame,
        k: int,
        pool: Column,
        differing: str,
    ) -> DataFrame:
        """Find the top `k` candidates for each anchor and window.

        Candidates must be in the anchor's pool and differ from the anchor in the column named by `differing`.
        """
        anchors_df = anchors_df.withColumn("pool", pool)
        candidates_df = candidates_df.withColumn("pool", pool)
        anchor_counts_df = anchors_df.groupBy("pool").agg(F.count("*").alias("anchors"))
        pool_sizes_df = candidates_df.groupBy("pool").agg(
            *named(
                rows=F.count("*"), width=F.greatest(F.max(F.size("vector")), F.lit(1))
            )
        )
        num_shards, num_blocks = (
            F.ceil(F.col(count_col) * F.col("width") / self.tile_values)
            for count_col in ("rows", "anchors")
        )
        pools_df = materialize(
            pool_sizes_df.join(anchor_counts_df, "pool").select(
                "pool", *named(shards=num_shards, blocks=num_blocks)
            )
        )
        num_tiles = (
            pools_df.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1
        )

        def group_by_tile(
            df: DataFrame, hash_col: str, explode_col: str
        ) -> GroupedData:
            bucketed_df = broadcast_or_salted_join(df, pools_df, ["pool"]).withColumn(
                hash_col, F.pmod(F.xxhash64("serial"), F.col(f"{hash_col}s"))
            )
            replicated_df = bucketed_df.withColumn(
                explode_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{explode_col}s") - 1)),
            )
            # An explicit partition count stops Spark from coalescing tiles that are small but compute-heavy.
            return (
                replicated_df.drop("shards", "blocks")
                .repartition(min(2 * num_tiles, MAX_TASKS), *TILE_KEY)
                .groupBy(*TILE_KEY)
            )

        cogrouped = group_by_tile(anchors_df, "block", "shard").cogroup(
            group_by_tile(candidates_df, "shard", "block")
        )
        search = partial(_search_tile, k, differing)
        schema = ", ".join(f"{name} long" for name in RESULT_COLUMNS)
        shard_top_k_df = cogrouped.applyInArrow(
            lambda block, shard: search(block, shard), schema
        )
        return top_n_per_group(
            shard_top_k_df, ["anchor", "window"], ["loss", "vec_id"], k, "rank"
        )


class TopKWindow:
    """Tracks the top `k` candidates with scores from `low` to `high` inclusive. A bound of None means unbounded."""

    def __init__(self, k: int, low: int | None, high: int | None):
        self.k = k
        self.high = math.inf if high is None else high
        # Minimum qualifying score: initially the lower bound, then the k-th score once the window is full.
        self.needed = -math.inf if low is None else low
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge newly scored candidates that are within range into the top `k`."""
        if len(
            in_range := np.flatnonzero((scores >= self.needed) & (scores <= self.high))
        ):
            ids = np.append(self.ids, ids[in_range])
            scores = np.append(self.scores, scores[in_range])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.needed = int(self.scores[-1])

    def is_settled(self, threshold: float) -> bool:
        """Return True if no score up to `threshold` can qualify. A tie with the k-th score could still win on id."""
        return min(threshold, self.high) < self.needed


class SortedListIndex:
    """Index of a shard's candidates sorted by each dimension. `scored` counts the random accesses so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self.lists = np.stack([ascending[:, ::-1], ascending])

    def fill(
        self,
        windows: Sequence[TopKWindow],
        anchor: np.ndarray,
        eligible_mask: np.ndarray,
    ) -> None:
        """Scan the sorted lists until every window is final or every eligible candidate has been scored."""
        # A zero anchor gives all candidates the same score, so scanning any single list is enough.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.array([0])
        weights = anchor[dimensions]
        directions = (weights < 0).astype(np.intp)
        unseen_mask, depth, threshold = eligible_mask.copy(), 0, math.inf
        while (
            windows := [
                window for window in windows if not window.is_settled(threshold)
            ]
        ) and unseen_mask.any():
            chunk = self.lists[
                directions, dimensions, depth : 2 * depth + INITIAL_SCAN_DEPTH
            ]
            chunk_mask = np.zeros_like(unseen_mask)
            chunk_mask[chunk] = True
            new_indices = np.flatnonzero(chunk_mask & unseen_mask)
            unseen_mask[new_indices] = False
            scores = self.vectors.take(new_indices, axis=0) @ anchor
            scores = scores if scores.dtype == object else scores.astype(np.int64)
            for window in windows:
                window.offer(self.ids[new_indices], scores)
            threshold = int(self.vectors[chunk[:, -1], dimensions] @ weights)
            depth, self.scored = depth + chunk.shape[1], self.scored + len(new_indices)


def _search_tile(k: int, differing: str, block: pa.Table, shard: pa.Table) -> pa.Table:
    results = [np.empty((len(RESULT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        anchors, vectors = align_for_inner_products(
            to_matrix(block["vector"], 1), to_matrix(shard["vector"], 1)
        )
        shard_index = SortedListIndex(shard["vec_id"].to_numpy(), vectors)
        candidate_keys = shard[differing].to_numpy()
        for row, anchor in zip(
            block.select(["serial", "windows", differing]).to_pylist(),
            anchors,
            strict=True,
        ):
            windows = [
                TopKWindow(k, bounds["low"], bounds["high"])
                for bounds in row["windows"]
            ]
            shard_index.fill(windows, anchor, candidate_keys != row[differing])
            for window_index, window in enumerate(windows):
                columns = np.broadcast_arrays(
                    row["serial"],
                    window_index,
                    window.ids,
                    -saturate_to_long(window.scores),
                )
                results.append(np.stack(columns))
    return pa.table(list(np.concatenate(results, axis=1)), RESULT_COLUMNS)
