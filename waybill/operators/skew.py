"""Window aggregates and joins that stay exact and balanced under data skew.

Sampling detects groups that are too large for one task. Windows split those into ordered chunks and merge
partial aggregates across chunks; joins salt them. The sample only affects partitioning and never changes
a result. Without skewed groups, the plan is a plain window or join.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from waybill.errors import require

MIN_CHUNK_ROWS_SETTING = "spark.waybill.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
# Expected number of sampled rows for a group at the large-group threshold.
SAMPLE_ROWS = 32
SPLITS_PER_LARGE_GROUP = 4
SAMPLE_SEED = 17
# By default, Spark applies window group limits up to this rank before the shuffle.
MAX_TOP_N_ROWS = 1_000


def get_min_chunk_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never worth splitting."""
    return int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _get_large_group_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return half the average rows per shuffle partition, or the minimum chunk size if that is larger.

    This allows at most two large groups per partition.
    """
    return max(
        get_min_chunk_rows(spark),
        math.ceil(total_rows / (2 * _get_shuffle_partitions(spark))),
    )


def _sample_rows(rows: DataFrame, group_size: int) -> tuple[DataFrame, int]:
    """Return a sample of the rows and the expected sample count for a group of `group_size` rows."""
    sample_threshold = min(SAMPLE_ROWS, group_size)
    return (
        rows.sample(sample_threshold / group_size, seed=SAMPLE_SEED),
        sample_threshold,
    )


@dataclass(frozen=True)
class Cuts:
    """Fixed split points that divide rows, sorted by non-null group and order columns, into consecutive chunks."""

    group: Sequence[str]
    order: Sequence[str]
    points: Column
    # The group key hash of each split point.
    groups_cut: list[int]

    @classmethod
    def in_large_groups(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str], large: int
    ) -> "Cuts":
        """Choose points that split groups of about `large` rows or more into chunks small enough to spread evenly."""
        sample_df, sample_threshold = _sample_rows(rows.select(*group, *order), large)
        group_window = Window.partitionBy(*group)
        row_number = F.row_number().over(group_window.orderBy(*order))
        sample_count = F.count("*").over(group_window)
        is_split_point = (sample_count >= sample_threshold) & (
            row_number % math.ceil(sample_threshold / SPLITS_PER_LARGE_GROUP) == 0
        )
        points = F.to_json(F.sort_array(F.collect_list(F.struct(*sample_df.columns))))
        points_df = sample_df.withColumn("_is_point", is_split_point).filter(
            "_is_point"
        )
        points_json, group_hashes = points_df.agg(
            points, F.collect_list(F.xxhash64(*group))
        ).first()
        return cls(
            group,
            order,
            F.from_json(F.lit(points_json), ArrayType(sample_df.schema)),
            group_hashes,
        )

    def piece(self) -> Column:
        """Return a row's chunk index: the number of split points below it, found by binary search."""
        sort_key = F.struct(*self.group, *self.order)
        strides = F.lit(
            [
                2**power
                for power in reversed(range(max(1, len(self.groups_cut).bit_length())))
            ]
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.try_element_at(self.points, index + stride) < sort_key, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    def divide_group(self) -> Column:
        """Return whether a row's group may span more than one chunk."""
        return F.xxhash64(*self.group).isin(sorted(set(self.groups_cut)))


class WindowAggregate(NamedTuple):
    """A sum, minimum or maximum over the preceding rows of a group, or over the whole group."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    whole_group: bool

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as a window expression. A sum over an empty frame is 0."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        result = self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.coalesce(result, F.lit(0)) if self.aggregate is F.sum else result


def before(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowAggregate:
    """Define an `F.sum`, `F.min` or `F.max` of a value over the rows that precede each row in its group."""
    return WindowAggregate(aggregate, value, whole_group=False)


def overall(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowAggregate:
    """Define an `F.sum`, `F.min` or `F.max` of a value over each row's whole group."""
    return WindowAggregate(aggregate, value, whole_group=True)


_MERGE_FUNCTIONS = {
    F.sum: lambda carry, local: carry + local,
    F.min: F.least,
    F.max: F.greatest,
}


def with_window_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add window aggregates without sending an entire large group to a single task.

    `group` and `order` are non-null columns that together uniquely identify a row. `rows` is read more than
    once, so it should be materialized or cheap to recompute. Otherwise, pass as `like` a cheap DataFrame with
    those columns and a similar distribution, to be counted and sampled instead.
    """
    like = rows if like is None else like
    total_rows = like.count()
    threshold = _get_large_group_threshold(rows.sparkSession, total_rows)
    splits = (
        Cuts.in_large_groups(like, group, order, threshold)
        if total_rows > threshold
        else None
    )
    if splits is None or not splits.groups_cut:
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
    return _aggregate_over_chunks(rows, splits, aggregates)


def _aggregate_over_chunks(
    rows: DataFrame, splits: Cuts, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    group = splits.group
    order = splits.order
    is_split = splits.divide_group()
    chunked_df = rows.withColumn(
        "_piece", F.when(is_split, splits.piece()).otherwise(0)
    )
    cross_chunk_window = Window.partitionBy(*group).orderBy("_piece")
    carry_columns = {
        f"_carried_{name}": agg._replace(value=name).over(cross_chunk_window)
        for name, agg in aggregates.items()
    }
    carry_df = (
        chunked_df.filter(is_split)
        .groupBy(*group, "_piece")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(carry_columns)
        .drop(*aggregates)
    )
    chunk_window = Window.partitionBy(*group, "_piece").orderBy(*order)
    columns = {}
    for name, agg in aggregates.items():
        local = agg.over(chunk_window)
        carry = F.col(f"_carried_{name}")
        merged = (
            carry if agg.whole_group else _MERGE_FUNCTIONS[agg.aggregate](carry, local)
        )
        columns[name] = F.coalesce(merged, local)
    # Safe to broadcast: each split point borders two chunks, so there are at most a few rows per shuffle partition.
    joined_df = chunked_df.join(F.broadcast(carry_df), [*group, "_piece"], "left")
    return joined_df.withColumns(columns).drop("_piece", *carry_columns)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, salting hot keys to spread them across tasks.

    `rows` is counted and sampled first, so it should be materialized or cheap to recompute. Otherwise, pass
    as `like` a cheap DataFrame with a similar key distribution.
    """
    hot_keys = _find_hot_keys(rows if like is None else like, on)
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    num_salts = F.when(
        F.xxhash64(*on).isin(hot_keys), _get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # The salt is a deterministic function of the row, so a retried task sends each row to the same partition.
    salted_df = rows.withColumn("_salt", F.pmod(row_hash(rows), num_salts).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, regardless of name or type. Spark cannot hash maps or variants, so they are cast to strings."""

    def to_hashable(name: str, data_type: str) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        return (
            column.cast("string")
            if "map<" in data_type or "variant" in data_type
            else column
        )

    return F.xxhash64(*starmap(to_hashable, rows.dtypes))


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of skewed join keys: at most about two per shuffle partition."""
    total_rows = rows.count()
    threshold = _get_large_group_threshold(rows.sparkSession, total_rows)
    if total_rows <= threshold:
        return []
    sample_df, sample_threshold = _sample_rows(rows.select(*on), threshold)
    key_counts_df = sample_df.groupBy(F.xxhash64(*on).alias("key")).count()
    return [
        row.key
        for row in key_counts_df.filter(F.col("count") >= sample_threshold).collect()
    ]


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit within each task before the shuffle, so no task has to receive an entire group.
    """
    require(
        1 <= limit <= MAX_TOP_N_ROWS, f"the limit must be from 1 to {MAX_TOP_N_ROWS}"
    )
    ranked_df = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_column) <= limit)
