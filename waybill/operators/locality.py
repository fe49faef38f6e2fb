"""Range-based data skipping: read only the part of a table's history that can overlap a load.

A load covers a few ranges of sequences, ids or timestamps. Earlier loads that overlap none of them are skipped,
and in sorted files Parquet skips most of the rest, so read volume stays roughly constant as history grows. The
ranges are used only for pruning: late-arriving rows are never dropped, because they contribute their own ranges.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import chain, count, pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import any_of

MAX_RANGES = 10_000
MAX_RANGES_IN_PLAN = 64
CELL_BITS = 8
# Negative values are hashes. Once there are too many to list, narrower buckets would not improve pruning.
HASH_CELL_BITS = 59
# A sequential key's last path segment: a prefix, a separator, a number and an optional file extension.
SEQUENTIAL_KEY_PATTERN = (
    r"(?s)\A(.*[^A-Za-z0-9]|)[0-9]{0,8}?([0-9]{1,12})(?:\.[a-z.]++)?\z"
)
# These strategies use publisher-defined keys or digests, which are not sequential even if they end in digits.
UNORDERED_KEY_PATTERN = "message-id|payload-sha256|payload-field"
STEM_BITS, NUMBER_BITS = 22, 40

Range = tuple[int, int]


def hash_locator(*key_cols: Column | str) -> Column:
    """Return the locator of a non-sequential key: a negative hash."""
    return F.xxhash64(*key_cols).bitwiseOR(-(2**63))


def locator(*key_cols: Column | str) -> Column:
    """Map a key to a deterministic number, preserving locality for sequential keys with the same prefix.

    Stream positions, and names derived from them, are sequential. All other keys are hashed.
    """
    key = F.concat_ws(":", *key_cols)
    prefix, number = (
        F.regexp_extract(F.substring_index(key, "/", -1), SEQUENTIAL_KEY_PATTERN, group)
        for group in (1, 2)
    )
    offset = F.shiftleft(F.pmod(F.xxhash64(prefix), F.lit(2**STEM_BITS)), NUMBER_BITS)
    return F.coalesce(
        F.when(~key.rlike(UNORDERED_KEY_PATTERN), number.try_cast("long") + offset),
        hash_locator(key),
    )


def compute_covering_ranges(df: DataFrame, value: Column) -> list[Range]:
    """Return sorted, inclusive ranges covering all values, widening buckets until at most `MAX_RANGES` remain."""
    values = df.select(value.alias("value"))
    coarser_levels = ((bits, HASH_CELL_BITS) for bits in count(CELL_BITS, CELL_BITS))
    for bits, hash_bits in chain([(CELL_BITS, 0)], coarser_levels):
        bucket = F.when(F.col("value") < 0, F.shiftright("value", hash_bits)).otherwise(
            F.shiftright("value", bits)
        )
        buckets = (
            values.groupBy(bucket)
            .agg(F.min("value"), F.max("value"))
            .limit(MAX_RANGES + 1)
            .toArrow()
        )
        if len(buckets) <= MAX_RANGES:
            lows, highs = (
                bounds.drop_null().to_pylist() for bounds in buckets.columns[1:]
            )
            return coarsen_ranges(list(zip(lows, highs, strict=True)), MAX_RANGES)


def filter_overlapping_ranges(
    ranges: Sequence[Range], others: Sequence[Range]
) -> list[Range]:
    """Return the ranges that overlap any range in `others`, which must be sorted."""
    indices = (bisect_left(others, low, key=itemgetter(1)) for low, _ in ranges)
    return [
        bounds
        for bounds, index in zip(ranges, indices)
        if index < len(others) and others[index][0] <= bounds[1]
    ]


def coarsen_ranges(
    ranges: Sequence[Range], max_ranges: int = MAX_RANGES_IN_PLAN
) -> list[Range]:
    """Merge the ranges into at most `max_ranges` sorted ranges, preserving only the widest gaps."""
    sorted_ranges = sorted(ranges)
    gaps = sorted(
        (left[1] - right[0], index)
        for index, (left, right) in enumerate(pairwise(sorted_ranges), 1)
    )
    split_indices = sorted(
        index for gap, index in gaps[: max_ranges - 1] if gap < -(2**CELL_BITS)
    )
    groups = (
        sorted_ranges[start:end]
        for start, end in pairwise([0, *split_indices, len(sorted_ranges)])
    )
    return [(group[0][0], max(high for _, high in group)) for group in groups if group]


def within(value: Column, ranges: Sequence[Range]) -> Column:
    """Build a range filter that supports predicate pushdown. Ranges are coarsened, so values between them may match."""
    return any_of(value.between(low, high) for low, high in coarsen_ranges(ranges))
