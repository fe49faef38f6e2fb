"""Batch chunking, priority ordering and retry backoff."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require, require_choice
from waybill.functions import text
from waybill.functions.columns import case_when, null_as_false
from waybill.operators.skew import before, with_window_aggregates, overall

REJECTED_LANE = "rejected"
BACKOFF_MODES = ("fixed", "linear", "exponential")


def with_chunks(
    df: DataFrame,
    group_col: str,
    chunk_size: int,
    like: DataFrame | None = None,
    order_col: str = "delivery_id",
) -> DataFrame:
    """Add a zero-based `chunk_no` that splits each group, sorted by `order_col`, into chunks of `chunk_size` rows."""
    require(chunk_size >= 1, "a chunk holds at least one row")
    numbered_df = with_window_aggregates(
        df, [group_col], [order_col], like, chunk_no=before(F.sum, F.lit(1))
    )
    return numbered_df.withColumn("chunk_no", F.floor(F.col("chunk_no") / chunk_size))


@dataclass(frozen=True)
class Lane:
    """A priority lane that matches the lower-case `priorities` and gets `weight` writes per round."""

    name: str
    priorities: tuple[str, ...]
    weight: int


@dataclass(frozen=True)
class LaneConfig:
    """Priority lanes in scheduling order. Each lane can be a `Lane` or a dict of its fields."""

    lanes: Sequence[Lane] = (
        Lane("urgent", ("urgent", "immediate"), 2),
        Lane("routine", ("normal", "routine"), 1),
    )
    default: str = "routine"
    reject_unknown: bool = False
    max_priority_characters: int = 64

    def __post_init__(self) -> None:
        lanes = tuple(
            Lane(**lane) if isinstance(lane, dict) else lane for lane in self.lanes
        )
        object.__setattr__(self, "lanes", lanes)
        names = [lane.name for lane in self.lanes]
        priorities = [priority for lane in self.lanes for priority in lane.priorities]
        require(
            len({*names, REJECTED_LANE}) == len(names) + 1,
            "lanes need names of their own",
        )
        require(
            len(set(priorities)) == len(priorities),
            "a priority belongs to one lane only",
        )
        require(
            all(lane.weight >= 1 for lane in self.lanes),
            "a lane's weight is at least 1",
        )
        require_choice("the default lane", self.default, tuple(names))

    def named(self) -> Column:
        """Return the name of the lane matching the envelope's priority, or null if there is no match."""
        priority_lower = text.ascii_lower("priority")
        return case_when(
            (priority_lower.isin(*lane.priorities), lane.name) for lane in self.lanes
        )

    def rejects(self) -> Column:
        """Check whether the envelope's priority should be rejected. Treat a null result as false."""
        priority = F.col("priority")
        malformed = (
            F.length(priority) > self.max_priority_characters
        ) | text.has_control_chars(priority)
        return (
            malformed | (priority.isNotNull() & self.named().isNull())
            if self.reject_unknown
            else malformed
        )


def order_by_lanes(
    envelopes: DataFrame,
    config: LaneConfig = LaneConfig(),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `lane`, `defaulted` and `write_order`, using weighted round-robin across the lanes of each batch.

    The order is computed without simulating a queue. A delivery's rank in its lane determines its round,
    and the sizes of the other lanes determine how many of their deliveries precede it.
    """
    matched_lane = config.named()
    is_rejected = config.rejects()
    assigned_df = envelopes.withColumns(
        {
            "lane": F.when(is_rejected, REJECTED_LANE).otherwise(
                F.coalesce(matched_lane, F.lit(config.default))
            ),
            "defaulted": ~null_as_false(is_rejected) & matched_lane.isNull(),
        }
    )
    count_aggs = {}
    for i, lane in enumerate(config.lanes):
        in_lane = (F.col("lane") == lane.name).cast("int")
        count_aggs |= {
            f"_ahead_{i}": before(F.sum, in_lane),
            f"_size_{i}": overall(F.sum, in_lane),
        }
    order_cases = []
    for i, lane in enumerate(config.lanes):
        preceding_count = F.col(f"_ahead_{i}")
        round_index = F.floor(preceding_count / lane.weight)
        for j, other_lane in enumerate(config.lanes):
            if j != i:
                preceding_count += F.least(
                    f"_size_{j}", (round_index + int(j < i)) * other_lane.weight
                )
        order_cases.append((F.col("lane") == lane.name, preceding_count + 1))
    counts_df = with_window_aggregates(
        assigned_df, ["batch_id"], ["delivery_id"], like, **count_aggs
    )
    return counts_df.withColumn("write_order", case_when(order_cases)).drop(*count_aggs)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and backoff settings for transient failures. Attempts are numbered from 1."""

    max_attempts: int = 5
    base_seconds: float = 1.0
    max_seconds: float = 60.0
    multiplier: float = 2.0

    def __post_init__(self) -> None:
        require(
            self.max_attempts >= 0 and self.multiplier >= 1,
            "attempts cannot be negative, nor pauses shrink",
        )
        require(
            0 < self.base_seconds <= self.max_seconds,
            "the base delay must be positive and within the cap",
        )

    def pauses(self) -> list[float]:
        """Return the full exponential backoff schedule in seconds."""
        return [
            min(self.base_seconds * self.multiplier**n, self.max_seconds)
            for n in range(self.max_attempts)
        ]

    def delay(self, mode: str, attempt: Column) -> Column:
        """Return the backoff delay in seconds after the given attempt."""
        require_choice("the backoff mode", mode, BACKOFF_MODES)
        factors = {
            "fixed": F.lit(1),
            "linear": attempt,
            "exponential": F.pow(F.lit(self.multiplier), attempt - 1),
        }
        return F.least(
            factors[mode] * float(self.base_seconds), F.lit(float(self.max_seconds))
        )


def apply_jitter(
    delay: Column, min_fraction: float, *seed_cols: Column | str
) -> Column:
    """Scale `delay` by a uniform factor between `min_fraction` and 1. Hashing keeps task retries deterministic."""
    uniform = F.shiftrightunsigned(
        F.xxhash64(*seed_cols, F.lit(min_fraction)), 11
    ) / float(2**53)
    return delay * (min_fraction + (1 - min_fraction) * uniform)
