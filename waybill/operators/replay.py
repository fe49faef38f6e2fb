"""Select retained messages to replay, using a bounded replay plan or a consumer's start policy."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import ConfigError, require, require_choice
from waybill.functions import subjects
from waybill.functions.columns import all_of, null_as_false, named
from waybill.operators.envelopes import POSITION, has_position
from waybill.operators.keys import first_per_key

START_POLICIES = ("all", "last", "last_per_subject", "new")
DECISIONS_SCHEMA = "stream_name string, stream_sequence bigint, delivery_id bigint, selected boolean, missing boolean"


@dataclass(frozen=True)
class ReplayPlan:
    """Subject patterns to replay, with exactly one inclusive start bound and at least one exclusive end bound.

    Timestamps are ISO 8601 with a time zone.
    """

    patterns: Sequence[str]
    start_time: str | None = None
    start_sequence: int | None = None
    end_time: str | None = None
    end_sequence: int | None = None

    def __post_init__(self) -> None:
        require(
            self.patterns and all(map(subjects.is_well_formed, self.patterns)),
            "patterns must be well-formed",
        )
        require(
            (self.start_time is None) != (self.start_sequence is None),
            "give exactly one start boundary",
        )
        require(
            self.end_time is not None or self.end_sequence is not None,
            "give a time or sequence to stop at",
        )
        for start, end in self._bounds().values():
            require(
                start is None or end is None or start < end,
                "the replay must start before it stops",
            )

    def _bounds(self) -> dict[str, tuple]:
        return {
            "published_at": (
                _parse_timestamp(self.start_time),
                _parse_timestamp(self.end_time),
            ),
            "stream_sequence": (self.start_sequence, self.end_sequence),
        }

    def selects(self) -> Column:
        """Return a predicate for messages within the plan. A null timestamp fails any time bound."""
        conditions = [subjects.matches_any(F.col("subject"), self.patterns)]
        for column, (start, end) in self._bounds().items():
            if start is not None:
                conditions.append(F.col(column) >= start)
            if end is not None:
                conditions.append(F.col(column) < end)
        return null_as_false(all_of(conditions))


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        timestamp = None if text is None else datetime.fromisoformat(text)
    except ValueError as error:
        raise ConfigError(f"{text!r} is not a time") from error
    require(timestamp is None or timestamp.tzinfo, f"{text!r} has no time zone")
    return timestamp


def build_replay_decisions(
    deliveries: DataFrame, stored_events: DataFrame, plan: ReplayPlan
) -> DataFrame:
    """Return one row per retained position, with its first `delivery_id` and the `selected` and `missing` flags."""
    aggregates = named(
        delivery_id=F.min("delivery_id"),
        selected=F.min_by(plan.selects(), "delivery_id"),
    )
    retained_df = deliveries.filter(has_position()).groupBy(*POSITION).agg(*aggregates)
    joined_df = retained_df.join(
        stored_events.select(*POSITION, F.lit(True).alias("stored")), POSITION, "left"
    )
    return joined_df.withColumn(
        "missing", F.col("selected") & F.col("stored").isNull()
    ).drop("stored")


def build_replay_report(decisions: DataFrame) -> DataFrame:
    """Report counts and sequence ranges per stream. Subjects and payloads are omitted, so it is safe to share."""
    selected_sequence = F.when(F.col("selected"), F.col("stream_sequence"))
    aggregates = named(
        retained=F.count("*"),
        selected=F.count(selected_sequence),
        written=F.count_if("missing"),
        duplicates=F.count(selected_sequence) - F.count_if("missing"),
        first_sequence=F.min(selected_sequence),
        last_sequence=F.max(selected_sequence),
    )
    return decisions.groupBy("stream_name").agg(*aggregates)


def get_latest_deliveries(
    deliveries: DataFrame, group: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the first delivery of the highest sequence in each group, with the given columns."""
    inverted_delivery_id = F.bitwise_not("delivery_id").alias("earliness")
    latest_delivery = F.max(
        F.struct("stream_sequence", inverted_delivery_id, "delivery_id", *columns)
    )
    latest_df = (
        deliveries.filter(has_position())
        .groupBy(*group)
        .agg(latest_delivery.alias("newest"))
    )
    return latest_df.select(*group, "newest.*").drop("earliness")


def select_by_start_policy(
    deliveries: DataFrame, policy: str, joined_at: str
) -> DataFrame:
    """Return the `delivery_id` of each retained message a consumer receives if it subscribes at `joined_at`.

    Messages published from then on are always included. `policy` selects the earlier ones: `all`, the `last`
    of each stream, the `last_per_subject`, or none for `new`. A message without a timestamp counts as earlier.
    """
    require_choice("the start policy", policy, START_POLICIES)
    positioned_df = deliveries.filter(has_position()).select(
        *POSITION, "delivery_id", "subject", "published_at"
    )
    retained_df = first_per_key(positioned_df, POSITION)
    if policy == "all":
        return retained_df.select("delivery_id")
    is_new = null_as_false(F.col("published_at") >= _parse_timestamp(joined_at))
    new_df = retained_df.filter(is_new).select("delivery_id")
    if policy == "new":
        return new_df
    group = ["stream_name"] if policy == "last" else ["stream_name", "subject"]
    return new_df.union(
        get_latest_deliveries(retained_df.filter(~is_new), group).select("delivery_id")
    )
