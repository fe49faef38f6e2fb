"""Detect data loss by reconciling delivered, stored and dead-lettered positions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.operators.envelopes import POSITION, has_position
from waybill.operators.skew import before, with_window_aggregates


def union_positions(**tables: DataFrame) -> DataFrame:
    """Union the positions from all tables, with one boolean column per table marking each row's source."""
    flagged_dfs = [
        df.filter(has_position()).select(
            *POSITION, *(F.lit(flag == source_name).alias(flag) for flag in tables)
        )
        for source_name, df in tables.items()
    ]
    return reduce(DataFrame.union, flagged_dfs)


def _aggregate_by_position(positions: DataFrame) -> DataFrame:
    flags = [name for name in positions.columns if name not in POSITION]
    return positions.groupBy(*POSITION).agg(
        *(F.max(name).alias(name) for name in flags)
    )


def reconcile_positions(
    deliveries: DataFrame, events: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Count each stream's distinct positions by outcome, and find the first one neither stored nor dead-lettered."""
    positions = _aggregate_by_position(
        union_positions(is_delivered=deliveries, is_stored=events, is_dead=dead_letters)
    )
    delivered = F.col("is_delivered")
    stored = F.col("is_stored")
    dead_lettered = F.col("is_dead")
    outcomes = {
        "delivered": delivered,
        "stored_only": delivered & stored & ~dead_lettered,
        "dead_only": delivered & dead_lettered & ~stored,
        "stored_and_dead": delivered & stored & dead_lettered,
        "unsettled": ~stored & ~dead_lettered,
        "stored_undelivered": stored & ~delivered,
        "dead_undelivered": ~stored & ~delivered,
    }
    counts = (F.count_if(condition).alias(name) for name, condition in outcomes.items())
    first_unsettled = F.min(F.when(outcomes["unsettled"], F.col("stream_sequence")))
    return positions.groupBy("stream_name").agg(
        *counts, first_unsettled.alias("first_unsettled")
    )


def find_sequence_gaps(
    deliveries: DataFrame, events: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Find sequence ranges that were neither delivered nor stored, and count the dead letters in each.

    Each position is tagged with the previous delivered or stored sequence. This groups a gap's dead letters
    with the position that closes it, so gaps of any length need no range join and no generated rows.
    """
    positions = _aggregate_by_position(
        union_positions(is_delivered=deliveries, is_stored=events, is_dead=dead_letters)
    )
    seen_sequence = F.when(
        F.col("is_delivered") | F.col("is_stored"), F.col("stream_sequence")
    )
    sampling_df = union_positions(is_delivered=deliveries, is_stored=events)
    tagged_df = with_window_aggregates(
        positions,
        ["stream_name"],
        ["stream_sequence"],
        sampling_df,
        after=before(F.max, seen_sequence),
    )
    gaps = (
        tagged_df.withColumn("gap_start", F.col("after") + 1)
        .filter(
            F.col("gap_start").isNotNull()
            & ~seen_sequence.eqNullSafe(F.col("gap_start"))
        )
        .groupBy("stream_name", "gap_start")
        .agg(
            *named(
                gap_end=F.max(seen_sequence) - 1,
                dead_lettered=F.count_if(seen_sequence.isNull()),
            )
        )
        .dropna()
    )
    missing_count = F.col("gap_end") - F.col("gap_start") + 1
    unexplained_count = missing_count - F.col("dead_lettered")
    gap_columns = ["stream_name", "gap_start", "gap_end"]
    return gaps.select(
        *gap_columns,
        missing_count.alias("missing"),
        "dead_lettered",
        unexplained_count.alias("unexplained")
    )
