"""Jobs for delivery routing, ordering, batching and retry scheduling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import named
from waybill.operators import batches, replay, subject_rules
from waybill.operators.batches import LaneConfig, RetryPolicy
from waybill.operators.envelopes import (
    POSITION,
    has_position,
    null_to_empty,
    to_envelopes,
)
from waybill.operators.routing import RouteRule, Routing, Target, merged_policy
from waybill.operators.skew import salted_join
from waybill.sources.tables import Source


def route_all_matches(
    spark: SparkSession, source_dir: str, default_sink: str = "catch_all"
) -> DataFrame:
    """Return each delivery's matching routes and their sinks in order. Unmatched deliveries go to `default_sink`."""
    source = Source(spark, source_dir)
    routing = Routing(
        source.rules().parse("route", RouteRule),
        "all",
        "default_route",
        [Target(default_sink)],
    )
    routed = routing.select(to_envelopes(source.read("deliveries", spread=True)))
    required_targets = F.filter("targets", lambda target: target["required"])
    route_columns = named(
        matched_routes=F.col("routes"),
        targets=F.col("targets.sink"),
        required_targets=required_targets["sink"],
    )
    return routed.select("delivery_id", "action", *route_columns)


def fanout_batch_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each batch's deliveries by target sink across all matching routes, and merge the routes' wait policies."""
    source = Source(spark, source_dir)
    routing = Routing(source.rules().parse("route", RouteRule), "all")
    routed = routing.select(to_envelopes(source.read("deliveries", spread=True)))
    delivery_targets = routed.select("batch_id", "delivery_id", F.inline("targets"))
    aggregates = named(
        messages=F.count("*"), delivery_ids=F.sort_array(F.collect_list("delivery_id"))
    )
    return delivery_targets.groupBy("batch_id", "sink").agg(
        *aggregates, *merged_policy()
    )


def priority_lane_order(
    spark: SparkSession, source_dir: str, lanes: LaneConfig = LaneConfig()
) -> DataFrame:
    """Order each batch by weighted priority lanes, so urgent messages go first without starving the rest."""
    source = Source(spark, source_dir)
    envelopes = to_envelopes(source.read("deliveries", spread=True))
    ordered = batches.order_by_lanes(envelopes, lanes, like=source.read("deliveries"))
    return ordered.select("delivery_id", "batch_id", "lane", "defaulted", "write_order")


def fixed_size_rebatch(
    spark: SparkSession, source_dir: str, size: int = 64
) -> DataFrame:
    """Split each consumer's deliveries into write batches of `size` in arrival order. The last may be smaller."""
    deliveries = Source(spark, source_dir).read("deliveries")
    delivery_sizes = deliveries.select(
        null_to_empty("consumer"), "delivery_id", text.byte_size("body").alias("size")
    )
    aggregates = named(
        messages=F.count("*"),
        first_delivery_id=F.min("delivery_id"),
        last_delivery_id=F.max("delivery_id"),
        body_bytes=F.sum("size"),
    )
    return (
        batches.with_chunks(delivery_sizes, "consumer", size)
        .groupBy("consumer", "chunk_no")
        .agg(*aggregates)
    )


def retry_backoff_schedule(
    spark: SparkSession, source_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Compute whether each batch would be retried after a transient failure, and the delay for each backoff mode.

    A batch's attempt number is the maximum across its deliveries. Full and equal jitter apply to the exponential delay.
    """
    latest_attempt = F.greatest(F.max("num_delivered"), F.lit(1))
    attempts = (
        Source(spark, source_dir)
        .read("deliveries")
        .groupBy("batch_id")
        .agg(latest_attempt.alias("attempt"))
    )
    attempt = F.col("attempt")
    delays = {
        f"{mode}_seconds": policy.delay(mode, attempt) for mode in batches.BACKOFF_MODES
    }
    for name, min_fraction in (
        ("full_jitter_seconds", 0.0),
        ("equal_jitter_seconds", 0.5),
    ):
        delays[name] = batches.apply_jitter(
            delays["exponential_seconds"], min_fraction, "batch_id", attempt
        )
    return attempts.withColumns(
        {"will_retry": attempt <= policy.max_attempts, **delays}
    )


def subscription_filter_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each subscription's subject filters against its base subject, and measure the traffic it would receive."""
    source = Source(spark, source_dir)
    subscriptions = source.rules().parse("subscription", subject_rules.Subscription)
    return subject_rules.measure_subscriptions(source.read("deliveries"), subscriptions)


def last_per_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest message by sequence number for each stream and subject."""
    deliveries = Source(spark, source_dir).read("deliveries").filter(has_position())
    body_sha256 = text.digest("body").alias("body_sha256")
    latest = replay.get_latest_deliveries(
        deliveries, ["stream_name", "subject"], "published_at", body_sha256
    )
    max_sequences = deliveries.groupBy("stream_name").agg(
        F.max("stream_sequence").alias("end")
    )
    joined = salted_join(latest, max_sequences, ["stream_name"], like=deliveries)
    return joined.withColumn(
        "last_in_stream", F.col("stream_sequence") == F.col("end")
    ).drop("end")


def consumer_start_read(
    spark: SparkSession,
    source_dir: str,
    policy: str = "last_per_subject",
    joined_at: str = "2026-03-04T00:00:00Z",
) -> DataFrame:
    """List the messages that a new consumer receives under a start policy: all, last, last_per_subject or new."""
    deliveries = Source(spark, source_dir).read("deliveries")
    received = deliveries.join(
        replay.select_by_start_policy(deliveries, policy, joined_at),
        "delivery_id",
        "semi",
    )
    size = text.byte_size("body").alias("size_bytes")
    return received.select(*POSITION, "delivery_id", "subject", "published_at", size)
