"""Streaming monitors. They never affect delivery, and by default they include all late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import any_of, named
from waybill.operators import freshness, monitoring, recorder
from waybill.operators.envelopes import (
    POSITION,
    has_position,
    null_to_empty,
    to_envelopes,
)
from waybill.operators.freshness import Freshness
from waybill.operators.locality import coarsen_ranges, locator, compute_covering_ranges
from waybill.operators.monitoring import ADVISORY_KEY, AdvisoryRule
from waybill.sinks.metrics import SnapshotSink
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import cached, run_concurrently
from waybill.sources.tables import Source
from waybill.streaming.runner import upsert_streaming_aggregate, run_stream


def advisory_monitor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count broker advisories by UTC hour and kind. Filtered and unparsable advisories count as separate kinds."""
    source = Source(spark, source_dir)
    kind = monitoring.advisory_kind(source.rules().parse("advisory", AdvisoryRule))
    classified = source.stream("advisories", spread=True).select(
        F.window("received_at", "1 hour"), kind.alias("kind")
    )
    counts = classified.groupBy(F.col("window.start").alias("hour_start"), "kind").agg(
        F.count("*").alias("advisories")
    )
    return upsert_streaming_aggregate(
        counts,
        Destination(spark, output_dir),
        "advisory_counts",
        ["hour_start", "kind"],
    )


def stream_freshness_windows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limits: Freshness = Freshness(),
    length: str = "60 minutes",
    slide: str = "15 minutes",
    lateness: str | None = None,
) -> DataFrame:
    """Track throughput, stale events and clock skew per stream in sliding windows.

    Window state is retained indefinitely unless `lateness` sets a watermark delay, such as "7 days".
    """
    deliveries = Source(spark, source_dir).stream("deliveries", spread=True)
    if lateness:
        deliveries = deliveries.withWatermark("received_at", lateness)
    windows = freshness.windowed_freshness(
        to_envelopes(deliveries), limits, length, slide
    )
    return upsert_streaming_aggregate(
        windows,
        Destination(spark, output_dir),
        "freshness_windows",
        ["stream_name", "window_start"],
    )


def stream_consumer_progress(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each consumer's current status. `pending` is the latest value by `received_at`, not processing order."""
    ordering_key = F.when(
        F.col("num_pending").isNotNull(), F.struct("received_at", "delivery_id")
    )
    aggregations = named(
        deliveries=F.count("*"),
        redeliveries=F.count_if(F.col("num_delivered") > 1),
        highest_sequence=F.max("stream_sequence"),
        pending=F.max_by("num_pending", ordering_key),
        peak_pending=F.max("num_pending"),
        last_received_at=F.max("received_at"),
    )
    status = (
        Source(spark, source_dir)
        .stream("deliveries")
        .groupBy(null_to_empty("consumer"))
        .agg(*aggregations)
    )
    return upsert_streaming_aggregate(
        status, Destination(spark, output_dir), "consumer_status", ["consumer"]
    )


def stream_redelivery_episodes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = 120,
    retry_budget: int = 5,
) -> DataFrame:
    """Detect outages by sessionizing each consumer's redeliveries into episodes with gaps of at most `gap_seconds`.

    Episodes are written while still open. `exhausted` counts the attempts beyond the retry budget.
    """
    out = Destination(spark, output_dir)
    episodes = Table(out, "episodes", freshness.EPISODES_SCHEMA)

    def update_episodes(batch: DataFrame, load_id: str) -> None:
        """Rewrite the episodes within the session gap of the load's time ranges, then retract their old versions."""
        time_ranges = coarsen_ranges(
            compute_covering_ranges(batch, F.unix_seconds("received_at"))
        )
        padded_ranges = [
            (start - gap_seconds - 1, end + gap_seconds + 1)
            for start, end in time_ranges
        ]
        overlaps_batch = any_of(
            (F.unix_seconds("ended_at") >= start)
            & (F.unix_seconds("started_at") <= end)
            for start, end in padded_ranges
        )
        recent_commits = (
            episodes.commits_reaching(
                "ended_at", padded_ranges[0][0], excluding=load_id
            )
            if padded_ranges
            else []
        )
        existing = episodes.scan(recent_commits).filter(overlaps_batch)
        episodes.append(
            freshness.extend_episodes(existing, batch, gap_seconds, retry_budget),
            load_id,
        )
        episodes.retract(overlaps_batch, recent_commits)

    redeliveries = (
        Source(spark, source_dir)
        .stream("deliveries")
        .filter(F.col("num_delivered") > 1)
    )
    run_stream(
        redeliveries.select("consumer", "received_at", "num_delivered"),
        out,
        update_episodes,
    )
    return episodes.read()


def metrics_snapshot_write(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the stream of metric events into one current snapshot per worker.

    Events are deduplicated within and across micro-batches, and invalid events are quarantined.
    Returns each worker's counters, gauges and observation statistics.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = SnapshotSink(out, source.metric_specs())
    run_stream(source.stream("metric_events"), out, sink.write)
    return recorder.total_rows(sink.totals.read())


class AdvisoryMatcher:
    """A stream-stream join that stores both sides in tables, so neither needs a watermark."""

    def __init__(self, out: Destination, seconds: int):
        self.seconds = seconds
        position_ddl = "stream_name string, stream_sequence bigint"
        advisory_ddl = "kind string, advised_at timestamp"
        delivery_ddl = "delivery_id bigint, subject string, num_delivered int"
        self.notices = Table(
            out, "notices", f"{position_ddl}, {advisory_ddl}, locator bigint"
        )
        self.deliveries = Table(
            out,
            "deliveries",
            f"{position_ddl}, {delivery_ddl}, received_at timestamp, locator bigint",
        )
        self.matches = Table(
            out, "matches", f"{position_ddl}, {advisory_ddl}, {delivery_ddl}"
        )

    def write(self, advisories: DataFrame, deliveries: DataFrame, load_id: str) -> None:
        """Join new advisories to deliveries by position, and new deliveries to earlier advisories."""
        locator_col = locator(*POSITION)

        def append_sorted(table: Table, df: DataFrame) -> None:
            table.append(
                df.withColumn("locator", locator_col).sortWithinPartitions("locator"),
                load_id,
            )

        def find_matches(
            message_advisories: DataFrame, candidates: DataFrame
        ) -> DataFrame:
            return monitoring.join_advisories_to_deliveries(
                message_advisories.drop("locator"),
                candidates.drop("locator"),
                self.seconds,
            )

        with cached(monitoring.get_message_advisories(advisories)) as incoming:
            existing = self.notices.read_near(incoming, locator_col, "locator", load_id)
            unseen = incoming.join(existing, ADVISORY_KEY, "anti")
            run_concurrently(
                lambda: append_sorted(self.notices, unseen),
                lambda: append_sorted(self.deliveries, deliveries),
            )
        new_advisories = self.notices.read_load(load_id)
        new_deliveries = self.deliveries.read_load(load_id)
        matches = find_matches(
            new_advisories,
            self.deliveries.read_near(new_advisories, locator_col, "locator"),
        )
        late_matches = find_matches(
            self.notices.read_near(new_deliveries, locator_col, "locator", load_id),
            new_deliveries,
        )
        self.matches.append(
            self._with_unmatched(matches, new_advisories).unionByName(late_matches),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return all matches, plus the advisories that are still unmatched."""
        df = self.matches.read()
        if len(self.matches.commits()) <= 1:
            return df
        is_match = F.col("delivery_id").isNotNull()
        return self._with_unmatched(df.filter(is_match), df.filter(~is_match))

    @staticmethod
    def _with_unmatched(found: DataFrame, advisories: DataFrame) -> DataFrame:
        unmatched = advisories.select(*ADVISORY_KEY).join(
            found.select(*ADVISORY_KEY).distinct(), ADVISORY_KEY, "anti"
        )
        return found.unionByName(unmatched, allowMissingColumns=True)


def stream_advisory_delivery_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seconds: int = 300,
) -> DataFrame:
    """Incrementally join per-message broker advisories to the deliveries received shortly before them.

    Returns one row per advisory and matching delivery. Unmatched advisories have null delivery columns.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    matcher = AdvisoryMatcher(out, seconds)
    deliveries = source.stream("deliveries").filter(has_position())
    deliveries = deliveries.select(
        *POSITION, "delivery_id", "subject", "num_delivered", "received_at"
    )
    combined = deliveries.unionByName(
        source.stream("advisories").drop("subject"), allowMissingColumns=True
    )

    def match_batch(batch: DataFrame, load_id: str) -> None:
        is_delivery = F.col("delivery_id").isNotNull()
        matcher.write(batch.filter(~is_delivery), batch.filter(is_delivery), load_id)

    run_stream(combined, out, match_batch)
    return matcher.read()
