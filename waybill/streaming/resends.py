"""Deduplicate publisher resends in a stream."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.operators.duplicates import RESEND_KEY, find_resends
from waybill.operators.envelopes import POSITION, has_position, to_envelopes
from waybill.operators.keys import HISTORY_COLUMNS, first_per_key
from waybill.operators.skew import salted_join
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import cached
from waybill.sources import schemas
from waybill.sources.storage import materialize
from waybill.sources.tables import Source
from waybill.streaming.runner import run_stream

SEND_COLUMNS = [*POSITION, "message_id", "second"]
HOUR_SECONDS = 3_600
WINDOW_GROWTH_FACTOR = 8


def _with_epoch_second(messages: DataFrame) -> DataFrame:
    return messages.withColumn("second", F.unix_seconds("published_at"))


def _truncate_to_hour(second: Column) -> Column:
    return second - F.pmod(second, F.lit(HOUR_SECONDS))


class WindowedDeduplicator:
    """Maintains a table of messages, each flagged as `kept` or as a duplicate of another.

    A late message can shift a window so that a resend is no longer a duplicate, and watermark-based deduplication
    cannot restore dropped rows. Duplicates are therefore stored in a separate partition, and each load re-evaluates
    only the *sessions* it affects: sends of one message id with no gap longer than the window. A narrow index by
    publish hour locates those sessions without a full scan.
    """

    SCHEMA = f"{schemas.DELIVERIES_SCHEMA}, message_id string, kept boolean, duplicate_of bigint"
    SENDS = "stream_name string, stream_sequence bigint, message_id string, second bigint, hour bigint"

    def __init__(self, out: Destination, window_seconds: int):
        self.table = KeyedTable(
            out, "messages", self.SCHEMA, POSITION, partition_by=["kept"]
        )
        self.sends = Table(out, "sends", self.SENDS)
        self.window_seconds = window_seconds

    def write(self, deliveries: DataFrame, load_id: str) -> None:
        """Upsert a load of deliveries, computing the duplicate status of new and affected messages."""
        arrivals = to_envelopes(deliveries.filter(has_position())).select(
            *deliveries.columns, "message_id"
        )
        sends = _with_epoch_second(arrivals).select(
            *SEND_COLUMNS, _truncate_to_hour(F.col("second")).alias("hour")
        )
        self.sends.append(sends.distinct().sortWithinPartitions("hour"), load_id)
        affected = self._affected(self.sends.read_load(load_id), load_id).select(
            *arrivals.columns
        )
        existing_keys = affected.select(*POSITION, F.lit(True).alias("repeats"))
        with cached(
            first_per_key(arrivals.union(affected), POSITION).drop(*HISTORY_COLUMNS)
        ) as messages:
            classified = messages.join(
                find_resends(messages, self.window_seconds), POSITION, "left"
            )
            upserts = classified.join(existing_keys, POSITION, "left").fillna(
                False, "repeats"
            )
            self.table.put(
                upserts.withColumn("kept", F.col("duplicate_of").isNull()), load_id
            )

    def kept(self) -> DataFrame:
        """Return the deduplicated messages."""
        return self.table.read().filter("kept")

    def _affected(self, arrivals: DataFrame, load_id: str) -> DataFrame:
        """Return stored messages at incoming positions, or in a session with an incoming row or one it may replace."""
        if not self.table.log.commits(excluding=load_id):
            return self.table.log.scan([])
        positions = arrivals.select(*POSITION).distinct()
        existing = materialize(self.table.read_among(positions, load_id))
        affected_sends = (
            arrivals.select(*SEND_COLUMNS)
            .union(_with_epoch_second(existing).select(*SEND_COLUMNS))
            .dropna()
        )
        related_sends = materialize(
            self._runs_of(affected_sends, load_id).join(positions, POSITION, "anti")
        )
        # The index also has superseded deliveries, where the message stored at that position is in another session.
        candidates = _with_epoch_second(
            self.table.read_among(related_sends.select(*POSITION).distinct(), load_id)
        )
        return existing.unionByName(
            materialize(
                candidates.join(related_sends, SEND_COLUMNS, "semi").drop("second")
            )
        )

    def _runs_of(self, affected_sends: DataFrame, load_id: str) -> DataFrame:
        """Return previously loaded sends of these ids, widening the time range until both ends reach a session gap."""
        second = F.col("second")
        first = F.col("first")
        last = F.col("last")
        session_gap = self.window_seconds + 1
        ranges = affected_sends.groupBy(*RESEND_KEY).agg(
            *named(first=F.min(second), last=F.max(second))
        )
        matches = []
        padding = WINDOW_GROWTH_FACTOR * session_gap
        while not (
            ranges := materialize(
                ranges.withColumns({"first": first - padding, "last": last + padding})
            )
        ).isEmpty():
            hour_bounds = ranges.select(
                *named(first=_truncate_to_hour(first), last=_truncate_to_hour(last))
            ).distinct()
            hours = hour_bounds.select(
                F.explode(F.sequence(first, last, F.lit(HOUR_SECONDS))).alias("hour")
            )
            candidates = salted_join(
                self.sends.read_near(hours, F.col("hour"), "hour", load_id),
                ranges,
                RESEND_KEY,
                "inner",
            )
            matches.append(materialize(candidates.filter(second.between(first, last))))
            boundary_sends = matches[-1].filter(
                ~second.between(first + session_gap, last - session_gap)
            )
            ranges = boundary_sends.select(*ranges.columns).distinct()
            padding = WINDOW_GROWTH_FACTOR * padding
        return reduce(
            DataFrame.union,
            (sends.select(*SEND_COLUMNS) for sends in matches),
            affected_sends.limit(0),
        )


def stream_duplicate_window(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    window_seconds: int = 120,
) -> DataFrame:
    """Deduplicate messages by stream and message id, within a window starting at the last kept message.

    Returns one row per message, with a `kept` flag and, for duplicates, the original's sequence in `duplicate_of`.
    """
    out = Destination(spark, output_dir)
    deduplicator = WindowedDeduplicator(out, window_seconds)
    run_stream(
        Source(spark, source_dir).stream("deliveries", spread=True),
        out,
        deduplicator.write,
    )
    columns = ["message_id", "kept", "duplicate_of"]
    return deduplicator.table.read(*columns).select(*POSITION, *columns)
