"""Store each distinct message once, using watermark-based deduplication as a pre-filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import named
from waybill.functions.json_text import json_object_from_entries
from waybill.operators.envelopes import has_key, to_envelopes
from waybill.operators.locality import hash_locator
from waybill.sinks.dead_letters import DeadLetterTable, build_rejection
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import cached, fill_cache_and_count, run_concurrently
from waybill.sources.tables import Source
from waybill.streaming.runner import run_stream

# A message delivered more than HOT_ATTEMPTS times may be a hot key, so it is salted across HOT_ENTRIES state entries.
HOT_ATTEMPTS, HOT_ENTRIES = 64, 256


def with_message_digest(envelopes: DataFrame) -> DataFrame:
    """Add `headers_json` and `message_sha256`, a hash of the key, subject, headers and body."""
    hash_input = F.to_json(
        F.array("idempotency_key", "subject", "headers_json", text.digest("body"))
    )
    with_headers = envelopes.withColumn(
        "headers_json", json_object_from_entries("headers")
    )
    return with_headers.withColumn(
        "message_sha256", F.when(has_key(), text.digest(hash_input))
    )


def drop_recent_duplicates(messages: DataFrame, memory: str) -> DataFrame:
    """Drop messages already seen within the watermark delay `memory`, which also bounds state retention.

    The watermark uses processing time, so no row is dropped as late, regardless of its event time. Deliveries
    without a key always pass through.
    """
    is_hot_key = F.col("num_delivered") > HOT_ATTEMPTS
    salt = F.when(~has_key(), F.col("delivery_id")).when(
        is_hot_key, F.pmod("delivery_id", F.lit(HOT_ENTRIES))
    )
    salted = messages.select("*", *named(arrived_at=F.current_timestamp(), apart=salt))
    deduplicated = salted.withWatermark(
        "arrived_at", memory
    ).dropDuplicatesWithinWatermark(["message_sha256", "apart"])
    return deduplicated.drop("arrived_at", "apart")


class DistinctMessageSink:
    """An insert-only message table. It has no delivery-specific fields, so any duplicate can supply the row."""

    SCHEMA = "message_sha256 string, idempotency_key string, subject string, headers_json string, body binary"

    def __init__(self, out: Destination):
        key = "message_sha256"
        self.table = KeyedTable(
            out,
            "messages",
            self.SCHEMA,
            [key],
            "skip",
            located_by=hash_locator(key),
            bucketed=True,
        )
        self.dead_letters = DeadLetterTable(out)
        self.counts = Table(out, "counts", "load_id string, passed bigint")

    def write(self, messages: DataFrame, load_id: str) -> None:
        """Insert new messages, and record in `counts` how many deliveries reached the sink."""
        with cached(messages):
            # Deduplication state only advances when a load is evaluated, so replayed loads must be evaluated too.
            counts = fill_cache_and_count(messages, passed=F.count("*"))
            keyed = messages.filter(has_key())
            records = keyed.select(
                "delivery_id",
                "message_sha256",
                "idempotency_key",
                "subject",
                "headers_json",
                "body",
            )
            if counts["passed"]:
                run_concurrently(
                    lambda: self.table.insert_missing(records, load_id),
                    lambda: self.dead_letters.publish(
                        messages.filter(~has_key()),
                        load_id,
                        build_rejection("key_missing"),
                    ),
                )
        self.counts.note([{"load_id": load_id, **counts}], load_id)


def stream_distinct_messages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    memory: str | None = "10 minutes",
) -> DataFrame:
    """Store each distinct message once, dropping most redeliveries early to avoid table lookups.

    A message is identified by its key, subject, headers and body, so a modified redelivery is stored as its own row.
    The pre-filter retains state for the `memory` interval. The table skips older duplicates, so the result is the
    same for any `memory`, including None. Returns each stored message's key, subject, headers digest and body digest.
    """
    out = Destination(spark, output_dir)
    sink = DistinctMessageSink(out)
    messages = with_message_digest(
        to_envelopes(Source(spark, source_dir).stream("deliveries", spread=True))
    )
    run_stream(
        drop_recent_duplicates(messages, memory) if memory else messages,
        out,
        sink.write,
    )
    digests = named(
        headers_sha256=text.digest("headers_json"), body_sha256=text.digest("body")
    )
    return sink.table.read().select("idempotency_key", "subject", *digests)
