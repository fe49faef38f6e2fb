"""Streaming jobs that each write deliveries to a single sink type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import first_reason, named, with_materialized_columns
from waybill.operators import spool
from waybill.operators.batches import RetryPolicy
from waybill.operators.envelopes import POSITION, has_position, to_envelopes
from waybill.operators.routing import TableRouting, TableRule
from waybill.sinks import drills
from waybill.sinks.archive import ArchiveSink
from waybill.sinks.dead_letters import (
    DeadLetterTable,
    DeadLetterOptions,
    build_rejection,
)
from waybill.sinks.documents import KeyValueSink
from waybill.sinks.events import AuditSink, EventSink, HeadersOnlySink, RoutedTablesSink
from waybill.sinks.keyed import SEED_ORDER
from waybill.sinks.spool import SpoolSink
from waybill.sinks.table import Destination, Table
from waybill.sources.arrivals import seed_from_stored_events
from waybill.sources.tables import Source
from waybill.streaming.backlog import deliver
from waybill.streaming.runner import run_stream

DEAD_LETTER_SUMMARY = J.StructExtractor(
    error_type=J.STRING,
    subject=J.STRING,
    message_id=J.STRING,
    labels=J.ListExtractor(J.STRING),
    idempotency_key=J.STRING,
    key_unavailable_reason=J.STRING,
    redelivered=J.BOOLEAN,
    payload=J.PathExtractor(["original_size_bytes"], J.INTEGER),
    payload_base64=J.STRING,
    payload_unavailable_reason=J.STRING,
)


def stream_merge_into_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert a stream of deliveries into a copy of the event table, so redeliveries update their row.

    Keeps the latest delivery per position, regardless of micro-batch boundaries. Returns the table, with each row
    marked as `inserted`, `updated` or `untouched` relative to the stored events used to seed it.
    `columns` maps event fields to column names in the target table.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = EventSink(out, columns=columns)
    counts_table = Table(out, "write_counts")
    seed_from_stored_events(source, out, sink.table)

    def upsert_batch(envelopes: DataFrame, load_id: str) -> None:
        sink.write(envelopes, load_id)
        counts_table.append(sink.table.write_counts(load_id), load_id)

    deliver(source, out, upsert_batch)
    output_columns = ["subject", "message_id", "priority", "classification", "labels"]
    output_columns += ["created_at_ns", "received_at_ns", "payload_json"]
    actions = {
        "untouched": F.col("last_id") == SEED_ORDER,
        "updated": F.col("first_id") == SEED_ORDER,
    }
    return sink.table.read().select(
        *POSITION, first_reason(actions, "inserted").alias("action"), *output_columns
    )


def stream_append_through_outage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    failed_writes: int = 1,
    retry: RetryPolicy = RetryPolicy(base_seconds=0.05),
) -> DataFrame:
    """Append every delivery to an unkeyed audit table while simulating an outage of that table.

    The first `failed_writes` attempts hit an injected task failure, which restarts the stream from its
    checkpoint. Returns the table's per-stream totals, which match those of a run without the outage.
    """
    out = Destination(spark, output_dir)
    sink = AuditSink(out)
    deliver(
        Source(spark, source_dir),
        out,
        drills.inject_task_failure(sink.write, failed_writes),
        retry,
    )
    aggregations = named(
        appended=F.count("*"),
        positions=F.count_distinct("stream_sequence"),
        first_sequence=F.min("stream_sequence"),
        last_sequence=F.max("stream_sequence"),
        payload_bytes=F.sum(text.byte_size("payload_json")),
    )
    return sink.table.read().groupBy("stream_name").agg(*aggregations)


def subject_routed_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Route a stream by subject to several event tables, and upsert into each using its own key strategy.

    Each load commits atomically across all tables. Returns every table's rows by `row_key`, with the latest delivery
    and the number of deliveries `merged` into the row. `columns` maps event fields to target column names.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = RoutedTablesSink(
        out, TableRouting(source.rules().parse("table_route", TableRule)), columns
    )
    deliver(source, out, sink.write, caches=True)
    records = sink.all_tables.read("subject").withColumnsRenamed(
        {"last_id": "delivery_id", "writes": "merged"}
    )
    return records.select("table_name", "row_key", "delivery_id", "subject", "merged")


def headers_only_capture(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a metadata-only record of every message, under a key that does not depend on its body.

    Returns the first delivery per key, with the size of the omitted body.
    """
    out = Destination(spark, output_dir)
    sink = HeadersOnlySink(out)
    deliver(Source(spark, source_dir), out, sink.write)
    columns = [
        "subject",
        "priority",
        "classification",
        "original_size_bytes",
        "omitted_reason",
    ]
    return sink.table.read(*columns).select(
        "idempotency_key", F.col("first_id").alias("delivery_id"), *columns
    )


def dead_letter_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    content: DeadLetterOptions = DeadLetterOptions(),
) -> DataFrame:
    """Dead-letter each delivery that is invalid for a JSON-only table, before acknowledging it.

    A delivery is invalid if its body is not strict JSON or it has no position. Returns the dead-letter records.
    """
    out = Destination(spark, output_dir)
    dead_letters = DeadLetterTable(out, content=content)

    def publish_rejected(deliveries: DataFrame, load_id: str) -> None:
        json_error = F.when(J.parse("body", J.JSON_TYPE).isNull(), "payload_not_json")
        position_rejection = build_rejection(
            F.when(~has_position(), "position_missing")
        )
        validated = with_materialized_columns(
            deliveries,
            why=F.coalesce(
                build_rejection(json_error, error_type="SerializationError"),
                position_rejection,
            ),
        )
        dead_letters.publish(
            to_envelopes(validated.filter(F.col("why").isNotNull())),
            load_id,
            F.col("why"),
        )

    run_stream(
        Source(spark, source_dir).stream("deliveries", spread=True),
        out,
        publish_rejected,
    )
    parsed = with_materialized_columns(
        dead_letters.table.read("document"),
        members=J.parse("document", DEAD_LETTER_SUMMARY),
    )
    return parsed.select("letter_id", "members.*").withColumnsRenamed(
        {"letter_id": "delivery_id", "payload": "original_size_bytes"}
    )


def file_archive_by_position(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive a stream as compressed JSON records in one directory per subject, skipping existing records.

    Returns each archived record's path and payload metadata, and the number of later deliveries `skipped`.
    """
    out = Destination(spark, output_dir)
    sink = ArchiveSink(out)
    deliver(Source(spark, source_dir), out, sink.write)
    info = F.col("payload_info")
    metadata = named(
        payload_format=info["original_format"],
        payload_sha256=info["sha256"],
        size_bytes=info["size_bytes"],
    )
    return sink.read().select(
        "path", "delivery_id", *metadata, (F.col("writes") - 1).alias("skipped")
    )


def key_value_read_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    duplicates: str = "replace",
) -> DataFrame:
    """Maintain a key-value store of JSON events by message id, enforcing key and value size limits.

    `duplicates` sets the duplicate-key policy: replace, skip or fail. With fail, the whole batch is dead-lettered
    and the stream continues. Returns the store's entries.
    """
    out = Destination(spark, output_dir)
    sink = KeyValueSink(out, duplicates=duplicates)
    deliver(
        Source(spark, source_dir),
        out,
        sink.write,
        whole_batches=sink.judges_batches(),
        caches=True,
    )
    retained_id = F.col("last_id" if duplicates == "replace" else "first_id")
    return sink.table.read("value_json").select(
        "entry_key", retained_id.alias("delivery_id"), "value_json", "writes"
    )


def spool_write_sealed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    key_id: str = "spool-edge",
    duplicates: str = "skip",
) -> DataFrame:
    """Spool a stream on an offline edge node as encrypted, priority-ranked records, one per idempotency key.

    Duplicate keys are skipped by default. With `duplicates="fail"`, a batch containing one is dead-lettered.
    Returns the records read back and decrypted from the spool, to show that none were lost.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = SpoolSink(out, source.keys(), key_id, duplicates=duplicates)
    deliver(source, out, sink.write, whole_batches=sink.judges_batches())
    return spool.open_files(sink.table.read("content"), sink.keys).select(
        "file_name",
        "record.idempotency_key",
        F.col("first_id").alias("delivery_id"),
        "record.envelope.subject",
        text.digest("body").alias("body_sha256"),
        "record.envelope.payload_omitted",
        F.col("priority_rank").cast("int"),
    )
