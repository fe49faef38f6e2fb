"""Bulk loads into archives, object stores, outboxes and fan-out sinks. Subsequent runs load only new files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import require_choice
from waybill.functions.columns import named
from waybill.operators.envelopes import to_envelopes
from waybill.operators.locality import compute_covering_ranges, within
from waybill.operators.routing import RouteRule, Routing
from waybill.operators.skew import salted_join
from waybill.sinks import drills
from waybill.sinks.archive import ArchiveSink
from waybill.sinks.documents import ObjectStoreSink
from waybill.sinks.fanout import COMMITTED, EventFanOut, routed_tables
from waybill.sinks.outboxes import (
    HttpOutbox,
    ObjectCreateOutbox,
    PushLimits,
    PushOutbox,
)
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import cached, repartition_for_cache, run_concurrently
from waybill.sources import schemas
from waybill.sources.arrivals import load_new_deliveries, load_new_files
from waybill.sources.tables import Source


def _in_affected_batches(incremental_source: Source) -> Column:
    """Build a predicate covering the batches affected by new files, so they can be reprocessed in full."""
    return within(
        F.col("batch_id"),
        compute_covering_ranges(
            incremental_source.read("deliveries"), F.col("batch_id")
        ),
    )


def file_archive_by_content(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries into a content-addressed archive, keeping the latest JSON record per subject and body.

    Returns each record's path, its latest delivery, and the number of earlier deliveries `overwritten`.
    """
    destination = Destination(spark, output_dir)
    sink = ArchiveSink(
        destination,
        "payload_sha256",
        duplicates="replace",
        compress=False,
        folder_per_subject=False,
    )
    load_new_deliveries(Source(spark, source_dir), destination, sink.write)
    overwritten = (F.col("writes") - 1).alias("overwritten")
    return sink.read().select(
        "path",
        "delivery_id",
        "subject",
        "message_id",
        "payload_info.size_bytes",
        overwritten,
    )


def object_store_with_sidecars(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each message once as a keyed object with a metadata sidecar. Reruns add only what is missing.

    Returns the objects, with the number of deliveries `skipped` because their key already existed.
    """
    destination = Destination(spark, output_dir)
    sink = ObjectStoreSink(destination)
    attempts = Table(destination, "attempts", "object_key string")

    def write_objects(envelopes: DataFrame, load_id: str) -> None:
        run_concurrently(
            lambda: sink.write(envelopes, load_id),
            lambda: attempts.append(sink.with_keys(envelopes), load_id),
        )

    load_new_deliveries(Source(spark, source_dir), destination, write_objects)
    objects = sink.objects.read().join(
        attempts.read().groupBy("object_key").count(), "object_key"
    )
    payload_info = F.col("payload_info")
    summary_columns = named(
        payload_format=payload_info["original_format"],
        payload_sha256=payload_info["sha256"],
        skipped=F.col("count") - 1,
    )
    first_delivery_id = F.col("first_id").alias("delivery_id")
    return objects.select(
        "object_key",
        "sidecar_key",
        first_delivery_id,
        "message_id_sha256",
        *summary_columns,
    )


def http_request_outbox(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare one HTTP request per delivery, with its payload as the JSON body and an idempotency key.

    Returns every delivery's `status`: ready, too_large or no_key. Only ready rows have a `request_body`.
    """
    destination = Destination(spark, output_dir)
    sink = HttpOutbox(destination)
    load_new_deliveries(Source(spark, source_dir), destination, sink.write, caches=True)
    ready_requests = sink.outbox.read().select(
        *sink.refused.schema.names, "request_body"
    )
    return ready_requests.unionByName(sink.refused.read(), allowMissingColumns=True)


def stream_push_requests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limits: PushLimits = PushLimits(),
) -> DataFrame:
    """Split each batch into push requests for a remote stream, rejecting any that are oversized or have duplicate keys.

    Returns one row per request with its `status`. Deliveries in failed requests are dead-lettered.
    """
    source = Source(spark, source_dir)
    destination = Destination(spark, output_dir)
    sink = PushOutbox(destination, limits)

    def write_requests(incremental_source: Source, load_id: str) -> None:
        is_affected = _in_affected_batches(incremental_source)
        affected_deliveries = source.read("deliveries").filter(is_affected)
        sink.requests.retract(is_affected, sink.requests.commits(excluding=load_id))
        sink.dead_letters.retract(affected_deliveries, excluding=load_id)
        sink.write(
            to_envelopes(source.read("deliveries", spread=True).filter(is_affected)),
            load_id,
            like=affected_deliveries,
        )

    load_new_files(source, destination, "deliveries", write_requests, settings=limits)
    summary_columns = named(
        records=F.size("delivery_ids").cast("long"),
        first_delivery_id=F.col("delivery_ids")[0],
    )
    return sink.requests.read().select(
        "batch_id", "request_no", *summary_columns, "status", "size_bytes"
    )


def object_create_requests(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the first delivery of each message into an object-create request with a title and typed properties.

    Returns the outbox; `request_json` is null for a request that is too large to send.
    """
    destination = Destination(spark, output_dir)
    sink = ObjectCreateOutbox(destination)
    load_new_deliveries(Source(spark, source_dir), destination, sink.write, caches=True)
    first_delivery_id = F.col("first_id").alias("delivery_id")
    return sink.outbox.read().select(
        "external_id", first_delivery_id, "title", "size_bytes", "request_json"
    )


def fanout_with_failing_sink(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    failing_sink: str = "read_model",
) -> DataFrame:
    """Fan out deliveries while simulating an outage of one sink, and determine which batches are acknowledged.

    A batch is queued in the `redelivery` table only if a write to one of its required sinks failed.
    Returns one row per batch with its routing and sink counters.
    """
    source = Source(spark, source_dir)
    destination = Destination(spark, output_dir)
    routing = Routing(source.rules().parse("route", RouteRule))
    require_choice("the failing sink", failing_sink, tuple(routing.sinks))
    writers = {
        name: table.merge for name, table in routed_tables(destination, routing).items()
    }
    fan_out = EventFanOut(
        destination,
        routing,
        writers | {failing_sink: drills.inject_outage(writers[failing_sink])},
    )
    redelivery = Table(destination, "redelivery", schemas.DELIVERIES_SCHEMA)
    required = F.col("required")
    succeeded = F.col("status") == COMMITTED

    def deliver_batches(incremental_source: Source, load_id: str) -> None:
        is_affected = _in_affected_batches(incremental_source)
        for table in (fan_out.ledger, redelivery):
            table.retract(is_affected, table.commits(excluding=load_id))
        # This job does not dead-letter, so messages without an idempotency key fall back to their delivery id.
        key = F.coalesce(
            "idempotency_key", F.concat_ws(":", F.lit("delivery"), "delivery_id")
        )
        deliveries = repartition_for_cache(
            source.read("deliveries", spread=True).filter(is_affected)
        )
        envelopes = to_envelopes(deliveries).withColumn("idempotency_key", key)
        with cached(fan_out.render(envelopes)) as routed:
            fan_out.record(routed, fan_out.deliver(routed, load_id), load_id)
        failed_batches = (
            fan_out.ledger.read_load(load_id)
            .filter(required & ~succeeded)
            .select("batch_id")
        )
        redelivery.append(
            salted_join(
                source.read("deliveries").filter(is_affected),
                failed_batches,
                ["batch_id"],
                "semi",
            ),
            load_id,
        )

    load_new_files(source, destination, "deliveries", deliver_batches)
    counters = {
        "required_ok": required & succeeded,
        "required_failed": required & ~succeeded,
        "optional_ok": ~required & succeeded,
        "optional_failed": ~required & ~succeeded,
    }
    routed_count = F.coalesce(F.sum("first_copies"), F.lit(0))
    combined = (
        source.read("deliveries")
        .select("batch_id")
        .unionByName(fan_out.ledger.read(), allowMissingColumns=True)
    )
    batches = combined.groupBy("batch_id").agg(
        *named(
            routed=routed_count,
            no_route=F.count_if(F.col("sink").isNull()) - routed_count,
        ),
        *(
            F.count_if(condition).cast("int").alias(name)
            for name, condition in counters.items()
        ),
    )
    return batches.withColumn("acknowledged", F.col("required_failed") == 0)
