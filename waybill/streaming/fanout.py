"""Streaming jobs that fan out deliveries to multiple sinks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import require_choice
from waybill.functions.columns import any_of, named
from waybill.operators.envelopes import has_key, to_envelopes
from waybill.operators.routing import RouteRule, Routing
from waybill.sinks import drills
from waybill.sinks.fanout import EventFanOut, routed_tables
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination, Table
from waybill.sources.tables import Source
from waybill.streaming.backlog import deliver
from waybill.streaming.runner import is_acknowledged

SINK_RECORD_KEY = ["sink", "idempotency_key"]


def read_sink_messages(tables: Mapping[str, KeyedTable]) -> DataFrame:
    """Return the union of all sink tables, with each row tagged by sink name."""
    sink_dfs = (
        table.read("route_name", "required").withColumn("sink", F.lit(name))
        for name, table in tables.items()
    )
    records = reduce(DataFrame.unionByName, sink_dfs)
    return records.select(
        *SINK_RECORD_KEY,
        F.col("first_id").alias("delivery_id"),
        "route_name",
        "required",
    )


def routing_differences(
    deliveries: DataFrame, routing: Routing, held: DataFrame
) -> DataFrame:
    """Return any sink records that are missing, unexpected or written from the wrong delivery."""
    routed = routing.select(to_envelopes(deliveries).filter(has_key()))
    targets = routed.select(
        "idempotency_key", "delivery_id", F.explode("targets.sink").alias("sink")
    )
    expected = targets.groupBy(*SINK_RECORD_KEY).agg(
        F.min("delivery_id").alias("expected_id")
    )
    joined = expected.join(
        held.select(*SINK_RECORD_KEY, F.col("delivery_id").alias("found_id")),
        SINK_RECORD_KEY,
        "full",
    )
    return joined.filter(~F.col("expected_id").eqNullSafe(F.col("found_id")))


def fanout_delivery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    verify: bool = True,
) -> DataFrame:
    """Deliver each message to the targets of its first matching route, storing it once per sink.

    With `verify`, the sinks are then reconciled against the expected routing of the full source, and any
    differences are written to the `routing_differences` table. Returns the records in all sinks.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    routing = Routing(source.rules().parse("route", RouteRule))
    tables = routed_tables(out, routing)
    fan_out = EventFanOut(
        out, routing, {name: table.merge for name, table in tables.items()}
    )
    deliver(source, out, fan_out.write, caches=True)
    sink_messages = read_sink_messages(tables)
    report_table = Table(out, "routing_differences")
    if verify:
        differences = routing_differences(
            source.read("deliveries", spread=True), routing, sink_messages
        )
        report_table.replace(differences, f"check-{len(report_table.history())}")
    return sink_messages


def fanout_optional_timeouts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    slow_sink: str | None = None,
    stall_seconds: float = 3_600,
    resend: Sequence[str] = (),
    drain_seconds: float | None = None,
) -> DataFrame:
    """Fan out a stream without letting slow optional sinks block acknowledgement.

    Records for optional sinks are queued under `unsent/` and written in the background. A load waits for them subject
    to their route's minimum wait and timeout. After the stream ends, pending writes get another `drain_seconds`
    (by default, the stream's run time). Writes still in flight are then cancelled and left for the next run, which by
    default doubles their timeout. Sinks listed in `resend` are awaited instead. Set `slow_sink` to simulate a timeout.

    Returns, per batch and sink, the number of messages committed in time or timed out, whether they are
    `acknowledged` in the stream's checkpoint, and whether they have been `delivered` yet.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    routing = Routing(source.rules().parse("route", RouteRule))
    for sink in filter(None, [slow_sink, *resend]):
        require_choice("the sink", sink, tuple(routing.sinks))
    tables = routed_tables(out, routing)
    optional_writers = {name: table.stage for name, table in tables.items()}
    if slow_sink:
        optional_writers[slow_sink] = drills.inject_commit_delay(
            optional_writers[slow_sink], stall_seconds
        )
    fan_out = EventFanOut(
        out,
        routing,
        {name: table.merge for name, table in tables.items()},
        best_effort=optional_writers,
    )
    with fan_out.running(drain_seconds, awaited=resend):
        deliver(source, out, fan_out.write, caches=True)
    load_id = F.col("load_id")
    pending = (
        (F.col("sink") == name) & load_id.isin(writer.unsent_loads())
        for name, writer in fan_out.couriers.items()
    )
    status_columns = named(
        acknowledged=is_acknowledged(out, load_id),
        delivered=F.col("required") | ~any_of(pending),
    )
    return (
        fan_out.ledger.read()
        .select("*", *status_columns)
        .drop("first_copies", "load_id")
    )
