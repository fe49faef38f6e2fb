"""Jobs that certify a plug-in sink connector before use, then migrate live and historical data to it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.connectors.base import KEY, RECORD, SinkConnector
from waybill.functions.columns import named
from waybill.operators import certification
from waybill.operators.batches import RetryPolicy
from waybill.operators.envelopes import POSITION, has_key, has_position, to_envelopes
from waybill.sinks.dead_letters import DeadLetterTable, build_rejection
from waybill.sinks.plug_ins import BACKFILLED, POSITION_KEY
from waybill.sinks.registry import BUNDLED_CONNECTOR, connector_sink
from waybill.sinks.table import Destination, Table, keep
from waybill.sinks.writes import run_concurrently
from waybill.sources import storage
from waybill.sources.tables import Source
from waybill.streaming.backlog import deliver
from waybill.streaming.runner import AVAILABLE_NOW, Pace, run_with_restarts, run_stream


def stream_records(
    source: Source,
    out: Destination,
    connector: SinkConnector,
    retry: RetryPolicy,
    pace: Pace,
) -> None:
    """Stream every delivery that has a key to the connector, checkpointing only after the connector commits."""
    envelopes_df = to_envelopes(source.stream("deliveries", spread=True)).filter(
        has_key()
    )
    records_df = certification.with_record_fields(envelopes_df).select(
        *StructType.fromDDL(RECORD).names
    )
    run_with_restarts(
        connector.writer_of(records_df), out, retry, pace, connector.without_details
    )


def stream_keyless(
    source: Source,
    out: Destination,
    letters: DeadLetterTable,
    retry: RetryPolicy,
    pace: Pace,
) -> None:
    """Dead-letter the deliveries that cannot be sent to a connector because they have no key."""

    def publish(deliveries_df: DataFrame, load_id: str) -> None:
        letters.publish(
            to_envelopes(deliveries_df).filter(~has_key()),
            load_id,
            build_rejection("key_missing"),
        )

    run_stream(
        source.stream("deliveries").filter(~has_position()),
        out,
        publish,
        retry,
        pace=pace,
    )


def connector_certification(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    connector: str = "record_folder",
    allowed: Sequence[str] = (BUNDLED_CONNECTOR,),
    options: Mapping[str, str] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Certify a plug-in connector: stream all traffic through it twice, read it back, and compare every field.

    The connector is loaded only if it is in `allowed`, and writes to the `records` directory. Missing, duplicate,
    modified or unexpected records are listed in the `differences` table, without their values. Returns a summary of
    the records sent and stored for each stream and payload type, with a `certified` flag.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    candidate = connector_sink(out, connector, allowed, options).connector
    differences_table = Table(out, "differences")
    load_id = f"check-{len(differences_table.history())}"

    def stream_twice() -> None:
        for pass_name in ("first", "again"):
            stream_records(
                source,
                out.within(f"passes/{pass_name}"),
                candidate,
                retry,
                AVAILABLE_NOW,
            )

    with storage.own_scratch(spark):
        *_, expected_df = run_concurrently(
            stream_twice,
            lambda: stream_keyless(
                source, out, DeadLetterTable(out), retry, AVAILABLE_NOW
            ),
            lambda: storage.materialize(
                certification.offers(
                    to_envelopes(source.read("deliveries", spread=True))
                )
            ),
        )
        comparison_df = storage.materialize(
            certification.compare(expected_df, candidate.read_back(spark))
        )
        differences_table.replace(
            comparison_df.filter(F.col("problem").isNotNull()).drop(
                *certification.MEASURES
            ),
            load_id,
        )
        return keep(
            out,
            "certificate",
            certification.report(expected_df, comparison_df),
            load_id,
        )


def connector_cutover(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    connector: str = "record_folder",
    allowed: Sequence[str] = (BUNDLED_CONNECTOR,),
    options: Mapping[str, str] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Migrate to a plug-in destination: backfill the stored events, stream the deliveries, and check for data loss.

    A delivery supersedes the stored event at the same stream position, and deliveries without a key are dead-lettered.
    Reruns stream only new deliveries, and backfill only if the stored events have changed. Positions not found in the
    destination are written to the `missing` table. Returns each stream's first and last sequence number, and its
    counts of `live`, `backfilled` and `missing` positions.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = connector_sink(out, connector, allowed, options)
    missing_table = Table(out, "missing")
    sink.backfill(source.read("stored_events"), source.load_id("stored_events"))
    deliver(source, out, sink.write, retry)
    expected_df = source.read("deliveries").filter(has_position()).select(*POSITION)
    expected_df = expected_df.union(source.read("stored_events").select(*POSITION))
    actual_df = sink.connector.read_back(spark).filter(
        F.col(KEY).startswith(f"{POSITION_KEY}:")
    )
    combined_df = expected_df.unionByName(
        actual_df.select(*POSITION, "delivery_id"), allowMissingColumns=True
    )
    stored_id = F.col("held")
    load_id = f"check-{len(missing_table.history())}"
    states = {
        "live": stored_id < BACKFILLED,
        "backfilled": stored_id == BACKFILLED,
        "missing": stored_id.isNull(),
    }
    aggregations = named(
        first_sequence=F.min("stream_sequence"), last_sequence=F.max("stream_sequence")
    )
    aggregations += [
        F.count_if(condition).alias(state) for state, condition in states.items()
    ]
    with storage.own_scratch(spark):
        positions_df = storage.materialize(
            combined_df.groupBy(*POSITION).agg(F.min("delivery_id").alias("held"))
        )
        missing_table.replace(
            positions_df.filter(states["missing"]).select(*POSITION), load_id
        )
        return keep(
            out,
            "coverage",
            positions_df.groupBy("stream_name").agg(*aggregations),
            load_id,
        )
