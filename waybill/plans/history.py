"""Jobs that migrate stored events to the current routed tables or republish them to another site as signed messages."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import named
from waybill.operators import encryption, migration
from waybill.operators.envelopes import POSITION
from waybill.operators.routing import TableRouting, TableRule
from waybill.sinks.events import RoutedTablesSink
from waybill.sinks.table import Destination, Table, keep
from waybill.sinks.writes import cached, run_concurrently
from waybill.sources.arrivals import load_new_files
from waybill.sources.config import HMAC_SHA256
from waybill.sources.storage import own_scratch
from waybill.sources.tables import Source

DESTINATION_COLUMNS = MappingProxyType(
    {
        "stream_name": "source_stream",
        "stream_sequence": "source_sequence",
        "payload_json": "body_json",
    }
)
POSITION_SCHEMA = "stream_name string, stream_sequence bigint"
MESSAGES_SCHEMA = f"{POSITION_SCHEMA}, subject string, headers array<struct<name: string, value: string>>, body binary"
RECEIPTS_SCHEMA = f"{POSITION_SCHEMA}, origin string, body_sha256 string, size_bytes bigint, signature string"


def event_table_migrate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    columns: Mapping[str, str] = DESTINATION_COLUMNS,
) -> DataFrame:
    """Migrate stored events to the current routed tables, using the destination's keys and column names.

    Events are deduplicated by key, keeping the most recently stored one, and payloads are encrypted where the current
    rules require it. Custody evidence is unchanged. The `outcomes` table lists every event, without its payload, as
    `migrated`, `superseded` or `quarantined`. Returns those outcomes with each written payload's key ID and size.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    rules, key_ring = source.rules(), source.keys()
    sink = RoutedTablesSink(
        out, TableRouting(rules.parse("table_route", TableRule)), columns
    )
    encryption_rules = rules.parse("encryption", encryption.EncryptionRule)
    encryption.check_keys(encryption_rules, key_ring)
    load_id = source.load_id(
        "stored_events", "subject_rules", "key_ring", settings=sorted(columns.items())
    )

    with own_scratch(spark):
        outcomes_df = keep(
            out,
            "outcomes",
            migration.route_stored_events(source.read("stored_events"), sink.routing),
            load_id,
        )
    deduplicated_df = source.read("stored_events", spread=True).join(
        outcomes_df.filter(F.col("outcome") == "migrated"), POSITION
    )
    output_df = migration.encrypt_plaintext_payloads(
        deduplicated_df, encryption.required_key(encryption_rules), key_ring
    )
    sink.all_tables.reset(
        output_df.withColumn("routed_to", F.col("table_name")), load_id
    )

    written_df = sink.all_tables.read().select(
        *POSITION, "key_id", text.byte_size("payload_json").alias("body_bytes")
    )
    return outcomes_df.join(written_df, POSITION, "left").withColumnsRenamed(
        dict(DESTINATION_COLUMNS)
    )


def stored_event_republish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    key_id: str = "sign-outbound",
) -> DataFrame:
    """Rebuild messages from stored events for another site, signing each body together with all its metadata.

    Bodies are decrypted, unwrapped or read as JSON, and written only to the `outbox` table. Events whose body cannot
    be recovered go to `quarantine` with a reason. Returns each event's `origin`, body digest, size and signature.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    key_ring = source.keys()
    key_ring.get(key_id, HMAC_SHA256)
    outbox_table = Table(out, "outbox", MESSAGES_SCHEMA)
    receipts_table = Table(out, "receipts", RECEIPTS_SCHEMA)
    quarantine_table = Table(out, "quarantine", f"{POSITION_SCHEMA}, reason string")

    def republish_events(incremental_source: Source, load_id: str) -> None:
        events_df = incremental_source.read("stored_events", spread=True)
        if source.written_path("stored_events"):
            # Tables written by a job are always read in full, so skip events that were already processed.
            events_df = events_df.join(
                receipts_table.read(excluding=load_id), POSITION, "anti"
            )
        recovered_df = migration.recover_bodies(events_df, key_ring)
        body_metadata_cols = named(
            body_sha256=text.digest("body"), size_bytes=text.byte_size("body")
        )
        output_cols = [
            *outbox_table.schema.names,
            "origin",
            "reason",
            "signature",
            *body_metadata_cols,
        ]
        with cached(
            migration.sign_recovered_messages(recovered_df, key_ring, key_id).select(
                *output_cols
            )
        ) as messages_df:
            run_concurrently(
                lambda: outbox_table.append(
                    messages_df.filter(F.col("reason").isNull()), load_id
                ),
                lambda: quarantine_table.append(
                    messages_df.filter(F.col("reason").isNotNull()), load_id
                ),
                lambda: receipts_table.append(messages_df, load_id),
            )

    load_new_files(source, out, "stored_events", republish_events)
    return receipts_table.read()
