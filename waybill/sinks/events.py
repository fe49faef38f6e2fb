"""Event tables: messages stored as rows with JSON columns, keyed by stream position, by another key, or unkeyed."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import text, times
from waybill.functions.columns import with_materialized_columns
from waybill.functions.json_text import json_object_from_entries, to_json
from waybill.operators import keys
from waybill.operators.envelopes import (
    OMITTED_REASON,
    POSITION,
    has_key,
    has_position,
    drop_bodies,
)
from waybill.operators.locality import locator, hash_locator
from waybill.operators.metadata import metadata_document, with_header_documents
from waybill.operators.payloads import build_payload
from waybill.operators.routing import TableRouting
from waybill.sinks.base import (
    RenderingSink,
    PrevalidatingSink,
    filter_accepted,
    write_order,
)
from waybill.sinks.dead_letters import build_rejection
from waybill.sinks.keyed import KeyedTable, TablePartition
from waybill.sinks.mapping import event_names
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import run_concurrently
from waybill.sources import schemas


def event_rows(envelopes: DataFrame, *others: Column | str) -> DataFrame:
    """Map each envelope to an event row, with its `delivery_id`, its history columns and any columns in `others`.

    Payload, metadata and custody evidence already resolved by an earlier stage are reused unchanged.
    """
    input_columns = set(envelopes.columns)
    payload = (
        F.col("payload.ascii_json")
        if "payload" in input_columns
        else build_payload(F.col("body")).ascii_json
    )
    defaults = {
        "metadata_json": to_json(metadata_document()),
        "custody": F.lit(None).cast(schemas.CUSTODY_TYPE),
    }
    return with_header_documents(envelopes).select(
        *_base_event_columns(),
        payload.alias("payload_json"),
        "mission_metadata_json",
        "security_labels_json",
        *(
            name if name in input_columns else default.alias(name)
            for name, default in defaults.items()
        ),
        *(
            name
            for name in ("delivery_id", *keys.HISTORY_COLUMNS, "repeats")
            if name in input_columns
        ),
        *others,
    )


@cache
def _base_event_columns() -> list[Column]:
    return [
        *map(F.col, (*POSITION, "subject", "message_id", "priority", "classification")),
        text.join_items("labels").alias("labels"),
        times.to_nanos("created_micros").alias("created_at_ns"),
        times.to_nanos(F.unix_micros("published_at")).alias("published_at_ns"),
        times.to_nanos(F.unix_micros("received_at")).alias("received_at_ns"),
        times.now_nanos().alias("stored_at_ns"),
        json_object_from_entries("headers").alias("headers_json"),
    ]


class EventSink(PrevalidatingSink):
    """An event table with one row per stream position. `columns` maps fields to the destination's column names."""

    def __init__(
        self,
        out: Destination,
        duplicates: str = "replace",
        update: Sequence[str] | None = None,
        columns: Mapping[str, str] | None = None,
    ):
        super().__init__(out)
        column_mapping = event_names(columns)
        self.table = self.keyed = KeyedTable(
            out,
            "events",
            schemas.EVENTS_SCHEMA,
            POSITION,
            duplicates,
            update,
            names=column_mapping,
        )

    def refusals(self) -> Mapping[str, Column]:
        return {"position_missing": ~has_position()}

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        self.table.merge(envelopes, load_id, event_rows)


class InsertOnlySink(EventSink):
    """An event table whose rows never change once they are stored."""

    def __init__(self, out: Destination, columns: Mapping[str, str] | None = None):
        super().__init__(out, duplicates="skip", columns=columns)

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        self.table.insert_missing(envelopes, load_id, event_rows)


class StagedSink(EventSink):
    """An event table loaded through a staging table, so that retrying a failed merge does not recompute the rows."""

    def __init__(
        self,
        out: Destination,
        update: Sequence[str] | None = None,
        columns: Mapping[str, str] | None = None,
    ):
        super().__init__(out, update=update, columns=columns)
        self.staging = Table(
            out,
            "staging",
            f"{schemas.EVENTS_SCHEMA}, delivery_id bigint, load_id string",
        )

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        if not self.table.log.has(load_id):
            self.staging.append(
                event_rows(envelopes, F.lit(load_id).alias("load_id")), load_id
            )
            self.table.merge(self.staging.read_load(load_id), load_id)
        self.staging.withdraw(load_id)


class AuditSink(PrevalidatingSink):
    """An unkeyed, append-only event table that retains redeliveries and records the write order within each batch."""

    def __init__(self, out: Destination):
        super().__init__(out)
        self.table = Table(
            out,
            "audit",
            f"{schemas.EVENTS_SCHEMA}, delivery_id bigint, batch_id bigint, write_order bigint",
        )

    def refusals(self) -> Mapping[str, Column]:
        return {"position_missing": ~has_position()}

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        self.table.append(
            event_rows(envelopes, "batch_id", write_order(envelopes)), load_id
        )


class IdempotentSink(PrevalidatingSink):
    """An event table that keeps the first delivery for each idempotency key, so it needs no stream position."""

    def __init__(self, out: Destination):
        super().__init__(out)
        schema = f"{schemas.EVENTS_SCHEMA}, idempotency_key string"
        self.table = KeyedTable(
            out, "events", schema, ["idempotency_key"], duplicates="skip"
        )

    def refusals(self) -> Mapping[str, Column]:
        return {"key_missing": ~has_key()}

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        self.table.merge(
            envelopes,
            load_id,
            lambda deduplicated_df: event_rows(deduplicated_df, "idempotency_key"),
        )


class HeadersOnlySink(PrevalidatingSink):
    """A table of message headers and metadata. Bodies are dropped before anything is written."""

    SCHEMA = """
        idempotency_key string, subject string, stream_name string, stream_sequence bigint, message_id string,
        priority string, classification string, labels array<string>, headers_json string, received_at timestamp,
        payload_present boolean, payload_omitted boolean, omitted_reason string, original_size_bytes bigint,
        size_header_malformed boolean
    """

    def __init__(self, out: Destination):
        super().__init__(out)
        self.table = KeyedTable(
            out, "metadata", self.SCHEMA, ["idempotency_key"], duplicates="skip"
        )

    def refusals(self) -> Mapping[str, Column]:
        return {"key_missing": ~has_key()}

    def write(self, envelopes: DataFrame, load_id: str) -> None:
        super().write(drop_bodies(envelopes), load_id)

    def store(self, envelopes: DataFrame, load_id: str) -> None:
        presence_columns = {
            "payload_present": ~F.col("payload_omitted"),
            "omitted_reason": F.lit(OMITTED_REASON),
        }
        self.table.merge(
            envelopes.withColumns(
                {
                    "headers_json": json_object_from_entries("headers"),
                    **presence_columns,
                }
            ),
            load_id,
        )


class BusinessKeySink(RenderingSink):
    """An event table upserted on a business key, which is read from a payload field and stored as `message_id`."""

    def __init__(self, out: Destination, payload_field: str = "id"):
        super().__init__(out)
        self.field = keys.payload_field(F.col("body"), payload_field)
        key_locator = hash_locator("message_id")
        self.table = KeyedTable(
            out,
            "events",
            schemas.EVENTS_SCHEMA,
            ["message_id"],
            located_by=key_locator,
            bucketed=True,
        )
        self.receipts = Table(
            out, "receipts", "delivery_id bigint, message_id string, reason string"
        )

    def render(self, envelopes: DataFrame) -> DataFrame:
        keyed_df = with_materialized_columns(
            envelopes, business_key=self.field["key"], reason=self.field["reason"]
        )
        events_df = event_rows(
            keyed_df,
            "business_key",
            "reason",
            self.dead_letters.letter(build_rejection(F.col("reason"))),
        )
        return events_df.withColumn("message_id", F.col("business_key")).drop(
            "business_key"
        )

    def store(self, records: DataFrame, load_id: str) -> None:
        run_concurrently(
            lambda: self.table.merge(filter_accepted(records), load_id),
            lambda: self.receipts.append(records, load_id),
        )


class RoutedTablesSink(RenderingSink):
    """One event table per routing target, each merged on its own `row_key`.

    A load is a single write partitioned by table, so it commits atomically across all `tables`.
    """

    # Spark cannot partition and bucket by the same column, so the table name is stored twice.
    SCHEMA = f"{schemas.EVENTS_SCHEMA}, table_name string, row_key string, key_id string, routed_to string"

    def __init__(
        self,
        out: Destination,
        routing: TableRouting,
        columns: Mapping[str, str] | None = None,
    ):
        super().__init__(out)
        self.routing = routing
        sequential_key_tables = [
            name
            for name, strategy in routing.strategies.items()
            if not strategy.is_scattered
        ]
        key_locator = F.when(
            F.col("table_name").isin(sequential_key_tables), locator("row_key")
        ).otherwise(hash_locator("row_key"))
        table_options = {
            "partition_by": ["routed_to"],
            "names": event_names(columns),
            "located_by": key_locator,
            "bucketed": True,
        }
        self.all_tables = KeyedTable(
            out, "tables", self.SCHEMA, ["table_name", "row_key"], **table_options
        )
        self.tables = {
            name: TablePartition(self.all_tables, name) for name in routing.strategies
        }

    def render(self, envelopes: DataFrame) -> DataFrame:
        dead_letter = self.dead_letters.letter(
            build_rejection(F.when(F.col("row_key").isNull(), "key_missing"))
        )
        key_id = (
            "key_id"
            if "key_id" in envelopes.columns
            else F.lit(None).cast("string").alias("key_id")
        )
        routed_df = self.routing.select(envelopes).withColumn(
            "routed_to", F.col("table_name")
        )
        return event_rows(
            routed_df,
            "batch_id",
            "table_name",
            "routed_to",
            "row_key",
            key_id,
            dead_letter,
        )

    def store(self, records: DataFrame, load_id: str) -> None:
        self.all_tables.merge(filter_accepted(records), load_id)
