"""Explicit schemas for the input tables. Schema inference is not used."""

from collections.abc import Mapping

from pyspark.sql.types import StructField, StructType

DELIVERIES_SCHEMA = """
    delivery_id bigint, batch_id bigint, subject string, headers array<struct<name: string, value: string>>,
    body binary, stream_name string, stream_sequence bigint, consumer string, consumer_sequence bigint,
    num_delivered int, num_pending bigint, published_at timestamp, broker_domain string, reply string,
    received_at timestamp
"""

CUSTODY_TYPE = """struct<
    algorithm: string, key_id: string, payload_hash: string, metadata_hash: string,
    previous_record_hash: string, record_hash: string
>"""

EVENTS_SCHEMA = f"""
    stream_name string, stream_sequence bigint, subject string, message_id string, priority string,
    classification string, labels string, created_at_ns bigint, published_at_ns bigint, received_at_ns bigint,
    stored_at_ns bigint, payload_json string, headers_json string, metadata_json string,
    mission_metadata_json string, security_labels_json string, custody {CUSTODY_TYPE}
"""

SPOOL_FILES_SCHEMA = "node string, file_name string, content string"
DEAD_LETTERS_SCHEMA = "letter_id bigint, published_at timestamp, document string"
METRIC_EVENTS_SCHEMA = "event_id bigint, worker string, cycle_id bigint, recorded_at timestamp, name string, value double"
METRIC_SNAPSHOTS_SCHEMA = (
    "snapshot_id bigint, worker string, collected_at timestamp, document string"
)
PACKAGE_FILES_SCHEMA = (
    "package_id string, path string, content binary, modified_at timestamp"
)

TABLE_SCHEMAS = {
    "deliveries": DELIVERIES_SCHEMA,
    "stored_events": EVENTS_SCHEMA,
    "spool_files": SPOOL_FILES_SCHEMA,
    "dead_letters": DEAD_LETTERS_SCHEMA,
    "advisories": "subject string, received_at timestamp, body binary",
    "metric_events": METRIC_EVENTS_SCHEMA,
    "metric_snapshots": METRIC_SNAPSHOTS_SCHEMA,
    "monitor_polls": (
        "poll_id bigint, server string, endpoint string, polled_at timestamp, status_code int, document string"
    ),
    "package_files": PACKAGE_FILES_SCHEMA,
    "key_ring": "key_id string, algorithm string, key_bytes binary",
    "metric_specs": "name string, kind string, description string, legacy_name string",
    "subject_rules": "rule_id bigint, rule_set string, pattern string, settings string",
}


def rename_fields(schema: StructType, column_mapping: Mapping[str, str]) -> StructType:
    """Return a copy of the schema with its fields renamed according to `column_mapping`."""
    return StructType(
        [
            StructField(
                column_mapping.get(f.name, f.name), f.dataType, metadata=f.metadata
            )
            for f in schema
        ]
    )
