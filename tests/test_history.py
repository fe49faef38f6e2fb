"""Tests for migration, republishing and trace outputs. All keys and payloads are synthetic."""

import json

import pytest

from tests import hostile
from tests.compare import collect_column, written, read_written_lines
from tests.model import terms as T
from tests.tables import KEYS, time_at, delivery, append_tables
from waybill.errors import ConfigError
from waybill.plans import audit, history, recovery

BASE_EVENT = {
    "stream_name": "ORDERS",
    "subject": "payments.a",
    "message_id": "m",
    "received_at_ns": 1,
    "stored_at_ns": 1,
}


def write_events(source_dir, *overrides, **tables):
    events = [
        BASE_EVENT | {"stream_sequence": sequence} | override
        for sequence, override in enumerate(overrides, 1)
    ]
    append_tables(source_dir, stored_events=events, **tables)
    return hostile.write_config_tables(source_dir)


def test_migration_maps_columns_encrypts_payloads_and_supports_lookups(spark, tmp_path):
    source = write_events(
        tmp_path / "in",
        {"payload_json": "1"},
        {"payload_json": '{"b": 2}'},
        {"message_id": ""},
    )
    for _ in range(2):
        history.event_table_migrate(spark, source, tmp_path / "out")
    migrated_df = written(spark, tmp_path / "out", "tables")
    [row] = migrated_df.collect()
    assert row.routed_to == "payments"
    assert (row.source_stream, row.source_sequence, "payload_json" in row) == (
        "ORDERS",
        2,
        False,
    )
    assert T.decrypts_to(b'{"b": 2}', "data-2026", KEYS)(row.body_json)
    assert collect_column(written(spark, tmp_path / "out", "outcomes"), "outcome") == [
        "migrated",
        "quarantined",
        "superseded",
    ]

    migrated_df.write.parquet(str(tmp_path / "site/stored_events.parquet"))
    migrated_source = str(tmp_path / "site")
    result_df = audit.lineage_lookup(
        spark, migrated_source, {"message_id": "m"}, columns=history.DESTINATION_COLUMNS
    )
    assert collect_column(result_df, "stream_sequence") == [2]
    with pytest.raises(ConfigError, match="no column"):
        audit.lineage_lookup(spark, source, columns=history.DESTINATION_COLUMNS)


@pytest.mark.parametrize(
    "columns",
    [
        {"colour": "a"},
        {"labels": "a b"},
        {"subject": "a", "labels": "A"},
        {"labels": "subject"},
        {"labels": "writes"},
    ],
)
def test_rejects_invalid_column_mappings(spark, sample_dir, tmp_path, columns):
    with pytest.raises(ConfigError):
        history.event_table_migrate(spark, sample_dir, tmp_path / "out", columns)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("requested", [False, True])
def test_payloads_are_included_only_when_requested(spark, tmp_path, requested):
    dead_letter = {
        "letter_id": 1,
        "published_at": time_at(2.000001),
        "document": '{"stream":"ORDERS","stream_sequence":1}',
    }
    tables = {
        "deliveries": [delivery(1, body=b"at-dawn")],
        "dead_letters": [dead_letter],
        "advisories": [],
    }
    source = write_events(tmp_path / "in", {"payload_json": '"at-dawn"'}, **tables)
    options = {"include_payloads": True} if requested else {}
    recovery.failed_message_history(spark, source, tmp_path / "out", **options)
    trace_lines = read_written_lines(tmp_path / "out/traces")
    assert len(trace_lines) == 3 and "09:00:02.000001Z" in str(trace_lines)
    lineage_rows = audit.lineage_lookup(
        spark, source, {"message_id": "m"}, **options
    ).collect()
    inspection_rows = audit.ordered_inspection(
        spark, source, tmp_path / "out", **options
    ).collect()
    assert [
        "at-dawn" in str(output)
        for output in (trace_lines, lineage_rows, inspection_rows)
    ] == [requested] * 3
