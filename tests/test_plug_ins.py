"""Integration tests for plugin connectors: use as a service sink, cutover and backfill."""

import json

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_column, collect_rows, written
from tests.tables import delivery, append_tables
from waybill.streaming.connectors import connector_cutover

# Dummy secret that must never be logged or reach a connector unencrypted.
SENSITIVE_TEXT = "launch-at-dawn"
SINGLE_SHARD_OPTIONS = {"shards": "1"}


def stored(sequence, **columns):
    return {
        "stream_name": "ORDERS",
        "stream_sequence": sequence,
        "subject": "orders.old",
        **columns,
    }


def test_cutover_rerun_is_incremental_and_detects_missing_records(spark, tmp_path):
    source_dir = append_tables(
        tmp_path / "in",
        deliveries=[delivery(3), delivery(4)],
        stored_events=list(map(stored, (1, 2, 3))),
    )
    output_dir = tmp_path / "out"
    assert collect_rows(
        connector_cutover(spark, source_dir, output_dir, options=SINGLE_SHARD_OPTIONS)
    ) == [("ORDERS", 1, 4, 2, 2, 0)]
    min(
        (output_dir / "records").glob("load-*/_SUCCESS"),
        key=lambda marker: marker.stat().st_mtime_ns,
    ).unlink()
    append_tables(tmp_path / "in", deliveries=[delivery(5, stream_sequence=2)])
    assert collect_rows(connector_cutover(spark, source_dir, output_dir)) == [
        ("ORDERS", 1, 4, 3, 0, 1)
    ]
    assert collect_rows(written(spark, output_dir, "missing")) == [("ORDERS", 1)]
    assert collect_column(written(spark, output_dir, "loads"), "number") == [0, 1, 2]
