"""Tests for the output written by the sinks and the service."""

import gzip
import json
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import hostile
from tests.compare import collect_column, collect_rows, written
from tests.model import terms as T
from tests.tables import delivery, make_envelopes, append_tables
from waybill.operators.replay import ReplayPlan
from waybill.plans import edge, loads
from waybill.plans.exports import export_prometheus_text
from waybill.sinks.dead_letters import (
    DeadLetterTable,
    DeadLetterOptions,
    build_rejection,
)
from waybill.sinks.events import (
    AuditSink,
    EventSink,
    HeadersOnlySink,
    IdempotentSink,
    InsertOnlySink,
)
from waybill.sinks.table import Destination
from waybill.sources.storage import materialize
from waybill.sources.tables import Source

# Dummy secret used to check that sensitive data does not leak into outputs.
SENSITIVE_TEXT = "launch-at-dawn"


@pytest.fixture
def out(spark, tmp_path):
    return Destination(spark, tmp_path / "out")


@pytest.fixture
def source(spark, tmp_path):
    return Source(spark, hostile.write_config_tables(tmp_path / "in"))


def test_insert_only_sink_prevents_duplicates_across_load_ids(spark, out):
    sink = InsertOnlySink(out)
    sink.write(make_envelopes(spark, delivery(5, stream_sequence=1)), "one")
    sink.write(
        make_envelopes(spark, delivery(5, stream_sequence=1), delivery(1)), "two"
    )
    assert collect_column(sink.table.log.read(), "first_id") == [5]


def test_staged_load_is_deleted_after_merge(spark, tmp_path):
    source_dir = append_tables(
        tmp_path / "in", deliveries=[delivery(1)], stored_events=[]
    )
    assert (
        loads.staged_merge_selected_columns(spark, source_dir, tmp_path / "out").count()
        == 1
    )
    assert not list((tmp_path / "out" / "staging").iterdir())


def test_dead_letters_can_omit_payload_headers_and_error(spark, out):
    rejected_df = make_envelopes(spark, delivery(1, {"X-Note": "n"}, body=b"\xff" * 99))
    documents = []
    for name, options in (
        ("full", DeadLetterOptions()),
        ("bare", DeadLetterOptions(False, False, False)),
    ):
        dead_letters = DeadLetterTable(out, name, options)
        dead_letters.publish(rejected_df, "one", build_rejection("some_reason"))
        documents.append(json.loads(dead_letters.table.read().first().document))
    full, minimal = documents
    assert (full["headers"], full["error"]) == ({"X-Note": "n"}, "some_reason")
    assert T.decode_base64(full["payload_base64"]) == b"\xff" * 99
    assert set(full) - set(minimal) == {
        "headers",
        "error",
        "error_type",
        "payload_base64",
        "payload_unavailable_reason",
    }


def test_headers_only_sink_does_not_leak_body(spark, out):
    sink = HeadersOnlySink(out)
    body = SENSITIVE_TEXT.encode()
    sink.write(
        make_envelopes(
            spark, delivery(1, body=body), delivery(2, body=body, stream_name=None)
        ),
        "one",
    )
    assert collect_column(sink.dead_letters.table.read(), "letter_id") == [2]
    output_text = str(
        sink.table.read().collect() + sink.dead_letters.table.read().collect()
    )
    assert not any(
        value in output_text
        for value in (SENSITIVE_TEXT, T.encode_base64(body), T.digest(body))
    )


@pytest.mark.parametrize(
    "job", [loads.durable_replay_backfill, edge.spool_replay_by_priority]
)
def test_dry_run_returns_same_report_without_writing(spark, sample_dir, tmp_path, job):
    dry_run_rows = sorted(
        collect_rows(job(spark, sample_dir, tmp_path / "out", dry_run=True))
    )
    assert not (tmp_path / "out").exists()
    assert (
        sorted(collect_rows(job(spark, sample_dir, tmp_path / "out"))) == dry_run_rows
    )


def test_backfill_inserts_exactly_the_reported_rows(spark, tmp_path):
    existing_events = [{"stream_name": "ORDERS", "stream_sequence": 3}]
    source_dir = append_tables(
        tmp_path / "in",
        deliveries=[delivery(i) for i in range(1, 7)],
        stored_events=existing_events,
    )
    plan = ReplayPlan(["orders.>"], start_sequence=2, end_sequence=5)
    report_df = loads.durable_replay_backfill(spark, source_dir, tmp_path / "out", plan)
    assert collect_rows(report_df) == [("ORDERS", 6, 3, 2, 1, 2, 4)]
    assert collect_column(
        written(spark, tmp_path / "out", "events"), "stream_sequence"
    ) == [2, 3, 4]
