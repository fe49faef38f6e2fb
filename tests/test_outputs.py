"""Tests for the side outputs of gate, export and audit jobs."""

import hashlib
import json

import pytest

from tests import hostile
from tests.compare import (
    assert_same_rows,
    collect_column,
    collect_rows,
    written,
    read_written_lines,
)
from tests.model import MODELS
from tests.model import terms as T
from waybill.operators import packages, snapshots
from waybill.operators.snapshots import MetricPolicy
from waybill.plans import audit, exports, health, loads, messages, recovery, screening
from waybill.sources.tables import Source
from waybill.streaming import monitors


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return T.Dataset(
        hostile.write_all_tables(tmp_path_factory.mktemp("hostile"), seed=3)
    )


def test_gate_partitions_deliveries_and_counts_messages_and_batches(
    spark, data, tmp_path
):
    screening.policy_gate(spark, data.folder, tmp_path)
    by_accepted = T.groups(
        zip(data.deliveries, MODELS["policy_gate"](data)), lambda pair: pair[1][1]
    )
    counts = written(spark, tmp_path, "gate_counts").first()
    for accepted, outcome in ((True, "passed"), (False, "rejected")):
        [partition_dir] = tmp_path.glob(
            f"deliveries/*/accepted={str(accepted).lower()}"
        )
        expected = [d for d, _ in by_accepted[accepted]]
        assert collect_column(spark.read.parquet(str(partition_dir)), "body") == sorted(
            d.body for d in expected
        )
        assert counts[f"{outcome}_messages"] == len(expected)
        assert counts[f"{outcome}_batches"] == len({d.batch_id for d in expected})


def test_invalid_metadata_is_quarantined_with_status(spark, data, tmp_path):
    validated_df = screening.mission_metadata_validate(spark, data.folder, tmp_path)
    rejected_df = validated_df.filter(
        "status not in ('none', 'default', 'valid')"
    ).select("delivery_id", "status")
    assert_same_rows(
        collect_rows(
            written(spark, tmp_path, "quarantine").select("letter_id", "reason")
        ),
        collect_rows(rejected_df),
    )


def test_inserted_ignored_and_dead_letter_counts_reconcile(spark, data, tmp_path):
    loads.table_insert_ignore(spark, data.folder, tmp_path)
    counts = written(spark, tmp_path, "write_counts").first()
    dead_letters_df = written(spark, tmp_path, "dead_letters")
    assert counts.inserted == len(
        {d.position for d in data.positioned} - set(data.stored)
    )
    assert (
        counts.inserted + counts.ignored
        == counts.attempted
        == len(data.deliveries) - dead_letters_df.count()
    )


def test_custody_evidence_hashes_payload_with_sha512(spark, data):
    evidence = (
        messages.custody_evidence(spark, data.folder, "sha512")
        .filter("delivery_id = 7001")
        .first()
    )
    assert evidence.payload_hash == hashlib.sha512(b'{"number":7001}').hexdigest()


def test_built_packages_pass_verification(spark, data, tmp_path):
    entries_df = audit.handoff_package_build(spark, data.folder, tmp_path)
    files_df = written(spark, tmp_path, "package_files")
    assert collect_column(packages.verify(files_df), "verified") == [True] * (
        entries_df.count() // 3
    )
    assert (
        json.loads(files_df.filter("path = 'manifest.json'").first().content)["status"]
        == "pending_review"
    )


def test_inspection_writes_json_lines_without_saving_progress(spark, data, tmp_path):
    records_df = audit.ordered_inspection(spark, data.folder, tmp_path)
    lines = [json.loads(line) for line in read_written_lines(tmp_path)]
    assert len(lines) == records_df.count() and list(lines[0]) == records_df.columns
    assert [path.name for path in tmp_path.iterdir()] == ["inspection"]


def test_dead_letter_replay_is_idempotent_and_quarantines_missing_keys(
    spark, data, tmp_path
):
    for _ in range(2):
        decisions_df = recovery.dead_letter_replay(spark, data.folder, tmp_path)
    queued = [
        (row.idempotency_key, T.digest(row.body))
        for row in written(spark, tmp_path, "replay").collect()
    ]
    assert_same_rows(
        queued,
        collect_rows(decisions_df.select("idempotency_key", "body_sha256").dropna()),
    )
    missing_key_rows = [
        (letter.letter_id, letter.document)
        for letter in data.letters
        if not letter.idempotency_key
    ]
    assert_same_rows(
        collect_rows(
            written(spark, tmp_path, "quarantine").select("letter_id", "document")
        ),
        missing_key_rows,
    )


def test_written_snapshots_are_valid_and_include_legacy_aliases(spark, data, tmp_path):
    totals_df = monitors.metrics_snapshot_write(spark, data.folder, tmp_path)
    specs = Source(spark, data.folder).metric_specs()
    validated_df = snapshots.validate(written(spark, tmp_path, "snapshots"), specs)
    assert_same_rows(
        collect_rows(
            snapshots.flatten_metrics(validated_df, specs).select(*totals_df.columns)
        ),
        collect_rows(totals_df),
    )
    counters = json.loads(
        written(spark, tmp_path, "snapshots").filter("worker = 'hot'").first().document
    )["counters"]
    assert counters["messages_stored_total"] == counters["messages_written_total"]
    assert set(collect_column(written(spark, tmp_path, "quarantine"), "problem")) == {
        "unknown_metric",
        "value_not_finite",
    }


def test_prometheus_export_writes_headers_first_and_reports_rejections(
    spark, data, tmp_path
):
    exports.export_prometheus_text(spark, data.folder, tmp_path)
    for exposition in collect_column(written(spark, tmp_path, "exposition"), "text"):
        preamble, *families = exposition.split("# HELP ")
        assert not preamble and exposition.endswith("\n")
        for help_line, type_line, *samples in map(str.splitlines, families):
            metric = help_line.split()[0]
            assert type_line.startswith(f"# TYPE {metric} ") and all(
                sample.startswith(metric) for sample in samples
            )
    assert set(collect_column(written(spark, tmp_path, "refused"), "reason")) == {
        "invalid_snapshot",
        "unknown_metric",
    }


@pytest.mark.parametrize(
    "policy", [MetricPolicy(), MetricPolicy(allow=("messages_*",), deny=("m?ssages*",))]
)
def test_export_is_empty_by_default_and_deny_overrides_allow(spark, data, policy):
    assert exports.export_prometheus_text(spark, data.folder, policy=policy).isEmpty()


def test_export_policy_rejects_stale_snapshots_and_adds_legacy_aliases(
    spark, data, tmp_path
):
    policy = MetricPolicy(allow=("*",), stale_seconds=30, include_legacy=True)
    lines_df = exports.export_prometheus_text(spark, data.folder, tmp_path, policy)
    stale_df = written(spark, tmp_path, "refused").filter("reason = 'stale_snapshot'")
    assert not stale_df.isEmpty() and lines_df.join(stale_df, "snapshot_id").isEmpty()
    assert "# TYPE relay_messages_stored_total counter" in collect_column(
        lines_df, "line"
    )


def test_oversized_lines_are_reported_instead_of_written(spark, data, tmp_path):
    lines = collect_column(
        exports.export_statsd_lines(spark, data.folder, tmp_path, max_bytes=40),
        "plain_line",
    )
    valid_lines = [line for line in lines if len(line) <= 40]
    assert sorted(read_written_lines(tmp_path / "plain")) == valid_lines
    rejected_df = written(spark, tmp_path, "refused").filter(
        "reason = 'plain_line_too_large'"
    )
    assert rejected_df.count() == len(lines) - len(valid_lines) > 0


def test_otlp_export_sets_resource_attributes_and_reports_stale_snapshots(
    spark, data, tmp_path
):
    exports.export_otlp_documents(
        spark, data.folder, tmp_path, resource={"deployment.environment": "test"}
    )
    [resource_metrics] = json.loads(
        written(spark, tmp_path, "requests").first().request_json
    )["resourceMetrics"]
    attributes = {
        attr["key"]: attr["value"]["stringValue"]
        for attr in resource_metrics["resource"]["attributes"]
    }
    assert attributes == {"service.name": "relay", "deployment.environment": "test"}
    assert set(collect_column(written(spark, tmp_path, "refused"), "reason")) == {
        "invalid_snapshot",
        "stale_snapshot",
    }


def test_monitoring_export_writes_lines_and_quarantines_invalid_polls(
    spark, data, tmp_path
):
    fields_df = health.server_monitoring_export(spark, data.folder, tmp_path)
    assert sorted(read_written_lines(tmp_path / "lines")) == collect_column(
        fields_df.dropna(subset="line"), "line"
    )
    assert set(collect_column(written(spark, tmp_path, "quarantine"), "problem")) == {
        "not_json_object",
        "poll_failed",
    }
