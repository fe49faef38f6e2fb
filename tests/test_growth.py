"""Tests for incremental loads: later runs process only new data and scan no more history than earlier runs."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    collect_column,
    explain_plan,
    collect_rows,
    count_scanned_rows,
    written,
)
from tests.model import MODELS
from tests.model.terms import Dataset
from tests.tables import time_at, delivery, append_tables
from waybill.catalog import JOBS
from waybill.errors import ConfigError
from waybill.functions.columns import named
from waybill.operators.locality import (
    MAX_RANGES,
    MAX_RANGES_IN_PLAN,
    coarsen_ranges,
    locator,
    compute_covering_ranges,
    within,
)
from waybill.operators.strict_insert import batch_outcomes
from waybill.plans import loads
from waybill.sinks.keyed import COMPACT_COMMITS_SETTING, KeyedTable
from waybill.sinks.table import Destination
from waybill.sources.tables import Source

LOADING_JOBS = [
    "table_insert_ignore",
    "staged_merge_selected_columns",
    "strict_insert_by_batch",
    "business_key_upsert",
    "durable_replay_backfill",
    "file_archive_by_content",
    "object_store_with_sidecars",
    "http_request_outbox",
    "stream_push_requests",
    "object_create_requests",
    "fanout_with_failing_sink",
    "policy_gate",
]


@pytest.fixture(scope="module")
def grown(request, spark, sample_dir, tmp_path_factory):
    """Run each job incrementally on two files split mid-batch. Return the output root and a result future per job."""
    root = tmp_path_factory.mktemp("growth")
    names = sorted(
        {
            item.callspec.params["name"]
            for item in request.session.items
            if "grown" in item.fixturenames
        }
    )
    tables = ("stored_events", "subject_rules", "deliveries")
    *other_tables, rows = (
        pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist() for table in tables
    )
    rows.sort(key=lambda row: row["delivery_id"])
    split_index = next(
        i for i in range(400, 500) if rows[i - 1]["batch_id"] == rows[i]["batch_id"]
    )

    def run_incrementally(name):
        source = append_tables(
            root / name / "in",
            deliveries=rows[:split_index],
            **dict(zip(tables, other_tables)),
        )
        JOBS[name](spark, source, root / name / "out")
        return collect_rows(
            JOBS[name](
                spark,
                append_tables(root / name / "in", deliveries=rows[split_index:]),
                root / name / "out",
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return root, {name: pool.submit(run_incrementally, name) for name in names}


@pytest.mark.parametrize("name", LOADING_JOBS)
def test_incremental_load_matches_full_load(grown, sample_dir, name):
    assert_same_rows(grown[1][name].result(), MODELS[name](Dataset(sample_dir)))


@pytest.mark.parametrize("name", ["policy_gate"])
def test_policy_gate_stores_each_delivery_once_after_incremental_load(
    spark, grown, sample_dir, name
):
    stored_df = written(spark, grown[0] / name / "out", "deliveries")
    assert collect_column(stored_df, "delivery_id") == [
        d.delivery_id for d in Dataset(sample_dir).deliveries
    ]


def test_late_rows_can_change_outcome_of_their_batch_and_next_batch(spark, tmp_path):
    initial_rows = [
        delivery(1),
        delivery(2, batch_id=2),
        delivery(3, batch_id=3, stream_sequence=2),
    ]
    source = append_tables(tmp_path / "in", deliveries=initial_rows, stored_events=[])
    output_dir = tmp_path / "out"
    JOBS["strict_insert_by_batch"](spark, source, output_dir)
    append_tables(
        tmp_path / "in", deliveries=[delivery(4, batch_id=2, stream_sequence=1)]
    )
    outcomes_df = JOBS["strict_insert_by_batch"](spark, source, output_dir)
    assert_same_rows(
        collect_rows(outcomes_df), MODELS["strict_insert_by_batch"](Dataset(source))
    )
    assert collect_column(written(spark, output_dir, "events"), "batch_id") == [1, 3]
    assert collect_column(written(spark, output_dir, "dead_letters"), "letter_id") == [
        2,
        4,
    ]


def test_strict_insert_prunes_stored_positions_to_incoming_ranges(
    spark, tmp_path, monkeypatch
):
    stored_counts = []

    def spy_batch_outcomes(deliveries_df, stored_df):
        stored_counts.append(stored_df.count())
        return batch_outcomes(deliveries_df, stored_df)

    monkeypatch.setattr(loads, "batch_outcomes", spy_batch_outcomes)
    history = [
        {"stream_name": name, "stream_sequence": n}
        for name in ("ORDERS", "OTHER")
        for n in range(1, 5001)
    ]
    incoming_rows = [
        delivery(7),
        delivery(5000, batch_id=2),
        delivery(5001, batch_id=3),
    ]
    source = append_tables(
        tmp_path / "in", deliveries=incoming_rows, stored_events=history
    )
    outcomes_df = JOBS["strict_insert_by_batch"](spark, source, tmp_path / "out")
    assert sorted(collect_rows(outcomes_df)) == [
        (1, 1, 1, "failed"),
        (2, 1, 1, "failed"),
        (3, 1, 0, "committed"),
    ]
    assert stored_counts == [2]


def test_rejects_modified_source_file_and_changed_settings(spark, tmp_path):
    source = append_tables(tmp_path / "in", deliveries=[delivery(1)])
    output_dir = tmp_path / "out"
    JOBS["business_key_upsert"](spark, source, output_dir)
    with pytest.raises(ConfigError, match="other settings"):
        JOBS["business_key_upsert"](spark, source, output_dir, payload_field="number")
    [loaded_file] = (tmp_path / "in").rglob("part-*")
    pq.write_table(
        pq.read_table(loaded_file).take([0, 0, 0]), loaded_file, compression="none"
    )
    with pytest.raises(ConfigError, match="has changed"):
        JOBS["business_key_upsert"](spark, source, output_dir)


def test_history_scan_stays_bounded_as_table_grows(spark, tmp_path):
    def make_load(load_index):
        """Build three streams with widely spaced sequences, each continuing the previous load with some redeliveries."""
        stream = F.col("id") % 3
        sequence = F.floor(F.col("id") / 3) + F.col("id") % 3 * 10**6
        ids_df = spark.range(
            3000 * load_index - 30, 3000 * (load_index + 1), numPartitions=1
        )
        return ids_df.select(
            *named(
                delivery_id=F.col("id") + 10**6 * load_index,
                stream=stream,
                sequence=sequence,
            )
        )

    table = KeyedTable(
        Destination(spark, tmp_path),
        "events",
        "stream bigint, sequence bigint",
        ["stream", "sequence"],
    )
    rows_scanned = {}
    for load_index in range(1, 21):
        if load_index in (2, 20):
            rows_scanned[load_index] = count_scanned_rows(
                table.stored_near(make_load(load_index), f"load{load_index}")
            )
        table.merge(make_load(load_index), f"load{load_index}")
    assert 0 < rows_scanned[20] <= 2 * rows_scanned[2]
    table.merge(make_load(1).limit(5), "late")
    assert [
        tuple(table.write_counts(load_id).first()) for load_id in ("load20", "late")
    ] == [(3000, 30), (0, 5)]
    assert table.read().count() == 20 * 3000 + 30


def test_locator_is_sequential_for_position_keys_and_hashed_otherwise(spark):
    templates = [
        "A:{}",
        "stream-sequence:A:{}",
        "subject{0}/A-{0:020}.json.gz",
        "events/by-key/stream-sequence_A_{}.json",
    ]
    deltas = (
        locator(F.lit(template.format(1000))) - locator(F.lit(template.format(998)))
        for template in templates
    )
    assert spark.range(1).select(
        *deltas, locator(F.lit("message-id:9f86d081")) < 0
    ).first() == (2, 2, 2, 2, True)


def test_covering_ranges_respect_limits_and_include_all_values(spark):
    hashed_key = F.sha1(F.col("id").cast("string"))
    sequential_key = F.concat(F.lit("k-"), F.col("id") * 999)
    keys = F.when(F.col("id") % 5 == 0, hashed_key).otherwise(sequential_key)
    values_df = spark.range(30_000).select(locator(keys).alias("value"))
    ranges = compute_covering_ranges(values_df, F.col("value"))
    assert len(coarsen_ranges(ranges)) <= MAX_RANGES_IN_PLAN < len(ranges) <= MAX_RANGES
    assert values_df.filter(within(F.col("value"), ranges)).count() == 30_000


def test_table_auto_compacts_when_later_commits_exceed_base_commit_size(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(COMPACT_COMMITS_SETTING, 3)
    table = KeyedTable(
        Destination(session, tmp_path), "things", "name bigint", ["name"]
    )
    for i in range(4):
        load_df = session.range(i, i + 2).select(
            *named(name=F.col("id"), delivery_id=F.lit(i))
        )
        table.merge(load_df, f"load{i}")
    assert len(table.log.commits()) == 2
    assert sorted(collect_rows(table.read().select("name", "writes"))) == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 1),
    ]


def test_output_table_lookup_pushes_down_filter_and_includes_appended_events(
    spark, tmp_path
):
    events = [
        {"stream_name": "ORDERS", "stream_sequence": sequence, "message_id": "m"}
        for sequence in (1, 2, 3)
    ]
    source = append_tables(
        tmp_path / "in", deliveries=[delivery(1)], stored_events=events[:2]
    )
    output_dir = tmp_path / "out"
    JOBS["stream_merge_into_table"](spark, source, output_dir)
    JOBS["stream_merge_into_table"](
        spark, append_tables(tmp_path / "in", stored_events=events[2:]), output_dir
    )
    audit_session = spark.newSession()
    audit_session.conf.set(
        "spark.waybill.table.stored_events", str(output_dir / "events")
    )
    audit_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = JOBS["lineage_lookup"](audit_session, source, {"message_id": "m"})
    assert "EqualTo(message_id,m)" in explain_plan(
        result_df
    ) and "payload_json" not in explain_plan(result_df)
    assert collect_column(result_df, "stream_sequence") == [2, 3]
    assert "Sort" not in explain_plan(
        Source(audit_session, source).read("stored_events")
    )


def test_late_redelivery_rewrites_only_adjacent_episodes(spark, tmp_path):
    for seconds in ([0, 200], [90_000], [100]):
        append_tables(
            tmp_path / "in",
            deliveries=[
                delivery(n, num_delivered=2, received_at=time_at(n)) for n in seconds
            ],
        )
        episodes_df = JOBS["stream_redelivery_episodes"](
            spark, str(tmp_path / "in"), tmp_path / "out"
        )
    assert collect_column(episodes_df, "redeliveries") == [1, 3]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "out/episodes").rglob("*.parquet")
        )
        == 4
    )


def test_load_cleans_up_its_temp_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    source = append_tables(
        tmp_path / "in", deliveries=[delivery(1, {"Bus-Msg-Id": "m"})]
    )
    assert (
        JOBS["key_value_read_model"](
            session, source, tmp_path / "out", duplicates="fail"
        ).count()
        == 1
    )
    assert list((tmp_path / "shared/waybill").iterdir()) == []
