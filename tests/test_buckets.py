"""Tests for tables with randomly distributed keys: shuffle-free reads, data skipping and routed table writes."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_column, explain_plan, collect_rows, count_scanned_rows
from tests.tables import delivery, append_tables
from waybill.functions.columns import named
from waybill.sinks import buckets, keyed, writes
from waybill.sinks.buckets import BUCKETS_SETTING
from waybill.sinks.events import RoutedTablesSink
from waybill.sinks.keyed import KeyedTable, open_table
from waybill.sinks.table import Destination
from waybill.streaming.delivery import subject_routed_tables

SCHEMA = "message_id string, payload string"
LOADS, NEW_IDS, RESENT_IDS = 20, 52_000, 1_000


def message_id(number):
    return F.concat(F.lit("message-id:"), F.hex(F.xxhash64(F.lit(number).cast("long"))))


def load(spark, load_index, start, end):
    id_columns = named(
        delivery_id=F.col("id") + 10**7 * load_index, message_id=message_id(F.col("id"))
    )
    return spark.range(start, end).select(
        *id_columns, F.lit(f"payload {load_index}").alias("payload")
    )


@pytest.fixture(scope="module")
def million(spark, tmp_path_factory):
    """Build a bucketed table from twenty loads, each of which redelivers some IDs from the previous load."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    destination = Destination(session, tmp_path_factory.mktemp("million"))
    table = KeyedTable(destination, "messages", SCHEMA, ["message_id"], bucketed=True)
    for load_index in range(LOADS):
        start = max(0, load_index * NEW_IDS - RESENT_IDS)
        end = (load_index + 1) * NEW_IDS
        table.merge(load(session, load_index, start, end), f"load{load_index}")
    return table


@pytest.mark.parametrize("room", [keyed.MAX_BROADCAST_BYTES, 0])
def test_bucketed_read_avoids_shuffle(million, monkeypatch, room):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", room)
    snapshot_df = open_table(million.log.spark, million.log.path).read()
    assert "Exchange" not in explain_plan(snapshot_df) and (
        "Sort" in explain_plan(snapshot_df)
    ) == (not room)
    counts = dict(collect_rows(snapshot_df.groupBy("writes").count()))
    assert counts == {
        1: LOADS * NEW_IDS - (LOADS - 1) * RESENT_IDS,
        2: (LOADS - 1) * RESENT_IDS,
    }


def test_merge_with_full_key_lookup_shuffles_only_incoming_rows(million):
    plans = []
    incoming_df = load(
        million.log.spark, LOADS, LOADS * NEW_IDS - 20_000, LOADS * NEW_IDS + 5
    )

    def capture_plan(changes_df):
        plans.append(changes_df._jdf.queryExecution().executedPlan().initialPlan())
        assert changes_df.filter("not repeats").count() == 5
        return changes_df

    def explain_exchanges(plan):
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        return (
            plan.toString()
            if "Exchange" in plan.nodeName()
            else "".join(map(explain_exchanges, children))
        )

    million.stage(incoming_df, "more", capture_plan).abandon()
    assert (
        "Bucketed: true" in plans[0].toString()
        and "payload:string" not in plans[0].toString()
    )
    assert "Range" in explain_exchanges(
        plans[0]
    ) and "FileScan" not in explain_exchanges(plans[0])


def test_point_lookups_skip_row_groups(million):
    rows_per_file = (NEW_IDS + RESENT_IDS) / million.log.buckets
    lookup_df = load(million.log.spark, LOADS, 7, 10)
    assert (
        3
        <= count_scanned_rows(million.stored_near(lookup_df, "few"))
        < 5 * rows_per_file
    )
    key_filter = F.col("message_id") == message_id(NEW_IDS - 1)
    assert (
        2
        <= count_scanned_rows(million.log.read().filter(key_filter))
        < 4 * rows_per_file
    )
    assert collect_rows(
        million.read().filter(key_filter).select("payload", "writes")
    ) == [("payload 1", 2)]


def test_message_id_lookup_uses_bloom_filter_in_sequence_keyed_table(spark, tmp_path):
    table = KeyedTable(
        Destination(spark, tmp_path),
        "events",
        f"{SCHEMA}, sequence bigint",
        ["sequence"],
    )
    table.seed(
        load(spark, 0, 0, 80_000)
        .withColumnRenamed("delivery_id", "sequence")
        .repartition(16)
    )
    no_bloom_session = spark.newSession()
    no_bloom_session.conf.set("parquet.filter.bloom.enabled", False)
    id_filter = F.col("message_id") == message_id(77)
    results = [
        open_table(session, table.log.path).read().filter(id_filter)
        for session in (spark, no_bloom_session)
    ]
    assert [collect_column(df, "sequence") for df in results] == [[77], [77]]
    assert (
        count_scanned_rows(results[0]) <= 80_000 / 8
        and count_scanned_rows(results[1]) == 80_000
    )


def test_table_keeps_bucket_count_after_config_change_and_accepts_empty_loads(
    spark, tmp_path
):
    for load_index, num_buckets in enumerate((3, 5)):
        session = spark.newSession()
        session.conf.set(BUCKETS_SETTING, num_buckets)
        table = KeyedTable(
            Destination(session, tmp_path),
            "messages",
            SCHEMA,
            ["message_id"],
            "skip",
            bucketed=True,
        )
        table.insert_missing(
            load(session, load_index, 0, 50 + load_index), f"load{load_index}"
        )
    table.insert_missing(load(session, 2, 0, 0), "empty")
    assert table.log.buckets == 3
    assert (
        table.log.read().count()
        == open_table(spark, table.log.path).read().count()
        == 51
    )


def test_routed_tables_scale_partitions_and_buckets_to_load_size(
    spark, tmp_path, monkeypatch
):
    num_buckets = spark.sparkContext.defaultParallelism + 2
    partition_sizes = []
    original_store = RoutedTablesSink.store

    def spy_store(self, records, load_id):
        partition_sizes.extend(
            collect_column(records.groupBy(F.spark_partition_id()).count(), "count")
        )
        original_store(self, records, load_id)

    monkeypatch.setattr(RoutedTablesSink, "store", spy_store)
    monkeypatch.setattr(writes, "PORTION_BYTES", 20 * writes.RENDERED_BYTES)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20)
    source = append_tables(
        tmp_path / "in",
        deliveries=list(map(delivery, range(20 * num_buckets))),
        subject_rules=[],
    )
    assert collect_column(
        subject_routed_tables(spark, source, tmp_path / "out"), "delivery_id"
    ) == list(range(20 * num_buckets))
    assert (
        max(partition_sizes) <= 40
        and open_table(spark, tmp_path / "out/tables").log.buckets == num_buckets
    )
