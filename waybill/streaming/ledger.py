"""Drain a backlog into routed tables, recording per-load row counts in a ledger."""

import math
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.operators.batches import RetryPolicy
from waybill.operators.envelopes import to_envelopes
from waybill.operators.recorder import phase_timings
from waybill.operators.routing import TableRouting, TableRule
from waybill.sinks.base import filter_accepted
from waybill.sinks.events import RoutedTablesSink
from waybill.sinks.metrics import LoadRecorder, load_counters
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import (
    WriteMetrics,
    cached,
    fill_cache_and_count,
    parse_load_number,
    run_concurrently,
)
from waybill.sources.tables import Source
from waybill.streaming.backlog import Backlog

LEDGER_SCHEMA = """
    load_no bigint, table_name string, last_batch_id bigint, inserted bigint, updated bigint, dead_lettered bigint
"""


class LedgerWriter:
    """Commits each load atomically to its routed tables and records per-table row counts in the `ledger`."""

    def __init__(
        self, out: Destination, sink: RoutedTablesSink, recorder: LoadRecorder
    ):
        self.sink = sink
        self.recorder = recorder
        self.ledger = Table(out, "ledger", LEDGER_SCHEMA)

    def write(self, deliveries: DataFrame, load_id: str) -> None:
        """Run a load's fetch, map, write and commit phases. Counts are collected without extra Spark jobs."""
        tables = self.sink.all_tables
        timing = self.recorder.timing
        is_key_null = F.col("row_key").isNull()
        insert_metrics = WriteMetrics(inserted=self._by_table(~F.col("repeats")))
        with cached(deliveries), ExitStack() as stack:
            with timing("fetch"):
                fetch_stats = fill_cache_and_count(
                    deliveries, messages=F.count("*"), last_batch_id=F.max("batch_id")
                )
            with timing("map"):
                records = stack.enter_context(
                    cached(self.sink.render(to_envelopes(deliveries)))
                )
                route_counts = fill_cache_and_count(
                    records,
                    keyed=self._by_table(~is_key_null),
                    keyless=self._by_table(is_key_null),
                )
            with timing("write"):
                staged, _ = run_concurrently(
                    lambda: tables.stage(
                        filter_accepted(records), load_id, insert_metrics.watch
                    ),
                    lambda: self.sink.dead_letters.file(records, load_id),
                )
            with timing("commit"):
                staged.commit()
        insert_counts = insert_metrics.result(
            otherwise=lambda: tables.log.read_load(load_id)
        )["inserted"]
        load_info = {
            "load_no": parse_load_number(load_id) + 1,
            "last_batch_id": fetch_stats["last_batch_id"],
        }
        entries = [
            load_info
            | {
                "table_name": name,
                "inserted": inserted,
                "updated": keyed - inserted,
                "dead_lettered": keyless,
            }
            for name, inserted, keyed, keyless in zip(
                self.sink.tables,
                insert_counts,
                route_counts["keyed"],
                route_counts["keyless"],
            )
            if keyed or keyless
        ]
        self.ledger.note(entries, load_id)
        self.recorder.record(
            load_counters(fetch_stats["messages"], written=sum(route_counts["keyed"])),
            load_id,
        )

    def _by_table(self, condition: Column) -> Column:
        return F.array(
            *(
                F.count_if((F.col("table_name") == name) & condition)
                for name in self.sink.tables
            )
        )


def backlog_drain_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    max_messages: int | None = None,
    backlog_share: float = 1 / 8,
    worker: str = "backlog",
    columns: Mapping[str, str] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Drain a backlog in bounded loads, committing each atomically to its routed tables and recording its counts.

    Each load takes as many consecutive whole batches as fit in `max_messages` (by default, the `backlog_share`
    fraction of all deliveries). Counters and phase timings go to `metrics/events`, with a summary in `phase_timings`.
    Returns the ledger: per load and table, counts of keys `inserted` and of deliveries `updated` or `dead_lettered`.
    """
    require(
        0 < backlog_share <= 1, "the share of the backlog must be above 0 and at most 1"
    )
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = RoutedTablesSink(
        out, TableRouting(source.rules().parse("table_route", TableRule)), columns
    )
    if max_messages is None:
        max_messages = max(
            1, math.ceil(source.read("deliveries").count() * backlog_share)
        )
    with LoadRecorder(out.within("metrics"), worker) as recorder:
        writer = LedgerWriter(out, sink, recorder)
        Backlog(source, out, max_messages).drain(
            writer.write, retry, recorder.note_progress
        )
    Table(out, "phase_timings").replace(
        phase_timings(recorder.events.read()), f"of-{len(recorder.events.history())}"
    )
    return writer.ledger.read()
