"""Bulk loads of deliveries into event tables for each write mode. Subsequent runs load only new files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import subjects
from waybill.functions.columns import first_reason, named
from waybill.operators import replay
from waybill.operators.envelopes import POSITION, has_position, to_envelopes
from waybill.operators.locality import locator
from waybill.operators.replay import ReplayPlan
from waybill.operators.skew import salted_join
from waybill.operators.strict_insert import batch_outcomes
from waybill.sinks.dead_letters import DeadLetterTable, build_rejection
from waybill.sinks.events import BusinessKeySink, InsertOnlySink, StagedSink, event_rows
from waybill.sinks.keyed import BATCH_HAS_DUPLICATE, SEED_ORDER
from waybill.sinks.table import Destination, Table, keep
from waybill.sinks.writes import run_concurrently
from waybill.sources import schemas
from waybill.sources.arrivals import (
    load_new_deliveries,
    load_new_files,
    seed_from_stored_events,
)
from waybill.sources.tables import Source, fingerprint

OUTAGE_REPLAY_PLAN = ReplayPlan(
    patterns=("orders.>", "payments.>", "sensor.*.track.*"),
    start_time="2026-03-02T09:00:00Z",
    end_time="2026-03-04T15:00:00Z",
)


def table_insert_ignore(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert deliveries into a copy of the event table, ignoring duplicates and never updating existing rows.

    Returns the table with `inserted_by` (the delivery that inserted each new row) and `ignored` (the number of
    duplicate deliveries skipped). Totals are appended to the `write_counts` table.
    `columns` maps event fields to column names in the output table.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = InsertOnlySink(out, columns)

    def insert_deliveries(incremental_source: Source, load_id: str) -> None:
        sink.write(
            to_envelopes(incremental_source.read("deliveries", spread=True)), load_id
        )
        new_attempts_df = (
            incremental_source.read("deliveries")
            .filter(has_position())
            .select(F.lit(False).alias("is_insert"))
        )
        attempt_count = F.count_if(~F.col("is_insert"))
        insert_count = F.count_if("is_insert")
        count_cols = named(
            attempted=attempt_count,
            inserted=insert_count,
            ignored=attempt_count - insert_count,
        )
        attempts_and_inserts_df = new_attempts_df.union(
            sink.table.log.read_load(load_id).select(F.lit(True))
        )
        Table(out, "write_counts").append(
            attempts_and_inserts_df.agg(*count_cols), load_id
        )

    seed_from_stored_events(source, out, sink.table)
    load_new_files(source, out, "deliveries", insert_deliveries)

    attempts_df = source.read("deliveries").filter(has_position())
    output_cols = ["subject", "message_id", "priority", "received_at_ns"]
    attempt_stats_df = attempts_df.groupBy(*POSITION).agg(
        *named(tries=F.count("*"), first_try=F.min("delivery_id"))
    )
    ignored_count = F.coalesce(
        F.col("tries") - (F.col("first_try") == F.col("first_id")).cast("int"), F.lit(0)
    )
    audit_cols = named(
        inserted_by=F.when(F.col("first_id") != SEED_ORDER, F.col("first_id")),
        ignored=ignored_count,
    )
    return (
        sink.table.read()
        .join(attempt_stats_df, POSITION, "left")
        .select(*POSITION, *output_cols, *audit_cols)
    )


def staged_merge_selected_columns(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    update: Sequence[str] = ("priority", "classification", "labels"),
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert deliveries through a staging table, overwriting only the `update` columns of existing rows.

    Returns the table with `updates`, the number of deliveries that matched each row after it was inserted.
    `columns` maps event fields to column names in the output table.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = StagedSink(out, update, columns)
    seed_from_stored_events(source, out, sink.table)
    load_new_deliveries(source, out, sink.write)
    output_cols = [
        "subject",
        "message_id",
        "received_at_ns",
        "priority",
        "classification",
        "labels",
    ]
    update_count = F.col("writes") - (F.col("first_id") != SEED_ORDER).cast("int")
    return sink.table.read().select(
        *POSITION, *output_cols, update_count.alias("updates")
    )


def strict_insert_by_batch(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert batches in order, dead-lettering an entire batch if it contains a duplicate stream position.

    If new files extend a processed batch or contain a late-arriving one, that batch and all later ones are rolled
    back and reprocessed. Each run checks for duplicates only against stored positions near the incoming ones.
    Returns one row per batch with its message count, its `conflicts` at insert time, and its `outcome`.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    locator_col = locator(*POSITION)
    events_table = Table(
        out, "events", f"{schemas.EVENTS_SCHEMA}, batch_id bigint, locator bigint"
    )
    dead_letter_table = DeadLetterTable(out)
    batches_table = Table(
        out,
        "batches",
        "batch_id bigint, messages bigint, conflicts bigint, outcome string",
    )

    def append_events(df: DataFrame, load_id: str) -> None:
        events_table.append(
            df.withColumn("locator", locator_col).sortWithinPartitions("locator"),
            load_id,
        )

    def seed_events(incremental_source: Source, load_id: str) -> None:
        seed_df = incremental_source.read("stored_events")
        new_events_df = seed_df.join(
            events_table.read_near(seed_df, locator_col, "locator", load_id),
            POSITION,
            "anti",
        )
        append_events(new_events_df.withColumn("batch_id", F.lit(None)), load_id)

    def insert_batches(incremental_source: Source, load_id: str) -> None:
        needs_processing = F.col("batch_id") >= F.lit(
            incremental_source.read("deliveries").agg(F.min("batch_id")).first()[0]
        )
        deliveries_df = source.read("deliveries").filter(needs_processing)
        if not batches_table.read(excluding=load_id).filter(needs_processing).isEmpty():
            # Retract batch outcomes last, so that a restart can still detect an incomplete rollback.
            dead_letter_table.retract(deliveries_df, excluding=load_id)
            for table in (events_table, batches_table):
                table.retract(needs_processing, table.commits(excluding=load_id))
        existing_df = events_table.read_near(
            deliveries_df.filter(has_position()), locator_col, "locator", load_id
        )
        batches_table.append(batch_outcomes(deliveries_df, existing_df), load_id)

        failed_batches_df = (
            batches_table.read_load(load_id)
            .filter(F.col("outcome") == "failed")
            .select("batch_id", "outcome")
        )
        flagged_df = salted_join(
            source.read("deliveries", spread=True).filter(needs_processing),
            failed_batches_df,
            ["batch_id"],
            like=deliveries_df,
        )
        reason = first_reason(
            {
                "position_missing": ~has_position(),
                BATCH_HAS_DUPLICATE: F.col("outcome").isNotNull(),
            }
        )
        run_concurrently(
            lambda: append_events(
                event_rows(
                    to_envelopes(flagged_df.filter(reason.isNull())), "batch_id"
                ),
                load_id,
            ),
            lambda: dead_letter_table.publish(
                to_envelopes(flagged_df.filter(reason.isNotNull())),
                load_id,
                build_rejection(reason),
            ),
        )

    load_new_files(source, out, "stored_events", seed_events)
    load_new_files(source, out, "deliveries", insert_batches)
    return batches_table.read()


def business_key_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pattern: str = "orders.>",
    payload_field: str = "order.id",
) -> DataFrame:
    """Upsert deliveries on a business key extracted from the payload, keeping one current row per key.

    Returns one row per matching delivery, marked `current`, `superseded` or `rejected`. Rejected rows include
    the reason no key could be extracted.
    """
    out = Destination(spark, output_dir)
    matches_subject = subjects.matches(F.col("subject"), pattern)
    sink = BusinessKeySink(out, payload_field)

    def upsert(envelopes_df: DataFrame, load_id: str) -> None:
        sink.write(envelopes_df.filter(matches_subject), load_id)

    load_new_deliveries(
        Source(spark, source_dir),
        out,
        upsert,
        settings=(pattern, payload_field),
        caches=True,
    )
    current_df = sink.table.read("last_id").select(
        *named(delivery_id=F.col("last_id"), is_current=F.lit(True))
    )
    receipts_df = sink.receipts.read().join(current_df, "delivery_id", "left")
    outcome = first_reason(
        {"rejected": F.col("reason").isNotNull(), "current": F.col("is_current")},
        "superseded",
    )
    return receipts_df.select(
        "delivery_id",
        *named(business_key=F.col("message_id"), outcome=outcome),
        "reason",
    )


def durable_replay_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    plan: ReplayPlan = OUTAGE_REPLAY_PLAN,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill missing events in a copy of the event table by replaying a bounded range of retained messages.

    Replay decisions are checkpointed first under `replay/`, separately from any live job's progress, so a restart
    resumes from them. Returns a per-stream report. A dry run returns the report without writing anything.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    sink = InsertOnlySink(out)
    load_id = source.load_id("deliveries", settings=plan)
    checkpoint_table = Table(
        out, f"replay/decisions/{fingerprint(plan)}", replay.DECISIONS_SCHEMA
    )
    stored_positions_df = source.read("stored_events").select(*POSITION)
    if sink.table.log.commits():
        # Exclude rows inserted by earlier runs of this plan, so that they still count as written by it.
        other_writes_df = sink.table.log.read().join(
            checkpoint_table.read().filter("missing"), POSITION, "anti"
        )
        stored_positions_df = stored_positions_df.union(
            other_writes_df.select(*POSITION)
        ).distinct()
    decisions_df = replay.build_replay_decisions(
        source.read("deliveries"), stored_positions_df, plan
    )
    if dry_run:
        return replay.build_replay_report(decisions_df)

    run_concurrently(
        lambda: checkpoint_table.append(decisions_df, load_id),
        lambda: seed_from_stored_events(source, out, sink.table),
    )
    decisions_df = checkpoint_table.read_load(load_id)
    missing_df = source.read("deliveries", spread=True).join(
        decisions_df.filter("missing"), "delivery_id", "semi"
    )
    sink.store(to_envelopes(missing_df), load_id)
    return keep(out, "replay/report", replay.build_replay_report(decisions_df), load_id)
