"""Recovery jobs: dead-letter triage and replay, failure tracing, and delivery reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import names, text
from waybill.functions.columns import null_as_false, named
from waybill.operators import letters, reconciliation, traces
from waybill.operators.envelopes import POSITION, null_to_empty
from waybill.sinks.table import Destination, Table, keep
from waybill.sinks.writes import run_concurrently
from waybill.sources import schemas
from waybill.sources.storage import materialize, own_scratch
from waybill.sources.tables import Source

REPLAY_SCHEMA = """
    idempotency_key string, letter_id bigint, subject string, headers array<struct<name: string, value: string>>,
    body binary
"""
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _read_dead_letters(source: Source, *members: str) -> DataFrame:
    return letters.parse_dead_letters(
        source.read("dead_letters", spread=True), *members
    )


def _quarantine_rejected_letters(
    out: Destination, letters_df: DataFrame, reason: str, load_id: str
) -> None:
    """Overwrite the quarantine table with the dead letters flagged as `refused`."""
    rejected_df = letters_df.filter("refused").withColumn("reason", F.lit(reason))
    Table(out, "quarantine", f"{schemas.DEAD_LETTERS_SCHEMA}, reason string").replace(
        rejected_df, load_id
    )


def error_text_sanitize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redact URLs, addresses and credentials from dead-letter error messages so they are safe to publish."""
    errors_df = (
        _read_dead_letters(Source(spark, source_dir), "error")
        .select("letter_id", "error")
        .dropna()
    )
    sanitized_df = errors_df.withColumn("sanitized", names.redact(F.col("error")))
    is_changed = (F.col("sanitized") != F.col("error")).alias("changed")
    return sanitized_df.select("letter_id", "sanitized", is_changed).distinct()


def dead_letter_triage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize dead letters by stream and error type, counting those already stored and those with a payload.

    Unparsable dead letters are quarantined and counted under an empty stream name and error type.
    """
    source = Source(spark, source_dir)
    letters_df = _read_dead_letters(
        source,
        "stream",
        "stream_sequence",
        "error_type",
        "idempotency_key",
        "payload_base64",
    )
    is_unparsable = ~F.col("parsable")
    has_payload = F.col("body").isNotNull()
    derived_cols = named(
        refused=is_unparsable,
        document=F.when(is_unparsable, F.col("document")),
        has_payload=has_payload,
    )
    base_cols = [
        "letter_id",
        "published_at",
        *POSITION,
        "error_type",
        "idempotency_key",
    ]
    deduplicated_df = materialize(
        letters_df.select(*base_cols, *derived_cols).distinct()
    )
    _quarantine_rejected_letters(
        Destination(spark, output_dir),
        deduplicated_df,
        "not_json_object",
        source.load_id("dead_letters"),
    )
    agg_cols = named(
        letters=F.count("*"),
        messages=F.count_distinct("idempotency_key"),
        with_payload=F.count_if("has_payload"),
        already_stored=F.count("stored"),
        first_at=F.min("published_at"),
        last_at=F.max("published_at"),
    )
    flagged_df = letters.with_stored_flag(
        deduplicated_df.drop("document"), source.read("stored_events")
    )
    return flagged_df.groupBy(
        null_to_empty("stream_name"), null_to_empty("error_type")
    ).agg(*agg_cols)


def dead_letter_replay(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare failed messages for republishing, recovering each body from its dead letter or the retained stream.

    The latest dead letter for each idempotency key determines its `outcome`. Recovered messages are appended to the
    `replay` table once per key. Dead letters without a key are quarantined.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    load_id = source.load_id("dead_letters", "deliveries", "stored_events")
    letters_df = _read_dead_letters(
        source,
        "idempotency_key",
        "stream",
        "stream_sequence",
        "subject",
        "headers",
        "payload_base64",
    )
    is_key_missing = ~null_as_false(F.col("idempotency_key") != "")
    derived_cols = named(
        refused=is_key_missing, document=F.when(is_key_missing, F.col("document"))
    )
    base_cols = [
        "letter_id",
        "idempotency_key",
        *POSITION,
        "subject",
        "headers",
        "body",
    ]
    with own_scratch(spark):
        deduplicated_df = materialize(
            letters_df.select(*base_cols, "published_at", *derived_cols).distinct()
        )
        valid_df = deduplicated_df.filter(~F.col("refused")).select(*base_cols)
        decisions_df = letters.recover_messages(
            valid_df, source.read("deliveries"), source.read("stored_events")
        )
        decisions_df = keep(out, "decisions", decisions_df, load_id)
        replay_table = Table(out, "replay", REPLAY_SCHEMA)
        new_messages_df = decisions_df.dropna(subset="body").join(
            replay_table.read(excluding=load_id), "idempotency_key", "anti"
        )
        run_concurrently(
            lambda: replay_table.append(new_messages_df, load_id),
            lambda: _quarantine_rejected_letters(
                out, deduplicated_df, "key_missing", load_id
            ),
        )
    body_metadata_cols = named(
        body_sha256=text.digest("body"), size_bytes=text.byte_size("body")
    )
    return decisions_df.select(
        "idempotency_key",
        "letters",
        "letter_id",
        "outcome",
        "subject",
        *body_metadata_cols,
    )


def dead_letter_error_clusters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_share: float = 0.3,
    max_variants: int = 2,
) -> DataFrame:
    """Cluster free-form error messages by template, so that operators can triage dead letters in groups.

    Returns one row per cluster with its redacted `template`, counts, time range and latest dead letter. The
    `assignments` table maps each dead letter that has an error to its cluster.
    """
    source = Source(spark, source_dir)
    letters_df = _read_dead_letters(source, "error", "error_type", "stream").filter(
        F.col("error").isNotNull()
    )
    errors_df = letters_df.select(
        "letter_id", "published_at", "stream_name", "error_type", "error"
    ).distinct()
    clustered_df = letters.with_error_templates(errors_df, min_share, max_variants)
    clustered_df = clustered_df.withColumn(
        "cluster_id", F.substring(text.digest("template"), 1, 16)
    )
    load_id = source.load_id("dead_letters", settings=(min_share, max_variants))
    agg_cols = named(
        letters=F.count("*"),
        streams=F.count_distinct("stream_name"),
        latest_error_type=F.max_by("error_type", "letter_id"),
        latest_letter_id=F.max("letter_id"),
        first_at=F.min("published_at"),
        last_at=F.max("published_at"),
    )
    assignments_df = keep(
        Destination(spark, output_dir), "assignments", clustered_df, load_id
    )
    return assignments_df.groupBy("cluster_id", "template").agg(*agg_cols)


def failed_message_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    include_payloads: bool = False,
) -> DataFrame:
    """Trace each dead-lettered message across deliveries, broker advisories, dead letters and stored events.

    Writes the steps to `traces` as JSON Lines and returns them. Payloads are omitted unless `include_payloads` is set.
    """
    source = Source(spark, source_dir)
    table_names = ("dead_letters", "deliveries", "advisories", "stored_events")
    steps_df = traces.trace_failures(*map(source.read, table_names), include_payloads)
    traces_table = Table(
        Destination(spark, output_dir),
        "traces",
        file_format="json",
        options=PRECISE_TIMESTAMP_OPTIONS,
    )
    traces_table.replace(
        steps_df, source.load_id(*table_names, settings=include_payloads)
    )
    return steps_df


def failed_message_trace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace failed messages with their payloads, as an explicit opt-in for investigations. Nothing is decrypted."""
    return failed_message_history(spark, source_dir, output_dir, include_payloads=True)


def _read_reconciliation_inputs(
    source: Source,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    dead_letter_positions_df = letters.dead_letter_positions(
        source.read("dead_letters", spread=True)
    )
    return (
        source.read("deliveries"),
        source.read("stored_events"),
        dead_letter_positions_df,
    )


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each stream's delivered positions as stored, dead-lettered, both, or still unresolved."""
    return reconciliation.reconcile_positions(
        *_read_reconciliation_inputs(Source(spark, source_dir))
    )


def sequence_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sequence ranges that were neither stored nor delivered, and report their dead-letter coverage."""
    return reconciliation.find_sequence_gaps(
        *_read_reconciliation_inputs(Source(spark, source_dir))
    )
