"""Audit jobs for stored events and streams: lineage, chain of custody, encryption and handoff packages."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import named, with_materialized_columns, record
from waybill.operators import custody, encryption, inspection, lineage, packages
from waybill.operators.envelopes import POSITION
from waybill.operators.inspection import InspectionLimits
from waybill.operators.payloads import stored_payload_display_columns
from waybill.sinks.lookups import refresh_index
from waybill.sinks.mapping import event_names
from waybill.sinks.table import Destination, Table
from waybill.sources import schemas
from waybill.sources.tables import Source

DEFAULT_LOOKUPS = MappingProxyType(
    {"mission_id": "M-0001", "track_id": "T-0001", "subject": "sensor.core.track.hub0"}
)
EVENT_OUTPUT_COLUMNS = [
    *POSITION,
    *"subject message_id priority classification labels received_at_ns stored_at_ns".split(),
]


def lineage_lookup(
    spark: SparkSession,
    source_dir: str,
    lookups: Mapping[str, str] = DEFAULT_LOOKUPS,
    limit: int = 50,
    columns: Mapping[str, str] | None = None,
    include_payloads: bool = False,
) -> DataFrame:
    """Find the earliest stored events matching each field and value in `lookups`.

    Metadata values are omitted, as are payloads unless `include_payloads` is set.
    `columns` maps event fields to their column names in the stored events table.
    """
    events = Source(spark, source_dir).read("stored_events", names=event_names(columns))
    payload_columns = (
        named(**stored_payload_display_columns()) if include_payloads else []
    )
    matches = lineage.find_events(events, lookups, limit)
    return matches.select(
        "lookup_field",
        "result_no",
        *EVENT_OUTPUT_COLUMNS,
        "mission_metadata_keys",
        *payload_columns,
    )


def indexed_lineage_lookup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    lookups: Mapping[str, str] = DEFAULT_LOOKUPS,
    limit: int = 50,
) -> DataFrame:
    """Run lineage lookups against an index persisted in `output_dir` to speed up repeated queries.

    Each run incrementally indexes stored events from new files. The lookups themselves need no JSON parsing.
    """
    index = refresh_index(Source(spark, source_dir), Destination(spark, output_dir))
    matches = lineage.find_indexed_events(index, lookups, limit)
    return matches.select(
        "lookup_field", "result_no", *EVENT_OUTPUT_COLUMNS, "mission_metadata_keys"
    )


def message_id_lookup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    message_ids: Sequence[str] | None = None,
    latest_letters: int = 100,
) -> DataFrame:
    """Check whether a small set of message ids has been stored, using the index persisted in `output_dir`.

    `message_ids` defaults to the ids in the latest dead letters. Returns the number of stored `events`
    and the earliest storage timestamp for each id.
    """
    source = Source(spark, source_dir)
    max_ids = lineage.MAX_LOOKUP_RESULTS
    require(
        max(latest_letters, len(message_ids or ())) <= max_ids,
        f"at most {max_ids} ids can be looked up at once",
    )
    if message_ids is None:
        dead_letters = source.read("dead_letters")
        latest_letter_ids = (
            dead_letters.select("letter_id")
            .distinct()
            .orderBy(F.desc("letter_id"))
            .limit(latest_letters)
        )
        message_id = J.parse("document", J.PathExtractor(["message_id"], J.STRING))
        message_ids = (
            dead_letters.join(F.broadcast(latest_letter_ids), "letter_id")
            .agg(F.collect_set(message_id))
            .first()[0]
        )
    index = refresh_index(source, Destination(spark, output_dir))
    requested_ids = spark.range(1).select(
        F.explode(F.lit(list(message_ids)).cast("array<string>")).alias("message_id")
    )
    matches = index.filter(F.col("message_id").isin(*message_ids)).select(
        "message_id", "stored_at_ns"
    )
    aggregates = named(
        events=F.count("is_stored"), first_stored_at_ns=F.min("stored_at_ns")
    )
    combined = matches.withColumn("is_stored", F.lit(True)).unionByName(
        requested_ids, allowMissingColumns=True
    )
    return combined.groupBy("message_id").agg(*aggregates)


def correlation_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize events by correlation id across streams, including the sequence of phase transitions."""
    return lineage.build_timelines(
        Source(spark, source_dir).read("stored_events", spread=True)
    )


def causation_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace each stored message's causation chain back to its root, at any depth.

    A trace is `rooted`, `dangling` if its last cause is not stored, or a `cycle` if the chain loops.
    """
    return lineage.trace_causes(
        Source(spark, source_dir).read("stored_events", spread=True)
    )


def lineage_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster stored events into incidents: connected components over shared correlation, tasking or track ids."""
    return lineage.cluster_events(
        Source(spark, source_dir).read("stored_events", spread=True)
    )


def custody_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the custody hashes of stored events to detect rows modified after they were written."""
    return custody.verify_hashes(
        Source(spark, source_dir).read("stored_events", spread=True)
    )


def custody_chain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each event's custody link as `start`, `linked` (to the previous record), `misplaced` or `broken`."""
    return custody.check_links(Source(spark, source_dir).read("stored_events"))


def custody_chain_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow custody links back to their origin, which is `anchored` if it starts a chain and references no record."""
    return custody.walk_chains(Source(spark, source_dir).read("stored_events"))


def payload_decrypt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decrypt each encrypted payload using its key id. `plaintext` is only populated when `status` is ok."""
    source = Source(spark, source_dir)
    decrypted = encryption.open_payloads(source.read("stored_events"), source.keys())
    return decrypted.select(
        *POSITION, "key_id", F.col("seal_status").alias("status"), "plaintext"
    )


def encryption_key_rotation(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    old_key: str = "data-2025",
    new_key: str = "data-2027",
) -> DataFrame:
    """Rewrite the event table, re-encrypting payloads that use `old_key` with `new_key`.

    Plaintext exists only inside tasks. Returns the new table's encrypted events, each decrypted again for
    verification, with an `action` of `rotated`, `failed` (could not be decrypted) or `kept` (uses another key).
    Custody evidence is not updated, so a rotated row's payload hash still refers to the old ciphertext.
    """
    source = Source(spark, source_dir)
    keys = source.keys()
    table = Table(
        Destination(spark, output_dir),
        "events",
        f"{schemas.EVENTS_SCHEMA}, action string",
    )
    load_id = source.load_id("stored_events", "key_ring", settings=(old_key, new_key))
    table.replace(
        encryption.rotate(
            source.read("stored_events", spread=True), keys, old_key, new_key
        ),
        load_id,
    )
    decrypted = encryption.open_payloads(table.read(), keys).withColumn(
        "plaintext_sha256", text.digest("plaintext")
    )
    return decrypted.select(
        *POSITION, "action", "key_id", "plaintext_sha256", "payload_json"
    )


def restricted_storage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit stored events against the current encryption rules and their own security labels, without decrypting.

    Returns one row per finding (not_sealed, other_key, label_conflict) with the expected and actual values.
    """
    source = Source(spark, source_dir)
    required_key = encryption.required_key(
        source.rules().parse("encryption", encryption.EncryptionRule)
    )
    events = with_materialized_columns(
        source.read("stored_events", spread=True), required_key=required_key
    )
    expected_key = F.col("required_key")
    actual_key = F.col("used_key")
    label_classification = F.col("labeled")
    encryption_envelope = encryption.read_seal(
        F.when(expected_key.isNotNull(), F.col("payload_json"))
    )
    enriched = with_materialized_columns(
        events,
        used_key=F.when(
            encryption.is_sealed(encryption_envelope), encryption_envelope["key_id"]
        ),
        labeled=J.parse(
            "security_labels_json", J.PathExtractor(["classification"], J.STRING)
        ),
    )
    checks = F.array(
        record(
            finding=F.when(actual_key.isNull(), "not_sealed").otherwise("other_key"),
            expected=expected_key,
            found=actual_key,
        ),
        record(
            finding=F.lit("label_conflict"),
            expected=label_classification,
            found="classification",
        ),
    )
    expected = F.col("expected")
    return enriched.select(*POSITION, F.inline(checks)).filter(
        expected.isNotNull() & ~expected.eqNullSafe(F.col("found"))
    )


def ordered_inspection(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    name: str = "inspection",
    limits: InspectionLimits = InspectionLimits(),
    include_payloads: bool = False,
) -> DataFrame:
    """Preview the first messages of each stream in order, up to `limits`, without consuming them.

    The records are written as JSON Lines to `name`, which must be inside `output_dir`, and returned.
    Secrets are masked, and bodies are omitted unless `include_payloads` is set.
    """
    source = Source(spark, source_dir)
    table = Table(Destination(spark, output_dir), name, file_format="json")
    records = inspection.inspect_streams(
        source.read("deliveries"), limits, include_payloads
    )
    table.replace(
        records, source.load_id("deliveries", settings=(limits, include_payloads))
    )
    return table.read()


def handoff_package_build(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    label: str = "review",
) -> DataFrame:
    """Package each stored event tagged with `label` as three files and a manifest. Returns the manifest entries."""
    source = Source(spark, source_dir)
    handoff_packages = packages.build_packages(source.read("stored_events"), label)
    files_table = Table(
        Destination(spark, output_dir), "package_files", schemas.PACKAGE_FILES_SCHEMA
    )
    files_table.replace(
        packages.to_package_files(handoff_packages),
        source.load_id("stored_events", settings=label),
    )
    return handoff_packages.select("package_id", F.inline("entries"))


def handoff_package_verify(
    spark: SparkSession, source_dir: str, site_dir: str | None = None
) -> DataFrame:
    """Check every handoff package against its manifest: paths, sizes, hashes, custody and unlisted files.

    If `site_dir` is set, packages are read from its subdirectories.
    """
    return packages.verify(
        Source(spark, source_dir, site=site_dir).read("package_files")
    )
