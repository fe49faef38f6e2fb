"""Standalone validation jobs: each runs one check on every delivery and separates out the rejected ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.columns import named, with_materialized_columns
from waybill.operators import admission, authenticity, gates, metadata, security_labels
from waybill.operators.envelopes import (
    SECURITY_LABELS_HEADER,
    may_have_header,
    to_envelopes,
)
from waybill.operators.gates import SizeLimits
from waybill.operators.metadata import MissionLimits
from waybill.operators.security_labels import AllowedValues
from waybill.sinks.dead_letters import DeadLetterTable, build_rejection
from waybill.sinks.table import Destination, Table, keep
from waybill.sources import schemas
from waybill.sources.storage import materialize
from waybill.sources.tables import Source


def _split(
    out: Destination,
    validated_df: DataFrame,
    is_accepted: Column,
    result_columns: list[str],
    load_id: str,
) -> DataFrame:
    """Write the deliveries and their validation results in one pass, partitioned by `accepted`."""
    columns = StructType.fromDDL(schemas.DELIVERIES_SCHEMA).names
    table = Table(out, "deliveries", partition_by=["accepted"])
    table.replace(
        validated_df.select(*columns, *result_columns, is_accepted.alias("accepted")),
        load_id,
    )
    return table.read()


def _write_splits_and_count(
    out: Destination, validated_df: DataFrame, load_id: str
) -> DataFrame:
    written_df = _split(
        out, validated_df, F.size("violations") == 0, ["violations"], load_id
    )
    Table(out, "gate_counts").replace(gates.outcome_counts(written_df), load_id)
    return written_df


def _write_verdicts_and_dead_letters(
    out: Destination,
    validated_df: DataFrame,
    result_columns: list[Column],
    why: Column,
    load_id: str,
) -> DataFrame:
    """Write every delivery's validation result, and a full dead letter for each rejected delivery."""
    dead_letters = DeadLetterTable(out, "quarantine")
    results_df = keep(
        out,
        "verdicts",
        validated_df.select("delivery_id", *result_columns, dead_letters.letter(why)),
        load_id,
    )
    dead_letters.file(results_df, load_id)
    return results_df.drop("letter")


def _verify_signatures(
    source: Source, out: Destination, rule_set: str, accept_unmatched: bool
) -> DataFrame:
    rules = source.rules().parse(rule_set, authenticity.AuthenticityRule)
    envelopes = to_envelopes(
        source.read("deliveries", spread=True), authenticity.may_need_signature(rules)
    )
    validated_df = authenticity.verify(
        envelopes, rules, source.keys(), accept_unmatched
    )
    load_id = source.load_id(
        "deliveries", "subject_rules", "key_ring", settings=rule_set
    )
    written_df = _split(
        out, validated_df, F.col("reason").isNull(), ["rule_id", "reason"], load_id
    )
    return written_df.select("delivery_id", "rule_id", "accepted", "reason")


def authenticity_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify publishers' HMAC signatures by subject rule; reject messages that are forged, altered or match no rule.

    Returns each delivery's rule, whether it is `accepted`, and the first rejection `reason`.
    """
    return _verify_signatures(
        Source(spark, source_dir), Destination(spark, output_dir), "authenticity", False
    )


def public_key_authenticity_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify external publishers' Ed25519 signatures. Subjects that match no public-key rule are accepted.

    Returns each delivery's rule, whether it is `accepted`, and the first rejection `reason`.
    """
    return _verify_signatures(
        Source(spark, source_dir), Destination(spark, output_dir), "public_key", True
    )


def policy_gate(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every matching policy rule to each delivery, and list all its `violations` as RULE_ID:REASON."""
    source = Source(spark, source_dir)
    rules = source.rules().parse("policy", gates.PolicyRule)
    validated_df = gates.check_policy(
        to_envelopes(source.read("deliveries", spread=True)), rules
    )
    written_df = _write_splits_and_count(
        Destination(spark, output_dir),
        validated_df,
        source.load_id("deliveries", "subject_rules"),
    )
    return written_df.select("delivery_id", "accepted", "violations")


def size_gate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Find deliveries that exceed a size limit. Returns one row per violation, with the actual and allowed sizes."""
    source = Source(spark, source_dir)
    deliveries = gates.with_batch_sizes(
        source.read("deliveries", spread=True), limits, source.read("deliveries")
    )
    validated_df = with_materialized_columns(
        to_envelopes(deliveries), violations=gates.size_violations(limits)
    )
    written_df = _write_splits_and_count(
        Destination(spark, output_dir),
        validated_df,
        source.load_id("deliveries", settings=limits),
    )
    return written_df.filter(~F.col("accepted")).select(
        "delivery_id", F.inline("violations")
    )


def mission_metadata_validate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limits: MissionLimits = MissionLimits(),
) -> DataFrame:
    """Resolve mission metadata, and quarantine deliveries where it is oversized, ambiguous or looks like a secret.

    Returns each delivery's `status` and, for a valid header or a subject's default, the canonical `metadata_json`.
    """
    source = Source(spark, source_dir)
    rules = source.rules().parse("defaults", metadata.DefaultsRule)
    validated_df = metadata.resolve_mission_metadata(
        to_envelopes(source.read("deliveries", spread=True)), rules, limits
    )
    status = F.col("mission_status")
    rejection = build_rejection(
        F.when(~status.isin(*metadata.ACCEPTED_STATUSES), status), stage="normalize"
    )
    result_columns = named(status=status, metadata_json=F.col("mission_metadata_json"))
    load_id = source.load_id("deliveries", "subject_rules", settings=limits)
    return _write_verdicts_and_dead_letters(
        Destination(spark, output_dir), validated_df, result_columns, rejection, load_id
    )


def security_label_resolve(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    allowed: AllowedValues = AllowedValues(),
) -> DataFrame:
    """Normalize the deliveries' security label profiles, and quarantine those that are not `valid`."""
    source = Source(spark, source_dir)
    candidates_df = source.read("deliveries", spread=True).filter(
        may_have_header(SECURITY_LABELS_HEADER)
    )
    envelopes = to_envelopes(candidates_df).filter(security_labels.has_profile())
    validated_df = security_labels.resolve_security_labels(envelopes, allowed)
    profile = F.col("security_labels")
    output_fields = (
        "priority",
        "classification",
        *security_labels.LIST_FIELDS,
        "owner",
        "retention_category",
    )
    result_columns = named(
        valid=profile.isNotNull(), **{name: profile[name] for name in output_fields}
    )
    rejection = build_rejection(
        F.when(profile.isNull(), "security_labels_invalid"), stage="normalize"
    )
    load_id = source.load_id("deliveries", settings=allowed)
    return _write_verdicts_and_dead_letters(
        Destination(spark, output_dir), validated_df, result_columns, rejection, load_id
    )


def admission_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate the service's per-batch counters, assuming that a malformed message fails its whole batch.

    Returns per-batch counts of deliveries fetched, rejected at each stage and written, and how many rejected
    deliveries were valid and only `failed_with_batch`. No destination is written.
    """
    source = Source(spark, source_dir)
    config = admission.AdmissionConfig.read(source)
    validated_df = admission.admit(source.read("deliveries", spread=True), config)
    validated_df = materialize(
        validated_df.select("batch_id", "delivery_id", "refusal")
    )
    propagated_df = admission.fail_whole_batches(
        validated_df, admission.batch_failures(validated_df)
    )
    failed_with_batch_count = F.count_if(
        F.col("reason") == admission.FAILED_WITH_BATCH
    ).alias(admission.FAILED_WITH_BATCH)
    return (
        propagated_df.select("batch_id", "refusal.*")
        .groupBy("batch_id")
        .agg(*admission.stage_counts(config), failed_with_batch_count)
    )
