"""Per-delivery ingestion transforms: envelopes, metadata, payloads, encryption, signing and custody evidence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import named
from waybill.functions.json_text import json_object_from_entries
from waybill.operators import authenticity, custody, encryption, metadata, payloads
from waybill.operators.envelopes import to_envelopes
from waybill.sources.tables import Source


def envelope_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each delivery into an envelope: cleaned headers, message ID, payload presence and idempotency key."""
    return to_envelopes(
        Source(spark, source_dir).read("deliveries", spread=True)
    ).select(
        "delivery_id",
        json_object_from_entries("headers").alias("headers_json"),
        "message_id",
        "redelivered",
        "payload_omitted",
        "original_size_bytes",
        "size_header_malformed",
        "idempotency_key",
    )


def metadata_subject_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each delivery's priority, classification and labels from its headers, falling back to subject rules."""
    source = Source(spark, source_dir)
    rules = source.rules().parse("defaults", metadata.DefaultsRule)
    resolved_df = metadata.with_defaults(
        to_envelopes(source.read("deliveries", spread=True)), rules
    )
    labels_text = text.join_items("labels").alias("labels_text")
    return resolved_df.select(
        "delivery_id", "priority", "classification", "labels", labels_text
    )


def standard_metadata_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive the metadata stored with each message: reserved headers, creation time, age and clock skew."""
    envelopes_df = to_envelopes(
        Source(spark, source_dir).read("deliveries", spread=True)
    )
    return envelopes_df.select("delivery_id", *named(**metadata.standard_fields()))


def payload_normalize(
    spark: SparkSession, source_dir: str, mode: str = payloads.DEFAULT_MODE
) -> DataFrame:
    """Normalize each body to canonical JSON: keep strict JSON, wrap text, and wrap binary data as base64."""
    payload = payloads.build_payload(F.col("body"), mode)
    output_cols = named(
        payload_format=payload.format,
        wrapped=payload.format != "json",
        sha256=text.digest("body"),
        size_bytes=text.byte_size("body"),
        payload_json=payload.json,
    )
    return (
        Source(spark, source_dir)
        .read("deliveries", spread=True)
        .select("delivery_id", *output_cols)
    )


def payload_encrypt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypt the body of each message whose subject matches an encryption rule, using a new nonce per message."""
    source = Source(spark, source_dir)
    rules = source.rules().parse("encryption", encryption.EncryptionRule)
    encrypted_df = encryption.seal_by_rule(
        source.read("deliveries", spread=True), rules, source.keys()
    )
    stored_size = F.coalesce(text.byte_size("sealed_json"), text.byte_size("body"))
    body_metadata_cols = named(
        plaintext_sha256=text.digest("body"), stored_size_bytes=stored_size
    )
    return encrypted_df.select(
        "delivery_id", "key_id", *body_metadata_cols, "sealed_json"
    )


def sign_outbound_messages(
    spark: SparkSession,
    source_dir: str,
    key_id: str = "sign-outbound",
    fields: Sequence[str] = authenticity.ENVELOPE_FIELDS,
) -> DataFrame:
    """Sign each message's body and metadata with HMAC-SHA256 for downstream verification.

    `fields` may also include `mission_metadata` and `security_labels`.
    """
    source = Source(spark, source_dir)
    signed_df = authenticity.sign(
        to_envelopes(source.read("deliveries", spread=True)),
        source.keys(),
        key_id,
        fields,
    )
    return signed_df.select("delivery_id", "signed_text", "signature")


def custody_evidence(
    spark: SparkSession,
    source_dir: str,
    algorithm: str = "sha256",
    max_input_bytes: int | None = None,
) -> DataFrame:
    """Compute each message's payload, metadata and record hashes with sha256 or sha512.

    `accepted` is false and the hashes are null if the message's link to a previous record is malformed, or if its
    payload or metadata exceeds `max_input_bytes`.
    """
    settings = custody.Custody(algorithm, max_input_bytes=max_input_bytes)
    envelopes_df = to_envelopes(
        Source(spark, source_dir).read("deliveries", spread=True)
    )
    hash_cols = (
        f"custody.{part}_hash"
        for part in ("payload", "metadata", "previous_record", "record")
    )
    is_accepted = F.col("custody").isNotNull().alias("accepted")
    return custody.with_custody(envelopes_df, settings).select(
        "delivery_id", is_accepted, *hash_cols
    )
