"""Migrate stored events to other tables under new keys, or convert them back into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require_choice
from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import (
    case_when,
    first_reason,
    null_as_false,
    named,
    with_materialized_columns,
    record,
)
from waybill.operators import authenticity, encryption, envelopes
from waybill.operators.envelopes import POSITION
from waybill.operators.keys import KeyStrategy, json_field
from waybill.operators.routing import TableRouting
from waybill.sources.config import KeyRing
from waybill.sources.storage import materialize

# Key strategies that only need columns available in an event table.
STORED_STRATEGIES = ("stream_sequence", "message_id", "payload_field")

_STORED_PAYLOAD = J.MultiExtractor(
    json=J.CANONICAL_TEXT,
    seal=encryption.SEAL,
    note=J.PathExtractor(
        ["_relay"],
        J.MultiExtractor(
            kind=J.JSON_TYPE,
            says=J.StructExtractor(payload_encoding=J.STRING, sha256=J.STRING),
        ),
    ),
    content=J.PathExtractor(["payload"], J.STRING),
)


def stored_key(strategy: KeyStrategy, wanted: Column) -> Column:
    """Return a stored event's key for the strategy, or null. Payloads are parsed only where `wanted` is true."""
    require_choice("a key strategy for stored events", strategy.name, STORED_STRATEGIES)
    if strategy.name == "payload_field":
        return json_field(
            F.when(wanted, F.col("payload_json")), strategy.payload_field
        )["key"]
    return (
        text.empty_to_null(F.col("message_id"))
        if strategy.name == "message_id"
        else F.concat_ws(":", *POSITION)
    )


def route_stored_events(events: DataFrame, routing: TableRouting) -> DataFrame:
    """Return the target `table_name`, `row_key` and migration `outcome` for each position.

    The most recently stored event for each table and key supersedes the others. Payloads are not shuffled.
    """
    keyed_df = materialize(
        routing.select(events, stored_key).select(
            *POSITION, "stored_at_ns", "table_name", "row_key"
        )
    )
    latest_event = F.max(F.struct("stored_at_ns", "stream_sequence", "stream_name"))
    latest_df = (
        keyed_df.dropna(subset="row_key")
        .groupBy("table_name", "row_key")
        .agg(latest_event.alias("winner"))
    )
    joined_df = keyed_df.join(
        latest_df.select("winner", *(f"winner.{name}" for name in POSITION)),
        POSITION,
        "left",
    )
    outcomes = {
        "quarantined": F.col("row_key").isNull(),
        "superseded": F.col("winner").isNull(),
    }
    return joined_df.select(
        *POSITION,
        "table_name",
        "row_key",
        first_reason(outcomes, "migrated").alias("outcome"),
    )


def encrypt_plaintext_payloads(
    events: DataFrame, key_id: Column, keys: KeyRing
) -> DataFrame:
    """Encrypt each plaintext `payload_json` that has a `key_id`, exactly as stored, and add the key ID used."""
    payload = F.col("payload_json")
    is_plaintext = payload.isNotNull() & ~encryption.is_sealed(
        encryption.read_seal(F.when(key_id.isNotNull(), payload))
    )
    keyed_df = with_materialized_columns(events, key_id=F.when(is_plaintext, key_id))
    encrypted_df = encryption.seal(
        keyed_df, keys, payload.cast("binary"), F.col("key_id")
    )
    return encrypted_df.withColumn(
        "payload_json", F.coalesce("sealed_json", payload)
    ).drop("sealed_json")


def recover_bodies(events: DataFrame, keys: KeyRing) -> DataFrame:
    """Replace `payload_json` with the recovered `body` and its `origin`, or with a failure `reason`.

    Only one layer of encryption or wrapping is removed.
    """
    parsed_df = with_materialized_columns(
        events, _stored=J.parse("payload_json", _STORED_PAYLOAD)
    ).drop("payload_json")
    stored = F.col("_stored")
    status = F.col("seal_status")
    wrapper_metadata = stored["note"]["says"]
    content = stored["content"]
    decodings = {"utf-8": content.cast("binary"), "base64": text.from_base64(content)}
    unwrapped = case_when(
        (wrapper_metadata["payload_encoding"] == encoding, body)
        for encoding, body in decodings.items()
    )
    recovery_cases = [
        (status != "not_sealed", record(origin=F.lit("opened"), body="plaintext")),
        (
            stored["note"]["kind"].isNotNull(),
            record(origin=F.lit("unwrapped"), body=unwrapped),
        ),
    ]
    recovered = case_when(
        recovery_cases, record(origin=F.lit("json"), body=stored["json"].cast("binary"))
    )
    decoded_df = encryption.unseal(parsed_df, keys, stored["seal"]).select(
        "*", F.inline(F.array(recovered))
    )
    origin, body = F.col("origin"), F.col("body")
    failure_cases = [
        (stored["json"].isNull(), "payload_not_json"),
        ((origin == "opened") & (status != "ok"), F.concat(F.lit("seal_"), status)),
        (body.isNull(), "wrapper_unreadable"),
        (
            (origin == "unwrapped")
            & ~null_as_false(text.digest(body) == wrapper_metadata["sha256"]),
            "wrapper_digest_mismatch",
        ),
    ]
    checked_df = with_materialized_columns(decoded_df, reason=case_when(failure_cases))
    has_failed = F.col("reason").isNotNull()
    result_columns = {
        "origin": F.when(has_failed, "failed").otherwise(origin),
        "body": F.when(~has_failed, body),
    }
    return checked_df.withColumns(result_columns).drop(
        "_stored", "plaintext", "seal_status"
    )


def sign_recovered_messages(
    recovered_df: DataFrame, keys: KeyRing, key_id: str
) -> DataFrame:
    """Add a `signature` over each body and all signable fields, plus the `headers` needed to verify it."""
    json_columns = {
        name: J.parse(name, J.OBJECT_TEXT)
        for name in ("mission_metadata_json", "security_labels_json")
    }
    normalized_df = with_materialized_columns(
        recovered_df, labels=text.split_items(F.col("labels")), **json_columns
    )
    signed_df = authenticity.sign(
        normalized_df, keys, key_id, authenticity.SIGNABLE_FIELDS
    ).drop("signed_text")
    header_values = {
        envelopes.MESSAGE_ID_HEADERS[0]: "message_id",
        envelopes.PRIORITY_HEADER: "priority",
        envelopes.CLASSIFICATION_HEADER: "classification",
        envelopes.LABELS_HEADER: text.join_items("labels"),
        envelopes.MISSION_METADATA_HEADER: "mission_metadata_json",
        envelopes.SECURITY_LABELS_HEADER: "security_labels_json",
        **authenticity.signature_headers(key_id),
    }
    all_headers = F.array(
        *(
            record(name=F.lit(name), value=value)
            for name, value in header_values.items()
        )
    )
    headers = F.filter(all_headers, lambda header: header["value"].isNotNull())
    added_columns = named(
        signature=F.when(F.col("body").isNotNull(), F.col("signature")), headers=headers
    )
    return signed_df.select(*recovered_df.columns, *added_columns)
