"""Reference models for the jobs that migrate and republish stored events, trace failures and profile payloads."""

import json
from collections import Counter
from datetime import timedelta

from tests.model import delivery, messages
from tests.model import terms as T


def event_table_migrate(data):
    def resolve_table_and_key(event):
        rule = data.first_rule("table_route", event.subject) or {
            "table": "events",
            "strategy": "stream_sequence",
        }
        field_key = delivery.parse_field_key(
            T.get_path(
                T.parse_strict_json(event.payload_json), rule.get("payload_field", "")
            )
        )[0]
        position = "{}:{}".format(*event.position)
        keys = {
            "stream_sequence": position,
            "message_id": event.message_id,
            "payload_field": field_key,
        }
        return rule["table"], keys[rule["strategy"]] or None

    sorted_events = sorted(
        data.events,
        key=lambda event: (
            event.stored_at_ns,
            event.stream_sequence,
            event.stream_name,
        ),
    )
    latest_by_key = {resolve_table_and_key(event): event for event in sorted_events}
    for event in sorted_events:
        table, key = resolve_table_and_key(event)
        outcome = T.first_true(
            quarantined=key is None,
            migrated=latest_by_key[table, key] is event,
            superseded=True,
        )
        body = event.payload_json if outcome == "migrated" else None
        is_plaintext = body is not None and not T.get_encryption_envelope(
            T.parse_strict_json(body)
        )
        key_id = (
            messages.get_encryption_key_id(data, event.subject)
            if is_plaintext
            else None
        )
        body = T.canonical(T.seal(body.encode(), key_id, None)) if key_id else body
        yield *event.position, table, key, outcome, key_id, (
            None if body is None else T.size(body)
        )


def recover_body(stored, keys):
    if stored is T.NOT_JSON:
        return "failed", None
    if envelope := T.get_encryption_envelope(stored):
        return "opened", T.unseal(envelope, keys)[1]
    if not isinstance(stored, dict) or "_relay" not in stored:
        return "json", T.canonical(stored).encode()
    content = T.string(stored.get("payload"))
    encoding = T.get_path(stored, "_relay.payload_encoding")
    body = (
        T.to_bytes(content)
        if encoding == "utf-8"
        else T.decode_base64(content) if encoding == "base64" else None
    )
    return "unwrapped", (
        body if T.digest(body) == T.get_path(stored, "_relay.sha256") else None
    )


def stored_event_republish(data):
    for event in data.events:
        origin, body = recover_body(T.parse_strict_json(event.payload_json), data.keys)
        if body is None:
            yield *event.position, "failed", None, None, None
            continue
        metadata = {
            name: getattr(event, name)
            for name in ("subject", "message_id", "priority", "classification")
        }
        for name in ("mission_metadata", "security_labels"):
            metadata[name] = T.parse_json_object(getattr(event, f"{name}_json"))
        metadata["labels"] = T.items((event.labels or "").split(";"))
        signer = {
            "algorithm": "hmac-sha256",
            "key_id": "sign-outbound",
            "schema": "relay.message_authenticity.v1",
        }
        signing_input = T.canonical(
            {
                **signer,
                "metadata": metadata,
                "payload_sha256": T.digest(body),
                "version": 1,
            }
        )
        signature = T.encode_base64(
            T.hmac_sha256(data.keys["sign-outbound", "hmac-sha256"], signing_input)
        )
        yield *event.position, origin, T.digest(body), len(body), signature


def _get_trace_entries(data):
    for dead_letter in data.letters:
        yield dead_letter.position, dead_letter.published_at, "dead_letter", dead_letter.letter_id, dead_letter.error_type, None, None
    for d in data.positioned:
        display_payload = (
            ("base64", T.encode_base64(d.body))
            if d.format == "bytes"
            else ("utf-8", d.body.decode())
        )
        yield d.position, d.received_at, "delivery", d.delivery_id, d.subject, *display_payload
    for event in data.events:
        value = T.parse_strict_json(event.payload_json)
        display_payload = "json", T.canonical(
            {"_relay_unparsed_payload": True} if value is T.NOT_JSON else value
        )
        stored_at = T.EPOCH + timedelta(microseconds=event.stored_at_ns // 1000)
        display_payload = (
            (None, None) if event.payload_json is None else display_payload
        )
        yield event.position, stored_at, "stored", None, event.subject, *display_payload
    for advisory in data.rows("advisories"):
        body = T.parse_json_object(advisory.body) or {}
        if T.string(body.get("type")) is not None:
            position = T.string(body.get("stream")), T.as_int64(body.get("stream_seq"))
            yield position, advisory.received_at, "advisory", None, body[
                "type"
            ], None, None


def failed_message_trace(data):
    by_position = T.groups(set(_get_trace_entries(data)), lambda entry: entry[0])
    for position in {dead_letter.position for dead_letter in data.letters} - {None}:
        for step, (_, occurred_at, source, *rest) in enumerate(
            sorted(by_position[position]), 1
        ):
            yield *position, step, source, occurred_at, *rest


def failed_message_history(data):
    return [(*step[:-2], None, None) for step in failed_message_trace(data)]


def flatten_fields(value, prefix=""):
    for name, child in value.items() if isinstance(value, dict) else ():
        if name and "." not in name:
            yield prefix + name, child
            yield from flatten_fields(child, f"{prefix}{name}.")


def payload_field_profile(data):
    deduplicated = [
        group[0] for group in T.groups(data.positioned, lambda d: d.position).values()
    ]
    for subject_prefix, deliveries in T.groups(
        deduplicated, lambda d: d.subject.split(".")[0]
    ).items():
        fields = [
            field
            for d in deliveries
            for field in flatten_fields(T.parse_strict_json(d.body))
        ]
        for path, occurrences in T.groups(fields, lambda field: field[0]).items():
            first_char_counts = Counter(
                json.dumps(value)[0] for _, value in occurrences
            )
            type_counts = [
                sum(first_char_counts[char] for char in chars)
                for chars in ('"', "-0123456789", "tf", "n", "{", "[")
            ]
            keys = [
                key
                for _, value in occurrences
                if (key := delivery.parse_field_key(value)[0])
            ]
            yield subject_prefix, path, len(deliveries), *type_counts, len(keys), len(
                set(keys)
            )
