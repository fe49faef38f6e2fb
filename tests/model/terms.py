"""Input tables as Python objects, plus helpers shared by all reference models."""

import base64
import hashlib
import hmac
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import ciphers

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOT_JSON = object()


class Dataset:
    """A directory of Parquet tables. Deliveries are in arrival order, and other tables are deduplicated."""

    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table, *key_columns):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        if not key_columns:
            return rows
        rows_by_key = {
            tuple(getattr(row, name) for name in key_columns): row for row in rows
        }
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    @cached_property
    def deliveries(self):
        return [Delivery(**vars(row)) for row in self.rows("deliveries", "delivery_id")]

    @cached_property
    def positioned(self):
        return [delivery for delivery in self.deliveries if delivery.position]

    @cached_property
    def events(self):
        events = self.rows("stored_events", "stream_name", "stream_sequence")
        for event in events:
            event.position = (event.stream_name, event.stream_sequence)
            event.mission = parse_json_object(event.mission_metadata_json) or {}
            event.order = (
                event.received_at_ns,
                event.stream_sequence,
                event.stream_name,
            )
        return events

    @cached_property
    def stored(self):
        return {event.position: event for event in self.events}

    @cached_property
    def letters(self):
        dead_letters = self.rows("dead_letters", "letter_id")
        for letter in dead_letters:
            document = parse_json_object(letter.document) or {}
            for name in (
                "subject",
                "stream",
                "idempotency_key",
                "error_type",
                "error",
                "payload_base64",
            ):
                setattr(letter, name, string(document.get(name)))
            sequence = as_int64(document.get("stream_sequence"))
            letter.position = (
                (letter.stream, sequence)
                if letter.stream and sequence is not None
                else None
            )
        return dead_letters

    @cached_property
    def keys(self):
        return {
            (row.key_id, row.algorithm): row.key_bytes for row in self.rows("key_ring")
        }

    @cached_property
    def rules(self):
        rules_by_set = defaultdict(list)
        for row in self.rows("subject_rules", "rule_id"):
            rules_by_set[row.rule_set].append(
                {"id": row.rule_id, "pattern": row.pattern, **json.loads(row.settings)}
            )
        return rules_by_set

    def matching(self, rule_set, subject):
        return [
            rule for rule in self.rules[rule_set] if matches(rule["pattern"], subject)
        ]

    def first_rule(self, rule_set, subject):
        return next(iter(self.matching(rule_set, subject)), {})


class Delivery(SimpleNamespace):
    """A delivery record with metadata parsed from its headers."""

    def __init__(self, **columns):
        super().__init__(**columns)
        self.cleaned = {}
        for entry in filter(None, self.headers or []):
            if (
                entry["value"] is not None
                and (name := (entry["name"] or "").strip())
                and not has_control(name)
            ):
                self.cleaned[name] = entry["value"]
        has_position = self.stream_name and self.stream_sequence is not None
        self.position = (
            (self.stream_name, self.stream_sequence) if has_position else None
        )
        self.message_id = next(
            filter(
                None, map(self.header, ("Bus-Msg-Id", "Bus-Message-Id", "message-id"))
            ),
            None,
        )
        size_header = self.trimmed("Bus-Msg-Size") or ""
        self.declared_size = (
            int(size_header) if re.fullmatch("[0-9]{1,18}", size_header) else None
        )
        self.omitted = not self.body and self.declared_size is not None
        self.original_size = (
            len(self.body) if self.declared_size is None else self.declared_size
        )
        self.redelivered = (
            self.num_delivered > 1 if (self.num_delivered or 0) >= 1 else None
        )
        self.priority, self.classification = self.trimmed(
            "Relay-Priority"
        ), self.trimmed("Relay-Classification")
        self.labels = items((self.header("Relay-Labels") or "").split(";"))
        self.mission = parse_json_object(self.header("Relay-Mission-Metadata"))
        self.header_time = parse_time(self.header("Bus-Time-Stamp"))
        self.malformed = (
            self.header("Bus-Time-Stamp") is not None and self.header_time is None
        )
        self.created = self.header_time or self.published_at

    def header(self, name):
        return next(
            (value for key, value in self.cleaned.items() if lower(key) == lower(name)),
            None,
        )

    def trimmed(self, name):
        return (self.header(name) or "").strip() or None

    @cached_property
    def bodiless_key(self):
        if self.position:
            return f"stream-sequence:{self.stream_name}:{self.stream_sequence}"
        return self.message_id and f"message-id:{self.message_id}"

    @cached_property
    def key(self):
        return self.bodiless_key or (
            None
            if self.omitted
            else f"payload-sha256:{self.subject}:{digest(self.body)}"
        )

    @cached_property
    def format(self):
        if parse_strict_json(self.body) is not NOT_JSON:
            return "json"
        return (
            "text"
            if self.body.decode(errors="ignore").encode() == self.body
            else "bytes"
        )

    @cached_property
    def payload(self):
        return (
            parse_strict_json(self.body)
            if self.format == "json"
            else wrap_payload(self.body, self.format)
        )

    @cached_property
    def event(self):
        metadata = {
            name: getattr(self, name)
            for name in ("subject", "message_id", "priority", "classification")
        }
        return SimpleNamespace(
            labels=";".join(self.labels) or None,
            created_at_ns=to_epoch_nanos(self.created),
            received_at_ns=to_epoch_nanos(self.received_at),
            payload_json=json.dumps(
                self.payload, sort_keys=True, separators=(",", ":")
            ),
            **metadata,
        )

    def signed_text(self, algorithm, key_id, fields):
        header = {
            "algorithm": algorithm,
            "key_id": key_id,
            "schema": "relay.message_authenticity.v1",
            "version": 1,
        }
        metadata = {field: getattr(self, field) for field in fields}
        return canonical(
            {**header, "metadata": metadata, "payload_sha256": digest(self.body)}
        )


def groups(rows, key_fn):
    """Group rows by key, preserving their order. Rows whose key is None are dropped."""
    grouped = defaultdict(list)
    for row in rows:
        if (key := key_fn(row)) is not None:
            grouped[key].append(row)
    return dict(grouped)


def fields(row, names):
    return tuple(getattr(row, name) for name in names.split())


def chunks(rows, size):
    return enumerate(rows[start : start + size] for start in range(0, len(rows), size))


def first_true(**conditions):
    return next((name for name, is_true in conditions.items() if is_true), None)


def lower(text):
    return text.encode().lower().decode()


def has_control(text):
    return any(ord(char) < 32 or ord(char) == 127 for char in text)


def items(strings):
    return list(dict.fromkeys(text.strip() for text in strings if text.strip()))


def to_bytes(value):
    return value.encode() if isinstance(value, str) else value


def size(value):
    return len(to_bytes(value))


def digest(value):
    return None if value is None else hashlib.sha256(to_bytes(value)).hexdigest()


def hmac_sha256(key, text):
    return hmac.digest(key, text.encode(), "sha256")


def encode_base64(content):
    return base64.b64encode(content).decode()


def decode_base64(text):
    is_base64 = (
        string(text) is not None
        and len(text) % 4 == 0
        and re.fullmatch("[A-Za-z0-9+/]*={0,2}", text)
    )
    return base64.b64decode(text) if is_base64 else None


def to_epoch_nanos(timestamp):
    return timestamp and (timestamp - EPOCH) // timedelta(microseconds=1) * 1000


def parse_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        text or "",
        re.A,
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        if 1970 <= timestamp.year <= 2200
        else None
    )


def canonical(value):
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_strict_json(document):
    def reject_duplicate_keys(pairs):
        if len({key for key, _ in pairs}) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def parse_int(digits):
        return int(digits) if math.isfinite(float(digits)) else math.inf

    try:
        value = json.loads(
            to_bytes(document or "").decode(),
            object_pairs_hook=reject_duplicate_keys,
            parse_int=parse_int,
        )
        canonical(value).encode()
    except ValueError:
        return NOT_JSON
    return value


def parse_json_object(document):
    return value if isinstance(value := parse_strict_json(document), dict) else None


def string(value):
    return value if isinstance(value, str) else None


def as_int64(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def is_number(value):
    return type(value) in (int, float)


def get_path(value, path):
    for key in path.split("."):
        value = value.get(key, NOT_JSON) if isinstance(value, dict) else NOT_JSON
    return value


def wrap_payload(body, fmt):
    metadata = {
        "payload_envelope_version": 1,
        "payload_format": fmt,
        "sha256": digest(body),
        "size_bytes": len(body),
    }
    encoding, content = (
        ("utf-8", body.decode()) if fmt == "text" else ("base64", encode_base64(body))
    )
    return {"_relay": {"payload_encoding": encoding, **metadata}, "payload": content}


def matches(pattern, subject):
    expected, tokens = pattern.split("."), subject.split(".")
    if expected[-1] == ">" and len(tokens) >= len(expected):
        expected, tokens = expected[:-1], tokens[: len(expected) - 1]
    return (
        ">" not in expected
        and len(expected) == len(tokens)
        and all(e in ("*", t) for e, t in zip(expected, tokens))
    )


def well_formed(pattern):
    tokens = pattern.split(".")
    is_literal = [
        token and not any(c.isspace() or c in "*>" for c in token) for token in tokens
    ]
    return ">" not in tokens[:-1] and all(
        literal or token in ("*", ">") for literal, token in zip(is_literal, tokens)
    )


def seal(plaintext, key_id, key, nonce=bytes(12)):
    """Build an AES-256-GCM envelope. Without a key, the ciphertext is a placeholder of the correct length."""
    ciphertext = (
        ciphers.gcm_encrypt(key, nonce, plaintext)
        if key
        else bytes(len(plaintext) + 16)
    )
    params = {
        "algorithm": "aes-256-gcm",
        "ciphertext_encoding": "base64",
        "nonce_size_bytes": 12,
        "tag_length": 16,
    }
    metadata = {
        "plaintext_sha256": digest(plaintext),
        "plaintext_size_bytes": len(plaintext),
        "key_id": key_id,
    }
    encoded = {"ciphertext": encode_base64(ciphertext), "nonce": encode_base64(nonce)}
    return {
        "_relay_encryption": {
            "schema": "relay.encrypted_payload.v1",
            "version": 1,
            **params,
            **metadata,
            **encoded,
        }
    }


def get_encryption_envelope(value):
    envelope = get_path(value, "_relay_encryption")
    if (
        not isinstance(envelope, dict)
        or envelope.get("schema") != "relay.encrypted_payload.v1"
    ):
        return None
    is_complete = all(
        isinstance(envelope.get(name), str)
        for name in ("algorithm", "key_id", "ciphertext")
    )
    return envelope if as_int64(envelope.get("version")) == 1 and is_complete else None


def unseal(envelope, keys):
    """Decrypt an envelope and return (status, plaintext). The plaintext is None on failure."""
    key = keys.get((envelope["key_id"], "aes-256-gcm"))
    nonce = decode_base64(envelope.get("nonce"))
    ciphertext = decode_base64(envelope["ciphertext"])
    if key is None or envelope["algorithm"] != "aes-256-gcm":
        return "algorithm_mismatch" if key else "unknown_key", None
    plaintext = (
        ciphers.gcm_decrypt(key, nonce, ciphertext)
        if nonce and len(nonce) == 12 and ciphertext
        else None
    )
    if plaintext is None:
        return "undecryptable", None
    error = first_true(
        size_mismatch=envelope.get("plaintext_size_bytes")
        not in (None, len(plaintext)),
        digest_mismatch=envelope.get("plaintext_sha256")
        not in (None, digest(plaintext)),
    )
    return (error, None) if error else ("ok", plaintext)


def decrypts_to(plaintext, key_id, keys):
    """Return a predicate that checks a serialized envelope encrypts `plaintext` under `key_id`, with any nonce."""

    def check(text):
        nonce = decode_base64(get_encryption_envelope(parse_strict_json(text))["nonce"])
        return text == canonical(
            seal(plaintext, key_id, keys[key_id, "aes-256-gcm"], nonce)
        )

    return check
