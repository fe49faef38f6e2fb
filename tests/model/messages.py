"""Reference models for the per-delivery validation and transformation jobs."""

import re

from tests.model import ciphers
from tests.model import terms as T

METADATA_FIELDS = "subject message_id priority classification labels".split()
SECRET_KEYWORDS = "password passwd pwd token secret private_key credential api_key key_material".split()
TEXT_FIELDS = (
    "priority classification owner originator policy_id retention_category".split()
)
LIST_FIELDS = "labels releasability handling_caveats".split()


def envelope_normalize(data):
    for d in data.deliveries:
        malformed = d.header("Bus-Msg-Size") is not None and d.declared_size is None
        state = T.fields(d, "message_id redelivered omitted original_size")
        yield d.delivery_id, T.canonical(d.cleaned), *state, malformed, d.key


def get_subject_default(data, delivery, member):
    return next(
        (
            rule[member]
            for rule in data.matching("defaults", delivery.subject)
            if member in rule
        ),
        None,
    )


def metadata_subject_defaults(data):
    for d in data.deliveries:
        priority, classification, labels = (
            (
                get_subject_default(data, d, name)
                if d.header(f"Relay-{name}") is None
                else getattr(d, name)
            )
            for name in ("priority", "classification", "labels")
        )
        yield d.delivery_id, priority, classification, labels or [], ";".join(
            labels or []
        ) or None


def has_invalid_content(value, depth=0):
    if depth > 8:
        return True
    if isinstance(value, dict):
        invalid_key = any(
            not re.fullmatch("[A-Za-z][A-Za-z0-9_.:-]{0,127}", key) for key in value
        )
        secret_key = any(
            keyword in T.lower(key) for key in value for keyword in SECRET_KEYWORDS
        )
        return (
            len(value) > 128
            or invalid_key
            or secret_key
            or any(has_invalid_content(v, depth + 1) for v in value.values())
        )
    if isinstance(value, list):
        return len(value) > 256 or any(
            has_invalid_content(item, depth + 1) for item in value
        )
    if isinstance(value, str):
        return len(value) > 4096 or T.has_control(value)
    return type(value) is int and abs(value) > 9007199254740991


def mission_metadata_validate(data):
    for d in data.deliveries:
        raw_header = d.header("Relay-Mission-Metadata")
        value = d.mission
        if raw_header is None:
            value = get_subject_default(data, d, "mission_metadata")
            status = "none" if value is None else "default"
        else:
            status = T.first_true(
                none=not raw_header.strip(),
                too_large=T.size(raw_header) > 8192,
                not_object=value is None,
                bad_content=has_invalid_content(value),
                bad_profile=(value or {}).get("profile")
                not in ("event-context", "standing-order"),
                valid=True,
            )
        yield d.delivery_id, status, (
            T.canonical(value) if status in ("valid", "default") else None
        )


def resolve_profile(delivery):
    raw_profile = T.parse_json_object(delivery.header("Relay-Security-Labels"))
    if raw_profile is None or set(raw_profile) - {
        "profile",
        "extensions",
        *TEXT_FIELDS,
        *LIST_FIELDS,
    }:
        return None
    if (
        raw_profile.get("profile", "relay.security-label.v1")
        != "relay.security-label.v1"
    ):
        return None
    raw_profile = {
        name: getattr(delivery, name)
        for name in ("priority", "classification", "labels")
    } | raw_profile
    texts = {
        name: "" if raw_profile.get(name) is None else raw_profile[name]
        for name in TEXT_FIELDS
    }
    lists = {
        name: [] if raw_profile.get(name) is None else raw_profile[name]
        for name in LIST_FIELDS
    }
    lists = {
        name: value.split(";") if isinstance(value, str) else value
        for name, value in lists.items()
    }
    if not (
        isinstance(raw_profile.get("extensions"), dict | None)
        and all(isinstance(value, str) for value in texts.values())
        and all(isinstance(value, list) for value in lists.values())
        and all(
            isinstance(item, str) and ";" not in item
            for value in lists.values()
            for item in value
        )
    ):
        return None
    texts = {name: value.strip() or None for name, value in texts.items()}
    lists = {name: T.items(value) for name, value in lists.items()}
    is_allowed = (
        all(
            len(text) <= 512 and not T.has_control(text)
            for text in sum(lists.values(), [*texts.values()])
            if text
        )
        and all(len(value) <= 128 for value in lists.values())
        and texts["classification"]
        in (None, "PUBLIC", "INTERNAL", "RESTRICTED", "SECRET")
        and set(lists["releasability"]) <= {"GROUP-A", "GROUP-B", "GROUP-C"}
    )
    return texts | lists if is_allowed else None


def security_label_resolve(data):
    for d in data.deliveries:
        if d.trimmed("Relay-Security-Labels"):
            profile = resolve_profile(d) or {}
            output_fields = (
                "priority",
                "classification",
                *LIST_FIELDS,
                "owner",
                "retention_category",
            )
            yield d.delivery_id, bool(profile), *map(profile.get, output_fields)


def standard_metadata_document(data):
    for d in data.deliveries:
        reserved = [
            name
            for name in d.cleaned
            if re.fullmatch("bus-.*|traceparent|accept-encoding", T.lower(name))
        ]
        source = T.first_true(header=d.header_time, broker=d.published_at, missing=True)
        age = d.created and (d.received_at - d.created).total_seconds()
        age_and_skew = (max(age, 0.0), max(-age, 0.0)) if d.created else (None, None)
        published = d.published_at and d.published_at.isoformat()
        yield d.delivery_id, sorted(reserved), T.to_epoch_nanos(
            d.created
        ), source, d.malformed, published, *age_and_skew


def payload_normalize(data):
    for d in data.deliveries:
        yield d.delivery_id, d.format, d.format != "json", T.digest(d.body), len(
            d.body
        ), T.canonical(d.payload)


def get_signature_error(data, delivery, rule):
    if not rule.get("enabled"):
        return None
    algorithm, key_id, signature = (
        delivery.trimmed(f"Relay-Auth-{p}")
        for p in ("Algorithm", "Key-Id", "Signature")
    )
    key = data.keys[rule["key_id"], rule["algorithm"]]
    signature_bytes = T.decode_base64(signature)
    text = delivery.signed_text(
        rule["algorithm"], rule["key_id"], rule.get("signed_fields", ())
    )
    if rule["algorithm"] == "ed25519":
        is_valid = signature_bytes and ciphers.ed25519_verify(
            key, text.encode(), signature_bytes
        )
    else:
        is_valid = signature_bytes == T.hmac_sha256(key, text)
    return T.first_true(
        algorithm_header_missing=not algorithm,
        algorithm_mismatch=T.lower(algorithm or "").replace("_", "-")
        != rule["algorithm"],
        key_id_header_missing=not key_id,
        key_id_mismatch=key_id != rule["key_id"],
        signature_header_missing=not signature,
        signature_invalid=not is_valid,
    )


def authenticity_gate(data):
    for d in data.deliveries:
        rule = data.first_rule("authenticity", d.subject)
        reason = (
            get_signature_error(data, d, rule)
            if rule
            else "subject_not_covered_by_authenticity_policy"
        )
        yield d.delivery_id, rule.get("id"), reason is None, reason


def public_key_authenticity_gate(data):
    for d in data.deliveries:
        rule = data.first_rule("public_key", d.subject)
        reason = get_signature_error(data, d, rule)
        yield d.delivery_id, rule.get("id"), reason is None, reason


def sign_outbound_messages(data):
    for d in data.deliveries:
        text = d.signed_text("hmac-sha256", "sign-outbound", METADATA_FIELDS)
        yield d.delivery_id, text, T.encode_base64(
            T.hmac_sha256(data.keys["sign-outbound", "hmac-sha256"], text)
        )


def policy_violations(data, d, body):
    violations = []
    rules = data.matching("policy", d.subject)
    for rule in rules:
        keys = set(d.mission or ())
        checks = {
            "priority_required": rule.get("require_priority") and not d.priority,
            "classification_required": rule.get("require_classification")
            and not d.classification,
            "required_label_missing": set(rule.get("required_labels", ()))
            - set(d.labels),
            "mission_metadata_required": rule.get("require_mission_metadata")
            and d.mission is None,
            "encrypted_payload_required": rule.get("require_encrypted_payload")
            and not T.get_encryption_envelope(T.parse_strict_json(body)),
            "payload_too_large": len(body) > rule.get("max_payload_bytes", len(body)),
            "mission_metadata_key_not_allowed": keys
            - set(rule.get("allowed_mission_metadata_keys", keys)),
        }
        violations += [
            f"{rule['id']}:{reason}" for reason, violated in checks.items() if violated
        ]
    return violations if rules else ["subject_not_covered_by_policy"]


def policy_gate(data):
    for d in data.deliveries:
        violations = policy_violations(data, d, d.body)
        yield d.delivery_id, not violations, violations


def size_gate(data):
    for batch in T.groups(data.deliveries, lambda d: d.batch_id).values():
        for d in batch:
            names, values, labels = (
                list(map(T.size, texts))
                for texts in (d.cleaned, d.cleaned.values(), d.labels)
            )
            size_checks = {
                "payload": (len(d.body), 1_048_576),
                "header_count": (len(names), 128),
                "header_name": (max(names, default=0), 256),
                "header_value": (max(values, default=0), 8_192),
                "headers": (sum(names + values), 65_536),
                "label_count": (len(labels), 64),
                "label": (max(labels, default=0), 128),
                "labels": (sum(labels), 4_096),
                "mission_metadata": (T.size(T.canonical(d.mission)), 8_192),
                "batch_message_count": (len(batch), 100),
            }
            for name, (actual, limit) in size_checks.items():
                if actual > limit:
                    yield d.delivery_id, f"{name}_too_large", actual, limit


def get_encryption_key_id(data, subject):
    rule = data.first_rule("encryption", subject)
    return rule["key_id"] if rule.get("enabled") else None


def get_stored_body(data, delivery):
    key_id = get_encryption_key_id(data, delivery.subject)
    return (
        T.canonical(T.seal(delivery.body, key_id, None)).encode()
        if key_id
        else delivery.body
    )


def payload_encrypt(data):
    for d in data.deliveries:
        key_id = get_encryption_key_id(data, d.subject)
        decryption_check = key_id and T.decrypts_to(d.body, key_id, data.keys)
        yield d.delivery_id, key_id, T.digest(d.body), len(
            get_stored_body(data, d)
        ), decryption_check


def parse_previous_hash(delivery):
    """Return the lowercased previous custody hash and whether it is valid. A missing hash is valid."""
    previous_hash = T.lower(delivery.trimmed("Relay-Previous-Custody-Hash") or "")
    return previous_hash or None, len(previous_hash) in (0, 64, 128) and set(
        previous_hash
    ) <= set("0123456789abcdef")


def serialize_custody_record(message, **evidence):
    identity = {
        name: getattr(message, name)
        for name in ("message_id", "stream_sequence", "subject")
    }
    version = {"schema": "relay.custody.v1", "schema_version": 1}
    return T.canonical(
        {"stream": message.stream_name, **identity, **version, **evidence}
    )


def custody_evidence(data):
    for d in data.deliveries:
        previous_hash, accepted = parse_previous_hash(d)
        metadata = {name: getattr(d, name) for name in METADATA_FIELDS}
        metadata |= {
            "headers": d.cleaned,
            "received_at_epoch_ns": T.to_epoch_nanos(d.received_at),
        }
        hashes = {
            "payload_hash": T.digest(T.canonical(d.payload)),
            "metadata_hash": T.digest(T.canonical(metadata)),
            "previous_record_hash": previous_hash,
        }
        record_hash = T.digest(
            serialize_custody_record(d, algorithm="sha256", key_id=None, **hashes)
        )
        yield d.delivery_id, accepted, *(
            (*hashes.values(), record_hash) if accepted else [None] * 4
        )


def get_matching_routes(data, d):
    labels = set(d.labels)
    return [
        route
        for route in data.matching("route", d.subject)
        if d.priority in route.get("priority", [d.priority])
        and d.classification in route.get("classification", [d.classification])
        and labels >= set(route.get("labels_all", ()))
        and ("labels_any" not in route or labels & set(route["labels_any"]))
        and not labels & set(route.get("labels_none", ()))
        and all(
            d.header(condition["name"]) in condition["values"]
            for condition in route.get("headers", ())
        )
    ]


def get_distinct_targets(routes):
    by_sink = T.groups(
        (target for route in routes for target in route["targets"]),
        lambda target: target["sink"],
    )
    return [targets[0] for targets in by_sink.values()]


def route_all_matches(data):
    for d in data.deliveries:
        routes = get_matching_routes(data, d)
        targets = get_distinct_targets(routes) or [
            {"sink": "catch_all", "required": True}
        ]
        sinks = [t["sink"] for t in targets], [
            t["sink"] for t in targets if t["required"]
        ]
        yield d.delivery_id, "matched" if routes else "default_route", [
            route["name"] for route in routes
        ], *sinks


def fanout_batch_targets(data):
    routed = [
        (d, target)
        for d in data.deliveries
        for target in get_distinct_targets(get_matching_routes(data, d))
    ]
    for (batch_id, sink), group in T.groups(
        routed, lambda pair: (pair[0].batch_id, pair[1]["sink"])
    ).items():
        required = any(target["required"] for _, target in group)
        waits = (
            None if required else max(t[name] for _, t in group)
            for name in ("minimum_wait_ms", "timeout_ms")
        )
        yield batch_id, sink, len(group), [
            d.delivery_id for d, _ in group
        ], required, *waits


def priority_lane_order(data):
    for batch_id, batch in T.groups(data.deliveries, lambda d: d.batch_id).items():
        queues = {"urgent": [], "routine": []}
        position = 0
        for d in batch:
            priority = T.lower(d.priority or "")
            if len(priority) > 64 or T.has_control(priority):
                yield d.delivery_id, batch_id, "rejected", False, None
            else:
                defaulted = priority not in ("urgent", "immediate", "normal", "routine")
                queues[
                    "urgent" if priority in ("urgent", "immediate") else "routine"
                ].append((d, defaulted))
        while any(queues.values()):
            for lane in ("urgent", "urgent", "routine"):
                if queues[lane]:
                    (d, defaulted), position = queues[lane].pop(0), position + 1
                    yield d.delivery_id, batch_id, lane, defaulted, position
