"""Reference models for the jobs that write deliveries to sinks."""

import json
import re
import unicodedata
from collections import Counter
from datetime import UTC, datetime

from tests.model import messages
from tests.model import terms as T


def first_failed_stage(data, d):
    rule = data.first_rule("authenticity", d.subject)
    body = messages.get_stored_body(data, d)
    return T.first_true(
        normalize=d.trimmed("Relay-Mission-Metadata") and d.mission is None,
        authenticity=not rule or messages.get_signature_error(data, d, rule),
        size=len(body) > 1_048_576 or len(d.cleaned) > 128,
        policy=messages.policy_violations(data, d, body),
        custody=not messages.parse_previous_hash(d)[1],
        write=not d.position,
    )


def guarded_stream_to_table(data):
    results = [(d, first_failed_stage(data, d)) for d in data.deliveries]
    latest_valid = {d.position: d for d, stage in results if not stage}
    for d, stage in results:
        outcome = T.first_true(
            dead_letter=stage, stored=latest_valid.get(d.position) is d, superseded=True
        )
        yield d.delivery_id, outcome, stage, (
            messages.get_encryption_key_id(data, d.subject)
            if outcome == "stored"
            else None
        )


def admission_by_batch(data):
    stages = ("normalize", "authenticity", "size", "policy", "custody", "write")
    for batch_id, batch in T.groups(data.deliveries, lambda d: d.batch_id).items():
        remaining, rejected_counts, valid_rejected_count = (
            [first_failed_stage(data, d) for d in batch],
            [],
            0,
        )
        for stage in stages:
            fails_batch = stage in remaining and stage in (
                "normalize",
                "custody",
                "write",
            )
            rejected_counts.append(
                len(remaining) if fails_batch else remaining.count(stage)
            )
            valid_rejected_count += rejected_counts[-1] - remaining.count(stage)
            remaining = (
                [] if fails_batch else [other for other in remaining if other != stage]
            )
        yield batch_id, len(batch), *rejected_counts, len(
            remaining
        ), valid_rejected_count


def guarded_stream_to_sink(data):
    dead_letter_counts = Counter()
    resolved = zip(
        data.deliveries,
        messages.metadata_subject_defaults(data),
        messages.mission_metadata_validate(data),
    )
    for original, (_, *defaults, _), (_, status, mission) in resolved:
        d = T.Delivery(**vars(original))
        rule, body = data.first_rule(
            "authenticity", d.subject
        ), messages.get_stored_body(data, d)
        d.priority, d.classification, d.labels, d.mission = (
            *defaults,
            T.parse_json_object(mission),
        )
        signature_error = (
            messages.get_signature_error(data, original, rule)
            if rule
            else "subject_not_covered_by_authenticity_policy"
        )
        has_invalid_labels = d.trimmed(
            "Relay-Security-Labels"
        ) and not messages.resolve_profile(d)
        errors = [
            (
                "normalize",
                status not in ("none", "default", "valid")
                and f"mission_metadata_{status}",
            ),
            ("normalize", has_invalid_labels and "security_labels_invalid"),
            ("authenticity", signature_error),
            (
                "size",
                T.first_true(
                    payload_too_large=len(body) > 2**20,
                    header_count_too_large=len(d.cleaned) > 128,
                ),
            ),
            *(
                ("policy", violation)
                for violation in messages.policy_violations(data, d, body)
            ),
            (
                "custody",
                not messages.parse_previous_hash(d)[1] and "previous_hash_malformed",
            ),
            (
                "lanes",
                d.priority
                and (len(d.priority) > 64 or T.has_control(d.priority))
                and "priority_rejected",
            ),
            (
                "write",
                T.first_true(
                    key_missing=not d.key, key_too_long=not fits_object_store(d)
                ),
            ),
        ]
        dead_letter_counts.update([error for error in errors if error[1]][:1])
    return [(*error, count) for error, count in dead_letter_counts.items()]


def _get_position_histories(data):
    """Return each stream position with its stored event (or None) and its deliveries."""
    delivered = T.groups(data.deliveries, lambda d: d.position)
    return [
        (position, data.stored.get(position), delivered.get(position, []))
        for position in {*data.stored, *delivered}
    ]


def stream_merge_into_table(data):
    columns = "subject message_id priority classification labels created_at_ns received_at_ns payload_json"
    for position, stored, group in _get_position_histories(data):
        action = T.first_true(untouched=not group, updated=stored, inserted=True)
        yield *position, action, *T.fields(
            group[-1].event if group else stored, columns
        )


def table_insert_ignore(data):
    for position, stored, group in _get_position_histories(data):
        row = T.fields(
            stored or group[0].event, "subject message_id priority received_at_ns"
        )
        yield *position, *row, None if stored else group[0].delivery_id, len(group) - (
            not stored
        )


def staged_merge_selected_columns(data):
    for position, stored, group in _get_position_histories(data):
        insert_only = T.fields(
            stored or group[0].event, "subject message_id received_at_ns"
        )
        updated = T.fields(
            group[-1].event if group else stored, "priority classification labels"
        )
        yield *position, *insert_only, *updated, len(group) - (not stored)


def strict_insert_by_batch(data):
    existing_positions = set(data.stored)
    for batch_id, batch in sorted(
        T.groups(data.deliveries, lambda d: d.batch_id).items()
    ):
        positions = [d.position for d in batch if d.position]
        conflicts = len(existing_positions.intersection(positions))
        failed = conflicts or len(set(positions)) < len(positions)
        existing_positions.update(() if failed else positions)
        yield batch_id, len(positions), conflicts, "failed" if failed else "committed"


def stream_append_through_outage(data):
    for stream, group in T.groups(data.positioned, lambda d: d.stream_name).items():
        sequences = {d.stream_sequence for d in group}
        yield stream, len(group), len(sequences), min(sequences), max(sequences), sum(
            len(d.event.payload_json) for d in group
        )


def parse_field_key(value):
    """Convert a payload field to a key, returning (key, None) or (None, rejection reason)."""
    reason = T.first_true(
        missing=value is T.NOT_JSON,
        null_value=value is None,
        not_scalar=isinstance(value, dict | list),
        empty=isinstance(value, str) and not value.strip(),
    )
    return None if reason else str(value).strip(), reason


def resolve_table_and_key(data, d):
    rule = data.first_rule("table_route", d.subject) or {
        "table": "events",
        "strategy": "stream_sequence",
    }
    if rule["strategy"] == "payload_field":
        key = parse_field_key(T.get_path(d.payload, rule["payload_field"]))[0]
    else:
        key = (
            d.message_id
            if rule["strategy"] == "message_id"
            else d.position and "{}:{}".format(*d.position)
        )
    return rule["table"], key


def subject_routed_tables(data):
    for (table, key), group in T.groups(
        data.deliveries, lambda d: resolve_table_and_key(data, d)
    ).items():
        if key:
            yield table, key, group[-1].delivery_id, group[-1].subject, len(group)


def backlog_drain_ledger(data):
    limit = -(-len(data.deliveries) // 8)
    loads = []
    stored_keys = set()
    for _, batch in sorted(T.groups(data.deliveries, lambda d: d.batch_id).items()):
        if not loads or len(loads[-1]) + len(batch) > limit:
            loads.append([])
        loads[-1] += batch
    for load_number, load in enumerate(loads, 1):
        for table, rows in T.groups(
            [resolve_table_and_key(data, d) for d in load], lambda row: row[0]
        ).items():
            keyed = [row for row in rows if row[1]]
            new_keys = set(keyed) - stored_keys
            stored_keys |= new_keys
            yield load_number, table, load[-1].batch_id, len(new_keys), len(
                keyed
            ) - len(new_keys), len(rows) - len(keyed)


def business_key_upsert(data):
    orders = [d for d in data.deliveries if T.matches("orders.>", d.subject)]
    keyed = [(d, *parse_field_key(T.get_path(d.payload, "order.id"))) for d in orders]
    latest_by_key = {key: d for d, key, _ in keyed}
    for d, key, reason in keyed:
        yield d.delivery_id, key, T.first_true(
            rejected=reason, current=latest_by_key[key] is d, superseded=True
        ), reason


def retained(deliveries):
    """Return the first delivery for each position, grouped by stream and sorted by sequence."""
    deduplicated = [
        group[0]
        for _, group in sorted(T.groups(deliveries, lambda d: d.position).items())
    ]
    return T.groups(deduplicated, lambda d: d.stream_name)


def durable_replay_backfill(data):
    start = datetime(2026, 3, 2, 9, tzinfo=UTC)
    end = datetime(2026, 3, 4, 15, tzinfo=UTC)
    for stream, group in retained(data.deliveries).items():
        in_window = [
            d for d in group if d.published_at and start <= d.published_at < end
        ]
        patterns = ("orders.>", "payments.>", "sensor.*.track.*")
        selected = [
            d.stream_sequence
            for d in in_window
            if any(T.matches(pattern, d.subject) for pattern in patterns)
        ]
        existing_count = sum((stream, sequence) in data.stored for sequence in selected)
        sequence_range = min(selected, default=None), max(selected, default=None)
        yield stream, len(group), len(selected), len(
            selected
        ) - existing_count, existing_count, *sequence_range


def consumer_start_read(data):
    for group in retained(data.deliveries).values():
        by_is_new = T.groups(
            group,
            lambda d: (d.published_at or T.EPOCH) >= datetime(2026, 3, 4, tzinfo=UTC),
        )
        for d in [
            *by_is_new.get(True, ()),
            *{d.subject: d for d in by_is_new.get(False, ())}.values(),
        ]:
            yield *d.position, d.delivery_id, d.subject, d.published_at, len(d.body)


def headers_only_capture(data):
    for key, (d, *_) in T.groups(data.deliveries, lambda d: d.bodiless_key).items():
        size = d.declared_size if d.omitted else len(d.body)
        yield key, *T.fields(
            d, "delivery_id subject priority classification"
        ), size, "headers_only"


def dead_letter_publish(data):
    for d in data.deliveries:
        if error := T.first_true(
            SerializationError=d.format != "json", ValidationError=not d.position
        ):
            identity = *T.fields(d, "subject message_id labels key"), (
                None if d.key else "payload_omitted"
            )
            payload = (
                (None, "headers_only") if d.omitted else (T.encode_base64(d.body), None)
            )
            yield d.delivery_id, error, *identity, d.redelivered, d.original_size, *payload


def sanitize_path_component(text, fallback):
    cleaned = (
        re.sub("[^A-Za-z0-9._-]+", "_", text).strip("._-")
        or f"{fallback}-{T.digest(text)[:16]}"
    )
    return cleaned if len(cleaned) <= 120 else f"{cleaned[:80]}-{T.digest(text)[:32]}"


def file_archive_by_position(data):
    def build_path(d):
        return f"{sanitize_path_component(d.subject, 'subject')}/{sanitize_path_component(d.stream_name, 'stream')}-{d.stream_sequence:020d}.json.gz"

    for path, (d, *duplicates) in T.groups(data.positioned, build_path).items():
        yield path, d.delivery_id, d.format, T.digest(d.body), len(d.body), len(
            duplicates
        )


def file_archive_by_content(data):
    def build_path(d):
        return "{0}/{0}-{1}.json".format(
            sanitize_path_component(d.subject, "subject"), T.digest(d.body)
        )

    for path, (*overwritten, d) in T.groups(data.deliveries, build_path).items():
        yield path, d.delivery_id, d.subject, d.message_id, len(d.body), len(
            overwritten
        )


def object_stem(d):
    name = "".join(
        c if unicodedata.category(c)[0] in "LN" or c in "._-" else "_" for c in d.key
    )
    return f"events/idempotency-key/{name.strip('._-')}"


def fits_object_store(d):
    return d.key and T.size(f"{object_stem(d)}.metadata.json") <= 1024


def object_store_with_sidecars(data):
    for stem, (d, *duplicates) in T.groups(
        filter(fits_object_store, data.deliveries), object_stem
    ).items():
        metadata = T.digest(d.message_id), d.format, T.digest(d.body)
        yield f"{stem}.json", f"{stem}.metadata.json", d.delivery_id, *metadata, len(
            duplicates
        )


def key_value_read_model(data):
    entries = []
    for d in data.deliveries:
        fields = {
            name: getattr(d, name)
            for name in "classification payload priority stream_sequence subject".split()
        }
        key = f"events:message-id:{d.message_id}"
        value = {"labels_list": d.labels, "stream": d.stream_name, **fields}
        if (
            d.message_id
            and T.size(key) <= 512
            and T.size(T.canonical(value)) <= 1_048_576
        ):
            entries.append((key, d.delivery_id, T.canonical(value)))
    return [
        (*group[-1], len(group))
        for group in T.groups(entries, lambda entry: entry[0]).values()
    ]


def http_request_outbox(data):
    for d in data.deliveries:
        body = T.canonical(d.payload)
        status = T.first_true(
            too_large=T.size(body) > 1_048_576, no_key=not d.key, ready=True
        )
        yield d.delivery_id, d.key, status, T.size(body), (
            body if status == "ready" else None
        )


def stream_push_requests(data):
    for batch_id, batch in T.groups(data.deliveries, lambda d: d.batch_id).items():
        for request_number, request in T.chunks(batch, 100):
            seen_keys, total_bytes, error = set(), 0, None
            for d in request:
                value = {
                    "labels_list": d.labels,
                    "payload": d.payload,
                    "record_key": d.key,
                    "subject": d.subject,
                }
                size = T.size(T.canonical({"value": value}))
                total_bytes += size
                error = error or T.first_true(
                    no_key=not d.key,
                    duplicate_key=d.key in seen_keys,
                    record_too_large=size > 262_144,
                    request_too_large=total_bytes > 4_194_304,
                )
                seen_keys.add(d.key)
            yield batch_id, request_number, len(request), request[
                0
            ].delivery_id, error or "ready", (None if error else total_bytes)


def object_create_requests(data):
    for key, (d, *_) in T.groups(data.deliveries, lambda d: d.key).items():
        title = f"relay event {key}"
        title = title if len(title) <= 240 else f"{title[:223]}-{T.digest(key)[:16]}"
        values = {"external_id": key, "subject": d.subject, "payload": d.payload}
        values |= {
            name: getattr(d, name)
            for name in ("priority", "classification", "labels")
            if getattr(d, name)
        }
        properties = [
            {"propertyType": name, "value": value} for name, value in values.items()
        ]
        request = T.canonical(
            {"properties": properties, "title": title, "validationMode": "STRICT"}
        )
        yield key, d.delivery_id, title, T.size(request), (
            request if T.size(request) <= 262_144 else None
        )


def _expand_route_targets(data):
    """Return (delivery, route, target) for every target of each delivery's first matching route."""
    routed = [
        (d, route)
        for d in data.deliveries
        for route in messages.get_matching_routes(data, d)[:1]
    ]
    return [(d, route, target) for d, route in routed for target in route["targets"]]


def fanout_delivery(data):
    records = {}
    for d, route, target in _expand_route_targets(data):
        if d.key:
            records.setdefault(
                (target["sink"], d.key),
                (d.delivery_id, route["name"], target["required"]),
            )
    return [sink_and_key + values for sink_and_key, values in records.items()]


def fanout_with_failing_sink(data):
    writes_by_batch = T.groups(
        _expand_route_targets(data), lambda write: write[0].batch_id
    )
    for batch_id, batch in T.groups(data.deliveries, lambda d: d.batch_id).items():
        writes = writes_by_batch.get(batch_id, [])
        routed_count = len({d.delivery_id for d, _, _ in writes})
        required = {target["sink"] for _, _, target in writes if target["required"]}
        optional = {target["sink"] for _, _, target in writes} - required
        failing = {"read_model"}
        sink_counts = map(
            len,
            (
                required - failing,
                required & failing,
                optional - failing,
                optional & failing,
            ),
        )
        yield batch_id, routed_count, len(
            batch
        ) - routed_count, *sink_counts, not required & failing


def spool_write_sealed(data):
    ranks = dict(
        flash=0,
        immediate=1,
        urgent=2,
        high=3,
        routine=5,
        normal=5,
        medium=5,
        low=7,
        deferred=9,
    )
    for key, (d, *_) in T.groups(data.deliveries, lambda d: d.key).items():
        rank = ranks.get(T.lower(d.priority or ""), 6)
        yield f"{T.digest(key)}.spool.json", key, d.delivery_id, d.subject, T.digest(
            d.body
        ), d.omitted, rank


def spool_capacity_admission(data):
    for consumer, deliveries in T.groups(
        data.deliveries, lambda d: d.consumer or ""
    ).items():
        seen_keys, record_count, total_bytes, status = set(), 0, 0, "admitted"
        for batch_id, batch in sorted(
            T.groups(deliveries, lambda d: d.batch_id).items()
        ):
            new_sizes = {
                d.key: len(d.body)
                for d in reversed(batch)
                if d.key and d.key not in seen_keys
            }
            seen_keys.update(new_sizes)
            has_capacity = (
                record_count + len(new_sizes) <= 400
                and total_bytes + sum(new_sizes.values()) <= 1_048_576
            )
            status = T.first_true(
                waiting=status != "admitted", admitted=has_capacity, refused=True
            )
            if status == "admitted":
                record_count = record_count + len(new_sizes)
                total_bytes = total_bytes + sum(new_sizes.values())
            yield consumer, batch_id, len(new_sizes), sum(
                new_sizes.values()
            ), status, record_count, total_bytes


def stream_duplicate_window(data):
    for stream, group in retained(data.deliveries).items():
        last_accepted = {}
        for d in sorted(
            group, key=lambda d: (d.published_at or T.EPOCH, d.stream_sequence)
        ):
            original = last_accepted.get(d.message_id) if d.published_at else None
            if (
                original
                and (d.published_at - original.published_at).total_seconds() < 120
            ):
                yield stream, d.stream_sequence, d.message_id, False, original.stream_sequence
                continue
            if d.message_id and d.published_at:
                last_accepted[d.message_id] = d
            yield stream, d.stream_sequence, d.message_id, True, None


def connector_certification(data):
    def get_group_key(d):
        envelope = T.get_encryption_envelope(T.parse_strict_json(d.body))
        return (
            d.stream_name or "",
            T.first_true(empty=not d.body, sealed=envelope) or d.format,
        )

    first_delivery_ids = {
        group[0].delivery_id
        for group in T.groups(data.deliveries, lambda d: d.key).values()
    }
    for group_key, deliveries in T.groups(data.deliveries, get_group_key).items():
        deduplicated = [d for d in deliveries if d.delivery_id in first_delivery_ids]
        sizes = [
            (
                T.size(T.canonical(d.payload)),
                len(d.cleaned),
                len(d.labels),
                d.mission is not None,
            )
            for d in deduplicated
        ]
        totals = map(sum, zip((0, 0, 0, 0), *sizes))
        yield *group_key, len(deliveries), sum(d.key is None for d in deliveries), len(
            deduplicated
        ), *totals, True


def connector_cutover(data):
    live_positions = {d.position for d in data.deliveries if d.position}
    all_positions = live_positions | set(data.stored)
    for stream in {name for name, _ in all_positions}:
        sequences = [sequence for name, sequence in all_positions if name == stream]
        delivered_count = sum(
            (stream, sequence) in live_positions for sequence in sequences
        )
        yield stream, min(sequences), max(sequences), delivered_count, len(
            sequences
        ) - delivered_count, 0


def stream_distinct_messages(data):
    def serialize_headers(d):
        return json.dumps(
            d.cleaned, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )

    return {
        (d.key, d.subject, T.digest(serialize_headers(d)), T.digest(d.body))
        for d in data.deliveries
        if d.key
    }
