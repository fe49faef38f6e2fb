"""Reference models for the jobs that audit stored events, spools and packages."""

import hashlib
import re
from collections import Counter
from itertools import groupby

from tests.model import delivery, messages
from tests.model import terms as T

ROLES = ("payload", "metadata", "evidence")


def _group_spool_files_by_node(data):
    files = data.rows("spool_files", "node", "file_name")
    for file in files:
        file.wrapper, file.committed = T.parse_json_object(
            file.content
        ) or {}, file.file_name.endswith(".spool.json")
        rank = T.as_int64(file.wrapper.get("priority_rank"))
        file.rank, file.time = 999 if rank is None else rank, T.as_int64(
            file.wrapper.get("spooled_at_epoch_ns")
        ) or 0
    return T.groups(files, lambda file: file.node)


def read_spool_file(wrapper, keys):
    """Return a spool file's idempotency key, subject and body digest, or None if it is unreadable."""

    def has_v1_schema(value, schema):
        return (
            isinstance(value, dict)
            and value.get("schema") == schema
            and T.as_int64(value.get("schema_version")) == 1
        )

    record = wrapper.get("record") if wrapper.get("encrypted") is False else None
    if wrapper.get("encrypted") is True and (
        envelope := T.get_encryption_envelope(wrapper.get("encrypted_record"))
    ):
        record = T.parse_strict_json(T.unseal(envelope, keys)[1])
    if not has_v1_schema(wrapper, "relay.spool.wrapper.v1") or not has_v1_schema(
        record, "relay.spool.record.v1"
    ):
        return None
    key = T.string(record.get("idempotency_key"))
    subject = T.string(T.get_path(record, "envelope.subject"))
    body = T.decode_base64(T.get_path(record, "envelope.data_b64"))
    has_headers = isinstance(T.get_path(record, "envelope.headers"), dict)
    return (
        (key, subject, T.digest(body))
        if key is not None and subject and has_headers and body is not None
        else None
    )


def spool_replay_by_priority(data):
    for node, files in _group_spool_files_by_node(data).items():
        status = "replayed"
        committed = sorted(
            (file for file in files if file.committed),
            key=lambda f: (f.rank, f.time, f.file_name),
        )
        for row_number, file in enumerate(committed, 1):
            message = (
                read_spool_file(file.wrapper, data.keys)
                if status == "replayed"
                else None
            )
            status = T.first_true(
                waiting=status != "replayed", replayed=message, failed=True
            )
            yield node, file.file_name, row_number, file.rank, status, *(
                message or [None] * 3
            )


def spool_drain_plan_fifo(data):
    for node, files in _group_spool_files_by_node(data).items():
        for row_number, (time, name) in enumerate(
            sorted((f.time, f.file_name) for f in files if f.committed)[:50], 1
        ):
            yield node, row_number, name, time


def spool_usage_report(data):
    for node, files in _group_spool_files_by_node(data).items():
        committed = [file for file in files if file.committed]
        size = sum(T.size(file.content or "") for file in committed)
        counts = sum(file.rank <= 2 for file in committed), sum(
            file.wrapper.get("encrypted") is False for file in committed
        )
        oldest = min((file.time for file in committed if file.time > 0), default=None)
        yield node, len(committed), size, *counts, oldest, len(files) - len(
            committed
        ), max(len(committed) / 1e5, size / 10_737_418_240)


def lineage_lookup(data):
    columns = (
        "subject message_id priority classification labels received_at_ns stored_at_ns"
    )
    for field, value in (
        ("mission_id", "M-0001"),
        ("track_id", "T-0001"),
        ("subject", "sensor.core.track.hub0"),
    ):
        matches = [
            e
            for e in data.events
            if (e.subject if field == "subject" else e.mission.get(field)) == value
        ]
        for row_number, event in enumerate(
            sorted(matches, key=lambda e: e.order)[:50], 1
        ):
            yield field, row_number, *event.position, *T.fields(event, columns), sorted(
                event.mission
            )


def indexed_lineage_lookup(data):
    return lineage_lookup(data)


def message_id_lookup(data):
    message_ids = {
        T.string((T.parse_json_object(dead_letter.document) or {}).get("message_id"))
        for dead_letter in data.letters[-100:]
    }
    for message_id in message_ids - {None}:
        timestamps = [
            event.stored_at_ns
            for event in data.events
            if event.message_id == message_id
        ]
        yield message_id, len(timestamps), min(timestamps, default=None)


def format_display_headers(headers):
    formatted = {}
    for name, value in sorted(headers.items())[:32]:
        if re.search(
            "authorization|cookie|credential|jwt|nkey|password|secret|token",
            T.lower(name),
        ):
            value = "<redacted>"
        elif T.size(value) > 256:
            value = value.encode()[:256].decode(errors="replace") + "<truncated>"
        formatted[name] = value
    return formatted | (
        {"<truncated>": f"{len(headers) - 32} header(s) omitted"}
        if len(headers) > 32
        else {}
    )


def ordered_inspection(data):
    for group in delivery.retained(data.deliveries).values():
        selected, total_bytes = [], 0
        for d in group[:100]:
            if (total_bytes := total_bytes + len(d.body)) > 8192:
                break
            selected.append(d)
        reason = T.first_true(
            max_messages=len(selected) == 100,
            max_payload_bytes=total_bytes > 8192,
            timeout=True,
        )
        for d in selected:
            yield *d.position, d.subject, len(d.body), T.digest(d.body), T.canonical(
                format_display_headers(d.cleaned)
            ), reason


def handoff_package_build(data):
    for e in data.events:
        if "review" in (e.labels or "").split(";"):
            metadata = {
                name: getattr(e, name)
                for name in "classification labels message_id priority subject".split()
            }
            evidence = {
                "record_hash": (e.custody or {}).get("record_hash"),
                "stored_at_ns": e.stored_at_ns,
            }
            payload = "null" if e.payload_json is None else e.payload_json
            for role, content in zip(
                ROLES, (payload, T.canonical(metadata), T.canonical(evidence))
            ):
                yield "{}-{}".format(*e.position), f"{role}.json", role, T.size(
                    content
                ), T.digest(content)


def find_package_errors(contents):
    def is_valid_entry(entry):
        has_string_fields = all(
            isinstance(T.get_path(entry, name), str)
            for name in ("role", "path", "sha256")
        )
        return has_string_fields and T.as_int64(entry.get("size_bytes")) is not None

    manifest = T.parse_json_object(contents.get("manifest.json")) or {}
    entries = manifest.get("files")
    has_valid_entries = isinstance(entries, list) and all(map(is_valid_entry, entries))
    if manifest.get("schema") != "relay.handoff_package.v1" or not has_valid_entries:
        return ["bad_manifest"]
    paths = [entry["path"] for entry in entries]
    unsafe_paths = {
        p
        for p in paths
        if not p or p[0] == "/" or "\\" in p or "\0" in p or ".." in p.split("/")
    }
    safe_files = [
        (entry, contents.get(entry["path"]))
        for entry in entries
        if entry["path"] not in unsafe_paths
    ]
    existing_files = [
        (entry, content) for entry, content in safe_files if content is not None
    ]
    declared_hashes = {entry["role"]: entry["sha256"] for entry in reversed(entries)}
    verified_roles = {
        role
        for role in declared_hashes
        if declared_hashes[role] == T.get_path(manifest, f"custody.{role}_sha256")
    }
    errors = {
        "duplicate_path": len(set(paths)) < len(paths),
        "unsafe_path": unsafe_paths,
        "missing_file": len(existing_files) < len(safe_files),
        "size_mismatch": any(
            entry["size_bytes"] != len(content) for entry, content in existing_files
        ),
        "hash_mismatch": any(
            entry["sha256"] != T.digest(content) for entry, content in existing_files
        ),
        "unlisted_file": set(contents) - {"manifest.json", *paths},
        "custody_mismatch": set(ROLES) - verified_roles,
    }
    return sorted(code for code, failed in errors.items() if failed)


def handoff_package_verify(data):
    for package_id, files in T.groups(
        data.rows("package_files"), lambda file: file.package_id
    ).items():
        errors = find_package_errors({file.path: file.content for file in files})
        yield package_id, not errors, errors, len(files), sum(
            len(file.content or b"") for file in files
        )


def _get_encrypted_events(data):
    return [
        (event, envelope)
        for event in data.events
        if (
            envelope := T.get_encryption_envelope(
                T.parse_strict_json(event.payload_json)
            )
        )
    ]


def payload_decrypt(data):
    return [
        (*event.position, envelope["key_id"], *T.unseal(envelope, data.keys))
        for event, envelope in _get_encrypted_events(data)
    ]


def encryption_key_rotation(data):
    for event, envelope in _get_encrypted_events(data):
        plaintext = T.unseal(envelope, data.keys)[1]
        action = T.first_true(
            kept=envelope["key_id"] != "data-2025",
            failed=plaintext is None,
            rotated=True,
        )
        key_id = "data-2027" if action == "rotated" else envelope["key_id"]
        payload = (
            T.decrypts_to(plaintext, key_id, data.keys)
            if action == "rotated"
            else event.payload_json
        )
        yield *event.position, action, key_id, T.digest(plaintext), payload


def restricted_storage_audit(data):
    for e in data.events:
        expected_key_id = messages.get_encryption_key_id(data, e.subject)
        envelope = T.get_encryption_envelope(T.parse_strict_json(e.payload_json)) or {}
        if expected_key_id and expected_key_id != envelope.get("key_id"):
            yield *e.position, (
                "other_key" if envelope else "not_sealed"
            ), expected_key_id, envelope.get("key_id")
        label_classification = T.string(
            T.get_path(T.parse_strict_json(e.security_labels_json), "classification")
        )
        if (
            label_classification is not None
            and label_classification != e.classification
        ):
            yield *e.position, "label_conflict", label_classification, e.classification


def _group_custody_chains(data):
    return T.groups(
        data.events,
        lambda e: (
            None if (e.custody or {}).get("record_hash") is None else e.stream_name
        ),
    )


def custody_verify(data):
    for e in sum(_group_custody_chains(data).values(), []):
        evidence = dict(e.custody)
        algorithm = (
            hashlib.sha512 if evidence["algorithm"] == "sha512" else hashlib.sha256
        )
        checks = []
        for part in ("payload", "metadata"):
            value = T.parse_strict_json(getattr(e, f"{part}_json"))
            stored_hash = evidence[f"{part}_hash"]
            hash_matches = (
                value is not T.NOT_JSON
                and algorithm(T.canonical(value).encode()).hexdigest() == stored_hash
            )
            checks.append(None if stored_hash is None else hash_matches)
        record_hash = evidence.pop("record_hash")
        checks.append(
            record_hash
            == algorithm(
                messages.serialize_custody_record(e, **evidence).encode()
            ).hexdigest()
        )
        yield *e.position, *checks, False not in checks


def custody_chain_check(data):
    for events in _group_custody_chains(data).values():
        hashes = {e.custody["record_hash"] for e in events}
        for previous, e in zip([None, *events], events):
            previous_hash = e.custody["previous_record_hash"]
            is_linked = previous and previous.custody["record_hash"] == previous_hash
            status = T.first_true(
                start=previous_hash is None,
                linked=is_linked,
                misplaced=previous_hash in hashes,
                broken=True,
            )
            yield *e.position, previous and previous.stream_sequence, status


def custody_chain_walk(data):
    for stream, events in _group_custody_chains(data).items():
        latest_by_hash, walks = {}, {}
        for e in events:
            previous_hash = e.custody["previous_record_hash"]
            origin, depth, is_anchored = latest_by_hash.get(
                previous_hash, (e.stream_sequence, -1, previous_hash is None)
            )
            latest_by_hash[e.custody["record_hash"]] = walks[e.stream_sequence] = (
                origin,
                depth + 1,
                is_anchored,
            )
        sizes = Counter(origin for origin, _, _ in walks.values())
        yield from (
            (stream, sequence, *walk, sizes[walk[0]])
            for sequence, walk in walks.items()
        )


def correlation_timelines(data):
    sorted_events = sorted(data.events, key=lambda e: e.order)
    for correlation_id, events in T.groups(
        sorted_events, lambda e: T.string(e.mission.get("correlation_id")) or None
    ).items():
        first, last = events[0], events[-1]
        phases = [
            e.mission["phase"]
            for e in events
            if isinstance(e.mission.get("phase"), str)
        ]
        span = (
            first.subject,
            last.subject,
            first.received_at_ns,
            last.received_at_ns - first.received_at_ns,
        )
        yield correlation_id, len(events), len(
            {e.stream_name for e in events}
        ), *span, [phase for phase, _ in groupby(phases)]


def causation_roots(data):
    events_by_id = T.groups(
        sorted(data.events, key=lambda e: e.order), lambda e: e.message_id or None
    )
    parents = {
        message_id: T.string(events[0].mission.get("causation_id")) or None
        for message_id, events in events_by_id.items()
    }
    roots = {}
    for message_id in parents:
        root, visited = message_id, set()
        while parents[root] in parents and root not in visited:
            visited.add(root)
            root = parents[root]
        if root in visited:
            yield message_id, "cycle", None, None, None
        else:
            roots[message_id] = root, len(visited)
    sizes = Counter(root for root, _ in roots.values())
    for message_id, (root, depth) in roots.items():
        yield message_id, "dangling" if parents[root] else "rooted", root, depth, sizes[
            root
        ]


def lineage_clusters(data):
    link_fields = ("correlation_id", "tasking_id", "track_id")
    links = {
        e.position: [
            (f, e.mission[f]) for f in link_fields if T.string(e.mission.get(f))
        ]
        for e in data.events
    }
    inverted_index = T.groups(
        ((link, position) for position in links for link in links[position]),
        lambda pair: pair[0],
    )
    while inverted_index:
        cluster, frontier = set(), [next(iter(inverted_index))]
        while frontier:
            for _, position in inverted_index.pop(frontier.pop(), ()):
                cluster.add(position)
                frontier += links[position]
        cluster_id = min(cluster)
        yield from ((*position, *cluster_id, len(cluster)) for position in cluster)
