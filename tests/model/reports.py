"""Reference models for the traffic, dead-letter and advisory reports."""

import re
from bisect import bisect_left
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product

from tests.model import terms as T


def between(lower, upper):
    """Return a predicate that checks whether a value is within the inclusive bounds."""
    return lambda value: lower <= value <= upper


def payload_storage_modes(data):
    modes = {
        "json_or_envelope": (("json", "text", "bytes"), lambda d: d.payload),
        "json_only": (("json",), lambda d: d.payload),
        "text_envelope": (("json", "text"), lambda d: T.wrap_payload(d.body, "text")),
        "bytes_envelope": (
            ("json", "text", "bytes"),
            lambda d: T.wrap_payload(d.body, "bytes"),
        ),
    }
    for stream, group in T.groups(
        data.deliveries, lambda d: d.stream_name or ""
    ).items():
        for mode, (formats, to_payload) in modes.items():
            accepted = [d for d in group if d.format in formats]
            sizes = sum(len(d.body) for d in accepted), sum(
                T.size(T.canonical(to_payload(d))) for d in accepted
            )
            yield stream, mode, len(accepted), len(group) - len(accepted), *sizes


def duplicate_deliveries(data):
    for key, (first, *duplicates) in T.groups(data.deliveries, lambda d: d.key).items():
        for occurrence, d in enumerate(duplicates, 2):
            delay = (d.received_at - first.received_at) // timedelta(microseconds=1)
            match_flags = d.batch_id == first.batch_id, d.body == first.body
            yield d.delivery_id, key, first.delivery_id, occurrence, *match_flags, delay


def key_strategy_comparison(data):
    strategies = {
        "stream_sequence": lambda d: d.position,
        "message_id": lambda d: d.message_id,
        "payload_sha256": lambda d: (d.subject, d.body),
        "idempotency_key": lambda d: d.key,
    }
    for name, key_fn in strategies.items():
        groups = T.groups(data.deliveries, key_fn).values()
        keyed = sum(map(len, groups))
        position_conflicts = sum(
            len({d.position for d in group} - {None}) > 1 for group in groups
        )
        body_conflicts = sum(len({d.body for d in group}) > 1 for group in groups)
        largest = max(map(len, groups), default=0)
        yield name, len(data.deliveries) - keyed, len(groups), keyed - len(
            groups
        ), position_conflicts, body_conflicts, largest


def traffic_profile_report(data):
    facets = []
    for d in data.deliveries:
        tokens = [token for token in d.subject.split(".") if token]
        family = f"{tokens[0]}.{tokens[1]}.*" if len(tokens) > 1 else d.subject
        row_facets = [
            ("total", "all"),
            ("subject_family", family),
            *(("label", label) for label in d.labels or ["null"]),
        ]
        row_facets += [
            ("priority", d.priority or "null"),
            ("classification", d.classification or "null"),
        ]
        facets += [(facet, d.key) for facet in row_facets]
    for facet, group in T.groups(facets, lambda pair: pair[0]).items():
        keys = [key for _, key in group if key]
        yield *facet, len(group), len(set(keys)), len(group) - len(keys), len(
            keys
        ) - len(set(keys))


def fixed_size_rebatch(data):
    for consumer, group in T.groups(
        data.deliveries, lambda d: d.consumer or ""
    ).items():
        for number, batch in T.chunks(group, 64):
            yield consumer, number, len(batch), batch[0].delivery_id, batch[
                -1
            ].delivery_id, sum(len(d.body) for d in batch)


def retry_backoff_schedule(data):
    for batch_id, batch in T.groups(data.deliveries, lambda d: d.batch_id).items():
        attempt = max(1, *(d.num_delivered or 1 for d in batch))
        delay = float(min(2 ** min(attempt - 1, 10), 60))
        jitter_checks = between(0, delay), between(delay / 2, delay)
        yield batch_id, attempt, attempt <= 5, 1.0, float(
            min(attempt, 60)
        ), delay, *jitter_checks


def is_subpattern(pattern, base):
    """Check that `base` covers `pattern` by matching subjects with placeholder tokens in place of wildcards."""
    suffixes = (
        ".".join(["?"] * length) for length in range(1, len(base.split(".")) + 2)
    )
    return all(
        T.matches(base, pattern.replace("*", "?").replace(">", suffix))
        for suffix in suffixes
    )


def subscription_filter_read(data):
    traffic = T.groups(data.deliveries, lambda d: d.subject)
    for consumer, rules in T.groups(
        data.rules["subscription"], lambda rule: rule["consumer"]
    ).items():
        status = T.first_true(
            malformed=not all(T.well_formed(rule["pattern"]) for rule in rules),
            too_wide=not all(
                is_subpattern(rule["pattern"], rule["base"]) for rule in rules
            ),
            ok=True,
        )
        matched = [
            group
            for name, group in traffic.items()
            if any(T.matches(rule["pattern"], name) for rule in rules)
        ]
        totals = (
            sum(map(len, matched)),
            len(matched),
            sum(len(d.body) for group in matched for d in group),
        )
        yield consumer, status, len(rules), *(totals if status == "ok" else [None] * 3)


def last_per_subject(data):
    for stream, deliveries in T.groups(
        data.positioned, lambda d: d.stream_name
    ).items():
        max_sequence = max(d.stream_sequence for d in deliveries)
        for subject, group in T.groups(deliveries, lambda d: d.subject).items():
            latest = max(group, key=lambda d: d.stream_sequence)
            values = T.fields(latest, "stream_sequence delivery_id published_at")
            yield stream, subject, *values, T.digest(
                latest.body
            ), latest.stream_sequence == max_sequence


def subject_rule_coverage(data):
    traffic = Counter(d.subject for d in data.deliveries)
    for rule_set, rules in list(data.rules.items()):
        covered = set()
        for rule in rules:
            is_valid = T.well_formed(rule["pattern"])
            matched = {
                subject
                for subject in traffic
                if is_valid and T.matches(rule["pattern"], subject)
            }
            status = T.first_true(
                malformed=not is_valid,
                unused=not matched,
                shadowed=matched <= covered,
                active=True,
            )
            counts = (
                sum(map(traffic.get, matched)),
                len(matched),
                sum(map(traffic.get, matched - covered)),
            )
            covered |= matched
            yield rule["id"], rule_set, *counts, status


def subject_family_counts(data):
    counts, tracked_labels = Counter(), set()
    for d in data.deliveries:
        rules = data.matching("visibility", d.subject)
        if (
            not T.well_formed(d.subject)
            or not rules
            or any(rule["action"] == "deny" for rule in rules)
        ):
            counts["denied", ""] += 1
            continue
        display_labels = {
            "redacted": "redacted",
            "hash": f"sha256_{T.digest(d.subject)[:16]}",
            "raw": d.subject,
        }
        label = display_labels.get(rules[0]["display"], rules[0].get("label"))
        tracked_labels |= {label} if len(tracked_labels) < 20 else set()
        counts[
            ("kept", label) if label in tracked_labels else ("overflow", "other")
        ] += 1
    return [(*bucket, count) for bucket, count in counts.items()]


def subject_cardinality_estimate(data):
    periods = T.groups(data.deliveries, lambda d: d.received_at.date().isoformat()) | {
        "all": data.deliveries
    }
    for period, group in periods.items():
        exact_counts = len({d.subject for d in group}), len(
            {d.key for d in group} - {None}
        )
        yield period, len(group), *(
            between(n - max(0.05 * n, 2), n + max(0.05 * n, 2)) for n in exact_counts
        )


def error_text_sanitize(data):
    keywords = "password|passwd|token|secret|credentials?|private[_-]?key|wallet|dsn|connect[_-]?string|user|username"
    replacements = {
        r"[\x00-\x1f\x7f]+": " ",
        r"\(description=.*\)": "<redacted-descriptor>",
        r"\b(bus|tls|tcps|http|https)://[^\s,)]+": "<redacted-url>",
        r"\b(\d{1,3}\.){3}\d{1,3}\b": "<redacted-ip>",
        rf"\b({keywords})\b\s*[:=]\s*[^,\s;]+": r"\1=<redacted>",
    }
    for letter in data.letters:
        if (text := letter.error) is not None:
            for pattern, replacement in replacements.items():
                text = re.sub(
                    pattern, replacement, text, flags=re.ASCII | re.IGNORECASE
                )
            yield letter.letter_id, text.strip(), text.strip() != letter.error


def dead_letter_triage(data):
    for group_key, letters in T.groups(
        data.letters, lambda x: (x.stream or "", x.error_type or "")
    ).items():
        keys = {x.idempotency_key for x in letters} - {None}
        timestamps = [x.published_at for x in letters]
        with_payload = sum(
            T.decode_base64(x.payload_base64) is not None for x in letters
        )
        stored = sum(x.position in data.stored for x in letters)
        yield *group_key, len(letters), len(keys), with_payload, stored, min(
            timestamps
        ), max(timestamps)


def dead_letter_replay(data):
    sources = {d.position: d.body for d in reversed(data.positioned) if not d.omitted}
    for key, letters in T.groups(
        data.letters, lambda x: x.idempotency_key or None
    ).items():
        last = letters[-1]
        bodies = {
            "from_letter": T.decode_base64(last.payload_base64),
            "from_source": sources.get(last.position),
        }
        available = {name: body is not None for name, body in bodies.items()}
        outcome = T.first_true(
            already_stored=last.position in data.stored, **available, unrecoverable=True
        )
        body = bodies.get(outcome)
        size = None if body is None else len(body)
        yield key, len(letters), last.letter_id, outcome, last.subject, T.digest(
            body
        ), size


def _get_sequences_by_stream(data):
    """Yield the sets of delivered, stored and dead-lettered sequence numbers for each stream."""
    sources = data.deliveries, data.events, data.letters
    tables = [
        T.groups(rows, lambda row: row.position and row.position[0]) for rows in sources
    ]
    for stream in set().union(*tables):
        yield stream, *(
            {row.position[1] for row in table.get(stream, ())} for table in tables
        )


def delivery_reconciliation(data):
    for stream, delivered, stored, dlq in _get_sequences_by_stream(data):
        unsettled = delivered - stored - dlq
        settled = (
            delivered & stored - dlq,
            delivered & dlq - stored,
            delivered & stored & dlq,
        )
        categories = (
            delivered,
            *settled,
            unsettled,
            stored - delivered,
            dlq - delivered - stored,
        )
        yield stream, *map(len, categories), min(unsettled, default=None)


def sequence_gap_report(data):
    for stream, delivered, stored, dlq in _get_sequences_by_stream(data):
        dlq = sorted(dlq)
        for low, high in pairwise(sorted(delivered | stored)):
            if missing := high - low - 1:
                dlq_count = bisect_left(dlq, high) - bisect_left(dlq, low + 1)
                yield stream, low + 1, high - 1, missing, dlq_count, missing - dlq_count


def advisory_monitor(data):
    kinds = {
        f"bus.advisory.v1.{rule['kind']}": rule["kind"]
        for rule in data.rules["advisory"]
        if "kind" in rule
    }
    counts = Counter()
    for row in data.rows("advisories"):
        rule, body = data.first_rule("advisory", row.subject), T.parse_json_object(
            row.body
        )
        kind = T.first_true(
            filtered=not rule, parse_error=body is None or len(row.body) > 65_536
        )
        kind = (
            kind
            or kinds.get(T.string(body.get("type")))
            or rule.get("kind", "unsupported")
        )
        counts[row.received_at.replace(minute=0, second=0, microsecond=0), kind] += 1
    return [(*group_key, count) for group_key, count in counts.items()]


def stream_advisory_delivery_match(data):
    advisories = set()
    by_position = T.groups(data.deliveries, lambda d: d.position)
    for row, kind in product(
        data.rows("advisories"), ("nak", "max_deliver", "terminated")
    ):
        body = T.parse_json_object(row.body) or {}
        position = T.string(body.get("stream")), T.as_int64(body.get("stream_seq"))
        if body.get("type") == f"bus.advisory.v1.{kind}" and None not in position:
            advisories.add((position, kind, row.received_at))
    for position, kind, time in advisories:
        matches = [
            d
            for d in by_position.get(position, ())
            if time - timedelta(seconds=300) <= d.received_at <= time
        ]
        for values in [
            T.fields(d, "delivery_id subject num_delivered") for d in matches
        ] or [[None] * 3]:
            yield *position, kind, time, *values


def stream_freshness_windows(data):
    slide = timedelta(minutes=15)
    bucketed = [
        (d, d.received_at - (d.received_at - T.EPOCH) % slide) for d in data.deliveries
    ]
    windows = [
        (d, start - offset * slide) for d, start in bucketed for offset in range(4)
    ]
    for window, pairs in T.groups(
        windows, lambda pair: (pair[0].stream_name or "", pair[1])
    ).items():
        group = [d for d, _ in pairs]
        ages = [(d.received_at - d.created).total_seconds() for d in group if d.created]
        volume = (
            len(group),
            sum(len(d.body) for d in group),
            sum(d.malformed for d in group),
            len(group) - len(ages),
        )
        max_age = max(0.0, *ages) if ages else None
        yield *window, *volume, sum(age >= 300 for age in ages), sum(
            age < -5 for age in ages
        ), max_age


def stream_consumer_progress(data):
    for consumer, group in T.groups(
        data.deliveries, lambda d: d.consumer or ""
    ).items():
        ordered = sorted(group, key=lambda d: d.received_at)
        pending = [d.num_pending for d in ordered if d.num_pending is not None]
        max_sequence = max(
            (d.stream_sequence for d in group if d.stream_sequence is not None),
            default=None,
        )
        backlog = (pending[-1], max(pending)) if pending else (None, None)
        redeliveries = sum(bool(d.redelivered) for d in group)
        yield consumer, len(group), redeliveries, max_sequence, *backlog, ordered[
            -1
        ].received_at


def stream_redelivery_episodes(data):
    for consumer, group in T.groups(
        data.deliveries, lambda d: (d.consumer or "") if d.redelivered else None
    ).items():
        sessions = []
        for d in sorted(group, key=lambda d: d.received_at):
            if not sessions or d.received_at - sessions[-1][-1].received_at > timedelta(
                seconds=120
            ):
                sessions.append([])
            sessions[-1].append(d)
        for session in sessions:
            attempts = [d.num_delivered for d in session]
            time_range = session[0].received_at, session[-1].received_at
            yield consumer, *time_range, len(session), max(attempts), sum(
                attempt > 5 for attempt in attempts
            )
