"""Reference models for the metrics, monitoring and freshness jobs."""

import math
import re
import statistics
from datetime import timedelta
from itertools import pairwise
from types import SimpleNamespace

from tests.model import terms as T

STATISTICS = ("count", "sum", "min", "max", "last")
PHASES = {
    "fetch": "bus_fetch_seconds",
    "map": "message_mapping_seconds",
    "write": "sink_batch_write_seconds",
    "commit": "table_commit_seconds",
    "ack": "message_ack_seconds",
    "retry": "retry_backoff_delay_seconds",
}


def format_number(value):
    return str(int(value)) if value == int(value) else format(value, ".12g")


def is_valid_snapshot(document, kinds):
    def all_numbers(section):
        return isinstance(section, dict) and all(map(T.is_number, section.values()))

    def is_summary(summary):
        return isinstance(summary, dict) and all(
            T.is_number(summary.get(name, 0)) for name in STATISTICS
        )

    def is_series(entry):
        kind, name, value, labels = (
            T.get_path(entry, field) for field in ("kind", "name", "value", "labels")
        )
        return (
            kind in ("counter", "gauge")
            and kinds.get(T.string(name)) == kind
            and T.is_number(value)
            and (kind == "gauge" or value >= 0)
            and isinstance(labels, dict)
            and 1 <= len(labels) <= 4
            and all(
                re.fullmatch("[A-Za-z_][A-Za-z0-9_]{0,63}", label) for label in labels
            )
            and all(
                re.fullmatch("[A-Za-z_][A-Za-z0-9_.-]{0,63}", T.string(text) or "")
                for text in labels.values()
            )
        )

    generated_at = document.get("generated_at_epoch_seconds")
    observations = document.get("observations")
    series = (
        [] if document.get("labeled_metrics") is None else document["labeled_metrics"]
    )
    return (
        document.get("schema") == "relay.metrics.snapshot.v1"
        and T.is_number(generated_at)
        and 0 <= generated_at <= 9e9
        and all(
            all_numbers(document.get(section)) for section in ("counters", "gauges")
        )
        and isinstance(observations, dict)
        and all(map(is_summary, observations.values()))
        and isinstance(series, list)
        and all(map(is_series, series))
        and len({T.canonical([entry["name"], entry["labels"]]) for entry in series})
        == len(series)
    )


def flatten(document, specs):
    samples = [
        (kind, name, [], {}, v)
        for kind in ("counter", "gauge")
        for name, v in document[f"{kind}s"].items()
    ]
    samples += [
        (e["kind"], e["name"], [], e["labels"], e["value"])
        for e in document.get("labeled_metrics") or []
    ]
    for name, summary in document["observations"].items():
        samples += [
            ("observation", name, [statistic], {}, summary.get(statistic, 0))
            for statistic in STATISTICS
        ]
    legacy_names = {spec.legacy_name for spec in specs.values()}
    return [
        SimpleNamespace(
            kind=kind,
            metric=metric,
            name=".".join([metric, *statistic]),
            export="_".join(["relay", metric, *statistic]),
            pairs=sorted(labels.items()),
            labels=",".join(f"{name}={text}" for name, text in sorted(labels.items())),
            value=float(value),
            known=metric in specs and specs[metric].kind == kind,
            description=specs[metric].description if metric in specs else "",
        )
        for kind, metric, statistic, labels, value in samples
        if metric not in legacy_names
    ]


def _load_valid_snapshots(data):
    """Yield each valid snapshot with its flattened metric rows attached."""
    specs = {spec.name: spec for spec in data.rows("metric_specs")}
    kinds = {name: spec.kind for name, spec in specs.items()}
    for s in data.rows("metric_snapshots", "snapshot_id"):
        s.content = T.parse_json_object(s.document) or {}
        if is_valid_snapshot(s.content, kinds) and T.size(s.document) <= 1_048_576:
            s.time = T.EPOCH + timedelta(
                milliseconds=round(s.content["generated_at_epoch_seconds"] * 1000)
            )
            s.iso = s.time.isoformat(timespec="milliseconds").replace("+00:00", "Z")
            s.age, s.rows = max(
                (s.collected_at - s.time).total_seconds(), 0.0
            ), flatten(s.content, specs)
            allowed = [
                row
                for row in s.rows
                if row.name.startswith(("message", "sink_", "current_"))
            ]
            s.approved = [
                row
                for row in allowed
                if not row.name.endswith(("_errors_total", ".last"))
            ]
            s.exported = [row for row in s.approved if row.known]
            yield s


def metrics_snapshot_load(data):
    for s in _load_valid_snapshots(data):
        for row in s.rows:
            shell_variable = re.sub(
                "[^A-Za-z0-9_]", "_", "_".join([row.name, *sum(row.pairs, ())])
            ).upper()
            yield s.snapshot_id, row.kind, row.name, row.labels, s.worker, row.value, row.description, shell_variable


def metrics_show_latest(data):
    for worker, snapshots in T.groups(
        _load_valid_snapshots(data), lambda s: s.worker
    ).items():
        s = max(snapshots, key=lambda s: (s.collected_at, s.snapshot_id))
        rows = [
            r
            for r in s.rows
            if r.kind == "counter"
            and re.fullmatch("(?s)messages_.*|.*_errors_total", r.name)
        ]
        ranked = sorted(
            (T.fields(row, "value name labels") for row in rows), reverse=True
        )
        for rank, (value, name, labels) in enumerate(ranked, 1):
            yield worker, rank, s.snapshot_id, name, labels, value, s.age, s.age > 60


def export_prometheus_text(data):
    for s in _load_valid_snapshots(data):
        for metric, rows in T.groups(
            s.exported, lambda row: f"relay_{row.metric}"
        ).items():
            yield s.snapshot_id, f"# HELP {metric} {rows[0].description}", metric, "help"
            yield s.snapshot_id, f"# TYPE {metric} {rows[0].kind.replace('observation', 'summary')}", metric, "type"
            for row in rows:
                labels = (
                    "{" + ",".join(f'{name}="{text}"' for name, text in row.pairs) + "}"
                    if row.pairs
                    else ""
                )
                yield s.snapshot_id, f"{row.export}{labels} {format_number(row.value)}", metric, "sample"


def export_otlp_documents(data):
    for s in _load_valid_snapshots(data):
        for row in s.exported if s.age <= 60 else ():
            kind = ("sum", 2, True) if row.kind == "counter" else ("gauge", None, None)
            yield s.snapshot_id, row.export, row.labels, *kind, T.to_epoch_nanos(
                s.time
            ), row.value, row.description


def export_statsd_lines(data):
    def sanitize(text):
        return re.sub("_+", "_", re.sub("[^A-Za-z0-9_.-]", "_", text)).strip("._-")

    for s in _load_valid_snapshots(data):
        for row in s.approved:
            metric_name = f"relay.{sanitize(row.name)}"
            value = f":{format_number(row.value)}|g"
            pairs = [(sanitize(name), sanitize(text)) for name, text in row.pairs]
            tags = "|#" + ",".join(map(":".join, pairs)) if pairs else ""
            lines = (
                ".".join([metric_name, *sum(pairs, ())]) + value,
                metric_name + value + tags,
            )
            yield s.snapshot_id, row.kind, row.name, row.labels, *lines


def export_syslog_messages(data):
    def escape(text):
        return "".join(
            "?" if T.has_control(c) else f"\\{c}" if c in '"\\]' else c for c in text
        )

    for s in _load_valid_snapshots(data):
        for row in s.approved:
            values = {
                "metric": row.name,
                "kind": row.kind,
                "value": format_number(row.value),
            }
            values |= {"namespace": "relay", "profile": "syslog"} | {
                f"label_{name}": text for name, text in row.pairs
            }
            params = " ".join(
                f'{name}="{escape(text)}"' for name, text in values.items()
            )
            yield s.snapshot_id, row.kind, row.name, row.labels, f"<134>1 {s.iso} - relay - metrics [relay {params}] -"


def export_cloud_metric_requests(data):
    def build_datum(row):
        dimensions = (
            {"Dimensions": [{"Name": name, "Value": text} for name, text in row.pairs]}
            if row.pairs
            else {}
        )
        return {
            "MetricName": row.export,
            "StorageResolution": 60,
            "Unit": "None",
            "Value": row.value,
            **dimensions,
        }

    for s in _load_valid_snapshots(data):
        for number, rows in T.chunks(
            sorted((r for r in s.rows if r.known), key=lambda r: (r.export, r.labels)),
            20,
        ):
            request = T.canonical(
                {
                    "MetricData": list(map(build_datum, rows)),
                    "Namespace": "relay/metrics",
                }
            )
            yield s.snapshot_id, number, len(rows), request, T.size(request)


def export_dimensioned_metric_requests(data):
    def build_datum(row, timestamp):
        identity = {"compartment_id": "relay", "namespace": "relay", "name": row.export}
        point = {"count": 1, "timestamp": timestamp, "value": row.value}
        return {
            **identity,
            "dimensions": {"service": "relay", **dict(row.pairs)},
            "datapoints": [point],
        }

    for s in _load_valid_snapshots(data):
        for number, rows in T.chunks(
            sorted(s.exported, key=lambda row: (row.export, row.labels)), 10
        ):
            request = T.canonical(
                {
                    "batch_atomicity": "ATOMIC",
                    "metric_data": [build_datum(r, s.iso) for r in rows],
                }
            )
            yield s.snapshot_id, number, len(rows), request, T.size(request)


def export_metric_documents(data):
    for s in _load_valid_snapshots(data):
        for row in s.exported:
            labels = dict(row.pairs)
            series = {
                "count": 1,
                "dimValues": [*labels.values()],
                **dict.fromkeys(("max", "min", "sum"), row.value),
            }
            base = {
                "dimNames": [*labels],
                "metric": row.export,
                "namespace": "relay/metrics",
                "series": [series],
            }
            yield s.snapshot_id, row.export, row.labels, T.canonical(
                {"data": {"baseData": base}, "time": s.iso}
            )


def export_collector_events(data):
    for s in _load_valid_snapshots(data):
        rows = sorted(s.exported, key=lambda row: row.labels)
        values = {
            ".".join([f"metric_name:{row.export}", *sum(row.pairs, ())]): row.value
            for row in rows
        }
        metadata = {
            "event": "metric",
            "host": "relay",
            "source": "relay",
            "sourcetype": "relay:metrics",
        }
        timestamp = float(s.content["generated_at_epoch_seconds"])
        fields = {"relay_namespace": "relay", **values}
        if rows:
            yield s.snapshot_id, len(rows), T.canonical(
                {**metadata, "time": timestamp, "fields": fields}
            )


def worker_health_alerts(data):
    names = "messages_fetched messages_written messages_failed sink_write_errors dlq_publish_errors ack_errors".split()
    for worker, snapshots in T.groups(
        _load_valid_snapshots(data), lambda s: s.worker
    ).items():
        for earlier, s in pairwise(sorted(snapshots, key=lambda s: s.collected_at)):
            prev, curr = (
                [float(x.content["counters"].get(f"{name}_total", 0)) for name in names]
                for x in (earlier, s)
            )
            restarted = curr[0] < prev[0]
            _, written, failed, *errors = (
                b if restarted or b < a else b - a for a, b in zip(prev, curr)
            )
            last_success = s.content["gauges"].get(
                "last_sink_success_epoch_seconds", math.inf
            )
            flags = (
                failed > written,
                *(count > 0 for count in errors),
                s.collected_at.timestamp() - last_success > 300,
            )
            alerts = zip(
                (
                    "failing",
                    "write_errors",
                    "dlq_errors",
                    "ack_errors",
                    "no_recent_success",
                ),
                flags,
            )
            yield s.snapshot_id, worker, restarted, written, failed, [
                name for name, is_firing in alerts if is_firing
            ]


def _group_metrics_by_worker(data):
    """Yield each worker's finite-valued events, grouped by metric name and ordered by event ID."""
    events = data.rows("metric_events", "event_id")
    for worker, group in T.groups(events, lambda event: event.worker).items():
        yield worker, T.groups(
            group,
            lambda e: (
                e.name if e.value is not None and math.isfinite(e.value) else None
            ),
        )


def metrics_snapshot_write(data):
    kinds = {spec.name: spec.kind for spec in data.rows("metric_specs")}
    for worker, metrics in _group_metrics_by_worker(data):
        for name in kinds.keys() & metrics.keys():
            values = [event.value for event in metrics[name]]
            summary = dict(
                zip(
                    STATISTICS,
                    (
                        float(len(values)),
                        sum(values),
                        min(values),
                        max(values),
                        values[-1],
                    ),
                )
            )
            if kinds[name] == "observation":
                yield from (
                    (worker, f"{name}.{stat}", "observation", value)
                    for stat, value in summary.items()
                )
            else:
                yield worker, name, kinds[name], summary[
                    "sum" if kinds[name] == "counter" else "last"
                ]


def phase_timing_report(data):
    for worker, metrics in _group_metrics_by_worker(data):
        fetched = sum(
            event.value for event in metrics.get("messages_fetched_total", ())
        )
        for phase, name in PHASES.items():
            values = [event.value for event in metrics.get(name, ())]
            total = math.fsum(values)
            rate = fetched / total if total > 0 and phase != "retry" else None
            yield worker, phase, len(values), total, total / max(len(values), 1), max(
                values, default=0.0
            ), rate


def write_time_model(data):
    for worker, metrics in _group_metrics_by_worker(data):
        names = "current_batch_messages", "sink_batch_write_seconds"
        sizes, durations = (
            {event.cycle_id: event.value for event in metrics.get(name, ())}
            for name in names
        )
        samples = [
            (sizes[cycle], durations[cycle])
            for cycle in (sizes.keys() & durations.keys()) - {None}
        ]
        if len(samples) >= 3 and len({x for x, _ in samples}) > 1:
            slope, intercept = statistics.linear_regression(*zip(*samples))
            rmse = math.sqrt(
                statistics.fmean((y - intercept - slope * x) ** 2 for x, y in samples)
            )
            yield worker, len(samples), intercept, slope, rmse, intercept + 100 * slope
        elif samples:
            yield worker, len(samples), None, None, None, None


def server_monitoring_export(data):
    for poll in data.rows("monitor_polls", "poll_id"):
        document = T.parse_json_object(poll.document)
        is_eligible = (
            poll.endpoint in ("/health", "/store", "/Server-Info")
            and 200 <= (poll.status_code or 0) <= 299
        )
        if is_eligible and document is not None and T.size(poll.document) <= 262_144:
            for (
                field
            ) in "status ready server_id cpu store.stats.messages store.stats.consumer_count".split():
                value = T.get_path(document, field)
                name = "_".join(
                    re.findall(
                        "[a-z0-9]+", f"relay monitoring {poll.endpoint} {field}".lower()
                    )
                )
                value_json = (
                    T.canonical(value) if isinstance(value, str | int | float) else None
                )
                line = (
                    f"{name} {format_number(value)}"
                    if isinstance(value, int | float)
                    else None
                )
                yield poll.poll_id, field, poll.server, value_json, line


def freshness_metrics(data):
    for stream, events in T.groups(data.events, lambda e: e.stream_name).items():
        timestamped = [e for e in events if e.created_at_ns is not None]
        receive_lags = [
            max(e.received_at_ns - e.created_at_ns, 0) / 1e9 for e in timestamped
        ]
        store_lags = [
            max(e.stored_at_ns - e.created_at_ns, 0) / 1e9 for e in timestamped
        ]
        skews = [max(e.created_at_ns - e.received_at_ns, 0) / 1e9 for e in timestamped]
        counts = (
            sum(lag >= 300 for lag in receive_lags),
            sum(lag >= 300 for lag in store_lags),
            sum(s > 5 for s in skews),
        )
        stats = (
            (
                *map(statistics.fmean, (receive_lags, store_lags)),
                max(store_lags),
                max(skews),
            )
            if timestamped
            else [None] * 4
        )
        yield stream, len(events), len(events) - len(timestamped), *counts, *stats


def latency_percentiles(data):
    published = [e for e in data.events if e.published_at_ns is not None]
    scopes = T.groups(published, lambda e: ("stream", e.stream_name)) | T.groups(
        published, lambda e: ("all", "")
    )
    for scope, events in scopes.items():
        values, n = sorted(
            max(e.stored_at_ns - e.published_at_ns, 0) for e in events
        ), len(events)
        candidates = (
            {v for rank, v in enumerate(values, 1) if abs(rank - q * n) <= n / 1000 + 1}
            for q in (0.5, 0.95, 0.99)
        )
        yield *scope, n, values[-1], *(allowed.__contains__ for allowed in candidates)
