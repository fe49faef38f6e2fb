"""Export jobs for worker metrics snapshots. Each job records its rejected rows in the `refused` table."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.operators import metric_formats, snapshots
from waybill.operators.snapshots import NAMESPACE, MetricPolicy
from waybill.sinks.table import Destination, Table, open_text_table
from waybill.sinks.writes import cached, run_concurrently
from waybill.sources.config import MetricSpec
from waybill.sources.storage import materialize
from waybill.sources.tables import Source

APPROVED_METRICS_POLICY = MetricPolicy(
    allow=("message*", "sink_*", "current_*"), deny=("*_errors_total", "*.last")
)
ALLOW_ALL_POLICY = MetricPolicy(allow=("*",))


class ExportRun:
    """Holds the validated snapshots and pending writes for a single export run."""

    def __init__(
        self,
        validated_df: DataFrame,
        specs: list[MetricSpec],
        out: Destination,
        load_id: str,
    ):
        self.snapshots = validated_df
        self.specs = specs
        self.out = out
        self.load_id = load_id
        self._writes: list[Callable[[], object]] = []
        self._refusals: list[DataFrame] = []
        self.refuse(
            validated_df.filter(F.col("problem").isNotNull()),
            "invalid_snapshot",
            F.col("problem"),
        )

    def rows(self, policy: MetricPolicy) -> DataFrame:
        """Return the metric rows allowed by the policy, and record stale snapshots as rejected."""
        self.refuse(
            self.snapshots.filter(policy.finds_stale()),
            "stale_snapshot",
            F.col("age_seconds"),
        )
        return snapshots.flatten_metrics(
            self.snapshots, self.specs, policy.include_legacy
        ).filter(policy.approves())

    def refuse(self, rows: DataFrame, reason: str, detail: Column) -> None:
        """Add rows to the rejection report."""
        self._refusals.append(
            rows.select(
                "snapshot_id",
                *named(reason=F.lit(reason), detail=detail.cast("string")),
            )
        )

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table immediately and return a DataFrame that reads from it."""
        table = Table(self.out, name)
        table.replace(rows, self.load_id)
        return table.read()

    def lines(
        self, name: str, rows: DataFrame, column: str, max_bytes: int | None = None
    ) -> None:
        """Queue a column to be written as text lines. Lines over `max_bytes` are rejected, never truncated."""
        if max_bytes is not None:
            size_bytes = F.octet_length(column)
            self.refuse(
                rows.filter(size_bytes > max_bytes), f"{column}_too_large", size_bytes
            )
            rows = rows.filter(size_bytes <= max_bytes)
        self.table(
            open_text_table(self.out, name), rows.select(F.col(column).alias("value"))
        )

    def table(self, table: Table, rows: DataFrame) -> None:
        """Queue a table overwrite to run concurrently with the other writes in `finish`."""
        self._writes.append(partial(table.replace, rows, self.load_id))

    def finish(self) -> None:
        """Write the queued outputs and the rejection report."""
        self.table(Table(self.out, "refused"), reduce(DataFrame.union, self._refusals))
        run_concurrently(*self._writes)


@contextmanager
def _open_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    *settings: object,
    site_dir: str | None = None,
) -> Iterator[ExportRun]:
    source = Source(spark, source_dir, site=site_dir)
    specs = source.metric_specs()
    load_id = source.load_id("metric_snapshots", "metric_specs", settings=settings)
    with cached(
        snapshots.validate(source.read("metric_snapshots"), specs)
    ) as validated_df:
        export = ExportRun(validated_df, specs, Destination(spark, output_dir), load_id)
        yield export
        export.finish()


def metrics_snapshot_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Validate all collected snapshots and flatten the valid ones into a long-format metrics table.

    If `site_dir` is set, snapshots are read from the files in that directory.
    """
    with _open_export(spark, source_dir, output_dir, site_dir=site_dir) as export:
        output_cols = [*metric_formats.SERIES_KEY, "worker", "value", "description"]
        metrics_df = export.rows(ALLOW_ALL_POLICY).select(
            *output_cols, metric_formats.shell_variable_name().alias("shell_name")
        )
        return export.keep("metric_rows", metrics_df)


def export_prometheus_text(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
) -> DataFrame:
    """Render each snapshot's allowed, known metrics as Prometheus exposition text and return one row per line."""
    with _open_export(spark, source_dir, output_dir, policy) as export:
        metrics_df = export.rows(policy)
        export.refuse(
            metrics_df.filter(~F.col("known")), "unknown_metric", F.col("name")
        )
        rendered_df = metric_formats.to_prometheus_lines(metrics_df.filter("known"))
        exposition_text = F.concat(F.array_join("lines.line", "\n"), F.lit("\n"))
        return export.keep(
            "exposition", rendered_df.withColumn("text", exposition_text)
        ).select("snapshot_id", F.inline("lines"))


def export_otlp_documents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
    resource: Mapping[str, str] | None = None,
    stale_seconds: float = 60,
) -> DataFrame:
    """Write an OTLP JSON request for each fresh snapshot, and return the data points parsed from the requests.

    `resource` adds static attributes, such as the dataset or environment required by a collector profile.
    """
    attributes = {"service.name": NAMESPACE, **(resource or {})}
    with _open_export(
        spark, source_dir, output_dir, policy, attributes, stale_seconds
    ) as export:
        effective_policy = (
            policy
            if policy.stale_seconds is not None
            else replace(policy, stale_seconds=stale_seconds)
        )
        metrics_df = export.rows(effective_policy).filter("known")
        return metric_formats.parse_otlp_points(
            export.keep(
                "requests", metric_formats.to_otlp_requests(metrics_df, attributes)
            )
        )


def export_statsd_lines(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
    max_bytes: int = 1_432,
) -> DataFrame:
    """Render allowed metrics as plain and tagged StatsD lines with sanitized names, one datagram per line."""
    with _open_export(spark, source_dir, output_dir, policy, max_bytes) as export:
        lines_df = materialize(metric_formats.to_statsd_lines(export.rows(policy)))
        for dialect in ("plain", "tagged"):
            export.lines(dialect, lines_df, f"{dialect}_line", max_bytes)
        return lines_df


def export_syslog_messages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
    max_bytes: int = 1_024,
) -> DataFrame:
    """Render allowed metrics as escaped, structured syslog messages, one per line."""
    with _open_export(spark, source_dir, output_dir, policy, max_bytes) as export:
        messages_df = materialize(
            metric_formats.to_syslog_messages(export.rows(policy))
        )
        export.lines("messages", messages_df, "message", max_bytes)
        return messages_df


def export_cloud_metric_requests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = ALLOW_ALL_POLICY,
    metrics_per_request: int = 20,
    max_bytes: int = 1_048_576,
) -> DataFrame:
    """Batch each snapshot's known metrics into size-limited put-metric requests for a cloud monitoring service."""
    with _open_export(
        spark, source_dir, output_dir, policy, metrics_per_request, max_bytes
    ) as export:
        metrics_df = export.rows(policy).filter("known")
        requests_df = materialize(
            metric_formats.to_cloud_requests(metrics_df, metrics_per_request)
        )
        export.lines("requests", requests_df, "request_json", max_bytes)
        return requests_df


def export_dimensioned_metric_requests(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
    compartment_id: str = NAMESPACE,
    dimensions: Mapping[str, str] | None = None,
    metrics_per_request: int = 10,
    max_bytes: int = 1_048_576,
) -> DataFrame:
    """Batch allowed, known metrics into size-limited requests of timestamped data points with dimensions.

    Every point gets the `service` dimension plus any static `dimensions`. Labels override dimensions of the same name.
    """
    static_dimensions = {"service": NAMESPACE, **(dimensions or {})}
    settings = (compartment_id, static_dimensions, metrics_per_request)
    with _open_export(
        spark, source_dir, output_dir, policy, max_bytes, *settings
    ) as export:
        metrics_df = export.rows(policy).filter("known")
        requests_df = materialize(
            metric_formats.to_dimensioned_requests(metrics_df, *settings)
        )
        export.lines("requests", requests_df, "request_json", max_bytes)
        return requests_df


def export_metric_documents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
) -> DataFrame:
    """Build one custom-metric document per allowed, known metric, for services that accept one per request."""
    with _open_export(spark, source_dir, output_dir, policy) as export:
        documents_df = materialize(
            metric_formats.to_metric_documents(export.rows(policy).filter("known"))
        )
        export.lines("documents", documents_df, "document")
        return documents_df


def export_collector_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MetricPolicy = APPROVED_METRICS_POLICY,
) -> DataFrame:
    """Aggregate each snapshot's allowed, known metrics into one multi-metric event for a log collector."""
    with _open_export(spark, source_dir, output_dir, policy) as export:
        events_df = materialize(
            metric_formats.to_collector_events(export.rows(policy).filter("known"))
        )
        export.lines("events", events_df, "event_json")
        return events_df
