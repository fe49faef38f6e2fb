"""Worker and broker health reports: metrics, alerts, timings, freshness and latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.errors import require_choice
from waybill.functions.columns import all_reasons, named, record
from waybill.functions.times import MICROS_PER_SECOND
from waybill.operators import freshness, monitoring, recorder, snapshots
from waybill.operators.envelopes import null_to_empty
from waybill.operators.freshness import Freshness
from waybill.operators.monitoring import MonitoringPolicy
from waybill.operators.skew import before, with_window_aggregates
from waybill.sinks.table import Destination, Table, open_text_table
from waybill.sinks.writes import cached, run_concurrently
from waybill.sources.tables import Source

# Counters monitored by the standard alerts.
WATCHED_COUNTERS = {
    "fetched": recorder.FETCHED_METRIC,
    "written": "messages_written_total",
    "failed": "messages_failed_total",
    "write_errors": "sink_write_errors_total",
    "dlq_errors": "dlq_publish_errors_total",
    "ack_errors": "ack_errors_total",
}
LAST_SUCCESS_GAUGE = "last_sink_success_epoch_seconds"
QUANTILES = {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99}
# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.02 percent.
SKETCH_SIZE = 16_384


def metrics_show_latest(
    spark: SparkSession,
    source_dir: str,
    kinds: Sequence[str] = ("counter",),
    globs: Sequence[str] = ("messages_*", "*_errors_total"),
    sort_by: str = "value",
    descending: bool = True,
    stale_seconds: float = 60,
) -> DataFrame:
    """Rank matching metrics in each worker's latest valid snapshot (largest first by default) and flag stale ones."""
    require_choice("the sort key", sort_by, ("value", "name", "kind"))
    source = Source(spark, source_dir)
    specs = source.metric_specs()
    valid_df = snapshots.filter_valid(
        snapshots.validate(source.read("metric_snapshots"), specs)
    )
    latest_snapshot = F.max_by(F.struct("*"), F.struct("collected_at", "snapshot_id"))
    latest_df = (
        valid_df.groupBy("worker")
        .agg(latest_snapshot.alias("latest"))
        .select("latest.*")
    )
    metrics_df = snapshots.flatten_metrics(latest_df, specs)
    matched_df = metrics_df.filter(
        F.col("kind").isin(*kinds) & snapshots.matches_glob(F.col("name"), globs)
    )
    order_cols = map(F.desc if descending else F.asc, (sort_by, "name", "labels"))
    row_number = F.row_number().over(Window.partitionBy("worker").orderBy(*order_cols))
    is_stale = (F.col("age_seconds") > stale_seconds).alias("stale")
    output_cols = ["snapshot_id", "name", "labels", "value", "age_seconds"]
    return matched_df.select(
        "worker", row_number.alias("list_order"), *output_cols, is_stale
    )


def worker_health_alerts(
    spark: SparkSession, source_dir: str, quiet_seconds: int = 300
) -> DataFrame:
    """Compute counter deltas between each worker's snapshots, handling restarts, and evaluate the standard alerts."""
    source = Source(spark, source_dir)
    snapshots_df = source.read("metric_snapshots")
    valid_df = snapshots.filter_valid(
        snapshots.validate(snapshots_df, source.metric_specs())
    )

    def get_metric_value(section: str, metric: str) -> Column:
        position = F.array_position(f"content.{section}.key", metric).cast("int")
        return F.get(f"content.{section}.value", position - 1)

    order_cols = ["collected_at", "snapshot_id"]
    counters = {
        name: F.coalesce(get_metric_value("counters", metric), F.lit(0.0))
        for name, metric in WATCHED_COUNTERS.items()
    }
    metrics_df = valid_df.select(
        "worker",
        *order_cols,
        *named(
            now=record(**counters),
            success=get_metric_value("gauges", LAST_SUCCESS_GAUGE),
        ),
    )
    lagged_df = with_window_aggregates(
        metrics_df,
        ["worker"],
        order_cols,
        snapshots_df,
        previous=before(F.max, F.struct(*order_cols, "now")),
    )
    current = F.col("now")
    previous = F.col("previous.now")
    has_restarted = current["fetched"] < previous["fetched"]

    def compute_delta(name: str) -> Column:
        return F.when(
            has_restarted | (current[name] < previous[name]), current[name]
        ).otherwise(current[name] - previous[name])

    alert_conditions = {
        "failing": compute_delta("failed") > compute_delta("written"),
        **{
            name: compute_delta(name) > 0
            for name in ("write_errors", "dlq_errors", "ack_errors")
        },
        "no_recent_success": F.unix_micros("collected_at") / MICROS_PER_SECOND
        - F.col("success")
        > quiet_seconds,
    }
    triggered_alerts = all_reasons(alert_conditions.items())
    output_cols = named(
        restarted=has_restarted,
        written=compute_delta("written"),
        failed=compute_delta("failed"),
        alerts=triggered_alerts,
    )
    return lagged_df.filter(F.col("previous").isNotNull()).select(
        "snapshot_id", "worker", *output_cols
    )


def phase_timing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the time each worker spends in each phase, and the throughput that the phase allows."""
    return recorder.phase_timings(Source(spark, source_dir).read("metric_events"))


def write_time_model(
    spark: SparkSession, source_dir: str, batch_size: int = 100
) -> DataFrame:
    """Fit each worker's fixed and per-message write cost, and predict the write time for `batch_size` messages."""
    return recorder.fit_write_times(
        Source(spark, source_dir).read("metric_events"), batch_size
    )


def freshness_metrics(
    spark: SparkSession, source_dir: str, limits: Freshness = Freshness()
) -> DataFrame:
    """Measure event age at receipt and at storage per stream, and count stale and future-dated events."""
    return freshness.stored_freshness(
        Source(spark, source_dir).read("stored_events"), limits
    )


def latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail latency from publication to storage, per stream and overall, in one pass."""
    events_df = (
        Source(spark, source_dir)
        .read("stored_events")
        .filter(F.col("published_at_ns").isNotNull())
    )
    latency_ns = F.greatest(F.col("stored_at_ns") - F.col("published_at_ns"), F.lit(0))
    scope = F.when(F.grouping("stream_name") == 0, "stream").otherwise("all")
    sketch = F.kll_sketch_agg_bigint(latency_ns, SKETCH_SIZE)
    agg_cols = named(
        scope=scope, events=F.count("*"), max_ns=F.max(latency_ns), sketch=sketch
    )
    quantile_cols = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in QUANTILES.items()
    )
    rollup_df = events_df.rollup("stream_name").agg(*agg_cols)
    return rollup_df.select(
        "scope", null_to_empty("stream_name"), "events", "max_ns", *quantile_cols
    )


def server_monitoring_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policy: MonitoringPolicy = MonitoringPolicy(),
) -> DataFrame:
    """Extract allowed scalar fields from broker monitoring responses, and render the numeric ones as gauges.

    Failed and unparsable polls are quarantined. Returns the sanitized snapshot, with one row per poll and field.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    load_id = source.load_id("monitor_polls", settings=policy)
    snapshot_table = Table(out, "snapshot")
    with cached(
        monitoring.parse_polls(source.read("monitor_polls"), policy)
    ) as polls_df:
        fields_df = monitoring.to_gauge_lines(polls_df, policy)
        rejected_df = polls_df.filter(F.col("problem").isNotNull()).drop("fields")
        run_concurrently(
            lambda: snapshot_table.replace(fields_df, load_id),
            lambda: Table(out, "quarantine").replace(rejected_df, load_id),
        )
    open_text_table(out, "lines").replace(
        snapshot_table.read().select(F.col("line").alias("value")).dropna(), load_id
    )
    return snapshot_table.read().select(
        "poll_id", "field", "server", "value_json", "line"
    )
