"""Serialize metric rows into the formats that monitoring systems ingest.

Grouping by snapshot is safe at any scale, because a valid snapshot is at most 1 MiB.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions import names, text, times
from waybill.functions.columns import literal, named, record
from waybill.functions.json_text import RawJson, json_array, json_object, json_string
from waybill.functions.numbers import format_json_number, format_metric_number
from waybill.operators.snapshots import LABEL_PAIRS_TYPE, NAMESPACE, format_labels

SERIES_KEY = ["snapshot_id", "kind", "name", "labels"]
CLOUD_NAMESPACE = f"{NAMESPACE}/metrics"
# Facility local0 with severity informational, and the protocol version (RFC 5424).
SYSLOG_PREFIX = "<134>1"
OTLP_CUMULATIVE = 2

_ATTRIBUTES_SCHEMA = "array<struct<key: string, value: struct<stringValue: string>>>"
_DATA_POINTS_SCHEMA = f"array<struct<attributes: {_ATTRIBUTES_SCHEMA}, timeUnixNano: string, asDouble: double>>"
_METRIC_SCHEMA = f"""struct<
    name: string, description: string, gauge: struct<dataPoints: {_DATA_POINTS_SCHEMA}>,
    sum: struct<aggregationTemporality: int, isMonotonic: boolean, dataPoints: {_DATA_POINTS_SCHEMA}>
>"""
OTLP_REQUEST_SCHEMA = f"resourceMetrics array<struct<scopeMetrics: array<struct<metrics: array<{_METRIC_SCHEMA}>>>>>"


def _format_line(template: str, *values: Column | str) -> Column:
    """Substitute a column for each `{}` placeholder in the template."""
    first, *rest = map(F.lit, template.split("{}"))
    return F.concat(
        first, *(part for pair in zip(values, rest, strict=True) for part in pair)
    )


def shell_variable_name() -> Column:
    """Build a shell variable name from a metric row's name and labels."""
    return F.upper(
        F.regexp_replace(
            F.concat("name", format_labels("_{}_{}")), "[^A-Za-z0-9_]", "_"
        )
    )


def to_prometheus_lines(df: DataFrame) -> DataFrame:
    """Return one row per snapshot with its ordered Prometheus `lines`: each metric's HELP and TYPE, then its samples."""
    labels = F.when(
        F.size("label_pairs") > 0, _format_line("{{}}", format_labels('{}="{}"', ","))
    ).otherwise("")
    sample = record(
        metric=_format_line(f"{NAMESPACE}_{{}}", "metric"),
        line=_format_line(
            "{}{} {}", "export_name", labels, format_metric_number("value")
        ),
        kind="kind",
        description="description",
    )
    snapshots = df.select("snapshot_id", sample.alias("sample")).groupBy("snapshot_id")
    snapshots = snapshots.agg(F.sort_array(F.collect_list("sample")).alias("samples"))

    def render_sample(entry: Column, index: Column) -> Column:
        def build_line(line_kind: str, content: Column) -> Column:
            return record(
                line=content, metric=entry["metric"], line_kind=F.lit(line_kind)
            )

        description = F.replace(
            F.replace(entry["description"], F.lit("\\"), F.lit("\\\\")),
            F.lit("\n"),
            F.lit("\\n"),
        )
        metric_type = F.when(entry["kind"] == "observation", "summary").otherwise(
            entry["kind"]
        )
        header_lines = (
            build_line(
                "help", _format_line("# HELP {} {}", entry["metric"], description)
            ),
            build_line(
                "type", _format_line("# TYPE {} {}", entry["metric"], metric_type)
            ),
        )
        sample_line = build_line("sample", entry["line"])
        is_same_metric = F.get("samples", index - 1)["metric"] == entry["metric"]
        return F.when(is_same_metric, F.array(sample_line)).otherwise(
            F.array(*header_lines, sample_line)
        )

    return snapshots.select(
        "snapshot_id", F.flatten(F.transform("samples", render_sample)).alias("lines")
    )


def to_otlp_requests(df: DataFrame, resource: Mapping[str, str]) -> DataFrame:
    """Build one OTLP/JSON request per snapshot. Counters become cumulative sums; other metrics become gauges."""

    def to_attribute(pair: Column) -> Column:
        return record(key=pair["key"], value=record(stringValue=pair["value"]))

    point = record(
        attributes=F.transform("label_pairs", to_attribute),
        timeUnixNano=times.to_nanos("snapshot_micros").cast("string"),
        asDouble="value",
    )
    is_sum = F.col("kind") == "counter"
    points = F.sort_array(F.collect_list("point"))
    sum_data = record(
        aggregationTemporality=F.lit(OTLP_CUMULATIVE),
        isMonotonic=F.lit(True),
        dataPoints=points,
    )
    metric = record(
        name="export_name",
        description="description",
        sum=F.when(is_sum, sum_data),
        gauge=F.when(~is_sum, record(dataPoints=points)),
    )
    attributes = [
        {"key": key, "value": {"stringValue": value}}
        for key, value in sorted(resource.items())
    ]
    scope = record(
        scope=record(name=F.lit(NAMESPACE)),
        metrics=F.sort_array(F.collect_list("metric")),
    )
    resource_metrics = record(
        resource=record(attributes=literal(attributes, _ATTRIBUTES_SCHEMA)),
        scopeMetrics=F.array(scope),
    )
    group_keys = ["snapshot_id", "export_name", "kind", "description"]
    return (
        df.select(*group_keys, point.alias("point"))
        .repartition("snapshot_id")
        .groupBy(*group_keys)
        .agg(metric.alias("metric"))
        .groupBy("snapshot_id")
        .agg(
            F.to_json(
                record(resourceMetrics=F.array(resource_metrics)),
                {"ignoreNullFields": "true"},
            ).alias("request_json")
        )
    )


def parse_otlp_points(requests: DataFrame) -> DataFrame:
    """Parse serialized OTLP requests into one row per data point, as a collector would read them."""
    metrics_array = F.from_json("request_json", OTLP_REQUEST_SCHEMA)["resourceMetrics"][
        0
    ]["scopeMetrics"][0]["metrics"]
    metrics = requests.select("snapshot_id", F.inline(metrics_array))
    points = metrics.select(
        "*", F.inline(F.coalesce("sum.dataPoints", "gauge.dataPoints"))
    )
    pairs = F.transform(
        "attributes",
        lambda pair: F.concat_ws("=", pair["key"], pair["value"]["stringValue"]),
    )
    columns = named(
        metric_name=F.col("name"),
        attributes=F.array_join(pairs, ","),
        point_type=F.when(F.col("sum").isNotNull(), "sum").otherwise("gauge"),
        aggregation_temporality=F.col("sum.aggregationTemporality"),
        is_monotonic=F.col("sum.isMonotonic"),
        time_unix_nano=F.col("timeUnixNano").cast("long"),
        as_double=F.col("asDouble"),
    )
    return points.select("snapshot_id", *columns, "description")


def to_statsd_lines(df: DataFrame) -> DataFrame:
    """Format each row as a StatsD `plain_line`, with labels in the name, and a `tagged_line`. Totals are sent as gauges."""

    def sanitize(part: Column) -> Column:
        return names.strip_separators(F.regexp_replace(part, "[^A-Za-z0-9.-]+", "_"))

    formatted = df.withColumns(
        {"stem": sanitize(F.col("name")), "number": format_metric_number("value")}
    )
    tags = F.when(
        F.size("label_pairs") > 0,
        _format_line("|#{}", format_labels("{}:{}", ",", sanitize)),
    ).otherwise("")
    lines = named(
        plain_line=_format_line(
            NAMESPACE + ".{}{}:{}|g",
            "stem",
            format_labels(".{}.{}", clean=sanitize),
            "number",
        ),
        tagged_line=_format_line(NAMESPACE + ".{}:{}|g{}", "stem", "number", tags),
    )
    return formatted.select(*SERIES_KEY, *lines)


def to_syslog_messages(df: DataFrame) -> DataFrame:
    """Format each row as an RFC 5424 `message`. The name is the only quoted value that can contain unsafe characters."""
    escaped_name = F.regexp_replace(
        F.regexp_replace("name", r'["\\\]]', r"\\$0"), text.CONTROL_CHAR_REGEX, "?"
    )
    header = f"{SYSLOG_PREFIX} {{}} - {NAMESPACE} - metrics"
    structured_data = f'[{NAMESPACE} metric="{{}}" kind="{{}}" value="{{}}" namespace="{NAMESPACE}" profile="syslog"{{}}]'
    values = (
        escaped_name,
        "kind",
        format_metric_number("value"),
        format_labels(' label_{}="{}"'),
    )
    message = _format_line(
        f"{header} {structured_data} -",
        times.format_iso_millis(F.col("snapshot_micros")),
        *values,
    )
    return df.select(*SERIES_KEY, message.alias("message"))


def to_cloud_requests(df: DataFrame, metrics_per_request: int) -> DataFrame:
    """Batch each snapshot's rows, sorted by name, into put-metric requests of at most `metrics_per_request` metrics."""
    dimensions = F.when(
        F.size("label_pairs") > 0,
        _format_line(
            '"Dimensions":[{}],', format_labels('{"Name":"{}","Value":"{}"}', ",")
        ),
    )
    datum = _format_line(
        '{{}"MetricName":{},"StorageResolution":60,"Unit":"None","Value":{}}',
        F.coalesce(dimensions, F.lit("")),
        json_string("export_name"),
        format_json_number("value"),
    )
    request = json_object(MetricData=RawJson("data"), Namespace=F.lit(CLOUD_NAMESPACE))
    return _batch_into_requests(df, datum, request, metrics_per_request)


def to_dimensioned_requests(
    df: DataFrame,
    compartment_id: str,
    default_dimensions: Mapping[str, str],
    metrics_per_request: int,
) -> DataFrame:
    """Batch each snapshot's rows into requests of timestamped data points, merging labels over `default_dimensions`."""
    default_pairs = literal(
        [{"key": key, "value": value} for key, value in default_dimensions.items()],
        LABEL_PAIRS_TYPE,
    )
    missing_pairs = F.filter(
        default_pairs, lambda pair: ~F.array_contains("label_pairs.key", pair["key"])
    )
    timestamp = times.format_iso_millis(F.col("snapshot_micros"))
    datum = json_object(
        compartment_id=F.lit(compartment_id),
        datapoints=RawJson(
            _format_line(
                '[{"count":1,"timestamp":"{}","value":{}}]',
                timestamp,
                format_json_number("value"),
            )
        ),
        dimensions=F.map_from_entries(
            F.sort_array(F.concat("label_pairs", missing_pairs))
        ),
        name="export_name",
        namespace=F.lit(NAMESPACE),
    )
    request = json_object(batch_atomicity=F.lit("ATOMIC"), metric_data=RawJson("data"))
    return _batch_into_requests(df, datum, request, metrics_per_request)


def _batch_into_requests(
    df: DataFrame, datum: Column, request: Column, metrics_per_request: int
) -> DataFrame:
    """Split each snapshot's rows into batches, and wrap each batch's JSON array `data` in a `request`."""
    require(metrics_per_request >= 1, "a request holds at least one metric")
    row_index = (
        F.row_number().over(
            Window.partitionBy("snapshot_id").orderBy("export_name", "labels")
        )
        - 1
    )
    data = json_array(F.sort_array(F.collect_list(F.struct("place", "datum")))["datum"])
    return (
        df.select("snapshot_id", "export_name", "labels", datum.alias("datum"))
        .withColumn("place", row_index)
        .groupBy(
            "snapshot_id",
            F.floor(F.col("place") / metrics_per_request)
            .cast("int")
            .alias("request_no"),
        )
        .agg(*named(metrics=F.count("*").cast("int"), data=data))
        .select("snapshot_id", "request_no", "metrics", request.alias("request_json"))
        .withColumn("size_bytes", text.byte_size("request_json"))
    )


def to_metric_documents(df: DataFrame) -> DataFrame:
    """Format each row as a custom-metric `document` with a single-sample series."""
    template = (
        '{"data":{"baseData":{"dimNames":{},"metric":{},"namespace":"{}",'
        '"series":[{"count":1,"dimValues":{},"max":{},"min":{},"sum":{}}]}},"time":"{}"}'
    )
    metric_fields = (
        F.to_json("label_pairs.key"),
        json_string("export_name"),
        F.lit(CLOUD_NAMESPACE),
    )
    series_fields = (F.to_json("label_pairs.value"), "number", "number", "number")
    document = _format_line(
        template,
        *metric_fields,
        *series_fields,
        times.format_iso_millis(F.col("snapshot_micros")),
    )
    formatted = df.withColumn("number", format_json_number("value")).withColumn(
        "document", document
    )
    return formatted.select(
        "snapshot_id", F.col("export_name").alias("metric_name"), "labels", "document"
    )


def to_collector_events(df: DataFrame) -> DataFrame:
    """Build one multi-metric `event_json` per snapshot. If field names collide, keep the row that sorts last by labels."""
    key = _format_line("metric_name:{}{}", "export_name", format_labels(".{}.{}"))
    json_entry = _format_line("{}:{}", json_string("key"), format_json_number("value"))
    fields = df.withColumn("key", key).select(
        "snapshot_id",
        format_json_number("generated_at_epoch_seconds").alias("time"),
        record(key="key", labels="labels", member=json_entry).alias("field"),
    )
    snapshots = fields.groupBy("snapshot_id", "time").agg(
        F.sort_array(F.collect_list("field")).alias("fields")
    )
    unique_fields = F.filter(
        "fields",
        lambda field, index: ~field["key"].eqNullSafe(
            F.get("fields", index + 1)["key"]
        ),
    )
    event = json_object(
        event=F.lit("metric"),
        fields=RawJson(
            _format_line(
                f'{{{{}},"{NAMESPACE}_namespace":"{NAMESPACE}"}}',
                F.array_join(unique_fields["member"], ","),
            )
        ),
        host=F.lit(NAMESPACE),
        source=F.lit(NAMESPACE),
        sourcetype=F.lit(f"{NAMESPACE}:metrics"),
        time=RawJson("time"),
    )
    return snapshots.select(
        "snapshot_id", *named(metrics=F.size("fields"), event_json=event)
    )
