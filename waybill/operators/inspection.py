"""Bounded, ordered previews of each stream's first messages. Secrets are redacted and payloads are opt-in."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions import text
from waybill.functions.columns import first_reason, named, record
from waybill.functions.json_text import json_object_from_entries
from waybill.operators.envelopes import POSITION, has_position, to_envelopes
from waybill.operators.payloads import body_display_columns
from waybill.operators.skew import top_n_per_group
from waybill.sources.storage import materialize

# Matches the names of headers that are likely to contain credentials.
SENSITIVE_NAME_PATTERN = (
    "(?i)authorization|cookie|credential|jwt|nkey|password|secret|token"
)
REDACTED, TRUNCATED = "<redacted>", "<truncated>"


@dataclass(frozen=True)
class InspectionLimits:
    """Display limits for each stream and for each message's headers."""

    messages: int = 100
    payload_bytes: int = 8_192
    headers: int = 32
    header_value_bytes: int = 256

    def __post_init__(self) -> None:
        require(
            min(self.payload_bytes, self.headers, self.header_value_bytes) >= 0,
            "limits cannot be negative",
        )


def inspect_streams(
    deliveries: DataFrame, limits: InspectionLimits, include_payloads: bool = False
) -> DataFrame:
    """Return the first messages of each stream that fit within `limits`, with the stream's `stop_reason`."""
    window = Window.partitionBy("stream_name").orderBy("stream_sequence")
    messages = (
        deliveries.filter(has_position())
        .groupBy(*POSITION)
        .agg(F.min("delivery_id").alias("delivery_id"))
    )
    first_messages = top_n_per_group(
        messages, ["stream_name"], ["stream_sequence"], limits.messages, "number"
    )
    candidates = deliveries.join(
        materialize(first_messages.select("delivery_id")), "delivery_id", "semi"
    )
    summary_cols = named(
        payload_bytes=text.byte_size("body"),
        payload_sha256=text.digest("body"),
        headers_json=_display_headers(limits),
    )
    body_cols = named(**body_display_columns()) if include_payloads else []
    preview_df = to_envelopes(candidates).select(
        *POSITION, "subject", *summary_cols, *body_cols
    )
    n_kept = F.count_if("taken").over(Window.partitionBy("stream_name"))
    n_total = F.count("*").over(Window.partitionBy("stream_name"))
    reason = first_reason(
        {
            "max_messages": n_kept == limits.messages,
            "max_payload_bytes": n_kept < n_total,
        },
        "timeout",
    )
    flagged_df = preview_df.withColumn(
        "taken", F.sum("payload_bytes").over(window) <= limits.payload_bytes
    )
    return flagged_df.withColumn("stop_reason", reason).filter("taken").drop("taken")


def _display_headers(limits: InspectionLimits) -> Column:
    def sanitize_header(entry: Column) -> Column:
        name, value = entry["name"], entry["value"]
        prefix = F.make_valid_utf8(
            F.substring(value.cast("binary"), 1, limits.header_value_bytes).cast(
                "string"
            )
        )
        too_long = F.octet_length(value) > limits.header_value_bytes
        masked = F.when(name.rlike(SENSITIVE_NAME_PATTERN), REDACTED).when(
            too_long, F.concat(prefix, F.lit(TRUNCATED))
        )
        return record(name=name, value=masked.otherwise(value))

    entries = F.transform(
        F.slice(F.sort_array("headers"), 1, limits.headers), sanitize_header
    )
    n_omitted = F.size("headers") - limits.headers
    marker = record(
        name=F.lit(TRUNCATED),
        value=F.concat(n_omitted.cast("string"), F.lit(" header(s) omitted")),
    )
    entries_with_marker = F.array_append(
        F.filter(entries, lambda entry: entry["name"] != TRUNCATED), marker
    )
    return json_object_from_entries(
        F.when(n_omitted > 0, entries_with_marker).otherwise(entries)
    )
