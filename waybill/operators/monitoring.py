"""Broker monitoring: extract allowlisted fields from endpoint responses and process broker advisories."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import strict_json as J
from waybill.functions import subjects
from waybill.functions.columns import (
    case_when,
    first_reason,
    null_as_false,
    named,
    with_materialized_columns,
    record,
)
from waybill.functions.numbers import format_metric_number
from waybill.functions.times import MICROS_PER_SECOND
from waybill.operators.envelopes import POSITION
from waybill.operators.skew import salted_join
from waybill.operators.snapshots import NAMESPACE
from waybill.sources.config import Rule

ADVISORY_TYPE_PREFIX = "bus.advisory.v1."
MAX_ADVISORY_BYTES = 65_536
# Advisory kinds that refer to a single message.
MESSAGE_KINDS = ("nak", "max_deliver", "terminated")
ADVISORY_KEY = [*POSITION, "kind", "advised_at"]


@dataclass(frozen=True)
class MonitoringPolicy:
    """Allowlist of endpoints to read and dotted paths of the scalar fields to extract from them."""

    endpoints: tuple[str, ...] = ("/health", "/store", "/Server-Info")
    fields: tuple[str, ...] = (
        "status",
        "ready",
        "server_id",
        "cpu",
        "store.stats.messages",
        "store.stats.consumer_count",
    )
    max_bytes: int = 262_144


def parse_polls(polls: DataFrame, policy: MonitoringPolicy) -> DataFrame:
    """Return one row per distinct poll of an allowlisted endpoint, with its allowlisted `fields` or a `problem` code."""
    scalar_extractor = J.MultiExtractor(kind=J.JSON_TYPE, json=J.CANONICAL_TEXT)
    extractor = J.MultiExtractor(
        kind=J.JSON_TYPE,
        **{
            f"f{index}": J.PathExtractor(path.split("."), scalar_extractor)
            for index, path in enumerate(policy.fields)
        },
    )
    succeeded = F.col("status_code").between(200, 299)
    within_size_limit = F.octet_length("document") <= policy.max_bytes
    allowed_df = polls.filter(F.col("endpoint").isin(*policy.endpoints)).distinct()
    parsed_df = with_materialized_columns(
        allowed_df,
        found=J.parse(
            F.when(succeeded & within_size_limit, F.col("document")), extractor
        ),
    )
    problems = {
        "poll_failed": ~null_as_false(succeeded),
        "too_large": ~within_size_limit,
        "not_json_object": ~null_as_false(F.col("found.kind") == "object"),
    }
    fields = []
    for index, path in enumerate(policy.fields):
        extracted = F.col(f"found.f{index}")
        value = F.when(
            ~extracted["kind"].isin("null", "object", "array"), extracted["json"]
        )
        fields.append(
            record(field=F.lit(path), kind=extracted["kind"], value_json=value)
        )
    columns = named(problem=first_reason(problems), fields=F.array(*fields))
    return parsed_df.select("poll_id", "server", "endpoint", "polled_at", *columns)


def to_gauge_lines(polls: DataFrame, policy: MonitoringPolicy) -> DataFrame:
    """Return one row per valid poll and allowlisted field, with a gauge `line` for numbers and booleans."""

    def sanitize_name(column: str, choices: Sequence[str]) -> Column:
        sanitized_names = {
            choice: re.sub("[^a-z0-9]+", "_", choice.lower()).strip("_")
            for choice in choices
        }
        return case_when(
            (F.col(column) == choice, sanitized)
            for choice, sanitized in sanitized_names.items()
        )

    kind, value = F.col("kind"), F.col("value_json")
    metric_value = (
        F.when(kind == "integer", value)
        .when(kind == "boolean", F.when(value == "true", "1").otherwise("0"))
        .otherwise(format_metric_number(F.when(kind == "number", value).cast("double")))
    )
    metric_name = F.concat_ws(
        "_",
        F.lit(f"{NAMESPACE}_monitoring"),
        sanitize_name("endpoint", policy.endpoints),
        sanitize_name("field", policy.fields),
    )
    fields_df = polls.filter(F.col("problem").isNull()).select("*", F.inline("fields"))
    return fields_df.withColumn(
        "line", F.concat(metric_name, F.lit(" "), metric_value)
    ).drop("problem", "fields", "kind")


@dataclass(frozen=True)
class AdvisoryRule(Rule):
    """A rule that accepts advisories on matching subjects and optionally assigns their `kind`."""

    kind: str | None = None


def advisory_kind(rules: Sequence[AdvisoryRule]) -> Column:
    """Classify an advisory by a known type in its body, falling back to its subject. Never raises on bad input."""
    subject, body = F.col("subject"), F.col("body")
    subject_kind = subjects.first_match(
        subject, ((rule.pattern, rule.kind or "unsupported") for rule in rules)
    )
    extractor = J.StructExtractor(type=J.STRING)
    advisory = J.parse(F.when(F.length(body) <= MAX_ADVISORY_BYTES, body), extractor)
    kinds = sorted({rule.kind for rule in rules if rule.kind})
    type_cases = [
        (advisory["type"] == ADVISORY_TYPE_PREFIX + kind, kind) for kind in kinds
    ]
    return case_when(
        [
            (subject_kind.isNull(), "filtered"),
            (advisory.isNull(), "parse_error"),
            *type_cases,
        ],
        subject_kind,
    )


def get_message_advisories(advisories: DataFrame) -> DataFrame:
    """Return the distinct advisories that refer to a single message."""
    parsed_df = with_materialized_columns(
        advisories,
        notice=J.parse(
            "body",
            J.StructExtractor(type=J.STRING, stream=J.STRING, stream_seq=J.INTEGER),
        ),
    )
    kind = case_when(
        (F.col("notice.type") == ADVISORY_TYPE_PREFIX + name, name)
        for name in MESSAGE_KINDS
    )
    return (
        parsed_df.select("notice.stream", "notice.stream_seq", kind, "received_at")
        .toDF(*ADVISORY_KEY)
        .dropna()
        .distinct()
    )


def join_advisories_to_deliveries(
    advisories: DataFrame, deliveries: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Join advisories to deliveries of the same position received up to `lookback_seconds` earlier.

    The join key includes a time bucket, so a position with a long history is only compared with nearby rows.
    Salting spreads a burst of deliveries within one bucket across many tasks.
    """
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    advised_micros = F.unix_micros("advised_at")
    received_micros = F.unix_micros("received_at")
    bucket = F.floor(advised_micros / lookback_micros)
    bucketed_df = advisories.withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
    joined_df = salted_join(
        deliveries.withColumn("slot", F.floor(received_micros / lookback_micros)),
        bucketed_df,
        [*POSITION, "slot"],
        "inner",
    )
    return joined_df.filter(
        received_micros.between(advised_micros - lookback_micros, advised_micros)
    ).drop("slot", "received_at")
