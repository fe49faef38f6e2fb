"""Message metadata: per-subject defaults, mission metadata, and the metadata document stored with each message."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from waybill.errors import require, require_limits
from waybill.functions import strict_json as J
from waybill.functions import subjects, text, times
from waybill.functions.columns import (
    first_reason,
    null_as_false,
    literal,
    with_materialized_columns,
    record,
)
from waybill.operators.envelopes import (
    CLASSIFICATION_HEADER,
    LABELS_HEADER,
    MISSION_METADATA_HEADER,
    PRIORITY_HEADER,
    SECURITY_LABELS_HEADER,
    header,
    time_header_malformed,
)
from waybill.sources.config import Rule

# Headers that belong to the broker or to tracing rather than to the publisher, lower-cased.
RESERVED_PREFIX = "bus-"
RESERVED_NAMES = ("traceparent", "accept-encoding")
DURATION_FIELDS = ("age_seconds", "skew_seconds")

MISSION_KEY_PATTERN = r"[A-Za-z][A-Za-z0-9_.:-]{0,127}"
# Substrings of a key that suggest its value is a secret.
SECRET_KEY_PATTERN = (
    "password|passwd|pwd|token|secret|private_key|credential|api_key|key_material"
)
ACCEPTED_STATUSES = ("none", "default", "valid")
# Sentinel for a field that falls through to later rules, since a rule may explicitly set null.
UNSET: Any = Ellipsis


@dataclass(frozen=True)
class DefaultsRule(Rule):
    """Default metadata for messages that lack the corresponding header."""

    priority: str | None = UNSET
    classification: str | None = UNSET
    labels: list[str] | None = UNSET
    mission_metadata: dict | None = UNSET


def _get_rule_values(
    rules: Sequence[DefaultsRule], field: str
) -> list[tuple[str, Any]]:
    return [
        (rule.pattern, getattr(rule, field))
        for rule in rules
        if getattr(rule, field) is not UNSET
    ]


def with_defaults(envelopes: DataFrame, rules: Sequence[DefaultsRule]) -> DataFrame:
    """Fill in priority, classification and labels, each from the first matching rule that sets it.

    A header always takes precedence when present, so a publisher can clear a default by sending it blank.
    """
    label_cases = [
        (pattern, literal(value or [], "array<string>"))
        for pattern, value in _get_rule_values(rules, "labels")
    ]
    fields = (
        ("priority", PRIORITY_HEADER, _get_rule_values(rules, "priority")),
        (
            "classification",
            CLASSIFICATION_HEADER,
            _get_rule_values(rules, "classification"),
        ),
        ("labels", LABELS_HEADER, label_cases),
    )
    resolved = {}
    for name, header_name, cases in fields:
        default = subjects.first_match(F.col("subject"), cases, F.col(name))
        resolved[name] = F.when(header(header_name).isNull(), default).otherwise(
            F.col(name)
        )
    return envelopes.withColumns(resolved)


@dataclass(frozen=True)
class MissionLimits:
    """Validation limits for mission metadata. Integers must not lose precision when read as doubles."""

    profiles: tuple[str, ...] = ("event-context", "standing-order")
    max_bytes: int = 8192
    max_depth: int = 8
    max_members: int = 128
    max_items: int = 256
    max_characters: int = 4096
    max_integer: int = 2**53 - 1

    def __post_init__(self) -> None:
        require_limits(
            self,
            "max_bytes",
            "max_depth",
            "max_members",
            "max_items",
            "max_characters",
            "max_integer",
        )
        require(
            None not in vars(self).values(), "mission metadata needs all its limits"
        )
        require(not isinstance(self.profiles, str), "the profiles must be a list")


def _within_limits(limits: MissionLimits) -> J.ScalarExtractor:
    """Build an extractor that checks the limits, since column expressions cannot traverse arbitrarily nested JSON."""
    is_valid_key = re.compile(
        rf"(?!.*(?ai:{SECRET_KEY_PATTERN})){MISSION_KEY_PATTERN}"
    ).fullmatch
    has_control_chars = re.compile(text.CONTROL_CHAR_REGEX).search

    def is_valid_node(node: Any) -> bool:
        if type(node) is str:
            return len(node) <= limits.max_characters and not has_control_chars(node)
        if type(node) is dict:
            return len(node) <= limits.max_members and all(map(is_valid_key, node))
        if type(node) is list:
            return len(node) <= limits.max_items
        return type(node) is not int or abs(node) <= limits.max_integer

    def is_valid_tree(tree: Any) -> bool:
        return all(
            depth <= limits.max_depth and all(map(is_valid_node, level))
            for depth, level in enumerate(J.iter_levels(tree))
        )

    return J.ScalarExtractor(BooleanType(), is_valid_tree)


def resolve_mission_metadata(
    envelopes: DataFrame,
    rules: Sequence[DefaultsRule],
    limits: MissionLimits = MissionLimits(),
) -> DataFrame:
    """Add `mission_status` and, if that is valid or default, the canonical `mission_metadata_json`."""
    header_value = header(MISSION_METADATA_HEADER)
    within_size_limit = F.octet_length(header_value) <= limits.max_bytes
    extractor = J.MultiExtractor(
        json=J.OBJECT_TEXT,
        bounded=_within_limits(limits),
        profile=J.PathExtractor(["profile"], J.STRING),
    )
    serialize = J.make_canonical_serializer()
    cases = [
        (pattern, value if value is None else serialize(value))
        for pattern, value in _get_rule_values(rules, "mission_metadata")
    ]
    default = subjects.first_match(F.col("subject"), cases).cast("string")
    status_conditions = {
        "default": header_value.isNull() & default.isNotNull(),
        "none": text.trim_to_null(header_value).isNull(),
        "too_large": ~within_size_limit,
        "not_object": F.col("_sent.json").isNull(),
        "bad_content": ~F.col("_sent.bounded"),
        "bad_profile": ~null_as_false(F.col("_sent.profile").isin(*limits.profiles)),
    }
    parsed = envelopes.withColumn(
        "_sent", J.parse(F.when(within_size_limit, header_value), extractor)
    )
    status = F.col("mission_status")
    resolved = F.when(status == "valid", F.col("_sent.json")).when(
        status == "default", default
    )
    classified = with_materialized_columns(
        parsed, mission_status=first_reason(status_conditions, "valid")
    )
    return classified.withColumn("mission_metadata_json", resolved).drop("_sent")


def with_header_documents(envelopes: DataFrame) -> DataFrame:
    """Parse mission metadata and security labels from their headers, unless the columns already exist."""
    source_headers = {
        "mission_metadata_json": MISSION_METADATA_HEADER,
        "security_labels_json": SECURITY_LABELS_HEADER,
    }
    missing_cols = sorted(set(source_headers) - set(envelopes.columns))
    return envelopes.withColumns(
        {
            name: J.parse(header(source_headers[name]), J.OBJECT_TEXT)
            for name in missing_cols
        }
    )


@cache
def standard_fields() -> dict[str, Column]:
    """Return columns for an envelope's reserved header names, creation time and its source, age and clock skew."""

    def is_reserved(_: Column, index: Column) -> Column:
        name = F.get("header_index", index)
        return name.startswith(RESERVED_PREFIX) | name.isin(*RESERVED_NAMES)

    created_micros = F.col("created_micros")
    received_micros = F.unix_micros("received_at")
    source_conditions = {
        "header": F.col("header_micros").isNotNull(),
        "broker": created_micros.isNotNull(),
    }
    return {
        "reserved_headers": F.sort_array(F.filter("headers.name", is_reserved)),
        "created_at_ns": times.to_nanos(created_micros),
        "created_source": first_reason(source_conditions, "missing"),
        "header_malformed": time_header_malformed(),
        "published_iso": times.format_iso_micros(F.unix_micros("published_at")),
        "age_seconds": times.elapsed_seconds(created_micros, received_micros),
        "skew_seconds": times.elapsed_seconds(received_micros, created_micros),
    }


@cache
def payload_presence() -> Column:
    """Return a struct with the payload's presence flags and its original and delivered sizes."""
    return record(
        delivered_size_bytes=text.byte_size("body"),
        omitted="payload_omitted",
        original_size_bytes="original_size_bytes",
        present=~F.col("payload_omitted"),
        size_header_malformed="size_header_malformed",
    )


@cache
def metadata_document() -> Column:
    """Return the standard metadata document, which holds delivery details not covered by the event columns."""
    return record(**standard_members())


@cache
def standard_members() -> dict[str, Column]:
    """Return the fields of the standard metadata document. Fields of nested structs are sorted by name."""
    source = record(
        consumer="consumer",
        consumer_sequence="consumer_sequence",
        domain="broker_domain",
        pending="num_pending",
        redelivered="redelivered",
        reply="reply",
    )
    excluded_fields = ("created_at_ns", "published_iso")
    fields = {
        name: value
        for name, value in standard_fields().items()
        if name not in excluded_fields
    }
    return {
        "metadata_version": F.lit(1),
        "payload": payload_presence(),
        "source": source,
        **fields,
    }
