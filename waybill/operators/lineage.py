"""Lineage: looking up stored events by mission metadata and tracing the relationships between them."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require, require_choice
from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import (
    all_reasons,
    any_of,
    first_reason,
    named,
    with_materialized_columns,
)
from waybill.operators.envelopes import POSITION
from waybill.operators.graphs import connected_components, resolve_roots
from waybill.operators.skew import (
    before,
    top_n_per_group,
    salted_join,
    with_window_aggregates,
    overall,
)
from waybill.sources.storage import materialize

METADATA_FIELDS = (
    "correlation_id",
    "causation_id",
    "mission_id",
    "tasking_id",
    "track_id",
)
COLUMN_FIELDS = ("message_id", "subject")
LINK_FIELDS = ("correlation_id", "tasking_id", "track_id")
EVENT_ORDER = ["received_at_ns", "stream_sequence", "stream_name"]
MAX_LOOKUP_CHARACTERS = 512
MAX_LOOKUP_RESULTS = 1_000


def with_metadata_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Add top-level string fields of the mission metadata as columns, null where missing or not a string."""
    parsed = J.parse(
        "mission_metadata_json", J.StructExtractor(**dict.fromkeys(fields, J.STRING))
    )
    return with_materialized_columns(events, **{name: parsed[name] for name in fields})


def find_events(events: DataFrame, lookups: Mapping[str, str], limit: int) -> DataFrame:
    """Return the earliest events matching each lookup, with `lookup_field`, `result_no` and their metadata keys."""
    _validate_lookups(lookups, limit)
    # Prefilter so that metadata is parsed only if it contains the value, or an escape that could encode it.
    metadata = F.col("mission_metadata_json")
    may_match = any_of(
        (
            F.col(field) == value
            if field in COLUMN_FIELDS
            else metadata.contains(value) | metadata.contains("\\")
        )
        for field, value in lookups.items()
    )
    field_extractors = {
        field: J.PathExtractor([field], J.STRING)
        for field in lookups
        if field in METADATA_FIELDS
    }
    extractor = J.MultiExtractor(
        mission_metadata_keys=J.SORTED_KEYS, **field_extractors
    )
    candidates = (
        with_materialized_columns(
            events.filter(may_match), _found=J.parse(metadata, extractor)
        )
        .select("*", "_found.*")
        .drop("_found")
    )
    matched_fields = all_reasons(
        (field, F.col(field) == value) for field, value in lookups.items()
    )
    return _get_earliest_events(candidates, matched_fields, limit)


def with_metadata_variant(events: DataFrame) -> DataFrame:
    """Add `mission_metadata` as a Variant; null unless the text is a strict JSON object, which Spark does not check.

    If an object exceeds Spark's parser limits, its top-level keys are kept and non-string values become null.
    """
    metadata = F.col("mission_metadata_json")
    parsed = with_materialized_columns(
        events, mission_metadata=F.try_parse_json(metadata)
    )
    is_parsed = F.col("mission_metadata").isNotNull()
    fallback_entries = J.parse(
        F.when(~is_parsed, metadata), J.EntriesExtractor(J.STRING)
    )
    variant = F.coalesce(
        "mission_metadata", F.to_variant_object(F.map_from_entries(fallback_entries))
    )
    return parsed.withColumn(
        "mission_metadata", F.when(J.parse(metadata, J.JSON_TYPE) == "object", variant)
    )


def find_indexed_events(
    events: DataFrame, lookups: Mapping[str, str], limit: int
) -> DataFrame:
    """Like `find_events`, but without Python UDFs, for events stored using `with_metadata_variant`."""
    _validate_lookups(lookups, limit)

    def field_matches(field: str, value: str) -> Column:
        if field in COLUMN_FIELDS:
            return F.col(field) == value
        variant = F.try_variant_get("mission_metadata", f"$.{field}", "variant")
        return (variant.try_cast("string") == value) & (
            F.schema_of_variant(variant) == "STRING"
        )

    predicates = {
        field: field_matches(field, value) for field, value in lookups.items()
    }
    keys = F.sort_array(
        F.map_keys(F.col("mission_metadata").cast("map<string, variant>"))
    )
    matches = events.filter(any_of(predicates.values())).withColumn(
        "mission_metadata_keys", keys
    )
    return _get_earliest_events(matches, all_reasons(predicates.items()), limit)


def _validate_lookups(lookups: Mapping[str, str], limit: int) -> None:
    require(lookups, "there is nothing to look up")
    require(
        1 <= limit <= MAX_LOOKUP_RESULTS,
        f"the limit must be from 1 to {MAX_LOOKUP_RESULTS}",
    )
    for field, value in lookups.items():
        require_choice("the lookup field", field, METADATA_FIELDS + COLUMN_FIELDS)
        is_valid = (
            value.strip()
            and len(value) <= MAX_LOOKUP_CHARACTERS
            and not re.search(text.CONTROL_CHAR_REGEX, value)
        )
        require(
            is_valid,
            f"the value of {field} is blank, too long or holds a control character",
        )


def _get_earliest_events(
    events: DataFrame, matched_fields: Column, limit: int
) -> DataFrame:
    matches = events.withColumn("lookup_field", F.explode(matched_fields))
    earliest = top_n_per_group(
        matches, ["lookup_field"], EVENT_ORDER, limit, "result_no"
    )
    return earliest.withColumn(
        "mission_metadata_keys", F.coalesce("mission_metadata_keys", F.array())
    )


def build_timelines(events: DataFrame) -> DataFrame:
    """Return one row per correlation id, with its time span and phases. Only phase transitions are collected."""
    correlated = with_metadata_fields(events, "correlation_id", "phase").filter(
        F.col("correlation_id") != ""
    )
    correlated = materialize(
        correlated.select("correlation_id", *EVENT_ORDER, "subject", "phase")
    )
    phase = F.col("phase")
    phase_entry = F.struct(*EVENT_ORDER, "phase")
    event = F.struct(*EVENT_ORDER, "subject")
    previous = before(F.max, F.when(phase.isNotNull(), phase_entry))
    is_transition = phase.isNotNull() & ~phase.eqNullSafe(F.col("previous.phase"))
    first, last = F.min(event), F.max(event)
    summary_aggs = named(
        events=F.count("*"),
        streams=F.count_distinct("stream_name"),
        first_subject=first["subject"],
        last_subject=last["subject"],
        started_at_ns=first["received_at_ns"],
        duration_ns=last["received_at_ns"] - first["received_at_ns"],
        phases=F.sort_array(F.collect_list(F.when(is_transition, phase_entry)))[
            "phase"
        ],
    )
    with_previous = with_window_aggregates(
        correlated, ["correlation_id"], EVENT_ORDER, previous=previous
    )
    return with_previous.groupBy("correlation_id").agg(*summary_aggs)


def trace_causes(events: DataFrame) -> DataFrame:
    """Trace each message's causation chain to its `root_id`, flagging chains that lead into a cycle."""
    with_causation = with_metadata_fields(
        events.filter(F.col("message_id") != ""), "causation_id"
    )
    cause = text.empty_to_null(F.min_by("causation_id", F.struct(*EVENT_ORDER)))
    messages = materialize(
        with_causation.groupBy(F.col("message_id").alias("node")).agg(
            cause.alias("cause")
        )
    )
    parents = messages.select(*named(cause=F.col("node"), parent=F.col("node")))
    is_dangling = F.col("cause").isNotNull() & F.col("parent").isNull()
    resolved = resolve_roots(
        salted_join(messages, parents, ["cause"]).select(
            "node", "parent", is_dangling.alias("dangles")
        )
    )
    has_root = F.col("root").isNotNull()
    window_aggs = {
        "dangling": overall(F.max, "dangles"),
        "tree_size": overall(F.sum, F.lit(1)),
    }
    trees = with_window_aggregates(
        resolved.filter(has_root), ["root"], ["node"], **window_aggs
    )
    status = first_reason({"cycle": ~has_root, "dangling": F.col("dangling")}, "rooted")
    traced = trees.unionByName(resolved.filter(~has_root), allowMissingColumns=True)
    return traced.select(
        *named(message_id=F.col("node"), status=status, root_id=F.col("root")),
        "depth",
        "tree_size",
    )


def cluster_events(events: DataFrame) -> DataFrame:
    """Cluster events that share link values, directly or transitively. A cluster's minimum position identifies it.

    The graph's nodes are link values rather than events: each event connects its own two or three values.
    A value shared by millions of events is therefore a single node, which avoids joining events pairwise.
    """
    link_values = [
        F.concat(F.lit(f"{index}:"), text.empty_to_null(F.col(name)))
        for index, name in enumerate(LINK_FIELDS)
    ]
    link_cols = named(node=F.coalesce(*link_values), links=F.array(*link_values))
    linked = materialize(
        with_metadata_fields(events, *LINK_FIELDS)
        .select(*POSITION, *link_cols)
        .dropna()
    )
    edges = linked.select(
        F.col("node").alias("a"), F.explode("links").alias("b")
    ).filter(F.col("a") != F.col("b"))
    labeled = salted_join(linked.drop("links"), connected_components(edges), ["node"])
    members = materialize(
        labeled.select(*POSITION, F.coalesce("component", "node").alias("component"))
    )
    window_aggs = {
        "anchor": overall(F.min, F.struct(*POSITION)),
        "cluster_size": overall(F.sum, F.lit(1)),
    }
    anchor_cols = named(
        anchor_stream=F.col("anchor.stream_name"),
        anchor_sequence=F.col("anchor.stream_sequence"),
    )
    return with_window_aggregates(
        members, ["component"], POSITION, **window_aggs
    ).select(*POSITION, *anchor_cols, "cluster_size")
