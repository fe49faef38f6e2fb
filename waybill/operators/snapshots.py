"""Validate worker metrics snapshots, flatten them into rows, and filter them for export."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions import strict_json as J
from waybill.functions import times
from waybill.functions.columns import (
    any_of,
    first_reason,
    null_as_false,
    literal,
    with_materialized_columns,
    record,
)
from waybill.sources.config import MetricSpec

SNAPSHOT_SCHEMA = "relay.metrics.snapshot.v1"
NAMESPACE = "relay"
MAX_SNAPSHOT_BYTES = 1_048_576
MAX_EPOCH_SECONDS = 9e9
MAX_LABELS = 4
STATISTICS = ("count", "sum", "min", "max", "last")
LABEL_PAIRS_TYPE = "array<struct<key: string, value: string>>"
LABEL_NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]{0,63}\z"
LABEL_VALUE_PATTERN = r"^[A-Za-z_][A-Za-z0-9_.-]{0,63}\z"

_STATISTIC_FIELD = J.ScalarExtractor(J.NUMBER.data_type, J.NUMBER.convert, absent=0.0)
_LABELED_METRIC_RECORD = J.StructExtractor(
    kind=J.STRING, name=J.STRING, value=J.NUMBER, labels=J.EntriesExtractor(J.STRING)
)
_SNAPSHOT_RECORD = J.StructExtractor(
    schema=J.STRING,
    generated_at_epoch_seconds=J.NUMBER,
    counters=J.EntriesExtractor(J.NUMBER),
    gauges=J.EntriesExtractor(J.NUMBER),
    observations=J.EntriesExtractor(
        J.StructExtractor(**dict.fromkeys(STATISTICS, _STATISTIC_FIELD))
    ),
    labeled_metrics=J.MultiExtractor(
        kind=J.JSON_TYPE, entries=J.ListExtractor(_LABELED_METRIC_RECORD)
    ),
)


def get_spec_field(
    specs: Sequence[MetricSpec], field: str, metric_name: Column | str
) -> Column:
    """Look up a field in a metric's spec, returning null if the metric has no spec."""
    return F.try_element_at(
        literal(
            {spec.name: getattr(spec, field) for spec in specs}, "map<string, string>"
        ),
        metric_name,
    )


def validate(snapshots: DataFrame, specs: Sequence[MetricSpec]) -> DataFrame:
    """Deduplicate and validate snapshots, adding the parsed `content` and a `problem` code (null if valid).

    Valid snapshots also get `snapshot_micros`, their timestamp rounded to the millisecond, and
    `age_seconds`, their age at collection time.
    """
    within_size_limit = F.octet_length("document") <= MAX_SNAPSHOT_BYTES
    parsed = snapshots.distinct().withColumn(
        "content",
        J.parse(F.when(within_size_limit, F.col("document")), _SNAPSHOT_RECORD),
    )
    validated = with_materialized_columns(
        parsed, problem=_validation_error(tuple(specs))
    )
    generated_at = F.when(
        F.col("problem").isNull(), F.col("content.generated_at_epoch_seconds")
    )
    timestamped = validated.withColumn(
        "snapshot_micros", F.round(generated_at * 1000).cast("long") * 1000
    )
    age = times.elapsed_seconds(F.col("snapshot_micros"), F.unix_micros("collected_at"))
    return timestamped.withColumn("age_seconds", age).drop("document")


@cache
def _validation_error(specs: tuple[MetricSpec, ...]) -> Column:
    labeled = F.col("content.labeled_metrics")
    checks = {
        "missing_or_too_large": F.octet_length("document") <= MAX_SNAPSHOT_BYTES,
        "not_json_object": F.col("content").isNotNull(),
        "wrong_schema": F.col("content.schema") == SNAPSHOT_SCHEMA,
        "bad_time": F.col("content.generated_at_epoch_seconds").between(
            0, MAX_EPOCH_SECONDS
        ),
        "bad_counters": F.forall("content.counters.value", F.isnotnull),
        "bad_gauges": F.forall("content.gauges.value", F.isnotnull),
        "bad_observations": F.forall("content.observations.value", _is_valid_summary),
        "bad_labeled_metrics": J.is_missing_or_null(labeled["kind"])
        | _are_valid_labeled_metrics(labeled["entries"], specs),
    }
    return first_reason(
        {reason: ~null_as_false(passed) for reason, passed in checks.items()}
    )


def _is_valid_summary(summary: Column) -> Column:
    return ~any_of(summary[statistic].isNull() for statistic in STATISTICS)


def _are_valid_labeled_metrics(entries: Column, specs: Sequence[MetricSpec]) -> Column:
    def is_valid(entry: Column) -> Column:
        kind = entry["kind"]
        value = entry["value"]
        labels = entry["labels"]
        return (
            (get_spec_field(specs, "kind", entry["name"]) == kind)
            & (
                ((kind == "counter") & (value >= 0))
                | ((kind == "gauge") & value.isNotNull())
            )
            & F.size(labels).between(1, MAX_LABELS)
            & F.forall(
                labels,
                lambda label: label["key"].rlike(LABEL_NAME_PATTERN)
                & label["value"].rlike(LABEL_VALUE_PATTERN),
            )
        )

    series_keys = F.transform(
        entries, lambda entry: F.struct(entry["name"], F.sort_array(entry["labels"]))
    )
    return F.forall(entries, is_valid) & (
        F.size(F.array_distinct(series_keys)) == F.size(entries)
    )


def filter_valid(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that passed validation."""
    return snapshots.filter(F.col("problem").isNull())


def flatten_metrics(
    snapshots: DataFrame, specs: Sequence[MetricSpec], include_legacy: bool = False
) -> DataFrame:
    """Flatten valid snapshots into one row per counter, gauge, labeled series and observation statistic.

    `metric` is the base name and `name` appends the statistic. `label_pairs` is sorted by label name and
    `labels` is its string form. `known` is true if a spec matches both the metric's name and its kind.
    """
    nested = filter_valid(snapshots).select(
        "*", "content.generated_at_epoch_seconds", _build_metric_array().alias("_rows")
    )
    flattened = nested.select("*", F.inline_outer("_rows")).drop(
        "content", "_rows", "problem"
    )
    aliases = [
        replace(spec, name=spec.legacy_name) for spec in specs if spec.legacy_name
    ]
    excluded_names, specs = (
        ([], [*aliases, *specs])
        if include_legacy
        else ([alias.name for alias in aliases], specs)
    )
    statistic = F.when(F.col("statistic") != "", F.col("statistic"))
    return flattened.filter(
        F.col("metric").isNotNull() & ~F.col("metric").isin(excluded_names)
    ).withColumns(
        {
            "name": F.concat_ws(".", "metric", statistic),
            "export_name": F.concat_ws("_", F.lit(NAMESPACE), "metric", statistic),
            "labels": format_labels("{}={}", ","),
            "known": null_as_false(
                get_spec_field(specs, "kind", "metric") == F.col("kind")
            ),
            "description": F.coalesce(
                get_spec_field(specs, "description", "metric"), F.lit("")
            ),
        }
    )


@cache
def _build_metric_array() -> Column:
    empty_labels = F.array().cast(LABEL_PAIRS_TYPE)

    def build_row(
        kind: Column,
        metric: Column,
        value: Column,
        statistic: str = "",
        label_pairs: Column = empty_labels,
    ) -> Column:
        return record(
            kind=kind,
            metric=metric,
            statistic=F.lit(statistic),
            label_pairs=label_pairs,
            value=value,
        )

    def build_unlabeled_rows(kind: str) -> Column:
        return F.transform(
            f"content.{kind}s",
            lambda entry: build_row(F.lit(kind), entry["key"], entry["value"]),
        )

    def build_labeled_row(entry: Column) -> Column:
        return build_row(
            entry["kind"],
            entry["name"],
            entry["value"],
            label_pairs=F.sort_array(entry["labels"]),
        )

    def build_observation_rows(entry: Column) -> Column:
        return F.array(
            *(
                build_row(
                    F.lit("observation"), entry["key"], entry["value"][name], name
                )
                for name in STATISTICS
            )
        )

    return F.concat(
        build_unlabeled_rows("counter"),
        build_unlabeled_rows("gauge"),
        F.flatten(F.transform("content.observations", build_observation_rows)),
        F.coalesce(
            F.transform("content.labeled_metrics.entries", build_labeled_row), F.array()
        ),
    )


def format_labels(
    template: str,
    separator: str = "",
    clean: Callable[[Column], Column] = lambda text: text,
) -> Column:
    """Format each label's name and value with `template` and join the results in name order."""
    prefix, infix, suffix = map(F.lit, template.split("{}"))

    def format_pair(pair: Column) -> Column:
        return F.concat(prefix, clean(pair["key"]), infix, clean(pair["value"]), suffix)

    return F.array_join(F.transform("label_pairs", format_pair), separator)


def matches_glob(name: Column, globs: Sequence[str]) -> Column:
    """Check whether `name` matches any case-sensitive glob. `*` matches any text and `?` one character."""
    escaped = (re.sub(r"[\\%_]", r"\\\g<0>", glob) for glob in globs)
    return any_of(
        name.like(glob.replace("*", "%").replace("?", "_")) for glob in escaped
    )


@dataclass(frozen=True)
class MetricPolicy:
    """Export policy that filters metric rows by name using allow and deny globs.

    Deny takes precedence, and nothing is exported by default. If `stale_seconds` is set, snapshots older than
    that at collection time are excluded. With `include_legacy`, metrics are also exported under their legacy names.
    """

    allow: tuple[str, ...] = ()
    deny: tuple[str, ...] = ()
    labeled: bool = True
    observations: bool = True
    stale_seconds: float | None = None
    include_legacy: bool = False

    def __post_init__(self) -> None:
        require(
            self.stale_seconds is None or self.stale_seconds >= 0,
            "an age cannot be negative",
        )

    def finds_stale(self) -> Column:
        """Check whether a valid snapshot is too old to be exported."""
        return (
            F.lit(False)
            if self.stale_seconds is None
            else F.col("age_seconds") > self.stale_seconds
        )

    def approves(self) -> Column:
        """Check whether the policy allows a metric row to be exported."""
        name = F.col("name")
        return (
            matches_glob(name, self.allow)
            & ~matches_glob(name, self.deny)
            & ~self.finds_stale()
            & ((F.size("label_pairs") == 0) | self.labeled)
            & ((F.col("kind") != "observation") | self.observations)
        )
