"""Field profiling for JSON payloads: paths, types and suitability as keys."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from waybill.functions import strict_json as J
from waybill.functions.columns import named, record
from waybill.operators.envelopes import POSITION, has_position
from waybill.operators.keys import first_per_key
from waybill.operators.skew import salted_join
from waybill.sources.storage import materialize

# Maps each value type to the output column that counts it.
TYPE_COLUMNS = {
    str: "strings",
    int: "numbers",
    float: "numbers",
    bool: "booleans",
    type(None): "nulls",
    dict: "objects",
    list: "arrays",
}


def _members(document: Any) -> list[tuple[str, str, str | None]]:
    """Return (path, type, key) for fields at any depth. Column expressions cannot traverse arbitrary nesting."""
    fields = []
    stack = [("", document)] if type(document) is dict else []
    while stack:
        prefix, node = stack.pop()
        for name, value in node.items():
            if name and "." not in name:
                key = (
                    str(value).strip() if isinstance(value, str | int | float) else None
                )
                fields.append((prefix + name, TYPE_COLUMNS[type(value)], key or None))
                if type(value) is dict:
                    stack.append((f"{prefix}{name}.", value))
    return fields


_MEMBERS = J.ScalarExtractor(
    ArrayType(
        StructType().add("path", "string").add("type", "string").add("key", "string")
    ),
    _members,
)


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Return one row per subject family and dotted field path, using the first delivery of each position.

    Arrays are not traversed. Values are pre-aggregated by key to avoid skew from frequent fields or values.
    """
    family = F.substring_index("subject", ".", 1).alias("family")
    positioned_df = deliveries.filter(has_position()).select(
        *POSITION, "delivery_id", family, "body"
    )
    messages = first_per_key(positioned_df, POSITION)
    # Add an empty-path sentinel to every message so the same pass also counts messages.
    sentinel = record(path=F.lit(""), type=F.lit(""), key=F.lit(None).cast("string"))
    parsed_fields = F.coalesce(J.parse("body", _MEMBERS), F.array())
    fields_df = messages.select(
        "family", F.inline(F.array_append(parsed_fields, sentinel))
    )
    types = list(dict.fromkeys(TYPE_COLUMNS.values()))
    key_stats = fields_df.groupBy("family", "path", "key").agg(
        F.count("*").alias("times"),
        *(F.count_if(F.col("type") == name).alias(name) for name in types),
    )
    keyed_count = F.sum(F.when(F.col("key").isNotNull(), F.col("times")).otherwise(0))
    aggs = named(
        **{name: F.sum(name) for name in ("times", *types)},
        keyed=keyed_count,
        distinct_keys=F.count("key"),
    )
    path_stats = materialize(key_stats.groupBy("family", "path").agg(*aggs))
    message_counts = path_stats.filter(F.col("path") == "").select(
        "family", F.col("times").alias("messages")
    )
    profile_df = salted_join(
        path_stats.filter(F.col("path") != ""), message_counts, ["family"], "inner"
    )
    return profile_df.select(
        "family", "path", "messages", *types, "keyed", "distinct_keys"
    )
