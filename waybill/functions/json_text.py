"""Serialize columns to canonical JSON: sorted keys, no whitespace, nulls preserved, lowercase escapes.

Strings, integers, booleans and their arrays use Spark's built-in serializer. Doubles and free-form
values are serialized beforehand and embedded as `RawJson`.
"""

import json
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.columns import literal, record

# Control character escapes that contain a hex letter, which Spark writes in uppercase.
_UPPERCASE_ESCAPES = (
    r"\u000B",
    r"\u000E",
    r"\u000F",
    r"\u001A",
    r"\u001B",
    r"\u001C",
    r"\u001D",
    r"\u001E",
    r"\u001F",
)
# Temporarily replace escaped backslashes with NUL, which never occurs in JSON text, so only real escapes change.
_ESCAPE_REPLACEMENTS = [
    ("\\\\", "\0"),
    *((escape, escape.lower()) for escape in _UPPERCASE_ESCAPES),
    ("\0", "\\\\"),
]


class RawJson(NamedTuple):
    """A member value that is already serialized as JSON. SQL null is written as JSON null."""

    text: Column | str


def to_json(value: Column) -> Column:
    """Serialize a struct, map or array to JSON, preserving nulls. Binary values are written as base64."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_canonical_json(value: Column) -> Column:
    """Serialize a struct, map or array to canonical JSON. Members must already be sorted by key."""
    text = to_json(value)
    replacements = literal(_ESCAPE_REPLACEMENTS, "array<array<string>>")
    normalized = F.aggregate(
        replacements,
        text,
        lambda acc, pair: F.replace(acc, F.get(pair, 0), F.get(pair, 1)),
    )
    return F.when(
        text.contains(r"\u000") | text.contains(r"\u001"), normalized
    ).otherwise(text)


def json_string(text: Column | str) -> Column:
    """Serialize the text as a JSON string, including the quotes."""
    return F.btrim(to_canonical_json(F.array(text)), F.lit("[]"))


def json_object_from_entries(entries: Column | str) -> Column:
    """Build a canonical JSON object from (key, value) string pairs with unique keys."""
    return to_canonical_json(F.map_from_entries(F.sort_array(entries)))


def json_array(items: Column | str) -> Column:
    """Build a JSON array from items that are already serialized as JSON."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))


def json_object(**members: Column | str | RawJson) -> Column:
    """Build a canonical JSON object from the given members. A plain string is treated as a column name."""
    sorted_members = dict(sorted(members.items()))
    if not any(isinstance(value, RawJson) for value in sorted_members.values()):
        return to_canonical_json(record(**sorted_members))
    parts = []
    for is_raw, group in groupby(
        sorted_members.items(), key=lambda member: isinstance(member[1], RawJson)
    ):
        if is_raw:
            for name, value in group:
                parts.append(
                    F.concat(
                        F.lit(f"{json.dumps(name)}:"),
                        F.coalesce(value.text, F.lit("null")),
                    )
                )
        else:
            object_bytes = to_canonical_json(record(**dict(group))).cast("binary")
            parts.append(
                F.substring(object_bytes, 2, F.length(object_bytes) - 2).cast("string")
            )
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
