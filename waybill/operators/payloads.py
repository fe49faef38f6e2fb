"""Encode message bodies as JSON payloads that can round-trip through any JSON destination."""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.errors import require_choice
from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.arrow_batches import map_slices
from waybill.functions.columns import with_materialized_columns, record
from waybill.functions.json_text import json_string

DEFAULT_MODE = "json_or_envelope"
MODES = (DEFAULT_MODE, "json_only", "text_envelope", "bytes_envelope")
WRAPPER_MEMBERS = ("_relay", "payload")
UNPARSED_PAYLOAD = '{"_relay_unparsed_payload":true}'

_PARSED_BODY_SCHEMA = (
    StructType()
    .add("is_json", "boolean")
    .add("text", "string")
    .add("escaped", "string")
)


class Payload(NamedTuple):
    """A body encoded for a storage mode. All three fields are null if the mode rejects the body.

    `format` is json, text or bytes, `json` is the canonical text of the value to store, and
    `ascii_json` is the same text with all characters outside printable ASCII escaped.
    """

    format: Column
    json: Column
    ascii_json: Column


def with_payload(envelopes: DataFrame, mode: str = DEFAULT_MODE) -> DataFrame:
    """Add a `payload` struct with the fields of `Payload`, unless the column already exists."""
    if "payload" in envelopes.columns:
        return envelopes
    parsed_df = with_materialized_columns(
        envelopes, payload=_parse_body(F.col("body"), mode)
    )
    return parsed_df.withColumn(
        "payload",
        record(
            **_build_stored_payload(F.col("body"), mode, F.col("payload"))._asdict()
        ),
    )


def build_payload(body: Column, mode: str = DEFAULT_MODE) -> Payload:
    """Build the payload as column expressions, for use within a single projection."""
    return _build_stored_payload(body, mode, _parse_body(body, mode))


def build_payloads_by_mode(body: Column) -> dict[str, Payload]:
    """Build the payload for each mode, parsing the body only once."""
    parsed = _parse_body(body, DEFAULT_MODE)
    return {
        mode: (
            build_payload(body, mode)
            if mode == "text_envelope"
            else _build_stored_payload(body, mode, parsed)
        )
        for mode in MODES
    }


def body_display_columns() -> dict[str, Column]:
    """Return columns for displaying a delivery's body on request: text if it is valid UTF-8, otherwise base64."""
    is_text = F.is_valid_utf8(F.col("body").cast("string"))
    return {
        "payload_encoding": F.when(is_text, "utf-8").otherwise("base64"),
        "payload": F.when(is_text, F.col("body").cast("string")).otherwise(
            text.to_base64("body")
        ),
    }


def stored_payload_display_columns() -> dict[str, Column]:
    """Return columns for displaying a stored payload on request, as canonical JSON and without decrypting it."""
    is_present = F.col("payload_json").isNotNull()
    canonical = F.coalesce(
        J.parse("payload_json", J.CANONICAL_TEXT), F.lit(UNPARSED_PAYLOAD)
    )
    return {
        "payload_encoding": F.when(is_present, "json"),
        "payload": F.when(is_present, canonical),
    }


def _parse_body(body: Column, mode: str) -> Column:
    """Parse a body into a struct of `is_json`, `text` and `escaped`.

    `text` is the body as canonical JSON, falling back to a JSON string, or null if the body is not UTF-8.
    `escaped` is the ASCII-escaped form of `text`, or null if the two would be equal.
    """
    require_choice("the payload mode", mode, MODES)
    if mode not in (DEFAULT_MODE, "json_only"):
        quoted = F.when(
            F.is_valid_utf8(body.cast("string")), json_string(body.cast("string"))
        )
        # The Python UDF only runs if the query uses the escaped form.
        escaped = _parse_body(
            F.coalesce(quoted, F.lit("")).cast("binary"), DEFAULT_MODE
        )["escaped"]
        return record(is_json=F.lit(False), text=quoted, escaped=escaped)

    @F.arrow_udf(_PARSED_BODY_SCHEMA)
    def body_as_json(bodies: pa.Array) -> pa.Array:
        return map_slices(_as_json, bodies)

    return body_as_json(body)


def _as_json(bodies: pa.Array) -> pa.Array:
    parse = J.make_strict_parser()
    serialize_ascii = J.make_canonical_serializer(ascii_only=True)
    raw_bodies = bodies.to_numpy(zero_copy_only=False)
    parsed = list(map(parse, raw_bodies))
    values = [
        _decode_utf8(raw_body) if value is J.ABSENT else value
        for raw_body, value in zip(raw_bodies, parsed)
    ]
    json_texts = J.serialize_canonical_batch(values)
    printable_mask = (
        pc.ascii_is_printable(json_texts).fill_null(True).to_numpy(zero_copy_only=False)
    )
    escaped = [
        None if is_printable else serialize_ascii(value)
        for is_printable, value in zip(printable_mask, values)
    ]
    is_json = pa.array([value is not J.ABSENT for value in parsed], pa.bool_())
    return pa.StructArray.from_arrays(
        [is_json, json_texts, pa.array(escaped, pa.string())], _PARSED_BODY_SCHEMA.names
    )


def _decode_utf8(content: bytes) -> object:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return J.ABSENT


def _build_stored_payload(body: Column, mode: str, parsed: Column) -> Payload:
    is_json = parsed["is_json"]
    is_text = parsed["text"].isNotNull()
    json_texts = (parsed["text"], F.coalesce(parsed["escaped"], parsed["text"]))
    if mode == "json_only":
        return Payload(*(F.when(is_json, value) for value in ("json", *json_texts)))
    text_wrappers = [
        _build_wrapper_json(body, "text", "utf-8", quoted) for quoted in json_texts
    ]
    if mode == "text_envelope":
        return Payload(F.when(is_text, "text"), *text_wrappers)
    bytes_wrapper = _build_wrapper_json(
        body, "bytes", "base64", F.concat(F.lit('"'), text.to_base64(body), F.lit('"'))
    )
    if mode == "bytes_envelope":
        return Payload(F.lit("bytes"), bytes_wrapper, bytes_wrapper)
    choices = zip(
        ("json", *json_texts),
        ("text", *text_wrappers),
        ("bytes", bytes_wrapper, bytes_wrapper),
    )
    return Payload(
        *(
            F.when(is_json, json_value).when(is_text, text_value).otherwise(bytes_value)
            for json_value, text_value, bytes_value in choices
        )
    )


def _build_wrapper_json(
    body: Column, payload_format: str, encoding: str, quoted: Column
) -> Column:
    """Build the canonical JSON wrapper for a body that is not stored as JSON. Returns null if `quoted` is null."""
    prefix = (
        f'{{"_relay":{{"payload_encoding":"{encoding}","payload_envelope_version":1,'
        f'"payload_format":"{payload_format}","sha256":"'
    )
    size = F.length(body).cast("string")
    return F.concat(
        F.lit(prefix),
        text.digest(body),
        F.lit('","size_bytes":'),
        size,
        F.lit('},"payload":'),
        quoted,
        F.lit("}"),
    )
