"""Parse untrusted JSON into typed columns in a single pass, with strict validation.

Strict JSON is valid UTF-8 containing exactly one value, with no duplicate keys, NaN, lone surrogates or
numbers outside the double range. Spark's parsers accept trailing content, coerce mistyped members
and rewrite numbers, which would change validation results and custody hashes. Parsing therefore runs in
Arrow batches on Python's C scanner, and all downstream processing uses the typed result in Spark.

An `Extractor` defines the shape of the result. Values that do not have the expected type become null:

    parse("document", StructExtractor(stream=STRING, files=ListExtractor(StructExtractor(size_bytes=INTEGER))))
"""

import binascii
import json
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, compress, count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from waybill.functions import deep_json
from waybill.functions.arrow_batches import map_slices

# Sentinel for a missing member or an unparseable document, since None represents JSON null.
ABSENT = Ellipsis


def iter_levels(value: Any) -> Iterator[list]:
    """Traverse a JSON tree breadth-first from the root, yielding one list of values per depth."""
    level = [value]
    while level:
        yield level
        containers = (node for node in level if type(node) in (dict, list))
        level = list(
            chain.from_iterable(
                node.values() if type(node) is dict else node for node in containers
            )
        )


def make_canonical_serializer(ascii_only: bool = False) -> Callable[[Any], str]:
    """Return a function that serializes a value to JSON with sorted keys and no whitespace."""
    options = {"sort_keys": True, "separators": (",", ":"), "check_circular": False}
    encode = json.JSONEncoder(ensure_ascii=ascii_only, **options).encode

    def serialize(value: Any) -> str:
        try:
            return encode(value)
        except RecursionError:
            return deep_json.encode(value, encode)

    return serialize


def serialize_canonical_batch(values: list) -> pa.Array:
    """Serialize each value to canonical JSON, returning null for ABSENT.

    Encoding the batch in one call takes about half the time. A lone surrogate serves as the delimiter
    because it cannot occur in strict JSON.
    """
    present_mask = [value is not ABSENT for value in values]
    delimited = ["\ud800"] * (2 * sum(present_mask))
    delimited[::2] = compress(values, present_mask)
    texts = iter(f"{make_canonical_serializer()(delimited)[1:-1]},".split(',"\ud800",'))
    return pa.array(
        [next(texts) if is_present else None for is_present in present_mask],
        pa.string(),
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) != len(pairs):
        raise ValueError("repeated key")
    return members


def _with_double_range_check(convert: Callable[[str], float]) -> Callable[[str], float]:
    max_double = sys.float_info.max

    def convert_checked(text: str) -> float:
        number = convert(text)
        if -max_double <= number <= max_double:
            return number
        raise ValueError("number out of range")

    return convert_checked


def make_strict_parser() -> Callable[[bytes], Any]:
    """Return a function that parses strict JSON of any depth and returns ABSENT for invalid input."""
    parse_finite = _with_double_range_check(float)
    hooks = {
        "object_pairs_hook": _reject_duplicate_keys,
        "parse_float": parse_finite,
        "parse_constant": parse_finite,
    }
    # Only long documents can contain an out-of-range integer, so short ones skip that check.
    fast_decoder = json.JSONDecoder(**hooks)
    checked_decoder = json.JSONDecoder(parse_int=_with_double_range_check(int), **hooks)
    max_digits = sys.float_info.max_10_exp
    serialize = make_canonical_serializer()

    def parse_document(document: bytes) -> Any:
        try:
            text = document.decode().strip(" \t\r\n")
            decoder = fast_decoder if len(text) <= max_digits else checked_decoder
            try:
                value, end = decoder.raw_decode(text)
            except RecursionError:
                value, end = deep_json.decode(text, decoder)
            if "\\u" in text:
                # UTF-8 cannot encode a lone surrogate, so this raises if an escape produced one.
                serialize(value).encode()
        except ValueError:
            return ABSENT
        return ABSENT if end < len(text) else value

    return parse_document


class Extractor(ABC):
    """Converts a batch of JSON values into an Arrow array of `data_type`."""

    data_type: DataType

    @abstractmethod
    def build(self, values: list) -> pa.Array:
        """Build an array with one element per input value."""


class ScalarExtractor(Extractor):
    """Applies `convert` to each value, using `absent` as the default for missing values."""

    def __init__(
        self, data_type: DataType, convert: Callable[[Any], Any], absent: Any = None
    ):
        self.data_type = data_type
        self.convert = convert
        self.absent = absent

    def build(self, values: list) -> pa.Array:
        convert, absent = self.convert, self.absent
        converted = [absent if value is ABSENT else convert(value) for value in values]
        return pa.array(converted, to_arrow_type(self.data_type))


class CanonicalJsonExtractor(Extractor):
    """Extracts a value as canonical JSON text. With `objects_only`, non-objects become null."""

    data_type = StringType()

    def __init__(self, objects_only: bool = False):
        self.objects_only = objects_only

    def build(self, values: list) -> pa.Array:
        if self.objects_only:
            values = [value if type(value) is dict else ABSENT for value in values]
        return serialize_canonical_batch(values)


class MultiExtractor(Extractor):
    """Applies several extractors to the same value, producing a struct with one field per extractor."""

    def __init__(self, **shapes: Extractor):
        self.shapes = shapes
        self.data_type = StructType(
            [StructField(name, shape.data_type) for name, shape in shapes.items()]
        )

    def build(self, values: list) -> pa.Array:
        fields = [shape.build(values) for shape in self.shapes.values()]
        return pa.StructArray.from_arrays(fields, list(self.shapes))


class StructExtractor(MultiExtractor):
    """Extracts the named members of a JSON object into a struct."""

    def build(self, values: list) -> pa.Array:
        objects = [value for value in values if type(value) is dict]
        fields = [
            shape.build([obj.get(name, ABSENT) for obj in objects])
            for name, shape in self.shapes.items()
        ]
        counter = count()
        indices = pa.array(
            [next(counter) if type(value) is dict else None for value in values],
            pa.int32(),
        )
        return pa.StructArray.from_arrays(fields, list(self.shapes)).take(indices)


class ListExtractor(Extractor):
    """Extracts the items of a JSON array."""

    def __init__(self, item: Extractor):
        self.item = item
        self.data_type = ArrayType(item.data_type)

    def build(self, values: list) -> pa.Array:
        lists = [value if type(value) is list else () for value in values]
        items = self.item.build(list(chain.from_iterable(lists)))
        return pa.ListArray.from_arrays(
            _list_offsets(lists), items, mask=_type_mismatch_mask(list, values)
        )


class EntriesExtractor(Extractor):
    """Extracts all members of a JSON object as an array of key-value structs."""

    def __init__(self, member: Extractor):
        self.member = member
        self.data_type = ArrayType(
            StructType().add("key", StringType()).add("value", member.data_type)
        )

    def build(self, values: list) -> pa.Array:
        objects = [value if type(value) is dict else {} for value in values]
        keys = pa.array(list(chain.from_iterable(objects)), pa.string())
        members = self.member.build(
            list(chain.from_iterable(map(dict.values, objects)))
        )
        entries = pa.StructArray.from_arrays([keys, members], ["key", "value"])
        return pa.ListArray.from_arrays(
            _list_offsets(objects), entries, mask=_type_mismatch_mask(dict, values)
        )


class PathExtractor(Extractor):
    """Extracts the nested value at a path of object keys."""

    def __init__(self, path: Sequence[str], shape: Extractor):
        self.path = path
        self.shape = shape
        self.data_type = shape.data_type

    def build(self, values: list) -> pa.Array:
        for key in self.path:
            values = [
                value.get(key, ABSENT) if type(value) is dict else ABSENT
                for value in values
            ]
        return self.shape.build(values)


def _type_mismatch_mask(expected_type: type, values: list) -> pa.Array:
    return pa.array([type(value) is not expected_type for value in values], pa.bool_())


def _list_offsets(collections: list) -> pa.Array:
    return pa.array(list(accumulate(map(len, collections), initial=0)), pa.int32())


def _from_base64(value: Any) -> bytes | None:
    if type(value) is not str or len(value) % 4 or value.endswith("==="):
        return None
    try:
        return binascii.a2b_base64(value, strict_mode=True)
    except ValueError:
        return None


_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
}

STRING = ScalarExtractor(
    StringType(), lambda value: value if type(value) is str else None
)
INTEGER = ScalarExtractor(
    LongType(),
    lambda value: value if type(value) is int and -(2**63) <= value < 2**63 else None,
)
NUMBER = ScalarExtractor(
    DoubleType(), lambda value: float(value) if type(value) in (int, float) else None
)
BOOLEAN = ScalarExtractor(
    BooleanType(), lambda value: value if type(value) is bool else None
)
# Decodes standard, padded base64 strings. Any other value becomes null.
BASE64 = ScalarExtractor(BinaryType(), _from_base64)
# The value's JSON type name, which distinguishes a null member from a missing one.
JSON_TYPE = ScalarExtractor(
    StringType(), lambda value: _JSON_TYPE_NAMES.get(type(value), "null")
)
SORTED_KEYS = ScalarExtractor(
    ArrayType(StringType()),
    lambda value: sorted(value) if type(value) is dict else None,
)
OBJECT_TEXT = CanonicalJsonExtractor(objects_only=True)
CANONICAL_TEXT = CanonicalJsonExtractor()


def parse(document: Column | str, extractor: Extractor) -> Column:
    """Parse a string or binary JSON column using `extractor`. Invalid documents are treated as missing."""

    def parse_slice(documents: pa.Array) -> pa.Array:
        parse_document = make_strict_parser()
        contents = documents.to_numpy(zero_copy_only=False)
        return extractor.build(
            [
                ABSENT if content is None else parse_document(content)
                for content in contents
            ]
        )

    @F.arrow_udf(extractor.data_type)
    def parse_strict_json(documents: pa.Array) -> pa.Array:
        return map_slices(parse_slice, documents)

    return parse_strict_json(
        (F.col(document) if isinstance(document, str) else document).cast("binary")
    )


def is_missing_or_null(json_type: Column) -> Column:
    """Return whether a member extracted with `JSON_TYPE` is missing or null."""
    return json_type.isNull() | (json_type == "null")
