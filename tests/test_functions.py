"""Example-based and property-based tests for column functions and individual operators."""

import json
from functools import partial
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_column
from tests.model import reports
from tests.model import terms as T
from tests.tables import KEYS, time_at, delivery, make_envelopes, make_df
from waybill.functions import deep_json, strict_json, subjects, times
from waybill.operators import payloads, replay
from waybill.operators.batches import Lane, LaneConfig, order_by_lanes
from waybill.sources.config import Key, KeyRing

KEY_RING = KeyRing(Key(name, algorithm, key) for (name, algorithm), key in KEYS.items())
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=10,
)
JSON_FRAGMENTS = [
    *'{}[],:" \n-.01eE',
    '"a"',
    '"a":',
    "null",
    "NaN",
    "999",
    "\\ud800",
    "\\udc00",
    "\\\\",
    "é",
]
PATTERNS = [
    ".".join(tokens)
    for n in (1, 2, 3)
    for tokens in product(["a", "b+", "", "*", ">"], repeat=n)
]


@given(st.lists(JSON_VALUES, max_size=4))
def test_json_round_trips_to_canonical_form(values):
    parse = strict_json.make_strict_parser()
    parsed = [parse(json.dumps(value, indent=1).encode()) for value in values]
    assert strict_json.serialize_canonical_batch(
        [*parsed, parse(b"{")]
    ).to_pylist() == [*map(T.canonical, values), None]


@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map("".join))
def test_strict_json_validation_matches_reference_model(text):
    assert (strict_json.make_strict_parser()(text.encode()) is strict_json.ABSENT) == (
        T.parse_strict_json(text) is T.NOT_JSON
    )


@pytest.mark.parametrize("depth", [901, 5_000, 50_000])
def test_json_supports_arbitrary_nesting_depth(depth):
    parse = strict_json.make_strict_parser()
    text = '{"b": 1.50, "\\u0061": [' * depth + "] }" * depth
    canonical = '{"a":[' * depth + '],"b":1.5}' * depth
    assert strict_json.serialize_canonical_batch(
        [parse(text.encode()), 1]
    ).to_pylist() == [canonical, "1"]
    assert (
        parse(text[:-1].encode())
        is parse(text.replace("[]", '[{"a":1,"a":1}]').encode())
        is strict_json.ABSENT
    )


@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=9).map("".join)
    | JSON_VALUES.map(json.dumps)
)
def test_deep_json_codec_matches_stdlib(text):
    decoder = json.JSONDecoder(object_pairs_hook=dict)

    def round_trip(decode, encode):
        try:
            value, end = decode(text.strip())
        except ValueError:
            return None
        return end == len(text.strip()) and encode(value)

    dumps = partial(json.dumps, sort_keys=True, separators=(",", ":"))
    actual = round_trip(
        partial(deep_json.decode, decoder=decoder),
        partial(deep_json.encode, write_scalar=dumps),
    )
    assert actual == round_trip(decoder.raw_decode, dumps)


def test_subject_patterns_match_reference_model(spark):
    match_flags = F.array(
        *(subjects.matches(F.col("subject"), pattern) for pattern in PATTERNS)
    )
    df = spark.createDataFrame(
        [(subject,) for subject in [*PATTERNS, "a.\n", "a.bb"]], "subject string"
    )
    for subject, actual, is_well_formed in df.select(
        "subject", match_flags, subjects.well_formed(df.subject)
    ).collect():
        assert actual == [T.matches(pattern, subject) for pattern in PATTERNS]
        assert (
            is_well_formed == subjects.is_well_formed(subject) == T.well_formed(subject)
        )


def test_pattern_containment_matches_reference_model():
    for base, pattern in product(filter(T.well_formed, PATTERNS), repeat=2):
        assert subjects.contains(base, pattern) == reports.is_subpattern(
            pattern, base
        ), (base, pattern)


def test_timestamp_parsing_and_formatting_ignore_session_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    micros = times.parse_micros(F.lit("2026-03-08T02:30:00.25"))
    formatted = (
        session.range(1)
        .select(times.format_iso_micros(micros), times.format_iso_millis(micros))
        .first()
    )
    assert tuple(formatted) == (
        "2026-03-08T02:30:00.250000+00:00",
        "2026-03-08T02:30:00.250Z",
    )


@pytest.mark.parametrize(
    ("mode", "formats"),
    [
        ("json_or_envelope", ["json", "text", "bytes"]),
        ("json_only", ["json", None, None]),
        ("text_envelope", ["text", "text", None]),
        ("bytes_envelope", ["bytes", "bytes", "bytes"]),
    ],
)
def test_payload_modes(spark, mode, formats):
    bodies = ['{"a": "é"}'.encode(), "\x7f😀".encode(), b"\xff"]
    rows = payloads.with_payload(
        spark.createDataFrame([(body,) for body in bodies], "body binary"), mode
    ).collect()
    for (body, payload), fmt in zip(rows, formats):
        value = fmt and (
            T.parse_strict_json(body) if fmt == "json" else T.wrap_payload(body, fmt)
        )
        escaped = json.dumps(value, sort_keys=True, separators=(",", ":"))
        assert tuple(payload) == (fmt, fmt and T.canonical(value), fmt and escaped)


def test_lanes_use_weighted_round_robin(spark):
    lanes = LaneConfig(
        [Lane("a", ("a",), 3), Lane("b", ("b",), 1), Lane("c", ("c",), 2)],
        "b",
        reject_unknown=True,
    )
    batch_df = make_envelopes(
        spark,
        *(
            delivery(n, {"Relay-Priority": lane})
            for n, lane in enumerate("cbbbaacaacx")
        ),
    )
    ordered_rows = order_by_lanes(batch_df, lanes).orderBy("write_order").collect()
    assert [row.lane for row in ordered_rows] == ["rejected", *"aaabccabcb"]
    assert [row.write_order for row in ordered_rows] == [None, *range(1, 11)]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("all", [1, 2, 3, 4]),
        ("last", [3, 4]),
        ("last_per_subject", [2, 3, 4]),
        ("new", [4]),
    ],
)
def test_start_policies(spark, policy, expected):
    rows = [
        delivery(1),
        delivery(2),
        delivery(3, subject="b"),
        delivery(4, published_at=time_at(60)),
    ]
    deliveries_df = make_df(
        spark, "deliveries", [*rows, delivery(5, stream_sequence=2)]
    )
    assert (
        collect_column(
            replay.select_by_start_policy(
                deliveries_df, policy, time_at(60).isoformat()
            ),
            "delivery_id",
        )
        == expected
    )
