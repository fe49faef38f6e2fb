"""Vectorized pre-tokenization of an Arrow slice matches applying the split regex to each text."""

from itertools import product

import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import EDGE_CASE_TEXTS
from waybill.errors import ConfigError
from waybill.llm.pre_tokens import SPLIT_PATTERN, validate_pattern, make_splitter

SHORT_TEXTS = [
    "".join(parts)
    for size in range(6)
    for parts in product("' \n\u3000slé1!", repeat=size)
]
CONTRACTION_TEXTS = [
    "".join(parts)
    for parts in product(["'", " ", "a", "S", "t", "re", "ve", "m", "d", "r"], repeat=4)
]
TRUNCATED_TEXTS = ["it'", "s", "we'r", "e", "a ", "b", "", "  ", "c", "'"]


@pytest.mark.parametrize(
    "texts",
    [
        SHORT_TEXTS,
        CONTRACTION_TEXTS,
        TRUNCATED_TEXTS,
        EDGE_CASE_TEXTS[1:],
        [""],
        ["", ""],
    ],
)
@pytest.mark.parametrize("string_type", [pa.string(), pa.large_string()])
def test_splitter_matches_regex_for_default_pattern(texts, string_type):
    sliced = pa.array(["before", *texts, "after"], string_type)[1:-1]
    matches = map(regex.compile(SPLIT_PATTERN).findall, texts)
    assert make_splitter(SPLIT_PATTERN)(sliced).to_pylist() == [
        list(map(str.encode, tokens)) for tokens in matches
    ]


def test_rejects_pattern_with_capture_groups():
    with pytest.raises(ConfigError):
        validate_pattern(r"(a)b|.")
