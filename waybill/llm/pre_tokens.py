"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently.

Custom patterns are matched one text at a time. The default pattern only separates runs of letters, digits, symbols
and whitespace, so it is vectorized over a whole slice, without creating a Python object per pre-token. It classifies
letters and digits using Arrow's Unicode tables, which agree with tiktoken's; the `regex` package, used for custom
patterns, may recognize newer characters.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from waybill.errors import require
from waybill.llm.batches import lists, sizes_to_offsets
from waybill.llm.code_points import CodePoints

# The pre-tokens of the default vocabulary: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SIGN, LETTER, DIGIT, BLANK, TEXT_END = range(5)


def validate_pattern(pattern: str) -> None:
    """Reject patterns with capturing groups, for which `findall` would not return full matches."""
    require(
        regex.compile(pattern).groups == 0,
        "the split pattern must have no capturing groups",
    )


def make_splitter(pattern: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits non-null texts into matches as UTF-8 bytes. An empty text has no matches."""
    return (
        _split_with_default_pattern
        if pattern == SPLIT_PATTERN
        else partial(_split_with_regex, pattern)
    )


def _split_with_regex(pattern: str, texts: pa.Array) -> pa.ListArray:
    compiled = regex.compile(pattern)
    # Releasing the GIL around every match would nearly double the splitting time.
    pre_tokens = [
        pa.array(compiled.findall(text, concurrent=False), pa.binary())
        for text in texts.to_pylist()
    ]
    return lists(
        sizes_to_offsets([len(matches) for matches in pre_tokens]),
        pa.concat_arrays(pre_tokens),
    )


def _split_with_default_pattern(texts: pa.Array) -> pa.ListArray:
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    # Every byte except a UTF-8 continuation byte starts a character.
    is_boundary = data & 0xC0 != 0x80
    np.place(is_boundary, is_boundary.copy(), _find_token_starts(CodePoints.of(texts)))
    offsets = np.flatnonzero(np.append(is_boundary, True))
    pre_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return lists(
        np.searchsorted(offsets, sizes_to_offsets(pc.binary_length(texts).to_numpy())),
        pre_tokens,
    )


def _find_token_starts(code_points: CodePoints) -> np.ndarray:
    """Return a boolean mask of the characters that start a match of the default pattern."""
    codes = code_points.codes
    char_classes = code_points.by_alphabet(_classify_characters, np.uint8)
    text_ends = code_points.offsets[1:] - 1
    char_classes[text_ends] = TEXT_END
    is_start = char_classes != np.roll(char_classes, 1)
    # The last whitespace character before a non-whitespace run is its own token, or starts that run if it is a space.
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == BLANK) & (char_classes[1:] < BLANK)
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = True, codes[
        last_whitespace
    ] != ord(" ")
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for contraction in CONTRACTIONS:
        candidates = codes.take(
            apostrophes[:, None] + np.arange(len(contraction)), mode="clip"
        )
        match_starts = apostrophes[
            (candidates == list(map(ord, contraction))).all(axis=1)
        ]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )
    return np.delete(is_start, text_ends)


def _classify_characters(alphabet: list[str]) -> np.ndarray:
    characters = pa.array(alphabet)
    is_letter, is_digit = (
        np.asarray(predicate(characters))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    is_whitespace = np.isin(
        list(map(ord, alphabet)),
        list(map(ord, regex.findall(r"\s", "".join(alphabet)))),
    )
    return np.select([is_letter, is_digit, is_whitespace], [LETTER, DIGIT, BLANK], SIGN)
