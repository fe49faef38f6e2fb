"""Represent a batch of texts as a NumPy array of code points for vectorized word splitting and hashing."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.batches import sizes_to_offsets, mix64

# The multiplier is odd, so it is invertible modulo 2**64. The inverse normalizes a rolling hash to its span's start.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 2**64)
# Intermediate arrays use about 60 bytes per character in a window, regardless of text length.
WINDOW_CHARACTERS = 2**18
_WORD_BOUNDARY = re.compile(r"[\s，、。]")


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Return each text's start offset and the final end offset, counting a newline separator after every text."""
    return sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def _join_texts(texts: pa.Array) -> str:
    return "\n".join([*texts.to_pylist(), ""])


def windows(texts: pa.Array) -> Iterator["CodePoints"]:
    """Split the concatenated texts into windows at word boundaries.

    A newline follows each text so that no word spans two texts. Only words longer than a window are split.
    """
    joined_text = _join_texts(texts)
    offsets = text_offsets(texts)
    start = 0
    while start < len(joined_text):
        boundary = _WORD_BOUNDARY.search(
            joined_text, start + WINDOW_CHARACTERS, start + 2 * WINDOW_CHARACTERS
        )
        end = boundary.end() if boundary else start + 2 * WINDOW_CHARACTERS
        yield CodePoints(joined_text[start:end], start, offsets)
        start = end


class CodePoints:
    """Code points of a window starting at `origin`. Positions and text `offsets` are relative to that origin."""

    def __init__(self, window: str, origin: int, offsets: np.ndarray):
        self.codes = np.frombuffer(window.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.origin = origin
        self.offsets = offsets - origin
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    @classmethod
    def of(cls, texts: pa.Array) -> "CodePoints":
        """Build a single window containing all the texts."""
        return cls(_join_texts(texts), 0, text_offsets(texts))

    def each(self, func: Callable[[str], object], dtype: type = bool) -> np.ndarray:
        """Map `func` over the characters, calling it once per distinct character."""
        return self.by_alphabet(lambda alphabet: list(map(func, alphabet)), dtype)

    def by_alphabet(
        self, func: Callable[[list[str]], list | np.ndarray], dtype: type
    ) -> np.ndarray:
        """Map characters through a lookup table built by one call to `func` with all distinct characters."""
        lookup = np.zeros(self._alphabet[-1] + 1, dtype)
        lookup[self._alphabet] = func(list(map(chr, self._alphabet)))
        return lookup[self.codes]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Count the marked characters of each text in this window, including its trailing newline."""
        boundaries = self.offsets.clip(0, len(marked))
        counts = np.zeros(len(self.offsets) - 1, np.int64)
        text_indices = np.flatnonzero(np.diff(boundaries))
        counts[text_indices] = np.add.reduceat(
            marked, boundaries[text_indices], dtype=np.int32
        )
        return counts

    def hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes a case-insensitive hash of each [start, end) span in constant time."""
        lowercase_codes = self.each(lambda char: ord(char.lower()[0]) + 1, np.uint64)
        powers, inverse_powers = (
            np.cumprod(np.full(len(lowercase_codes), base, np.uint64))
            for base in (HASH_MULTIPLIER, HASH_MULTIPLIER_INVERSE)
        )
        prefix_sums = np.cumulative_sum(lowercase_codes * powers, include_initial=True)
        return lambda starts, ends: mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of marked characters."""
    boundaries = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
