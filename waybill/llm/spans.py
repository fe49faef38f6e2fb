"""Spark column expressions for finding regex matches as text spans and for replacing spans.

Offsets are 0-based code point positions with exclusive ends. The text is never rescanned from the start for each
span, so a long text with many matches takes about O(n log n).
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.columns import let, literal, record

CONTEXT_CHARS = 48
WIDE_ENCODING, WIDE_BYTES = "UTF-32", 4


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers with a stride-doubling prefix scan."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = literal([2**power for power in range(31)], "array<int>")
    return let(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, as structs of `start`, `end`, `value`, `before` and `after`.

    `before` and `after` hold up to `CONTEXT_CHARS` characters of context, stopping at a neighbouring match.
    A null text has no matches.
    """

    def locate_matches(values: Column) -> Column:
        return let(
            F.split(F.when(F.size(values) > 0, text), pattern),
            lambda gaps: build_spans(values, gaps),
        )

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return record(
                start=end - F.length(values[i]),
                end=end,
                value=values[i],
                before=F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS),
                after=F.substring(gaps[i + 1], 1, CONTEXT_CHARS),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running(segment_lengths, operator.add), build_span)

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0),
        locate_matches,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, which must be sorted by start. Overlapping spans merge and use the first one's replacement."""

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        slice_bytes = F.substring(
            encoded, start * WIDE_BYTES + 1, (end - start) * WIDE_BYTES
        )
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), slice_bytes), WIDE_ENCODING)

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    decode_slice(encoded, prev_end, span["start"]), replacement(span)
                ),
            )

        suffix = decode_slice(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # A fixed-width encoding gives constant-time access to any offset.
    ends = running(spans["end"], F.greatest)
    replaced = let(
        F.encode(text, WIDE_ENCODING),
        lambda encoded: let(ends, lambda max_ends: rebuild_text(encoded, max_ends)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
