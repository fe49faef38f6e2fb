"""Subject pattern matching on dot-separated tokens: `*` matches one token and a trailing `>` matches one or more."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.columns import any_of, case_when
from waybill.functions.text import WHITE_SPACE

_TOKEN_REGEX = rf"(?:\*|[^.*>{WHITE_SPACE}]++)"
_WELL_FORMED_REGEX = rf"(?:{_TOKEN_REGEX}\.)*+(?:{_TOKEN_REGEX}|>)"


def is_well_formed(pattern: str) -> bool:
    """Check that the pattern has no empty tokens or whitespace, wildcards only as whole tokens, and `>` only last."""
    return re.fullmatch(_WELL_FORMED_REGEX, pattern) is not None


def well_formed(subject: Column) -> Column:
    """Apply the `is_well_formed` check to a column."""
    return subject.rlike(rf"^{_WELL_FORMED_REGEX}\z")


def _pattern_to_regex(pattern: str) -> str:
    """Convert a pattern to a regex for whole subjects that behaves the same in Python and on the JVM."""
    wildcards = {"*": r"[^.]*+", ">": r"(?s:.*+)"}
    return r"\.".join(
        wildcards.get(token) or re.escape(token) for token in pattern.split(".")
    )


def contains(base: str, pattern: str) -> bool:
    """Return whether `base` matches every subject that `pattern` can match. Both must be well-formed."""
    is_broader_than_base = pattern.endswith(">") and not base.endswith(">")
    return (
        not is_broader_than_base
        and re.fullmatch(_pattern_to_regex(base), pattern) is not None
    )


def matches(subject: Column, pattern: str) -> Column:
    """Return whether the subject matches. Literal prefixes use plain comparisons for Parquet predicate pushdown."""
    tokens = pattern.split(".")
    wildcard_indices = [
        index for index, token in enumerate(tokens) if token in ("*", ">")
    ]
    if not wildcard_indices:
        return subject == pattern
    if ">" in tokens[:-1]:
        return F.lit(False)
    has_prefix = subject.startswith(
        "".join(f"{token}." for token in tokens[: wildcard_indices[0]])
    )
    return (
        has_prefix & subject.rlike(rf"^{_pattern_to_regex(pattern)}\z")
        if "*" in tokens
        else has_prefix
    )


def matches_any(subject: Column, patterns: Iterable[str]) -> Column:
    """Return whether the subject matches at least one of the patterns."""
    return any_of(matches(subject, pattern) for pattern in patterns)


def first_match(
    subject: Column, cases: Iterable[tuple[str, object]], default: object = None
) -> Column:
    """Return the value for the first matching pattern, even if that value is null."""
    return case_when(
        ((matches(subject, pattern), value) for pattern, value in cases), default
    )


def candidate_patterns(tokens: Column, patterns: Sequence[str]) -> Column:
    """Build the pattern that would match these tokens for each wildcard layout in `patterns`.

    Hundreds of well-formed patterns share a handful of layouts, so all rules for a subject can be found
    with a few key lookups instead of testing every rule.
    """
    layouts = {
        tuple(token if token in ("*", ">") else "" for token in pattern.split("."))
        for pattern in patterns
    }
    num_tokens = F.size(tokens)
    token_cols = [
        F.get(tokens, index) for index in range(max(map(len, layouts), default=0))
    ]
    candidates = []
    for layout in sorted(layouts):
        length_matches = (
            num_tokens >= len(layout)
            if layout[-1] == ">"
            else num_tokens == len(layout)
        )
        parts = [
            F.lit(wildcard) if wildcard else token
            for wildcard, token in zip(layout, token_cols)
        ]
        candidates.append(F.when(length_matches, F.concat_ws(".", *parts)))
    return F.array(*candidates).cast("array<string>")


def family(subject: Column) -> Column:
    """Return the first two non-empty tokens followed by `.*`, or the subject unchanged if it has fewer."""
    tokens = F.array_remove(F.split(subject, r"\."), "")
    return F.when(F.size(tokens) < 2, subject).otherwise(
        F.concat_ws(".", F.slice(tokens, 1, 2), F.lit("*"))
    )
