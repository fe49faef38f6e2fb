"""PII detection by bootstrapped contextual extraction, using only DataFrame operations.

Validated email addresses, IP addresses, card and phone numbers are the *seeds*, along with values assigned to
keywords such as "password". Every seed and every other identifier-like *candidate* generates lexical patterns from
its surrounding words, such as "call me at {}". Patterns and instances form a bipartite graph whose two sides are
scored alternately: a pattern by the average score of its instances, and an instance by its best reliable pattern.
This discovers identifiers of unknown format, which in turn provide evidence for further patterns.

A pattern is used only if its context precedes a candidate in a minimum fraction of its occurrences, which excludes
words such as "of". A value is flagged where its context indicates PII, and elsewhere only if most of its contexts do.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import null_as_false, let, named, record
from waybill.functions.text import ascii_lower
from waybill.llm.rows import (
    broadcast_or_salted_join,
    document_key,
    pack_row,
    unpack_row,
)
from waybill.llm.spans import matches, replace_spans
from waybill.operators.skew import salted_join
from waybill.sources.storage import materialize


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."), lambda octet: null_as_false(octet.try_cast("int") <= 255)
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    def passes_luhn(digits: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(digits), "").cast("array<int>"), luhn_term
        )
        return (
            F.aggregate(terms, F.lit(0), lambda total, digit: total + digit) % 10 == 0
        )

    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class PiiFormat(NamedTuple):
    """A known PII format: a required substring (`sign`) used as a prefilter, a regex, and a match validator."""

    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. They keep long runs from overflowing the regex
# engine's stack or being rescanned from every position.
PII_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": PiiFormat(".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": PiiFormat("", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": PiiFormat("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
SECRET, IDENTIFIER = "secret", "identifier"
PII_KINDS = [*PII_FORMATS, SECRET, IDENTIFIER]

# A candidate is a number with optional group separators, or a token containing a digit or an at sign.
TOKEN_CHARACTER = r"[\p{L}\p{N}_@.+-]"
GROUPED_NUMBER_PATTERN = (
    r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){5,30}+(?![\p{L}\p{N}_@]|-\p{L})"
)
MIXED_TOKEN_PATTERN = (
    rf"(?=[\p{{L}}_.+-]*+[0-9@]){TOKEN_CHARACTER}{{5,}}[\p{{L}}\p{{N}}]"
)
CANDIDATE_PATTERN = (
    rf"(?<!{TOKEN_CHARACTER})(?:{GROUPED_NUMBER_PATTERN}|{MIXED_TOKEN_PATTERN})"
)
MENTION_PREFILTER_PATTERN = "[0-9@]"
# Keywords that indicate a credential when a value is assigned to them.
SECRET_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']?+\s*+[:=]\s*+["']?+"""
)
# The value ends at its closing quote, or otherwise at whitespace.
SECRET_ASSIGNMENT_PATTERN = rf"""{SECRET_PREFIX_PATTERN}(?:(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|[^\s"']\S{{5,}}+)"""
CONTEXT_WORD_PATTERN = r"\p{L}++[^\p{L}\p{N}]*+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for discovering identifiers of unknown format.

    A pattern's confidence is the sum of its distinct instances' scores divided by (instance count + `doubt`), where
    `doubt` is a smoothing term that discounts low support. A pattern is reliable at `min_confidence` or above. Seeds
    score 1; other instances score `decay` times their best reliable pattern's confidence, which limits semantic drift.

    A candidate must follow at least `min_coverage` of all occurrences of a pattern's context. A value is flagged
    everywhere once `min_telling` of its distinct contexts indicate PII; for a plain number or date, `doubt` is added
    to the denominator.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 3.0
    decay: float = 0.95
    min_coverage: float = 0.1
    min_telling: float = 0.5

    def __post_init__(self) -> None:
        require(self.iterations >= 1, "bootstrapping needs an iteration at least")
        fractions = (
            self.min_confidence,
            self.decay,
            self.min_coverage,
            self.min_telling,
        )
        require(
            all(0 < fraction <= 1 for fraction in fractions),
            "confidence, decay, coverage and telling must be shares",
        )


class PiiFindings(NamedTuple):
    """The `documents` with their `spans`, and the reliable `patterns` with their confidence and instance count."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PiiFindings:
    """Add the PII `spans` (`kind`, `start`, `end`) in each document's full text, sorted by start and kind.

    Matches of known formats are always kept, even if they overlap. `secret` and `identifier` spans are added unless
    a known format matches exactly the same span. `seeds` can supply more known identifiers in a `value` column.

    Null and empty texts have no spans. Rows are keyed by id and text, so null or duplicate ids are safe and duplicate
    rows get the same spans. Duplicates add no evidence, as each instance counts once per pattern. All columns are
    preserved, except that an existing `spans` column is replaced. Empty input produces empty output.
    """
    passes_prefilter = null_as_false(
        F.col("text").rlike(MENTION_PREFILTER_PATTERN)
        | _has_secret_prefix(F.col("text"))
    )
    mentions = materialize(_extract_mentions(docs.filter(passes_prefilter)))
    user_seeds = (
        mentions.select("instance").limit(0)
        if seeds is None
        else seeds.select(F.xxhash64("value"))
    )
    all_seeds = (
        mentions.filter(_is_seed()).select("instance").union(user_seeds).distinct()
    )
    patterns = _find_reliable_patterns(
        _build_pattern_graph(mentions, docs, bootstrap), all_seeds, bootstrap
    )

    # Materialized sizes let Spark decide whether to broadcast; texts that fail the prefilter are never shuffled.
    accepted = _filter_accepted_mentions(mentions, patterns, user_seeds, bootstrap)
    doc_spans = accepted.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))).alias("found")
    )
    joined = (
        pack_row(docs.filter(passes_prefilter), key=document_key())
        .join(doc_spans, "key", "left")
        .drop("key")
    )
    all_docs = joined.unionByName(
        pack_row(docs.filter(~passes_prefilter)), allowMissingColumns=True
    )
    return PiiFindings(
        unpack_row(all_docs.withColumn("spans", _build_spans(F.col("found"))), "spans"),
        patterns,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as `<email>`. Text without spans, including null, is unchanged."""
    return replace_spans(
        text, spans, lambda span: F.concat(F.lit("<"), span["kind"], F.lit(">"))
    )


def _has_secret_prefix(text: Column) -> Column:
    return (text.contains(":") | text.contains("=")) & text.rlike(SECRET_PREFIX_PATTERN)


def _is_seed() -> Column:
    return F.col("rank") < PII_KINDS.index(IDENTIFIER)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per valid match, secret and candidate. Values are stored only as hashes."""
    text = F.col("text")

    def with_rank(match_array: Column, kind: str) -> Column:
        return F.transform(
            match_array,
            lambda match: match.withField("rank", F.lit(PII_KINDS.index(kind))),
        )

    def find_valid_matches(pii_format: PiiFormat) -> Column:
        raw_matches = matches(
            F.when(text.contains(pii_format.sign), text), pii_format.pattern
        )
        return F.filter(raw_matches, lambda match: pii_format.is_valid(match["value"]))

    def strip_secret_prefix(match: Column) -> Column:
        prefix = F.regexp_substr(match["value"], F.lit(SECRET_PREFIX_PATTERN))
        value = F.substr(match["value"], F.length(prefix) + 1)
        before = F.concat(match["before"], prefix)
        start = match["start"] + F.length(prefix)
        return record(
            start=start,
            end=match["end"],
            value=value,
            before=before,
            after=match["after"],
        )

    secrets = F.transform(
        matches(F.when(_has_secret_prefix(text), text), SECRET_ASSIGNMENT_PATTERN),
        strip_secret_prefix,
    )
    format_matches = (
        with_rank(find_valid_matches(pii_format), kind)
        for kind, pii_format in PII_FORMATS.items()
    )
    all_matches = F.concat(
        *format_matches,
        with_rank(secrets, SECRET),
        with_rank(matches(text, CANDIDATE_PATTERN), IDENTIFIER),
    )
    return docs.select(document_key().alias("key"), F.inline(all_matches)).select(
        "key",
        "start",
        "end",
        "rank",
        F.xxhash64("value").alias("instance"),
        F.col("value").rlike(r"\p{L}").alias("has_letters"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two words, and one word on each side, keeping separators."""
    before, after = (
        F.regexp_replace(
            F.regexp_replace(ascii_lower(context), r"\s+", " "), "[0-9]+", "0"
        )
        for context in (before, after)
    )
    unigram, bigram = (
        F.regexp_substr(
            before, F.lit(rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}*+){{{count}}}\z")
        )
        for count in (1, 2)
    )
    next_word = F.regexp_substr(after, F.lit(r"\A\P{L}*+\p{L}++"))
    slot = F.lit("{}")
    return F.array_compact(
        F.array(
            F.concat(unigram, slot),
            F.concat(bigram, slot),
            F.concat(unigram, slot, next_word),
        )
    )


def _build_pattern_graph(
    mentions: DataFrame, docs: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Materialize the (`instance`, `pattern`) edges, with each pattern's instance count in `instances`."""
    # Most seeds also match as candidates at the same position, so avoid counting them twice.
    mention_count = F.greatest(F.count_if(_is_seed()), F.count_if(~_is_seed())).alias(
        "count"
    )
    exploded = mentions.withColumn("pattern", F.explode("patterns"))
    edges = materialize(exploded.groupBy("instance", "pattern").agg(mention_count))
    # Most patterns have so few instances that they would stay unreliable even if all were seeds.
    max_confidence = F.col("instances") / (F.col("instances") + bootstrap.doubt)
    pattern_counts = edges.groupBy("pattern").agg(
        *named(instances=F.count("*"), mentions=F.sum("count"))
    )
    context = F.xxhash64(
        F.array_join(_extract_context_words(F.substring_index("pattern", "{}", 1)), "")
    ).alias("context")
    eligible = materialize(
        pattern_counts.filter(max_confidence >= bootstrap.min_confidence).select(
            "*", context
        )
    )
    if not eligible.isEmpty():
        with_context_counts = eligible.join(
            _count_contexts(docs, eligible.select("context").distinct()),
            "context",
            "left",
        )
        eligible = materialize(
            with_context_counts.filter(
                ~null_as_false(
                    F.col("mentions") < bootstrap.min_coverage * F.col("count")
                )
            )
        )
    return materialize(
        salted_join(
            edges.drop("count"),
            eligible.select("pattern", "instances"),
            ["pattern"],
            "inner",
        )
    )


def _extract_context_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " ")),
        F.lit(CONTEXT_WORD_PATTERN),
        0,
    )


def _count_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count each context across all texts. A context is the hash of one or two words with trailing separators."""
    tokenized = docs.select(_extract_context_words(F.col("text")).alias("words"))
    words = tokenized.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    bigram = F.concat(F.get("words", F.col("place") - 1), "word")
    all_contexts = words.select(
        F.explode(F.array(F.xxhash64("word"), F.xxhash64(bigram))).alias("context")
    )
    return (
        broadcast_or_salted_join(all_contexts, contexts, ["context"], "semi")
        .groupBy("context")
        .count()
    )


def _find_reliable_patterns(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Score patterns and instances alternately. Scores never decrease, so both sets can only grow."""
    instances = seeds = seeds.withColumn("score", F.lit(1.0))
    # Decimal sums are exact, so results do not depend on the order in which tasks finish.
    score_sum = F.sum(F.col("score").cast("decimal(10, 9)")).cast("double")
    for iteration in range(1, bootstrap.iterations + 1):
        patterns = materialize(
            salted_join(edges, instances, ["instance"], "inner")
            .groupBy("pattern", "instances")
            .agg(
                (score_sum / (F.col("instances") + bootstrap.doubt)).alias("confidence")
            )
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        if iteration == bootstrap.iterations or patterns.isEmpty():
            return patterns
        reliable_edges = salted_join(
            edges.drop("instances"), patterns, ["pattern"], "inner"
        )
        scored = seeds.union(
            reliable_edges.select("instance", F.col("confidence") * bootstrap.decay)
        )
        instances = scored.groupBy("instance").agg(F.max("score").alias("score"))


def _filter_accepted_mentions(
    mentions: DataFrame,
    patterns: DataFrame,
    user_seeds: DataFrame,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    """Keep mentions in a PII context, plus all mentions of values that are user-supplied or mostly appear in one."""
    exploded = mentions.withColumn("pattern", F.explode_outer("patterns"))
    with_confidence = salted_join(
        exploded, patterns.select("pattern", "confidence"), ["pattern"]
    )
    flagged = with_confidence.withColumn(
        "telling", _is_seed() | F.col("confidence").isNotNull()
    )
    contexts = flagged.groupBy("instance", "has_letters", F.get("patterns", 0)).agg(
        F.max("telling").alias("telling")
    )
    smoothing = F.when(F.col("has_letters"), 0).otherwise(bootstrap.doubt)
    should_propagate = F.count_if("telling") >= bootstrap.min_telling * (
        F.count("*") + smoothing
    )
    pii_instances = (
        contexts.groupBy("instance", "has_letters")
        .agg(should_propagate.alias("spreads"))
        .filter("spreads")
    )
    propagated = salted_join(
        mentions,
        pii_instances.select("instance").union(user_seeds),
        ["instance"],
        "semi",
    )
    return flagged.filter("telling").select(*propagated.columns).union(propagated)


def _build_spans(sorted_spans: Column) -> Column:
    """Map ranks to kinds and drop candidates that duplicate a span. Sorting limits the check to a few prior entries."""

    def should_keep(span: Column, index: Column) -> Column:
        def is_duplicate(offset: Column) -> Column:
            previous = F.get(sorted_spans, index - offset)
            return null_as_false(
                (previous["start"] == span["start"]) & (previous["end"] == span["end"])
            )

        return (span["rank"] < len(PII_FORMATS)) | ~F.exists(
            F.sequence(F.lit(1), F.lit(len(PII_FORMATS))), is_duplicate
        )

    def to_output_span(span: Column) -> Column:
        return record(
            kind=F.lit(PII_KINDS)[span["rank"]], start=span["start"], end=span["end"]
        )

    return F.coalesce(
        F.transform(F.filter(sorted_spans, should_keep), to_output_span), F.array()
    )
