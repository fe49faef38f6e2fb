"""Dead letter processing: parsing fields, recovering messages for replay, and mining error templates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import names, text
from waybill.functions import strict_json as J
from waybill.functions.columns import (
    first_reason,
    named,
    with_materialized_columns,
    record,
)
from waybill.operators.envelopes import POSITION, has_position, to_envelopes
from waybill.operators.keys import first_per_key, last_per_key
from waybill.operators.skew import salted_join, with_window_aggregates, overall
from waybill.sources.storage import materialize

_MEMBER_TYPES = {
    "stream_sequence": J.INTEGER,
    "headers": J.EntriesExtractor(J.STRING),
    "payload_base64": J.BASE64,
}

WILDCARD = "<*>"
# Parts of an error message that are masked regardless of frequency: quoted text, dotted names and numbers.
_VARIABLE_PATTERN = (
    r"""(?U)(?<!\w)'[^']*+'|"[^"]*+"|(?<![\w-])[\w-]++(?:\.++[\w-]++)++|\d++"""
)


def parse_dead_letters(dead_letters: DataFrame, *fields: str) -> DataFrame:
    """Add the given JSON fields as columns, null where missing or of the wrong type, and a `parsable` flag.

    `stream` becomes the column `stream_name`, and `payload_base64` the decoded `body`. Duplicates are kept.
    """
    extractor = J.StructExtractor(
        **{name: _MEMBER_TYPES.get(name, J.STRING) for name in fields}
    )
    parsed = with_materialized_columns(
        dead_letters, _members=J.parse("document", extractor)
    )
    flattened = parsed.select(
        "*", "_members.*", F.col("_members").isNotNull().alias("parsable")
    )
    return flattened.drop("_members").withColumnsRenamed(
        {"stream": "stream_name", "payload_base64": "body"}
    )


def dead_letter_positions(dead_letters: DataFrame) -> DataFrame:
    """Return the stream position of every dead letter that has one."""
    return (
        parse_dead_letters(dead_letters, "stream", "stream_sequence")
        .filter(has_position())
        .select(*POSITION)
    )


def with_stored_flag(dead_letters: DataFrame, events: DataFrame) -> DataFrame:
    """Add `stored`, true if the dead letter's position is in the event table and otherwise null."""
    stored_positions = events.filter(has_position()).select(
        *POSITION, F.lit(True).alias("stored")
    )
    return salted_join(dead_letters, stored_positions, POSITION)


def recover_messages(
    dead_letters: DataFrame, deliveries: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the latest dead letter per idempotency key, with its `outcome` and any recovered `headers` and `body`.

    `dead_letters` must be deduplicated and include the key, position, subject, headers and decoded `body`.
    """
    latest = materialize(
        last_per_key(dead_letters, ["idempotency_key"], arrival="letter_id")
    )
    missing_body = latest.filter(F.col("body").isNull()).select(*POSITION).distinct()
    envelopes = to_envelopes(
        salted_join(deliveries.filter(has_position()), missing_body, POSITION, "semi")
    )
    source_messages = envelopes.filter(~F.col("payload_omitted"))
    source_messages = source_messages.select(
        *POSITION, "delivery_id", F.struct("headers", "body").alias("retained")
    )
    stored_positions = events.filter(has_position()).select(
        *POSITION, F.lit(True).alias("stored")
    )
    lookup = (
        first_per_key(source_messages, POSITION)
        .select(*POSITION, "retained")
        .join(stored_positions, POSITION, "full")
    )
    outcome_conditions = {
        "already_stored": F.col("stored"),
        "from_letter": F.col("body").isNotNull(),
        "from_source": F.col("retained").isNotNull(),
    }
    classified = salted_join(latest, lookup, POSITION).withColumn(
        "outcome", first_reason(outcome_conditions, "unrecoverable")
    )
    outcome = F.col("outcome")
    letter_message = record(
        headers=F.col("headers").cast("array<struct<name: string, value: string>>"),
        body="body",
    )
    message = F.when(outcome == "from_letter", letter_message).when(
        outcome == "from_source", F.col("retained")
    )
    recovered_cols = named(
        letters=F.col("writes"), headers=message["headers"], body=message["body"]
    )
    return classified.select(
        "idempotency_key", "letter_id", "outcome", "subject", *recovered_cols
    )


def _tokenize_error(error: Column) -> Column:
    """Split an error message into words after deduplicating its lines, redacting it and masking variable parts."""
    lines = F.array_distinct(F.split(error, r"[\r\n]+"))
    masked = F.regexp_replace(
        names.redact(F.array_join(lines, " ")), _VARIABLE_PATTERN, WILDCARD
    )
    return F.split(masked, r"\s+")


def with_error_templates(
    dead_letters: DataFrame, min_share: float, max_variants: int
) -> DataFrame:
    """Replace each dead letter's `error` with a `template` that has wildcards for the variable tokens.

    Errors with the same first token and token count are compared position by position. A token is kept if
    it occurs there in at least `min_share` of the group's dead letters, or if the position has at most
    `max_variants` distinct tokens. This keeps a few distinct causes separate while merging names and ids.
    Only distinct token arrays are exploded.
    """
    tokenized = materialize(
        dead_letters.withColumn("words", _tokenize_error(F.col("error"))).drop("error")
    )
    error_counts = tokenized.groupBy("words").agg(F.count("*").alias("weight"))
    signature_cols = named(
        text_id=text.digest(F.array_join("words", " ")),
        head=F.col("words")[0],
        length=F.size("words"),
    )
    tokens = materialize(
        error_counts.select(
            *signature_cols, "weight", F.posexplode("words").alias("place", "word")
        )
    )
    group_keys = ["head", "length", "place"]
    support = tokens.groupBy(*group_keys, "word").agg(F.sum("weight").alias("support"))
    window_aggs = {
        "total": overall(F.sum, "support"),
        "variants": overall(F.sum, F.lit(1)),
    }
    is_constant = (F.col("support") >= min_share * F.col("total")) | (
        F.col("variants") <= max_variants
    )
    constants = with_window_aggregates(
        support, group_keys, ["word"], tokens, **window_aggs
    ).filter(is_constant)
    joined = salted_join(
        tokens,
        constants.select(*group_keys, "word", F.col("word").alias("kept")),
        [*group_keys, "word"],
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "kept")))["kept"]
    template = F.regexp_replace(
        F.array_join(ordered_tokens, " ", WILDCARD), r"<\*>(?: <\*>)++", WILDCARD
    )
    templates = materialize(joined.groupBy("text_id").agg(template.alias("template")))
    return salted_join(
        tokenized.select("*", signature_cols[0]).drop("words"), templates, ["text_id"]
    ).drop("text_id")
