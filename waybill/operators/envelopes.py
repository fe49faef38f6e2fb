"""Envelopes: deliveries with cleaned headers and the identity and metadata that follow from them."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import text, times
from waybill.functions.columns import let, with_materialized_columns, record

MESSAGE_ID_HEADERS = ("Bus-Msg-Id", "Bus-Message-Id", "message-id")
SIZE_HEADER = "Bus-Msg-Size"
TIME_HEADER = "Bus-Time-Stamp"
PRIORITY_HEADER = "Relay-Priority"
CLASSIFICATION_HEADER = "Relay-Classification"
LABELS_HEADER = "Relay-Labels"
MISSION_METADATA_HEADER = "Relay-Mission-Metadata"
SECURITY_LABELS_HEADER = "Relay-Security-Labels"

POSITION = ["stream_name", "stream_sequence"]
OMITTED_REASON = "headers_only"


def to_envelopes(
    deliveries: DataFrame, needs_headers: Column | None = None
) -> DataFrame:
    """Clean the headers of each delivery and add what they say. No row is dropped or shuffled.

    Adds `message_id`, `priority`, `classification`, `labels`, `redelivered`, `payload_omitted`,
    `original_size_bytes`, `size_header_malformed`, `header_micros` (the publisher's time, if valid),
    `created_micros` (that, or else the broker's) and `idempotency_key`. Unused ones cost nothing.
    A job that `needs_headers` of only some rows can say so; the headers of the others stay unread.
    """
    headers = _clean_headers()
    if needs_headers is not None:
        headers = F.when(needs_headers, headers).otherwise(
            record(entries="headers", index=F.array())
        )
    cleaned = with_materialized_columns(deliveries, headers=headers)
    indexed = cleaned.withColumns(
        {"header_index": F.col("headers.index"), "headers": F.col("headers.entries")}
    )
    return indexed.withColumns(_header_fields()).withColumns(_identity_fields())


def with_keys(deliveries: DataFrame) -> DataFrame:
    """Add only `idempotency_key`, which takes the headers of just the few deliveries without a position."""
    return to_envelopes(deliveries, needs_headers=~has_position()).select(
        *deliveries.columns, "idempotency_key"
    )


def drop_bodies(envelopes: DataFrame) -> DataFrame:
    """The envelopes as a headers-only consumer sees them: bodies dropped, their sizes kept."""
    size = F.when(F.col("payload_omitted"), F.col("original_size_bytes")).otherwise(
        text.byte_size("body")
    )
    emptied = {
        "original_size_bytes": size,
        "body": F.lit(b""),
        "payload_omitted": F.lit(True),
    }
    return envelopes.withColumns(emptied).withColumns(_identity_fields())


# Expressions over fixed column names are built once; a stream would otherwise rebuild them per micro-batch.
@cache
def header(name: str) -> Column:
    """The value of an envelope's first header of this name, ignoring case; null if it has none."""
    place = F.array_position("header_index", name.encode().lower().decode())
    return F.get("headers", place.cast("int") - 1)["value"]


@cache
def has_position() -> Column:
    """Whether the broker said where in which stream the message lies. Never null."""
    stream = F.col("stream_name")
    return stream.isNotNull() & (stream != "") & F.col("stream_sequence").isNotNull()


@cache
def has_key() -> Column:
    """Whether there is an idempotency key, put so that a search for keyless rows starts at the scan."""
    return has_position() | F.col("idempotency_key").isNotNull()


def position_sort_key(sequence: Column | str = "stream_sequence") -> Column:
    """A position as one string that sorts by stream and, within it, by sequence."""
    return F.concat("stream_name", F.lit(":"), F.lpad(F.hex(sequence), 16, "0"))


def may_have_header(name: str) -> Column:
    """A cheap test on a raw delivery that is true for all that have this header, and for few others."""
    return F.contains(F.lower(F.array_join("headers.name", " ")), F.lit(name.lower()))


def null_to_empty(name: str) -> Column:
    """A broker field as a grouping key, with null counted as the empty string."""
    return F.coalesce(name, F.lit("")).alias(name)


@cache
def time_header_malformed() -> Column:
    """Whether the publisher sent a time that is not one."""
    return header(TIME_HEADER).isNotNull() & F.col("header_micros").isNull()


@cache
def _clean_headers() -> Column:
    """The cleaned `entries` and an `index` of their lower-cased names.

    Nearly all deliveries need no cleaning, which four array tests find out at a fraction of its cost.
    A null name or value makes its test null, and so counts as not clean.
    """
    names = F.col("headers.name")
    values = F.col("headers.value")
    is_clean = (
        F.array_join(names, "").rlike(text.VISIBLE_ASCII_REGEX)
        & ~F.array_contains(names, "")
        & ~F.array_contains(values, "")
        & (F.size(F.array_distinct(names)) == F.size("headers"))
    )
    as_sent = record(
        entries="headers", index=F.split(F.lower(F.array_join(names, " ")), " ")
    )
    repaired = let(
        _repair_headers(F.coalesce("headers", F.array())),
        lambda entries: record(
            entries=entries, index=F.transform(entries["name"], text.ascii_lower)
        ),
    )
    return F.when(is_clean, as_sent).otherwise(repaired)


def _repair_headers(headers: Column) -> Column:
    """Trim names and drop unusable entries. A repeated name keeps its first place and its last value."""
    trimmed = F.transform(
        headers,
        lambda entry: record(name=text.trim(entry["name"]), value=entry["value"]),
    )
    usable = F.filter(
        trimmed,
        lambda entry: entry["value"].isNotNull()
        & (entry["name"] != "")
        & ~text.has_control_chars(entry["name"]),
    )

    def last_of_each_name(entries: Column) -> Column:
        def last_named(name: Column) -> Column:
            return F.element_at(
                F.filter(entries, lambda entry: entry["name"] == name), -1
            )

        names = F.array_distinct(entries["name"])
        return F.when(F.size(names) == F.size(entries), entries).otherwise(
            F.transform(names, last_named)
        )

    return let(usable, last_of_each_name)


@cache
def _header_fields() -> dict[str, Column]:
    size_text = text.trim(header(SIZE_HEADER))
    declared_size = F.when(
        size_text.rlike(r"^[0-9]{1,18}\z"), size_text.try_cast("long")
    )
    attempt = F.col("num_delivered")
    return {
        "message_id": F.coalesce(
            *(text.empty_to_null(header(name)) for name in MESSAGE_ID_HEADERS)
        ),
        "priority": text.trim_to_null(header(PRIORITY_HEADER)),
        "classification": text.trim_to_null(header(CLASSIFICATION_HEADER)),
        "labels": text.split_items(header(LABELS_HEADER)),
        "redelivered": F.when(attempt >= 1, attempt > 1),
        "payload_omitted": (F.length("body") == 0) & declared_size.isNotNull(),
        "original_size_bytes": F.coalesce(declared_size, text.byte_size("body")),
        "size_header_malformed": size_text.isNotNull() & declared_size.isNull(),
        "header_micros": times.parse_micros(header(TIME_HEADER)),
    }


@cache
def _identity_fields() -> dict[str, Column]:
    by_position = F.concat_ws(":", F.lit("stream-sequence"), *POSITION)
    by_content = F.concat_ws(
        ":", F.lit("payload-sha256"), "subject", text.digest("body")
    )
    return {
        "created_micros": F.coalesce("header_micros", F.unix_micros("published_at")),
        "idempotency_key": F.coalesce(
            F.when(has_position(), by_position),
            F.concat(F.lit("message-id:"), "message_id"),
            F.when(~F.col("payload_omitted"), by_content),
        ),
    }
