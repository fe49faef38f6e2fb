"""Trace failed messages by stream position across deliveries, advisories, dead letters and stored events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import strict_json as J
from waybill.functions.columns import named, with_materialized_columns
from waybill.operators.envelopes import POSITION, has_position
from waybill.operators.letters import parse_dead_letters
from waybill.operators.payloads import (
    body_display_columns,
    stored_payload_display_columns,
)
from waybill.operators.skew import before, salted_join, with_window_aggregates
from waybill.sources.storage import materialize

TRACE_ENTRY_COLUMNS = [
    "source",
    "occurred_at",
    "entry_id",
    "detail",
    "payload_encoding",
    "payload",
]


def trace_failures(
    dead_letters: DataFrame,
    deliveries: DataFrame,
    advisories: DataFrame,
    events: DataFrame,
    include_payloads: bool = False,
) -> DataFrame:
    """Return the distinct trace entries for each dead-lettered position, numbered chronologically by `step`.

    Delivery bodies and stored payloads are only read when `include_payloads` is set.
    """

    def to_entries(
        df: DataFrame,
        source: str,
        occurred_at: Column,
        entry_id: Column,
        detail_col: str,
        **payload_columns: Column
    ) -> DataFrame:
        entry_columns = named(
            source=F.lit(source),
            occurred_at=occurred_at,
            entry_id=entry_id.cast("long"),
            detail=F.col(detail_col),
        )
        null_payload = dict.fromkeys(
            ("payload_encoding", "payload"), F.lit(None).cast("string")
        )
        return df.select(
            *POSITION,
            *entry_columns,
            *named(
                **null_payload | payload_columns if include_payloads else null_payload
            )
        )

    parsed_letters = parse_dead_letters(
        dead_letters, "stream", "stream_sequence", "error_type"
    ).filter(has_position())
    dead_letter_entries = materialize(
        to_entries(
            parsed_letters,
            "dead_letter",
            F.col("published_at"),
            F.col("letter_id"),
            "error_type",
        ).distinct()
    )
    positions = materialize(dead_letter_entries.select(*POSITION).distinct())
    null_id = F.lit(None)

    advisory = J.parse(
        "body", J.StructExtractor(type=J.STRING, stream=J.STRING, stream_seq=J.INTEGER)
    )
    parsed_advisories = with_materialized_columns(
        advisories,
        stream_name=advisory["stream"],
        stream_sequence=advisory["stream_seq"],
        type=advisory["type"],
    )
    advisory_entries = to_entries(
        parsed_advisories.dropna(subset="type"),
        "advisory",
        F.col("received_at"),
        null_id,
        "type",
    ).distinct()
    matched_deliveries = salted_join(
        deliveries.filter(has_position()), positions, POSITION, "semi"
    )
    matched_events = events.join(positions, POSITION, "semi")
    stored_at = F.timestamp_micros(
        F.expr("(stored_at_ns - pmod(stored_at_ns, 1000)) div 1000")
    )
    all_entries = materialize(
        dead_letter_entries.union(advisory_entries.join(positions, POSITION, "semi"))
        .union(
            to_entries(
                matched_deliveries,
                "delivery",
                F.col("received_at"),
                F.col("delivery_id"),
                "subject",
                **body_display_columns()
            )
        )
        .union(
            to_entries(
                matched_events,
                "stored",
                stored_at,
                null_id,
                "subject",
                **stored_payload_display_columns()
            )
        )
    )
    # Within a source, either every entry has a unique id to break ties or none has an id.
    sort_keys = {
        "micros": F.unix_micros("occurred_at"),
        "source": F.col("source"),
        "by_id": F.coalesce("entry_id", F.lit(0)),
        "by_detail": F.coalesce("detail", F.lit("")),
    }
    numbered = with_window_aggregates(
        all_entries.withColumns(sort_keys),
        POSITION,
        list(sort_keys),
        earlier=before(F.sum, F.lit(1)),
    )
    return numbered.select(
        *POSITION, (F.col("earlier") + 1).alias("step"), *TRACE_ENTRY_COLUMNS
    )
