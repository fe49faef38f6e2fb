"""Dead letters: a complete document for each permanently rejected message."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import times
from waybill.functions.columns import record
from waybill.functions.json_text import to_json
from waybill.operators.envelopes import OMITTED_REASON
from waybill.operators.metadata import payload_presence
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination
from waybill.sources import schemas


@dataclass(frozen=True)
class DeadLetterOptions:
    """Optional fields to include in a dead letter. Disable any that its consumers must not see."""

    payload: bool = True
    headers: bool = True
    error: bool = True


def build_rejection(
    reason: Column | str,
    stage: str = "write",
    error_type: Column | str = "ValidationError",
) -> Column:
    """Build a rejection struct, or null if `reason` is null. Reasons are fixed codes and never include message content."""
    reason_code = F.lit(reason)
    return F.when(
        reason_code.isNotNull(),
        record(stage=F.lit(stage), error_type=F.lit(error_type), reason=reason_code),
    )


class DeadLetterTable:
    """A table that extends the `dead_letters` input schema, with one dead letter per rejected delivery id."""

    def __init__(
        self,
        out: Destination,
        name: str = "dead_letters",
        content: DeadLetterOptions = DeadLetterOptions(),
    ):
        self.table = KeyedTable(
            out,
            name,
            f"{schemas.DEAD_LETTERS_SCHEMA}, stage string, reason string",
            ["letter_id"],
        )
        self.content = content

    def letter(self, rejection: Column) -> Column:
        """Build the `letter` column from an envelope and its `rejection`; null where `rejection` is null."""
        fields = dict(_members(self.content))
        if self.content.error:
            fields |= {
                "error_type": rejection["error_type"],
                "error": rejection["reason"],
            }
        dead_letter = record(
            letter_id="delivery_id",
            published_at=F.current_timestamp(),
            document=to_json(record(**fields)),
            stage=rejection["stage"],
            reason=rejection["reason"],
        )
        return F.when(rejection.isNotNull(), dead_letter).alias("letter")

    def publish(self, rejected_df: DataFrame, load_id: str, rejection: Column) -> None:
        """Build and commit a dead letter for each rejected envelope."""
        self.table.put(
            rejected_df.select(self.letter(rejection)).select("letter.*"), load_id
        )

    def file(self, df: DataFrame, load_id: str) -> None:
        """Commit the dead letters already in the `letter` column, skipping nulls."""
        self.table.put(
            df.filter(F.col("letter").isNotNull()).select("letter.*"), load_id
        )

    def retract(self, deliveries: DataFrame, excluding: str) -> None:
        """Retract the dead letters that other loads wrote for deliveries being reprocessed."""
        letter_ids = deliveries.select(F.col("delivery_id").alias("letter_id"))
        self.table.log.retract(letter_ids, self.table.log.commits(excluding))


@cache
def _members(content: DeadLetterOptions) -> dict[str, Column | str]:
    is_omitted = F.col("payload_omitted")
    passthrough_columns = (
        "consumer",
        "consumer_sequence",
        "message_id",
        "priority",
        "classification",
        "labels",
        "redelivered",
    )
    fields = {
        "subject": "subject",
        "stream": "stream_name",
        "stream_sequence": "stream_sequence",
        **{name: name for name in passthrough_columns},
        "pending": "num_pending",
        "timestamp": times.format_iso_micros(F.unix_micros("published_at")),
        "idempotency_key": "idempotency_key",
        "key_unavailable_reason": F.when(
            F.col("idempotency_key").isNull(), "payload_omitted"
        ),
        "payload": payload_presence(),
    }
    if content.headers:
        fields["headers"] = F.map_from_entries("headers")
    if content.payload:
        fields["payload_base64"] = F.when(~is_omitted, F.col("body"))
        fields["payload_unavailable_reason"] = F.when(is_omitted, OMITTED_REASON)
    return fields
