"""Deduplication keys: which deliveries a destination treats as the same message, and how duplicates are merged."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require, require_choice
from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import first_reason, named, record
from waybill.operators import payloads
from waybill.operators.envelopes import POSITION, has_position

KEY_STRATEGIES = (
    "stream_sequence",
    "message_id",
    "payload_sha256",
    "idempotency_key",
    "payload_field",
)

# Every keyed row tracks the deliveries merged into it: their minimum id, maximum id and count.
HISTORY_COLUMNS = ("first_id", "last_id", "writes")
HISTORY_SCHEMA = "first_id bigint, last_id bigint, writes bigint"


@dataclass(frozen=True)
class KeyStrategy:
    """How a destination derives its deduplication key. `payload_field` is a dotted path of object keys."""

    name: str = "idempotency_key"
    payload_field: str | None = None

    def __post_init__(self) -> None:
        require_choice("the key strategy", self.name, KEY_STRATEGIES)
        needs_field = self.name == "payload_field"
        require(
            needs_field == bool(self.payload_field),
            "payload_field goes with the strategy of that name",
        )

    def key(self, should_parse: Column | None = None) -> Column:
        """Return an envelope's key, or null if it has none. Bodies are parsed only where `should_parse` is true."""
        if self.name == "stream_sequence":
            return F.when(has_position(), F.concat_ws(":", *POSITION))
        if self.name == "payload_sha256":
            return F.concat_ws(":", "subject", text.digest("body"))
        if self.name == "payload_field":
            body = (
                F.col("body")
                if should_parse is None
                else F.when(should_parse, F.col("body"))
            )
            return payload_field(body, self.payload_field)["key"]
        return F.col(self.name)

    def qualified_key(self) -> Column:
        """Prefix the key with its strategy name, as in `message-id:ID`. Idempotency keys are already prefixed."""
        prefix = "" if self.name == "idempotency_key" else f"{self.slug}:"
        return F.concat(F.lit(prefix), self.key())

    @property
    def is_scattered(self) -> bool:
        """Whether this strategy's keys are uncorrelated with message arrival order."""
        return self.name not in ("stream_sequence", "idempotency_key")

    @property
    def slug(self) -> str:
        """The hyphenated strategy name used in keys and paths."""
        return self.name.replace("_", "-")


def payload_field(body: Column, path: str) -> Column:
    """Return a struct with the payload's scalar at `path` as a string `key`, or the `reason` extraction failed."""
    is_wrapper_field = path.split(".")[0] in payloads.WRAPPER_MEMBERS
    return json_field(
        (
            payloads.build_payload(F.coalesce(body, F.lit(b""))).json
            if is_wrapper_field
            else body
        ),
        path,
    )


def json_field(document: Column, path: str) -> Column:
    """Like `payload_field`, but for a raw JSON document. If it is not strict JSON, every field counts as missing."""
    segments = path.split(".")
    require(all(segments), f"the payload field {path!r} has an empty step")
    field = J.parse(
        document,
        J.PathExtractor(
            segments,
            J.MultiExtractor(kind=J.JSON_TYPE, text=J.STRING, json=J.CANONICAL_TEXT),
        ),
    )
    json_type = field["kind"]
    key = (
        F.when(json_type == "string", text.trim_to_null(field["text"]))
        .when(json_type.isin("integer", "number"), field["json"])
        .when(json_type == "boolean", F.translate(field["json"], "tf", "TF"))
    )
    reasons = {
        "missing": json_type.isNull(),
        "null_value": json_type == "null",
        "not_scalar": json_type.isin("object", "array"),
        "empty": key.isNull(),
    }
    return record(key=key, reason=first_reason(reasons))


def with_history(df: DataFrame, arrival: Column, writes: int = 1) -> DataFrame:
    """Initialize each row's history columns, counting it as a single write by default."""
    arrival_id = arrival.cast("long")
    return df.withColumns(
        {
            "first_id": arrival_id,
            "last_id": arrival_id,
            "writes": F.lit(writes).cast("long"),
        }
    )


def merge_by_key(
    df: DataFrame, keys: Sequence[str], update: Collection[str] | None
) -> DataFrame:
    """Return one row per key, as if the rows had been upserted one at a time in history order.

    Columns in `update` (None for all) come from the last row and the others from the first. The merge
    is associative, so the result does not depend on how rows were split across loads, and each task
    partially aggregates hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *HISTORY_COLUMNS)]
    update_cols = [name for name in value_cols if update is None or name in update]
    insert_only_cols = [name for name in value_cols if name not in update_cols]
    value_aggs = {}
    if insert_only_cols:
        value_aggs["_oldest"] = F.min_by(F.struct(*insert_only_cols), "first_id")
    if update_cols:
        value_aggs["_newest"] = F.max_by(F.struct(*update_cols), "last_id")
    history_aggs = named(
        first_id=F.min("first_id"), last_id=F.max("last_id"), writes=F.sum("writes")
    )
    merged = df.groupBy(*keys).agg(*named(**value_aggs), *history_aggs)
    return merged.select(*keys, *(f"{name}.*" for name in value_aggs), *HISTORY_COLUMNS)


def first_per_key(
    df: DataFrame, keys: Sequence[str], arrival: str = "delivery_id"
) -> DataFrame:
    """Deduplicate by key, keeping the first row. The history columns cover all rows of the key."""
    return merge_by_key(with_history(df, F.col(arrival)), keys, update=())


def last_per_key(
    df: DataFrame, keys: Sequence[str], arrival: str = "delivery_id"
) -> DataFrame:
    """Deduplicate by key, keeping the last row. The history columns cover all rows of the key."""
    return merge_by_key(with_history(df, F.col(arrival)), keys, update=None)
