"""Duplicate detection for message redeliveries and for publisher resends within a time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import record
from waybill.functions.times import MICROS_PER_SECOND
from waybill.operators.envelopes import POSITION, has_key, position_sort_key, with_keys
from waybill.operators.graphs import resolve_roots
from waybill.operators.skew import (
    before,
    salted_join,
    get_min_chunk_rows,
    with_window_aggregates,
    overall,
)
from waybill.sources.storage import materialize

RESEND_KEY = ["stream_name", "message_id"]
# Message ids with up to this many sends are scanned as one array; larger groups use the graph algorithm.
MAX_SCANNED_SENDS = 1_000


def find_duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return duplicate deliveries, each compared with the first delivery for its idempotency key."""
    compare_cols = ["delivery_id", "batch_id", "body_sha256", "micros"]
    derived_cols = {
        "body_sha256": F.unhex(text.digest("body")),
        "micros": F.unix_micros("received_at"),
    }
    keyed_df = with_keys(deliveries).filter(has_key()).withColumns(derived_cols)
    keyed_df = materialize(keyed_df.select("idempotency_key", *compare_cols))
    aggs = {
        "earlier": before(F.sum, F.lit(1)),
        "first": before(F.min, F.struct(*compare_cols)),
    }
    ranked_df = with_window_aggregates(
        keyed_df, ["idempotency_key"], ["delivery_id"], **aggs
    )
    return ranked_df.filter(F.col("earlier") > 0).select(
        "delivery_id",
        "idempotency_key",
        F.col("first.delivery_id").alias("first_delivery_id"),
        (F.col("earlier") + 1).alias("occurrence"),
        (F.col("batch_id") == F.col("first.batch_id")).alias("same_batch"),
        (F.col("body_sha256") == F.col("first.body_sha256")).alias("same_body"),
        (F.col("micros") - F.col("first.micros")).alias("delay_micros"),
    )


def find_resends(messages: DataFrame, window_seconds: int) -> DataFrame:
    """Return the position of each resend, with the original message's sequence as `duplicate_of`.

    For each stream and message id, the earliest message starts a deduplication window. Messages published
    within it are resends and do not extend it; the first message after it starts a new window. `messages`
    must have one row per position and is scanned more than once.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    sends = messages.select(
        *POSITION, "message_id", F.unix_micros("published_at").alias("micros")
    ).dropna()
    max_scan_size = min(MAX_SCANNED_SENDS, get_min_chunk_rows(sends.sparkSession))
    hot_keys = sends.groupBy(*RESEND_KEY).count().filter(F.col("count") > max_scan_size)
    if hot_keys.isEmpty():
        return _find_resends_by_scan(sends, window_us)
    joined_df = materialize(salted_join(sends, hot_keys, RESEND_KEY))
    is_small = F.col("count").isNull()
    return _find_resends_by_scan(joined_df.filter(is_small), window_us).unionByName(
        _find_resends_by_links(joined_df.filter(~is_small), window_us)
    )


def _find_resends_by_scan(sends: DataFrame, window_us: int) -> DataFrame:
    def accumulate_resends(acc: Column, send: Column) -> Column:
        original, resends = acc["opener"], acc["found"]
        resend = record(
            stream_sequence=send["stream_sequence"],
            duplicate_of=original["stream_sequence"],
        )
        is_resend = send["micros"] - original["micros"] < window_us
        updated_acc = record(opener=original, found=F.array_append(resends, resend))
        return F.when(is_resend, updated_acc).otherwise(
            record(opener=send, found=resends)
        )

    initial_acc = record(
        opener=F.lit(None).cast("struct<micros: bigint, stream_sequence: bigint>"),
        found=F.array().cast(
            "array<struct<stream_sequence: bigint, duplicate_of: bigint>>"
        ),
    )
    grouped_df = sends.groupBy(*RESEND_KEY).agg(
        F.collect_list(F.struct("micros", "stream_sequence")).alias("run")
    )
    resends = F.aggregate(F.sort_array("run"), initial_acc, accumulate_resends)["found"]
    return grouped_df.filter(F.size("run") > 1).select("stream_name", F.inline(resends))


def _find_resends_by_links(sends: DataFrame, window_us: int) -> DataFrame:
    """Find resends for hot keys that have too many rows for a single task.

    Link each message to the latest one published at least a full window before it. A message's depth in
    the resulting tree is its window number, and the earliest message in each window is the original.
    """
    expiry_event = record(time=F.col("micros") + window_us, seeks=F.lit(False))
    lookup_event = record(time="micros", seeks=F.lit(True))
    events = sends.select("*", F.inline(F.array(expiry_event, lookup_event)))
    send = F.struct("micros", "stream_sequence")
    latest_expired = before(F.max, F.when(~F.col("seeks"), send))
    asof_df = with_window_aggregates(
        events, RESEND_KEY, ["time", "seeks", "stream_sequence"], latest=latest_expired
    )
    edge = {
        "node": position_sort_key(),
        "parent": position_sort_key("latest.stream_sequence"),
    }
    tree_df = resolve_roots(
        asof_df.filter("seeks")
        .withColumns(edge)
        .select(*POSITION, "message_id", "micros", *edge)
    )
    window_df = with_window_aggregates(
        tree_df,
        [*RESEND_KEY, "depth"],
        ["stream_sequence"],
        opener=overall(F.min, send),
    )
    candidates = window_df.select(
        *POSITION, F.col("opener.stream_sequence").alias("duplicate_of")
    )
    return candidates.filter(F.col("stream_sequence") != F.col("duplicate_of"))
