"""Determine which batches commit when a single duplicate key fails the entire batch insert.

Batches are applied in order, and a failed batch leaves its positions available to later ones, so an
outcome can depend on a chain of earlier outcomes. Batches that fail unconditionally are resolved first,
leaving only the positions that still conflict among the rest. Connected components of those conflicts
are resolved in parallel, in bounded range partitions. Only components that span partitions need further
passes, and only for their undecided batches.

A claim is a (batch_id, position) pair: a position that a batch attempts to insert.
"""

import math
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import null_as_false
from waybill.operators.envelopes import has_position, position_sort_key
from waybill.operators.graphs import connected_components, max_rows_per_task
from waybill.operators.skew import before, salted_join, with_window_aggregates, overall
from waybill.sources.storage import materialize

# Ordered so that a batch's overall verdict is the minimum of its partial verdicts.
FAILED, UNDECIDED, COMMITTED = 0, 1, 2
# Sentinel id that models stored positions as claims from a batch preceding all others.
STORED_BATCH_ID = -(2**63)


def batch_outcomes(deliveries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each batch's `outcome`, with counts of `messages` that have a position and `conflicts` at insert time."""
    position = position_sort_key().alias("position")
    incoming = deliveries.filter(has_position()).select("batch_id", position)
    conflicts = materialize(_find_conflicting_claims(incoming, stored.select(position)))
    verdicts = _resolve_conflicts(conflicts)
    with_verdicts = salted_join(conflicts, verdicts, ["batch_id"])
    already_committed = before(F.max, F.col("verdict") == COMMITTED)
    claims = with_window_aggregates(
        with_verdicts, ["position"], ["batch_id"], conflicts, taken=already_committed
    ).select(
        "batch_id", "verdict", (F.col("stored") | F.col("taken")).alias("conflict")
    )
    batch_rows = deliveries.select("batch_id", has_position().alias("message"))
    return (
        batch_rows.unionByName(claims, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count_if("message").alias("messages"),
            F.count_if("conflict").alias("conflicts"),
            F.when(F.min("verdict") == FAILED, "failed")
            .otherwise("committed")
            .alias("outcome"),
        )
    )


def find_failed_batches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `batch_id` of each batch that fails, given the incoming and stored `position` values."""
    verdicts = _resolve_conflicts(
        materialize(_find_conflicting_claims(incoming, stored))
    )
    return verdicts.filter(F.col("verdict") == FAILED).select("batch_id")


def _find_conflicting_claims(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct claims whose position is `stored`, duplicated in the batch (`twice`), or in another batch."""
    combined = incoming.select("position", "batch_id").union(
        stored.select("position", F.lit(STORED_BATCH_ID))
    )
    claims = combined.groupBy("position", "batch_id").count()
    aggregates = {
        "claims": overall(F.sum, "count"),
        "earliest": overall(F.min, "batch_id"),
    }
    with_counts = with_window_aggregates(
        claims, ["position"], ["batch_id"], combined, **aggregates
    )
    return with_counts.filter(
        (F.col("claims") > 1) & (F.col("batch_id") != STORED_BATCH_ID)
    ).select(
        "batch_id",
        "position",
        (F.col("earliest") == STORED_BATCH_ID).alias("stored"),
        (F.col("count") > 1).alias("twice"),
    )


def _resolve_conflicts(conflicts: DataFrame) -> DataFrame:
    """Return the `verdict` for every batch with a conflicting claim."""
    claims = conflicts.select(
        "batch_id", "position", (F.col("stored") | F.col("twice")).alias("doomed")
    )
    if conflicts.count() <= max_rows_per_task(conflicts.sparkSession):
        return _resolve_in_single_task(claims)
    batches = materialize(
        claims.groupBy("batch_id").agg(F.max("doomed").alias("doomed"))
    )
    candidates = salted_join(claims, batches.filter("doomed"), ["batch_id"], "anti")
    shared_positions = candidates.groupBy("position").count().filter(F.col("count") > 1)
    edges = materialize(
        salted_join(candidates, shared_positions, ["position"], "semi", like=claims)
    )
    # A position is never purely numeric, so position and batch node ids cannot collide.
    components = connected_components(
        edges.select(F.col("batch_id").cast("string"), "position").toDF("a", "b")
    )
    batch_components = components.select(
        F.col("node").try_cast("long").alias("batch_id"), "component"
    ).dropna()
    initial_verdicts = batches.select(
        "batch_id",
        F.when(F.col("doomed"), FAILED).otherwise(COMMITTED).alias("verdict"),
    )
    verdicts = initial_verdicts.unionByName(
        _resolve_components(
            materialize(salted_join(edges, batch_components, ["batch_id"]))
        )
    )
    return materialize(
        verdicts.groupBy("batch_id").agg(F.min("verdict").alias("verdict"))
    )


def _resolve_components(claims: DataFrame) -> DataFrame:
    """Resolve claims labeled with a `component`. Each pass resolves at least the first range of every component."""
    resolved = []
    while (
        num_partitions := math.ceil(
            claims.count() / max_rows_per_task(claims.sparkSession)
        )
    ) > 1:
        repartitioned = claims.repartitionByRange(
            num_partitions, "component", "batch_id", "position"
        )
        with_partition_id = materialize(
            repartitioned.withColumn("piece", F.spark_partition_id())
        )
        batch_spans = with_partition_id.groupBy("batch_id").agg(
            (F.min("piece") < F.max("piece")).alias("partial")
        )
        flagged = salted_join(
            with_partition_id, batch_spans.filter("partial"), ["batch_id"]
        ).fillna(False, "partial")
        flagged = with_window_aggregates(
            flagged,
            ["position"],
            ["batch_id"],
            with_partition_id,
            earliest=overall(F.min, "piece"),
        )
        verdicts = _resolve_by_range(
            flagged.withColumn("claimed_earlier", F.col("earliest") < F.col("piece"))
        )
        resolved.append(verdicts.filter(F.col("verdict") != UNDECIDED))
        any_committed = overall(F.max, F.col("verdict") == COMMITTED)
        with_verdicts = with_window_aggregates(
            salted_join(claims, verdicts, ["batch_id"]),
            ["position"],
            ["batch_id"],
            claims,
            taken=any_committed,
        )
        undecided = with_verdicts.filter(F.col("verdict") == UNDECIDED)
        claims = materialize(
            undecided.select(
                "component",
                "batch_id",
                "position",
                null_as_false(F.col("taken")).alias("doomed"),
            )
        )
    return reduce(DataFrame.unionByName, resolved, _resolve_in_single_task(claims))


def _resolve_in_single_task(claims: DataFrame) -> DataFrame:
    """Resolve a set of claims small enough to fit in one task."""
    single_range_columns = {
        "piece": F.lit(0),
        "claimed_earlier": F.lit(False),
        "partial": F.lit(False),
    }
    return _resolve_by_range(claims.withColumns(single_range_columns))


def _resolve_by_range(claims: DataFrame) -> DataFrame:
    range_verdicts = claims.groupBy("piece").applyInPandas(
        _resolve_range, "batch_id bigint, verdict int"
    )
    return materialize(
        range_verdicts.groupBy("batch_id").agg(F.min("verdict").alias("verdict"))
    )


def _resolve_range(claims: pd.DataFrame) -> pd.DataFrame:
    failed_batches = set(claims.batch_id[claims.doomed])
    partial_batches = set(claims.batch_id[claims.partial])
    undecided_positions = set(claims.position[claims.claimed_earlier])
    committed_positions, verdicts = set(), []
    for batch_id, pairs in groupby(
        sorted(zip(claims.batch_id, claims.position)), key=itemgetter(0)
    ):
        positions = {position for _, position in pairs}
        if batch_id in failed_batches or not committed_positions.isdisjoint(positions):
            verdict = FAILED
        else:
            verdict = (
                COMMITTED if undecided_positions.isdisjoint(positions) else UNDECIDED
            )
            is_final = verdict == COMMITTED and batch_id not in partial_batches
            (committed_positions if is_final else undecided_positions).update(positions)
        verdicts.append((batch_id, verdict))
    return pd.DataFrame(verdicts, columns=["batch_id", "verdict"])
