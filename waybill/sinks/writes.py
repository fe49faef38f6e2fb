"""Concurrency, caching and metrics helpers for the writes of a single load."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.sinks.table import StagedWrite

# Takes a DataFrame and a load id, and returns once the rows are committed.
Write = Callable[[DataFrame, str], None]
# Takes the same arguments, and returns once the write is staged and ready to commit.
StageFn = Callable[[DataFrame, str], StagedWrite]

# Cancellation signal, set when the current write is no longer awaited. Writes that block outside Spark should check it.
given_up: ContextVar[Event] = ContextVar("given_up", default=Event())

# Target size of a cached partition, and the estimated rendering overhead on top of a message's body and header values.
PORTION_BYTES, RENDERED_BYTES = 2**27, 2**11


def parse_load_number(load_id: str) -> int:
    """Parse the zero-based sequence number from a streaming load's id."""
    return int(load_id.rpartition("-")[2])


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [pool.submit(inherit_job_context(action)) for action in actions]
    return [future.result() for future in futures]


def inherit_job_context(action: Callable[[], object]) -> Callable[[], object]:
    """Wrap an action to run on another thread with the caller's job group and context, so cancellation propagates."""
    context = copy_context()
    return inheritable_thread_target(SparkSession.active())(lambda: context.run(action))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple writes. Lineage is preserved, so losing an executor only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_for_cache(deliveries: DataFrame) -> DataFrame:
    """Repartition deliveries so that each partition is small enough to cache after rendering.

    Spark caches a partition as one block, and a rendered split is dozens of times larger than the stored one.
    Sizes are estimated in a separate pass. Repartitioning is skipped unless a partition exceeds twice `PORTION_BYTES`.
    """
    row_bytes = (
        F.octet_length(F.concat_ws("", F.col("body").cast("string"), "headers.value"))
        + RENDERED_BYTES
    )
    partition_sizes_df = deliveries.groupBy(F.spark_partition_id()).agg(
        F.sum(row_bytes).alias("weight")
    )
    max_bytes, total_bytes = partition_sizes_df.agg(
        F.max("weight"), F.sum("weight")
    ).first()
    if max_bytes is None or max_bytes <= 2 * PORTION_BYTES:
        return deliveries
    return deliveries.repartition(math.ceil(total_bytes / PORTION_BYTES), "delivery_id")


class WriteMetrics:
    """Aggregate metrics observed during a write, without an extra Spark job.

    Avoid a shuffle between `watch` and the write, so that a retried task is counted only once.
    """

    def __init__(self, *counters: Column, **named_counters: Column):
        self.counters = [*counters, *named(**named_counters)]
        self._observation = None

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach an observation to the rows. The first action collects the metrics, so it must be the write."""
        self._observation = Observation()
        return rows.observe(self._observation, *self.counters)

    def result(self, otherwise: Callable[[], DataFrame]) -> dict:
        """Return the metrics by name, computing them from `otherwise()` if a replayed load skipped its write."""
        return (
            self._observation.get
            if self._observation
            else otherwise().agg(*self.counters).first().asDict()
        )


def fill_cache_and_count(
    rows: DataFrame, *counters: Column, **named_counters: Column
) -> dict:
    """Populate a DataFrame's cache and return the metrics observed in the same pass."""
    observation = Observation()
    rows.observe(
        observation, *counters, *named(**named_counters)
    ).select().write.format("noop").mode("append").save()
    return observation.get
