"""Run streaming queries, acknowledging each load in the checkpoint only after its writes have completed."""

import logging
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from waybill.errors import PermanentError, TemporaryError
from waybill.operators.batches import RetryPolicy
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination
from waybill.sinks.writes import Write
from waybill.sources import storage

# Set this to an interval such as "30 seconds" to keep a job running instead of stopping when it has caught up.
TRIGGER_SETTING = "spark.waybill.triggerInterval"

logger = logging.getLogger(__name__)


class Pace(NamedTuple):
    """Trigger options and a callback that waits on the query. The query is stopped once `follow` returns."""

    trigger: Mapping[str, object]
    follow: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination

    @classmethod
    def of(cls, spark: SparkSession) -> "Pace":
        """Build the trigger settings from the session config, defaulting to `availableNow`."""
        interval = spark.conf.get(TRIGGER_SETTING, None)
        return cls({"processingTime": interval}) if interval else AVAILABLE_NOW


AVAILABLE_NOW = Pace({"availableNow": True})


def run_stream(
    df: DataFrame,
    out: Destination,
    write: Write,
    retry: RetryPolicy = RetryPolicy(),
    mode: str = "append",
    pace: Pace | None = None,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
) -> None:
    """Pass each micro-batch to `write` as one load, until the stream has caught up.

    On restart, Spark replays the unfinished micro-batch with the same load id, and tables skip loads they have already
    committed. `on_progress` receives each acknowledged load's progress report, before the next load or on termination.
    """
    spark, pace = df.sparkSession, pace or Pace.of(df.sparkSession)
    failures: list[Exception] = []
    last_reported_id = -1

    def report_progress(query: StreamingQuery) -> None:
        nonlocal last_reported_id
        latest = query.lastProgress
        # Idle queries also report progress, so the latest report may not belong to a load.
        for progress in (
            [latest]
            if latest and "addBatch" in latest.durationMs
            else query.recentProgress
        ):
            if (
                "addBatch" in progress.durationMs
                and progress.batchId > last_reported_id
            ):
                last_reported_id = progress.batchId
                on_progress(progress)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            if on_progress:
                report_progress(spark.streams.get(query_id))
            with storage.own_scratch(spark):
                write(batch, f"{query_id}-{batch_id}")
        except Exception as error:
            # Spark propagates only the error message, so save the exception to preserve its type.
            failures.append(error)
            raise

    writer = df.writeStream.foreachBatch(write_batch).outputMode(mode)
    finished_query = run_with_restarts(
        writer,
        out,
        retry,
        pace,
        cause=lambda error: failures.pop() if failures else error,
    )
    if on_progress:
        report_progress(finished_query)


def run_with_restarts(
    writer: DataStreamWriter,
    out: Destination,
    retry: RetryPolicy,
    pace: Pace,
    cause: Callable[[Exception], Exception] = lambda error: error,
) -> StreamingQuery:
    """Run a streaming query to completion, checkpointing to the output directory.

    A PermanentError, such as bad configuration, fails the job. Any other error is treated as transient: the query
    restarts after a backoff delay, and a TemporaryError is raised once a load has exhausted its retries.
    """
    retry_delays = retry.pauses()
    while True:
        query = writer.trigger(**pace.trigger).start(
            checkpointLocation=out.path("progress")
        )
        try:
            pace.follow(query)
            return query
        except StreamingQueryException as error:
            failure = cause(error)
        finally:
            query.stop()
        if isinstance(failure, PermanentError):
            raise failure
        retry_delays = retry.pauses() if query.lastProgress else retry_delays
        summary = str(failure).strip().partition("\n")[0]
        if not retry_delays:
            raise TemporaryError(
                f"still failing after {retry.max_attempts} retries: {summary}"
            ) from failure
        logger.warning("%s; trying again in %.2f seconds", summary, retry_delays[0])
        time.sleep(retry_delays.pop(0))


def is_acknowledged(out: Destination, load_id: Column) -> Column:
    """Return a boolean column indicating whether the load is committed in the stream's checkpoint."""
    commit_paths = storage.glob_paths(
        out.spark, f"{storage.escape_glob(out.path('progress'))}/commits/[0-9]*"
    )
    last_batch_id = max(
        (int(path.rpartition("/")[2]) for path in commit_paths), default=-1
    )
    return F.substring_index(load_id, "-", -1).cast("long") <= last_batch_id


def upsert_streaming_aggregate(
    df: DataFrame, out: Destination, name: str, keys: list[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table and return the table's rows.

    Without a watermark, late rows are never dropped, but every group stays in the state store.
    """
    table = KeyedTable(
        out, name, ", ".join(" ".join(column) for column in df.dtypes), keys
    )

    def upsert_batch(changes: DataFrame, load_id: str) -> None:
        if table.log.has(load_id):
            # The state store only advances when a micro-batch is evaluated, so force evaluation on replay.
            changes.write.format("noop").mode("append").save()
        table.put(changes, load_id)

    run_stream(df, out, upsert_batch, mode="update")
    return table.read().select(*df.columns)
