"""Jobs that track spool usage on disconnected edge nodes and drain the spools once connectivity is restored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.operators import spool
from waybill.operators.skew import top_n_per_group
from waybill.sinks.events import IdempotentSink
from waybill.sinks.spool import SpoolReplay
from waybill.sinks.table import Destination
from waybill.sources.tables import Source


def spool_capacity_admission(
    spark: SparkSession,
    source_dir: str,
    max_records: int = 400,
    max_bytes: int = 1_048_576,
) -> DataFrame:
    """Show where each consumer's bounded spool reaches capacity when batches are admitted atomically.

    Returns what each batch would add, its status (admitted, refused or waiting), and the spool usage.
    """
    return spool.admit_batches(
        Source(spark, source_dir).read("deliveries"), max_records, max_bytes
    )


def spool_replay_by_priority(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
    max_records: int | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Drain the spools into an event table in priority order, stopping each node at its first corrupt file.

    Returns every committed file as `replayed`, `failed` or `waiting`; the `replay_report` table also records
    failure reasons. `max_records` limits the records replayed per node in one run. A dry run writes nothing.
    If `site_dir` is set, spool files are read from that directory.
    """
    source = Source(spark, source_dir, site=site_dir)
    destination = Destination(spark, output_dir)
    replay = SpoolReplay(destination, source.keys(), "priority", max_records)
    files = source.read("spool_files")
    if dry_run:
        plan = replay.plan(files)
    else:
        plan = replay.run(
            files,
            IdempotentSink(destination).store,
            source.load_id("spool_files", "key_ring"),
        )
    is_replayed = F.col("status") == "replayed"
    message_columns = (
        F.when(is_replayed, F.col(name)).alias(name)
        for name in ("idempotency_key", "subject", "body_sha256")
    )
    return plan.select(
        *spool.FILE, "replay_order", "priority_rank", "status", *message_columns
    )


def spool_drain_plan_fifo(
    spark: SparkSession, source_dir: str, records: int = 50
) -> DataFrame:
    """Plan a FIFO drain for a short connectivity window, without decrypting or writing anything.

    Returns the oldest committed records, up to `records` per node.
    """
    files = (
        Source(spark, source_dir)
        .read("spool_files", spread=True)
        .filter(spool.is_committed())
    )
    oldest = top_n_per_group(
        spool.summarize(files), ["node"], spool.ORDERS["fifo"], records, "drain_order"
    )
    return oldest.select("node", "drain_order", "file_name", "spooled_at_ns")


def spool_usage_report(
    spark: SparkSession,
    source_dir: str,
    max_records: int = 100_000,
    max_bytes: int = 10 * 2**30,
) -> DataFrame:
    """Report each node's spool utilization and its backlog of urgent and unencrypted records."""
    files = spool.summarize(Source(spark, source_dir).read("spool_files", spread=True))
    is_committed = spool.is_committed()
    spooled_at_ns = F.col("spooled_at_ns")
    aggregates = named(
        records=F.count_if(is_committed),
        size_bytes=F.sum(F.when(is_committed, F.col("size_bytes")).otherwise(0)),
        urgent_records=F.count_if(
            is_committed & (F.col("priority_rank") <= spool.RANKS["urgent"])
        ),
        plaintext_records=F.count_if(is_committed & ~F.col("encrypted")),
        oldest_spooled_at_ns=F.min(
            F.when(is_committed & (spooled_at_ns > 0), spooled_at_ns)
        ),
        leftover_files=F.count_if(~is_committed),
    )
    fill_ratio = F.greatest(
        F.col("records") / max_records, F.col("size_bytes") / max_bytes
    )
    return files.groupBy("node").agg(*aggregates).withColumn("fill_ratio", fill_ratio)
