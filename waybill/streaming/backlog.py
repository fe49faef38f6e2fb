"""Stream deliveries to a sink, either by file or in loads of complete batches with a bounded message count."""

import json
from collections.abc import Callable
from contextlib import nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from waybill.errors import require
from waybill.functions import times
from waybill.functions.columns import named
from waybill.operators.batches import RetryPolicy
from waybill.operators.envelopes import to_envelopes
from waybill.operators.skew import before, with_window_aggregates
from waybill.session import register_format
from waybill.sinks.table import Destination, Table
from waybill.sinks.writes import Write, cached, repartition_for_cache, parse_load_number
from waybill.sources import files, schemas, storage
from waybill.sources.fetches import LEAST_BATCH, Fetches
from waybill.sources.tables import Source
from waybill.streaming.runner import AVAILABLE_NOW, TRIGGER_SETTING, Pace, run_stream

LOAD_MESSAGES_SETTING = "spark.waybill.loadMessages"
DEFAULT_LOAD_MESSAGES = 100_000_000
# Keep the index's row groups small because each fetch reads one of them.
INDEX_OPTIONS = {"parquet.block.size": str(2**20)}
# Sorting a file costs about as much as reading it this many times.
MAX_REREADS = 4
# Row groups in a sorted copy are capped at the load size, but the cap is never lower than this.
MIN_GROUP_MESSAGES = 100


class Backlog:
    """Process pending deliveries in ascending batch order, in loads of at most `max_messages`.

    Batches are never split, so a batch that exceeds the limit gets its own load. Late-arriving files are processed
    after earlier ones, even if they contain the remainder of an earlier batch.

    A file whose batches are scattered across many loads would be read repeatedly. Such files are rewritten once as a
    sorted copy, which keeps the work proportional to the backlog size. A run deletes its copies after processing them.
    """

    def __init__(
        self, source: Source, out: Destination, max_messages: int | None = None
    ):
        self.spark = out.spark
        self.source = source
        self.out = out
        self.home = out.within("backlog")
        configured_limit = self.spark.conf.get(
            LOAD_MESSAGES_SETTING, str(DEFAULT_LOAD_MESSAGES)
        )
        self.max_messages = (
            int(configured_limit) if max_messages is None else max_messages
        )
        require(
            type(self.max_messages) is int and self.max_messages >= 1,
            "a load must have room for a message",
        )
        self.arrivals = files.to_task_uri(self.spark, self.home.path("arrivals"))
        self.batches = Table(self.home, "batches", options=INDEX_OPTIONS)
        self.visits = Table(self.home, "splits")
        row_group_limit = min(
            max(self.max_messages, MIN_GROUP_MESSAGES), DEFAULT_LOAD_MESSAGES
        )
        copy_options = {"parquet.block.row.count.limit": str(row_group_limit)}
        self.copies = Table(
            self.home, "copies", schemas.DELIVERIES_SCHEMA, options=copy_options
        )
        self._own_copies: list[str] = []

    def drain(
        self,
        write: Write,
        retry: RetryPolicy = RetryPolicy(),
        on_progress: Callable[[StreamingQueryProgress], None] | None = None,
    ) -> None:
        """Call `write` for each load and checkpoint after it returns; see `run_stream`."""

        def await_query(query: StreamingQuery) -> None:
            query.processAllAvailable()
            self._release_copies(query)
            while poll_seconds and not query.awaitTermination(poll_seconds):
                self._release_copies(query)
                self.survey(retry)

        poll_seconds = self._seconds_between_surveys()
        self.survey(retry)
        pace = Pace(
            {"processingTime": "1 second" if poll_seconds else "0 seconds"}, await_query
        )
        run_stream(
            self.fetches(), self.out, write, retry, pace=pace, on_progress=on_progress
        )

    def survey(self, retry: RetryPolicy = RetryPolicy()) -> None:
        """Index all files added since the last scan as a single arrival, reading only their batch IDs.

        Files on a file system that Arrow does not support are first copied to the output directory.
        """
        deliveries_df = self.source.stream("deliveries", bounded=False)
        if files.is_arrow_supported(
            storage.qualify_path(self.spark, self.source.folder)
        ):
            run_stream(
                _get_row_locations(deliveries_df),
                self.home,
                self._index,
                retry,
                pace=AVAILABLE_NOW,
            )
        else:
            run_stream(
                deliveries_df,
                self.home,
                self._copy_and_index,
                retry,
                pace=AVAILABLE_NOW,
            )

    def fetches(self) -> DataFrame:
        """Return the indexed deliveries as a stream. The query must store its checkpoint in the output directory."""
        register_format(self.spark, Fetches)
        checkpoint_uri = files.to_task_uri(self.spark, self.out.path("progress"))
        reader = self.spark.readStream.format(Fetches.name()).schema(
            schemas.DELIVERIES_SCHEMA
        )
        cores = self.spark.sparkContext.defaultParallelism
        return reader.load(
            arrivals=self.arrivals,
            progress=checkpoint_uri,
            max_messages=self.max_messages,
            cores=cores,
        )

    def _seconds_between_surveys(self) -> float | None:
        if interval := self.spark.conf.get(TRIGGER_SETTING, None):
            micros = F.unix_micros(
                F.timestamp_micros(F.lit(0)) + F.lit(interval).cast("interval")
            )
            return max(
                self.spark.range(1).select(micros).first()[0] / times.MICROS_PER_SECOND,
                1,
            )
        return None

    def _copy_and_index(self, deliveries_df: DataFrame, load_id: str) -> None:
        self._index(
            _get_row_locations(self._sorted_copy(deliveries_df, load_id)),
            load_id,
            is_sorted=True,
        )

    def _index(
        self, locations_df: DataFrame, load_id: str, is_sorted: bool = False
    ) -> None:
        batch_splits_df = storage.materialize(_summarize_batch_splits(locations_df))
        arrival = parse_load_number(load_id)
        sizes_df = batch_splits_df.groupBy("batch_id").agg(
            *named(messages=F.sum("messages"), arrival=F.max(F.lit(arrival)))
        )
        offsets_df = with_window_aggregates(
            sizes_df, ["arrival"], ["batch_id"], before=before(F.sum, "messages")
        )
        self.batches.append(
            offsets_df.selectExpr("batch_id", "before", "before + messages as through"),
            load_id,
        )
        self.visits.append(self._planned_visits(batch_splits_df, load_id), load_id)
        if not is_sorted:
            self._sort_scattered(load_id)
        indexes = {"batches": self.batches, "splits": self.visits}
        folders = {
            name: storage.qualify_path(self.spark, table.history()[-1].folder)
            for name, table in indexes.items()
        }
        storage.write_json_file(self.spark, f"{self.arrivals}/{arrival}.json", folders)

    def _planned_visits(self, batch_splits_df: DataFrame, load_id: str) -> DataFrame:
        """Plan one read range per split and load-sized bucket of messages, so a late batch adds only one read."""
        offsets_df = batch_splits_df.join(self.batches.read_load(load_id), "batch_id")
        by_bucket = offsets_df.groupBy(
            "file", "split", F.floor(F.col("before") / self.max_messages)
        )
        ranges_df = by_bucket.agg(
            *named(first_batch=F.min("batch_id"), last_batch=F.max("batch_id")),
            *named(
                first_row=F.min("first_row"),
                last_row=F.max("last_row"),
                messages=F.sum("messages"),
            ),
        )
        split_window = Window.partitionBy("file", "split")
        min_reads = F.ceil(F.sum("messages").over(split_window) / self.max_messages)
        is_scattered = (
            F.count("*").over(split_window) > min_reads + MAX_REREADS
        ).alias("is_scattered")
        return ranges_df.select(
            "file", "first_batch", "last_batch", "first_row", "last_row", is_scattered
        )

    def _sort_scattered(self, load_id: str) -> None:
        """Replace scattered files in the index with a sorted copy. Collects only paths the stream already listed."""
        ranges_df = self.visits.read_load(load_id)
        scattered_df = ranges_df.filter("is_scattered").select("file").distinct()
        if paths := [
            storage.escape_glob(unquote(file)) for (file,) in scattered_df.collect()
        ]:
            sorted_df = self._sorted_copy(
                self.spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(*paths),
                load_id,
            )
            copy_ranges_df = self._planned_visits(
                _summarize_batch_splits(_get_row_locations(sorted_df)), load_id
            )
            self.visits.append(
                ranges_df.join(scattered_df, "file", "anti").unionByName(
                    copy_ranges_df
                ),
                f"{load_id}-sorted",
            )

    def _sorted_copy(self, deliveries_df: DataFrame, load_id: str) -> DataFrame:
        if not self.copies.has(load_id):
            # Including delivery_id in the sort key distributes a skewed batch across tasks.
            self.copies.append(
                deliveries_df.orderBy("batch_id", "delivery_id"), load_id
            )
            self._own_copies.append(load_id)
        folder = storage.escape_glob(self.copies.history()[-1].folder)
        return self.spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet(folder)

    def _release_copies(self, query: StreamingQuery) -> None:
        """Delete this run's copies of committed arrivals, because they contain plaintext message bodies."""
        progress = self._own_copies and query.lastProgress
        if (
            end_offset := progress
            and json.loads(progress.json)["sources"][0]["endOffset"]
        ):
            while (
                self._own_copies
                and parse_load_number(self._own_copies[0]) < end_offset["arrival"]
            ):
                self.copies.withdraw(self._own_copies.pop(0))


def _summarize_batch_splits(locations_df: DataFrame) -> DataFrame:
    """Return the message count and row range of each batch within each file split."""
    aggregations = named(
        first_row=F.min("row"), last_row=F.max("row"), messages=F.count("*")
    )
    return locations_df.groupBy("file", "split", "batch_id").agg(*aggregations)


def _get_row_locations(deliveries_df: DataFrame) -> DataFrame:
    """Return each delivery's file, split and row index. Rows with a null batch ID form one batch that sorts first."""
    metadata = F.col("_metadata")
    location_cols = named(
        file=metadata["file_path"],
        split=metadata["file_block_start"],
        row=metadata["row_index"],
    )
    return deliveries_df.select(
        F.coalesce("batch_id", F.lit(LEAST_BATCH)).alias("batch_id"), *location_cols
    )


def deliver(
    source: Source,
    out: Destination,
    write: Write,
    retry: RetryPolicy = RetryPolicy(),
    whole_batches: bool = False,
    caches: bool = False,
) -> None:
    """Stream the source's deliveries to a sink as envelopes; see `stream_deliveries`."""

    def write_envelopes(batch_df: DataFrame, load_id: str) -> None:
        # Cache the load: sinks that validate batches scan it several times, and each fetch reads every column.
        with cached(batch_df) if whole_batches else nullcontext():
            write(to_envelopes(batch_df), load_id)

    stream_deliveries(source, out, write_envelopes, retry, whole_batches, caches=caches)


def stream_deliveries(
    source: Source,
    out: Destination,
    write: Write,
    retry: RetryPolicy = RetryPolicy(),
    whole_batches: bool = False,
    on_progress: Callable[[StreamingQueryProgress], None] | None = None,
    caches: bool = False,
) -> None:
    """Stream the source's raw deliveries, in loads that are bounded by bytes or made up of complete batches.

    Set `caches` if `write` caches its input, so that each load is repartitioned for caching first.
    Loads of complete batches are already partitioned that way.
    """

    def write_micro_batch(batch_df: DataFrame, load_id: str) -> None:
        write(repartition_for_cache(batch_df) if caches else batch_df, load_id)

    if whole_batches:
        Backlog(source, out).drain(write, retry, on_progress)
    else:
        run_stream(
            source.stream("deliveries", spread=True),
            out,
            write_micro_batch,
            retry,
            on_progress=on_progress,
        )
