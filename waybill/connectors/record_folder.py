"""A connector that writes records to a directory of Parquet files, deduplicated by key.

It is loaded like any other plugin and serves as a reference implementation. Keys are hash-partitioned into a fixed
number of shards, and each task writes one shard of a load. Spark sorts each shard by key, so a task holds one small
chunk in memory at a time and only looks up stored keys within that chunk's range. Output is not visible to readers
until the commit moves all of the load's files into a new directory and writes its success marker.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructType

from waybill.connectors.base import KEY, RECORD, SinkConnector
from waybill.functions.arrow_batches import slice_batch, release_memory
from waybill.sources.files import PARTIAL_FOLDER, children, resolve_filesystem
from waybill.sources.storage import (
    glob_paths,
    escape_glob,
    read_json_file,
    write_json_file,
)

SUCCESS_MARKER = "_SUCCESS"
RUN_BYTES, KEYS_AT_ONCE = 2**23, 2**16
# Column nullability can differ between loads, so keys are always read with this schema.
KEY_CLAIM_SCHEMA = pa.schema({KEY: pa.string(), "delivery_id": pa.int64()})


class RecordFolder(SinkConnector):
    """Parquet sink. Options: a fully qualified `path` and, for a new directory, `shards` (default: one per core)."""

    @classmethod
    def name(cls) -> str:
        return "record_folder"

    def streamWriter(self, schema: StructType, overwrite: bool) -> "FolderWriter":
        return FolderWriter(self.options["path"])

    def writer_of(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that treats each micro-batch as a separate load, since Spark cannot sort a stream."""
        return df.writeStream.foreachBatch(self.write_load)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition by shard and sort. Partially deduplicate before the shuffle to avoid skew from hot keys."""
        spark = df.sparkSession
        metadata_path = f"{self.options['path']}/_shards"
        if (num_shards := read_json_file(spark, metadata_path)) is None:
            num_shards = int(
                self.options.get("shards", spark.sparkContext.defaultParallelism)
            )
            write_json_file(spark, metadata_path, num_shards)
        deduped_df = df.filter(_is_first_in_batch())
        shard = F.pmod(F.xxhash64(KEY), F.lit(num_shards)).cast("int")
        sharded_df = deduped_df.withColumn("shard", shard).repartitionById(
            num_shards, "shard"
        )
        return sharded_df.sortWithinPartitions(KEY, "delivery_id")

    def read_back(self, spark: SparkSession) -> DataFrame:
        """Read committed records, excluding those superseded by a late-arriving delivery with a lower ID."""
        markers = glob_paths(
            spark, f"{escape_glob(self.options['path'])}/load-*/{SUCCESS_MARKER}"
        )
        load_dirs = [escape_glob(posixpath.dirname(marker)) for marker in markers]
        stored_df = spark.read.schema(f"{RECORD}, displaces bigint").parquet(*load_dirs)
        superseded_df = stored_df.filter(F.col("displaces").isNotNull()).select(
            KEY, F.col("displaces").alias("delivery_id")
        )
        current_df = (
            stored_df
            if superseded_df.isEmpty()
            else stored_df.join(superseded_df, [KEY, "delivery_id"], "anti")
        )
        return current_df.drop("displaces")


@dataclass
class ShardFile(WriterCommitMessage):
    """Commit message identifying a task's staged file. Both fields are None if the task had no input.

    `path` is also None if the input contained no new records.
    """

    shard: int | None = None
    path: str | None = None


class FolderWriter(DataSourceStreamArrowWriter):
    """Stage each task's output for a load, then commit or abort the load."""

    def __init__(self, uri: str):
        self.file_system, self.root = resolve_filesystem(uri)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ShardFile:
        batches = (
            batch_slice
            for batch in filter(len, iterator)
            for batch_slice in slice_batch(batch, RUN_BYTES)
        )
        if (first_batch := next(batches, None)) is None:
            return ShardFile()
        shard = first_batch["shard"][0].as_py()
        path = self._partial_file(
            self._new_records(chain([first_batch], batches), shard)
        )
        release_memory()
        return ShardFile(shard, path)

    def commit(self, messages: list[ShardFile | None], batchId: int) -> None:
        if staged := [message for message in messages if message.path]:
            load_dir = f"{self.root}/load-{uuid.uuid4().hex}"
            self.file_system.create_dir(load_dir)
            for message in staged:
                self.file_system.move(
                    message.path, f"{load_dir}/{message.shard}.parquet"
                )
            self.file_system.open_output_stream(f"{load_dir}/{SUCCESS_MARKER}").close()

    def abort(self, messages: list[ShardFile | None], batchId: int) -> None:
        for message in messages:
            if (
                message
                and message.path
                and self.file_system.get_file_info(message.path).is_file
            ):
                self.file_system.delete_file(message.path)

    def _new_records(
        self, batches: Iterable[pa.RecordBatch], shard: int
    ) -> Iterator[pa.Table]:
        """Yield the records to write, one chunk at a time. Input must be sorted by key and delivery ID."""
        files = self._stored_files(shard)
        last_key = pa.array([], pa.string())
        for chunk in _coalesce_batches(batches, RUN_BYTES, lambda batch: batch.nbytes):
            row_indices = pa.arange(0, len(chunk))
            candidates = chunk.select(KEY_CLAIM_SCHEMA.names).append_column(
                "row", row_indices
            )
            # Skip the previous chunk's last key, whose earliest delivery has already been processed.
            candidates = candidates.filter(
                pc.invert(pc.is_in(candidates[KEY], last_key))
            )
            last_key = chunk[KEY].take([len(chunk) - 1])
            if len(candidates) and len(
                new_rows := self._unbeaten(
                    _deduplicate_by_key(candidates), shard, files
                ).sort_by("row")
            ):
                # Unlike `take`, `filter` does not concatenate the chunk's batches first.
                is_new = pc.is_in(row_indices, new_rows["row"])
                yield chunk.drop_columns("shard").filter(is_new).append_column(
                    "displaces", new_rows["displaces"]
                )

    def _unbeaten(
        self,
        candidates: pa.Table,
        shard: int,
        files: Sequence[ds.Fragment] | None = None,
    ) -> pa.Table:
        """Keep candidates with a new key or a lower delivery ID than stored. `displaces` holds any superseded ID."""
        min_ids = pa.nulls(len(candidates), pa.int64())
        key_batches = _scan_keys_in_range(
            self._stored_files(shard) if files is None else files, candidates[KEY]
        )
        # Each iteration scans all candidates, so batch at least as many stored keys across loads to amortize the cost.
        for key_chunk in _coalesce_batches(
            key_batches, max(KEYS_AT_ONCE, len(candidates))
        ):
            # Superseded records remain in their files, so a key may appear more than once.
            stored = _deduplicate_by_key(key_chunk)
            stored_ids = stored["delivery_id"].take(
                pc.index_in(candidates[KEY], stored[KEY])
            )
            min_ids = pc.min_element_wise(min_ids, stored_ids)
        return candidates.append_column("displaces", min_ids).filter(
            pc.less(candidates["delivery_id"], min_ids).fill_null(True)
        )

    def _stored_files(self, shard: int) -> list[ds.Fragment]:
        files = []
        for load_dir in children(self.file_system, self.root):
            if not load_dir.base_name.startswith("load-"):
                continue
            marker, shard_file = self.file_system.get_file_info(
                [
                    f"{load_dir.path}/{SUCCESS_MARKER}",
                    f"{load_dir.path}/{shard}.parquet",
                ]
            )
            if marker.is_file and shard_file.is_file:
                files.append(
                    ds.ParquetFileFormat().make_fragment(
                        shard_file.path, self.file_system
                    )
                )
        return files

    def _partial_file(self, chunks: Iterator[pa.Table]) -> str | None:
        """Write a staging file with one row group per chunk. Return its path, or None if there are no chunks."""
        if (chunk := next(chunks, None)) is None:
            return None
        self.file_system.create_dir(f"{self.root}/{PARTIAL_FOLDER}")
        path = f"{self.root}/{PARTIAL_FOLDER}/{uuid.uuid4().hex}"
        with pq.ParquetWriter(path, chunk.schema, self.file_system) as writer:
            while chunk is not None:
                writer.write_table(chunk)
                # Release this chunk's memory before building the next one.
                del chunk
                release_memory()
                chunk = next(chunks, None)
        return path


def _is_first_in_batch() -> Column:
    """Flag the earliest delivery for each key within an Arrow batch. Only keys and IDs are sent to Python."""

    @F.arrow_udf(BooleanType())
    def is_first(keys: pa.Array, ids: pa.Array) -> pa.Array:
        candidates = pa.record_batch(
            [keys, ids, pa.arange(0, len(keys))], [*KEY_CLAIM_SCHEMA.names, "row"]
        )
        return pc.is_in(candidates["row"], _deduplicate_by_key(candidates)["row"])

    return is_first.asNondeterministic()(*KEY_CLAIM_SCHEMA.names)


def _scan_keys_in_range(
    files: Iterable[ds.Fragment], keys: pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Yield stored keys and delivery IDs within the range of `keys`, using statistics to prune row groups."""
    key, bounds = ds.field(KEY), pc.min_max(keys)
    in_range = (key >= bounds["min"]) & (key <= bounds["max"])
    if keys.null_count:
        in_range |= key.is_null()
    for file in files:
        for row_group in file.split_by_row_group(in_range, KEY_CLAIM_SCHEMA):
            yield from filter(
                len,
                row_group.to_table(
                    KEY_CLAIM_SCHEMA, filter=in_range, use_threads=False
                ).to_batches(),
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_func: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least `min_size` (in rows by default). The last table may be smaller."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_size := buffer_size + size_func(batch)) >= min_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _deduplicate_by_key(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    sorted_indices = pc.sort_indices(rows["delivery_id"])
    keys = rows[KEY].take(sorted_indices)
    return rows.take(sorted_indices.take(pc.index_in(keys.unique(), keys)))
