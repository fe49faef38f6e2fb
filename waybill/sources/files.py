"""List, read and write raw files on the executors, representing them as DataFrame rows.

Spark's built-in file sources hold the full listing on the driver, skip empty files and names that start with a dot
or an underscore, and generate their own output file names. When every file must be included or file names matter,
tasks use Arrow file systems instead: a mounted disk, HDFS, S3, GCS or Azure. Paths in rows are relative to a root.
"""

import gzip
import hashlib
import math
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.errors import require
from waybill.sources import storage

# Maps Spark URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "s3a": "s3",
    **{name: name for name in ("file", "hdfs", "s3", "gs", "abfs", "abfss")},
}
# Files are staged in this subdirectory of the root and moved to their final path once complete.
PARTIAL_FOLDER = "_partial"
BATCH_BYTES, TASK_BYTES = 2**23, 2**27
# Estimated cost of opening a file, and estimated overhead per row in a batch, both in bytes.
OPEN_COST_BYTES, ROW_BYTES = 2**14, 2**10


def is_arrow_supported(uri: str) -> bool:
    """Return whether Arrow supports the scheme of a fully qualified URI."""
    return uri.partition(":")[0] in ARROW_SCHEMES


def to_task_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path for `resolve_filesystem`, raising an error if Arrow does not support its scheme."""
    uri = storage.qualify_path(spark, path)
    require(
        is_arrow_supported(uri),
        f"{uri} must lie on one of the file systems {', '.join(ARROW_SCHEMES)}",
    )
    return uri


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}")


def children(file_system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List a directory non-recursively, returning an empty list if it does not exist."""
    return file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))


def _list_non_symlinks(
    file_system: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    """Yield directory entries, skipping symlinks. Local directories are scanned lazily, so they can be any size."""
    if file_system.type_name != "local":
        yield from children(file_system, folder)
    elif os.path.isdir(folder) and not os.path.islink(folder):
        with os.scandir(folder) as entries:
            yield from (
                file_system.get_file_info(entry.path)
                for entry in entries
                if not entry.is_symlink()
            )


def list_files(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    """Return a materialized listing (`path`, `size_bytes`, `modified_at`) of all files under `folders` in `root`.

    Tasks traverse the directories breadth-first. Symlinks are not followed because they could point outside the root.
    """
    uri = to_task_uri(spark, root)
    require(
        storage.glob_paths(spark, storage.escape_glob(uri)),
        f"there is no folder {root}",
    )

    def list_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
        file_system, base = resolve_filesystem(uri)
        for (path,) in paths:
            for entry in _list_non_symlinks(file_system, f"{base}/{path}"):
                if (is_folder := entry.type == fs.FileType.Directory) or entry.is_file:
                    yield f"{path}/{entry.base_name}", entry.size, entry.mtime, is_folder

    levels = []
    pending_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(folders))).alias("path")
    )
    while not levels or not pending_df.isEmpty():
        dirs_df = (
            pending_df.repartition(spark.sparkContext.defaultParallelism, "path")
            if levels
            else pending_df
        )
        entries_df = _map_rows(
            dirs_df,
            list_partition,
            "path string, size_bytes bigint, modified_at timestamp, is_folder boolean",
        )
        levels.append(storage.materialize(entries_df))
        pending_df = levels[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, levels).filter(~F.col("is_folder")).drop("is_folder")


def read_files(listing: DataFrame, root: str, whole: Column | bool = True) -> DataFrame:
    """Add a SHA-256 `digest` to a listing with `path` and `size_bytes`, and load `content` where `whole` is true.

    Other files are hashed in blocks, so they can be any size. Work is partitioned by file rather than by directory.
    """
    spark = listing.sparkSession
    path_index = listing.columns.index("path")
    uri = to_task_uri(spark, root)
    cost_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(cost_bytes / TASK_BYTES),
        min(spark.sparkContext.defaultParallelism, cost_bytes // BATCH_BYTES + 1),
    )

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        file_system, base = resolve_filesystem(uri)
        for *row, include_content in files:
            with file_system.open_input_file(f"{base}/{row[path_index]}") as file:
                content = file.read() if include_content else None
                digest = hashlib.sha256(content or b"")
                while block := file.read(min(BATCH_BYTES, file.size() - file.tell())):
                    digest.update(block)
            yield *row, digest.hexdigest(), content

    schema = f"{listing.schema.toNullable().toDDL()}, digest string, content binary"
    return _map_rows(
        listing.withColumn("is_wanted", F.lit(whole)).repartition(
            num_partitions, "path"
        ),
        read_partition,
        schema,
    )


def read_lines(files_df: DataFrame, root: str, compressed: bool) -> DataFrame:
    """Read the lines of the file at each `path` into `value`, without listing directories or opening other files."""
    spark = files_df.sparkSession
    uri = to_task_uri(spark, root)

    def read_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple[bytes]]:
        file_system, base = resolve_filesystem(uri)
        for (path,) in paths:
            with file_system.open_input_stream(
                f"{base}/{path}", "gzip" if compressed else None
            ) as file:
                partial_line = b""
                while block := file.read(2**18):
                    *lines, partial_line = (partial_line + block).split(b"\n")
                    yield from zip(lines)

    paths_df = files_df.select("path").repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return _map_rows(paths_df, read_partition, "value string")


def write_files(
    df: DataFrame,
    root: str,
    concatenate: bool = False,
    compressed: bool = False,
    min_partitions: int = 1,
) -> None:
    """Write each row's `content` to its `path`. The caller must ensure that the paths are safe.

    Each file is written atomically and existing files are skipped, so task retries are idempotent.
    With `concatenate`, rows with the same path are combined into one file, and the data is repartitioned by path
    into one partition per core or `min_partitions`, whichever is greater.
    """
    uri = to_task_uri(df.sparkSession, root)
    cores = df.sparkSession.sparkContext.defaultParallelism

    def write_partition(rows: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str]]:
        file_system, base = resolve_filesystem(uri)
        for path, file_rows in groupby(rows, itemgetter(0)):
            staging_path = f"{base}/{PARTIAL_FOLDER}/{uuid.uuid4().hex}"
            target_path = f"{base}/{path}"
            if file_system.get_file_info(target_path).is_file:
                continue
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=2**16
            ) as stream:
                with (
                    gzip.GzipFile("", "wb", 6, stream, mtime=0)
                    if compressed
                    else nullcontext(stream)
                ) as file:
                    file.writelines(
                        content
                        for _, content in islice(file_rows, None if concatenate else 1)
                    )
            file_system.create_dir(posixpath.dirname(target_path))
            file_system.move(staging_path, target_path)
            yield (path,)

    storage.make_folder(df.sparkSession, f"{uri}/{PARTIAL_FOLDER}")
    content_df = df.select("path", F.col("content").cast("binary"))
    if concatenate:
        content_df = content_df.repartition(
            max(cores, min_partitions), "path"
        ).sortWithinPartitions("path")
    _map_rows(content_df, write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's rows, returning the results to Spark in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buffer, buffer_bytes = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            buffer_bytes += ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffer_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(map_batches, schema)
