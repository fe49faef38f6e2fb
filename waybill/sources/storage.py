"""Scratch storage shared by all executors, and file system operations that Spark's readers do not provide."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from waybill.errors import require

_scratch_folders: ContextVar[list[str]] = ContextVar("own_scratch")


class ContentSummary(NamedTuple):
    """File count, total size and modification time of a file or directory."""

    files: int
    size_bytes: int
    modified_millis: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    require(
        context.master.startswith("local"),
        "set spark.checkpoint.dir to a folder all executors share",
    )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/waybill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    This truncates lineage in a way that survives executor loss. Later scans benefit from column
    pruning, and the optimizer knows the actual size when it chooses a join strategy.
    """
    folder = new_scratch_path(df.sparkSession, "scratch")
    _scratch_folders.get([]).append(folder)
    return write_and_read(df, folder)


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new directory and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside this context on exit. They must not be read afterwards."""
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            delete_folder(spark, folder)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return file_system.makeQualified(hadoop_path).toString()


def get_content_summary(spark: SparkSession, path: str) -> ContentSummary:
    """Return the file count, total size and modification time of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_millis = file_system.getFileStatus(hadoop_path).getModificationTime()
    return ContentSummary(summary.getFileCount(), summary.getLength(), modified_millis)


def count_splits(spark: SparkSession, path: str) -> int:
    """Count the input splits of a Parquet table: row groups for a single file, or files for a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isDirectory():
        return file_system.getContentSummary(hadoop_path).getFileCount()
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, pattern = _resolve_hadoop_path(spark, glob)
    return [
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    ]


def get_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each of the DataFrame's input files, keyed by path."""
    resolved = {
        path: _resolve_hadoop_path(df.sparkSession, path)
        for path in sorted(map(unquote, df.inputFiles()))
    }
    return {
        path: file_system.getFileStatus(hadoop_path).getLen()
        for path, (file_system, hadoop_path) in resolved.items()
    }


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if it is missing or partially written (no trailing newline)."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return json.loads(content) if content.endswith(b"\n") else None


def write_json_file(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as one line of JSON."""
    write_bytes(spark, path, f"{json.dumps(value)}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    write_chunks(spark, path, [content])


def write_chunks(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write a file incrementally, holding only one chunk in driver memory at a time."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        for chunk in chunks:
            stream.write(bytearray(chunk))


def prepare_marker(spark: SparkSession, path: str) -> Callable[[], None]:
    """Stage a newline-only marker file under a hidden name and return a function that commits it atomically."""
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/_pending-{name}"
    write_bytes(spark, staging_path, b"\n")
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, staging_path
    ), _resolve_hadoop_path(spark, path)

    def commit() -> None:
        if not file_system.rename(source, target):
            raise OSError(f"{path} could not be put in place")

    return commit


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use this only for directories that the caller has just written."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
