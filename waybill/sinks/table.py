"""Commit-based tables with atomic, idempotent loads.

Each load attempt is a regular Spark write to its own directory, named after the load. It becomes visible once
Spark writes the `_SUCCESS` marker. Commits never rely on an atomic rename or overwrite each other, so the
protocol is as safe on an object store as on a file system. A table supports one writer job at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from io import BytesIO
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.errors import require
from waybill.operators.locality import (
    Range,
    filter_overlapping_ranges,
    compute_covering_ranges,
    within,
)
from waybill.sources import storage
from waybill.sources.schemas import rename_fields

MAX_BROADCAST_HASHES = 4_000_000
_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_-]*"
_COMMIT_PATH_PATTERN = re.compile(
    rf"/(commit=(\d+)\.(add|all|fix)\.({_NAME_PATTERN})\.\w+)/_SUCCESS$"
)


class Destination:
    """The root directory for a job's output. Defaults to a new scratch directory in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else storage.new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Resolve a path under the root, rejecting names that could allow path traversal."""
        require(
            re.fullmatch(rf"{_NAME_PATTERN}(/{_NAME_PATTERN})*", name),
            f"{name!r} is not a plain path inside the output root",
        )
        return f"{self.root}/{name}"

    def within(self, name: str) -> "Destination":
        """Return a destination rooted at a subdirectory."""
        return Destination(self.spark, self.path(name))


class Commit(NamedTuple):
    """A completed write. If `replaces` is set, it is a full snapshot that supersedes all earlier commits."""

    number: int
    replaces: bool
    load_id: str
    folder: str


class StagedWrite(NamedTuple):
    """A load whose files are written but not yet visible, pending a commit or abort."""

    commit: Callable[[], None]
    abandon: Callable[[], None]


NOOP_STAGED_WRITE = StagedWrite(commit=lambda: None, abandon=lambda: None)


def bloom_filter_options(columns: Iterable[str]) -> dict[str, str]:
    """Return writer options for Parquet Bloom filters, which let point lookups skip most row groups.

    Parquet tries several filter sizes and keeps the smallest that fits each row group's values.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.candidates.number#{column}"] = "10"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.001"
    return options


def _get_active_commits(history: list[Commit]) -> list[Commit]:
    """Return the commits from the last overwrite onward, keeping only the latest revision of each load."""
    start = max(
        (index for index, commit in enumerate(history) if commit.replaces), default=0
    )
    return list({commit.load_id: commit for commit in history[start:]}.values())


class Table:
    """An unkeyed table. If `schema` is omitted, it is inferred from the written data.

    `names` maps logical column names to their physical names in the files.
    """

    def __init__(
        self,
        out: Destination,
        name: str,
        schema: str | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        names: Mapping[str, str] | None = None,
    ):
        self.spark, self.path = out.spark, out.path(name)
        self.schema = schema and StructType.fromDDL(schema)
        self.names = names or {}
        self.file_format = file_format
        self.partition_by = partition_by
        self.options = options or {}
        self._own_folders: dict[str, str] = {}
        # With a single writer, the history can be cached after each commit to avoid listing files again.
        self._known_history: list[Commit] | None = None
        self._known_ranges: dict[str, list[Range]] = {}

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if cached_history := self._known_history:
            return cached_history
        markers = storage.glob_paths(
            self.spark, f"{storage.escape_glob(self.path)}/commit=*/_SUCCESS"
        )
        parsed = (_COMMIT_PATH_PATTERN.search(marker).groups() for marker in markers)
        return sorted(
            Commit(int(n), mode == "all", load, f"{self.path}/{name}")
            for name, n, mode, load in parsed
        )

    def commits(self, excluding: str | None = None) -> list[Commit]:
        """Return the active commits, optionally as if the load `excluding` had never been written."""
        return _get_active_commits(
            [commit for commit in self.history() if commit.load_id != excluding]
        )

    def commits_reaching(
        self, column: str, minimum: int, excluding: str
    ) -> list[Commit]:
        """Return the commits with a `column` value of at least `minimum`. Timestamps compare as epoch seconds."""
        commits = self.commits(excluding)
        return [
            commit
            for commit in commits
            if any(high >= minimum for _, high in self._ranges_in(commit, column))
        ]

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return any(commit.load_id == load_id for commit in self.history())

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append the rows, unless the load is already committed."""
        self._commit(rows, load_id, "add")

    def replace(self, rows: DataFrame, load_id: str) -> None:
        """Atomically overwrite the table, unless the load already has an active commit."""
        self._commit(rows, load_id, "all")

    def stage(self, rows: DataFrame, load_id: str) -> StagedWrite:
        """Write the files for an append, deferring the `_SUCCESS` marker until the caller commits."""
        if self.has(load_id):
            return NOOP_STAGED_WRITE
        history = self.history()
        commit = self._write(rows, load_id, "add", history, marked=False)
        write_marker = storage.prepare_marker(self.spark, f"{commit.folder}/_SUCCESS")

        def finalize_commit() -> None:
            write_marker()
            self._finished(commit, history)

        return StagedWrite(
            finalize_commit,
            abandon=lambda: storage.delete_folder(self.spark, commit.folder),
        )

    def note(self, records: Sequence[Mapping[str, object]], load_id: str) -> None:
        """Append a few records, such as load counters, directly from the driver without running a Spark job."""
        if not self.has(load_id):
            history, buffer = self.history(), BytesIO()
            commit = self._begun(load_id, "add", history)
            pq.write_table(
                pa.Table.from_pylist(
                    records, to_arrow_schema(self.schema.toNullable())
                ),
                buffer,
            )
            storage.write_bytes(
                self.spark, f"{commit.folder}/part-00000.parquet", buffer.getvalue()
            )
            storage.write_bytes(self.spark, f"{commit.folder}/_SUCCESS", b"")
            self._finished(commit, history)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Return the rows partitioned for writing. The base implementation leaves them unchanged."""
        return rows

    def withdraw(self, load_id: str) -> None:
        """Roll back an appended load. Its files are deleted only if this instance wrote them."""
        if folder := self._own_folders.pop(load_id, None):
            self._known_history = None
            storage.delete_folder(self.spark, folder)
        elif self.has(load_id):
            self._commit(self.read_load(load_id).limit(0), load_id, "fix")

    def drop_own_versions(self) -> None:
        """Delete old snapshots written by this instance. The last two are retained, as a replay may need them."""
        for commit in [commit for commit in self.history() if commit.replaces][:-2]:
            if self._own_folders.get(commit.load_id) == commit.folder:
                self.withdraw(commit.load_id)

    def retract(self, to_delete: Column | DataFrame, commits: Sequence[Commit]) -> None:
        """Delete the rows of these commits that satisfy a predicate, or match a DataFrame on all of its columns.

        Only loads that contain matching rows are rewritten.
        """

        def filter_rows(rows: DataFrame, join_type: str) -> DataFrame:
            if isinstance(to_delete, DataFrame):
                return rows.join(to_delete, to_delete.columns, join_type)
            return rows.filter(
                to_delete if join_type == "semi" else ~to_delete.eqNullSafe(True)
            )

        if by_number := {commit.number: commit for commit in commits}:
            matched_df = filter_rows(self.scan(commits, with_commit=True), "semi")
            for (number,) in matched_df.select("commit").distinct().collect():
                self._commit(
                    filter_rows(self.scan([by_number[number]]), "anti"),
                    by_number[number].load_id,
                    "fix",
                )

    def read(self, excluding: str | None = None) -> DataFrame:
        """Return the committed rows. A load passes its own id as `excluding` to see the same snapshot on a retry."""
        return self.scan(self.commits(excluding))

    def read_near(
        self, rows: DataFrame, value: Column, column: str, excluding: str | None = None
    ) -> DataFrame:
        """Return the committed rows whose `column` falls in the ranges covering `value` in `rows`; see `locality`.

        When there are too many hashes to list, their ranges overlap every commit and prune nothing. If the row count
        allows, the load's hashes are broadcast to filter the stored rows right after the scan.
        """
        commits = self.commits(excluding)
        ranges = compute_covering_ranges(rows, value) if commits else []
        candidates_df = self._scan_ranges(
            commits, column, [(low, high) for low, high in ranges if low >= 0]
        )
        if hash_ranges := [(low, high) for low, high in ranges if low < 0]:
            hashed_df = self._scan_ranges(commits, column, hash_ranges)
            if (
                any(low < high for low, high in hash_ranges)
                and rows.count() <= MAX_BROADCAST_HASHES
            ):
                hashed_df = hashed_df.join(
                    F.broadcast(rows.select(value.alias(column))), column, "semi"
                )
            candidates_df = candidates_df.unionByName(hashed_df)
        return candidates_df

    def read_load(self, load_id: str) -> DataFrame:
        """Return the rows written by a single load."""
        return self.scan(
            [commit for commit in self.history() if commit.load_id == load_id][-1:]
        )

    def scan(self, commits: Sequence[Commit], with_commit: bool = False) -> DataFrame:
        """Return the raw rows of these commits. `with_commit` adds the commit number, unless `commits` is empty."""
        if not commits:
            return self.spark.range(0).to(self.schema.toNullable()).limit(0)
        rows = self._load(commits)
        if logical_names := {name: column for column, name in self.names.items()}:
            rows = rows.toDF(*(logical_names.get(name, name) for name in rows.columns))
        if with_commit:
            return rows.withColumn(
                "commit", F.substring_index("commit", ".", 1).cast("long")
            )
        return rows.drop("commit")

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).options(
            **self.options, basePath=self.path
        )
        folders = [storage.escape_glob(commit.folder) for commit in commits]
        return (
            reader.schema(rename_fields(self.schema, self.names))
            if self.schema
            else reader
        ).load(folders)

    def _scan_ranges(
        self, commits: Sequence[Commit], column: str, ranges: list[Range]
    ) -> DataFrame:
        if len(commits) > 1:
            overlap = {
                commit: filter_overlapping_ranges(
                    ranges, self._ranges_in(commit, column)
                )
                for commit in commits
            }
            commits, ranges = list(filter(overlap.get, commits)), sorted(
                set().union(*overlap.values())
            )
        return self.scan(commits).filter(within(F.col(column), ranges))

    def _ranges_in(self, commit: Commit, column: str) -> list[Range]:
        """Return a column's value ranges in a commit, caching them in a sidecar file on first use."""
        sidecar_path = f"{commit.folder}/_{column}_ranges"
        if sidecar_path not in self._known_ranges:
            ranges = storage.read_json_file(self.spark, sidecar_path)
            if ranges is None:
                ranges = compute_covering_ranges(
                    self.scan([commit]), F.col(column).cast("long")
                )
                storage.write_json_file(self.spark, sidecar_path, ranges)
            self._known_ranges[sidecar_path] = ranges
        return self._known_ranges[sidecar_path]

    def _conformed(self, rows: DataFrame) -> DataFrame:
        physical_schema = rename_fields(self.schema, self.names)
        pairs = zip(self.schema.names, physical_schema, strict=True)
        rows = rows.selectExpr(
            *(
                f"cast(`{name}` as {f.dataType.simpleString()}) as `{f.name}`"
                for name, f in pairs
            )
        )
        for field in physical_schema:
            if field.metadata:
                rows = rows.withMetadata(field.name, field.metadata)
        return rows

    def _commit(self, rows: DataFrame, load_id: str, mode: str) -> None:
        history = self.history()
        existing_commits = {
            "add": history,
            "all": _get_active_commits(history),
            "fix": [],
        }[mode]
        if not any(commit.load_id == load_id for commit in existing_commits):
            commit = self._write(rows, load_id, mode, history, marked=True)
            if mode != "fix":
                self._own_folders[load_id] = commit.folder
            if mode == "all":
                self._known_ranges = {}
            self._finished(commit, history)
        self.schema = self.schema or rows.schema

    def _write(
        self,
        rows: DataFrame,
        load_id: str,
        mode: str,
        history: list[Commit],
        marked: bool,
    ) -> Commit:
        commit = self._begun(load_id, mode, history)
        rows = self.arranged(rows)
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": marked,
        }
        writer = (self._conformed(rows) if self.schema else rows).write
        self._save(
            writer.format(self.file_format)
            .options(**options)
            .partitionBy(*self.partition_by),
            commit.folder,
        )
        return commit

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.save(folder)

    def _begun(self, load_id: str, mode: str, history: list[Commit]) -> Commit:
        """Allocate the next commit and invalidate the cached history until the commit is known to have finished."""
        require(re.fullmatch(_NAME_PATTERN, load_id), f"{load_id!r} cannot name a load")
        self._known_history = None
        number = history[-1].number + 1 if history else 0
        folder = (
            f"{self.path}/commit={number:08d}.{mode}.{load_id}.{uuid.uuid4().hex[:8]}"
        )
        return Commit(number, mode == "all", load_id, folder)

    def _finished(self, commit: Commit, history: list[Commit]) -> None:
        self._known_history = [*history, commit]


def open_text_table(out: Destination, name: str) -> Table:
    """Open a table that stores its `value` column as plain text files."""
    return Table(out, name, "value string", file_format="text")


def keep(out: Destination, name: str, rows: DataFrame, load_id: str) -> DataFrame:
    """Overwrite the named table with the rows and return a DataFrame that reads them back."""
    table = Table(out, name)
    table.replace(rows, load_id)
    return table.read()
