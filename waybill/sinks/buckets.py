"""Bucketed tables, for keys such as message ids that have no locality across the table's history.

Every commit is written with Spark's `bucketBy`, and read through an external table in the session catalog that is
partitioned by commit. Spark then knows that all rows for a key are in one bucket, so it joins and groups by the key
without shuffling the stored data. The catalog metadata can always be rebuilt from the files.
"""

import hashlib
import math
import posixpath
import uuid
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.operators.locality import compute_covering_ranges
from waybill.sinks.table import Commit, Destination, Table
from waybill.sources import storage
from waybill.sources.schemas import rename_fields

BUCKETS_SETTING = "spark.waybill.buckets"
# Maximum number of hashes pushed down to a scan as an IN predicate, which can use the files' Bloom filters.
MAX_PUSHDOWN_HASHES = 256
# Target bucket size: a single task writes all of a load's rows for a bucket.
ROWS_PER_BUCKET = 250_000


class BucketedTable(Table):
    """A Parquet table bucketed by `bucket_by`, with each file sorted by `sort_by`.

    A new table takes its bucket count from `spark.waybill.buckets`. If that is unset, it gets one bucket per core,
    or more if its first load needs them. The count never changes afterwards.
    """

    def __init__(
        self,
        out: Destination,
        name: str,
        schema: str,
        bucket_by: Sequence[str],
        sort_by: str,
        **table_options,
    ):
        super().__init__(out, name, schema, **table_options)
        self.bucket_by, self.sort_by = bucket_by, sort_by
        self._in_catalog: set[Commit] = set()
        self._needed = self.spark.sparkContext.defaultParallelism

    @cached_property
    def buckets(self) -> int:
        """The number of buckets."""
        metadata_path = f"{self.path}/_buckets"
        if (num_buckets := storage.read_json_file(self.spark, metadata_path)) is None:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, None) or self._needed
            )
            require(num_buckets >= 1, "a table needs a bucket at least")
            storage.write_json_file(self.spark, metadata_path, num_buckets)
        return num_buckets

    def make_room(self, rows: DataFrame) -> None:
        """Count `rows` to estimate the number of buckets, if the table has no commits and no number is configured."""
        if not self.history() and not self.spark.conf.get(BUCKETS_SETTING, None):
            self._needed = max(self._needed, math.ceil(rows.count() / ROWS_PER_BUCKET))

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task, and so one file, per bucket. Spark skips the shuffle if the partitioning matches."""
        return rows.repartition(self.buckets, *self.bucket_by)

    def read_near(
        self, rows: DataFrame, value: Column, column: str, excluding: str | None = None
    ) -> DataFrame:
        """Like `Table.read_near`, but in a single scan that preserves bucketing, so no broadcast is needed."""
        commits = self.commits(excluding)
        ranges = compute_covering_ranges(rows, value) if commits else []
        candidates_df = self._scan_ranges(commits, column, ranges)
        can_push_down = len(ranges) <= MAX_PUSHDOWN_HASHES and all(
            low == high for low, high in ranges
        )
        return (
            candidates_df.filter(F.col(column).isin([low for low, _ in ranges]))
            if can_push_down
            else candidates_df
        )

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        # Bucketed writes require a named table. It is external, so dropping it leaves the files in place.
        name = f"waybill_load_{uuid.uuid4().hex}"
        bucketed_writer = writer.bucketBy(self.buckets, self._stored_keys()).sortBy(
            self.sort_by
        )
        bucketed_writer.saveAsTable(
            name, path=storage.qualify_path(self.spark, folder), __globPaths__=False
        )
        self.spark.sql(f"DROP TABLE {name}")

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        name = self._catalog_name
        new_commits = set(commits) - self._in_catalog
        if partitions := [
            clause for commit in new_commits for clause in self._partitions_of(commit)
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self._in_catalog |= new_commits
        partition_values = [
            posixpath.basename(commit.folder).removeprefix("commit=")
            for commit in commits
        ]
        return self.spark.table(name).filter(F.col("commit").isin(partition_values))

    @cached_property
    def _catalog_name(self) -> str:
        """Register the table in the catalog and return its name, which is stable across sessions."""
        definition = f"""
            ({rename_fields(self.schema, self.names).toDDL()}, `commit` string) USING parquet
            PARTITIONED BY ({_format_column_list(["commit", *self.partition_by])})
            CLUSTERED BY ({_format_column_list(self._stored_keys())}) SORTED BY (`{self.sort_by}`) INTO {self.buckets} BUCKETS
            LOCATION {_quote_sql_string(storage.qualify_path(self.spark, self.path))}
        """
        name = f"waybill_{hashlib.sha256(definition.encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return name

    def _partitions_of(self, commit: Commit) -> list[str]:
        depth, clauses = len(self.partition_by), []
        for folder in storage.glob_paths(
            self.spark, storage.escape_glob(commit.folder) + "/*=*" * depth
        ):
            partition_pairs = (
                segment.split("=") for segment in folder.split("/")[-1 - depth :]
            )
            partition_spec = ", ".join(
                f"`{column}` = {_quote_sql_string(unquote(value))}"
                for column, value in partition_pairs
            )
            clauses.append(f"PARTITION ({partition_spec})")
        return clauses

    def _stored_keys(self) -> list[str]:
        return [self.names.get(key, key) for key in self.bucket_by]


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
