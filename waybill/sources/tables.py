"""Batch and streaming readers for a directory of input tables."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from waybill.errors import require
from waybill.sinks.keyed import open_table
from waybill.sources import sites, storage
from waybill.sources.config import Key, KeyRing, MetricSpec, RuleCatalog
from waybill.sources.files import list_files
from waybill.sources.schemas import TABLE_SCHEMAS, rename_fields

MAX_CONFIG_ROWS = 10_000
TABLE_SETTING = "spark.waybill.table.{}"
MICRO_BATCH_BYTES_SETTING = "spark.waybill.microBatchBytes"
DEFAULT_MICRO_BATCH_BYTES = 256 * 2**30
# Below this compressed input size, task startup overhead exceeds the processing time.
MIN_TASK_BYTES = 2**20
# Tables above this size already have enough row groups to be read in parallel.
MAX_REPARTITION_BYTES = 2**29
# Columns with high enough cardinality to distribute each table's rows evenly across partitions.
REPARTITION_KEYS = {
    "deliveries": ["delivery_id"],
    "stored_events": ["stream_name", "stream_sequence"],
    "spool_files": ["node", "file_name"],
    "dead_letters": ["letter_id"],
    "advisories": ["received_at"],
}


@dataclass(frozen=True)
class Source:
    """A source directory that stores each table as `NAME.parquet`, either a single file or a directory of files.

    Setting `spark.waybill.table.NAME` overrides an input table with a job's output table, so that audits and
    reports can run on the service's own events and dead letters. `files` restricts tables to specific files.
    If `site` is set, spool files, snapshots and packages are read from that directory.
    """

    spark: SparkSession
    folder: str
    files: Mapping[str, Sequence[str]] = field(default_factory=dict)
    site: str | None = None

    def path(self, table: str) -> str:
        """Return the table's location."""
        if self.site and table in sites.TABLE_FOLDERS:
            return str(self.site)
        return self.written_path(table) or f"{self.folder}/{table}.parquet"

    def read(
        self, table: str, spread: bool = False, names: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a table. Set `spread` to repartition small tables if costly per-row work precedes the first shuffle.

        `names` maps schema columns to their names in the files. It is ignored for a job's output table.
        """
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        if self.site and table in sites.TABLE_FOLDERS:
            listing = list_files(self.spark, self.site, [sites.TABLE_FOLDERS[table]])
            return sites.read_table(listing, self.site, table).select(*schema.names)
        if path := self.written_path(table):
            return open_table(self.spark, path).read().select(*schema.names)
        paths = [
            storage.escape_glob(path)
            for path in self.files.get(table, [self.path(table)])
        ]
        if not names:
            df = self.spark.read.schema(schema).parquet(*paths)
        else:
            missing_cols = sorted(
                set(names.values()) - set(self.spark.read.parquet(*paths).columns)
            )
            require(
                not missing_cols, f"{table} has no column {', '.join(missing_cols)}"
            )
            df = (
                self.spark.read.schema(rename_fields(schema, names))
                .parquet(*paths)
                .toDF(*schema.names)
            )
        return self.spread(df, table) if spread else df

    def stream(
        self, table: str, spread: bool = False, bounded: bool = True
    ) -> DataFrame:
        """Read a table as a file stream. Micro-batches have a byte limit if `bounded`, or else take all new files.

        Spark rereads the entire micro-batch for each of its paths that looks like a glob. If the directory name
        contains glob metacharacters, each micro-batch is therefore limited to one file.
        """
        require(
            not self.written_path(table),
            f"{table} can be streamed only from the source folder",
        )
        max_bytes = self.spark.conf.get(
            MICRO_BATCH_BYTES_SETTING, str(DEFAULT_MICRO_BATCH_BYTES)
        )
        folder = storage.escape_glob(str(self.folder))
        # By default, Spark skips files that are over a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d").schema(
            TABLE_SCHEMAS[table]
        )
        if folder != str(self.folder):
            reader = reader.option("maxFilesPerTrigger", 1)
        elif bounded:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # The file stream source only accepts a single file if its path is a glob.
        df = reader.parquet(f"{folder}/{{{table}.parquet}}")
        return self.spread(df, table) if spread else df

    def spread(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition a small table if it has too few input splits to use the available cores."""
        return repartition_if_small(df, self.path(table), REPARTITION_KEYS[table])

    def load_id(self, *tables: str, settings: object = None) -> str:
        """Derive a deterministic load ID from the inputs and settings, so that reruns can detect committed loads."""
        state = [
            (
                self.path(table),
                storage.get_content_summary(self.spark, self.path(table)),
            )
            for table in tables
        ]
        return fingerprint((state, settings))

    def rules(self) -> RuleCatalog:
        """Load the subject rules."""
        return RuleCatalog(self._configuration("subject_rules"))

    def keys(self) -> KeyRing:
        """Load the key ring."""
        rows = self._configuration("key_ring")
        return KeyRing(
            Key(row.key_id, row.algorithm, bytes(row.key_bytes)) for row in rows
        )

    def metric_specs(self) -> list[MetricSpec]:
        """Load the specifications of the metrics that workers may record."""
        return [MetricSpec(*row) for row in self._configuration("metric_specs")]

    def written_path(self, table: str) -> str | None:
        """Return the path of the job output table configured to override this table, if any."""
        return self.spark.conf.get(TABLE_SETTING.format(table), None)

    def _configuration(self, table: str) -> list[Row]:
        rows = self.read(table).take(MAX_CONFIG_ROWS + 1)
        require(
            len(rows) <= MAX_CONFIG_ROWS,
            f"{table} has more than {MAX_CONFIG_ROWS} rows",
        )
        return rows


def fingerprint(settings: object) -> str:
    """Return a short hash of plain values that is stable across runs."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:20]


def repartition_if_small(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition a table whose few row groups would leave most cores idle. Large tables are returned unchanged."""
    spark = df.sparkSession
    size_bytes = storage.get_content_summary(spark, path).size_bytes
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if (
        num_partitions <= 2
        or size_bytes > MAX_REPARTITION_BYTES
        or num_partitions <= 2 * storage.count_splits(spark, path)
    ):
        return df
    return df.repartition(num_partitions, *partition_cols)
