"""Keyed tables with merge-on-read upserts and a configurable duplicate key policy.

A merge commits only the incoming rows, deduplicated by key and sorted by locator. It scans earlier commits only
within the load's sequential key ranges, and sets `repeats` on rows whose key already exists. Non-sequential keys
are not looked up, so their flag stays null. Reads resolve only the keys that are not known to be new, using a narrow
projection, so predicate pushdown and column pruning still apply to the main scan. Use `bucketed` when most keys are
non-sequential: lookups and deduplication then run per bucket, and stored data is never shuffled.
"""

import json
import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import DuplicateKeyError, require, require_choice
from waybill.functions.columns import all_of, null_as_false, named
from waybill.operators.keys import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    merge_by_key,
    with_history,
)
from waybill.operators.locality import locator
from waybill.operators.skew import salted_join
from waybill.operators.strict_insert import find_failed_batches
from waybill.sinks.buckets import BucketedTable
from waybill.sinks.table import (
    NOOP_STAGED_WRITE,
    Destination,
    StagedWrite,
    Table,
    bloom_filter_options,
)
from waybill.sources import storage

DUPLICATE_POLICIES = ("replace", "skip", "fail")
# Column added by `with_failed_batches`, also used as the dead-letter reason for a failed batch.
BATCH_HAS_DUPLICATE = "batch_has_duplicate"
# Ordering value for seed rows, so that they sort before every delivery.
SEED_ORDER = -(2**63)
LAYOUT_KEY = "waybill.keyed"
INTERNAL_COLUMNS = ("locator", "repeats")
# Column used for point lookups, regardless of the table's key.
LOOKUP_COLUMN = "message_id"
MAX_BROADCAST_BYTES, SETTLED_ROW_BYTES = 2**26, 96
COMPACT_COMMITS_SETTING = "spark.waybill.compactCommits"
DEFAULT_COMPACT_COMMITS = 64

RenderFn = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table with one row per key. Duplicates `replace` the `update` columns (default: all), are skipped, or fail.

    `located_by` overrides the default locator and must be equal for equal keys. Merges from multiple threads of the
    single writer job are serialized. `compression` defaults to the session's Parquet codec.
    """

    def __init__(
        self,
        out: Destination,
        name: str,
        schema: str,
        keys: Sequence[str],
        duplicates: str = "replace",
        update: Sequence[str] | None = None,
        partition_by: Sequence[str] = (),
        names: Mapping[str, str] | None = None,
        located_by: Column | None = None,
        bucketed: bool = False,
        compression: str | None = None,
    ):
        require_choice("the duplicate policy", duplicates, DUPLICATE_POLICIES)
        storage_schema = f"{schema}, {HISTORY_SCHEMA}, locator bigint, repeats boolean"
        bloom_columns = (
            [LOOKUP_COLUMN, *keys, "locator"] if bucketed else [LOOKUP_COLUMN]
        )
        options = bloom_filter_options(
            (names or {}).get(column, column) for column in bloom_columns
        )
        options |= {"compression": compression} if compression else {}
        table_factory = (
            partial(BucketedTable, bucket_by=keys, sort_by="locator")
            if bucketed
            else Table
        )
        self.log = table_factory(
            out,
            name,
            storage_schema,
            partition_by=partition_by,
            options=options,
            names=names,
        )
        self.keys = list(keys)
        self.duplicates = duplicates
        self.bucketed = bucketed
        self._turn, self._last_begun = RLock(), None
        self.locator = locator(*keys) if located_by is None else located_by
        self._columns = [
            column
            for column in self.log.schema.names
            if column not in (*HISTORY_COLUMNS, *INTERNAL_COLUMNS)
        ]
        self.update = update if duplicates == "replace" else ()
        for column in self.update or ():
            require(
                column not in self.keys, f"the key column {column} cannot be updated"
            )
            require(column in self._columns, f"there is no column {column}")
        # Store the merge configuration in every file's metadata so the table can be opened from its path alone.
        layout = {
            "keys": self.keys,
            "duplicates": duplicates,
            "update": update,
            "partition_by": partition_by,
        }
        layout |= {
            "schema": schema,
            "names": names,
            "bucketed": bucketed,
            "compression": compression,
        }
        self.log.schema["writes"].metadata = {LAYOUT_KEY: json.dumps(layout)}

    def seed(self, rows: DataFrame, load_id: str = "seed") -> None:
        """Append existing rows with unique keys, ordered before every delivery."""
        self._append_unchecked(with_history(rows, F.lit(SEED_ORDER), writes=0), load_id)

    def reset(self, rows: DataFrame, load_id: str) -> None:
        """Overwrite the table with seed rows, which must have unique keys."""
        seed_df = with_history(rows, F.lit(SEED_ORDER), writes=0)
        self.log.replace(
            self._laid_out(seed_df.withColumn("repeats", F.lit(False))), load_id
        )

    def merge(
        self, rows: DataFrame, load_id: str, render: RenderFn | None = None
    ) -> None:
        """Merge rows in `delivery_id` order, which also resolves conflicts with late-arriving loads.

        The rows must have the table's columns unless `render` adds them, which it does after deduplication.
        """
        with self._turn:
            if self._begin(rows, load_id):
                self.log.append(self._changes(rows, load_id, render), load_id)

    def stage(
        self, rows: DataFrame, load_id: str, observe: RenderFn | None = None
    ) -> StagedWrite:
        """Write a merge without committing it. If another load starts in between, the commit redoes the merge.

        If given, `observe` is applied to the rows in the write tasks, and every key is looked up to set `repeats`.
        """
        with self._turn:
            if not self._begin(rows, load_id):
                return NOOP_STAGED_WRITE
            changes_df = self._changes(
                rows, load_id, None, look_up_all=observe is not None
            )
            staged = self.log.stage(
                observe(self.log.arranged(changes_df)) if observe else changes_df,
                load_id,
            )

        def commit() -> None:
            with self._turn:
                if self._last_begun == load_id:
                    staged.commit()
                else:
                    staged.abandon()
                    self.merge(rows, load_id)

        return staged._replace(commit=commit)

    def insert_missing(
        self, rows: DataFrame, load_id: str, render: RenderFn = lambda rows: rows
    ) -> None:
        """Insert the first row for each key that no other load has written. Existing rows are never updated."""
        if self._begin(rows, load_id):
            new_df = self.winners(rows).join(
                self.stored_near(rows, load_id).select(*self.keys), self.keys, "anti"
            )
            self.log.append(
                self._laid_out(render(new_df).withColumn("repeats", F.lit(False))),
                load_id,
            )

    def append_winners(self, deduped_df: DataFrame, load_id: str) -> None:
        """Append materialized, deduplicated rows, including superseded ones, so that their writes are counted."""
        if self._begin(deduped_df, load_id):
            self.log.append(
                self._laid_out(
                    self._marked(deduped_df, self.stored_near(deduped_df, load_id))
                ),
                load_id,
            )

    def put(self, rows: DataFrame, load_id: str) -> None:
        """Upsert rows with unique keys without reading the data from earlier loads."""
        history = self.log.history()
        self._append_unchecked(
            with_history(rows, F.lit(history[-1].number + 1 if history else 0)), load_id
        )

    def read(self, *columns: str, among: Column | None = None) -> DataFrame:
        """Return the current rows with their keys, the requested columns (default: all) and the history columns.

        `among` is a partition filter and must evaluate to the same value for all rows of a key.
        """
        output_columns = list(
            dict.fromkeys([*self.keys, *(columns or self._columns), *HISTORY_COLUMNS])
        )
        commits = self.log.commits()
        rows = self.log.scan(commits, with_commit=True)
        rows = rows if among is None else rows.filter(among)
        return (self._settled(rows) if commits[1:] else rows).select(*output_columns)

    def read_among(self, keys: DataFrame, excluding: str) -> DataFrame:
        """Return the merged rows for the given keys, ignoring the load `excluding`. Evaluates `keys` twice."""
        matched_df = (
            self.stored_near(keys, excluding)
            .drop(*INTERNAL_COLUMNS)
            .join(keys, self.keys, "semi")
        )
        return merge_by_key(matched_df, self.keys, self.update)

    def stored_near(self, rows: DataFrame, excluding: str) -> DataFrame:
        """Return what other loads wrote in the key ranges of `rows`, which may include neighbouring keys."""
        return self.log.read_near(rows, self.locator, "locator", excluding)

    def unseen(self, deduped_df: DataFrame, load_id: str, order_by: str) -> DataFrame:
        """Filter materialized, deduplicated rows to new keys and to an earlier `first_id` or later `last_id`."""
        stored = self.stored_near(deduped_df, load_id).select(
            F.struct(*self.keys, order_by).alias("_stored")
        )
        old = F.col(f"_stored.{order_by}")
        new = F.col(order_by)
        keys_match = all_of(F.col(f"_stored.{key}") == F.col(key) for key in self.keys)
        return deduped_df.join(
            stored,
            keys_match & (old <= new if order_by == "first_id" else old >= new),
            "anti",
        )

    def with_failed_batches(
        self, rows: DataFrame, claims: Column, load_id: str
    ) -> DataFrame:
        """Flag the rows of failed batches. Under the `fail` policy, one duplicate key fails the whole batch.

        Batches are evaluated in order, using only the keys of rows that satisfy `claims`.
        """
        if self.duplicates != "fail":
            return rows.withColumn(BATCH_HAS_DUPLICATE, F.lit(False))
        key = F.to_json(F.struct(*self.keys)).alias("position")
        keys_df = storage.materialize(
            rows.filter(claims).select("batch_id", key, self.locator.alias("locator"))
        )
        stored = self.log.read_near(
            keys_df, F.col("locator"), "locator", load_id
        ).select(key)
        failed_df = find_failed_batches(keys_df, stored).withColumn(
            BATCH_HAS_DUPLICATE, F.lit(True)
        )
        return salted_join(rows, failed_df, ["batch_id"], like=keys_df).fillna(
            False, BATCH_HAS_DUPLICATE
        )

    def write_counts(self, load_id: str) -> DataFrame:
        """Return a single row with the `inserted` and `updated` delivery counts of a committed merge."""
        inserted = F.count_if(~F.col("repeats"))
        writes = F.coalesce(F.sum("writes"), F.lit(0))
        load_df = self.log.read_load(load_id)
        stored = self.log.read_near(
            load_df.filter(F.col("repeats").isNull()),
            F.col("locator"),
            "locator",
            load_id,
        )
        flagged_df = self._marked(
            load_df, stored, otherwise=null_as_false(F.col("repeats"))
        )
        return flagged_df.agg(*named(inserted=inserted, updated=writes - inserted))

    def compact(self) -> None:
        """Compact all commits into one, so that reads become a plain scan."""
        commits = self.log.commits()
        if len(commits) > 1:
            current_df = self.read(*self._columns, "locator").withColumn(
                "repeats", F.lit(False)
            )
            compacted_df = (
                current_df
                if self.bucketed
                else self._sorted(current_df.repartitionByRange("locator"))
            )
            self.log.replace(compacted_df, f"compact-{self.log.history()[-1].number}")

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate a load's rows by key and add the history columns."""
        return merge_by_key(
            with_history(rows, F.col("delivery_id")), self.keys, self.update
        )

    def _settled(self, rows: DataFrame) -> DataFrame:
        """Deduplicate across commits. Full rows are not shuffled if the table is bucketed or has few duplicate keys."""
        by_key = rows.groupBy(*self.keys)
        is_duplicate = (F.count("*") > 1).alias("_repeated")
        flagged_df = rows.filter(F.col("repeats") | F.col("repeats").isNull())
        dup_keys_df = (
            by_key.agg(is_duplicate).filter("_repeated")
            if self.bucketed
            else flagged_df
        ).select(*self.keys)
        size = dup_keys_df.agg(
            F.sum(F.octet_length(F.concat_ws("", *self.keys)) + SETTLED_ROW_BYTES)
        ).first()[0]
        if size is None:
            return rows
        fits_in_memory = (
            size <= MAX_BROADCAST_BYTES * (self.log.buckets if self.bucketed else 1)
            and not self.update
        )
        aggs = {name: F.max_by(name, "last_id") for name in self.update or ()}
        aggs |= {
            "first_id": F.min("first_id"),
            "last_id": F.max("last_id"),
            "writes": F.sum("writes"),
        }
        selected_commit = (
            F.max_by("commit", "last_id")
            if self.update is None
            else F.min_by("commit", "first_id")
        )
        resolution = F.struct(*named(commit=selected_commit, **aggs)).alias("_settled")
        if self.bucketed:
            join_strategy = "shuffle_hash" if fits_in_memory else "merge"
            resolved_df = (
                by_key.agg(resolution, is_duplicate)
                .filter("_repeated")
                .hint(join_strategy)
            )
        else:
            hint = F.broadcast if fits_in_memory else lambda df: df
            resolved_df = hint(
                rows.join(hint(dup_keys_df), self.keys, "semi")
                .groupBy(*self.keys)
                .agg(resolution)
            )
        is_unique = F.col("_settled").isNull()
        is_selected = F.col("_settled.commit") == F.col("commit")
        updates = {
            name: F.when(is_unique, F.col(name)).otherwise(F.col("_settled")[name])
            for name in aggs
        }
        return (
            rows.join(resolved_df, self.keys, "left")
            .filter(is_unique | is_selected)
            .withColumns(updates)
        )

    def _changes(
        self,
        rows: DataFrame,
        load_id: str,
        render: RenderFn | None,
        look_up_all: bool = False,
    ) -> DataFrame:
        look_up_all = (
            look_up_all
            or self.duplicates == "fail"
            or not self.log.commits(excluding=load_id)
        )
        if self.bucketed and self.duplicates == "replace" and not look_up_all:
            # Bucketed reads do not use the `repeats` flag, so this merge can skip reading existing data.
            needs_lookup = F.lit(False)
            stored = self.log.scan([])
        else:
            needs_lookup = (self.locator >= 0) | look_up_all
            stored = self.log.read_near(
                rows, F.when(needs_lookup, self.locator), "locator", load_id
            )
        if render and self.update:
            rows, render = render(rows), None
        deduped_df = self.winners(
            rows if render else rows.select(*self._columns, "delivery_id")
        )
        changes_df = self._marked(
            deduped_df, stored, otherwise=F.when(needs_lookup, False)
        )
        if self.duplicates == "skip":
            changes_df = changes_df.filter(
                ~null_as_false(F.col("_stored_first") <= F.col("first_id"))
            )
        elif self.duplicates == "fail" and (
            duplicate_count := changes_df.filter("repeats or writes > 1").count()
        ):
            raise DuplicateKeyError(
                f"load {load_id} repeats {duplicate_count} keys of {self.log.path}"
            )
        return self._laid_out(render(changes_df) if render else changes_df)

    def _marked(
        self, deduped_df: DataFrame, stored: DataFrame, otherwise: Column | bool = False
    ) -> DataFrame:
        first_ids_df = stored.groupBy(*self.keys).agg(
            F.min("first_id").alias("_stored_first")
        )
        is_duplicate = F.when(F.col("_stored_first").isNotNull(), True).otherwise(
            otherwise
        )
        return deduped_df.join(first_ids_df, self.keys, "left").withColumn(
            "repeats", is_duplicate
        )

    def _append_unchecked(self, rows: DataFrame, load_id: str) -> None:
        """Append without a key lookup. `repeats` is null unless the caller has set it or the table has no commits."""
        if self._begin(rows, load_id):
            default_flag = F.lit(None if self.log.commits() else False)
            flagged_df = (
                rows
                if "repeats" in rows.columns
                else rows.withColumn("repeats", default_flag)
            )
            self.log.append(self._laid_out(flagged_df), load_id)

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        output_df = rows.withColumn("locator", self.locator).select(
            *self.log.schema.names
        )
        return output_df if self.bucketed else self._sorted(output_df)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.log.partition_by, "locator")

    def _begin(self, rows: DataFrame, load_id: str) -> bool:
        """Return whether the load still needs to be written, compacting first if many commits have accumulated.

        Compaction waits until later commits total the size of the first, so a row is rewritten about twice overall.
        """
        if self.log.has(load_id):
            return False
        self._last_begun = load_id
        if self.bucketed:
            self.log.make_room(rows)
        spark = self.log.spark
        commits = self.log.commits()
        compaction_interval = int(
            spark.conf.get(COMPACT_COMMITS_SETTING, str(DEFAULT_COMPACT_COMMITS))
        )
        if commits and len(commits) % compaction_interval == 0:
            base_size, *delta_sizes = (
                storage.get_content_summary(spark, c.folder).size_bytes for c in commits
            )
            if sum(delta_sizes) >= base_size:
                self.compact()
        return True


class TablePartition(NamedTuple):
    """A logical table stored as a partition of a keyed table, so that several can be committed together."""

    whole: KeyedTable
    name: str

    def read(self, *columns: str) -> DataFrame:
        """Return the current rows of this partition, pruning all others."""
        return self.whole.read(
            *columns, among=F.col(self.whole.log.partition_by[0]) == self.name
        )


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable | TablePartition:
    """Open a keyed or unkeyed Parquet table written by a job. Routed tables are addressed as `tables/NAME`."""
    root, name = posixpath.split(str(path).rstrip("/"))
    out = Destination(spark, root or ".")
    table = Table(out, name)
    commits = table.commits()
    if not commits and storage.glob_paths(
        spark, f"{storage.escape_glob(out.root)}/commit=*/*={name}"
    ):
        return TablePartition(open_table(spark, root), name)
    require(commits, f"there is no table at {path}")
    for field in table.scan(commits).schema:
        if LAYOUT_KEY in field.metadata:
            return KeyedTable(out, name, **json.loads(field.metadata[LAYOUT_KEY]))
    return table
