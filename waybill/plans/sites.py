"""Export and ingest the folders that disconnected sites use to transfer spools, metrics and packages."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions import text
from waybill.functions.columns import first_reason
from waybill.operators import packages, snapshots, spool
from waybill.operators.skew import salted_join
from waybill.sinks.table import Destination, Table, keep
from waybill.sinks.writes import run_concurrently
from waybill.sources import files, sites, storage
from waybill.sources.config import KeyRing, MetricSpec
from waybill.sources.tables import Source, fingerprint

HEALTHY_STATUSES = ("readable", "valid", "manifest", "intact")
CATALOG_SCHEMA = "path string, size_bytes bigint, sha256 string, status string"
FINDING_COLUMNS = ["path", "size_bytes", "sha256", "status"]
# Change detection: a file is considered unchanged if these columns match.
FILE_VERSION_COLUMNS = ["path", "size_bytes", "modified_at"]
# Size limit for files copied into quarantine, since each copy is stored as a single column value.
MAX_COPIED_BYTES = 2**26


def site_folder_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export spool files, metrics snapshots and handoff packages as individual files in the `site` folder.

    No file is exported outside that folder, and existing files are never overwritten. Returns the `layout` table:
    each distinct path with its size, and the reason if it was `skipped`.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    layout = Table(out, "layout")
    load_id = source.load_id(*sites.TABLE_FOLDERS)
    files_df = sites.assign_file_paths(
        {table: source.read(table) for table in sites.TABLE_FOLDERS}
    )
    if not layout.has(load_id):
        # No need to deduplicate first: a duplicate row is skipped because its file already exists.
        files.write_files(files_df.filter(F.col("skipped").isNull()), out.path("site"))
    sizes_df = files_df.select(
        "path", text.byte_size("content").alias("size_bytes"), "skipped"
    )
    return keep(out, "layout", sizes_df.distinct(), load_id)


def site_folder_intake(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    site_dir: str | None = None,
) -> DataFrame:
    """Validate and catalog every file that a site delivered in `site_dir`, by default the source's `site` folder.

    A spool file is `readable`, `damaged` or a `leftover`, and a snapshot is `valid` or `invalid`. A package file is
    the `manifest`, is `intact`, `changed` or `unlisted` according to the manifest, or has `no_manifest`. Files that
    fail validation go into the `quarantine` table, with their content if it is at most 64 MiB. The folder is never
    modified. Later runs are incremental: they read only files with a new size or modification time, and the rest of
    their packages. Changing the keys or metric specs triggers a full refresh. Returns the catalog: each file's path,
    size, digest and status, without its content.
    """
    source = Source(spark, source_dir)
    out = Destination(spark, output_dir)
    root = site_dir or f"{source_dir}/site"
    keys = source.keys()
    specs = source.metric_specs()
    catalog = Table(out, "catalog", f"{CATALOG_SCHEMA}, modified_at timestamp")
    with storage.own_scratch(spark):
        listing_df = files.list_files(spark, root, sites.TABLE_FOLDERS.values())
        listing_summary = listing_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*FILE_VERSION_COLUMNS))
        ).first()
        config_id = source.load_id("key_ring", "metric_specs")
        load_id = f"{config_id}-{fingerprint(tuple(listing_summary))}"
        reusable_commits = [
            commit
            for commit in catalog.commits()
            if commit.load_id.startswith(config_id)
        ]
        if not reusable_commits:
            catalog.replace(_validate_files(listing_df, root, keys, specs), load_id)
        elif reusable_commits[-1].load_id != load_id:
            pending_df, unchanged_df = _split_pending_and_unchanged(
                listing_df, catalog.scan(reusable_commits)
            )
            catalog.replace(
                unchanged_df.unionByName(
                    _validate_files(pending_df, root, keys, specs)
                ),
                load_id,
            )
        _update_quarantine(
            Table(out, "quarantine", f"{CATALOG_SCHEMA}, content binary"), catalog, root
        )
    return catalog.read().select(*FINDING_COLUMNS)


def _split_pending_and_unchanged(
    listing_df: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the files that need validation, and the catalog rows unaffected by added, modified or deleted files."""
    group_key = sites.validation_group_key().alias("unit")
    version_counts_df = (
        listing_df.select(*FILE_VERSION_COLUMNS)
        .union(known.select(*FILE_VERSION_COLUMNS))
        .groupBy(*FILE_VERSION_COLUMNS)
        .count()
    )
    changed_groups_df = storage.materialize(
        version_counts_df.filter("count = 1").select(group_key).distinct()
    )
    pending_df = salted_join(
        listing_df.select("*", group_key), changed_groups_df, ["unit"], "semi"
    )
    unchanged_df = salted_join(
        known.select("*", group_key), changed_groups_df, ["unit"], "anti"
    )
    return storage.materialize(pending_df.drop("unit")), unchanged_df.drop("unit")


def _update_quarantine(quarantine: Table, catalog: Table, root: str) -> None:
    """Sync the quarantine with the catalog: remove files no longer listed as invalid, and add newly invalid ones."""
    load_id = f"of-{catalog.history()[-1].number}"
    if quarantine.has(load_id):
        return
    invalid_df = (
        catalog.read()
        .filter(~F.col("status").isin(*HEALTHY_STATUSES))
        .select(*FINDING_COLUMNS)
    )
    if commits := quarantine.commits():
        quarantined_df = quarantine.scan(commits).select(*FINDING_COLUMNS)
        quarantine.retract(
            storage.materialize(
                quarantined_df.join(invalid_df, FINDING_COLUMNS, "anti")
            ),
            commits,
        )
        invalid_df = storage.materialize(
            invalid_df.join(quarantined_df, FINDING_COLUMNS, "anti")
        )
    quarantine.append(
        files.read_files(
            invalid_df, root, whole=F.col("size_bytes") <= MAX_COPIED_BYTES
        ),
        load_id,
    )


def _validate_files(
    listing_df: DataFrame, root: str, keys: KeyRing, specs: Sequence[MetricSpec]
) -> DataFrame:
    # Only these files need parsing. The status of any other file follows from its name, size and digest.
    parse_conditions = {
        "spool_files": F.col("path").endswith(spool.SUFFIX),
        "metric_snapshots": F.col("size_bytes") <= snapshots.MAX_SNAPSHOT_BYTES,
        "package_files": F.col("path").endswith(f"/{packages.MANIFEST}"),
    }
    readers = (
        partial(sites.read_table, listing_df, root, table, needs_content)
        for table, needs_content in parse_conditions.items()
    )
    spool_df, snapshots_df, packages_df = run_concurrently(*readers)
    has_problem = F.col("problem").isNotNull()
    spool_status = first_reason(
        {"leftover": ~spool.is_committed(), "damaged": has_problem}, "readable"
    )
    validated_dfs = (
        spool.open_files(spool_df, keys).withColumn("status", spool_status),
        snapshots.validate(snapshots_df, specs).withColumn(
            "status", first_reason({"invalid": has_problem}, "valid")
        ),
        packages.with_file_status(
            packages_df, F.col("file.size_bytes"), F.col("file.sha256")
        ),
    )
    return reduce(
        DataFrame.union, (df.select("file.*", "status") for df in validated_dfs)
    )
