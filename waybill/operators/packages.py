"""Build and verify handoff packages: an event's files plus a manifest of their sizes and hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import strict_json as J
from waybill.functions import text
from waybill.functions.columns import (
    all_of,
    all_reasons,
    any_of,
    first_reason,
    null_as_false,
    named,
    with_materialized_columns,
    record,
)
from waybill.functions.json_text import json_object, to_json
from waybill.operators.envelopes import POSITION
from waybill.operators.skew import salted_join
from waybill.sources.storage import materialize

MANIFEST = "manifest.json"
MANIFEST_SCHEMA = "relay.handoff_package.v1"
ROLES = ("payload", "metadata", "evidence")
METADATA_COLUMNS = ("classification", "labels", "message_id", "priority", "subject")
# Matches paths that are empty, absolute, or contain a backslash, a NUL or a `..` segment.
UNSAFE_PATH = r"^\z|^/|[\\\x00]|(?:^|/)\.\.(?:/|\z)"

_MANIFEST_ENTRY_FIELDS = {
    "role": J.STRING,
    "path": J.STRING,
    "size_bytes": J.INTEGER,
    "sha256": J.STRING,
}
_MANIFEST_RECORD = J.StructExtractor(
    schema=J.STRING,
    files=J.ListExtractor(J.StructExtractor(**_MANIFEST_ENTRY_FIELDS)),
    custody=J.StructExtractor(**{f"{role}_sha256": J.STRING for role in ROLES}),
)


def build_packages(events: DataFrame, label: str) -> DataFrame:
    """Return the `package_id`, file `contents` and manifest `entries` for each event with the label."""
    labeled_df = events.filter(
        F.array_contains(F.split("labels", text.LIST_SEPARATOR), label)
    )
    contents = record(
        payload=F.coalesce("payload_json", F.lit("null")),
        metadata=json_object(**{name: name for name in METADATA_COLUMNS}),
        evidence=json_object(
            record_hash="custody.record_hash", stored_at_ns="stored_at_ns"
        ),
    )
    packages = with_materialized_columns(
        labeled_df, package_id=F.concat_ws("-", *POSITION), contents=contents
    )
    entries = []
    for role in ROLES:
        content = F.col(f"contents.{role}")
        file_stats = {
            "size_bytes": text.byte_size(content),
            "sha256": text.digest(content),
        }
        entries.append(
            record(path=F.lit(f"{role}.json"), role=F.lit(role), **file_stats)
        )
    return packages.select("package_id", "contents", F.array(*entries).alias("entries"))


def to_package_files(packages: DataFrame) -> DataFrame:
    """Explode built packages into `package_files` rows, including their manifests."""
    hashes = {
        f"{role}_sha256": F.col("entries")[index]["sha256"]
        for index, role in enumerate(ROLES)
    }
    manifest = record(
        schema=F.lit(MANIFEST_SCHEMA),
        package_id="package_id",
        status=F.lit("pending_review"),
        files="entries",
        custody=record(hash_algorithm=F.lit("sha256"), **hashes),
    )
    contents_by_path = {f"{role}.json": F.col(f"contents.{role}") for role in ROLES} | {
        MANIFEST: to_json(manifest)
    }
    files = F.array(
        *(
            record(path=F.lit(path), content=content.cast("binary"))
            for path, content in contents_by_path.items()
        )
    )
    return packages.select(
        "package_id", F.inline(files), F.current_timestamp().alias("modified_at")
    )


def verify(files: DataFrame) -> DataFrame:
    """Verify files against their manifests, returning one row per package with sorted error codes in `problems`.

    Files are hashed before the shuffle and joined to manifest entries on package and path, so a package
    of any size is checked across many tasks, and only flags and counts are aggregated.
    """
    file_stats_df = files.select(
        "package_id",
        "path",
        *named(size=text.byte_size("content"), digest=text.digest("content")),
    )
    joined_df = file_stats_df.withColumn("exists", F.lit(True)).join(
        _parse_manifest_entries(files), ["package_id", "path"], "full"
    )
    expected = F.col("claim")
    is_unsafe = F.col("path").rlike(UNSAFE_PATH)
    should_check = (expected["entries"] > 0) & ~is_unsafe

    def has_mismatch(column: str) -> Column:
        return should_check & (
            (expected[f"least_{column}"] != F.col(column))
            | (expected[f"most_{column}"] != F.col(column))
        )

    problems = {
        "custody_mismatch": expected["custody_mismatch"],
        "duplicate_path": expected["entries"] > 1,
        "hash_mismatch": has_mismatch("digest"),
        "missing_file": should_check & F.col("size").isNull(),
        "size_mismatch": has_mismatch("size"),
        "unlisted_file": expected.isNull() & (F.col("path") != MANIFEST),
        "unsafe_path": (expected["entries"] > 0) & is_unsafe,
    }
    problem_codes = all_reasons(
        (code, F.bool_or(condition)) for code, condition in problems.items()
    )
    aggregates = named(
        problems=F.when(F.count(expected) > 0, problem_codes).otherwise(
            F.array(F.lit("bad_manifest"))
        ),
        files=F.count("exists"),
        size_bytes=F.coalesce(F.sum("size"), F.lit(0)),
    )
    summary_df = (
        joined_df.groupBy("package_id")
        .agg(*aggregates)
        .withColumn("verified", F.size("problems") == 0)
    )
    return summary_df.select(
        "package_id", "verified", "problems", "files", "size_bytes"
    )


def with_file_status(files: DataFrame, size: Column, digest: Column) -> DataFrame:
    """Replace each file's content with its `status`: `no_manifest`, `manifest`, `unlisted`, `intact` or `changed`.

    Unlike `verify`, this accepts manifests with incomplete entries; a file listed by such an entry is `changed`.
    Contents are read once, and only manifest contents are retained for the joins.
    """
    parsed_df = files.withColumn(
        "manifest",
        J.parse(F.when(F.col("path") == MANIFEST, F.col("content")), _MANIFEST_RECORD),
    )
    entries = F.when(
        F.col("manifest.schema") == MANIFEST_SCHEMA, F.col("manifest.files")
    )
    metadata_df = materialize(
        parsed_df.withColumn("entries", entries).drop("content", "manifest")
    )
    manifests = metadata_df.filter(F.col("entries").isNotNull())
    expected = F.struct("size_bytes", "sha256")
    entries_by_path = manifests.select("package_id", F.inline("entries")).groupBy(
        "package_id", "path"
    )
    expected_df = entries_by_path.agg(
        F.min(expected).alias("least"), F.max(expected).alias("most")
    )
    joined_df = salted_join(
        metadata_df.drop("entries"),
        manifests.selectExpr("package_id", "true as has_manifest"),
        ["package_id"],
    )
    actual = record(size_bytes=size, sha256=digest)
    statuses = {
        "no_manifest": F.col("has_manifest").isNull(),
        "manifest": F.col("path") == MANIFEST,
        "unlisted": F.col("least").isNull(),
        "intact": (F.col("least") == actual) & (F.col("most") == actual),
    }
    status_df = joined_df.join(expected_df, ["package_id", "path"], "left").withColumn(
        "status", first_reason(statuses, "changed")
    )
    return status_df.drop("has_manifest", "least", "most")


def _parse_manifest_entries(files: DataFrame) -> DataFrame:
    """Aggregate the entries of valid manifests into a `claim` struct of expected values per package and path.

    A manifest with no entries produces one row with a null path.
    """
    manifest = F.col("manifest")
    entries = manifest["files"]
    is_complete = F.forall(
        entries,
        lambda entry: all_of(
            entry[name].isNotNull() for name in _MANIFEST_ENTRY_FIELDS
        ),
    )
    parsed_df = with_materialized_columns(
        files.filter(F.col("path") == MANIFEST),
        manifest=J.parse("content", _MANIFEST_RECORD),
    )
    valid_df = parsed_df.filter((manifest["schema"] == MANIFEST_SCHEMA) & is_complete)

    def has_custody_mismatch(role: str) -> Column:
        first_entry = F.get(
            entries, F.array_position(entries["role"], role).cast("int") - 1
        )
        return ~null_as_false(
            first_entry["sha256"] == manifest["custody"][f"{role}_sha256"]
        )

    checked_df = with_materialized_columns(
        valid_df, custody_mismatch=any_of(map(has_custody_mismatch, ROLES))
    )
    expected = record(
        entries=F.count("role"),
        custody_mismatch=F.max("custody_mismatch"),
        least_size=F.min("size_bytes"),
        most_size=F.max("size_bytes"),
        least_digest=F.min("sha256"),
        most_digest=F.max("sha256"),
    )
    entries_df = checked_df.select(
        "package_id", "custody_mismatch", F.inline_outer(entries)
    )
    return entries_df.groupBy("package_id", "path").agg(expected.alias("claim"))
