"""The folder that a disconnected site hands over, read as tables and written from them.

spool/NODE/FILE_NAME        spool files
metrics/SNAPSHOT_ID.json    metrics snapshots, perhaps in a folder named after their worker
packages/PACKAGE_ID/PATH    handoff packages
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import first_reason, named
from waybill.sources import files
from waybill.sources.storage import materialize

TABLE_FOLDERS = {
    "spool_files": "spool",
    "metric_snapshots": "metrics",
    "package_files": "packages",
}
DEFAULT_WORKER = "site"
_SAFE_NAME_PATTERN = r"(?!\.\.?(?:/|\z))[A-Za-z0-9._-]{1,200}+"
_SITE_PATH_PATTERN = r"(?s)\A[^/]+/(?:([^/]+)/)?(.*)\z"


def read_table(
    listing: DataFrame, root: str, table: str, whole: Column | bool = True
) -> DataFrame:
    """The listed files of one table as its rows, each with the `file` it was read from: path, size, time and digest.

    `whole` is a condition on the listing. Files that do not meet it are only digested, and their content is null.
    """
    own = files.read_files(
        listing.filter(F.col("path").startswith(f"{TABLE_FOLDERS[table]}/")),
        root,
        whole,
    )
    owner, name = (
        F.regexp_extract("path", _SITE_PATH_PATTERN, group) for group in (1, 2)
    )
    as_text = F.col("content").cast("string")
    digest = F.col("digest").alias("sha256")
    number = F.regexp_extract(name, r"\A(-?[0-9]+)\.json\z", 1).try_cast("long")
    columns = {
        "spool_files": named(node=owner, file_name=name, content=as_text),
        "metric_snapshots": named(
            snapshot_id=F.coalesce(F.when(owner == "", number), F.xxhash64("path")),
            worker=F.when(owner == "", DEFAULT_WORKER).otherwise(owner),
            collected_at=F.col("modified_at"),
            document=as_text,
        ),
        "package_files": [
            *named(package_id=owner, path=name),
            "content",
            "modified_at",
        ],
    }
    return own.select(
        *columns[table],
        F.struct("path", "size_bytes", "modified_at", digest).alias("file"),
    )


def validation_group_key() -> Column:
    """What a file's `path` is judged together with: its package's folder, or else nothing but itself."""
    package = F.regexp_substr(
        "path", F.lit(rf"\A{TABLE_FOLDERS['package_files']}/(?:[^/]+/)?")
    )
    return F.coalesce(package, "path")


def assign_file_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The `path` and `content` of each row's file, or why it is `skipped`.

    That is for `no_content`, for an `unsafe_name` that could lead out of its folder or trouble a file system, or
    because its path `is_a_folder` of another file.
    """
    snapshot_name = F.concat(F.col("snapshot_id").cast("string"), F.lit(".json"))
    places = {
        "spool_files": (
            ["node", "file_name"],
            _is_safe_name("node") & _is_safe_name("file_name"),
            "content",
        ),
        "metric_snapshots": ([snapshot_name], snapshot_name.isNotNull(), "document"),
        "package_files": (
            ["package_id", "path"],
            _is_safe_name("package_id") & _is_safe_name("path", nested=True),
            "content",
        ),
    }
    parts = []
    for table, (steps, is_safe, content) in places.items():
        skipped = first_reason(
            {
                "no_content": F.col(content).isNull(),
                "unsafe_name": ~is_safe.eqNullSafe(True),
            }
        )
        path = F.concat_ws("/", F.lit(TABLE_FOLDERS[table]), *steps)
        parts.append(
            tables[table].select(
                *named(
                    path=path, content=F.col(content).cast("binary"), skipped=skipped
                )
            )
        )
    rows = reduce(DataFrame.union, parts)
    depths = F.sequence(F.lit(1), F.regexp_count("path", F.lit("/")))
    above = F.transform(
        depths, lambda depth: F.array_join(F.slice(F.split("path", "/"), 1, depth), "/")
    )
    folders = (
        rows.filter(F.col("skipped").isNull())
        .select(F.explode(above).alias("path"))
        .distinct()
    )
    # Clashes are found on the paths alone. Stored, their size is known, and if they are few no content is shuffled.
    clashes = materialize(folders.join(rows.select("path"), "path", "semi"))
    met = rows.join(clashes.withColumn("clash", F.lit("is_a_folder")), "path", "left")
    return met.select(
        "path", "content", F.coalesce("skipped", "clash").alias("skipped")
    )


def _is_safe_name(name: str, nested: bool = False) -> Column:
    further = f"(?:/{_SAFE_NAME_PATTERN})*+" if nested else ""
    return F.col(name).rlike(rf"\A{_SAFE_NAME_PATTERN}{further}\z")
