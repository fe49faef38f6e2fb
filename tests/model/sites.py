"""Reference models for exporting and cataloging site folders."""

import re

from tests.model import audit, metrics
from tests.model import terms as T


def _plan_export_files(data):
    """Yield the path, content and skip reason (if any) for each distinct row."""
    rows = {
        (("spool", row.node, row.file_name), row.content)
        for row in data.rows("spool_files")
    }
    rows |= {
        (("metrics", f"{row.snapshot_id}.json"), row.document)
        for row in data.rows("metric_snapshots")
    }
    rows |= {
        (("packages", row.package_id, *row.path.split("/")), row.content)
        for row in data.rows("package_files")
    }

    def get_error(parts, content):
        is_safe = all(
            re.fullmatch("[A-Za-z0-9._-]{1,200}", part) and part not in (".", "..")
            for part in parts
        )
        return T.first_true(no_content=content is None, unsafe_name=not is_safe)

    dirs = {
        parts[:depth]
        for parts, content in rows
        if not get_error(parts, content)
        for depth in range(len(parts))
    }
    for parts, content in rows:
        yield "/".join(parts), T.to_bytes(content), get_error(
            parts, content
        ) or T.first_true(is_a_folder=parts in dirs)


def site_folder_export(data):
    for path, content, skip_reason in _plan_export_files(data):
        yield path, None if content is None else len(content), skip_reason


def catalog(data, files=None):
    """Return catalog rows for `files` (a path-to-content mapping), defaulting to the files exported from the tables."""
    files = files or {
        path: content
        for path, content, skip_reason in _plan_export_files(data)
        if not skip_reason
    }
    kinds = {spec.name: spec.kind for spec in data.rows("metric_specs")}

    def get_status(path, content):
        kind, _, relative_path = path.partition("/")
        if kind == "spool":
            readable = audit.read_spool_file(
                T.parse_json_object(content) or {}, data.keys
            )
            return T.first_true(
                leftover=not path.endswith(".spool.json"),
                readable=readable,
                damaged=True,
            )
        if kind == "metrics":
            is_valid = len(content) <= 2**20 and metrics.is_valid_snapshot(
                T.parse_json_object(content) or {}, kinds
            )
            return "valid" if is_valid else "invalid"
        package, _, name = relative_path.partition("/")
        manifest = (
            T.parse_json_object(files.get(f"packages/{package}/manifest.json")) or {}
        )
        if manifest.get("schema") != "relay.handoff_package.v1" or not isinstance(
            manifest.get("files"), list
        ):
            return "no_manifest"
        entries = [
            entry
            for entry in manifest["files"]
            if isinstance(entry, dict) and entry.get("path") == name
        ]
        expected_metadata = [
            (T.as_int64(entry.get("size_bytes")), entry.get("sha256"))
            for entry in entries
        ]
        intact = all(
            expected == (len(content), T.digest(content))
            for expected in expected_metadata
        )
        return T.first_true(
            manifest=name == "manifest.json",
            unlisted=not entries,
            intact=intact,
            changed=True,
        )

    return [
        (path, len(content), T.digest(content), get_status(path, content))
        for path, content in files.items()
    ]
