"""Incremental batch loads: each run reads only the files not yet loaded into the same destination."""

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from waybill.errors import require
from waybill.operators.envelopes import to_envelopes
from waybill.sinks.keyed import KeyedTable
from waybill.sinks.table import Destination
from waybill.sinks.writes import Write, repartition_for_cache
from waybill.sources import storage
from waybill.sources.tables import Source, fingerprint


def load_new_files(
    source: Source,
    out: Destination,
    table: str,
    write: Callable[[Source, str], None],
    settings: object = None,
) -> None:
    """Call `write` with the source restricted to the table's new files, and the load id.

    Each load writes a manifest before it starts, so an interrupted load is retried first with the same files and id.
    Fails if `settings` differ from those of earlier loads, or if a file's size has changed since it was loaded.
    """
    spark = source.spark
    pending_files = storage.get_file_sizes(source.read(table))
    for load_number in count():
        load_id = f"{table}-{load_number}"
        path = out.path(f"inputs/{load_id}")
        if (manifest := storage.read_json_file(spark, f"{path}.json")) is None:
            if load_number and not pending_files:
                return
            manifest = {"settings": fingerprint(settings), "files": dict(pending_files)}
            storage.write_json_file(spark, f"{path}.json", manifest)
        require(
            manifest["settings"] == fingerprint(settings),
            f"{out.root} was loaded under other settings",
        )
        for file, size in manifest["files"].items():
            require(
                pending_files.pop(file, size) == size,
                f"{file} has changed since it was loaded into {out.root}",
            )
        if not storage.read_json_file(spark, f"{path}.done"):
            with storage.own_scratch(spark):
                write(replace(source, files={table: list(manifest["files"])}), load_id)
            storage.write_json_file(spark, f"{path}.done", True)


def load_new_deliveries(
    source: Source,
    out: Destination,
    write: Write,
    settings: object = None,
    caches: bool = False,
) -> None:
    """Write deliveries from new files to a sink as envelopes, repartitioning first if the sink `caches` them."""

    def write_envelopes(new_source: Source, load_id: str) -> None:
        deliveries = new_source.read("deliveries", spread=True)
        write(
            to_envelopes(repartition_for_cache(deliveries) if caches else deliveries),
            load_id,
        )

    load_new_files(source, out, "deliveries", write_envelopes, settings)


def seed_from_stored_events(
    source: Source, out: Destination, target: KeyedTable
) -> None:
    """Seed the target table from the stored events, loading only files added since the last run."""
    load_new_files(
        source,
        out,
        "stored_events",
        lambda src, load_id: target.seed(src.read("stored_events"), load_id),
    )
