"""An index of stored events that lets audit lookups avoid Python UDFs and scan little data.

Payloads are excluded. Mission metadata is strictly validated once, at indexing time, and stored as a Variant.
Message ids and subjects have Bloom filters, so point lookups skip most row groups.
"""

from pyspark.sql import DataFrame

from waybill.operators import lineage
from waybill.sinks.table import Destination, Table, bloom_filter_options
from waybill.sources.arrivals import load_new_files
from waybill.sources.tables import Source

SCHEMA = """
    stream_name string, stream_sequence bigint, subject string, message_id string, priority string,
    classification string, labels string, received_at_ns bigint, stored_at_ns bigint, mission_metadata variant
"""


def refresh_index(source: Source, out: Destination) -> DataFrame:
    """Index the stored events from any new files and return the updated index."""
    index = Table(
        out,
        "lineage_index",
        SCHEMA,
        options=bloom_filter_options(lineage.COLUMN_FIELDS),
    )

    def index_events(new_source: Source, load_id: str) -> None:
        # A table written by a job is always read in full, so overwrite the index instead of appending.
        commit = index.replace if source.written_path("stored_events") else index.append
        commit(
            lineage.with_metadata_variant(
                new_source.read("stored_events", spread=True)
            ),
            load_id,
        )

    load_new_files(source, out, "stored_events", index_events)
    return index.read()
