"""A registry of sink factories by name. Configuration can select only registered sinks."""

from collections.abc import Callable, Mapping, Sequence
from inspect import signature
from threading import Lock

from pyspark.sql import DataFrame
from waybill.errors import require, require_choice
from waybill.sinks import events
from waybill.sinks.base import Sink
from waybill.sinks.table import NOOP_STAGED_WRITE, Destination, StagedWrite
from waybill.sinks.writes import StageFn
from waybill.sources.tables import Source

BUNDLED_CONNECTOR = "record_folder=waybill.connectors.record_folder:RecordFolder"


def register_sink(name: str, factory: Callable[..., Sink]) -> None:
    """Register a sink type. The factory receives a Destination, its options, and `source` if it accepts one."""
    require(name not in _SINK_FACTORIES, f"there is a sink named {name} already")
    _SINK_FACTORIES[name] = factory


def sink_names() -> tuple[str, ...]:
    """Return the names of the registered sinks."""
    return tuple(_SINK_FACTORIES)


def _with_lock(sink: Sink) -> StageFn:
    """Wrap a sink's write in a lock, as the load and its background writer must not use the sink concurrently."""
    lock = Lock()

    def write(envelopes: DataFrame, load_id: str) -> StagedWrite:
        with lock:
            sink.write(envelopes, load_id)
        return NOOP_STAGED_WRITE

    return write


_SINK_FACTORIES: dict[str, Callable[..., Sink]] = {
    "events": events.EventSink,
    "insert_only": events.InsertOnlySink,
    "staged": events.StagedSink,
    "audit": events.AuditSink,
    "keyed_events": events.IdempotentSink,
    "business_key": events.BusinessKeySink,
    "headers_only": events.HeadersOnlySink,
}
