"""Registry of jobs by name: the public functions in the job modules that take `spark` and `source_dir` first."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from waybill.plans import (
    audit,
    destinations,
    dispatch,
    edge,
    exports,
    health,
    history,
    loads,
    messages,
    recovery,
    screening,
    sites,
    traffic,
)
from waybill.streaming import (
    connectors,
    delivery,
    distinct,
    fanout,
    ledger,
    monitors,
    resends,
    service,
)

STREAMING_MODULES = (
    service,
    delivery,
    ledger,
    fanout,
    connectors,
    distinct,
    resends,
    monitors,
)
WRITING_MODULES = (loads, destinations, history, sites)
BATCH_MODULES = (
    *WRITING_MODULES,
    messages,
    screening,
    dispatch,
    edge,
    recovery,
    audit,
    traffic,
    health,
    exports,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in STREAMING_MODULES + BATCH_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]
}
