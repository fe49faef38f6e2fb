"""Base classes for sinks, which store a load's valid messages and dead-letter the rest."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import any_of, first_reason
from waybill.sinks.dead_letters import DeadLetterTable, build_rejection
from waybill.sinks.keyed import BATCH_HAS_DUPLICATE, KeyedTable
from waybill.sinks.table import Destination
from waybill.sinks.writes import cached, run_concurrently


class Sink(ABC):
    """A destination for envelopes. If its duplicate policy is configurable, `keyed` is the table that applies it."""

    keyed: KeyedTable | None = None

    def __init__(self, out: Destination):
        self.dead_letters = DeadLetterTable(out)
        self.children: list[Sink] = []

    def family(self) -> list["Sink"]:
        """Return this sink and all its downstream sinks."""
        return [self, *(sink for child in self.children for sink in child.family())]

    def judges_batches(self) -> bool:
        """Return whether accepting a message depends on the rest of its batch, which should then be in the same load."""
        return self.keyed is not None and self.keyed.duplicates == "fail"

    def running(self) -> AbstractContextManager:
        """Return a context manager that wraps a job's writes, starting and stopping any background work."""
        return nullcontext()

    @abstractmethod
    def write(self, envelopes: DataFrame, load_id: str) -> None:
        """Block until every envelope is stored or dead-lettered. Writes are idempotent per load."""


class PrevalidatingSink(Sink):
    """A sink with cheap validation, so the data write and the dead-letter write each read only their own rows."""

    def with_keys(self, envelopes: DataFrame) -> DataFrame:
        """Add the key columns that identify a message in this sink."""
        return envelopes

    @abstractmethod
    def refusals(self) -> Mapping[str, Column]:
        """Map each rejection reason to its condition. All conditions are false for a valid envelope."""

    @abstractmethod
    def store(self, envelopes: DataFrame, load_id: str) -> None:
        """Commit envelopes that have their key columns and have passed validation."""

    def write(self, envelopes: DataFrame, load_id: str) -> None:
        self.settle(*self.screen(envelopes, load_id), load_id)

    def screen(
        self, envelopes: DataFrame, load_id: str
    ) -> tuple[DataFrame, Mapping[str, Column]]:
        """Return the envelopes with their key columns, and all row-level and batch-level rejection conditions."""
        keyed_df = self.with_keys(envelopes)
        reasons = dict(self.refusals())
        if self.keyed:
            keyed_df = self.keyed.with_failed_batches(
                keyed_df, ~any_of(reasons.values()), load_id
            )
            reasons[BATCH_HAS_DUPLICATE] = F.col(BATCH_HAS_DUPLICATE)
        return keyed_df, reasons

    def settle(
        self, keyed_df: DataFrame, reasons: Mapping[str, Column], load_id: str
    ) -> None:
        """Store the valid envelopes returned by `screen`, and dead-letter the rest."""
        is_rejected = any_of(reasons.values())
        run_concurrently(
            lambda: self.store(keyed_df.filter(~is_rejected), load_id),
            lambda: self.dead_letters.publish(
                keyed_df.filter(is_rejected),
                load_id,
                build_rejection(first_reason(reasons)),
            ),
        )


class RenderingSink(Sink):
    """A sink that must render records to validate them. They are cached for the data and dead-letter writes."""

    @abstractmethod
    def render(self, envelopes: DataFrame) -> DataFrame:
        """Return the rendered records, with a `letter` column that is null unless the record is rejected."""

    @abstractmethod
    def store(self, records: DataFrame, load_id: str) -> None:
        """Commit the records whose `letter` is null."""

    def write(self, envelopes: DataFrame, load_id: str) -> None:
        with cached(self.render(envelopes)) as records:
            run_concurrently(
                lambda: self.store(records, load_id),
                lambda: self.dead_letters.file(records, load_id),
            )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the rendered records that were not rejected."""
    return records.filter(records["letter"].isNull())


def write_order(envelopes: DataFrame) -> Column:
    """Return the sort key within a batch: the priority-lane order if one was assigned, otherwise the delivery id."""
    return F.col(
        "write_order" if "write_order" in envelopes.columns else "delivery_id"
    ).alias("write_order")
