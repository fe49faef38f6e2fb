"""Failure drills: a write that is down, breaks off or is slow, to rehearse how a job copes before a real outage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.errors import TemporaryError
from waybill.sinks.table import StagedWrite
from waybill.sinks.writes import StageFn, Write, given_up


def inject_outage(write: Write, attempts: float = float("inf")) -> Write:
    """The write, refusing its first `attempts` calls as a destination in an outage would."""
    calls = count(1)

    def write_after_outage(rows: DataFrame, load_id: str) -> None:
        if next(calls) <= attempts:
            raise TemporaryError(f"the destination is unavailable for load {load_id}")
        write(rows, load_id)

    return write_after_outage


def inject_task_failure(write: Write, attempts: int) -> Write:
    """The write, whose first `attempts` calls get under way and then fail in their tasks with an ordinary error."""
    calls = count(1)
    lost = "the connection to the destination was lost"

    def write_until_cut_off(rows: DataFrame, load_id: str) -> None:
        is_cut_off = next(calls) <= attempts
        write(
            (
                rows.filter(F.assert_true(F.col("subject").isNull(), lost).isNull())
                if is_cut_off
                else rows
            ),
            load_id,
        )
        if is_cut_off:
            raise ConnectionError(lost)

    return write_until_cut_off


def inject_commit_delay(stage: StageFn, seconds: float) -> StageFn:
    """The staged write, with a stall before its commit like that of a destination which is slow to answer."""

    def stage_with_stall(rows: DataFrame, load_id: str) -> StagedWrite:
        staged = stage(rows, load_id)

        def commit_after_stall() -> None:
            if given_up.get().wait(seconds):
                raise TemporaryError(
                    f"load {load_id} was given up before the destination answered"
                )
            staged.commit()

        return staged._replace(commit=commit_after_stall)

    return stage_with_stall
