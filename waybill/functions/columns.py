"""Helpers for composing column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: object, data_type: str) -> Column:
    """Build a nested literal, such as a list of rule settings. Constant folding evaluates it only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def _tree_reduce(
    op: Callable[[Column, Column], Column], conditions: list[Column]
) -> Column:
    """Reduce conditions as a balanced tree to keep the expression shallow for large rule sets."""
    mid = len(conditions) // 2
    return (
        op(_tree_reduce(op, conditions[:mid]), _tree_reduce(op, conditions[mid:]))
        if mid
        else conditions[0]
    )


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it fails closed."""
    return F.coalesce(condition, F.lit(False))


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first case whose condition is true, even if that value is null."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def first_reason(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition."""
    return case_when(
        ((condition, name) for name, condition in conditions.items()), default
    )


def all_reasons(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the names of all true conditions, in order. Avoids `array_compact`, which forces interpreted evaluation."""
    names = F.array(
        *(F.when(condition, name).otherwise("") for name, condition in conditions)
    )
    return F.array_remove(names.cast("array<string>"), "")


def record(**fields: Column | str) -> Column:
    """Build a struct from named columns."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def named(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_materialized_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions. This repeats
    expensive work such as parsing, and is incorrect for a random nonce. A generator blocks the
    inlining, while filters on the other columns are still pushed down to the scan.
    """
    packed_df = rows.withColumn("_pinned", record(**columns)).drop(*columns)
    return packed_df.select("*", F.inline_outer(F.array("_pinned"))).drop("_pinned")
