"""Helpers for reading job output and comparing rows regardless of order."""

import gzip
import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waybill.sinks.table import Destination, Table


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session and system time zones."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _value_matches(actual, expected) -> bool:
    if callable(expected):
        return actual is not None and expected(actual)
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order.

    Expected values may be predicates. Columns with predicates or floats are excluded from the sort key that pairs rows.
    """
    actual, expected = list(actual), [tuple(row) for row in expected]
    inexact_columns = {
        i
        for row in expected
        for i, value in enumerate(row)
        if callable(value) or type(value) is float
    }

    def sort_key(row):
        return [
            (value is not None, value)
            for i, value in enumerate(row)
            if i not in inexact_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_value_matches, actual_row, expected_row)
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def written(spark: SparkSession, output_dir, table_name: str) -> DataFrame:
    """Read the committed rows of a job's Parquet output table."""
    return Table(Destination(spark, output_dir), table_name).read()


def read_written_lines(table_dir: Path) -> list[str]:
    """Read all lines from a text table's part files without using Spark."""
    files = sorted(table_dir.rglob("part-*"))
    contents = (
        (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        for file in files
    )
    return [line.decode() for content in contents for line in content.splitlines()]


def collect_column(df: DataFrame, column_name: str) -> list:
    """Collect a column's values in sorted order."""
    return sorted(row[0] for row in df.select(column_name).collect())


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the plan's scan nodes, before any filter. The plan must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )
