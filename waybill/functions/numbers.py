"""Format doubles as strings.

The JVM's formatter rounds ties up and does not always produce the shortest representation, so both
formatters use an Arrow UDF.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def is_finite(value: Column | str) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def format_metric_number(value: Column | str) -> Column:
    """Format whole numbers as integers and all other values with at most 12 significant digits."""
    column = F.col(value) if isinstance(value, str) else value
    is_long = (F.abs(column) < 2.0**63) & (column == F.rint(column))
    fallback = _format_with_udf(
        F.when(~is_long, column),
        lambda n: str(int(n)) if n.is_integer() else f"{n:.12g}",
    )
    return F.when(is_long, column.cast("long").cast("string")).otherwise(fallback)


def format_json_number(value: Column | str) -> Column:
    """Format a double as a canonical JSON number, e.g. `12.0`, `1.5`, `1e-05`."""
    return _format_with_udf(value, repr)


def _format_with_udf(value: Column | str, formatter: Callable[[float], str]) -> Column:
    @F.arrow_udf(StringType())
    def format_numbers(numbers: pa.Array) -> pa.Array:
        encoded = numbers.dictionary_encode()
        formatted = [
            formatter(number) for number in encoded.dictionary.to_numpy().tolist()
        ]
        return pa.array(formatted, pa.string()).take(encoded.indices)

    return format_numbers(value)
