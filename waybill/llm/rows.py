"""Shared Spark helpers for the corpus operators: word splitting, row keys and size-aware joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import record
from waybill.operators.skew import salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS_SETTING = "spark.waybill.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000
MAX_DOC_ID = 2**63 - 1


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a compact key that distinguishes documents even if they share an id. It sorts by id, nulls last."""
    return record(
        doc_id=F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)),
        digest=F.xxhash64("text"),
    )


def pack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in the struct `row`, so `extra_cols` can be added without name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_row(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns of `row` and keep `extra_cols`, which replace any original columns of the same name."""
    original_cols = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )


def stash_columns(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Keep `keep_cols` and nest the other columns in one struct, so operator outputs cannot overwrite them."""
    stashed_cols = [name for name in rows.columns if name not in keep_cols]
    packed = pack_row(rows, **{name: F.col(name) for name in keep_cols})
    return packed.select(
        *keep_cols,
        F.struct(*(F.col("row")[name].alias(name) for name in stashed_cols)).alias(
            "aside"
        ),
    )


def restore_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Undo `stash_columns`, selecting only `columns` in the given order."""
    stashed_cols = rows.schema["aside"].dataType.names
    return rows.select(
        *(
            F.col("aside")[name].alias(name) if name in stashed_cols else name
            for name in columns
        )
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized, fixed-width lookup table: broadcast it if within the row limit, else salt hot keys."""
    max_broadcast_rows = int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)
