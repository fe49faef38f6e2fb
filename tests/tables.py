"""Helpers for building small test input tables. All keys, credentials and malformed strings are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.model import ciphers
from waybill.operators.envelopes import to_envelopes
from waybill.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2026, 3, 2, 9, tzinfo=UTC)
PARTNER_SECRET = b"a made-up signing secret"
KEYS = {
    **{
        (name, "aes-256-gcm"): name.encode().ljust(32, b"#")
        for name in ("data-2025", "data-2026", "data-2027", "spool-edge")
    },
    **{
        (name, "hmac-sha256"): name.encode().ljust(32, b"#")
        for name in ("sign-payments", "sign-outbound")
    },
    ("sign-partner", "ed25519"): ciphers.ed25519_public_key(PARTNER_SECRET),
}


def time_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START_TIME`."""
    return START_TIME + timedelta(seconds=seconds)


def delivery(number: int, headers=(), **columns) -> dict:
    """Build a default delivery row with `number` as its ID and sequence. Headers are a mapping or a list of pairs."""
    pairs = headers.items() if isinstance(headers, dict) else headers
    return {
        "delivery_id": number,
        "batch_id": 1,
        "subject": "orders.north.created.n1",
        "headers": pairs
        and [pair and {"name": pair[0], "value": pair[1]} for pair in pairs]
        or None,
        "body": json.dumps({"number": number}).encode(),
        "stream_name": "ORDERS",
        "stream_sequence": number,
        "consumer": "store",
        "num_delivered": 1,
        "published_at": START_TIME,
        "received_at": time_at(1),
        **columns,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_envelopes(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return to_envelopes(make_df(spark, "deliveries", list(deliveries)))


def append_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each named table and return the source directory."""
    for name, rows in tables.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(source_dir)


def make_rule_rows(*rules: tuple[str, str, dict]) -> list[dict]:
    """Build `subject_rules` rows from (rule set, pattern, settings) tuples, assigning IDs in order."""
    return [
        {
            "rule_id": 10 * index,
            "rule_set": rule_set,
            "pattern": pattern,
            "settings": json.dumps(settings),
        }
        for index, (rule_set, pattern, settings) in enumerate(rules, 1)
    ]


def make_key_rows() -> list[dict]:
    return [
        {"key_id": key_id, "algorithm": algorithm, "key_bytes": key}
        for (key_id, algorithm), key in KEYS.items()
    ]
