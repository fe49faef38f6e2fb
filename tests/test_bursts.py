"""Tests that Python UDFs process large messages in small chunks, regardless of the Arrow batch size."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.compare import collect_column, collect_rows
from waybill.functions import strict_json as J
from waybill.operators import payloads

LARGE_PAYLOAD = json.dumps({"dump": "x" * 200_000}, separators=(",", ":"))


def test_body_parsing_peak_memory_stays_below_batch_size(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda data_type: lambda func: func)
    # Every third body is deliberately invalid UTF-8.
    bodies = pa.array([LARGE_PAYLOAD.encode(), "é".encode(), b"\xff"] * 120)
    tracemalloc.start()
    try:
        parsed = payloads._parse_body(bodies, payloads.DEFAULT_MODE)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        (True, LARGE_PAYLOAD, None),
        (False, '"é"', '"\\u00e9"'),
        (False, None, None),
    ] * 120
    assert [tuple(row.values()) for row in parsed.to_pylist()] == expected
    assert peak_bytes < bodies.nbytes


def test_large_documents_are_parsed_in_chunks_preserving_row_order(spark):
    class ChunkSizeExtractor(J.Extractor):
        data_type = LongType()

        def build(self, values):
            return pa.array(
                [sum(type(value) is list for value in values)] * len(values), pa.int64()
            )

    document = F.when(
        F.col("id") < 40, F.format_string("[%d,%s]", "id", F.lit(LARGE_PAYLOAD))
    )
    extractor = J.MultiExtractor(
        held=ChunkSizeExtractor(), items=J.ListExtractor(J.INTEGER)
    )
    df = (
        spark.range(60, numPartitions=1)
        .select("id", J.parse(document, extractor).alias("read"))
        .select("id", "read.*")
    )
    assert collect_rows(df.drop("held")) == [
        (row_id, [row_id, None] if row_id < 40 else None) for row_id in range(60)
    ]
    assert max(collect_column(df, "held")) <= 5
