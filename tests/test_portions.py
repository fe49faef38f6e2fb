"""Tests that cached partitions stay bounded in size regardless of input file size."""

from pyspark.sql import functions as F
from tests.compare import collect_column
from tests.tables import delivery, make_df
from waybill.sinks import writes


def get_partition_sizes(df):
    return collect_column(df.groupBy(F.spark_partition_id()).count(), "count")


def test_repartitions_only_oversized_input_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(writes, "PORTION_BYTES", 30 * writes.RENDERED_BYTES)
    small_df = make_df(
        spark, "deliveries", [delivery(i, body=None) for i in range(40)]
    ).coalesce(1)
    assert (
        writes.repartition_for_cache(small_df) is small_df
        and writes.repartition_for_cache(small_df.limit(0)).isEmpty()
    )
    long_header = {"X-Note": "x" * 2 * writes.RENDERED_BYTES}
    large_df = make_df(
        spark, "deliveries", [delivery(i, long_header, body=b"") for i in range(40)]
    ).coalesce(1)
    repartitioned_df = writes.repartition_for_cache(large_df)
    assert len(get_partition_sizes(repartitioned_df)) == 4 and collect_column(
        repartitioned_df, "delivery_id"
    ) == list(range(40))
