"""Tests for skew handling, deep graph traversal and query plan efficiency."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.model import MODELS
from tests.model.terms import Dataset
from tests.tables import time_at, delivery, make_key_rows, append_tables, make_rule_rows
from waybill.catalog import JOBS
from waybill.operators.graphs import connected_components, resolve_roots
from waybill.operators.skew import (
    Cuts,
    before,
    salted_join,
    with_window_aggregates,
    overall,
)
from waybill.operators.strict_insert import batch_outcomes
from waybill.sources.tables import Source


def make_skewed_df(spark, num_rows):
    """Build a DataFrame with a third of its rows under one hot key and the rest in small groups."""
    group_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.floor(F.col("id") / 5).cast("string")
    )
    return spark.range(num_rows).select(
        "id",
        group_key.alias("name"),
        F.nullif(F.hash("id") % 50, F.lit(7)).alias("value"),
    )


def test_skewed_group_is_split_into_balanced_ranges(spark):
    df = make_skewed_df(spark, 300_000)
    boundaries = Cuts.in_large_groups(df, ["name"], ["id"], large=5_000)
    range_sizes = (
        df.filter(boundaries.divide_group())
        .groupBy("name", boundaries.piece())
        .count()
        .collect()
    )
    assert {row.name for row in range_sizes} == {"hot"}
    assert len(range_sizes) > 12 and max(row["count"] for row in range_sizes) < 10_000


def test_skew_aware_aggregates_match_plain_window(strained):
    df = make_skewed_df(strained, 3_000)
    aggregates, expected_cols = {}, {}
    full_window = Window.partitionBy("name")
    preceding_window = full_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for agg_func in (F.sum, F.min, F.max):
        for scope, window in ((before, preceding_window), (overall, full_window)):
            name = f"{scope.__name__}_{agg_func.__name__}"
            window_expr = agg_func("value").over(window)
            aggregates[name] = scope(agg_func, "value")
            expected_cols[name] = (
                F.coalesce(window_expr, F.lit(0)) if agg_func is F.sum else window_expr
            )
    actual_df = with_window_aggregates(df, ["name"], ["id"], **aggregates).select(
        "id", *aggregates
    )
    assert "_piece" in explain_plan(actual_df)
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(df.withColumns(expected_cols).select("id", *aggregates)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi"])
def test_salted_join_matches_plain_join(strained, how):
    df = make_skewed_df(strained, 3_000).withColumn(
        "name", F.when(F.col("id") % 4 != 1, F.col("name"))
    )
    lookup_df = df.filter("id < 1500").groupBy("name").count()
    joined_df = salted_join(df, lookup_df, ["name"], how)
    assert "_salt" in explain_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "name", how))
    )


def test_salted_join_preserves_special_column_names_and_complex_types(strained):
    special_cols = [
        F.create_map("id", "id").alias("a.b"),
        F.struct(F.parse_json(F.col("id").cast("string"))).alias("c`d"),
    ]
    df = strained.range(200).select(F.lit("hot").alias("name"), *special_cols)
    joined_df = salted_join(
        df, strained.createDataFrame([("hot", 7)], "name string, fact int"), ["name"]
    )
    assert "_salt" in explain_plan(joined_df)
    assert joined_df.columns == [*df.columns, "fact"]
    assert [row.fact for row in joined_df.collect()] == [7] * 200


def test_resolve_roots_handles_long_chains_hubs_and_cycles(strained):
    nodes = [str(i) for i in range(900)]
    Random(1).shuffle(nodes)
    chain = nodes[:400]
    cyclic_nodes = nodes[400:700]
    leaves = nodes[700:]
    edges = [
        *zip(chain, [None, *chain]),
        *zip(cyclic_nodes, [cyclic_nodes[200], *cyclic_nodes]),
        ("self", "self"),
    ]
    edges += [(leaf, chain[9]) for leaf in leaves]
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain)] + [
        (leaf, chain[0], 10) for leaf in leaves
    ]
    expected += [(node, None, None) for node in [*cyclic_nodes, "self"]]
    roots_df = resolve_roots(
        strained.createDataFrame(edges, "node string, parent string")
    )
    assert_same_rows(collect_rows(roots_df.select("node", "root", "depth")), expected)


def test_connected_components_span_partitions(strained):
    rng = Random(2)
    path = [(f"path{i}", f"path{i + 1}") for i in range(500)]
    star = [("star", f"star{i}") for i in range(300)]
    mesh = [(f"mesh{rng.randrange(40)}", f"mesh{i % 40}") for i in range(400)]
    edges = [*path, *star, *mesh, ("pair1", "pair2")]
    labels = collect_rows(
        connected_components(strained.createDataFrame(edges, "a string, b string"))
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert (
        len({label for _, label in labels})
        == len({(node[:4], label) for node, label in labels})
        == 4
    )


def test_batch_outcomes_resolve_conflict_chain_through_multi_range_batch(
    strained, tmp_path
):
    batch_keys = [
        (batch_id, batch_id + offset) for batch_id in range(1, 120) for offset in (0, 1)
    ]
    batch_keys += [
        (batch_id, 1000 + i) for batch_id in (41, 200) for i in range(200)
    ] + [(201, 1000), (202, 5000)]
    rows = [
        delivery(i, batch_id=batch_id, stream_sequence=sequence)
        for i, (batch_id, sequence) in enumerate(batch_keys)
    ]
    source = Source(
        strained, append_tables(tmp_path, deliveries=rows, stored_events=[])
    )
    outcomes_df = batch_outcomes(
        source.read("deliveries"), source.read("stored_events")
    )
    assert_same_rows(
        collect_rows(outcomes_df), MODELS["strict_insert_by_batch"](Dataset(tmp_path))
    )


@pytest.mark.parametrize(
    "name",
    [
        "envelope_normalize",
        "payload_normalize",
        "payload_encrypt",
        "custody_evidence",
        "route_all_matches",
    ],
)
def test_row_level_jobs_have_no_shuffle_and_at_most_one_python_eval(
    spark, sample_dir, name
):
    plan = explain_plan(JOBS[name](spark, sample_dir), "simple")
    assert " Exchange " not in plan and plan.count("EvalPython") <= 1


@pytest.mark.parametrize("name", ["lineage_lookup", "spool_drain_plan_fifo"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert "row_number(), 50, Partial" in explain_plan(JOBS[name](spark, sample_dir))


def test_lookup_pushes_down_filter_and_prunes_payload_column(spark, sample_dir):
    plan = explain_plan(
        JOBS["lineage_lookup"](spark, sample_dir, {"message_id": "m-1"})
    )
    assert "EqualTo(message_id,m-1)" in plan and "payload_json" not in plan


@pytest.mark.parametrize(
    "name", ["route_all_matches", "policy_gate", "authenticity_gate"]
)
def test_large_rule_sets_match_reference_model(spark, tmp_path, name):
    signature_config = {
        "enabled": True,
        "algorithm": "hmac-sha256",
        "key_id": "sign-payments",
        "signed_fields": [],
    }
    rules = []
    for i in range(128):
        targets = [
            {"sink": f"sink{sink}", "required": True} for sink in (i % 3, 3 + i % 5)
        ]
        pattern = f"*.n{i % 50}"
        rules.append(("route", pattern, {"name": f"route{i}", "targets": targets}))
        rules += [
            ("policy", pattern, {"require_priority": True}),
            ("authenticity", pattern, signature_config),
        ]
    rows = [delivery(i, subject=f"a.n{i}") for i in range(60)]
    source_dir = append_tables(
        tmp_path,
        deliveries=rows,
        subject_rules=make_rule_rows(*rules),
        key_ring=make_key_rows(),
    )
    assert_same_rows(
        collect_rows(JOBS[name](spark, source_dir)), MODELS[name](Dataset(source_dir))
    )
