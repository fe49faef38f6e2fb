"""Mixing meets each source's target size and randomly assigns every block to exactly one shard."""

import math
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    uses_python_udf,
    split_words,
    with_conflicting_columns,
)
from waybill.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    mix_sources,
    assign_blocks_to_shards,
)
from waybill.llm.queries import source_mix_report


def reference_targets(sizes, share, max_epochs):
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets, budget = {}, share * sum(sizes.values())
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]


def count_words_by_source(rows):
    word_counts = defaultdict(int)
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def test_mix_meets_targets_with_balanced_shards(spark, crowded):
    sources = [
        ("hot", "hot", "hot", "Zed", "é", None, "b", "b")[n % 8] for n in range(4000)
    ]
    texts = [random_text(n, 5 + n % 11) for n in range(4000)]
    plan = MixPlan(share=1.5, max_epochs=2, shard_words=12_001, blocks_per_shard=200)

    def run_mix(docs):
        return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), plan)

    docs = documents(spark, texts, source=sources)
    mixture = run_mix(docs)
    assert not uses_python_udf(mixture.rows)
    rows = mixture.rows.collect()
    targets = reference_targets(count_words_by_source(docs.collect()), 1.5, 2)
    assert {
        row.source: row.target for row in mixture.sources.collect()
    } == pytest.approx(targets)
    assert count_words_by_source(rows) == pytest.approx(targets, abs=8)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.epoch for row in rows} == {0, 1}
    for shard in range(5):
        shard_rows = [row for row in rows if row.shard == shard]
        assert count_words_by_source(shard_rows) == pytest.approx(
            {source: size / 5 for source, size in targets.items()}, abs=1100
        )
        assert (
            sum(
                prev.source != curr.source
                for prev, curr in zip(shard_rows, shard_rows[1:])
            )
            > len(shard_rows) / 2
        )
    assert (
        run_mix(documents(crowded, texts, source=sources).repartition(5)).rows.collect()
        == rows
    )


def test_rows_with_duplicate_or_null_ids_are_sharded_independently(spark, crowded):
    ids = [(n, None, -1)[n % 3] for n in range(1500)]
    texts = [
        random_text("repeated" if doc_id == -1 else n, 10)
        for n, doc_id in enumerate(ids)
    ]

    def run_mix(session, num_partitions):
        docs = documents(session, texts, ids, source=["only"] * len(ids)).repartition(
            num_partitions
        )
        docs = with_conflicting_columns(docs).withColumn(
            "facts", F.create_map(F.lit("kind"), F.lit("page"))
        )
        return mix_sources(
            docs, assign_cyclic_weights(docs, [1]), MixPlan(share=0.5, shard_words=1500)
        ).rows.collect()

    rows = run_mix(spark, 1)
    assert len(rows) == 750
    for hot_key in (None, -1):
        shard_counts = Counter(row.shard for row in rows if row.doc_id == hot_key)
        assert shard_counts == pytest.approx(dict.fromkeys(range(5), 50), abs=25)
    assert run_mix(crowded, 5) == rows


def test_block_assignment_meets_exact_quotas_with_hypergeometric_variance(spark):
    quotas = {1: 9000, 2: 2999, 3: 1}
    assignments = assign_blocks_to_shards(
        spark.createDataFrame(quotas.items(), "key long, blocks long"), 300, seed=3
    ).collect()
    expected_blocks = [
        (key, block) for key, blocks in quotas.items() for block in range(blocks)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(300), 40)
    first_key_counts = Counter(
        row.shard for row in assignments if row.key == 1
    ).values()
    assert pvariance(first_key_counts) == pytest.approx(40 * 0.75 * 0.25, rel=0.25)


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "no weight", "zero weight", None]
    sources = [None] * len(EDGE_CASE_TEXTS) * 2 + ["unlisted", "zero", "wordless"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 1, 1] * (len(texts) // 3), source=sources)
    )
    weight_rows = [(None, 1), (None, None), ("zero", 0), ("wordless", 3)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    mixed_df = mix_sources(docs, weights, MixPlan(share=9, max_epochs=3)).rows
    assert mixed_df.columns == [*docs.columns, "epoch", "shard"]
    assert Counter((row.text, row.position) for row in mixed_df.collect()) == {
        (text, "position"): 6 for text in EDGE_CASE_TEXTS
    }


def test_ignores_non_finite_weights(spark):
    docs = documents(spark, ["two words"] * 30, source=["a", "b", "c"] * 10)
    weight_rows = [("a", 3.0), ("a", math.nan), ("b", 1.0), ("c", math.inf)]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    sources = mix_sources(docs, weights, MixPlan(share=0.4)).sources.collect()
    assert {row.source: row.target for row in sources} == pytest.approx(
        {"a": 18, "b": 6, "c": 0}
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], source=[])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).rows.collect() == []


def test_job_reports_every_document(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    sizes = count_words_by_source(docs)
    rows = source_mix_report(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    assert all(row.taken == len(row.shards) * row.size <= 2 * row.size for row in rows)
    for source, target in reference_targets(sizes, 1.5, 2).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
