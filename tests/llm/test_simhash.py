"""Tile pruning gives the same connected components as comparing all pairs of SimHash fingerprints."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from waybill.llm import simhash
from waybill.llm.queries import near_duplicate_components
from waybill.llm.simhash import SimHash


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 4])
        for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_reachable_nodes(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_edges(fingerprints, radius):
    items = fingerprints.items()
    return [
        (a, b)
        for a, left in items
        for b, right in items
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_components(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = min_reachable_nodes(texts, brute_force_edges(fingerprints, 4))
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts
    )


@pytest.mark.parametrize(
    "radius, tile_rows", [(4, 2**15), (4, 40), (4, 4), (1, 1), (7, 20)]
)
def test_components_match_brute_force_for_any_tile_size(
    spark, monkeypatch, radius, tile_rows
):
    monkeypatch.setattr(simhash, "LINKS_AT_ONCE", 5)
    rng = random.Random(radius)
    values = {0, 1, 2**64 - 1, 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
            )
            values.add(value)
    signed = [value - (value >> 63 << 64) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = SimHash(radius=radius, tile_rows=tile_rows).links(fingerprints_df).collect()
    assert min_reachable_nodes(signed, edges) == min_reachable_nodes(
        signed, brute_force_edges(dict(zip(signed, signed)), radius)
    )


def test_components_match_brute_force_on_edge_cases_and_skewed_data(crowded):
    near_duplicates = [
        f"{random_text('shared', 300)} {random_text(n, n % 9)}" for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[random_text("hot", 30)] * 100,
        random_text("hot", 30).upper(),
        *(random_text(n, 9) for n in range(40)),
    ]
    rows = (
        SimHash(tile_rows=8)
        .components(with_conflicting_columns(documents(crowded, texts)))
        .collect()
    )
    unsigned = sorted(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    )
    assert unsigned == reference_components(dict(enumerate(texts)))


def test_deduplicate_keeps_one_row_per_component(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a b"),
        (3, "other"),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = SimHash().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, "A  b"), (3, "other"), (None, "alone"), (8, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert SimHash().deduplicate(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    expected = reference_components(
        {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert (
        sorted(near_duplicate_components(spark, sample_dir).collect()) == expected_hex
    )
