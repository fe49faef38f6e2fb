"""Prefix filtering splits a group into small subgroups without separating sets that meet the Jaccard threshold."""

import random
from collections import Counter
from itertools import combinations

import pytest

from waybill.llm.prefixes import divide_by_prefixes


def collect_group_assignments(spark, percent, shingle_sets, num_groups=1):
    rows = [
        (node % num_groups, node, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    members = spark.createDataFrame(
        rows, "group long, node long, n_shingles long, shingles array<long>"
    )
    return {
        row.node: row.group for row in divide_by_prefixes(percent, members).collect()
    }


@pytest.mark.parametrize("percent", [50, 85])
def test_keeps_similar_pairs_together_without_merging_groups(spark, percent):
    rng, num_groups = random.Random(percent), 150
    sets = [
        set(rng.sample(range(22), rng.randint(22 * percent // 100 - 3, 21)))
        for _ in range(3 * num_groups)
    ]
    assignments = collect_group_assignments(spark, percent, sets, num_groups)
    pairs_at_threshold = 0
    for a, b in combinations(range(len(sets)), 2):
        margin = 100 * len(sets[a] & sets[b]) - percent * len(sets[a] | sets[b])
        if (a - b) % num_groups == 0 and margin >= 0:
            assert assignments[a] == assignments[b]
            pairs_at_threshold += margin == 0
    assert pairs_at_threshold and all(
        (node - group_id) % num_groups == 0 for node, group_id in assignments.items()
    )


def test_shared_boilerplate_alone_does_not_group_pages(spark):
    boilerplate = set(range(88))
    pages = [
        boilerplate | set(range(100 * page, 100 * page + 12)) for page in range(1, 301)
    ]
    near_duplicates = [page - {0} for page in pages[:20]]
    assignments = collect_group_assignments(spark, 85, pages + near_duplicates)
    assert sorted(Counter(assignments.values()).values()) == [2] * 20
    assert all(assignments[node] == assignments[300 + node] for node in range(20))


def test_empty_input_returns_no_rows(spark):
    assert collect_group_assignments(spark, 85, []) == {}
