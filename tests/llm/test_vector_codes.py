"""Test Orchard's nearest-neighbor search and codebook training against brute-force implementations."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, read_rows, with_conflicting_columns
from waybill.llm.queries import embedding_codes
from waybill.llm.vector_codes import Codebooks, OrchardIndex


def brute_force_quantize(vectors, parts, entries, iterations=2):
    """Return the codebooks and each vector's code and squared error. Vectors must be sorted by ID."""
    width = math.ceil(max(map(len, vectors)) / parts)
    padded = [
        [*map(int, vector), *[0] * (parts * width - len(vector))] for vector in vectors
    ]
    codebooks, all_assignments = [], []
    for position in range(parts):
        points = [
            vector[position * width : (position + 1) * width] for vector in padded
        ]
        codebook = points[:entries]
        for iteration in range(iterations + 1):
            distances = [
                [sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in codebook]
                for point in points
            ]
            assignments = [(row.index(min(row)), min(row)) for row in distances]
            for index in range(len(codebook) if iteration < iterations else 0):
                if cluster := [
                    point
                    for point, assignment in zip(points, assignments)
                    if assignment[0] == index
                ]:
                    codebook[index] = [
                        sum(values) // len(cluster) for values in zip(*cluster)
                    ]
        codebooks.append(codebook)
        all_assignments.append(assignments)
    return codebooks, [
        (bytes(index for index, _ in row), sum(error for _, error in row))
        for row in zip(*all_assignments)
    ]


def table(spark, rows, element_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")
    )


@pytest.mark.parametrize("spread", [2, 100, 10**8, 10**17])
def test_search_is_exact_with_ties_duplicate_entries_and_large_components(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (3, 40, 3))
    subvectors = rng.integers(-spread, spread, (300, 3, 3))
    distances = (
        (subvectors[:, :, None].astype(object) - entries.astype(object)) ** 2
    ).sum(axis=3)
    indexes, min_distances = OrchardIndex(entries).nearest(subvectors)
    assert indexes.tolist() == distances.argmin(axis=2).tolist()
    assert min_distances.tolist() == distances.min(axis=2).tolist()


def test_search_prunes_most_distance_computations():
    rng = np.random.default_rng(1)
    index = OrchardIndex(rng.integers(-100, 100, (1, 256, 2)))
    index.nearest(rng.integers(-100, 100, (1_000, 1, 2)))
    assert index.measured < 1_000 * 256 / 8


def test_training_matches_brute_force_and_reports_reconstruction_error(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (200, 6)).tolist()
    vectors += vectors[:1] * 100
    df = table(spark, list(enumerate(vectors))).repartition(7)
    codebooks = Codebooks.train(df, parts=3, entries=8)
    expected_codebooks, codes = brute_force_quantize(vectors, 3, 8)
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = codebooks.encode(df).withColumn("decoded", codebooks.decode("code"))
    assert set(CONFLICTING_COLUMNS) <= set(encoded_df.columns)
    actual = sorted(encoded_df.collect())
    assert [(row.code, row.error) for row in actual] == codes
    assert all(
        sum((a - b) ** 2 for a, b in zip(row.vector, row.decoded, strict=True))
        == row.error
        for row in actual
    )


def test_encodes_edge_case_rows_and_drops_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, -2.0, 3.0]),
        (1, [4.0]),
        (2, [2.0**130, 1.0]),
        (3, []),
        (3, []),
        (4, [0.0, 0.0, -(2.0**70)]),
    ]
    valid_rows += [(5, [1.0] * 7), (None, [2.0**130, 2.0])]
    invalid_rows = [(0, None), (0, [1.0, None]), (0, [float("inf")])]
    df = table(spark, valid_rows + invalid_rows, "double")
    codebooks = Codebooks.train(df, parts=4, entries=3)
    expected_codebooks, codes = brute_force_quantize(
        [vector for _, vector in valid_rows], 4, 3
    )
    assert codebooks.entries.tolist() == expected_codebooks
    expected = [
        (row[0], code, error if error < 2**63 else None)
        for row, (code, error) in zip(valid_rows, codes)
    ]
    assert Counter(
        codebooks.encode(df).select("vec_id", "code", "error").collect()
    ) == Counter(expected)
    invalid_df = table(spark, invalid_rows, "double")
    assert Codebooks.train(invalid_df).encode(invalid_df).collect() == []


def test_error_is_null_on_long_overflow(spark):
    df = table(spark, [(1, [0]), (2, [2**40])])
    assert (
        Codebooks.train(df, parts=1, entries=1).encode(df).select("error").collect()
        == [(None,)] * 2
    )


def test_embedding_codes_matches_brute_force_and_groups_null_labels(
    crowded, sample_dir, tmp_path
):
    rows = [
        row | {"label": row["label"] or None}
        for row in read_rows(sample_dir, "embeddings")[:150]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    rows.sort(key=lambda row: row["vec_id"])
    codebooks, codes = brute_force_quantize(
        [[math.floor(256 * x) for x in row["embedding"]] for row in rows], 16, 64
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    totals = Counter()
    for row, (_, error) in zip(rows, codes, strict=True):
        totals[row["label"]] += error
    encoded = zip(rows, codes, strict=True)
    expected = [
        (row["vec_id"], code.hex(), error, totals[row["label"]], digest)
        for row, (code, error) in encoded
    ]
    assert sorted(embedding_codes(crowded, str(tmp_path)).collect()) == expected
