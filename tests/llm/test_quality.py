"""Co-training the content and metadata views generalises beyond a small labelled set."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    measure_peak_memory,
    random_text,
    read_rows,
    with_conflicting_columns,
    word_hash,
)
from waybill.llm import code_points, quality
from waybill.llm.quality import CoTrainingConfig, score_quality
from waybill.llm.queries import quality_scores


def make_page(seed, letters):
    """Generate a page of fixed shape, so that classes differ only in vocabulary and source."""
    return " ".join(
        random.Random(seed).choices(
            [first + second for first in letters for second in letters], k=60
        )
    )


def test_content_view_learns_unlabelled_vocabulary_from_metadata_view(spark):
    page_types = [
        ("abc", "library", 1),
        ("def", "farm", 0),
        ("ghi", "library", 1),
        ("jkl", "farm", 0),
    ]
    rows = [
        (make_page(n, letters), source, label)
        for letters, source, label in page_types
        for n in range(150)
    ]
    # These rows have an unknown source and use vocabulary that appears only in unlabelled pages.
    eval_rows = [
        (make_page(-n, letters), "unknown", label)
        for letters, _, label in page_types[2:]
        for n in range(1, 11)
    ]
    texts, sources, true_labels = zip(*rows, *eval_rows, strict=True)
    docs = documents(spark, texts, source=sources)
    labels_df = labels(spark, list(enumerate(true_labels[:300])))

    def get_max_error(result):
        return max(
            abs(row.score - true_labels[row.doc_id])
            for row in result.scores.collect()
            if row.doc_id >= len(rows)
        )

    co_trained = score_quality(docs, labels_df, ["source"])
    assert min(co_trained.pseudo_labels.values()) > 0
    assert get_max_error(co_trained) < 0.2
    assert (
        get_max_error(
            score_quality(docs, labels_df, ["source"], CoTrainingConfig(exchanges=0))
        )
        > 0.35
    )


def plain_content(text):
    words = text.lower().split()
    num_words = max(1, len(words))

    def build_histogram(tokens, num_buckets):
        counts = Counter(word_hash(token) % num_buckets for token in tokens)
        return [math.sqrt(counts[bucket] / num_words) for bucket in range(num_buckets)]

    word_features = build_histogram(words, quality.WORD_BUCKETS)
    repetition = [
        len(set(words)) / num_words,
        sum(a == b for a, b in pairwise(words)) / num_words,
        max(word_features),
    ]
    return (
        word_features
        + build_histogram((word[-2:] for word in words), quality.ENDING_BUCKETS)
        + repetition
    )


def plain_page(text):
    padded, encoded = f"{text}\n", text.encode()
    space_ratio, alpha_ratio, upper_ratio, digit_ratio = (
        sum(map(predicate, padded)) / len(padded)
        for predicate in (str.isspace, str.isalpha, str.isupper, str.isdigit)
    )
    log_lengths = [math.log(len(padded)), math.log(len(padded) / padded.count("\n"))]
    compression_ratio = len(zlib.compress(encoded, 1)) / (len(encoded) + 16)
    return [
        *log_lengths,
        compression_ratio,
        space_ratio,
        alpha_ratio,
        upper_ratio,
        digit_ratio,
        1 - space_ratio - alpha_ratio - digit_ratio,
    ]


@pytest.mark.parametrize("window", [code_points.WINDOW_CHARACTERS, 16])
def test_features_match_python_reference_for_any_window_size(monkeypatch, window):
    monkeypatch.setattr(code_points, "WINDOW_CHARACTERS", window)
    texts = [
        "",
        "same",
        "same Same same\n\nÉé 12 3!",
        " ",
        *(random_text(n, 30 * n) for n in range(8)),
        "",
    ]
    for actual, reference in zip(
        quality._extract_text_features(pa.array(texts)),
        (plain_content, plain_page),
        strict=True,
    ):
        np.testing.assert_allclose(
            actual.astype(float), list(map(reference, texts)), rtol=1e-3, atol=1e-6
        )


def test_peak_memory_is_bounded_for_20mb_text():
    text = pa.array([random_text(0, 10_000) * 420])
    assert (
        text.nbytes > 20e6
        and measure_peak_memory(quality._extract_text_features, text) < 150e6
    )


def test_more_confident_view_supplies_pseudo_labels_to_other_view(spark):
    texts = [
        random_text(n, 30 + n % 9) if n % 2 else make_page(n, "abcd") + " 1" * (n % 7)
        for n in range(160)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    model = score_quality(docs, labels_df, [], CoTrainingConfig(exchanges=0)).model
    expected = dict.fromkeys(quality.VIEWS, 0)
    for text in texts[40:]:
        view_features = (
            plain_content(text),
            [0] * quality.FACT_BUCKETS + plain_page(text),
        )
        content_margin, metadata_margin = (
            abs(view(np.float16([features]).astype(float))[0])
            for view, features in zip(model, view_features)
        )
        expected["metadata" if content_margin >= metadata_margin else "content"] += max(
            content_margin, metadata_margin
        ) >= math.log(0.95 / 0.05)
    assert (
        score_quality(docs, labels_df, [], CoTrainingConfig(exchanges=1)).pseudo_labels
        == expected
    )
    assert sum(expected.values()) > 0


def test_scores_all_edge_case_rows_and_gives_duplicates_equal_scores(spark):
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, 40) for n in range(20))] * 2
    ids = [None, *range(1, len(texts) // 2)] * 2
    docs = with_conflicting_columns(
        documents(
            spark, texts, ids, source=[None] * len(texts), lang=["en"] * len(texts)
        )
    )
    labels_df = labels(
        spark,
        [(n, int(n > 8)) for n in range(20)]
        + [(3, 1), (21, None), (None, 0), (999, 1)],
    )
    scores = score_quality(
        docs, labels_df, training=CoTrainingConfig(exchanges=1)
    ).scores.collect()
    assert len(scores) == len(texts) == 2 * len(set(scores))
    assert all(0 <= score <= 1 for row in scores for score in row[1:])


@pytest.mark.parametrize("texts", [[], ["ba de", None]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    scores = score_quality(documents(spark, texts), labels(spark, []), facts=[]).scores
    assert [row.score for row in scores.collect()] == [0.5] * len(texts)


def test_job_has_high_accuracy_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    held_out = [
        row
        for row in quality_scores(spark, data_dir).filter("held_out").collect()
        if row.doc_id in true_labels
    ]
    assert (
        sum(row.predicted == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
