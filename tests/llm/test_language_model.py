"""Language model scores from Bloom filter lookups match those computed from exact, quantised counts."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    random_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from waybill.llm.batches import mix64
from waybill.llm.bloom import BloomFilter, CountEncoding, group_by_shard
from waybill.llm.language_model import BloomLanguageModel, NgramSettings
from waybill.llm.queries import language_model_scores
from waybill.llm.samples import is_held_out
from waybill.llm.unigrams import Unigrams

# Use enough probes that no lookup in these tests returns a false positive.
EXACT_SETTINGS = NgramSettings(probes=9, shard_ngrams=20_000)
TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(random_text(n % 30, 50) for n in range(100))]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    random_text(1, 50),
    random_text("new", 50),
    "never seen",
]


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def extract_ngrams(text, order):
    padded = ["start of text"] * (order - 1) + tokenize(text)
    return [
        [tuple(padded[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(padded) + 1)
    ]


def quantised(count):
    return (3 * 2 ** int(math.log2(count)) - 1) / 2


def build_reference_model(train_texts, settings):
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, settings.order)
        for ngram in ngrams
    )
    total_tokens = sum(len(tokenize(text)) for text in train_texts)

    def get_count(ngram):
        return (
            quantised(counts[ngram])
            if counts[ngram] >= (1 if settings.singletons else 2)
            else 0
        )

    def estimate_probability(unigram, *higher_order_ngrams):
        estimate = (get_count(unigram) or 0.5) / (total_tokens + 0.5)
        for ngram in higher_order_ngrams:
            context_count = get_count(
                (None,) if ngram[-2] == "start of text" else ngram[:-1]
            )
            estimate += (
                settings.trust
                * (get_count(ngram) - context_count * estimate)
                / (context_count + settings.half_trust_count)
            )
        return estimate

    return lambda text: sum(
        math.log10(estimate_probability(*ngrams))
        for ngrams in extract_ngrams(text, settings.order)
    )


def build_reference_baseline(train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            pytest.approx(sum(math.log10((c + 0.1) / smoothed_total) for c in freqs)),
        )

    return score


@pytest.mark.parametrize(
    "limits", [{}, {"max_copied_bytes": 0}, {"max_broadcast_bytes": 0}]
)
def test_copied_mapped_and_sharded_filters_match_exact_counts(spark, limits):
    model = BloomLanguageModel.train(documents(spark, TRAINING_TEXTS), EXACT_SETTINGS)
    reference = build_reference_model(TRAINING_TEXTS, EXACT_SETTINGS)
    assert model.counts.shards > 1
    docs = with_conflicting_columns(
        documents(spark, SCORING_TEXTS, ids=[None] * len(SCORING_TEXTS))
    )
    scored_df = model.score(docs, **limits)
    assert scored_df.columns == [*docs.columns, "score"]
    rows = scored_df.collect()
    assert Counter(row.text for row in rows) == Counter(SCORING_TEXTS)
    assert [row.score for row in rows] == pytest.approx(
        [reference(row.text) for row in rows]
    )


def test_bloom_filter_rarely_overestimates_and_never_underestimates(spark):
    keys = np.sort(mix64(np.arange(20_000, dtype=np.uint64)))
    counts = np.where(np.arange(20_000) % 2, 1, np.arange(20_000) % 70 + 1)
    partial_counts = spark.createDataFrame(
        pa.table(group_by_shard(keys, 3, counts=counts))
    )
    estimates = (
        BloomFilter.build(partial_counts, 3, CountEncoding(probes=2))
        .broadcast(2**20)()
        .counts(keys)
    )
    expected = list(map(quantised, counts))
    assert (estimates >= expected).all()
    assert 0 < (estimates > expected).mean() < 1.5 / 2**7


@pytest.mark.parametrize("singletons", [True, False])
def test_singleton_scores_above_unknown_word_only_when_singletons_are_enabled(
    spark, singletons
):
    settings = replace(EXACT_SETTINGS, singletons=singletons)
    texts = ["ba words", "ba swords"]
    model = BloomLanguageModel.train(documents(spark, TRAINING_TEXTS), settings)
    singleton_score, unknown_score = (
        row.score for row in sorted(model.score(documents(spark, texts)).collect())
    )
    assert [singleton_score, unknown_score] == pytest.approx(
        list(map(build_reference_model(TRAINING_TEXTS, settings), texts))
    )
    assert (
        singleton_score > unknown_score
    ) == singletons and NgramSettings().singletons


def test_document_with_null_id_is_not_held_out(spark):
    docs = documents(spark, ["a"], ids=[None])
    assert docs.select(is_held_out(docs["doc_id"], 1)).first()[0] is False


def test_shuffling_words_lowers_score(spark):
    phrases = [random_text(n, 8) for n in range(20)]
    texts = [" ".join(random.Random(n).choices(phrases, k=10)) for n in range(301)]
    words = texts[-1].split()
    shuffled_text = " ".join(random.Random(0).sample(words, len(words)))
    model = BloomLanguageModel.train(documents(spark, texts[:-1]))
    original, shuffled = sorted(
        model.score(documents(spark, [texts[-1], shuffled_text])).collect()
    )
    assert shuffled.score < 2 * original.score < 0


@pytest.mark.parametrize("max_frequent", [2**20, 50, 0])
def test_unigram_baseline_is_exact_for_any_broadcast_limit(crowded, max_frequent):
    docs = with_conflicting_columns(
        documents(
            crowded, SCORING_TEXTS, ids=[None] * len(SCORING_TEXTS), copy=SCORING_TEXTS
        )
    )
    rows = (
        Unigrams.count(documents(crowded, TRAINING_TEXTS))
        .score(docs, max_frequent=max_frequent)
        .collect()
    )
    reference = build_reference_baseline(TRAINING_TEXTS)
    assert Counter(row.copy for row in rows) == Counter(SCORING_TEXTS)
    assert [row[-3:] for row in rows] == [reference(row.copy) for row in rows]


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_models_trained_on_empty_corpus_score_zero(spark, texts):
    empty_df = documents(spark, [])
    scored_df = Unigrams.count(empty_df).score(
        BloomLanguageModel.train(empty_df).score(documents(spark, texts))
    )
    assert [(row.score, row.base_score) for row in scored_df.collect()] == [
        (0, 0)
    ] * len(texts)


def test_job_excludes_held_out_documents_from_training_and_beats_baseline(
    spark, sample_dir
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    reference = build_reference_baseline(train_texts.values())
    total_tokens = sum(len(tokenize(text)) for text in train_texts.values())
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_texts,
            total_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference(
            texts[row.doc_id]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
