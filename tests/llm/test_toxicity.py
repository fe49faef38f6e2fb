"""Document-level labels are enough to locate toxic sentences. All insults are synthetic nonsense words."""

import math

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    labels,
    measure_peak_memory,
    random_text,
    read_rows,
    with_conflicting_columns,
    word_hash,
)
from waybill.llm import code_points, toxicity
from waybill.llm.queries import toxicity_scores
from waybill.llm.samples import sample_labelled_docs
from waybill.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    drop_toxic,
    train_toxicity,
)


def insult(number):
    return f"{random_text(-number, 3)} zorx{SYLLABLES[number % 11]} {random_text(f'end {number}', 2)}."


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{random_text(n, 30)} {insult(n) if n % 5 == 0 else ''} {random_text(f'tail {n}', 20)}"
        for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (300, 0),
        (999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, [*texts, None])),
        labels(spark, label_rows),
    )


def assess(spark, model, texts, **options):
    scored_df = documents(spark, texts).select(
        "doc_id", model.assess("text", **options)
    )
    return [result for _, result in sorted(scored_df.collect())]


def test_locates_toxic_sentence_with_unseen_word_suffix(spark, model):
    text = f"\U0001f600 {random_text(1, 20)} You ZORXissimo! {random_text(2, 20_000)}\nba zorxba"
    (result,) = assess(spark, model, [text])
    assert result.score > 0.9
    assert [text[span.start : span.end] for span in result.offending] == [
        "You ZORXissimo!",
        "ba zorxba",
    ]


def reference_assessment(word_weights, stem_weights, leak, text, threshold=0.5):
    """Return a text's toxicity score and toxic sentence spans, given whole-word and stem (prefix) weights."""
    spans = []
    for sentence in regex.finditer(r"(?:(?!(?<=[.!?])\s)[^\n\r。！？])+", text):
        words = {
            word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", sentence[0])
        }
        weights = [word_weights[word] for word in words & set(word_weights)]
        weights += [
            weight
            for stem, weight in stem_weights.items()
            if any(word.startswith(stem) for word in words)
        ]
        if weights:
            spans.append((*sentence.span(), 1 / (1 + math.exp(10 - sum(weights)))))
    score = 1 - math.prod(1 - span_score for *_, span_score in spans) / (
        1 + math.exp(leak)
    )
    span_threshold = min(
        threshold, max((span_score for *_, span_score in spans), default=0)
    )
    return score, [
        span for span in spans if score >= threshold and span[2] >= span_threshold
    ]


@pytest.mark.parametrize("window", [code_points.WINDOW_CHARACTERS, 16])
def test_scores_and_spans_match_python_reference_for_any_window_size(
    monkeypatch, window
):
    monkeypatch.setattr(code_points, "WINDOW_CHARACTERS", window)
    word_weights = {"bade": 4.0, "fi": 2.5, "éclat": 11.0}
    stem_weights = {"hum": 3.0, "zorx": 9.5}
    weights = {
        ~word_hash(word) % 2**64: weight for word, weight in word_weights.items()
    }
    feature_hashes, weights = zip(
        *sorted(
            (
                weights
                | {word_hash(stem): weight for stem, weight in stem_weights.items()}
            ).items()
        )
    )
    fixed_model = ToxicityModel(
        np.array(feature_hashes, np.uint64), np.array(weights), leak=-4.0
    )
    texts = ["", "\U0001f600 ÉCLAT!\r\nfi。zorxa。zorx"]
    texts += [f"{random_text(n, 20 * n)} {insult(n) * (n % 3)}" for n in range(40)]
    for text, result in zip(
        texts, fixed_model._assess(pa.array(texts), 0.5).to_pylist(), strict=True
    ):
        expected_score, expected_spans = reference_assessment(
            word_weights, stem_weights, fixed_model.leak, text
        )
        assert result["score"] == pytest.approx(expected_score)
        assert [tuple(span.values()) for span in result["offending"]] == list(
            map(pytest.approx, expected_spans)
        )


def test_peak_memory_is_bounded_for_20mb_text(model):
    text = pa.array([random_text(0, 10_000).replace(".", "") * 420])
    assert text.nbytes > 20e6 and measure_peak_memory(model._assess, text, 0.5) < 150e6


def test_training_respects_max_per_class_with_duplicate_ids(spark, monkeypatch):
    fit_inputs, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda bags, *args: fit_inputs.append(bags) or original_fit(bags, *args),
    )
    docs = documents(
        spark, [*map(insult, range(500)), random_text(1, 9)], ids=[1] * 500 + [2]
    )
    train_toxicity(
        docs, labels(spark, [(1, 1), (2, 0)]), ToxicityTrainingConfig(max_per_class=10)
    )
    assert (
        sorted(zip(*fit_inputs[0].select(["label", "weight"]).to_pydict().values()))
        == [(0, 1.0)] + [(1, 50.0)] * 10
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = [insult(1), random_text(3, 10), insult(2), insult(2)]
    leak, doc_score, *sentence_scores = (
        result.score
        for result in assess(spark, model, ["", " ".join(sentences), *sentences])
    )
    assert 1 - doc_score == pytest.approx(
        (1 - leak) * math.prod((1 - score) / (1 - leak) for score in sentence_scores),
        rel=1e-4,
    )


def test_reports_all_tied_sentences_when_only_combined_score_exceeds_threshold(
    spark, model
):
    (single,) = assess(spark, model, [insult(1)])
    (repeated,) = assess(
        spark, model, [f"{insult(1)} {insult(1)}"], threshold=(1 + single.score) / 2
    )
    assert len(repeated.offending) == 2


def test_drop_toxic_keeps_non_toxic_edge_cases_and_preserves_columns(spark, model):
    assert all(
        0 < result.score < 0.1 and result.offending == []
        for result in assess(spark, model, EDGE_CASE_TEXTS)
    )
    texts = [*EDGE_CASE_TEXTS, insult(4)] * 2
    docs = with_conflicting_columns(documents(spark, texts, ids=[None] * len(texts)))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == 2 * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("texts", [[], ["ba de", None]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, texts):
    trivial_model = train_toxicity(
        documents(spark, texts), labels(spark, [(0, 0), (1, 0)])
    )
    assert all(
        result.score < 0.5 for result in assess(spark, trivial_model, [insult(1), None])
    )
    assert assess(spark, trivial_model, []) == []


def test_sample_is_capped_per_class_and_reweighted(spark):
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(1010)])
    sample = sample_labelled_docs(
        documents(spark, [""] * 1010), labels_df, per_class=50
    )
    assert sorted(sample.groupBy("label", "weight").count().collect()) == [
        (0, 20.0, 50),
        (1, 1.0, 10),
    ]


def test_job_has_high_recall_and_specificity_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out = toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) > 4 * outcomes.count((1, 0))
    assert outcomes.count((0, 0)) > 100 * outcomes.count((0, 1))
