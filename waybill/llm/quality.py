"""A co-trained quality classifier (Blum and Mitchell, 1998) for corpora with few labelled documents.

Two logistic models use separate feature views. The *content* view covers a text's words, suffixes and repetition.
The *metadata* view uses no words: it covers categorical columns, such as source and language, and page statistics
that a crawler records, such as length, line count, compression ratio and character classes. In each round Spark
scores the whole corpus with both models, and one view's confident predictions become pseudo-labels for the other.
Finally, the two calibrated views are combined to score every document.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import named
from waybill.llm.batches import sizes_to_offsets, mix64, sigmoid, iter_text_slices
from waybill.llm.code_points import CodePoints, runs, text_offsets, windows
from waybill.llm.rows import sanitize_text
from waybill.llm.samples import sample_labelled_docs, stratified_sample
from waybill.sources.storage import materialize

VIEWS = ("content", "metadata")
WORD_BUCKETS = 192
ENDING_BUCKETS = 96
FACT_BUCKETS = 64
REPETITION_MEASURES, PAGE_MEASURES = 3, 8
VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + ENDING_BUCKETS + REPETITION_MEASURES,
    "metadata": FACT_BUCKETS + PAGE_MEASURES,
}
# One fold of the labelled documents is held out of training to calibrate and combine the views.
CALIBRATION_FOLDS = 5
NEWTON_STEPS = 25


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training limits. At most `max_per_class` labelled documents per class are used, reweighted to the original
    class proportions. Each of the `exchanges` rounds gives each view at most `per_exchange` pseudo-labels per class,
    sampled from all documents on which the other view is more confident and meets the `confidence` threshold.
    """

    max_per_class: int = 5_000
    exchanges: int = 3
    per_exchange: int = 500
    confidence: float = 0.95

    def __post_init__(self) -> None:
        require(
            0.5 < self.confidence < 1, "the confidence must lie between a half and one"
        )


class LinearModel(NamedTuple):
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Row-wise summation gives identical rows identical scores, regardless of their position in a batch.
        return np.einsum("ij,j->i", features, self.weights) + self.intercept


class QualityModel(NamedTuple):
    """The calibrated model for each view, and the model that combines their log-odds."""

    content: LinearModel
    metadata: LinearModel
    combined: LinearModel

    def scores(self) -> Column:
        """Compute the probabilities `score`, `content_score` and `metadata_score` from the stored feature views."""

        @F.arrow_udf("score double, content_score double, metadata_score double")
        def score_views(content: pa.Array, metadata: pa.Array) -> pa.Array:
            view_logits = [
                self.content(_unpack_features(content, "content")),
                self.metadata(_unpack_features(metadata, "metadata")),
            ]
            scores = [
                pa.array(sigmoid(logits))
                for logits in (
                    self.combined(np.column_stack(view_logits)),
                    *view_logits,
                )
            ]
            return pa.StructArray.from_arrays(
                scores, ["score", "content_score", "metadata_score"]
            )

        return score_views(*VIEWS)


class QualityResult(NamedTuple):
    """The `scores` of all documents, the final `model`, and the number of `pseudo_labels` each view received."""

    scores: DataFrame
    model: QualityModel
    pseudo_labels: dict[str, int]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    facts: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityResult:
    """Co-train on `labels` (`doc_id`, `label`; 1 is good) and score each full text, returning one row per input row.

    `facts` names the categorical columns of the metadata view, where null is its own category. Null text is treated
    as empty, identical documents get the same score, and other columns are ignored. Null labels and labels without
    a document are also ignored, and documents with a null id are scored but never trained on. Very long texts are
    processed in windows. With no labels every score is 0.5. Empty input produces empty output.
    """
    views = materialize(_build_feature_views(docs, facts))
    sample = materialize(sample_labelled_docs(docs, labels, training.max_per_class))
    labelled = _collect_views(views, sample)
    is_calibration = (
        mix64(labelled["doc_id"].to_numpy().astype(np.uint64)) % CALIBRATION_FOLDS == 0
    )
    calibration = labelled.filter(is_calibration)
    examples = dict.fromkeys(VIEWS, labelled.filter(~is_calibration))
    model = _fit_views(examples, calibration)
    pseudo_label_counts = dict.fromkeys(VIEWS, 0)

    used_ids = sample.select("doc_id")
    for _ in range(training.exchanges):
        candidates = materialize(
            _propose_pseudo_labels(
                views.join(F.broadcast(used_ids), "doc_id", "anti"), model, training
            )
        )
        selected = materialize(
            stratified_sample(candidates, "lesson", training.per_exchange).withColumn(
                "weight", F.lit(1.0)
            )
        )
        pseudo_labelled = _collect_views(views, selected)
        used_ids = used_ids.union(selected.select("doc_id"))
        if not len(pseudo_labelled):
            break
        for view in VIEWS:
            new_examples = pseudo_labelled.filter(
                pseudo_labelled["learner"].to_numpy() == view
            ).select(labelled.column_names)
            examples[view] = pa.concat_tables(
                [examples[view], new_examples.cast(labelled.schema)]
            )
            pseudo_label_counts[view] += len(new_examples)
        model = _fit_views(examples, calibration)
    return QualityResult(
        views.select("doc_id", model.scores().alias("scores")).select(
            "doc_id", "scores.*"
        ),
        model,
        pseudo_label_counts,
    )


def _build_feature_views(docs: DataFrame, facts: Sequence[str]) -> DataFrame:
    """Compute each document's two float16 feature vectors, so co-training rounds never reread the text."""

    @F.arrow_udf("content binary, metadata binary")
    def featurize(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        slice_features = [
            _extract_text_features(text_slice) for text_slice in iter_text_slices(texts)
        ]
        content, page_stats = (
            np.concatenate(arrays) for arrays in zip(*slice_features, strict=True)
        )
        categorical = np.zeros((len(texts), FACT_BUCKETS), np.float16)
        categorical[
            buckets.value_parent_indices().to_numpy(), buckets.flatten().to_numpy()
        ] = 1
        metadata = np.hstack([categorical, page_stats])
        packed = [
            pa.array(map(np.ndarray.tobytes, matrix), pa.binary())
            for matrix in (content, metadata)
        ]
        return pa.StructArray.from_arrays(packed, VIEWS)

    buckets = F.array(
        *(F.pmod(F.hash(F.lit(name), name), F.lit(FACT_BUCKETS)) for name in facts)
    ).cast("array<int>")
    featurized = docs.select(
        F.col("doc_id").cast("long"),
        featurize(sanitize_text("text"), buckets).alias("views"),
    )
    return featurized.select("doc_id", "views.*")


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's content features and page statistics from counts summed over its windows."""
    totals, word_keys = (0, 0, 0), []
    for code_points in windows(texts):
        *counts, window_keys = _count_window_features(code_points)
        totals = [total + count for total, count in zip(totals, counts, strict=True)]
        word_keys.append(window_keys)
    word_counts, suffix_counts, char_counts = totals
    word_keys = np.concatenate(word_keys)
    return _content_features(word_counts, suffix_counts, word_keys).astype(
        np.float16
    ), _page_features(texts, char_counts).astype(np.float16)


def _count_window_features(
    code_points: CodePoints,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text word, suffix and character-class histograms, plus a packed (text index, hash) key per word."""
    is_space = code_points.each(str.isspace)
    starts, ends = runs(~is_space)
    hash_spans = code_points.hasher()
    text_index = code_points.text_at(starts)
    texts = len(code_points.offsets) - 1

    def histogram(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            text_index * n_buckets + (hashes % n_buckets).view(np.int64),
            minlength=texts * n_buckets,
        )
        return counts.reshape(texts, n_buckets)

    word_hashes = hash_spans(starts, ends)
    suffix_hashes = hash_spans(np.maximum(starts, ends - 2), ends)
    char_masks = (
        code_points.codes == ord("\n"),
        is_space,
        *map(code_points.each, (str.isalpha, str.isupper, str.isdigit)),
    )
    char_counts = np.stack(list(map(code_points.count, char_masks)))
    word_keys = text_index << 32 | (word_hashes >> 32).view(np.int64)
    return (
        histogram(word_hashes, WORD_BUCKETS),
        histogram(suffix_hashes, ENDING_BUCKETS),
        char_counts,
        word_keys,
    )


def _content_features(
    word_freqs: np.ndarray, suffix_freqs: np.ndarray, word_keys: np.ndarray
) -> np.ndarray:
    n_words = word_freqs.sum(axis=1)
    denominators = n_words.clip(min=1)

    def count_adjacent_repeats() -> np.ndarray:
        """Count the words in each text that equal the previous word."""
        offsets = sizes_to_offsets(n_words)
        return np.diff(
            np.searchsorted(np.flatnonzero(word_keys[1:] == word_keys[:-1]), offsets)
        )

    repeat_ratio = count_adjacent_repeats() / denominators
    word_keys.sort()
    distinct_ratio = (n_words - count_adjacent_repeats()) / denominators
    word_freqs, suffix_freqs = (
        np.sqrt(histogram / denominators[:, None])
        for histogram in (word_freqs, suffix_freqs)
    )
    return np.column_stack(
        [word_freqs, suffix_freqs, distinct_ratio, repeat_ratio, word_freqs.max(axis=1)]
    )


def _page_features(texts: pa.Array, char_counts: np.ndarray) -> np.ndarray:
    n_chars = np.diff(text_offsets(texts))
    n_lines = char_counts[0]
    whitespace, letters, uppercase, digits = char_counts[1:] / n_chars
    compression_ratio = [
        len(zlib.compress(data, 1)) / (len(data) + 16)
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]
    symbols = 1 - whitespace - letters - digits
    return np.column_stack(
        [
            np.log(n_chars),
            np.log(n_chars / n_lines),
            compression_ratio,
            whitespace,
            letters,
            uppercase,
            digits,
            symbols,
        ]
    )


def _collect_views(views: DataFrame, sample: DataFrame) -> pa.Table:
    """Collect the feature views of a bounded sample to the driver, deduplicated and sorted by id."""
    grouped = views.join(F.broadcast(sample), "doc_id").groupBy(*sample.columns)
    deduplicated = grouped.agg(F.min(F.struct(*VIEWS)).alias("views"))
    return deduplicated.select(*sample.columns, "views.*").toArrow().sort_by("doc_id")


def _propose_pseudo_labels(
    views: DataFrame, model: QualityModel, training: CoTrainingConfig
) -> DataFrame:
    """Pseudo-label documents whose more confident view meets the threshold, with the other view as `learner`."""
    content_score = F.col("scores.content_score")
    metadata_score = F.col("scores.metadata_score")
    content_is_teacher = F.abs(content_score - 0.5) >= F.abs(metadata_score - 0.5)
    teacher_score = F.when(content_is_teacher, content_score).otherwise(metadata_score)
    learner = F.when(content_is_teacher, "metadata").otherwise("content")
    label = (teacher_score > 0.5).cast("int")
    confident = views.withColumn("scores", model.scores()).filter(
        F.greatest(teacher_score, 1 - teacher_score) >= training.confidence
    )
    return confident.select(
        "doc_id",
        *named(label=label, learner=learner, lesson=F.concat_ws(" ", learner, label)),
    )


def _unpack_features(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), np.float16)
        .reshape(-1, VIEW_DIMENSIONS[view])
        .astype(np.float64)
    )


def _fit_views(examples: dict[str, pa.Table], calibration: pa.Table) -> QualityModel:
    """Fit each view, calibrate it on ground-truth labels (Platt, 1999), and combine the two on the same labels.

    With few calibration labels, calibration stays near the identity and the combination near the mean.
    """
    calibrated = {}
    for view in VIEWS:
        base_model = _fit_standardized(
            _unpack_features(examples[view][view], view), examples[view]
        )
        platt = _fit(
            base_model(_unpack_features(calibration[view], view))[:, None],
            calibration,
            prior=np.ones(1),
        )
        calibrated[view] = LinearModel(
            base_model.weights * platt.weights[0],
            base_model.intercept * platt.weights[0] + platt.intercept,
        )
    logits = np.column_stack(
        [calibrated[view](_unpack_features(calibration[view], view)) for view in VIEWS]
    )
    return QualityModel(
        **calibrated, combined=_fit(logits, calibration, prior=np.full(2, 0.5))
    )


def _fit_standardized(features: np.ndarray, examples: pa.Table) -> LinearModel:
    n_samples = max(1, len(features))
    mean = features.sum(axis=0) / n_samples
    # The floor keeps a feature with near-zero sample variance from dominating predictions on other documents.
    std = np.sqrt(np.square(features - mean).sum(axis=0) / n_samples).clip(min=0.05)
    model = _fit((features - mean) / std, examples, prior=np.zeros(features.shape[1]))
    return LinearModel(
        model.weights / std, model.intercept - model.weights @ (mean / std)
    )


def _fit(features: np.ndarray, examples: pa.Table, prior: np.ndarray) -> LinearModel:
    """Fit a weighted logistic regression with a unit Gaussian prior on each coefficient, using damped Newton steps."""
    labels, sample_weight = examples["label"].to_numpy(), examples["weight"].to_numpy()
    sample_weight = (
        sample_weight / sample_weight.mean() if len(sample_weight) else sample_weight
    )
    design, prior = np.column_stack([features, np.ones(len(features))]), np.append(
        prior, 0
    )

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            sample_weight @ (np.logaddexp(0, logits) - labels * logits)
            + np.square(coefficients - prior).sum() / 2
        )

    coefficients = prior
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weight * (probabilities - labels)) + coefficients - prior
        )
        weighted_design = (
            design
            * np.sqrt(sample_weight * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.eye(len(prior)), gradient
        )
        if gradient @ step < 1e-3:
            break
        coefficients = _backtracking_step(loss, coefficients, step)
    return LinearModel(coefficients[:-1], float(coefficients[-1]))


def _backtracking_step(
    loss: Callable[[np.ndarray], float], start: np.ndarray, step: np.ndarray
) -> np.ndarray:
    initial_loss = loss(start)
    while loss(start - step) > initial_loss:
        step = step / 2
    return start - step
