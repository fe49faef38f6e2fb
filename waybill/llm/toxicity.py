"""Toxicity detection with multiple-instance learning: sentence scores are learned from document-level labels.

A sentence's score is a logistic function of its *cues*, the selected word and word-prefix features. A document
is toxic if any sentence is, so its score is the noisy-OR of its sentence scores. A small per-document *leak* term
accounts for toxicity that no cue explains; without it, length alone would raise a text's score.

Spark counts the features of the labelled sample and converts its texts to per-sentence cues. The weights are
fitted on those sparse bags, and scoring is a single pass over the corpus without a shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.llm.batches import (
    lists,
    map_texts,
    sizes_to_offsets,
    mix64,
    sigmoid,
    iter_text_slices,
)
from waybill.llm.code_points import CodePoints, runs, text_offsets, windows
from waybill.llm.rows import sanitize_text
from waybill.llm.samples import sample_labelled_docs, stratified_sample
from waybill.sources.storage import materialize, own_scratch

ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start int, end int, score double>>"
)
# Word prefixes of these lengths let the model generalise to unseen forms of a word.
STEM_LENGTHS = range(3, 9)
# A sentence ends at whitespace after a terminator, and at any line break or CJK sentence-ending punctuation.
SENTENCE_TERMINATORS = ".!?"
SENTENCE_BREAKS = "\n\r。！？"
# Log-odds of a sentence before cue weights are added. Low enough that weak cues stay negligible over thousands
# of sentences.
SENTENCE_BIAS = -10.0
PREFILTER_BITS = 20
# Each task pre-aggregates feature counts over this many bytes of text before emitting them to Spark.
COUNT_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling, feature selection and regularisation settings for training.

    At most `max_per_class` texts are sampled from each class and reweighted to the original class proportions.
    A feature is selected as a cue if it occurs in at least `min_support` sampled toxic texts and is at least
    `min_lift` times as common in them as in clean ones. `penalty` is the L1 strength, which zeroes most weights.
    """

    max_per_class: int = 20_000
    min_support: int = 2
    min_lift: float = 4.0
    penalty: float = 0.3
    steps: int = 400


def _extract_features(code_points: CodePoints) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the words and word prefixes in a window."""
    starts, ends = runs(
        code_points.each(lambda character: unicodedata.category(character)[0] in "LMN")
    )
    hash_spans = code_points.hasher()
    lengths = ends - starts
    prefix_starts = {length: starts[lengths >= length] for length in STEM_LENGTHS}
    prefix_hashes = (
        hash_spans(positions, positions + length)
        for length, positions in prefix_starts.items()
    )
    return np.concatenate([starts, *prefix_starts.values()]), np.concatenate(
        [~hash_spans(starts, ends), *prefix_hashes]
    )


def _distinct_features_per_text(texts: pa.Array) -> np.ndarray:
    """Return the feature hashes, each repeated once per text that contains it."""

    def deduplicate(pairs: np.ndarray) -> np.ndarray:
        return pairs[:, np.unique(pairs[0] + mix64(pairs[1]), return_index=True)[1]]

    feature_text_pairs = []
    for code_points in windows(texts):
        positions, features = _extract_features(code_points)
        feature_text_pairs.append(
            deduplicate(
                np.stack([features, code_points.text_at(positions).astype(np.uint64)])
            )
        )
    return deduplicate(np.hstack(feature_text_pairs))[0]


class SentenceFeatures:
    """Sentence boundaries for a slice of texts, and which of the sorted `cues` occur in each sentence.

    `sentence` and `cue` are parallel arrays of the distinct (sentence index, cue index) pairs, in sentence order.
    """

    def __init__(self, texts: pa.Array, cues: np.ndarray):
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[cues >> (64 - PREFILTER_BITS)] = True
        sentence_masks, matches = [], []
        for code_points in windows(texts):
            after_terminator = np.roll(
                code_points.each(SENTENCE_TERMINATORS.__contains__), 1
            ) & code_points.each(str.isspace)
            sentence_masks.append(
                ~(after_terminator | code_points.each(SENTENCE_BREAKS.__contains__))
            )
            positions, features = _extract_features(code_points)
            candidates = np.flatnonzero(
                prefilter[(features >> (64 - PREFILTER_BITS)).view(np.int64)]
            )
            cue_idx = np.searchsorted(cues, features[candidates]).clip(
                max=len(cues) - 1
            )
            matches.append(
                np.stack([code_points.origin + positions[candidates], cue_idx])[
                    :, cues[cue_idx] == features[candidates]
                ]
            )
        self.offsets, (positions, cue_idx) = text_offsets(texts), np.hstack(matches)
        self.starts, self.ends = runs(np.concatenate(sentence_masks))
        sentence_idx = np.searchsorted(self.starts, positions, "right") - 1
        self.sentence, self.cue = np.divmod(
            np.unique(sentence_idx * len(cues) + cue_idx), max(1, len(cues))
        )

    def text_of(self, sentence_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each sentence."""
        return np.searchsorted(self.offsets, self.starts[sentence_idx], "right") - 1

    def by_text(self, sentence_idx: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        """Group `fields`, which are aligned with the sorted `sentence_idx`, into one list of structs per text."""
        sizes = np.bincount(self.text_of(sentence_idx), minlength=len(self.offsets) - 1)
        return lists(
            sizes_to_offsets(sizes),
            pa.StructArray.from_arrays(
                list(map(pa.array, fields.values())), list(fields)
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted cue hashes, their weights and the log-odds of the leak. Small enough to ship in task closures."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a text's overall `score` from 0 to 1 and its `offending` sentences as scored code point spans.

        A sentence is offending if it reaches the threshold. If the text reaches the threshold but no single
        sentence does, the highest-scoring sentences are reported, including ties. Null, empty and cue-free texts
        score the leak probability. Rows are scored independently, so duplicates get the same result and other
        columns have no effect. Very long texts are processed in windows, using a few bytes of memory per input byte.
        """
        return map_texts(
            text, lambda texts: self._assess(texts, threshold), ASSESSMENT_SCHEMA
        )

    def _assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = SentenceFeatures(texts, self.cues)
        candidates, candidate_idx = np.unique(sentences.sentence, return_inverse=True)
        logits = SENTENCE_BIAS + np.bincount(candidate_idx, self.weights[sentences.cue])
        text_idx = sentences.text_of(candidates)
        text_scores = -np.expm1(
            -_noisy_or_hazards(logits, text_idx, len(texts), self.leak)
        )
        sentence_scores = sigmoid(logits)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_offending = (text_scores[text_idx] >= threshold) & (
            sentence_scores >= np.minimum(threshold, max_scores[text_idx])
        )
        offending_idx = candidates[is_offending]
        text_starts = sentences.offsets[text_idx[is_offending]]
        start, end = (
            (positions[offending_idx] - text_starts).astype(np.int32)
            for positions in (sentences.starts, sentences.ends)
        )
        offending = sentences.by_text(
            offending_idx, start=start, end=end, score=sentence_scores[is_offending]
        )
        return pa.StructArray.from_arrays(
            [pa.array(text_scores), offending], ["score", "offending"]
        )


def _noisy_or_hazards(
    logits: np.ndarray, text: np.ndarray, texts: int, leak: float
) -> np.ndarray:
    """Return each text's negative log probability of being clean, under the noisy-OR of its sentences and the leak."""
    return np.logaddexp(0, leak) + np.bincount(text, np.logaddexp(0, logits), texts)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a sentence-level toxicity model from document `text` and `labels` (`doc_id`, `label`; 1 is toxic).

    Null labels, null ids, labels without a matching document and all other columns are ignored. Null texts are
    treated as empty and duplicate texts count once. Texts that share an id share its label, and each counts towards
    `max_per_class`. With no toxic examples, as with empty inputs, the model flags nothing.
    """
    with own_scratch(docs.sparkSession):
        sample, class_counts = _sample_texts(docs, labels, training.max_per_class)
        cues = _select_features(sample, class_counts, training)
        bags = _collect_feature_bags(sample, cues)
    weights, leak = _fit(bags, len(cues), training)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below the threshold, preserving all columns and duplicate rows."""
    return docs.filter(model.assess("text", threshold)["score"] < threshold)


def _sample_texts(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a materialized sample of at most `per_class` texts per label, with `weight`, and the count per label."""
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample_labelled_docs(docs, labels, per_class)), "doc_id"
    )
    texts = materialize(
        sampled_docs.select(
            sanitize_text("text").alias("text"), "label", "weight"
        ).distinct()
    )
    class_counts = dict(texts.groupBy("label").count().collect())
    if max(class_counts.values(), default=0) > per_class:
        # Some ids map to multiple texts, so give each text a surrogate id and resample.
        rekeyed = texts.withColumn("doc_id", F.xxhash64("text", "label"))
        sampled_ids = stratified_sample(
            rekeyed.select("doc_id", "label"), "label", per_class
        ).withColumnRenamed("weight", "share")
        downsampled = rekeyed.join(F.broadcast(sampled_ids), ["doc_id", "label"])
        texts = materialize(
            downsampled.select(
                "text", "label", (F.col("weight") * F.col("share")).alias("weight")
            )
        )
    return texts, {
        label: min(count, per_class) for label, count in class_counts.items()
    }


def _select_features(
    sample: DataFrame, class_counts: dict[int, int], training: ToxicityTrainingConfig
) -> np.ndarray:
    """Return the sorted features that meet `min_support` and `min_lift`. Only these are collected to the driver."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                class_texts = batch["text"].filter(batch["label"].to_numpy() == label)
                for text_slice in iter_text_slices(class_texts, COUNT_SLICE_BYTES):
                    occurrences = np.concatenate(
                        list(
                            map(
                                _distinct_features_per_text,
                                iter_text_slices(text_slice),
                            )
                        )
                    )
                    features, doc_freqs = np.unique(occurrences, return_counts=True)
                    yield pa.record_batch(
                        {
                            "feature": features.view(np.int64),
                            "texts": doc_freqs,
                            "toxic": doc_freqs * label,
                        }
                    )

    partial_counts = sample.select("text", "label").mapInArrow(
        count_features, "feature long, texts long, toxic long"
    )
    counts = partial_counts.groupBy("feature").agg(
        *named(toxic=F.sum("toxic"), clean=F.sum("texts") - F.sum("toxic"))
    )
    lift = (
        F.col("toxic")
        / class_counts.get(1, 1)
        * (class_counts.get(0, 0) + 1)
        / (F.col("clean") + 1)
    )
    cues = counts.filter(
        (F.col("toxic") >= training.min_support) & (lift >= training.min_lift)
    )
    return np.sort(
        cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _collect_feature_bags(sample: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect each sampled text as a bag of cues, with `opens` marking the first cue of each sentence.

    Rows are sorted by hash, so their order does not depend on partitioning.
    """

    def build_bags(texts: pa.Array) -> pa.Array:
        features = SentenceFeatures(texts, cues)
        is_first_cue = np.diff(features.sentence, prepend=-1) > 0
        return features.by_text(
            features.sentence, opens=is_first_cue, cue=features.cue.astype(np.int32)
        )

    bag = map_texts("text", build_bags, "array<struct<opens boolean, cue int>>").alias(
        "bag"
    )
    return (
        sample.select(
            "label", "weight", bag, F.xxhash64("text", "label").alias("order")
        )
        .toArrow()
        .sort_by("order")
    )


def _fit(
    bags: pa.Table, cues: int, training: ToxicityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Maximise the L1-penalised noisy-OR likelihood of the labels with Adam, keeping the weights non-negative."""
    labels = bags["label"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    bag_array = bags["bag"].combine_chunks()
    is_first_cue, cue_idx = (
        values.to_numpy(zero_copy_only=False)
        for values in bag_array.flatten().flatten()
    )
    sentence_idx = np.cumsum(is_first_cue) - 1
    text_idx = bag_array.value_parent_indices().to_numpy()[is_first_cue]

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        logits = SENTENCE_BIAS + np.bincount(
            sentence_idx, weights[cue_idx], len(text_idx)
        )
        hazards = _noisy_or_hazards(logits, text_idx, len(labels), leak)
        hazard_grad = sample_weights * (1 + labels / np.expm1(-hazards))
        weight_grad = (
            np.bincount(
                cue_idx, (hazard_grad[text_idx] * sigmoid(logits))[sentence_idx], cues
            )
            + training.penalty
        )
        # A prior of ten cue-free pseudo-documents, one of them toxic, keeps the leak probability above zero.
        return np.append(weight_grad, (hazard_grad.sum() + 10) * sigmoid(leak) - 1)

    # Initialise weights halfway to the decision boundary; at zero, the likelihood is too flat to outweigh the penalty.
    parameters = np.append(np.full(cues, -SENTENCE_BIAS / 2), -3.0)
    first_moment = np.zeros(cues + 1)
    second_moment = np.zeros(cues + 1)
    for step in range(1, training.steps + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        parameters -= 0.5 * (1 - step / training.steps) * direction
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])
