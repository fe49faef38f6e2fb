"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

The filter stores the count c of every n-gram in the training texts. With N training tokens, the unigram probability
is c / (N + 1/2), where an unknown token has a pseudocount of 1/2. Each longer context h then interpolates towards its
own estimate, giving more weight to more frequent contexts:

    p(w | h) = p(w | shorter h) + trust * (c(h w) - c(h) * p(w | shorter h)) / (c(h) + half_trust_count)

A filter within the size limit is broadcast, so scoring needs no shuffle. A larger filter stays sharded, and the
distinct n-grams of each chunk of texts are shuffled to its shards. Both strategies give the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from waybill.errors import require
from waybill.llm.batches import map_texts, mix64, iter_text_slices
from waybill.llm.bloom import (
    PARTIAL_COUNTS_SCHEMA,
    SHARDED_KEYS_SCHEMA,
    BloomFilter,
    CountEncoding,
    group_by_shard,
)
from waybill.llm.rows import pack_row, unpack_row, sanitize_text
from waybill.llm.tokens import Tokens
from waybill.sources.storage import materialize

SLICE_BYTES = 2**21
# Approximate average for prose, used only to size the shards.
BYTES_PER_TOKEN = 6
UNKNOWN_COUNT = 0.5


@dataclass(frozen=True)
class NgramSettings:
    """Settings for the model's `order` and smoothing, the filter's `probes` per digit, and the n-grams per shard.

    If `singletons` is false, n-grams that occur once are treated as unknown, making the filter several times smaller.
    """

    order: int = 3
    trust: float = 0.5
    half_trust_count: float = 2.0
    probes: int = 2
    shard_ngrams: int = 2**21
    singletons: bool = True

    def __post_init__(self) -> None:
        require(
            min(self.order, self.probes, self.shard_ngrams) >= 1,
            "sizes must be positive",
        )
        require(
            0 <= self.trust < 1 and self.half_trust_count > 0,
            "a shorter context must keep some weight",
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A Bloom filter of a corpus's n-gram counts and the settings used to build it."""

    counts: BloomFilter
    settings: NgramSettings

    @classmethod
    def train(
        cls, docs: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> "BloomLanguageModel":
        """Count all n-grams in `text`, without truncation or row deduplication. Null texts are treated as empty.

        Counts are pre-aggregated map-side, so frequent n-grams do not skew a shard. The filter grows with the corpus.
        """
        shards = _estimate_num_shards(_count_text_bytes(docs), settings)
        count_fn = partial(_count_ngrams, settings.order, shards)
        partial_counts = docs.select(sanitize_text("text")).mapInArrow(
            count_fn, PARTIAL_COUNTS_SCHEMA
        )
        encoding = CountEncoding(
            settings.probes, skipped_digits=0 if settings.singletons else 1
        )
        return cls(BloomFilter.build(partial_counts, shards, encoding), settings)

    @property
    def tokens(self) -> int:
        """The number of training tokens. Each token ends exactly one n-gram of every length."""
        return self.counts.occurrences // self.settings.order

    def score(
        self,
        docs: DataFrame,
        max_broadcast_bytes: int = 2**30,
        max_copied_bytes: int = 2**26,
    ) -> DataFrame:
        """Add a `score` column with the log10 probability of each full `text`, including its end token.

        Scores are finite and at most 0. Null texts are treated as empty, and identical texts get the same score. All
        rows and columns are preserved, except that an existing `score` column is replaced. A model trained on an
        empty corpus scores everything 0, and empty input gives empty output.
        """
        score_fn = partial(_log_probabilities, self.settings, self.tokens)
        if self.counts.size_bytes > max_broadcast_bytes:
            return self._score_at_shards(docs, score_fn)
        get_filter = self.counts.broadcast(max_copied_bytes)
        return docs.withColumn(
            "score",
            map_texts(
                "text", lambda texts: score_fn(texts, get_filter().counts), "double"
            ),
        )

    def _score_at_shards(
        self, docs: DataFrame, score_fn: Callable[..., pa.Array]
    ) -> DataFrame:
        text_bytes = _count_text_bytes(docs)
        order = self.settings.order
        shards = self.counts.shards
        chunk_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()),
            F.lit(text_bytes // SLICE_BYTES + 1),
        ).cast("int")
        chunks = materialize(pack_row(docs, chunk=chunk_id)).withColumn(
            "text", sanitize_text("row.text")
        )

        def get_ngram_keys(rows: pa.Table) -> np.ndarray:
            return _distinct_ngrams(rows["text"].combine_chunks(), order)[0]

        def build_requests(rows: pa.Table) -> pa.Table:
            sharded_keys = group_by_shard(get_ngram_keys(rows), shards)
            return pa.table(
                {
                    "chunk": pa.repeat(rows["chunk"][0], len(sharded_keys["shard"])),
                    **sharded_keys,
                }
            )

        def score_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
            # Keys are range-partitioned across shards, so sorting by shard realigns the responses with the sorted keys.
            keys = get_ngram_keys(rows)
            counts = pc.list_flatten(responses.sort_by("shard")["counts"]).to_numpy()
            scores = score_fn(
                rows["text"].combine_chunks(),
                lambda queries: counts[np.searchsorted(keys, queries)],
            )
            return rows.select(["row"]).append_column("score", scores)

        requests = (
            chunks.select("chunk", "text")
            .groupBy("chunk")
            .applyInArrow(build_requests, f"chunk int, {SHARDED_KEYS_SCHEMA}")
        )
        responses = self.counts.answer(
            requests,
            lanes=math.ceil(_estimate_num_shards(text_bytes, self.settings) / shards),
        )
        schema = StructType([chunks.schema["row"]]).add("score", DoubleType())
        return unpack_row(
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(score_chunk, schema),
            "score",
        )


def _count_text_bytes(docs: DataFrame) -> int:
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )


def _estimate_num_shards(text_bytes: int, settings: NgramSettings) -> int:
    return math.ceil(
        text_bytes / BYTES_PER_TOKEN * settings.order / settings.shard_ngrams
    )


def _hash_ngrams(tokens: Tokens, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, returning one array per length. N-grams never cross text boundaries."""
    vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    keys = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[tokens.codes]
    ]
    for length in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[tokens.offsets[:-1]] = length
        keys.append(mix64(contexts) + keys[0])
    return keys


def _distinct_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate(_hash_ngrams(Tokens.of(texts), order)), return_counts=True
    )


def _count_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch[0], SLICE_BYTES):
            keys, counts = _distinct_ngrams(texts, order)
            yield pa.record_batch(group_by_shard(keys, shards, counts=counts))


def _log_probabilities(
    settings: NgramSettings,
    training_tokens: int,
    texts: pa.Array,
    counts_of: Callable[[np.ndarray], np.ndarray],
) -> pa.Array:
    tokens = Tokens.of(texts)
    unigram_keys, *higher_order_keys = _hash_ngrams(tokens, settings.order)
    vocab_keys = np.empty(len(tokens.vocabulary), np.uint64)
    vocab_keys[tokens.codes] = unigram_keys
    counts = counts_of(vocab_keys).clip(max=training_tokens).take(tokens.codes)
    # The start-of-text count equals the end token's count, and the last token is always an end token.
    probs = counts.clip(min=UNKNOWN_COUNT) / (training_tokens + UNKNOWN_COUNT)
    start_count = counts[-1]
    for keys in higher_order_keys:
        context_counts = np.roll(counts, 1)
        context_counts[tokens.offsets[:-1]] = start_count
        # An n-gram's count is bounded by those of its prefix and suffix. This saves probes and masks most false
        # positives.
        counts = np.minimum(context_counts, counts)
        nonzero_idx = np.flatnonzero(counts)
        counts[nonzero_idx] = np.minimum(
            counts[nonzero_idx], counts_of(keys[nonzero_idx])
        )
        probs += (
            settings.trust
            * (counts - context_counts * probs)
            / (context_counts + settings.half_trust_count)
        )
    return pa.array(tokens.total(np.log10(probs)))
