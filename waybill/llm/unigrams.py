"""An exact unigram model, used as a baseline for evaluating language model scores.

The vocabulary is unbounded, so only the most frequent tokens are broadcast. They cover most of any text and
include all the hot keys. The remaining rare tokens are looked up through a join with the full counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named
from waybill.llm.batches import lists, map_texts, sizes_to_offsets, iter_text_slices
from waybill.llm.rows import pack_row, unpack_row, sanitize_text
from waybill.llm.tokens import Tokens
from waybill.operators.skew import salted_join
from waybill.sources.storage import materialize

# Larger slices contain more repeated tokens, which are counted or looked up only once per slice.
SLICE_BYTES = 2**22
MAX_FREQUENT_TOKEN_BYTES = 64
PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, rare array<string>"
)


@dataclass(frozen=True)
class Unigrams:
    """The materialized `count` per `token`, the total token count, and a histogram of the counts' bit lengths."""

    counts: DataFrame
    tokens: int
    by_digits: dict[int, int]

    @classmethod
    def count(cls, docs: DataFrame) -> "Unigrams":
        """Count all tokens in the `text` column. Null texts are treated as empty and duplicate rows count each time."""
        partial_counts = docs.select(sanitize_text("text")).mapInArrow(
            _count_tokens, "token string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        histogram = (
            counts.groupBy(F.length(F.bin("count")))
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        return cls(
            counts,
            sum(n_tokens for _, _, n_tokens in histogram),
            {bits: n_distinct for bits, n_distinct, _ in histogram},
        )

    def score(
        self, docs: DataFrame, smoothing: float = 0.1, max_frequent: int = 2**20
    ) -> DataFrame:
        """Replace `text` with `n_tokens`, `n_known` (in-vocabulary tokens) and `base_score` (log10 probability).

        Additive `smoothing` applies to every token and to one shared out-of-vocabulary entry. A null text is treated
        as empty, so it has only the end token. Other columns are preserved unless they have one of these three names.
        With no counts, every score is 0. `max_frequent` caps the number of broadcast tokens without affecting results.
        """
        smoothed_total = self.tokens + smoothing * (sum(self.by_digits.values()) + 1)
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            self._frequent(max_frequent)
        )

        def score_frequent(texts: pa.Array) -> pa.Array:
            tokens = Tokens.of(texts)
            lookup = broadcast_counts.value
            # Arrow builds its hash table on the value set, so pass the slice's vocabulary, which is the smaller side.
            vocab_idx = pc.index_in(lookup["token"], tokens.vocabulary)
            counts = np.zeros(len(tokens.vocabulary))
            counts[vocab_idx.drop_null().to_numpy()] = (
                lookup["count"].filter(vocab_idx.is_valid()).to_numpy()
            )
            is_frequent = (counts > 0)[tokens.codes]
            n_tokens = np.diff(tokens.offsets).astype(np.int64)
            log_probs = np.where(
                counts > 0, np.log10((counts + smoothing) / smoothed_total), 0
            )[tokens.codes]
            n_known = tokens.total(is_frequent)
            rare_tokens = lists(
                sizes_to_offsets(n_tokens - n_known),
                tokens.vocabulary.take(tokens.codes[~is_frequent]),
            )
            fields = [
                *map(pa.array, (n_tokens, n_known, tokens.total(log_probs))),
                rare_tokens,
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "n_known", "base_score", "rare"]
            )

        partial_scores = docs.withColumn(
            "text", map_texts("text", score_frequent, PARTIAL_SCORE_SCHEMA, SLICE_BYTES)
        )
        partial_scores = materialize(
            pack_row(partial_scores, serial=F.monotonically_increasing_id())
        )
        rare_counts = salted_join(
            partial_scores.select("serial", F.explode("row.text.rare").alias("token")),
            self.counts,
            ["token"],
        )
        log_prob = F.log10((F.coalesce("count", F.lit(0)) + smoothing) / smoothed_total)
        # Decimal sums are exact, so identical texts get identical scores regardless of aggregation order.
        rare_scores = rare_counts.groupBy("serial").agg(
            *named(known=F.count("count"), rest=F.sum(log_prob.cast("decimal(18, 14)")))
        )
        scored = partial_scores.join(rare_scores, "serial", "left").withColumns(
            {
                "n_tokens": F.col("row.text.n_tokens"),
                "n_known": F.col("row.text.n_known") + F.coalesce("known", F.lit(0)),
                "base_score": F.col("row.text.base_score")
                + F.coalesce(F.col("rest").cast("double"), F.lit(0)),
            }
        )
        return unpack_row(scored, "n_tokens", "n_known", "base_score").drop("text")

    def _frequent(self, limit: int) -> pa.Table:
        """Collect the most frequent tokens, skipping any longer than `MAX_FREQUENT_TOKEN_BYTES`.

        The count threshold is the smallest power of two that at most `limit` tokens reach.
        """
        bit_lengths = sorted(self.by_digits, reverse=True)
        cumulative_sizes = accumulate(self.by_digits[bits] for bits in bit_lengths)
        cutoff_bits = max(
            (
                bits
                for bits, n_distinct in zip(bit_lengths, cumulative_sizes, strict=True)
                if n_distinct > limit
            ),
            default=0,
        )
        should_broadcast = (F.col("count") >= 2**cutoff_bits) & (
            F.octet_length("token") <= MAX_FREQUENT_TOKEN_BYTES
        )
        return self.counts.filter(should_broadcast).toArrow().combine_chunks()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(Tokens.of, iter_text_slices(batch[0], SLICE_BYTES)):
            yield pa.record_batch(
                {"token": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )
