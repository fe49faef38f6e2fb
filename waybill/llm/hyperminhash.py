"""Near-duplicate clustering with HyperMinHash (Yu and Weber, 2017), verifying every match on the full shingle sets.

The top bits of a shingle's hash select a bucket. Each bucket's minimum hash is stored in a 16-bit *register* as its
leading-zero count and the next few bits, like a small floating-point number. The search runs in stages:

1. Texts with identical shingle sets are deduplicated, so a group of exact duplicates may be of any size.
2. Registers are split into LSH bands, and sets that match on a whole band become candidates.
3. Candidates whose collision-corrected Jaccard estimate is near or above the threshold form *neighbourhoods*.
4. Only texts in a neighbourhood are read again. Their full sets are shuffled once, not once per band or pair.

Band and neighbourhood sizes are not capped; `group_links` splits the large ones. Pages that share a template can skew
a band without matching each other. Such a band becomes a neighbourhood as is, and `prefixes` splits it by the
page-specific shingles. With the default settings, the false negative rate is about 1 in 10^8 for a pair exactly at
the threshold, and far lower for more similar pairs.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import named, with_materialized_columns
from waybill.llm.batches import lists, map_texts, sizes_to_offsets, mix64
from waybill.llm.group_links import SkewHandler, connect_unjudged, cluster_within_groups
from waybill.llm.prefixes import divide_by_prefixes
from waybill.llm.rows import broadcast_or_salted_join, document_key
from waybill.llm.tokens import Tokens
from waybill.sources.storage import materialize

SKETCH_SCHEMA = "n_shingles long, digest binary, registers binary"
# Register layout, high to low bits: densified flag (set for empty buckets), leading-zero count, mantissa.
ZERO_COUNT_BITS, MANTISSA_BITS = 5, 10
MAX_LEADING_ZEROS = 2**ZERO_COUNT_BITS - 1
DENSIFIED_FLAG = np.uint16(1 << ZERO_COUNT_BITS + MANTISSA_BITS)
REGISTER_BYTES = 2


@dataclass(frozen=True)
class HyperMinHash:
    """Clusters texts whose shingle sets have a Jaccard similarity of at least `percent` percent.

    The `buckets` are split into bands of `band_registers` registers; a lower threshold needs shorter bands. A
    candidate is verified unless its estimate is more than `margin` below the threshold. `tile_weight` is roughly the
    number of shingles a task compares at once, and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    buckets: int = 256
    band_registers: int = 5
    margin: float = 0.16
    tile_weight: int = 2**19

    def __post_init__(self) -> None:
        require(
            min(self.shingle_words, self.tile_weight) >= 1 and self.margin >= 0,
            "sizes must be positive",
        )
        require(1 <= self.percent <= 100, "the threshold must be from 1 to 100 percent")
        require(
            self.buckets in (64, 128, 256, 512, 1024),
            "buckets must be a power of two from 64 to 1024",
        )
        require(
            1 <= self.band_registers <= self.buckets, "a band must fit the registers"
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the full text's distinct shingle count, 128-bit shingle set `digest` and `registers`.

        A to Z are lowercased and words are split on ASCII whitespace. A text shorter than a shingle yields one
        shingle, and a blank or null text yields none. Shingles are identified by 64-bit hashes.
        """
        return map_texts(
            text,
            partial(_compute_sketches, self.shingle_words, self.buckets),
            SKETCH_SCHEMA,
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the minimum id in the row's connected component, and `kept` marks rows with that id. Blank
        and null texts match nothing. Long texts are not truncated, and the threshold is inclusive. Duplicate rows get
        the same result, but sharing an id does not make rows match. `component_id` is null only if all ids in the
        component are null. Other columns are ignored, and empty input gives empty output.
        """
        texts = docs.select("doc_id", "text", document_key().alias("key"))
        nodes = texts.select(
            "doc_id",
            "key",
            *named(node=F.monotonically_increasing_id(), of=self.sketch("text")),
        )
        sketches = materialize(nodes.select("doc_id", "key", "node", "of.*"))
        aggs = named(node=F.min("node"), least_id=F.min("doc_id"), copies=F.count("*"))
        duplicates = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*aggs)
            .filter("copies > 1")
        )
        with_canonical = broadcast_or_salted_join(
            sketches,
            duplicates.withColumnRenamed("node", "standing"),
            ["digest"],
            "left",
        ).withColumns(
            {
                "standing": F.coalesce("standing", "node"),
                "least_id": F.coalesce("least_id", "doc_id"),
            }
        )
        deduped = with_canonical.filter("node = standing")
        clusters = self._verify(texts, deduped, self._neighbourhoods(deduped))
        member_ids = materialize(
            broadcast_or_salted_join(
                deduped.select("node", "least_id"), clusters, ["node"]
            )
        )
        component_ids = materialize(
            member_ids.groupBy("component").agg(F.min("least_id").alias("component_id"))
        )
        labels = materialize(
            broadcast_or_salted_join(member_ids, component_ids, ["component"]).select(
                F.col("node").alias("standing"), "component_id"
            )
        )
        labelled = broadcast_or_salted_join(
            with_canonical.select("doc_id", "n_shingles", "standing", "least_id"),
            labels,
            ["standing"],
            "left",
        )
        component_id = F.coalesce("component_id", "least_id")
        result_cols = named(
            component_id=component_id, kept=component_id.eqNullSafe(F.col("doc_id"))
        )
        return labelled.select("doc_id", "n_shingles", *result_cols)

    def _neighbourhoods(self, deduped: DataFrame) -> DataFrame:
        """Find connected components of sets that share an LSH band and pass the estimated similarity filter."""
        band_bytes = self.band_registers * REGISTER_BYTES
        starts = F.explode(
            F.lit(
                [
                    band * band_bytes + 1
                    for band in range(self.buckets // self.band_registers)
                ]
            )
        )
        band_hash = F.xxhash64(
            "start", F.substring("registers", F.col("start"), band_bytes)
        ).alias("group")
        banded = deduped.withColumn("start", starts).select(
            band_hash, "node", "n_shingles", "registers"
        )
        fingerprint = named(size=F.count("*"), roll=F.bit_xor(F.xxhash64("node")))
        # Near-duplicates match on many bands, so deduplicate groups that have the same members.
        by_fingerprint = (
            banded.groupBy("group")
            .agg(*fingerprint)
            .filter("size > 1")
            .groupBy("size", "roll")
        )
        groups = materialize(by_fingerprint.agg(F.min("group").alias("group")))
        members = broadcast_or_salted_join(banded, groups, ["group"]).withColumn(
            "weight", F.lit(self.buckets)
        )
        return self._connect(members, Sketches, connect_unjudged)

    def _verify(
        self, texts: DataFrame, deduped: DataFrame, neighbourhoods: DataFrame
    ) -> DataFrame:
        """Find connected components of candidates whose exact Jaccard similarity meets the threshold."""
        candidates = broadcast_or_salted_join(
            deduped.select("node", "key"),
            neighbourhoods.toDF("node", "group"),
            ["node"],
        )
        candidate_texts = (
            broadcast_or_salted_join(texts, materialize(candidates), ["key"])
            .select("group", "node", "text")
            .dropDuplicates(["node"])
        )
        sketch_fn = partial(
            _compute_sketches, self.shingle_words, self.buckets, with_shingles=True
        )
        full_sketch = map_texts(
            "text", sketch_fn, f"{SKETCH_SCHEMA}, shingles array<long>"
        )
        members = with_materialized_columns(candidate_texts, of=full_sketch).select(
            "group", "node", "of.n_shingles", "of.registers", "of.shingles"
        )
        weighted = members.withColumn("weight", F.col("n_shingles") + self.buckets)
        return self._connect(
            weighted, ShingleBitsets, partial(divide_by_prefixes, self.percent)
        )

    def _connect(
        self,
        members: DataFrame,
        matcher_cls: type["Sketches"],
        skew_handler: SkewHandler,
    ) -> DataFrame:
        percent = self.percent
        margin = self.margin
        materialized = materialize(members)
        return cluster_within_groups(
            materialized,
            lambda batch: matcher_cls(batch, percent, margin).linked,
            self.tile_weight,
            skew_handler,
        )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the text index of each hash."""
    tokens = Tokens.of(texts)
    vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        tokens.codes
    ]
    word_counts = np.diff(tokens.offsets) - 1
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    offsets = sizes_to_offsets(counts)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    starts = (
        np.arange(len(text_indices))
        + (tokens.offsets[:-1] - offsets[:-1])[text_indices]
    ).astype(np.int32)
    # A text shorter than a shingle is padded with its end token.
    ends = (tokens.offsets[1:] - 1)[text_indices]
    shingles = np.zeros(len(text_indices), np.uint64)
    for position in range(shingle_words):
        shingles = mix64(shingles + token_hashes[np.minimum(starts + position, ends)])
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = _is_run_start(shingles) | _is_run_start(text_indices)
    return shingles[is_first], text_indices[is_first]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _compute_sketches(
    shingle_words: int, buckets: int, texts: pa.Array, with_shingles: bool = False
) -> pa.Array:
    shingles, text_indices = _shingle_sets(texts, shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    offsets = sizes_to_offsets(sizes)
    registers = _compute_registers(shingles, text_indices, len(texts), buckets)
    fields = {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        ),
        "registers": pa.array([row.tobytes() for row in registers]),
    }
    if with_shingles:
        fields["shingles"] = lists(offsets, shingles.view(np.int64))
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_registers(
    shingles: np.ndarray, text_indices: np.ndarray, texts: int, buckets: int
) -> np.ndarray:
    """Compute each text's registers, densifying empty buckets so that short texts do not all share LSH bands."""
    bucket_bits = buckets.bit_length() - 1
    flat_idx = text_indices.astype(np.int64) * buckets + (
        shingles >> 64 - bucket_bits
    ).view(np.int64)
    is_min = _is_run_start(flat_idx)
    # Treat the rest of the hash as a 53-bit fraction: the exponent gives the leading zeros, the mantissa the next bits.
    mantissa, exponent = np.frexp(
        ((shingles[is_min] << bucket_bits >> 11) | np.uint64(1)) / 2.0**53
    )
    quantized = ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(np.int32)
    sparse = np.full((texts, buckets), DENSIFIED_FLAG, "<u2")
    sparse.reshape(-1)[flat_idx[is_min]] = (
        np.minimum(-exponent, MAX_LEADING_ZEROS) << MANTISSA_BITS | quantized
    )
    registers = sparse.copy()
    is_empty = sparse == DENSIFIED_FLAG
    row_idx, bucket_idx = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for probes in _densification_probes(buckets):
        if not len(row_idx):
            break
        probed_values = sparse[row_idx, probes[bucket_idx]]
        found = probed_values != DENSIFIED_FLAG
        registers[row_idx[found], bucket_idx[found]] = (
            probed_values[found] | DENSIFIED_FLAG
        )
        row_idx = row_idx[~found]
        bucket_idx = bucket_idx[~found]
    return registers


def _densification_probes(buckets: int) -> np.ndarray:
    """Return the bucket to probe, indexed by attempt and empty bucket. Each probes all in its own fixed order."""
    return np.argsort(
        mix64(np.arange(1, buckets**2 + 1, dtype=np.uint64)).reshape(buckets, buckets),
        axis=1,
    ).T


class Sketches:
    """Registers and shingle set sizes for a batch of candidates that are compared with each other."""

    # For a bucket with `load` hashes from two sets, the difference of exponentials is the probability that the minimum
    # lies between `top / 2` and `top`. Registers in that range are `top / 2 ** (MANTISSA_BITS + 1)` wide, and the
    # lookup table holds the expected width for each load.
    _LOADS, _TOPS = np.geomspace(2.0**-10, 2.0**30, 400)[
        :, None
    ], 2.0 ** -np.arange(MAX_LEADING_ZEROS + 1)
    _WIDTHS = (
        (np.exp(-_LOADS * _TOPS / 2) - np.exp(-_LOADS * _TOPS))
        @ _TOPS
        / 2 ** (MANTISSA_BITS + 1)
    )

    def __init__(self, members: pa.Table, percent: int, margin: float):
        self.percent = percent
        self.margin = margin
        self.sizes = members["n_shingles"].to_numpy()
        self.registers = np.frombuffer(
            b"".join(members["registers"].to_pylist()), "<u2"
        ).reshape(len(members), -1)
        self.filled = _pack_bit_rows(self.registers < DENSIFIED_FLAG)

    def estimates(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of non-empty buckets that match, less expected collisions."""
        matches = _count_bits(
            _pack_bit_rows(self.registers[candidates] == self.registers[query])
            & self.filled[query]
        )
        query_size = self.sizes[query]
        candidate_sizes = self.sizes[candidates].astype(float)
        width = np.interp(
            (query_size + candidate_sizes) / self.registers.shape[1],
            self._LOADS[:, 0],
            self._WIDTHS,
        )
        expected_collisions = (
            query_size * candidate_sizes / (query_size + candidate_sizes) * width
        )
        return (matches - expected_collisions) / _count_bits(
            self.filled[candidates] | self.filled[query]
        )

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass both the set size filter and the estimated similarity filter."""
        query_size = self.sizes[query]
        sizes = self.sizes[candidates]
        candidates = candidates[
            100 * np.minimum(query_size, sizes)
            >= self.percent * np.maximum(query_size, sizes)
        ]
        return candidates[
            self.estimates(query, candidates) >= self.percent / 100 - self.margin
        ]


class ShingleBitsets(Sketches):
    """Full shingle sets, encoded as one bitset per member over the shingles that occur in more than one member."""

    def __init__(self, members: pa.Table, percent: int, margin: float):
        super().__init__(members, percent, margin)
        shingle_ids = (
            members["shingles"]
            .combine_chunks()
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        width = np.count_nonzero(is_shared) // 64 + 1
        row = np.repeat(np.arange(len(members)) * width, self.sizes)[shared_mask]
        column = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
        self.bits = np.zeros((len(members), width), np.uint64)
        np.bitwise_or.at(
            self.bits.reshape(-1),
            row + column // 64,
            np.uint64(1) << (column % 64).view(np.uint64),
        )

    def linked(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the sketch filters and whose exact Jaccard similarity meets the threshold."""
        candidates = super().linked(query, candidates)
        overlap = _count_bits(self.bits[candidates] & self.bits[query])
        return candidates[
            100 * overlap
            >= self.percent * (self.sizes[query] + self.sizes[candidates] - overlap)
        ]


def _pack_bit_rows(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)


def _count_bits(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)
