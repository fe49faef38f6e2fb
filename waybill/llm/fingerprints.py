"""Compute document fingerprints with one-permutation MinHash, using only Spark expressions and no shuffle.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence (optimal densification;
Shrivastava, 2017). Only a few low-order bits of each bin are stored (b-bit MinHash), and the similarity estimate
corrects for random collisions (Li and König, 2010).
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import let, literal
from waybill.llm.rows import words

LONG_BITS = 64
# Number of sequential probes tried first for an empty bin, provided more than this many bins are non-empty.
QUICK_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration. Fingerprints are only comparable if they use the same configuration.

    The standard error of an estimate is at most about `0.5 / sqrt(bins)`; a fingerprint takes `bins * bits` bits.
    """

    shingle_words: int = 5
    bins: int = 128
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        require(self.shingle_words >= 1, "a shingle needs a word at least")
        require(
            self.bins >= 2 and self.bins.bit_count() == 1, "bins must be a power of two"
        )
        require(self.bits in (1, 2, 4, 8, 16), "bits must be 1, 2, 4, 8 or 16")
        require(self.bins * self.bits >= LONG_BITS, "a fingerprint must fill 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the bit-packed fingerprint of a whole text as an array of longs.

        The result depends only on the set of shingles: it is case-sensitive but ignores whitespace type and duplicate
        shingles. A text shorter than a shingle counts as one shingle. Null, empty and blank texts share a dedicated
        fingerprint. Runs in O(n log n) time for n words, independently of other columns and rows.
        """
        hashes = let(
            F.transform(words(text), lambda word: F.xxhash64(word)),
            self._shingle_hashes,
        )
        return let(let(self._least_per_bin(hashes), self._densify), self._pack)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null."""
        mismatch_counts = F.zip_with(
            left, right, lambda x, y: self._filled_fields(x.bitwiseXOR(y))
        )
        match_rate = (
            1
            - F.aggregate(mismatch_counts, F.lit(0), lambda acc, count: acc + count)
            / self.bins
        )
        collision_prob = 2.0**-self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate),
        )

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        """Compute one odd hash per shingle. Out-of-bounds words are null, which `xxhash64` skips."""

        def hash_shingle(start: Column) -> Column:
            shingle = (
                F.get(word_hashes, start + offset)
                for offset in range(self.shingle_words)
            )
            return F.xxhash64(F.lit(self.seed), *shingle).bitwiseOR(1)

        last_start = F.greatest(F.size(word_hashes) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _least_per_bin(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Hashes are odd and bin boundaries are even. Sorted together, each minimum directly follows its bin's boundary.
        """
        boundaries = literal(
            list(range(-(2**63), 2**63, 2**64 // self.bins)), "array<long>"
        )

        def is_boundary(value: Column) -> Column:
            return value.bitwiseAND(1) == 0

        def select_after_boundaries(values: Column) -> Column:
            return F.filter(
                values, lambda _, index: is_boundary(F.get(values, index - 1))
            )

        sorted_with_sentinel = F.array_append(
            F.sort_array(F.concat(boundaries, hashes)), F.lit(0).cast("long")
        )
        return F.transform(
            let(sorted_with_sentinel, select_after_boundaries),
            lambda value: F.when(~is_boundary(value), value),
        )

    def probe_sequence(self, bin_index: int) -> tuple[int, int]:
        """Return a bin's hash-derived probe start and stride. The stride is odd, so `bins` probes visit every bin."""
        digest = hashlib.sha256(f"{self.seed}:{bin_index}".encode()).digest()
        return (
            int.from_bytes(digest[:8]) % self.bins,
            int.from_bytes(digest[8:16]) % self.bins | 1,
        )

    def _densify(self, min_hashes: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Spark cannot exit a loop early, so long searches invert the sequence to compute the attempt at which each
        non-empty bin would be reached. This is cheap when few bins are non-empty.
        """
        bin_mask = self.bins - 1
        probe_params = map(self.probe_sequence, range(self.bins))
        sequences = literal(
            [
                {
                    "start": start,
                    "stride": stride,
                    "inverse": pow(stride, -1, self.bins),
                }
                for start, stride in probe_params
            ],
            "array<struct<start: long, stride: long, inverse: long>>",
        )

        def find_fill_value(filled_bins: Column, sequence: Column) -> Column:
            def probe(attempt: Column | int) -> Column:
                return F.get(
                    min_hashes,
                    (sequence["start"] + sequence["stride"] * attempt)
                    .bitwiseAND(bin_mask)
                    .cast("int"),
                )

            attempts = F.transform(
                filled_bins,
                lambda bin_index: (
                    (bin_index - sequence["start"]) * sequence["inverse"]
                ).bitwiseAND(bin_mask),
            )
            fast_path = F.when(
                F.size(filled_bins) > QUICK_PROBES,
                F.coalesce(*map(probe, range(QUICK_PROBES))),
            )
            return F.coalesce(fast_path, probe(F.array_min(attempts)))

        def fill_empty_bins(filled_bins: Column) -> Column:
            return F.zip_with(
                min_hashes,
                sequences,
                lambda value, sequence: F.coalesce(
                    value, find_fill_value(filled_bins, sequence)
                ),
            )

        filled_indices = F.filter(
            literal(list(range(self.bins)), "array<int>"),
            lambda bin_index: min_hashes[bin_index].isNotNull(),
        )
        # Rehash with the bin index so that bins filled with the same value do not have correlated collisions.
        return F.transform(
            let(filled_indices, fill_empty_bins),
            lambda value, bin_index: F.xxhash64(value, bin_index),
        )

    def _pack(self, values: Column) -> Column:
        fields_per_long = LONG_BITS // self.bits

        def append_field(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(fields_per_long))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(values, start, fields_per_long), zero, append_field
            ),
        )

    def _filled_fields(self, packed: Column) -> Column:
        """Count the non-zero bit fields in a packed long."""
        for exponent in range(self.bits.bit_length() - 1):
            packed = packed.bitwiseOR(F.shiftrightunsigned(packed, 2**exponent))
        low_bit_mask = (
            -1 if self.bits == 1 else (2**LONG_BITS - 1) // (2**self.bits - 1)
        )
        return F.bit_count(packed.bitwiseAND(low_bit_mask))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with 16 digits per long."""
    return F.array_join(
        F.transform(fingerprint, lambda packed: F.format_string("%016x", packed)), ""
    )
