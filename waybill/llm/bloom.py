"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built with Spark in size-bounded shards.

Each count is quantised to its number of binary digits, and the key is inserted once per digit. A lookup probes
successive digits until one is absent. A quantised count can therefore be overestimated, with geometrically
decreasing probability, but never underestimated. Each probe tests four bits of one word, and a key's probes read
consecutive words, so most lookups need a single memory access (Putze, Sanders and Singler, 2007).
"""

import math
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import lists, sizes_to_offsets, mix64
from waybill.sources.storage import (
    materialize,
    new_scratch_path,
    qualify_path,
    write_chunks,
)

SHARDED_KEYS_SCHEMA = "shard int, keys array<int>"
PARTIAL_COUNTS_SCHEMA = f"{SHARDED_KEYS_SCHEMA}, counts array<int>"
LOW_32_MASK = np.uint64(2**32 - 1)
MAX_DIGITS = 62
PROBE_BITS, WORD_BITS = 4, 64
# Sized so that a batch's intermediate arrays fit in the CPU cache.
KEY_BATCH_SIZE = 12_000
# Lookup table from 12 hash bits, read as two bit positions, to a word with those bits set.
TWO_BIT_MASKS = np.array(
    [1 << pair % WORD_BITS | 1 << pair // WORD_BITS for pair in range(WORD_BITS**2)],
    np.uint64,
)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards by their high 32 bits. Only the low 32 bits are used within a shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def group_by_shard(
    keys: np.ndarray, num_shards: int, **value_arrays: np.ndarray
) -> dict[str, pa.Array]:
    """Group sorted keys and their associated values into Arrow columns with one row per shard."""
    shard_ids = get_shard_ids(keys, num_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    arrays = {"keys": keys, **value_arrays}
    columns = {
        name: lists(np.append(starts, len(keys)), values.astype(np.int32))
        for name, values in arrays.items()
    }
    return {"shard": pa.array(shard_ids[starts], pa.int32()), **columns}


def _low_32_bits(keys: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(keys).to_numpy().view(np.uint32).astype(np.uint64)


def _first_word_index(low_bits: np.ndarray, num_words: np.ndarray) -> np.ndarray:
    """Return the word index of each key's first probe. Subsequent probes read consecutive words."""
    return ((mix64(low_bits) >> 32) * num_words >> 32).view(np.int64)


def _probe_masks(low_bits: np.ndarray, num_probes: int) -> list[np.ndarray]:
    """Return each key's bitmask for each probe. All digits use the same masks but read different words."""
    hashes = (
        mix64(low_bits | np.uint64(probe + 1 << 32)).view(np.int64)
        for probe in range(num_probes)
    )
    return [
        TWO_BIT_MASKS.take(hashed & 2**12 - 1)
        | TWO_BIT_MASKS.take(hashed >> 12 & 2**12 - 1)
        for hashed in hashes
    ]


class CountEncoding(NamedTuple):
    """The number of probes per digit and low-order digits to skip. A probe's false positive rate is about 1/12."""

    probes: int
    skipped_digits: int = 0

    @property
    def margin(self) -> int:
        """The number of padding words at the end of a shard, which keep every key's probes in bounds."""
        return MAX_DIGITS * self.probes


class ShardBitsets(NamedTuple):
    """Shard bitsets available to a task: their concatenated words, plus each shard's offset and size in words."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    coding: CountEncoding

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of its quantisation bucket."""
        return np.concatenate(
            [
                self._counts(batch)
                for batch in np.array_split(keys, len(keys) // KEY_BATCH_SIZE + 1)
            ]
        )

    def _counts(self, keys: np.ndarray) -> np.ndarray:
        shard_ids, (num_probes, skipped_digits) = (
            get_shard_ids(keys, len(self.starts)),
            self.coding,
        )
        estimates, active = np.zeros(len(keys)), np.flatnonzero(self.sizes[shard_ids])
        shard_ids = shard_ids.take(active)
        low_bits = keys.take(active) & LOW_32_MASK
        first_word = self.starts.take(shard_ids) + _first_word_index(
            low_bits, self.sizes.take(shard_ids) - self.coding.margin
        )
        masks = _probe_masks(low_bits, num_probes)
        for digit in range(MAX_DIGITS):
            hits = (
                self.words[offset:].take(first_word) & mask == mask
                for offset, mask in enumerate(masks, digit * num_probes)
            )
            if not len(matched := np.flatnonzero(reduce(np.logical_and, hits))):
                break
            if len(matched) < len(active):
                active, first_word, *masks = (
                    values.take(matched) for values in (active, first_word, *masks)
                )
            estimates[active] = (3 * 2 ** (digit + skipped_digits) - 1) / 2
        return estimates


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as a table of `bits` per `shard`, with each shard sized for its contents."""

    table: DataFrame
    shards: int
    coding: CountEncoding
    size_bytes: int
    occurrences: int

    @classmethod
    def build(
        cls, partial_counts_df: DataFrame, num_shards: int, encoding: CountEncoding
    ) -> "BloomFilter":
        """Build the filter by summing the per-task partial counts produced with `group_by_shard`."""
        shards_df = partial_counts_df.groupBy("shard").applyInArrow(
            lambda counts: _build_shard_filter(counts, encoding),
            "shard int, bits binary, size_bytes long, occurrences long",
        )
        table = materialize(shards_df)
        size_bytes, occurrences = table.agg(
            F.sum("size_bytes"), F.sum("occurrences")
        ).first()
        return cls(table, num_shards, encoding, size_bytes or 0, occurrences or 0)

    def broadcast(self, max_broadcast_bytes: int) -> Callable[[], ShardBitsets]:
        """Distribute the whole filter to every worker and return a function that loads it. Check `size_bytes` first.

        A small filter is broadcast, so each worker holds a copy. A larger one is distributed as a memory-mapped
        file shared by all workers on a machine.
        """
        spark = self.table.sparkSession
        encoding = self.coding
        starts = np.zeros(self.shards, np.int64)
        sizes = np.zeros(self.shards, np.uint64)

        def iter_shard_bits() -> Iterator[bytes]:
            offset = 0
            for shard, bits in self.table.select("shard", "bits").toLocalIterator():
                starts[shard], sizes[shard], offset = (
                    offset,
                    len(bits) // 8,
                    offset + len(bits) // 8,
                )
                yield bits

        if self.size_bytes <= max_broadcast_bytes:
            broadcast_bits = spark.sparkContext.broadcast(b"".join(iter_shard_bits()))
            return lambda: ShardBitsets(
                np.frombuffer(broadcast_bits.value, "<u8"), starts, sizes, encoding
            )
        uri = qualify_path(spark, new_scratch_path(spark, "bloom"))
        write_chunks(spark, uri, iter_shard_bits())
        if not (is_mounted := uri.startswith("file:")):
            spark.sparkContext.addFile(uri)
        task_cache: list[ShardBitsets] = []

        def load_memory_mapped() -> ShardBitsets:
            if not task_cache:
                path = (
                    uri.removeprefix("file:")
                    if is_mounted
                    else SparkFiles.get(posixpath.basename(uri))
                )
                task_cache.append(
                    ShardBitsets(
                        np.asarray(np.memmap(path, "<u8", "r")), starts, sizes, encoding
                    )
                )
            return task_cache[0]

        return load_memory_mapped

    def answer(self, requests_df: DataFrame, lanes: int) -> DataFrame:
        """Look up `counts` for rows of `chunk`, `shard` and `keys` by cogrouping instead of broadcasting the filter.

        Each shard is replicated `lanes` times, and its requests are salted across the replicas.
        """
        encoding = self.coding

        def probe_shard(requests: pa.Table, shard_table: pa.Table) -> pa.Table:
            words = np.frombuffer(b"".join(shard_table["bits"].to_pylist()), "<u8")
            shard = ShardBitsets(
                words,
                np.zeros(1, np.int64),
                np.array([len(words)], np.uint64),
                encoding,
            )
            offsets = sizes_to_offsets(
                pc.list_value_length(requests["keys"]).to_numpy()
            )
            counts = lists(offsets, shard.counts(_low_32_bits(requests["keys"])))
            return requests.select(["chunk", "shard"]).append_column("counts", counts)

        grouped_requests = requests_df.withColumn(
            "lane", F.col("chunk") % lanes
        ).groupBy("shard", "lane")
        replicas_df = self.table.select(
            "shard",
            "bits",
            F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        )
        cogrouped = grouped_requests.cogroup(replicas_df.groupBy("shard", "lane"))
        return cogrouped.applyInArrow(
            probe_shard, "chunk int, shard int, counts array<double>"
        )


def _build_shard_filter(partial_counts: pa.Table, encoding: CountEncoding) -> pa.Table:
    # Pack the key into the high 32 bits and the count into the low 32 bits, so one sort groups counts by key.
    packed = _low_32_bits(partial_counts["keys"]) << 32
    num_probes = encoding.probes
    packed |= _low_32_bits(partial_counts["counts"])
    packed.sort()
    keys = packed >> 32
    counts = (packed & LOW_32_MASK).view(np.int64)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys_per_digit = list(
        _keys_by_digit(
            keys[starts], np.add.reduceat(counts, starts) >> encoding.skipped_digits
        )
    )
    num_words = math.ceil(
        sum(map(len, keys_per_digit))
        * num_probes
        * PROBE_BITS
        / math.log(2)
        / WORD_BITS
    )
    words = np.zeros(num_words + encoding.margin, "<u8")
    for digit, digit_keys in enumerate(keys_per_digit):
        for batch in np.array_split(digit_keys, len(digit_keys) // KEY_BATCH_SIZE + 1):
            first_word = _first_word_index(batch, np.uint64(num_words))
            for offset, mask in enumerate(
                _probe_masks(batch, num_probes), digit * num_probes
            ):
                _set_bits(words[offset:], first_word, mask)
    stats = {"size_bytes": [words.nbytes], "occurrences": [counts.sum()]}
    return pa.table(
        {"shard": partial_counts["shard"][:1], "bits": [words.tobytes()], **stats}
    )


def _set_bits(words: np.ndarray, indices: np.ndarray, masks: np.ndarray) -> None:
    """OR the masks into `words` at the given indices, in place.

    Indexed assignment is several times faster than `np.bitwise_or.at`, so the latter only reapplies the few
    updates lost to duplicate indices.
    """
    words[indices] |= masks
    lost_updates = np.flatnonzero(words.take(indices) & masks != masks)
    np.bitwise_or.at(words, indices[lost_updates], masks[lost_updates])


def _keys_by_digit(keys: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    while (remaining := counts > 0).any():
        keys = keys[remaining]
        counts = counts[remaining] >> 1
        yield keys
