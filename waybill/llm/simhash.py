"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact tiled Hamming distance search.

Fingerprints that differ in few bits have similar popcounts. The same holds for the parts of a fingerprint: the
per-part popcount differences sum to at most the Hamming distance. Distinct fingerprints are therefore bucketed
into *cells* of equal popcounts, each split into *tiles*, and only tiles whose popcounts are within the radius are
compared. Larger corpora use more parts. Each task subdivides its two tiles by finer popcounts to prune more
pairs, then compares the rest with XOR and popcount. No pair within the radius is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import literal, named
from waybill.llm.batches import map_texts
from waybill.llm.rows import (
    broadcast_or_salted_join,
    document_key,
    pack_row,
    unpack_row,
)
from waybill.operators.graphs import connected_components, merge_labels
from waybill.operators.skew import salted_join
from waybill.sources.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 16
# A cell id has one digit per part's popcount. The base is large enough that an offset never carries into a wrong cell.
CELL_BASE = 128
MAX_PARTS = 8
# Limits fan-out: each tile is replicated once per neighbouring cell offset.
MAX_NEIGHBOR_OFFSETS = 2_000
EXTRA_PARTS_IN_TASK = 3
# Sized so that a batch of comparisons fits in the CPU cache.
PAIR_BATCH_SIZE = 2**16
SHINGLE_BATCH_SIZE = 2**15
LINKS_AT_ONCE = 2**20


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector that links texts whose shingle fingerprints differ in at most `radius` bits.

    `tile_rows` is the target tile size; it affects how work is partitioned but never the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 2**15

    def __post_init__(self) -> None:
        require(
            self.shingle_words >= 1 and self.tile_rows >= 1, "sizes must be positive"
        )
        require(
            0 <= self.radius <= MAX_RADIUS, f"the radius must be from 0 to {MAX_RADIUS}"
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's fingerprint as a long: the bitwise majority of all its shingle hashes, with ties as 0.

        ASCII letters are lower-cased and repeated shingles count each time. A text shorter than a shingle is
        treated as one shingle. Null texts and texts without words have fingerprint 0.
        """
        return map_texts(
            text, partial(_compute_fingerprints, self.shingle_words), "long"
        )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

        Texts without words are linked like any others. Fingerprints are deduplicated before comparison, so groups
        can be any size. Duplicate rows get the same result, `component_id` is null only if every id in the
        component is null, and other columns are ignored. Empty input gives an empty result.
        """
        return self._members(docs).select("doc_id", "fingerprint", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component: the one with the smallest id (nulls last), even if it is duplicated."""
        key_counts = (
            self._members(docs).groupBy("key", "first").agg(F.count("*").alias("rows"))
        )
        is_canonical = F.col("key") == F.col("first")
        duplicate_keys = materialize(
            key_counts.filter(~is_canonical | (F.col("rows") > 1)).select(
                "key", is_canonical.alias("stays")
            )
        )
        flagged = broadcast_or_salted_join(
            pack_row(docs, key=document_key()), duplicate_keys, ["key"], "left"
        )
        deduplicated = flagged.filter(F.col("stays").isNull())
        if not duplicate_keys.filter("stays").isEmpty():
            deduplicated = deduplicated.unionByName(
                flagged.filter("stays").dropDuplicates(["key"])
            )
        return unpack_row(deduplicated)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) that give the same connected components as all pairs within the radius.

        Expects materialized, distinct `fingerprint` values. Each tile pair emits at most one edge per fingerprint,
        regardless of cluster density.
        """
        parts = self._parts(fingerprints.count())
        popcounts = (
            F.bit_count(F.col("fingerprint").bitwiseAND(int(mask)))
            for mask in _build_bit_masks(parts).view(np.int64)
        )
        cell = sum(
            count.cast("long") * CELL_BASE**i for i, count in enumerate(popcounts)
        )
        bucketed = fingerprints.select("fingerprint", cell.alias("cell"))
        cells = materialize(
            bucketed.groupBy("cell").agg(
                F.ceil(F.count("*") / self.tile_rows).alias("tiles")
            )
        )
        tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
        grouped = broadcast_or_salted_join(bucketed, cells, ["cell"]).groupBy(
            "cell", tile
        )
        tiles = materialize(grouped.agg(F.collect_list("fingerprint").alias("values")))

        # Pair each tile with tiles in the same or higher cells within the radius, so each pair is compared once.
        cell_offset = F.explode(
            literal(
                [
                    offset
                    for offset in _neighbor_cell_offsets(parts, self.radius)
                    if offset >= 0
                ],
                "array<long>",
            )
        )
        candidates = tiles.select(
            F.col("cell").alias("home"),
            F.col("tile").alias("home_tile"),
            cell_offset.alias("step"),
        )
        candidates = broadcast_or_salted_join(
            candidates.withColumn("cell", F.col("home") + F.col("step")),
            cells,
            ["cell"],
        )
        first_tile = F.when(F.col("step") == 0, F.col("home_tile")).otherwise(0)
        candidates = candidates.withColumn(
            "tile", F.explode(F.sequence(first_tile, F.col("tiles") - 1))
        )
        tile_pairs = candidates.join(
            tiles.toDF("home", "home_tile", "visitors"), ["home", "home_tile"]
        ).join(tiles, ["cell", "tile"])
        compare_tiles = partial(
            _link_tiles, self.radius, _build_bit_masks(parts + EXTRA_PARTS_IN_TASK)
        )
        return tile_pairs.select("visitors", "values").mapInArrow(
            compare_tiles, "a long, b long"
        )

    def _parts(self, num_fingerprints: int) -> int:
        """Return the largest allowed number of parts that keeps a typical tile at least a quarter full."""

        def is_efficient(parts: int) -> bool:
            collision_probs = [
                math.comb(2 * width, width) / 4**width
                for width in np.bitwise_count(_build_bit_masks(parts)).tolist()
            ]
            is_full_enough = (
                4 * num_fingerprints * math.prod(collision_probs) >= self.tile_rows
            )
            return (
                is_full_enough
                and len(_neighbor_cell_offsets(parts, self.radius))
                <= 2 * MAX_NEIGHBOR_OFFSETS
            )

        parts = 1
        while parts < MAX_PARTS and is_efficient(parts + 1):
            parts += 1
        return parts

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, key and fingerprint, with its component's smallest id and smallest key (`first`)."""
        members = materialize(
            docs.select(
                "doc_id",
                *named(key=document_key(), fingerprint=self.fingerprint("text")),
            )
        )
        min_aggs = named(component_id=F.min("doc_id"), first=F.min("key"))
        fingerprints = materialize(members.groupBy("fingerprint").agg(*min_aggs))
        edges = self.links(fingerprints).select(
            F.col("a").cast("string"), F.col("b").cast("string")
        )
        labels = connected_components(edges).select(
            F.col("node").cast("long").alias("fingerprint"), "component"
        )
        component = F.coalesce(F.col("component").cast("long"), "fingerprint")
        labelled = materialize(
            fingerprints.join(labels, "fingerprint", "left").withColumn(
                "component", component
            )
        )
        canonical_ids = labelled.groupBy("component").agg(
            *named(component_id=F.min("component_id"), first=F.min("first"))
        )
        component_lookup = salted_join(
            labelled.select("fingerprint", "component"),
            canonical_ids,
            ["component"],
            "inner",
        )
        return salted_join(
            members, component_lookup.drop("component"), ["fingerprint"], "inner"
        )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognise ASCII letters and whitespace.
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        votes = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _build_bit_masks(parts: int) -> np.ndarray:
    """Build one bit mask per part by repeatedly halving the widest part, so finer splits nest in coarser ones."""
    ranges = [(0, FINGERPRINT_BITS)]
    while len(ranges) < parts:
        start, width = ranges.pop(0)
        ranges += [(start, width // 2), (start + width // 2, width // 2)]
    return np.array([(2**width - 1) << start for start, width in ranges], np.uint64)


def _neighbor_cell_offsets(parts: int, radius: int) -> list[int]:
    """Return the id offsets between cells whose popcounts are within an L1 distance of `radius`."""
    if parts == 0:
        return [0]
    deltas = range(-radius, radius + 1)
    return [
        delta + CELL_BASE * rest
        for delta in deltas
        for rest in _neighbor_cell_offsets(parts - 1, radius - abs(delta))
    ]


def _link_tiles(
    radius: int, masks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile_pair in zip(*batch.columns, strict=True):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            values = np.concatenate([left, right]).view(np.int64)
            labels = np.arange(len(values))
            edge_buffer = [np.empty((2, 0), np.int64)]
            num_buffered = 0
            for left_indices, right_indices in _find_pairs_within_radius(
                left, right, radius, masks
            ):
                edge_buffer.append(np.stack([left_indices, len(left) + right_indices]))
                num_buffered += len(left_indices)
                if num_buffered >= LINKS_AT_ONCE:
                    labels = merge_labels(labels, *np.hstack(edge_buffer))
                    edge_buffer = edge_buffer[:1]
                    num_buffered = 0
            roots = values[merge_labels(labels, *np.hstack(edge_buffer))]
            yield pa.record_batch(
                {"a": values[values != roots], "b": roots[values != roots]}
            )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of all pairs within the Hamming radius, in bounded batches."""
    left_order, left_counts, left_sizes = _group_by_bit_counts(left, masks)
    right_order, right_counts, right_sizes = _group_by_bit_counts(right, masks)
    for counts, left_indices in zip(
        left_counts.T, np.split(left_order, np.cumsum(left_sizes)[:-1]), strict=True
    ):
        is_candidate = np.abs(right_counts - counts[:, None]).sum(axis=0) <= radius
        right_indices = right_order[np.repeat(is_candidate, right_sizes)]
        candidates = right[right_indices]
        batch_size = 1 + PAIR_BATCH_SIZE // (1 + len(right_indices))
        for start in range(0, len(left_indices), batch_size):
            batch = left_indices[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(left[batch, None] ^ candidates) <= radius
            )
            if len(matches):
                yield batch[matches // len(right_indices)], right_indices[
                    matches % len(right_indices)
                ]


def _group_by_bit_counts(
    values: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group values by per-part popcounts, returning the sort order and each group's popcounts and size."""
    counts = np.bitwise_count(values & masks[:, None]).astype(np.int8)
    order = np.lexsort(counts)
    starts = np.flatnonzero(np.diff(counts[:, order], prepend=-1).any(axis=0))
    return order, counts[:, order[starts]], np.diff(starts, append=len(values))
