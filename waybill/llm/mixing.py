"""Weighted source mixing with a multivariate hypergeometric splitting tree, using only DataFrame operations.

1. Each source gets a target word count based on its weight and capped by the epoch limit.
2. A hash of the id gives each document a *position* in its source. A source contributes full epochs, then the
   documents below a cutoff position. That stream is split into equal ranges called *blocks*.
3. A binary tree splits these exact block quotas across the shards. Each node samples its left child's blocks without
   replacement, so every shard resembles a slice of a global shuffle and every quota is met exactly.
4. Each shard takes its own range of each source's permuted blocks and shuffles its documents locally.

Planning reads only ids, sources and sizes. The documents themselves are shuffled once, directly to their shards;
only those with duplicate ids are numbered first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.errors import require
from waybill.functions.columns import let, named, record
from waybill.llm.rows import broadcast_or_salted_join, pack_row, unpack_row, words
from waybill.operators.skew import before, with_window_aggregates, row_hash
from waybill.sources.storage import materialize

# The root node holds one quota per source. Exceeding this limit raises an error rather than dropping sources.
MAX_SOURCES = 100_000
# Small enough that positions are exactly representable as doubles.
POSITION_BITS = 52
# The cutoff search refines its range with 4,096-bin histograms, then finishes on individual positions.
HISTOGRAM_SHIFTS = (40, 28, 0)
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
PERMUTATION_PRIME = 2_654_435_761
# A count more than TAIL_CUTOFF * sqrt(trials) from its mean has probability below 1e-30 (Hoeffding's inequality).
TAIL_CUTOFF = 6
LEVELS_PER_TASK, MAX_TREE_TASKS = 8, 4096
POSITION_KEY = ("key", "position")


@dataclass(frozen=True)
class MixPlan:
    """Mixing settings: target `share` times the corpus word count, using each document at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 1
    shard_words: int = 2**23
    blocks_per_shard: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        require(self.share >= 0, "the share must not be negative")
        require(
            min(self.max_epochs, self.shard_words, self.blocks_per_shard) >= 1,
            "counts must be positive",
        )


class MixResult(NamedTuple):
    """The mixed `rows` with their `epoch` and `shard`, and the `sources` with their `source_size` and `target`."""

    rows: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for a null text."""
    return F.size(words(text)).cast("long")


def source_key() -> Column:
    """Hash `source` into a fixed-width, null-safe join key."""
    return F.xxhash64("source")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return _collect_sources(docs).withColumn(
        "weight", F.lit(list(map(float, weights)))[source_idx % len(weights)]
    )


def _collect_sources(docs: DataFrame, *aggs: Column) -> DataFrame:
    sources = materialize(
        docs.groupBy("source").agg(*aggs) if aggs else docs.select("source").distinct()
    )
    require(
        sources.count() <= MAX_SOURCES, f"a mix can have at most {MAX_SOURCES} sources"
    )
    return sources


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    plan: MixPlan = MixPlan(),
    size: Column | None = None,
) -> MixResult:
    """Mix documents by the `weight` of their `source`. Each output shard is one partition, in its final order.

    `size` is the document size and defaults to the word count of `text`; null is treated as 0. Documents are never
    split, so a source can miss its target by up to half a document. The result is deterministic for the same rows
    and seed, regardless of input partitioning.

    A null source is treated like any other. Sources with no words or no positive, finite weight contribute no rows.
    If a source has several valid weights, the highest is used. Rows with duplicate or null ids and exact duplicates
    each count as a separate document. All columns are preserved, except that existing `epoch` and `shard` columns
    are replaced. Empty input gives an empty mix.
    """
    size = F.coalesce(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    packed, doc_sizes = _assign_positions(docs, size, plan.seed)
    sources = materialize(
        _compute_targets(
            _collect_sources(doc_sizes, F.sum("size").alias("source_size")),
            weights,
            plan,
        )
    )

    total = sources.agg(F.sum(F.ceil("target"))).first()[0] or 1
    shards = math.ceil(total / plan.shard_words)
    blocks = F.greatest(
        F.round(F.col("target") / total * shards * plan.blocks_per_shard), F.lit(1)
    ).cast("long")
    cutoffs = _compute_cutoffs(
        doc_sizes,
        sources.filter("target > 0").withColumn("blocks", blocks).drop("source"),
    )
    block_shards = materialize(
        assign_blocks_to_shards(cutoffs.select("key", "blocks"), shards, plan.seed)
    )

    rows = broadcast_or_salted_join(
        packed.select("row", *POSITION_KEY), cutoffs, ["key"]
    )
    copies = F.col("epochs") + (F.col("position") < F.col("cutoff")).cast("int")
    rows = rows.withColumn(
        "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    )
    progress = _fractional_epochs("epoch", "position") / _fractional_epochs(
        "epochs", "cutoff"
    )
    block = F.least(F.floor(progress * F.col("blocks")), F.col("blocks") - 1)
    sort_key = F.xxhash64("key", "position", "epoch")
    rows = broadcast_or_salted_join(
        rows.select("row", "epoch", "key", *named(block=block, order=sort_key)),
        block_shards,
        ["key", "block"],
    )
    shuffled = rows.repartitionById(shards, "shard").sortWithinPartitions("order")
    return MixResult(unpack_row(shuffled, "epoch", "shard"), sources.drop("key"))


def _assign_positions(
    docs: DataFrame, size: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` with its `source`, `size`, `key` and unique `position`, plus a materialized copy without `row`.

    Rows with colliding positions are numbered in content order and rehashed with that number. This spreads a hot id
    across all shards and lets a cutoff fall between its rows.
    """

    def hash_position(*cols: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*cols, F.lit(seed)), 64 - POSITION_BITS)

    packed = pack_row(
        docs,
        source=F.col("source"),
        size=size,
        key=source_key(),
        position=hash_position("doc_id"),
    )
    doc_sizes = materialize(packed.drop("row"))
    duplicate_keys = materialize(
        doc_sizes.groupBy(*POSITION_KEY).count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return packed, doc_sizes
    tiebreakers = {
        "content": row_hash(packed),
        "serial": F.monotonically_increasing_id(),
    }
    colliding = materialize(
        broadcast_or_salted_join(
            packed, duplicate_keys, POSITION_KEY, "semi"
        ).withColumns(tiebreakers)
    )
    numbered = with_window_aggregates(
        colliding, POSITION_KEY, ["size", *tiebreakers], number=before(F.sum, F.lit(1))
    )
    rehashed = materialize(
        numbered.withColumn("position", hash_position("position", "number")).select(
            *packed.columns
        )
    )
    packed, doc_sizes = (
        broadcast_or_salted_join(df, duplicate_keys, POSITION_KEY, "anti")
        for df in (packed, doc_sizes)
    )
    return packed.unionByName(rehashed), materialize(
        doc_sizes.unionByName(rehashed.drop("row"))
    )


def _fractional_epochs(epoch_col: str, position_col: str) -> Column:
    return F.col(epoch_col) + F.col(position_col) / 2.0**POSITION_BITS


def _compute_targets(
    sources: DataFrame, weights: DataFrame, plan: MixPlan
) -> DataFrame:
    """Allocate target word counts by weight, redistributing any excess over a source's limit (water-filling).

    Sources saturate in order of limit / weight. For each source, saturating all preceding ones gives a level of
    words per unit weight for the rest. The highest of these levels determines the final allocation.
    """
    weight = F.col("weight").cast("double")
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    valid_weights = weights.filter((weight > 0) & (weight < math.inf))
    max_weights = valid_weights.groupBy(source_key().alias("key")).agg(
        F.max(weight).alias("weight")
    )
    limit = F.when(
        weight.isNotNull(), F.col("source_size") * plan.max_epochs
    ).otherwise(0)
    window = Window.orderBy(limit / weight, "key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = (
        F.sum(limit).over(window.rowsBetween(Window.unboundedPreceding, 0)) - limit
    )
    remaining_weight = F.sum(weight).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = (
        F.sum("source_size").over(full_window) * float(plan.share) - allocated
    ) / remaining_weight
    levels = (
        sources.withColumn("key", source_key())
        .join(max_weights, "key", "left")
        .withColumn("level", level)
    )
    target = F.least(limit.cast("double"), F.max("level").over(full_window) * weight)
    return levels.select("source", "key", "source_size", target.alias("target"))


def _compute_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's full `epochs` and the `cutoff` position in the last epoch that best meets its target.

    Each pass builds a histogram of total size over a position range, then descends into the bin where the cumulative
    size reaches the remaining target. This avoids sorting or collecting a source, however large.
    """
    epochs = F.floor(F.col("target") / F.col("source_size"))
    remainder = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    initial_cols = named(
        epochs=epochs.cast("int"), missing=remainder, cell=F.lit(0).cast("long")
    )
    state = sources.select("key", "blocks", *initial_cols)
    for outer_shift, inner_shift in zip(
        (POSITION_BITS, *HISTOGRAM_SHIFTS), HISTOGRAM_SHIFTS
    ):
        # Safe to broadcast: there is one row per source, and the source count has been validated.
        ranges = F.broadcast(state.drop("size"))
        in_range = doc_sizes.withColumn(
            "cell", F.shiftright("position", outer_shift)
        ).join(ranges, ["key", "cell"])
        bin_id = F.shiftright("position", inner_shift).alias("cell")
        bins = in_range.groupBy("key", "blocks", "epochs", "missing", bin_id).agg(
            F.sum("size").alias("size")
        )
        offset = F.sum("size").over(Window.partitionBy("key").orderBy("cell")) - F.col(
            "size"
        )
        candidates = bins.withColumn("missing", F.col("missing") - offset).filter(
            F.col("missing") <= F.col("size")
        )
        first_bin = F.min(F.struct("cell", "missing", "size")).alias("first")
        state = (
            candidates.groupBy("key", "blocks", "epochs")
            .agg(first_bin)
            .select("key", "blocks", "epochs", "first.*")
        )
    cutoff = F.col("cell") + (2 * F.col("missing") > F.col("size")).cast("long")
    return materialize(state.select("key", "blocks", "epochs", cutoff.alias("cutoff")))


def assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign a `shard` to every `block` of every `key`, given the number of `blocks` per key.

    Each tree node holds a range of shards and a range of slots per key. Its children partition both, so the leaf
    ranges are disjoint and cover every slot. A per-key permutation then maps slots to blocks.
    """
    quota = record(
        key="key", blocks="blocks", first=F.lit(0).cast("long"), count="blocks"
    )
    root_cols = named(shard=F.lit(0), shards=F.lit(shards))
    nodes = quotas.agg(F.sort_array(F.collect_list(quota)).alias("quotas")).select(
        *root_cols, "quotas"
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(_split_node(seed)))
        nodes = (
            nodes
            if level % LEVELS_PER_TASK
            else nodes.repartition(min(2**level, MAX_TREE_TASKS), "shard")
        )
    leaves = nodes.select("shard", F.inline("quotas"))
    slots = leaves.withColumn(
        "slot", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
    )
    shift = F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks"))
    return slots.select(
        "key",
        ((F.col("slot") * PERMUTATION_PRIME + shift) % F.col("blocks")).alias("block"),
        "shard",
    )


def _split_node(seed: int) -> Column:
    """Split a node into its non-empty children. A single-shard node has an empty left child, so it is unchanged."""
    shard = F.col("shard")
    shards = F.col("shards")
    quotas = F.col("quotas")
    left_shards = F.shiftright(shards, 1)

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            population = acc["urn"] - quota["count"]
            draws = acc["room"] - count
            return record(
                urn=population, room=draws, drawn=F.array_append(acc["drawn"], count)
            )

        salt = F.xxhash64(F.lit(seed), shard, shards, quota["key"])
        return let(
            _sample_hypergeometric(acc["urn"], acc["room"], quota["count"], salt),
            update_state,
        )

    def build_children(left_counts: Column) -> Column:
        def take_left(quota: Column, left_count: Column) -> Column:
            return quota.withField("count", left_count)

        def take_right(quota: Column, left_count: Column) -> Column:
            return quota.withField("first", quota["first"] + left_count).withField(
                "count", quota["count"] - left_count
            )

        left, right = (
            F.filter(F.zip_with(quotas, left_counts, fn), _has_blocks)
            for fn in (take_left, take_right)
        )
        return F.array(
            record(shard=shard, shards=left_shards, quotas=left),
            record(
                shard=shard + left_shards, shards=shards - left_shards, quotas=right
            ),
        )

    # Sampling each source in turn from the remaining blocks gives the multivariate hypergeometric distribution.
    total = F.aggregate(
        quotas, F.lit(0).cast("long"), lambda acc, quota: acc + quota["count"]
    )
    initial = record(
        urn=total,
        room=F.floor(total * left_shards / shards),
        drawn=F.array().cast("array<long>"),
    )
    sampled_counts = F.aggregate(
        quotas, initial, sample_source, lambda acc: acc["drawn"]
    )
    return F.filter(
        let(sampled_counts, build_children), lambda node: F.size(node["quotas"]) > 0
    )


def _has_blocks(quota: Column) -> Column:
    return quota["count"] > 0


def _sample_hypergeometric(
    population: Column, draws: Column, successes: Column, salt: Column
) -> Column:
    """Sample how many of the `successes` in `population` are selected by `draws` draws without replacement.

    Uses the Gumbel-max trick: pick the outcome with the highest log probability plus hash-derived Gumbel noise.
    Probabilities are computed by recurrence and only for outcomes near the mean, so large quotas stay cheap.
    """

    def update_best(acc: Column, count: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(salt, count), 64 - POSITION_BITS) + 0.5
        ) / 2.0**POSITION_BITS
        candidate = record(
            score=acc["log_weight"] - F.log(-F.log(uniform)), count=count
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        return record(
            log_weight=acc["log_weight"] + F.log(pmf_ratio),
            best=F.greatest(acc["best"], candidate),
        )

    mean = successes / population * draws
    max_deviation = TAIL_CUTOFF * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.floor(mean - max_deviation), successes + draws - population, F.lit(0)
    )
    outcomes = F.sequence(
        lower_bound, F.least(F.ceil(mean + max_deviation), successes, draws)
    )
    initial = record(
        log_weight=F.lit(0.0),
        best=F.lit(None).cast("struct<score: double, count: long>"),
    )
    return F.aggregate(outcomes, initial, update_best, lambda acc: acc["best"]["count"])
