"""Find connected components within groups of any size, without materializing all pairs or collecting a large group.

Each group is split into *tiles* of bounded weight, and tasks compare pairs of tiles (a `host` and a `guest`). Within
a tile pair, a member is compared only with members it is not yet connected to, and emits at most one edge. Most groups
fit in one tile. In larger groups, each small tile is first compared with the next, which connects a dense group in
linear work spread over many tasks. Only the *minority nodes*, those still outside the group's largest component, are
then compared with all of its tiles, so every pair is either compared or already connected. That pass is quadratic in
the number of minority nodes, so *skewed* groups with too many of them first go through the caller's skew handler.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import named, record
from waybill.llm.rows import broadcast_or_salted_join
from waybill.operators.graphs import connected_components
from waybill.sources.storage import materialize

# Takes the members of a tile pair and returns a function from a row index and candidate indices to matching indices.
PairMatcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]
# Takes the members of skewed groups and reassigns `group` and `label` to reduce the number of minority nodes.
SkewHandler = Callable[[DataFrame], DataFrame]
TILE_PAIR_KEY = ("group", "host", "guest")
EDGE_BATCH_SIZE = 2**16
# Limit on members per tile, applied wherever the total work stays linear.
SMALL_TILE_MEMBERS = 128
MEETINGS_PER_TASK, MAX_TASKS = 8, 2**18
# A group is considered skewed if its minority nodes need more tiles than this.
MAX_MINORITY_TILES = 8


def cluster_within_groups(
    members: DataFrame,
    judge: PairMatcher,
    tile_weight: int,
    skew_handler: SkewHandler | None = None,
) -> DataFrame:
    """Return a materialized `component` label for each `node` that `judge` matches to another in the same group.

    `members` must be materialized, with a long `group`, a long `node`, a positive `weight` and any columns that
    `judge` needs. A node may belong to multiple groups, in which case it connects components across them.
    """
    num_tiles = F.ceil(
        F.greatest(F.sum("weight") / tile_weight, F.count("*") / SMALL_TILE_MEMBERS)
    )
    large_groups_df = materialize(
        members.groupBy("group").agg(num_tiles.alias("tiles")).filter("tiles > 1")
    )
    tiled_df = (
        broadcast_or_salted_join(members, large_groups_df, ["group"], "left")
        .fillna(1, "tiles")
        .withColumn("label", F.col("node"))
    )
    tile = _assign_tile(F.col("tiles"))
    host_assignment = _tile_pair_assignment(tile, tile + 1, True)
    guest_assignment = _tile_pair_assignment(tile - 1, tile, False)
    assignments = F.when(
        tile > 0, F.array(host_assignment, guest_assignment)
    ).otherwise(F.array(host_assignment))
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    labels_df = materialize_components(
        _compare_tile_pairs(tiled_df, assignments, judge, total_weight // tile_weight)
    )
    # The first pass already covers every pair in groups with at most two tiles.
    pending_groups_df = large_groups_df.filter("tiles > 2").select("group")
    if pending_groups_df.isEmpty():
        return labels_df
    joined_df = broadcast_or_salted_join(
        broadcast_or_salted_join(members, pending_groups_df, ["group"]),
        labels_df,
        ["node"],
        "left",
    )
    labelled_df = materialize(
        joined_df.withColumn("label", F.coalesce("component", "node")).drop("component")
    )
    tile_plan_df = _plan_tiles(labelled_df, tile_weight)
    if tile_plan_df.isEmpty():
        return labels_df
    skewed_groups_df = tile_plan_df.filter(
        F.col("stray_tiles") > MAX_MINORITY_TILES
    ).select("group")
    if skew_handler and not skewed_groups_df.isEmpty():
        reassigned_df = materialize(
            skew_handler(
                broadcast_or_salted_join(labelled_df, skewed_groups_df, ["group"])
            )
        )
        labels_df = labels_df.union(
            reassigned_df.filter("node != label").select("node", "label")
        )
        labelled_df = broadcast_or_salted_join(
            labelled_df, skewed_groups_df, ["group"], "anti"
        ).unionByName(reassigned_df)
        tile_plan_df = _plan_tiles(labelled_df, tile_weight)
    return materialize_components(
        _link_minority_nodes(labelled_df, tile_plan_df, judge).union(labels_df)
    )


def connect_unjudged(members: DataFrame) -> DataFrame:
    """Merge each group into one component without comparing its members.

    Use as the skew handler for candidate generation, where false positives are harmless.
    """
    min_labels_df = materialize(
        members.groupBy("group").agg(F.min("label").alias("label"))
    )
    return broadcast_or_salted_join(members.drop("label"), min_labels_df, ["group"])


def materialize_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in an edge list of long ids to the representative node of its `component`."""
    labels_df = connected_components(
        edges_df.toDF("a", "b").select(
            *(F.col(endpoint).cast("string") for endpoint in "ab")
        )
    )
    return materialize(
        labels_df.select(F.col("node").cast("long"), F.col("component").cast("long"))
    )


def _plan_tiles(labelled_df: DataFrame, tile_weight: int) -> DataFrame:
    """Compute tile counts for each group that has minority nodes.

    Returns the largest component's label (`main`) and tile count (`tiles`), and the minority tile count (`stray_tiles`).
    """
    components_df = labelled_df.groupBy("group", "label").agg(
        *named(weight=F.sum("weight"), members=F.count("*"))
    )
    largest = F.max(F.struct("weight", "label", "members"))
    group_stats_df = components_df.groupBy("group").agg(
        *named(main=largest, astray=F.sum("weight") - largest["weight"])
    )
    main_component = F.col("main")
    minority_weight = F.col("astray")
    # Minority nodes are replicated to every tile, so use small tiles only while the replicas weigh less than the rest.
    num_small_tiles = F.least(
        main_component["members"] / SMALL_TILE_MEMBERS,
        main_component["weight"] / minority_weight,
    )
    num_tiles = F.ceil(
        F.greatest(main_component["weight"] / tile_weight, num_small_tiles)
    )
    plan_cols = named(
        main=main_component["label"],
        stray_tiles=F.ceil(minority_weight / tile_weight),
        tiles=num_tiles,
    )
    return materialize(
        group_stats_df.filter(minority_weight > 0).select("group", *plan_cols)
    )


def _link_minority_nodes(
    labelled_df: DataFrame, tile_plan_df: DataFrame, judge: PairMatcher
) -> DataFrame:
    """Assign minority nodes to their group's first tiles, and compare each such tile with itself and all later ones."""
    num_minority_tiles = F.col("stray_tiles")
    num_main_tiles = F.col("tiles")
    is_minority = F.col("label") != F.col("main")
    tile = F.when(is_minority, _assign_tile(num_minority_tiles)).otherwise(
        num_minority_tiles + _assign_tile(num_main_tiles)
    )
    paired_tiles = F.sequence(
        F.lit(0),
        F.when(is_minority, num_minority_tiles + num_main_tiles).otherwise(
            num_minority_tiles
        )
        - 1,
    )
    assignments = F.transform(
        paired_tiles,
        lambda other: _tile_pair_assignment(
            F.least(tile, other), F.greatest(tile, other), tile <= other
        ),
    )
    num_tile_pairs = (
        tile_plan_df.agg(
            F.sum(num_minority_tiles * (num_minority_tiles + num_main_tiles))
        ).first()[0]
        or 0
    )
    return _compare_tile_pairs(
        broadcast_or_salted_join(labelled_df, tile_plan_df, ["group"]),
        assignments,
        judge,
        num_tile_pairs,
        hosts_mingle=False,
    )


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), num_tiles)


def _tile_pair_assignment(
    host_tile: Column, guest_tile: Column, is_host: Column | bool
) -> Column:
    return record(host=host_tile, guest=guest_tile, is_host=F.lit(is_host))


def _compare_tile_pairs(
    members: DataFrame,
    assignments: Column,
    judge: PairMatcher,
    num_full_tile_pairs: int,
    hosts_mingle: bool = True,
) -> DataFrame:
    """Shuffle members to their assigned tile pairs, compare them and return the resulting edges.

    An explicit partition count stops Spark from coalescing partitions that are small but compute-heavy.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_full_tile_pairs // MEETINGS_PER_TASK, parallelism), MAX_TASKS
    )
    partitioned_df = members.select("*", F.inline(assignments)).repartition(
        num_partitions, *TILE_PAIR_KEY
    )
    sorted_df = partitioned_df.sortWithinPartitions(*TILE_PAIR_KEY, F.desc("is_host"))
    return sorted_df.mapInArrow(
        partial(_compare_tile_pair_batches, judge, hosts_mingle), "a long, b long"
    )


def _compare_tile_pair_batches(
    judge: PairMatcher, hosts_mingle: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = [np.empty((2, 0), np.int64)]
    buffer_size = 0
    for (_, host_tile, guest_tile), slices in groupby(
        _split_by_tile_pair(batches), itemgetter(0)
    ):
        members = pa.Table.from_batches(batch for _, batch in slices)
        edges.append(
            _find_label_edges(
                members, judge(members), hosts_mingle or host_tile == guest_tile
            )
        )
        buffer_size += edges[-1].shape[1] + 1
        if buffer_size >= EDGE_BATCH_SIZE:
            yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])
            edges, buffer_size = edges[:1], 0
    yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def _split_by_tile_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split each batch wherever the tile pair key changes, yielding each key with its slice."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in TILE_PAIR_KEY], axis=1)
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _find_label_edges(
    members: pa.Table,
    find_matches: Callable[[int, np.ndarray], np.ndarray],
    hosts_mingle: bool,
) -> np.ndarray:
    """Return edges between the labels merged within one tile pair.

    Host rows must come first. If `hosts_mingle` is true, they are also compared with each other.
    """
    original_labels = members["label"].to_numpy()
    num_hosts = int(members["is_host"].to_numpy().sum())
    labels = original_labels.copy()
    for host_index in range(num_hosts):
        start = host_index + 1 if hosts_mingle else num_hosts
        candidates = start + np.flatnonzero(labels[start:] != labels[host_index])
        if len(candidates) and len(matches := find_matches(host_index, candidates)):
            labels[np.isin(labels, labels[matches])] = labels[host_index]
    changed_indices = np.flatnonzero(labels != original_labels)
    unique_indices = changed_indices[
        np.unique(original_labels[changed_indices], return_index=True)[1]
    ]
    return np.stack([original_labels[unique_indices], labels[unique_indices]])
