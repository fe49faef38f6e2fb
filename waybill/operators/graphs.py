"""Root resolution for parent chains of any depth, and connected components.

Both use graph contraction. Spark range-partitions the graph into partitions of bounded size, each task
contracts its partition with NumPy, and only cross-partition links are passed to the next, smaller level.
Every level is materialized to shared storage, and the results are joined back level by level.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.operators.skew import salted_join, get_min_chunk_rows
from waybill.sources.storage import materialize


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows a task should hold in memory."""
    return 10 * get_min_chunk_rows(spark)


def _partition_by_range(df: DataFrame, num_partitions: int, *cols: str) -> DataFrame:
    """Range-partition a materialized DataFrame, avoiding the shuffle when one partition is enough."""
    return (
        df.repartitionByRange(num_partitions, *cols)
        if num_partitions > 1
        else df.coalesce(1)
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow `parent` links from each `node` to its root, and add `root` and `depth`.

    Nodes must be unique strings, and every non-null parent must be a node. Both new columns are null for a
    node that is in a cycle or leads into one. Other columns are passed through.
    """
    parent = F.col("parent")
    initial = {
        "root": F.coalesce(parent, "node"),
        "depth": parent.isNotNull().cast("long"),
        "done": parent.isNull(),
    }
    paths = materialize(edges.withColumns(initial).drop("parent"))
    num_nodes = paths.count()
    resolved_df = _complete_paths(paths, num_nodes, longest=num_nodes)
    return resolved_df.withColumn(
        "depth", F.when(F.col("root").isNotNull(), F.col("depth"))
    ).drop("done")


def _complete_paths(paths: DataFrame, num_paths: int, longest: int) -> DataFrame:
    """Resolve partial paths that have reached `root` after `depth` hops. Each level at least doubles their length."""
    num_partitions = math.ceil(num_paths / max_rows_per_task(paths.sparkSession))
    if num_partitions == 0:
        return paths
    compress_paths = partial(_follow_links_in_partition, longest=longest)
    paths = materialize(
        _partition_by_range(paths, num_partitions, "node").mapInArrow(
            compress_paths, paths.schema
        )
    )
    if num_partitions == 1:
        return paths
    frontier = (
        paths.filter(~F.col("done")).select(F.col("root").alias("node")).distinct()
    )
    frontier_paths = materialize(
        paths.select("node", "root", "depth", "done").join(frontier, "node", "semi")
    )
    frontier_paths = materialize(_extend_paths(frontier_paths, frontier_paths))
    return materialize(
        _extend_paths(
            paths, _complete_paths(frontier_paths, frontier_paths.count(), longest)
        )
    )


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current `root`."""
    lookup_df = next_paths.select(
        F.col("node").alias("root"), F.struct("root", "depth", "done").alias("further")
    )
    extended_df = salted_join(
        paths.filter(~F.col("done")), lookup_df, ["root"], "inner"
    ).withColumns(
        {
            "root": F.col("further.root"),
            "depth": F.col("depth") + F.col("further.depth"),
            "done": F.col("further.done"),
        }
    )
    return paths.filter("done").unionByName(extended_df.drop("further"))


def _follow_links_in_partition(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Apply pointer jumping until every path reaches a root, leaves the partition or is found to enter a cycle."""
    for table in _read_partition_table(batches):
        depth = table["depth"].to_numpy().copy()
        done = table["done"].to_numpy()
        next_idx = np.where(
            done, -1, pc.index_in(table["root"], table["node"]).fill_null(-1).to_numpy()
        )
        last_idx = np.arange(len(table))
        for _ in range(len(table).bit_length()):
            active = np.flatnonzero(next_idx >= 0)
            targets = next_idx[active]
            depth[active] += depth[targets]
            last_idx[active], next_idx[active] = last_idx[targets], next_idx[targets]
        is_cyclic = (next_idx >= 0) | (depth > longest)
        updates = {
            "root": table["root"].take(pa.array(last_idx, mask=is_cyclic)),
            "depth": np.where(is_cyclic, 0, depth),
            "done": is_cyclic | done[last_idx],
        }
        yield from pa.table(
            {name: updates.get(name, table[name]) for name in table.column_names}
        ).to_batches()


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return the `component` label of every `node` in an edge list with string columns `a` and `b`.

    Each level assigns new random ranks and passes on only the nodes that rank lowest among their neighbours,
    so any graph shrinks geometrically. Range partitioning spreads the edges of high-degree nodes evenly.
    """
    nodes = [
        F.struct(F.xxhash64(col, F.lit(level)).alias("rank"), F.col(col).alias("node"))
        for col in "ab"
    ]
    edges = materialize(
        edges.distinct().select(
            F.greatest(*nodes).alias("high"), F.least(*nodes).alias("low")
        )
    )
    num_partitions = max(
        1, math.ceil(edges.count() / max_rows_per_task(edges.sparkSession))
    )
    partitioned_df = _partition_by_range(edges, num_partitions, "high.node", "low.node")
    labels = partitioned_df.mapInArrow(
        _label_partition_components, "node string, component string"
    )
    if num_partitions == 1:
        return labels
    # A node gets one label per partition it appears in; those labels must be merged into one component.
    labels = materialize(
        labels.withColumn("least", F.min("component").over(Window.partitionBy("node")))
    )
    label_edges = (
        labels.filter(F.col("component") != F.col("least"))
        .select("component", "least")
        .toDF("a", "b")
    )
    merged_labels = connected_components(label_edges, level + 1).withColumnRenamed(
        "node", "least"
    )
    relabeled_df = salted_join(labels.select("node", "least"), merged_labels, ["least"])
    return relabeled_df.select(
        "node", F.coalesce("component", "least").alias("component")
    ).distinct()


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-ranked node it is connected to within this partition."""
    for table in _read_partition_table(batches):
        endpoints = pa.concat_arrays(table["high"].chunks + table["low"].chunks)
        rank_order = np.argsort(endpoints.field("rank").to_numpy())
        encoded = endpoints.field("node").take(rank_order).dictionary_encode()
        node_ids = np.empty(len(endpoints), dtype=np.int64)
        node_ids[rank_order] = encoded.indices.to_numpy()
        labels = merge_labels(
            np.arange(len(encoded.dictionary)), *np.split(node_ids, 2)
        )
        yield pa.record_batch(
            {"node": encoded.dictionary, "component": encoded.dictionary.take(labels)}
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along the given edges using union-find. Each label is its component's minimum node id."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _read_partition_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the partition as a single Arrow table, or nothing if it is empty."""
    if batch_list := list(batches):
        yield pa.Table.from_batches(batch_list)
