"""Distributed connected components, for grouping transitively linked records."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, first, inline, struct

from watchdesk.operators.joins import join_dimension
from watchdesk.runtime import ScratchSpace, materialize, create_local_dataframe

# Each task holds its edges in memory. Below the minimum, task overhead outweighs the extra parallelism.
MIN_EDGES_PER_TASK = 100_000
MAX_EDGES_PER_TASK = 1_000_000


def group_by_shared_value(
    members: DataFrame,
    member_values: DataFrame,
    member_col: str,
    value_col: str,
    *aggregations: Column,
) -> DataFrame:
    """Group members that share a value, directly or transitively, and compute aggregates per group.

    ``members`` has one row per bigint ``member_col``; ``member_values`` pairs members with values. Returns
    every member with ``aggregations`` computed over its group. Members sharing a value are linked to the
    smallest member ID with that value rather than pairwise, so the edge count grows linearly.
    """
    representatives = (
        member_values.groupBy(value_col)
        .agg(F.min(member_col).alias("dst"), F.max(member_col).alias("last"))
        .filter(col("dst") != col("last"))
    )
    edges = join_dimension(member_values, representatives, value_col, "inner").select(
        col(member_col).alias("src"), "dst"
    )
    roots = connected_components(edges).withColumnRenamed("node", member_col)

    connected = materialize(members.join(roots, member_col), "connected")
    groups = connected.groupBy("root").agg(*aggregations)
    singletons = (
        members.join(roots, member_col, "left_anti")
        .groupBy(*members.columns)
        .agg(*aggregations)
    )
    return (
        join_dimension(connected, groups, "root").drop("root").unionByName(singletons)
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` of the bigint edges ``(src, dst)`` with a ``root`` that identifies its component.

    Each task finds the local components of a bounded range of edges. These are contracted to single nodes,
    and the contracted graph is solved recursively. A local component is labeled with its first node in a
    pseudo-random order, so each level removes a constant fraction of the nodes even on a long
    path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    spark = edges.sparkSession
    with ScratchSpace(spark) as scratch:
        symmetric_edges = scratch.keep(
            edges.filter(col("src") != col("dst"))
            .select(inline(both_directions))
            .distinct(),
            "arcs",
        )
        num_edges = symmetric_edges.count()
        edges_per_core = num_edges / spark.sparkContext.defaultParallelism
        num_partitions = math.ceil(
            num_edges / min(max(edges_per_core, MIN_EDGES_PER_TASK), MAX_EDGES_PER_TASK)
        )
        if num_partitions == 0:
            return create_local_dataframe(spark, [], "node bigint, root bigint")

        partitioned = symmetric_edges.repartitionByRange(num_partitions, "src", "dst")
        local_labels = partitioned.mapInArrow(
            _make_local_component_finder(level),
            "node bigint, piece bigint, home boolean",
        )
        local_components = materialize(local_labels, "pieces")
    if num_partitions == 1:
        return local_components.select("node", col("piece").alias("root"))

    # A node appears at most once per partition. Assign it the component from a partition with its outgoing edges.
    node_window = Window.partitionBy("node").orderBy(desc("home"), "piece")
    assignments = local_components.withColumn("own", first("piece").over(node_window))
    contracted_edges = assignments.select(
        col("piece").alias("src"), col("own").alias("dst")
    )
    roots = connected_components(contracted_edges, level + 1).withColumnRenamed(
        "node", "own"
    )
    nodes = assignments.select("node", "own").distinct()
    return join_dimension(nodes, roots, "own").select(
        "node", coalesce("root", "own").alias("root")
    )


def _make_local_component_finder(
    level: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors need NumPy and Arrow but not this package."""
    hash_multiplier = np.random.default_rng(level).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        _, first_indices, node_indices = np.unique(
            endpoints.view(np.uint64) * hash_multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        src, dst = node_indices.reshape(2, -1)
        has_outgoing_edges = np.bincount(src, minlength=len(nodes)) > 0

        parent = np.arange(len(nodes))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[src] != parent[dst]
            src = parent[src[roots_differ]]
            dst = parent[dst[roots_differ]]
        yield pa.record_batch(
            [nodes, nodes[parent], has_outgoing_edges], names=["node", "piece", "home"]
        )

    return find_local_components
