"""Graph traversal to any depth, in a number of iterations logarithmic in the graph size.

Each iteration is materialized to shared storage, so plans stay short and a lost executor reruns one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from tallybook.scale.joins import lookup
from tallybook.session import materialize

# Spark config key: the maximum number of edges a task holds in memory at a time.
EDGE_BATCH_SIZE_SETTING = "spark.tallybook.edgesAtOnce"
DEFAULT_EDGE_BATCH_SIZE = 2_000_000

Batches = Iterator[pa.RecordBatch]


def _make_cluster_fn(edge_batch_size: int) -> Callable[[Batches], Batches]:
    """Build a partition function that maps each node in an edge batch to its lowest-ranked connected node.

    The closure is serialized with the task, so executors do not need this package installed.
    """

    def cluster_edges(edges: pa.Table) -> Batches:
        endpoints = (
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        rank[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        a, b = np.split(np.argsort(rank_order)[codes], 2)
        leader = np.arange(len(nodes))
        while len(a):
            np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(leader, leader[leader]):
                leader = leader[leader]
            is_unmerged = leader[a] != leader[b]
            a = leader[a][is_unmerged]
            b = leader[b][is_unmerged]
        nodes = nodes.take(rank_order)
        yield from pa.table({"node": nodes, "leader": nodes.take(leader)}).to_batches(
            65_536
        )

    def cluster_partition(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edge_batch_size):
                buffer.append(batch.slice(start, edge_batch_size))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edge_batch_size:
                    yield from cluster_edges(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield from cluster_edges(pa.Table.from_batches(buffer))

    return cluster_partition


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` in the edge list (string columns ``a`` and ``b``) with its ``component``.

    In each iteration, tasks merge their local edges into clusters, and clusters that share a node become
    the edges of a smaller graph. Cluster leaders are chosen by a hash that changes every iteration, so even
    a long chain shrinks by a steady factor. Rebalancing spreads a high-degree node's edges over many tasks.
    The node used as a component's label is arbitrary.
    """
    edge_batch_size = int(
        edges.sparkSession.conf.get(
            EDGE_BATCH_SIZE_SETTING, str(DEFAULT_EDGE_BATCH_SIZE)
        )
    )
    cluster_fn = _make_cluster_fn(edge_batch_size)
    partitioned_edges = edges.hint("rebalance", "b")
    levels: list[DataFrame] = []
    while True:
        ranks = [
            xxhash64(endpoint, lit(len(levels))).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ]
        clusters = materialize(
            partitioned_edges.select("a", "b", *ranks).mapInArrow(
                cluster_fn, "node string, leader string"
            )
        )
        labels = materialize(
            clusters.groupBy("node").agg(
                F.min("leader").alias("component"), count("*").alias("clusters")
            )
        )
        (overlap_count,) = labels.agg(F.sum(col("clusters") - 1)).first()
        levels.append(labels.drop("clusters"))
        if not overlap_count:
            return reduce(_relabel_components, reversed(levels))
        edges = (
            lookup(clusters, labels.filter("clusters > 1"), "node", how="inner")
            .filter("leader != component")
            .selectExpr("leader AS a", "component AS b")
            .distinct()
        )
        # If the remaining edges easily fit in one task, finish them in a single iteration.
        partitioned_edges = (
            edges.repartition(1)
            if overlap_count <= edge_batch_size // 4
            else edges.hint("rebalance", "b")
        )


def _relabel_components(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    label_mapping = coarse.selectExpr("node AS component", "component AS merged")
    return lookup(fine, label_mapping, "component").select(
        "node", coalesce("merged", "component").alias("component")
    )


def trace_roots(parents: DataFrame) -> DataFrame:
    """Add the ``root`` and ``depth`` of each ``node``, given its ``parent``; null if its ancestry has a cycle.

    Every parent must itself be a node. Uses pointer jumping: in each iteration, an unresolved node moves to
    its ancestor's ancestor, doubling the distance covered. While any unresolved chain has a root, at least
    one node resolves per iteration, so an iteration without progress proves that only cycles remain.
    """
    is_root = isnull("parent")
    state = materialize(
        parents.select(
            "node",
            "parent",
            coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("bigint").alias("steps"),
            is_root.alias("traced"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.union, resolved_dfs, state).selectExpr(
            "node AS ancestor", "struct(ancestor, steps, traced) AS next"
        )
        next_state = lookup(
            state.filter(~col("traced")), ancestors, "ancestor", how="inner"
        ).selectExpr(
            "node",
            "parent",
            "next.ancestor",
            "steps + next.steps AS steps",
            "next.traced",
        )
        resolved_dfs.append(state.filter("traced"))
        state = materialize(next_state)
        resolved_count, active_count = state.agg(count_if("traced"), count("*")).first()
        if resolved_count in (0, active_count):
            break
    return reduce(DataFrame.union, resolved_dfs, state).select(
        "node",
        "parent",
        when(col("traced"), col("ancestor")).alias("root"),
        when(col("traced"), col("steps")).alias("depth"),
    )
