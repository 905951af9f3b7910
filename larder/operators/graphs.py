"""Iterative algorithms on graphs with integer node ids. Progress is checkpointed to shared scratch storage."""

import math
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import task_count
from larder.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_ROW = 20_000
_MAX_FINAL_TASK_EDGES = 100_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``node_a``, ``node_b``) with a representative node of its ``component``.

    Each task contracts its partition's edges into local components. Local components that share a node are then
    linked to the one with the lowest hash, and these links form the smaller graph of the next iteration. Even a long
    chain converges in few iterations, and a high-degree node is emitted at most once per partition. Once the graph
    has shrunk to a few megabytes, a single task finishes it.
    """
    levels = []
    edges = edges.select(
        F.col("node_a").cast("bigint").alias("hub"), F.col("node_b").cast("bigint")
    )
    edges = edges.hint("rebalance", "hub")
    for iteration in count():
        local_components = edges.mapInArrow(
            contract_partition, "node bigint, piece bigint"
        )
        representative = F.min_by("piece", F.xxhash64("piece", F.lit(iteration))).over(
            Window.partitionBy("node")
        )
        level = materialize(local_components.withColumn("hub", representative))
        levels.append(
            level.filter("piece = hub").select("node", F.col("hub").alias("component"))
        )
        links = level.filter("piece != hub").select("hub", "piece")
        if not (num_links := links.count()):
            break
        edges = (
            links.repartition(1)
            if num_links <= _MAX_FINAL_TASK_EDGES
            else links.distinct().hint("rebalance", "hub")
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "merged"), "component", "left")
        labels = merged.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels


def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the lowest ``hub`` reachable through that partition's edges.

    A retried task receives its rows in a different order, and part of the first attempt's output may already have
    been consumed. The labels must be deterministic across attempts, so the edges are sorted first.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches).sort_by("hub")
    endpoints = pa.concat_arrays(
        [side.combine_chunks() for side in edges.columns]
    ).dictionary_encode()
    left, right = np.split(endpoints.indices.to_numpy(), 2)
    parent = np.arange(len(endpoints.dictionary))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    yield pa.record_batch(
        {"node": endpoints.dictionary, "piece": endpoints.dictionary.take(parent)}
    )


def pack_edges(edges: DataFrame, max_degree: int) -> DataFrame:
    """Materialize edges (``node``, ``neighbour``, ``weight``) as adjacency lists: a ``node`` and its ``edges`` array.

    Each iteration then joins one row per node instead of one per edge. The edges of a high-degree node are split into
    blocks of bounded size, which are distributed across tasks.
    """
    block = F.pmod(F.xxhash64("neighbour"), F.lit(max_degree // _EDGES_PER_ROW + 1))
    blocks = edges.withColumn("block", block).repartition(
        task_count(edges.sparkSession), "node", "block"
    )
    packed = blocks.groupBy("node", "block").agg(
        F.collect_list(F.struct("neighbour", "weight")).alias("edges"),
        F.sum("weight").alias("block_weight"),
    )
    return materialize(packed.drop("block"))


def unpack_edges(graph: DataFrame) -> DataFrame:
    """Explode a packed graph into one row per edge, keeping any columns that were joined to its nodes."""
    return graph.select("*", F.inline("edges")).drop("edges", "block_weight")


def page_rank(graph: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank ``score`` of each ``node`` in a packed, symmetric graph."""
    nodes = materialize(_compute_node_strengths(graph))
    initial_score = 1 / max(nodes.count(), 1)
    # A node's incoming and outgoing edges are the same, so each iteration can recompute strength and degree
    # in the same aggregation and avoid a second join.
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    aggregations = (
        F.sum("weight").alias("strength"),
        F.count("*").alias("degree"),
        (incoming_score * damping + (1 - damping) * initial_score).alias("score"),
    )
    scores = nodes.withColumn("score", F.lit(initial_score))
    for iteration in range(1, iterations + 1):
        contributions = unpack_edges(graph.join(scores.hint("shuffle_hash"), "node"))
        scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
            *aggregations
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.select("node", "degree", "score")


def modularity_communities(
    graph: DataFrame, resolution: float, min_share: float, tolerance: float
) -> DataFrame:
    """Return each ``node``'s ``community``, ``strength`` and intra-community edge weight (``inside``).

    Runs modularity-based label propagation (Barber and Clark, 2009) on a packed, symmetric graph. A node joins the
    community to which its edge weight most exceeds ``resolution`` times the weight expected by chance. Each iteration
    freezes a quarter of the nodes to stop neighbours' labels from oscillating. This repeats until modularity improves
    by less than ``tolerance``. Nodes are then moved out of communities with less than ``min_share`` of the total
    weight, since no single node would gain by leaving one, and propagation continues until it converges again.
    """
    labels = materialize(
        _compute_node_strengths(graph).withColumn("community", F.col("node"))
    )
    total_weight = labels.agg(F.sum("strength")).first()[0] or 1
    strength = F.col("strength").cast("double")
    is_current = F.col("option") == F.col("community")
    gain = (
        F.col("ties")
        - resolution
        * strength
        * (F.col("volume") - F.when(is_current, strength).otherwise(0))
        / total_weight
    )
    # A zero-weight self-loop ensures that a node's current community is always a candidate.
    with_self_loops = graph.withColumn(
        "edges", F.expr("edges || array(struct(node AS neighbour, 0L AS weight))")
    )
    iteration_counter = count()

    def propagate_labels(
        labels: DataFrame, min_volume: float
    ) -> tuple[DataFrame, float]:
        """Return the labels with each node's next community (``choice``), and their modularity up to a constant."""
        candidates = labels.selectExpr(
            "node AS neighbour", "community AS option", "strength"
        )
        volumes = candidates.groupBy("option").agg(F.sum("strength").alias("volume"))
        # A node's edges are co-located, so their weights are aggregated map-side before the shuffle.
        weights = unpack_edges(with_self_loops).join(candidates, "neighbour")
        weights = weights.groupBy("node", "option").agg(F.sum("weight").alias("ties"))
        is_frozen = (
            F.pmod(F.xxhash64("node", F.lit(next(iteration_counter))), F.lit(4)) == 0
        )
        ranking_key = F.struct(
            F.col("volume") >= min_volume, is_frozen & is_current, gain, "option"
        )
        scored = (
            weights.join(volumes, "option")
            .join(labels, "node")
            .groupBy("node", "strength", "community")
            .agg(
                F.max_by("option", ranking_key).alias("choice"),
                F.sum(F.when(is_current, F.col("ties"))).alias("inside"),
                F.sum(F.when(is_current, gain)).alias("gain"),
            )
        )
        scored = materialize(scored)
        return scored, (scored.agg(F.sum("gain")).first()[0] or 0) / total_weight

    for min_volume in (0.0, min_share * total_weight):
        scored, _ = propagate_labels(labels, min_volume)
        best_modularity, is_improving = -math.inf, True
        while is_improving:
            scored, modularity = propagate_labels(
                scored.selectExpr("node", "strength", "choice AS community"), min_volume
            )
            is_improving = modularity >= best_modularity + tolerance
            if modularity > best_modularity:
                labels, best_modularity = scored, modularity
    return labels.select("node", "community", "strength", "inside")


def _compute_node_strengths(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.sum("block_weight").alias("strength"))
