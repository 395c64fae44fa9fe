"""Connected components and PageRank."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from marketlens.operators.joins import broadcast_if_small, join_null_safe
from marketlens.sources.scratch import materialize, release

_EDGES_PER_SHARD = 50_000
_STEPS_PER_CHECK = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`block`, `source`, `target`) with its `component`.

    The label is the component's smallest node. The graph must consist of disjoint blocks: no node
    may occur in two blocks, and the caller must bound the edge count of each. Blocks are hashed
    into shards, so paths of any length are resolved in a single shuffle. `edges` is read twice.
    """
    num_shards = edges.count() // _EDGES_PER_SHARD + 1
    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.select(
            "source", "target", pmod(xxhash64("block"), lit(num_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(_make_component_udf(), f"node {node_type}, component {node_type}")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `score` of each non-null `node` over edges (`source`, `target`, `weight`).

    The scores sum to 1. Iteration stops once the L1 distance between the scores at consecutive
    convergence checks is within `tolerance`. Both inputs are read several times.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = materialize(
        _build_transition_matrix(nodes, edges, num_nodes, damping)
    )
    scores = (
        transitions.filter(col("node").isNull())
        .select("target", "chance")
        .toDF("node", "score")
    )
    delta = 1.0
    while delta > tolerance:
        previous_scores = scores
        for _ in range(_STEPS_PER_CHECK):
            scores = (
                join_null_safe(
                    transitions, broadcast_if_small(scores, num_nodes + 1), ["node"]
                )
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("chance")).alias("score"))
            )
        scores = materialize(scores)
        delta = _l1_distance(previous_scores, scores)
        release(previous_scores)
    release(transitions)
    return scores.filter(col("node").isNotNull())


def _make_component_udf() -> Callable[[pa.Table], pa.Table]:
    """Build the UDF as a closure, pickled by value so executors need not import this package."""

    def label_components(shard: pa.Table) -> pa.Table:
        ids = np.concatenate([shard["source"].to_numpy(), shard["target"].to_numpy()])
        nodes, endpoints = np.unique(ids, return_inverse=True)
        roots = np.arange(len(nodes))
        low, high = np.sort(endpoints.reshape(2, -1), axis=0)
        # Union-find: link each root to its smallest adjacent root, then compress the paths.
        while (low != high).any():
            np.minimum.at(roots, high, low)
            while (roots != roots[roots]).any():
                roots = roots[roots]
            low, high = np.sort([roots[low], roots[high]], axis=0)
        return pa.table({"node": nodes, "component": nodes[roots]})

    return label_components


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the one-step transition probability (`chance`) from each `node` to each `target`.

    A virtual null node holds the score that is about to teleport and distributes it uniformly.
    This needs two rows per node instead of one per pair, and makes each iteration a single join.
    """
    teleport_node = lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", col("weight") / col("outflow") * damping
    )
    from_teleport = nodes.select(teleport_node, "node", lit(1 / num_nodes))
    to_nodes = edge_transitions.union(from_teleport).toDF("node", "target", "chance")
    teleport_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    to_teleport = (
        to_nodes.join(
            out_weights.withColumnRenamed("source", "target"), "target", "left"
        )
        .groupBy("node")
        .agg(
            teleport_node.alias("target"),
            F.sum(col("chance") * teleport_prob).alias("chance"),
        )
    )
    return to_nodes.unionByName(to_teleport)


def _l1_distance(previous: DataFrame, current: DataFrame) -> float:
    signed_scores = current.unionByName(previous.withColumn("score", -col("score")))
    changes = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return changes.agg(F.sum("change")).first()[0]
