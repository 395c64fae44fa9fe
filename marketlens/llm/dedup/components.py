"""Connected components, computed with Spark for large graphs or within a task for small ones."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from marketlens.functions.conditions import filled
from marketlens.sources.scratch import materialize, release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`node`, `parent`) to its component's minimum, as `parent`.

    Returns a scratch table that omits the roots, i.e. the smallest node of each component.
    Each iteration attaches every node to its smallest neighbour's smallest neighbour and shortcuts
    its other edges likewise, so the number of iterations is logarithmic in the longest path
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    Neighbours are aggregated before the shuffle, and the joins read materialized tables, which
    lets Spark split the skewed partitions caused by high-degree nodes.
    """
    current_edges = materialize(
        _canonicalize_edges(edges, col("node"), col("parent"), lit(True))
    )
    while not current_edges.filter("moved").isEmpty():
        min_parents = materialize(
            current_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = current_edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "beyond"), "parent", "left"
        )
        is_non_min_edge = col("parent") != col("lowest")
        src = when(is_non_min_edge, col("lowest")).otherwise(col("node"))
        dst = coalesce("beyond", "parent")
        next_edges = materialize(
            _canonicalize_edges(joined, src, dst, is_non_min_edge | filled("beyond"))
        )
        release(current_edges, min_parents)
        current_edges = next_edges
    return current_edges


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    return (
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .agg(bool_or(changed).alias("moved"))
    )
