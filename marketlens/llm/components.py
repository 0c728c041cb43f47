"""Connected components of a graph with 64-bit node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from marketlens.llm.salting import salted_join
from marketlens.sources.workspace import materialize

MAX_EDGES_PER_TASK = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the edges in place; ``roots`` maps each element to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def connected_components(
    links: DataFrame, max_task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) edge list to its component's ``root``.

    Randomised contraction (Bögeholz, Brand and Todor, 2020) merges each node into its neighbour
    with the smallest hash, which shrinks any graph, even a chain, by a constant factor. This
    repeats until at most ``max_task_links`` edges remain, which are processed in a single task.
    Every join on a node is salted, because most edges in a large duplicate cluster share one node.
    """
    links = materialize(
        links.select("left", "right").filter("left != right").distinct()
    )
    contractions = []
    while links.count() > max_task_links:
        contractions.append(
            materialize(_find_min_neighbours(links, seed=len(contractions)))
        )
        links = materialize(_contract_edges(links, contractions[-1]))

    roots = links.groupBy(lit(True)).applyInArrow(
        _compute_local_components, "node long, root long"
    )
    for contraction in reversed(contractions):
        roots = materialize(_propagate_roots(contraction, roots))
    return roots


def _find_min_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Return each ``node``, its ``degree`` and the ``root`` it merges into (possibly itself)."""
    hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")]
    min_endpoint = when(hashes[0] < hashes[1], col("left")).otherwise(col("right"))
    min_neighbour = min_by("root", xxhash64(lit(seed), "root"))
    return (
        links.select(
            explode(array("left", "right")).alias("node"), min_endpoint.alias("root")
        )
        .groupBy("node")
        .agg(min_neighbour.alias("root"), count("*").alias("degree"))
    )


def _contract_edges(links: DataFrame, contraction: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    links = links.withColumn("link", xxhash64("left", "right"))
    for endpoint in ("left", "right"):
        nodes = contraction.withColumnRenamed("node", endpoint)
        links = salted_join(links, nodes, endpoint, "degree", col("link"))
        links = links.withColumn(endpoint, col("root")).drop("root", "degree")
    return links.select("left", "right").filter("left != right").distinct()


def _propagate_roots(contraction: DataFrame, roots: DataFrame) -> DataFrame:
    """Propagate the contracted graph's ``roots`` back to the nodes that were merged into it."""
    final_roots = roots.select(col("node").alias("root"), col("root").alias("final"))
    groups = materialize(
        contraction.groupBy("root").count().join(final_roots, "root", "left")
    )
    members = salted_join(contraction, groups, "root", "count", col("node"))
    return members.select("node", coalesce("final", "root").alias("root"))


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})
