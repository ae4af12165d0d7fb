"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.workspace import Materializer, materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in the (`node`, `other`) edge list.

    Node ids may be of any type. Each iteration merges every node into the node with the smallest
    hash among itself and its neighbours. This removes a constant fraction of the nodes, so even a
    long chain converges in a logarithmic number of iterations. Broadcast joins are avoided because
    ids compress so well that a table that is small on disk can exhaust driver memory.
    """
    with temporary_tables(edges.sparkSession) as materializer:
        return materialize(_compute_components(edges, materializer))


def _compute_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    mappings = []
    edges = materializer(_symmetrize_edges(edges))
    while not mappings or not edges.isEmpty():
        mappings.append(materializer(_choose_merge_targets(edges, seed=len(mappings))))
        edges = materializer(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        target_components = components.toDF("target", "component").hint("merge")
        components = mapping.join(target_components, "target", "left").select(
            "node", F.coalesce("component", "target")
        )
    return components.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    )
    return edges.groupBy("node").agg(
        F.min(F.least(node_rank, neighbour_rank))["id"].alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        edges.join(targets.toDF("node", "node_target").hint("merge"), "node")
        .join(targets.toDF("other", "other_target").hint("merge"), "other")
        .select(
            F.col("node_target").alias("node"), F.col("other_target").alias("other")
        )
        .filter(F.col("node") != F.col("other"))
        .distinct()
    )
