"""Find connected components of a similarity graph by merging bounded-size edge partitions."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.salting import join_salted
from emberline.llm.words import mix64
from emberline.workspace import Materializer


def find_connected_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = 500_000
) -> DataFrame:
    """Return (`node`, `root`) for each node in `edges`, a materialized table of two integer columns.

    In each iteration, every task computes the components of its edge partition, and each node is
    merged into its lowest-ranked local root. Edges that still connect different roots carry over
    to the next iteration. Ranks are rehashed each time, which keeps the number of iterations
    logarithmic even on a path graph.
    """
    edges, roots = edges.toDF("node", "other"), None
    for seed in count():
        n_partitions = max(1, -(-edges.count() // edges_per_task))
        merged_roots = materialize(_merge_local_components(edges, n_partitions, seed))
        if roots is None:
            roots = merged_roots
        else:
            root_updates = merged_roots.toDF("root", "later")
            roots = roots.join(root_updates, "root", "left").select(
                "node", F.coalesce("later", "root")
            )
            roots = materialize(roots.toDF("node", "root"))
        if n_partitions == 1:
            return roots
        # Relabel both endpoints: each pass replaces one with its root and swaps the columns.
        for _ in range(2):
            edges = join_salted(edges, merged_roots, "node", "other").select(
                "other", "root"
            )
            edges = edges.toDF("node", "other")
        canonical_edges = edges.select(
            F.least("node", "other"), F.greatest("node", "other")
        )
        edges = materialize(
            canonical_edges.toDF("node", "other").filter("node != other").distinct()
        )


def _merge_local_components(
    edges: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    def find_local_roots(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [partition["node"].to_numpy(), partition["other"].to_numpy()]
        )
        ranks, first_indices, inverse = np.unique(
            mix64(endpoints + seed), return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        root_indices = _find_component_roots(inverse.reshape(2, -1), len(ranks))
        root_ranks = (ranks[root_indices] >> 1).astype(np.int64)
        return pa.table(
            {"node": nodes, "root": nodes[root_indices], "rank": root_ranks}
        )

    partitioned_edges = edges.withColumn(
        "share", F.pmod(F.xxhash64("node", "other"), F.lit(n_partitions))
    )
    local_roots = partitioned_edges.groupBy("share").applyInArrow(
        find_local_roots, "node long, root long, rank long"
    )
    return local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _find_component_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    parent = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent
