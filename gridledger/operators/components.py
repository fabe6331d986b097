"""Connected components by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash, using a new seed each time. The graph
shrinks by a constant fraction per iteration regardless of its shape, so even a long chain converges in O(log n)
iterations. Neighbours are aggregated rather than collected, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given undirected edges between ``a`` and ``b``.

    The component ID is one of the component's nodes, chosen deterministically.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping = _select_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)

    # Compose the mappings in reverse to join small tables first, keeping the total work linear in the graph size.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(mapping, labels.toDF("component", "final"), ["component"])
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return materialize(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank("a"), rank("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
