"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import broadcast_or_salted_join
from logweir.session import materialized

LINK_SCHEMA = "a long, b long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, a member node's id.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
    contracts nodes with the same label. Rehashing shrinks even a long chain by a constant fraction
    per iteration. Each iteration is materialized to truncate lineage, as is the result. The edges
    of a high-degree node are never gathered in one task. Nodes with only self-loops are omitted.
    """
    neighbour_pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("near"))
        for x in "ab"
        for y in "ab"
    ]
    mappings = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        representative = F.min_by(
            "near", F.xxhash64("near", F.lit(len(mappings)))
        ).alias("component")
        mapping = (
            edges.select(F.inline(F.array(*neighbour_pairs)))
            .groupBy("node")
            .agg(representative)
        )
        mappings.append(materialized(mapping, "merged-nodes"))
        edges = _materialize_distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialized(
            _relabel_nodes(mapping, "component", components), "components"
        )
    return components


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialized(canonical_edges.filter("a < b").distinct(), "links")


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = broadcast_or_salted_join(
        df, components.toDF(column, "_new"), [column], spread_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges``, of shape ``(2, n)``, to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
