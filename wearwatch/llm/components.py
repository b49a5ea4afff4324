"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.corpus import stored


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star rooted at its smallest node, returning one edge per non-root node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _label_components_locally(links: pa.Table) -> pa.Table:
    return pa.table(
        list(contract_to_stars(links["a"].to_numpy(), links["b"].to_numpy())),
        ["node", "label"],
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels. Unlabelled nodes keep their own id."""
    lookup_df = labels.selectExpr(f"node AS {column}", "label AS new_label")
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .drop("new_label")
    )


def connected_components(links: DataFrame, task_links: int = 10_000) -> DataFrame:
    """Return ``node`` and component ``label`` for an edge list with long columns ``a`` and ``b``. After ``relabel``,
    two nodes have the same label if and only if they are connected.

    Each iteration rehashes the nodes and contracts each into its lowest-hash neighbour. This shrinks any graph, even a
    long chain, by a constant factor (Boegeholz et al., "In-database connected component analysis", 2020). Neighbours of
    high-degree nodes are aggregated map-side. Once at most ``task_links`` edges remain, a single task processes them.
    """
    mappings = []
    links = stored(links.where("a != b").select("a", "b").distinct())
    while links.count() > task_links:
        incident_links = links.selectExpr("explode(array(a, b)) AS node", "a", "b")
        min_endpoint_sql = (
            f"if(xxhash64({len(mappings)}, a) < xxhash64({len(mappings)}, b), a, b)"
        )
        label_expr = F.expr(
            f"min_by({min_endpoint_sql}, xxhash64({len(mappings)}, {min_endpoint_sql})) AS label"
        )
        labels = stored(incident_links.groupBy("node").agg(label_expr))
        mappings.append(labels)
        contracted_links = relabel(relabel(links, "a", labels), "b", labels).where(
            "a != b"
        )
        links = stored(
            contracted_links.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    labels = stored(
        links.groupBy(F.lit(True)).applyInArrow(
            _label_components_locally, "node long, label long"
        )
    )
    for mapping in reversed(mappings):
        labels = stored(relabel(mapping, "label", labels))
    return labels
