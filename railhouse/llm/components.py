"""Group near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.operators.graph import connected_components
from railhouse.operators.joins import skew_join
from railhouse.scratch import materialize_parquet


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each node to the smallest node in its component.

    Tasks emit these edges instead of all matching pairs, so the row count for a dense component is
    linear rather than quadratic in its size.
    """
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component`` and ``component_id`` to rows that each belong to a ``node``.

    Rows are connected if they share a node or their nodes are linked by ``edges(source, target)``.
    ``component`` is a representative node of the component. ``component_id`` is the component's
    smallest id, which is null only if all its ids are null.
    """
    nodes = members.groupBy("node").agg(F.min(id_column).alias("least"))
    components = materialize_parquet(connected_components(nodes, edges))
    component_ids = components.groupBy("component").agg(
        F.min("least").alias("component_id")
    )
    return skew_join(
        members, skew_join(components.drop("least"), component_ids, "component"), "node"
    )
