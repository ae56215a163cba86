"""Distributed connected components using iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.steps import settle

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component``, labelling each non-isolated node with its smallest reachable id.

    ``edges`` has two columns of 64-bit ids. Edges are undirected and may be duplicated. In each
    iteration, every task contracts its own partition; nodes that appear in several partitions then
    connect the local components, producing a much smaller graph. The edges of a high-degree node
    are spread across tasks, and every iteration is materialized, so losing an executor only
    requires rerunning its active tasks.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    labels_by_iteration = []
    while True:
        edges = settle(edges.filter("high != low"))
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if num_partitions <= 1:
            labels_by_iteration.append(
                edges.coalesce(1).mapInArrow(
                    _contract_local_edges, "node long, component long"
                )
            )
            break
        partitioned_edges = edges.distinct().repartitionByRange(
            num_partitions, "high", "low"
        )
        local_labels = settle(
            partitioned_edges.mapInArrow(_contract_local_edges, "node long, high long")
        )
        labels_by_iteration.append(
            local_labels.groupBy("node").agg(F.min("high").alias("component"))
        )
        edges = (
            local_labels.join(labels_by_iteration[-1], "node")
            .selectExpr("high", "component AS low")
            .distinct()
        )

    labels = settle(labels_by_iteration.pop())
    for prev_labels in reversed(labels_by_iteration):
        component_mapping = labels.selectExpr("node AS component", "component AS final")
        joined = prev_labels.join(component_mapping, "component", "left")
        labels = settle(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with their smallest reachable id."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["high"], batch["low"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch([nodes, roots], ["node", "root"])
