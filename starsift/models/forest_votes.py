"""Vectorized random forest inference on Arrow batches of sparse vectors.

Spark ML's ``transform`` searches a row's sparse vector at every node it visits, about 2,000 times
per review. Batching these feature lookups across rows produces the same scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from starsift.models.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    flatten_with_offsets,
)
from starsift.sources.scratch import working_folder

# Maximum number of rows converted to dense vectors at a time.
_ROWS_PER_PASS = 64


@dataclass(frozen=True)
class ForestVotes:
    """A forest's nodes in columnar form. Both child indices of a leaf point to the leaf itself."""

    depth: int
    width: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "ForestVotes":
        """Extract the tree nodes by saving the Spark ML model and reading its Parquet data."""
        model_dir = working_folder(spark, "trees")
        model.save(model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            *["treeID", "id", "impurityStats"],
            "greatest(split.featureIndex, 0) AS feature",
            "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            "if(leftChild < 0, array(0, 0), array(leftChild - id, rightChild - id)) AS jumps",
        ).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        class_counts = lists_to_matrix(nodes["impurityStats"], model.numClasses)
        return cls(
            model.getMaxDepth(),
            model.numFeatures,
            np.flatnonzero(nodes["id"].to_numpy() == 0),
            nodes["feature"].to_numpy(),
            nodes["threshold"].to_numpy(),
            np.arange(len(nodes))[:, None] + lists_to_matrix(nodes["jumps"], 2),
            class_counts / class_counts.sum(axis=1, keepdims=True).clip(1),
        )

    def probabilities(self, vectors: pa.StructArray) -> pa.ListArray:
        """Return each vector's class probabilities, averaged over the leaves it reaches."""
        indices, offsets = flatten_with_offsets(vectors.field("indices"))
        values, _ = flatten_with_offsets(vectors.field("values"))
        row_starts = np.arange(len(vectors)) % _ROWS_PER_PASS * self.width
        flat_indices = row_starts.repeat(np.diff(offsets)) + indices
        dense = np.zeros(_ROWS_PER_PASS * self.width)
        raw_scores = np.empty((len(vectors), self.class_shares.shape[1]))
        for start in range(0, len(vectors), _ROWS_PER_PASS):
            end = min(start + _ROWS_PER_PASS, len(vectors))
            value_slice = slice(offsets[start], offsets[end])
            dense[flat_indices[value_slice]] = values[value_slice]
            leaves = self._leaves(dense, row_starts[start:end])
            raw_scores[start:end] = self.class_shares.take(leaves, axis=0).sum(axis=0)
            dense[flat_indices[value_slice]] = 0
        return matrix_to_lists(raw_scores / sum(raw_scores.T)[:, None])

    def _leaves(self, dense: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
        nodes = self.roots[:, None]
        for _ in range(self.depth):
            go_right = dense.take(
                self.features.take(nodes) + row_starts
            ) > self.thresholds.take(nodes)
            nodes = self.children.take(nodes + nodes + go_right)
        return nodes
