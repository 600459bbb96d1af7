"""Local (single-task) and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from txn_risk.session import materialize


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components joined by the given edges. `labels` maps each node to its component's minimum node."""
    while True:
        labels_differ = labels[left] != labels[right]
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        if not len(left):
            return labels
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given edges from a `node` to a `lower` one.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count
    and converge in O(log^2 n) iterations even on a long chain. No step collects a node's neighbours: minima are
    aggregated before the shuffle, and the joins are eligible for adaptive query execution's skew handling.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("lower").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _min_neighbours(edges, "via"), col("lower") == col("via"), "left"
    )
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    return joined.select(source_node.alias("node"), col("lowest").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(posexplode(array("lower", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return not degrees.filter("points = 1 AND degree > 1").count()
