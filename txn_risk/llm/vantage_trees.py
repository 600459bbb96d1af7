"""An exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node splits fingerprints by their distance to a vantage point. By the triangle inequality, two
fingerprints at most r apart differ by at most r in that distance. The inner branch therefore extends r
past the boundary, so no cross-branch comparisons are needed. The top levels of a tree partition the
fingerprints into overlapping shards, and each task builds the remaining subtree for its shard.

Overlap compounds with depth: over all 64 bits at r = 3, work grows as n^1.6. However, a pair within r bits
is within r // 2 on at least one 32-bit half, so one tree per half narrows the overlaps and scales as n^1.2.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txn_risk.llm.components import merge_labels

HALF_MASKS = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))
ALL_BITS = HALF_MASKS[0] | HALF_MASKS[1]

SHARD_SIZE = 32_768
SAMPLE_SIZE = 200_000
MIN_SAMPLES_PER_SHARD = 16
LEAF_SIZE = 384
VANTAGE_CANDIDATES = 8
TRIAL_POINTS = 512
COMPARISONS_PER_STEP = 2**20

EDGE_SCHEMA = "node long, lower long"


def close_pairs(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs of rows whose fingerprints differ in at most `radius` bits, as `node` and `lower` ids.

    `fingerprints_df` must have unique `node` and unique `fingerprint` values, and should be materialised.
    """
    return _search_shards(
        fingerprints_df, radius, shard_size, _collect_unique_pairs
    ).distinct()


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same connected components as `close_pairs`, but at most one per row in each shard."""
    return _search_shards(fingerprints_df, radius, shard_size, _spanning_forest)


@dataclass(frozen=True)
class _Split:
    vantage: np.uint64
    mask: np.uint64
    boundary: int
    overlap: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.boundary + self.overlap, distance > self.boundary


def _best_split(
    points: np.ndarray, half: int, radius: int, max_share: float
) -> _Split | None:
    """Return a split whose larger branch has at most roughly `max_share` of the points, or None if none is found.

    If the points are too similar on this tree's half of the bits, fall back to all bits with the full overlap.
    """
    sample = points[:: max(1, len(points) // TRIAL_POINTS)]
    candidates = sample[:: max(1, len(sample) // VANTAGE_CANDIDATES)]
    for mask, overlap in ((HALF_MASKS[half], radius // 2), (ALL_BITS, radius)):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & mask)
        bins = distances + 65 * np.arange(len(candidates))[:, None]
        cumulative_counts = (
            np.bincount(bins.ravel(), minlength=65 * len(candidates))
            .reshape(-1, 65)
            .cumsum(axis=1)
        )
        max_branch_sizes = np.maximum(
            cumulative_counts[:, overlap:],
            len(sample) - cumulative_counts[:, : 65 - overlap],
        )
        best, boundary = np.unravel_index(
            max_branch_sizes.argmin(), max_branch_sizes.shape
        )
        if max_branch_sizes[best, boundary] <= max_share * len(sample):
            return _Split(candidates[best], mask, int(boundary), overlap)
    return None


def _build_partition_tree(
    sample: np.ndarray,
    half: int,
    radius: int,
    leaf_size: float,
    shard_ids: Iterator[int],
):
    """Recursively build the tree, returning a shard id for a leaf or a split with its two subtrees."""
    split = (
        _best_split(sample, half, radius, max_share=0.8)
        if len(sample) > leaf_size
        else None
    )
    if split is None:
        return next(shard_ids)
    return split, [
        _build_partition_tree(sample[side], half, radius, leaf_size, shard_ids)
        for side in split.sides(sample)
    ]


def _route_to_shards(
    tree, points: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, rows
    elif len(rows):
        split, subtrees = tree
        for subtree, side in zip(subtrees, split.sides(points[rows])):
            yield from _route_to_shards(subtree, points, rows[side])


def _search_pairs(
    points: np.ndarray, rows: np.ndarray, half: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (higher, lower) pairs of `rows` within `radius`. Pairs in an overlap may be duplicated."""
    # Two branches with over 70% of the rows each would need more comparisons than their parent.
    if len(rows) > LEAF_SIZE and (
        split := _best_split(points[rows], half, radius, max_share=0.7)
    ):
        for side in split.sides(points[rows]):
            yield from _search_pairs(points, rows[side], half, radius)
        return
    leaf = points[rows]
    step = max(1, COMPARISONS_PER_STEP // len(rows))
    for start in range(0, len(rows), step):
        within_radius = (
            np.bitwise_count(leaf[start : start + step, None] ^ leaf[: start + step])
            <= radius
        )
        higher, lower = np.divmod(np.flatnonzero(within_radius), within_radius.shape[1])
        is_ordered = higher + start > lower
        yield rows[higher[is_ordered] + start], rows[lower[is_ordered]]


def _collect_unique_pairs(found: Iterator, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(
        np.unique(np.concatenate([higher * size + lower for higher, lower in found])),
        size,
    )


def _spanning_forest(found: Iterator, size: int) -> tuple[np.ndarray, np.ndarray]:
    labels = np.arange(size)
    for higher, lower in found:
        labels = merge_labels(labels, higher, lower)
    non_roots = np.flatnonzero(labels != np.arange(size))
    return non_roots, labels[non_roots]


def _search_shards(
    fingerprints_df: DataFrame, radius: int, shard_size: int, reduce_pairs: Callable
) -> DataFrame:
    if not 0 <= radius <= 64:
        raise ValueError("the distance must be from 0 to 64 bits")
    # The sample only affects shard balance; any tree finds every pair.
    fraction = min(
        1.0, SAMPLE_SIZE / max(fingerprints_df.count(), 1), TRIAL_POINTS / shard_size
    )
    sample = (
        fingerprints_df.sample(fraction, seed=0)
        .select("fingerprint")
        .toArrow()[0]
        .to_numpy()
        .view(np.uint64)
    )
    leaf_size = max(fraction * shard_size, MIN_SAMPLES_PER_SHARD)
    trees = [
        _build_partition_tree(sample, half, radius, leaf_size, itertools.count(half, 2))
        for half in (0, 1)
    ]

    def assign_shards(batches):
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree in trees:
                if assignments := list(
                    _route_to_shards(tree, points, np.arange(len(points)))
                ):
                    shard_ids, rows = zip(*assignments)
                    shard_column = pa.array(np.repeat(shard_ids, list(map(len, rows))))
                    yield batch.take(np.concatenate(rows)).append_column(
                        "shard", shard_column
                    )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        pair_batches = _search_pairs(
            points, np.arange(len(points)), shard["shard"][0].as_py() % 2, radius
        )
        higher, lower = reduce_pairs(pair_batches, len(points))
        return pa.table({"node": nodes[higher], "lower": nodes[lower]})

    sharded_df = fingerprints_df.select("node", "fingerprint").mapInArrow(
        assign_shards, "node long, fingerprint long, shard long"
    )
    return sharded_df.groupBy("shard").applyInArrow(search_shard, EDGE_SCHEMA)
