"""Gradient boosting for log loss, with one Spark aggregation per tree level.

Training examples are cached on the executors in columnar blocks, at 10 bytes per row. Each pass aggregates
residuals into per-node histograms, and only these are sent to the driver, which selects the splits. Only the
smaller sibling's histogram is computed; the larger one's is derived by subtracting it from the parent's.
"""

import math
import operator
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from txn_risk.models.binning import Bins, coalesce_batches
from txn_risk.models.blocks import (
    Bundles,
    bundle_features,
    subsample_rows,
    build_block,
    sum_per_bin,
    places,
    unbundle_features,
)
from txn_risk.models.forest import Node
from txn_risk.models.workers import prepare_for_short_tasks
from txn_risk.schemas import LABEL
from txn_risk.session import get_shared_dir

RESIDUAL_UNIT = 2.0**-24
"""Residuals are quantised to multiples of this, so their sums do not depend on partitioning."""

COUNT_BITS = 14
MAX_COUNT = 2**COUNT_BITS - 1
"""Maximum number of legitimate rows whose residual sum and count can be packed losslessly into one double."""

MAX_BINS_PER_PASS = 100_000
"""A tree level is aggregated in multiple passes if nodes * bins exceeds this limit."""

MAX_RESULTS_MERGED_AT_ONCE = 64
TICKETS = 2**16


@dataclass(frozen=True)
class Tree:
    """A tree over bin indices. `splits` maps a node ID to (feature index, bin index, is categorical, left child ID).

    A row goes to the right child if its bin is above the split's (numeric) or equal to it (categorical).
    """

    splits: dict[int, tuple[int, int, bool, int]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def stored_nodes(self, tree_id: int, bins: Bins) -> list[Node]:
        """Convert the tree to nodes that split on raw feature values instead of bin indices."""
        nodes = [Node(tree_id, node, leaf=value) for node, value in self.leaves.items()]
        for node, (feature, code, is_categorical, left) in self.splits.items():
            name = bins.features[feature]
            condition = (
                (bins.texts[name][code], 0.5)
                if is_categorical
                else (None, bins.cuts[name][code])
            )
            nodes.append(Node(tree_id, node, name, *condition, left, left + 1))
        return sorted(nodes)


class Booster:
    """Fits each tree to the residuals of the previous trees. Call `close` to unpersist the cached rows."""

    def __init__(
        self,
        rows: DataFrame,
        bins: Bins,
        fraud_weight: float,
        seed: int,
        num_partitions: int,
    ):
        self._spark = rows.sparkSession
        self._fraud_weight = fraud_weight
        self._random = np.random.default_rng(seed % 2**64)
        self._tasks = num_partitions
        self._widths = bins.widths
        self._bundles = bundle_features(bins.widths)
        # These four arrays have one entry per bin, concatenated across all features.
        self._feature = np.repeat(np.arange(len(self._widths)), self._widths)
        self._code = np.concatenate([np.arange(width) for width in self._widths])
        self._is_text = self._feature >= len(bins.cuts)
        self._slot = np.cumsum(self._is_text | (self._code == 0)) - 1

        get_shared_dir(self._spark)
        sampling_key = pmod(xxhash64("trans_num", lit(seed)), TICKETS).alias("ticket")
        partitioned_df = rows.select(*bins.features, LABEL, sampling_key).repartition(
            num_partitions, "ticket"
        )
        blocks_df = partitioned_df.sortWithinPartitions("ticket").mapInArrow(
            partial(_serialize_blocks, bins), "block binary"
        )
        self._blocks = blocks_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._blocks.checkpoint()
        self._earlier_blocks = self._checkpoint = None

    def add_tree(
        self, max_depth: int, step: float, row_fraction: float, column_fraction: float
    ) -> Tree:
        """Fit a least-squares tree to the residuals, and add `step` times its leaf means to the margins.

        Samples `row_fraction` of the rows per tree and `column_fraction` of the encoded features per node.
        """
        draw = (
            int(self._random.integers(TICKETS)) | 1,
            math.ceil(row_fraction * TICKETS) - 1,
        )
        tree = Tree()
        histograms = {0: self._sums(tree, [0], draw)[0]}
        totals = {0: self._total(histograms[0])}
        for depth in range(1, max_depth + 1):
            smaller_children, parent_histograms = [], {}
            for node, histogram in sorted(histograms.items()):
                if best_split := self._best_split(histogram, column_fraction):
                    condition, left_total = best_split
                    left = 2 * len(tree.splits) + 1
                    right = 2 * len(tree.splits) + 2
                    tree.splits[node] = (*condition, left)
                    totals[left], totals[right] = (
                        left_total,
                        totals.pop(node) - left_total,
                    )
                    smaller, larger = sorted(
                        (left, right), key=lambda child: totals[child][0]
                    )
                    smaller_children.append(smaller)
                    parent_histograms[larger] = histogram
            if depth < max_depth:
                histograms = dict(
                    zip(smaller_children, self._sums(tree, smaller_children, draw))
                )
                histograms |= {
                    larger: parent - histograms[smaller]
                    for smaller, (larger, parent) in zip(
                        smaller_children, parent_histograms.items()
                    )
                }
        tree.leaves.update(
            {node: step * float(self._mean(total)) for node, total in totals.items()}
        )

        self._release_earlier()
        self._earlier_blocks = self._blocks
        updated_blocks = self._blocks.map(
            partial(_update_margins, tree.splits, tree.leaves, self._bundles)
        )
        self._blocks = updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return tree

    def checkpoint(self) -> None:
        """Checkpoint the blocks to the shared directory on the next pass, truncating their lineage."""
        self._blocks.checkpoint()

    def close(self) -> None:
        self._release_earlier()
        self._blocks.unpersist()
        self._remove_checkpoint()

    def _sums(
        self, tree: Tree, nodes: Sequence[int], draw: tuple[int, int]
    ) -> list[np.ndarray]:
        """Return each node's histogram of sampled rows: row count, fraud count and weighted residual sum per bin."""
        histograms = []
        nodes_per_pass = max(1, MAX_BINS_PER_PASS // len(self._code))
        for start in range(0, len(nodes), nodes_per_pass):
            node_batch = nodes[start : start + nodes_per_pass]
            aggregate_partition = partial(
                _bin_sums,
                tree.splits,
                node_batch,
                draw,
                self._bundles,
                self._fraud_weight,
            )
            if self._tasks <= MAX_RESULTS_MERGED_AT_ONCE:
                histograms.extend(
                    sum(
                        self._spark.sparkContext.runJob(
                            self._blocks, aggregate_partition
                        )
                    )
                )
            else:
                histograms.extend(
                    self._blocks.mapPartitions(aggregate_partition).treeReduce(
                        operator.add
                    )
                )
        return histograms

    def _best_split(
        self, histogram: np.ndarray, column_fraction: float
    ) -> tuple[tuple, np.ndarray] | None:
        """Return the split that most reduces weighted squared error and its left child's totals; None if no gain."""
        num_slots = self._slot[-1] + 1
        is_sampled = self._random.permutation(num_slots) < math.ceil(
            column_fraction * num_slots
        )
        total = self._total(histogram)[:, None]
        # The bins of every feature sum to the same total.
        left = np.where(
            self._is_text,
            total - histogram,
            histogram.cumsum(axis=1) - self._feature * total,
        )
        right = total - left
        mean_diff = np.abs(self._mean(left) - self._mean(right))
        is_valid = (
            is_sampled[self._slot]
            & (left[0] > 0)
            & (right[0] > 0)
            & (mean_diff > RESIDUAL_UNIT)
        )
        if not is_valid.any():
            return None
        best_bin = np.argmax(
            is_valid * self._weight(left) * self._weight(right) * mean_diff**2
        )
        return (
            int(self._feature[best_bin]),
            int(self._code[best_bin]),
            bool(self._is_text[best_bin]),
        ), left[:, best_bin]

    def _total(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self._widths[0]].sum(axis=1)

    def _weight(self, stats: np.ndarray) -> np.ndarray:
        return stats[0] - stats[1] + self._fraud_weight * stats[1]

    def _mean(self, stats: np.ndarray) -> np.ndarray:
        return (
            stats[2]
            * RESIDUAL_UNIT
            / np.where(stats[0] > 0, self._weight(stats), np.inf)
        )

    def _release_earlier(self) -> None:
        """Release the previous blocks and any superseded checkpoint once the current blocks are materialised."""
        if self._earlier_blocks is not None:
            self._earlier_blocks.unpersist()
        if self._blocks.isCheckpointed():
            self._remove_checkpoint()
            self._checkpoint = self._blocks.getCheckpointFile()

    def _remove_checkpoint(self) -> None:
        """Delete this booster's checkpoint. Spark would otherwise keep every checkpoint until training ends."""
        if self._checkpoint:
            checkpoint_path = self._spark._jvm.org.apache.hadoop.fs.Path(
                self._checkpoint
            )
            checkpoint_path.getFileSystem(
                self._spark._jsc.hadoopConfiguration()
            ).delete(checkpoint_path, True)
            self._checkpoint = None


def with_tree_score(
    rows: DataFrame, bins: Bins, trees: Sequence[Tree], name: str
) -> DataFrame:
    """Add a score column by evaluating the trees on bin indices, without converting them to the stored format."""

    def score_batches(batches):
        for block in coalesce_batches(batches):
            codes = bins.codes(block)
            margins = np.zeros(len(block))
            for tree in trees:
                margins += _leaf_values(tree.splits, tree.leaves, codes, margins.dtype)
            yield from block.append_column(
                name, pa.array((1 + np.tanh(margins / 2)) / 2)
            ).to_batches()

    return rows.mapInArrow(
        score_batches, StructType([*rows.schema, StructField(name, DoubleType())])
    )


def _serialize_blocks(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build columnar blocks from the batches and pickle each into a single binary value."""
    bundles = bundle_features(bins.widths)
    for table in coalesce_batches(batches):
        rows = table.sort_by([(LABEL, "descending")])
        block = build_block(
            bundles,
            bins.codes(rows),
            np.count_nonzero(rows[LABEL]),
            rows["ticket"].to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _bin_sums(
    splits: Mapping,
    nodes: Sequence[int],
    draw: tuple[int, int],
    bundles: Bundles,
    fraud_weight: float,
    blocks,
) -> Iterator[np.ndarray]:
    """Compute one partition's partial histograms for `Booster._sums`."""
    prepare_for_short_tasks()
    widths = [math.prod(bundle) for bundle in bundles]
    histograms = [np.zeros((3, len(nodes) * width)) for width in widths]
    index_dtype = np.min_scalar_type(len(nodes) * max(widths))
    for columns, fraud_count, sampling_keys, margins in blocks:
        node_positions = places(
            splits,
            unbundle_features(bundles, columns),
            nodes,
            subsample_rows(sampling_keys, *draw),
        )
        active_rows = np.flatnonzero(node_positions > 0)
        fraud_rows, *legitimate_chunks = np.split(
            active_rows,
            range(active_rows.searchsorted(fraud_count), len(active_rows), MAX_COUNT),
        )
        for rows in (fraud_rows, *legitimate_chunks):
            residuals = (
                np.tanh(margins.take(rows, mode="wrap") / 2).astype(float) + 1
            ) * (-0.5 / RESIDUAL_UNIT)
            if rows is fraud_rows:
                residuals = (residuals + 1 / RESIDUAL_UNIT) * fraud_weight
            node_indices = (
                node_positions.take(rows, mode="wrap").astype(index_dtype) - 1
            )
            bundle_codes = (column.take(rows, mode="wrap") for column in columns)
            bin_indices = (
                node_indices * width + codes
                for codes, width in zip(bundle_codes, widths)
            )
            _update_histograms(
                histograms, bin_indices, np.rint(residuals), int(rows is fraud_rows)
            )
    legitimate_counts, fraud_counts, residual_sums = np.split(
        sum_per_bin(bundles, histograms), 3
    )
    yield np.stack(
        [legitimate_counts + fraud_counts, fraud_counts, residual_sums], axis=1
    )


def _update_histograms(
    histograms: Sequence[np.ndarray],
    bin_indices: Iterable[np.ndarray],
    residuals: np.ndarray,
    label: int,
) -> None:
    """Accumulate rows of one class into each column's histogram of class counts and residual sums."""
    packed_weights = residuals * 2**COUNT_BITS + 1
    for histogram, indices in zip(histograms, bin_indices):
        if label or len(indices) < histogram.shape[1]:
            np.add.at(histogram[label], indices, 1.0)
            np.add.at(histogram[2], indices, residuals)
        else:
            packed_sums = np.bincount(
                indices, packed_weights, histogram.shape[1]
            ).astype(np.int64)
            histogram[0] += packed_sums & MAX_COUNT
            histogram[2] += packed_sums >> COUNT_BITS


def _update_margins(
    splits: Mapping, leaves: Mapping[int, float], bundles: Bundles, block: tuple
) -> tuple:
    prepare_for_short_tasks()
    columns, fraud_count, sampling_keys, margins = block
    margin_deltas = _leaf_values(
        splits, leaves, unbundle_features(bundles, columns), margins.dtype
    )
    return columns, fraud_count, sampling_keys, margins + margin_deltas


def _leaf_values(
    splits: Mapping, leaves: Mapping[int, float], codes: Sequence[np.ndarray], dtype
) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    leaf_positions = places(splits, codes, list(leaves), np.ones(len(codes[0]), bool))
    return np.array([0, *leaves.values()], dtype).take(leaf_positions, mode="wrap")
