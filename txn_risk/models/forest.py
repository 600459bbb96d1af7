"""Vectorised batch scoring of tree ensembles using leaf bitmasks.

Each leaf is one bit. For each feature, a lookup table maps every interval between split thresholds
to a bitmask of the leaves reachable from that interval. AND-ing one bitmask per feature leaves
exactly one bit set per tree (Lucchese et al., "QuickScorer", SIGIR 2015).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
FULL_WORD = 2**WORD_BITS - 1
TREES_PER_GROUP = 64
ROWS_PER_STEP = 1024


class Node(NamedTuple):
    """A split node, or a leaf if `leaf` is set. Rows go to `below_node` if x < `cut`.

    x is the feature value or, if `match_text` is set, 1 when the feature equals it and 0 otherwise.
    """

    tree_no: int
    node_no: int
    feature: str | None = None
    match_text: str | None = None
    cut: float | None = None
    below_node: int | None = None
    other_node: int | None = None
    leaf: float | None = None

    @property
    def input(self) -> str:
        """The name of the split's input array. A feature may be used as both numeric and categorical."""
        return self.feature if self.match_text is None else f"{self.feature}_text"


class Forest:
    """An ensemble of trees of any depth, with precomputed lookup tables for scoring.

    Scoring takes one array per key of `inputs`, which maps input names to features. Categories are encoded
    as their 1-based index in `texts[name]`, or 0 for any other value.
    """

    def __init__(self, nodes: Sequence[Node]):
        trees, texts = defaultdict(dict), defaultdict(set)
        for node in nodes:
            trees[node.tree_no][node.node_no] = node
            if node.leaf is None and node.match_text is not None:
                texts[node.input].add(node.match_text)
        self.inputs = {node.input: node.feature for node in nodes if node.leaf is None}
        self.texts = {feature: sorted(values) for feature, values in texts.items()}
        self.tree_count = len(trees)
        sorted_trees = [trees[tree_id] for tree_id in sorted(trees)]
        self._groups = [
            _TreeGroup(sorted_trees[start : start + TREES_PER_GROUP], self.texts)
            for start in range(0, len(sorted_trees), TREES_PER_GROUP)
        ]

    def margins(self, inputs: Mapping[str, np.ndarray], num_rows: int) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        total = np.zeros(num_rows)
        for group in self._groups:
            for batch in _batch_slices(num_rows):
                total[batch] += group.word_values(inputs, batch).sum(axis=1)
        return total

    def leaves(
        self, inputs: Mapping[str, np.ndarray], num_rows: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and its (rows, trees) matrix of leaf values."""
        for batch in _batch_slices(num_rows):
            leaf_values = [
                np.add.reduceat(
                    group.word_values(inputs, batch), group.first_words, axis=1
                )
                for group in self._groups
            ]
            yield batch, np.hstack(leaf_values)


class _TreeGroup:
    """Lookup tables for a group of trees. Grouping keeps them linear in model size and within the CPU cache."""

    def __init__(
        self, trees: Sequence[Mapping[int, Node]], texts: Mapping[str, list[str]]
    ):
        leaves, splits, self.first_words = [], [], []

        def visit(tree: Mapping[int, Node], node: Node) -> range:
            start = len(leaves)
            if node.leaf is None:
                left_leaves, right_leaves = (
                    visit(tree, tree[child])
                    for child in (node.below_node, node.other_node)
                )
                splits.append((node, left_leaves, right_leaves))
            else:
                leaves.append(node.leaf)
            return range(start, len(leaves))

        padding_ranges = []
        for tree in trees:
            self.first_words.append(len(leaves) // WORD_BITS)
            end = visit(tree, tree[0]).stop
            leaves += [0.0] * (-end % WORD_BITS)
            padding_ranges.append(range(end, len(leaves)))

        num_words = len(leaves) // WORD_BITS
        self.all_leaves = np.full((1, num_words), FULL_WORD, np.uint64)
        for padding in padding_ranges:
            _clear_leaf_bits(self.all_leaves, slice(None), padding)
        # A word with no bits set indexes the zero padding at the end of its row.
        self.values = np.pad(
            np.reshape(leaves, (num_words, WORD_BITS)), ((0, 0), (0, 1))
        ).ravel()
        self.word_starts = np.arange(num_words) * (WORD_BITS + 1)

        self.cuts, self.reachable = {}, {}
        for feature in {node.input for node, _, _ in splits}:
            self._tabulate(
                feature,
                [s for s in splits if s[0].input == feature],
                texts.get(feature),
            )

    def _tabulate(self, feature: str, splits: list, texts: list[str] | None) -> None:
        """Build one bitmask per category or threshold interval by evaluating the splits on a representative value."""
        if texts is None:
            self.cuts[feature] = np.unique([node.cut for node, _, _ in splits])
            samples = np.append(-np.inf, self.cuts[feature])
        else:
            samples = np.arange(len(texts) + 1)
        bitmasks = self.reachable[feature] = self.all_leaves.repeat(
            len(samples), axis=0
        )
        for node, left_leaves, right_leaves in splits:
            x = (
                samples
                if texts is None
                else samples == texts.index(node.match_text) + 1
            )
            _clear_leaf_bits(bitmasks, x < node.cut, right_leaves)
            _clear_leaf_bits(bitmasks, x >= node.cut, left_leaves)

    def word_values(self, inputs: Mapping[str, np.ndarray], batch: slice) -> np.ndarray:
        """Return the exit leaf's value per row and 64-bit word, or 0 if that leaf is in another word."""
        leaf_mask = self.all_leaves.repeat(batch.stop - batch.start, axis=0)
        for feature, bitmasks in self.reachable.items():
            x = inputs[feature][batch]
            indices = (
                self.cuts[feature].searchsorted(x, "right")
                if feature in self.cuts
                else x
            )
            leaf_mask &= bitmasks.take(indices, axis=0)
        leaf_mask -= np.uint64(1)
        return self.values.take(self.word_starts + np.bitwise_count(leaf_mask))


def _clear_leaf_bits(bitmasks: np.ndarray, row_selector, leaves: range) -> None:
    """Clear the bits for `leaves` in the selected rows of `bitmasks`."""
    bits = (1 << leaves.stop) - (1 << leaves.start)
    for word in range(leaves.start // WORD_BITS, math.ceil(leaves.stop / WORD_BITS)):
        bitmasks[row_selector, word] &= np.uint64(
            (~bits >> (word * WORD_BITS)) & FULL_WORD
        )


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, min(start + ROWS_PER_STEP, num_rows))
        for start in range(0, num_rows, ROWS_PER_STEP)
    ]
