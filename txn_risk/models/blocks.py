"""Compact blocks of binned examples, cached during boosting and scanned once per tree level.

A block is (columns, fraud count, run-length encoded sampling keys, margins), with fraud rows first. It is a
plain tuple because executors may not have this package. `Bundles` lists the bin counts of each column's features.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np

BYTE_VALUES = 256

Bundles = Sequence[Sequence[int]]


def bundle_features(widths: Sequence[int]) -> Bundles:
    """Bundle adjacent features into one column when all combinations of their bins fit in a byte."""
    bundles = []
    for width in widths:
        if bundles and math.prod(bundles[-1]) * width < BYTE_VALUES:
            bundles[-1].append(width)
        else:
            bundles.append([width])
    return bundles


def build_block(
    bundles: Bundles, codes: np.ndarray, fraud_count: int, sampling_keys: np.ndarray
) -> tuple:
    """Build the initial block, with bundled columns, run-length encoded sampling keys and zero margins."""
    features = iter(codes)
    columns = [
        _downcast(np.ravel_multi_index([next(features) for _ in widths], widths))
        for widths in bundles
    ]
    starts = np.flatnonzero(np.diff(sampling_keys, prepend=-1))
    key_runs = (
        sampling_keys[starts].astype(np.uint16),
        _downcast(np.diff(starts, append=len(sampling_keys))),
    )
    return columns, fraud_count, key_runs, np.zeros(len(sampling_keys), np.float32)


def subsample_rows(key_runs: tuple, multiplier: int, threshold: int) -> np.ndarray:
    """Return a tree's row mask. An odd `multiplier` permutes the sampling keys; those up to `threshold` are selected."""
    sampling_keys, run_lengths = key_runs
    return np.repeat(sampling_keys * np.uint16(multiplier) <= threshold, run_lengths)


def unbundle_features(
    bundles: Bundles, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Decode bundled columns into per-feature bin indices."""
    codes = []
    for column, widths in zip(columns, bundles):
        trailing_codes = []
        for width in reversed(widths[1:]):
            quotient = column // width
            column, trailing_codes = quotient, [
                column - quotient * width,
                *trailing_codes,
            ]
        codes += [column, *trailing_codes]
    return codes


def sum_per_bin(bundles: Bundles, histograms: Sequence[np.ndarray]) -> np.ndarray:
    """Marginalise each column's (groups, values) histogram into per-bin sums, concatenated across all features."""
    marginals = []
    for histogram, widths in zip(histograms, bundles):
        axes = range(1, len(widths) + 1)
        marginals += [
            histogram.reshape(-1, *widths).sum(axis=tuple(set(axes) - {feature_axis}))
            for feature_axis in axes
        ]
    return np.hstack(marginals)


def places(
    splits: Mapping,
    codes: Sequence[np.ndarray],
    nodes: Sequence[int],
    row_mask: np.ndarray,
) -> np.ndarray:
    """Return the 1-based position in `nodes` of the leaf each selected row reaches, or 0 for all other rows.

    Rows are routed through the tree as bitsets, and the positions are assembled from one bit plane per binary digit.
    """
    node_positions = {node: position for position, node in enumerate(nodes, 1)}
    root_rows = np.packbits(row_mask, bitorder="little")
    bit_planes = [np.zeros_like(root_rows) for _ in range(len(nodes).bit_length())]
    stack = [(0, root_rows)]
    while stack:
        node, rows = stack.pop()
        if node in splits:
            feature, code, is_text, left_child = splits[node]
            goes_right = codes[feature] == code if is_text else codes[feature] > code
            right_rows = rows & np.packbits(goes_right, bitorder="little")
            stack += [(left_child, rows ^ right_rows), (left_child + 1, right_rows)]
        elif node in node_positions:
            for bit, plane in enumerate(bit_planes):
                if node_positions[node] >> bit & 1:
                    plane |= rows
    positions = np.zeros(len(row_mask), np.min_scalar_type(len(nodes)))
    for plane in reversed(bit_planes):
        positions += positions
        positions += np.unpackbits(plane, count=len(row_mask), bitorder="little")
    return positions


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
