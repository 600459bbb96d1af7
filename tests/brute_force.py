"""Simple, unoptimised reference implementations of the library's distributed computations."""

import math

import numpy as np

from txn_risk.schemas import LABEL, NUMERIC_FEATURES, TEXT_FEATURES


def roc_auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not (len(positives) and len(negatives)):
        return None
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return float(doubled_ranks.mean() / 2 / len(negatives))


def average_precision(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    all_scores = np.sort(-scores)
    positives = np.sort(-scores[labels == 1])
    if not len(positives):
        return None
    return float(
        np.mean(
            positives.searchsorted(positives, "right")
            / all_scores.searchsorted(positives, "right")
        )
    )


def f1(scores, labels, threshold):
    y_pred = np.asarray(scores) >= threshold
    y_true = np.asarray(labels) == 1
    return float(2 * (y_pred & y_true).sum() / max(y_pred.sum() + y_true.sum(), 1))


def model_score(model, features, trees=math.inf):
    """Score a single row by evaluating the model's linear terms and traversing its trees."""

    def get_feature_value(term_or_node):
        value = features[term_or_node.feature]
        return (
            value
            if term_or_node.match_text is None
            else float(value == term_or_node.match_text)
        )

    margin = model.intercept + sum(
        t.weight * (get_feature_value(t) - t.center) / t.spread for t in model.terms
    )
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    for node in model.nodes:
        if node.node_no == 0 and node.tree_no < trees:
            while node.leaf is None:
                node = nodes[
                    node.tree_no,
                    (
                        node.below_node
                        if get_feature_value(node) < node.cut
                        else node.other_node
                    ),
                ]
            margin += node.leaf
    return 1 / (1 + math.exp(-margin))


class NewtonLogistic:
    """Class-balanced, L2-regularised logistic regression, solved to convergence with Newton's method."""

    def __init__(self, records):
        numeric = self._numbers(records)
        self.center = numeric.mean(axis=0)
        self.spread = np.where(np.ptp(numeric, axis=0), numeric.std(axis=0), 1)
        self.values = [
            (name, category)
            for name in TEXT_FEATURES
            for category in sorted({r[name] for r in records})
        ]
        x = self._matrix(records)
        y = np.array([record[LABEL] for record in records])
        weights = len(y) / (2 * np.bincount(y)[y])
        penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
        self.coefficients = np.zeros(x.shape[1])
        for _ in range(100):
            p = 1 / (1 + np.exp(-x @ self.coefficients))
            gradient = x.T @ (weights * (p - y)) + penalty @ self.coefficients
            step = np.linalg.solve(
                (x.T * weights * p * (1 - p)) @ x + penalty, gradient
            )
            self.coefficients -= step / max(1, np.abs(step).max())
        assert np.abs(step).max() < 1e-9

    def scores(self, records):
        return 1 / (1 + np.exp(-self._matrix(records) @ self.coefficients))

    def _numbers(self, records):
        return np.array(
            [[record[name] for name in NUMERIC_FEATURES] for record in records], float
        )

    def _matrix(self, records):
        one_hot = [
            [record[name] == category for name, category in self.values]
            for record in records
        ]
        scaled = (self._numbers(records) - self.center) / self.spread
        return np.column_stack([np.ones(len(records)), scaled, one_hot])
