"""Fraud decisions, confusion matrix outcomes, and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from txn_risk.schemas import DECISION, LABEL, SCORE

# Maps each confusion matrix outcome to its (label, decision) pair.
OUTCOMES = {"tn": (0, False), "fp": (0, True), "fn": (1, False), "tp": (1, True)}

# Keeps F1 defined along a threshold sweep where precision and recall are both 0.
F1_SMOOTHING = 1e-10


def meets_threshold(threshold: float | Column, score_col: str = SCORE) -> Column:
    """Return whether to flag a payment as fraud. A score equal to the threshold is flagged."""
    return col(score_col) >= threshold


def decision_label(flagged: Column) -> Column:
    """Map a boolean decision to 'fraud' or 'legitimate'."""
    return when(flagged, "fraud").when(~flagged, "legitimate")


def has_outcome(name: str, label_col: str = LABEL) -> Column:
    """Return true where the label and decision match the outcome `name`."""
    actual, flagged = OUTCOMES[name]
    return (col(label_col) == actual) & (col(DECISION) == flagged)


def outcome(label_col: str = LABEL) -> Column:
    """Classify each row as 'tn', 'fp', 'fn' or 'tp', or null if it has no valid label."""
    return coalesce(*[when(has_outcome(name, label_col), name) for name in OUTCOMES])


def outcome_counts(label_col: str = LABEL) -> list[Column]:
    """Return the count aggregates tn, fp, fn and tp. Rows without a valid label are excluded."""
    return [count_if(has_outcome(name, label_col)).alias(name) for name in OUTCOMES]


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 where `denominator` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def classification_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 from the columns tp, fp and fn."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return {
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }


def smoothed_f1(precision: Column, recall: Column) -> Column:
    """Compute the smoothed F1 used to rank thresholds. Floating-point operation order affects near ties."""
    return lit(2) * precision * recall / (precision + recall + F1_SMOOTHING)
