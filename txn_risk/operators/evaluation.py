"""Exact evaluation metrics for scored, labelled rows, grouped by `keys`.

Rows are first aggregated to counts per distinct score, which combines ties before the shuffle.
Cumulative sums in descending score order then give every metric at every threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from txn_risk.functions.metrics import (
    OUTCOMES,
    outcome_counts,
    classification_metrics,
    share,
    smoothed_f1,
)
from txn_risk.operators.ordering import numbered, running_sums
from txn_risk.schemas import LABEL, SCORE

CLASSES = ("frauds", "legitimate")
METRICS = (*OUTCOMES, "precision", "recall", "f1", "roc_auc", "average_precision")


def class_counts() -> list[Column]:
    """Return aggregate expressions for the `frauds` and `legitimate` counts."""
    return [
        count_if(col(LABEL) == label).alias(name)
        for name, label in zip(CLASSES, (1, 0))
    ]


def sums(*names: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def class_counts_by_score(scored: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count the fraud and legitimate rows at each distinct score."""
    return scored.groupBy(*keys, SCORE).agg(*class_counts())


def outcome_counts_by_score(
    scored: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Return the `class_counts_by_score` counts plus tn, fp, fn and tp for the recorded decisions."""
    return scored.groupBy(*keys, SCORE).agg(*class_counts(), *outcome_counts())


def with_cumulative_counts(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each class's count at or above the score (`running_<class>`) and total (`total_<class>`)."""
    return running_sums(score_counts, keys, [desc(SCORE)], CLASSES)


def auc_aggregates() -> list[Column]:
    """Return `roc_auc` and `average_precision` aggregates over cumulative counts; null where undefined.

    ROC AUC is the fraction of (fraud, legitimate) pairs ranked correctly, with ties counting half.
    Average precision is the mean precision at each fraud's score, without MLlib's interpolation.
    """
    cumulative_frauds = col("running_frauds")
    total_frauds = F.max("total_frauds").cast("double")
    correct_pairs = F.sum(col("legitimate") * (cumulative_frauds - col("frauds") / 2))
    precision_sum = F.sum(
        col("frauds")
        * (cumulative_frauds / (cumulative_frauds + col("running_legitimate")))
    )
    return [
        try_divide(correct_pairs, total_frauds * F.max("total_legitimate")).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, total_frauds).alias("average_precision"),
    ]


def compute_auc_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC and average precision, which do not require a decision column."""
    return (
        with_cumulative_counts(class_counts_by_score(scored, keys), keys)
        .groupBy(*keys)
        .agg(*auc_aggregates())
    )


def compute_metrics_from_counts(
    score_counts: DataFrame, keys: Sequence[str], *extra_sum_cols: str
) -> DataFrame:
    """Compute all `METRICS` from per-score outcome counts."""
    totals = (
        with_cumulative_counts(score_counts, keys)
        .groupBy(*keys)
        .agg(*sums(*extra_sum_cols, *OUTCOMES), *auc_aggregates())
    )
    return totals.withColumns(classification_metrics()).select(
        *keys, *extra_sum_cols, *METRICS
    )


def evaluate(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute all `METRICS` from rows with a score, a decision and a label."""
    return compute_metrics_from_counts(outcome_counts_by_score(scored, keys), keys)


def confusion_counts(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts (tn, fp, fn, tp), which do not require sorting."""
    return scored.groupBy(*keys).agg(*outcome_counts())


def threshold_curve(score_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts and metrics using each distinct score as an inclusive decision `threshold`."""
    counts = with_cumulative_counts(score_counts, keys).select(
        *keys,
        col(SCORE).alias("threshold"),
        col("running_frauds").alias("tp"),
        col("running_legitimate").alias("fp"),
        (col("total_frauds") - col("running_frauds")).alias("fn"),
        share(col("running_legitimate"), col("total_legitimate")).alias(
            "false_positive_rate"
        ),
    )
    metrics = counts.withColumns(classification_metrics())
    return metrics.withColumn("f1", smoothed_f1(col("precision"), col("recall")))


def best_thresholds(score_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the threshold that maximizes F1, with its counts and metrics. Ties use the lowest threshold."""
    candidate = struct((-col("f1")).alias("rank"), "threshold", "tp", "fp", "fn")
    best = (
        threshold_curve(score_counts, keys)
        .groupBy(*keys)
        .agg(F.min(candidate).alias("best"))
    )
    return (
        best.select(*keys, "best.*").drop("rank").withColumns(classification_metrics())
    )


def with_ranking_step(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `step` in descending score order: one per score with fraud, one per run of scores without.

    Order within a step does not affect the AUC metrics or the best threshold. Fraud is rare, so
    repeated computations are much cheaper on steps than on individual scores.
    """
    with_fraud_flag = score_counts.withColumn(
        "has_fraud", (col("frauds") > 0).cast("int")
    )
    cumulative = running_sums(with_fraud_flag, keys, [desc(SCORE)], ["has_fraud"])
    step = 2 * col("running_has_fraud") - col("has_fraud")
    return cumulative.select(*score_counts.columns, step.alias("step"))


def fraud_capture_at_budgets(
    scored: DataFrame, keys: Sequence[str], budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Compute exact fraud capture in the top-scoring rows per review budget, breaking ties by `event_id`."""
    ranked = numbered(
        scored.select(*keys, "event_id", SCORE, LABEL), keys, [desc(SCORE), "event_id"]
    )

    def build_budget_stats(budget: int) -> Column:
        in_budget = (col("position") - 1) * 1000 < col("group_rows") * budget
        return struct(
            lit(budget).alias("budget_per_mille"),
            count_if(in_budget).alias("reviewed"),
            F.min(when(in_budget, col(SCORE))).alias("lowest_score"),
            count_if(in_budget & (col(LABEL) == 1)).alias("frauds_caught"),
        )

    totals = ranked.groupBy(*keys).agg(
        array(*map(build_budget_stats, budgets_per_mille)).alias("budgets"),
        *class_counts(),
    )
    caught = col("frauds_caught")
    return (
        totals.select(*keys, inline("budgets"), "frauds")
        .withColumns(
            {
                "precision": share(caught, col("reviewed")),
                "recall": share(caught, col("frauds")),
            }
        )
        .drop("frauds")
    )
