"""Evaluate and analyse stored models by scoring labelled examples."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from txn_risk.models.forest import Forest
from txn_risk.models.stored import FraudModel, input_arrays
from txn_risk.operators.evaluation import (
    METRICS,
    compute_auc_metrics,
    class_counts,
    evaluate,
    sums,
)
from txn_risk.operators.sampling import shuffled
from txn_risk.operators.scoring import Scorer, score_with_models
from txn_risk.schemas import FEATURES, LABEL, SCORE
from txn_risk.session import materialize, create_small_dataframe

NUM_PERMUTATIONS = 32

_EMPTY_METRICS = {
    **dict.fromkeys(METRICS, 0),
    "roc_auc": None,
    "average_precision": None,
}


def compute_model_metrics(examples: DataFrame, models: Sequence[Scorer]) -> list[dict]:
    """Compute the nine metrics for each model at its own threshold, in one pass over the examples."""
    metric_rows = evaluate(score_with_models(examples, models), ["model_no"]).collect()
    metrics_by_model = {
        row.model_no: {name: row[name] for name in METRICS} for row in metric_rows
    }
    return [
        metrics_by_model.get(model_no, _EMPTY_METRICS)
        for model_no in range(len(models))
    ]


def is_improvement(challenger: dict, incumbent: dict) -> bool:
    """Return whether the challenger has strictly higher average precision and no lower F1."""
    if (
        challenger["average_precision"] is None
        or incumbent["average_precision"] is None
    ):
        return False
    has_higher_ap = challenger["average_precision"] > incumbent["average_precision"]
    within_summation_error = math.isclose(
        challenger["average_precision"], incumbent["average_precision"], rel_tol=1e-13
    )
    return (
        has_higher_ap
        and not within_summation_error
        and challenger["f1"] >= incumbent["f1"]
    )


def loss_by_tree_count(examples: DataFrame, model: FraudModel) -> DataFrame:
    """Compute log loss and true and false positives using the model's first 1, 2, ... trees.

    Each task pre-aggregates its partition, so only one row per task and tree is shuffled.
    """
    forest, threshold = model.forest, model.threshold
    inputs = examples.select(
        LABEL, model.linear_margin().alias("start"), model.tree_inputs().alias("inputs")
    )
    partial_sums = inputs.filter(lit(forest.tree_count > 0)).mapInArrow(
        lambda batches: _sum_losses(batches, forest, threshold),
        "trees bigint, rows double, loss double, tp double, fp double",
    )
    tree_counts = examples.sparkSession.range(
        1, forest.tree_count + 1, numPartitions=1
    ).toDF("trees")
    totals = (
        partial_sums.unionByName(tree_counts, allowMissingColumns=True)
        .groupBy("trees")
        .agg(*sums("rows", "loss", "tp", "fp"))
    )
    return totals.select(
        col("trees").cast("int"),
        try_divide("loss", "rows").alias("log_loss"),
        col("tp").cast("bigint"),
        col("fp").cast("bigint"),
    )


def feature_importance(
    examples: DataFrame,
    model: FraudModel,
    seed: int,
    num_permutations: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Compute permutation importance: the drop in ROC AUC when a feature is permuted across all rows.

    Rows are randomly ordered once, and each permutation is a cyclic shift of that order. A single
    permutation is noisy when frauds are rare, so each fraud is scored `num_permutations` times, and
    legitimate rows are repeated enough to give as many scores.
    """
    ordered = materialize(shuffled(examples, "trans_num", seed).drop("trans_num"))
    fraud_count, legitimate_count = ordered.agg(*class_counts()).first()
    roc_auc = {}
    if fraud_count and legitimate_count:
        class_size = when(col(LABEL) == 1, fraud_count).otherwise(legitimate_count)
        num_repeats = least(
            ceil(num_permutations * fraud_count / class_size), col("group_rows")
        )
        variants = ordered.select(lit("").alias("shuffled"), LABEL, *FEATURES)
        if model.features_read:
            variants = variants.unionByName(
                _permute_features(ordered, num_repeats, sorted(model.features_read))
            )
        auc_rows = compute_auc_metrics(
            variants.withColumn(SCORE, model.score()), ["shuffled"]
        ).collect()
        roc_auc = {row.shuffled: row.roc_auc for row in auc_rows}
    baseline = roc_auc.get("")
    records = (
        {
            "feature": name,
            "baseline_roc_auc": baseline,
            "shuffled_roc_auc": roc_auc.get(name, baseline),
        }
        for name in FEATURES
    )
    auc_by_feature = create_small_dataframe(
        examples.sparkSession,
        records,
        "feature string, baseline_roc_auc double, shuffled_roc_auc double",
    )
    return auc_by_feature.withColumn(
        "importance", col("baseline_roc_auc") - col("shuffled_roc_auc")
    )


def _permute_features(
    ordered: DataFrame, num_repeats, features: Sequence[str]
) -> DataFrame:
    """Emit a copy of each row per repeat and feature, with that feature's value taken from another row."""
    donors = ordered.select("position", struct(*features).alias("lender"))
    shifted = ordered.withColumn(
        "shift", explode(sequence(lit(0), num_repeats - 1))
    ).withColumn("position", (col("position") + col("shift")) % col("group_rows") + 1)
    original_features = struct(*FEATURES)
    variants = [
        original_features.withField(name, col("lender")[name]).withField(
            "shuffled", lit(name)
        )
        for name in features
    ]
    return shifted.join(donors, "position").select(LABEL, inline(array(*variants)))


def _sum_losses(
    batches: Iterator[pa.RecordBatch], forest: Forest, threshold: float
) -> Iterator[pa.RecordBatch]:
    totals = {
        name: np.zeros(forest.tree_count) for name in ("rows", "loss", "tp", "fp")
    }
    for batch in batches:
        labels = batch[LABEL].to_numpy()
        base_margins = batch["start"].to_numpy()
        for row_slice, leaf_values in forest.leaves(
            input_arrays(batch["inputs"]), batch.num_rows
        ):
            margins = base_margins[row_slice, None] + leaf_values.cumsum(axis=1)
            is_fraud = labels[row_slice] == 1
            with np.errstate(over="ignore"):
                flagged = 1 / (1 + np.exp(-margins)) >= threshold
            margins[is_fraud] *= -1
            totals["rows"] += len(leaf_values)
            totals["loss"] += (
                np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
            ).sum(axis=0)
            totals["tp"] += flagged[is_fraud].sum(axis=0)
            totals["fp"] += flagged[~is_fraud].sum(axis=0)
    yield pa.RecordBatch.from_pydict(
        {"trees": np.arange(1, forest.tree_count + 1), **totals}
    )
