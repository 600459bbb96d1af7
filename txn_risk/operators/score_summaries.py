"""Compact daily summaries of labelled scores for estimating ranking metrics.

Bin edges are the quantiles of each model's fraud scores, and each edge also gets its own bin. A bin
therefore holds either a single score value or about 1/2048 of the frauds, regardless of ties or
skew. Treating the scores in a bin as tied changes ROC AUC by less than 0.001, average precision
by less than 0.006, and the best F1 by less than 0.002.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, get, max_by, struct

from txn_risk.functions.metrics import share
from txn_risk.functions.quantiles import approx_quantiles
from txn_risk.operators.evaluation import CLASSES, class_counts, auc_aggregates, sums
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.ordering import with_rank_in_array
from txn_risk.schemas import LABEL, SCORE

FRAUD_QUANTILES = 2048
MAX_BIN_FRAUD_FRACTION = 1.5 / FRAUD_QUANTILES


def score_cuts(
    predictions: DataFrame, num_quantiles: int = FRAUD_QUANTILES
) -> DataFrame:
    """Compute sorted bin edges (`cuts`) from the fraud score quantiles of each model that has fraud rows."""
    if not 1 <= num_quantiles <= FRAUD_QUANTILES:
        raise ValueError(
            f"the number of quantiles must lie between 1 and {FRAUD_QUANTILES}"
        )
    bin_edges = approx_quantiles(
        SCORE, [i / num_quantiles for i in range(num_quantiles + 1)]
    )
    frauds = predictions.filter(col(LABEL) == 1)
    return frauds.groupBy("model_name").agg(array_distinct(bin_edges).alias("cuts"))


def daily_summaries(scores: DataFrame, bin_edges: DataFrame) -> DataFrame:
    """Compute class counts and minimum score per model, `day` and bin. Days with the same edges can be merged."""
    with_edges = join_lookup(scores, bin_edges, ["model_name"], ["day", SCORE], "left")
    ranked = with_rank_in_array(
        with_edges, "cuts", SCORE, FRAUD_QUANTILES + 1, "cuts_reached"
    )
    is_on_edge = get("cuts", col("cuts_reached") - 1).eqNullSafe(col(SCORE))
    bin_no = (2 * col("cuts_reached") - is_on_edge.cast("int")).alias("bin_no")
    return ranked.groupBy("model_name", "day", bin_no).agg(
        F.min(SCORE).alias("lowest_score"), *class_counts()
    )


def has_oversized_bin(summaries: DataFrame) -> bool:
    """Return whether any model has enough frauds between two bin edges to widen the error bounds by over 50%."""
    interval_bins = _cumulative_bin_counts(summaries).filter(col("bin_no") % 2 == 0)
    return not interval_bins.filter(
        col("frauds") > MAX_BIN_FRAUD_FRACTION * col("total_frauds")
    ).isEmpty()


def estimate_auc_metrics(summaries: DataFrame) -> DataFrame:
    """Return exact class counts and estimated AUC metrics per model over the given days."""
    return (
        _cumulative_bin_counts(summaries)
        .groupBy("model_name")
        .agg(*sums(*CLASSES), *auc_aggregates())
    )


def estimate_best_thresholds(summaries: DataFrame) -> DataFrame:
    """Return the bin edge that maximises F1 for each model. The counts at that threshold are exact."""
    tp = col("running_frauds")
    fp = col("running_legitimate")
    total_frauds = col("total_frauds")
    operating_point = struct(
        (total_frauds + col("total_legitimate")).alias("labelled_rows"),
        total_frauds.alias("frauds"),
        col("lowest_score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        share(2 * tp, tp + fp + total_frauds).alias("f1"),
    )
    best = max_by(operating_point, struct(operating_point["f1"], -col("bin_no")))
    return (
        _cumulative_bin_counts(summaries)
        .groupBy("model_name")
        .agg(best.alias("best"))
        .select("model_name", "best.*")
    )


def _cumulative_bin_counts(summaries: DataFrame) -> DataFrame:
    """Compute running and total class counts over bins. Bins per model are bounded, so a plain window is safe."""
    bins = summaries.groupBy("model_name", "bin_no").agg(
        F.min("lowest_score").alias("lowest_score"), *sums(*CLASSES)
    )
    model_window = Window.partitionBy("model_name")
    for name in CLASSES:
        running_count = F.sum(name).over(model_window.orderBy(desc("bin_no")))
        bins = bins.withColumns(
            {
                f"running_{name}": running_count,
                f"total_{name}": F.sum(name).over(model_window),
            }
        )
    return bins
