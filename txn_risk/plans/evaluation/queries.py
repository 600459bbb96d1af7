"""Model evaluation queries, based on the latest logged prediction per model and event."""

from pyspark.sql import DataFrame, SparkSession

from txn_risk.jobs import monitoring as jobs
from txn_risk.models.learners import BoostedLearner
from txn_risk.models.stored import PRODUCTION
from txn_risk.operators import (
    breakdowns,
    calibration,
    evaluation,
    labels,
    losses,
    predictions,
    score_summaries,
)
from txn_risk.operators.bootstrap import confidence_intervals
from txn_risk.plans import data
from txn_risk.session import materialize, new_workspace
from txn_risk.sources.inputs import read_input
from txn_risk.sources.replay import split_at_median_arrival

BUDGETS_PER_MILLE = (1, 5, 10, 20, 50, 100)
HORIZON_DAYS = (1, 7, 30, 90)

_MODEL_KEY = ["model_name"]


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall, F1 and exact AUC metrics.

    Use the `evaluate` command to run this job with custom paths.
    """
    return jobs.record_evaluation(
        data.prediction_log(spark, data_dir), new_workspace(spark, "runs")
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics using each of its distinct scores as the threshold."""
    curve = evaluation.threshold_curve(_load_class_counts(spark, data_dir), _MODEL_KEY)
    return curve.select(
        *_MODEL_KEY,
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "false_positive_rate",
        "f1"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each model's F1."""
    return evaluation.best_thresholds(_load_class_counts(spark, data_dir), _MODEL_KEY)


def cheapest_threshold(
    spark: SparkSession, data_dir: str, review_cost: float = 25.0
) -> DataFrame:
    """Find the threshold that minimises each model's total cost of reviews and missed fraud."""
    with_amounts = predictions.join_payments(
        data.graded(spark, data_dir), data.history(spark, data_dir), "amt"
    )
    return losses.min_cost_thresholds(with_amounts, review_cost)


def redecide_predictions(
    spark: SparkSession,
    data_dir: str,
    threshold: float = BoostedLearner.default_threshold,
) -> DataFrame:
    """Show which stored decisions a new threshold would change, without rescoring."""
    return predictions.reapply_threshold(
        _load_current_predictions(spark, data_dir), threshold
    )


def weekly_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly threshold tuning against the logged decisions."""
    return breakdowns.threshold_backtest(data.graded(spark, data_dir))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact metrics per model and day over a trailing seven-day window."""
    return breakdowns.trailing_quality(data.graded(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's detected fraud and false positives by category, gender, hour and age."""
    return breakdowns.segment_quality(
        data.graded(spark, data_dir), data.history(spark, data_dir)
    )


def alert_budget_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud each model captures when only its top-scoring fraction can be reviewed."""
    return evaluation.fraud_capture_at_budgets(
        data.graded(spark, data_dir), _MODEL_KEY, BUDGETS_PER_MILLE
    )


def daily_review_queue(
    spark: SparkSession, data_dir: str, daily_limit: int = 50
) -> DataFrame:
    """Return each day's transactions with the highest amount at risk, for manual review."""
    log = data.prediction_log(spark, data_dir)
    history = data.history(spark, data_dir)
    return predictions.review_queue(log, history, PRODUCTION, daily_limit)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each pair of models disagrees on an event, and which model is correct."""
    return predictions.pairwise_disagreements(
        _load_current_predictions(spark, data_dir)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with the fraud rates observed at those scores."""
    return calibration.reliability_curve(data.graded(spark, data_dir))


def monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to fraud probabilities using isotonic regression.

    Use the `calibrate` command to run this job with custom paths.
    """
    return jobs.fit_calibration(
        data.prediction_log(spark, data_dir), new_workspace(spark, "calibration")
    )


def expected_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missed fraud per model and day from calibrated scores, including unlabelled predictions."""
    calibration_steps = materialize(
        calibration.calibration_steps(
            calibration.isotonic_fit(data.graded(spark, data_dir))
        )
    )
    with_amounts = predictions.join_payments(
        _load_current_predictions(spark, data_dir), data.history(spark, data_dir), "amt"
    )
    return losses.expected_losses(with_amounts, calibration_steps)


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's metrics, which depend on few fraud cases."""
    return confidence_intervals(data.graded(spark, data_dir), data.SEED)


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC metrics from compact, stored daily score summaries."""
    return score_summaries.estimate_auc_metrics(_build_score_summaries(spark, data_dir))


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's F1-optimal threshold without sorting its scores."""
    return score_summaries.estimate_best_thresholds(
        _build_score_summaries(spark, data_dir)
    )


def late_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge label reports in two batches and evaluate each prediction against its final label.

    Use the `merge-reports` command to run this job with custom paths.
    """
    work_dir = new_workspace(spark, "grading")
    jobs.initialize_graded_predictions(data.prediction_log(spark, data_dir), work_dir)
    earlier_reports, later_reports = split_at_median_arrival(
        read_input(spark, data_dir, "label_reports")
    )
    jobs.merge_reports(earlier_reports, work_dir, "earlier")
    return jobs.merge_reports(later_reports, work_dir, "later").drop("reported_at")


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each model's metrics change as more days of fraud reports arrive."""
    reports = read_input(spark, data_dir, "label_reports")
    return labels.quality_by_horizon(
        _load_current_predictions(spark, data_dir), reports, HORIZON_DAYS
    )


def _load_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.current_predictions(data.prediction_log(spark, data_dir))


def _load_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_counts_by_score(data.graded(spark, data_dir), _MODEL_KEY)


def _build_score_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.summarise_scores(
        data.prediction_log(spark, data_dir), new_workspace(spark, "summaries")
    )
