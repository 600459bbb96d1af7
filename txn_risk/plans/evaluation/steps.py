"""Individual evaluation metrics for the logged models."""

from pyspark.sql import DataFrame, SparkSession

from txn_risk.functions.metrics import classification_metrics
from txn_risk.functions.validation import is_valid_label
from txn_risk.operators import evaluation
from txn_risk.operators.predictions import PREDICTION_KEY
from txn_risk.plans import data
from txn_risk.schemas import DECISION, LABEL

_MODEL_KEY = ["model_name"]


def labelled_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions with a valid label (0 or 1) for evaluation."""
    log = data.prediction_log(spark, data_dir)
    return log.filter(is_valid_label(LABEL)).select(
        *PREDICTION_KEY, "scored_at", DECISION, LABEL
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's true and false positives and negatives."""
    return evaluation.confusion_counts(data.graded(spark, data_dir), _MODEL_KEY)


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 from its logged decisions."""
    metrics = classification_metrics()
    return (
        confusion_matrix(spark, data_dir)
        .withColumns(metrics)
        .select(*_MODEL_KEY, *metrics)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve."""
    return _compute_threshold_curve(spark, data_dir).select(
        *_MODEL_KEY, "threshold", "precision", "recall"
    )


def f1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 at every threshold."""
    return _compute_threshold_curve(spark, data_dir).select(
        *_MODEL_KEY, "threshold", "f1"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return _compute_auc_metrics(spark, data_dir).select(*_MODEL_KEY, "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact, step-wise area under the precision-recall curve."""
    return _compute_auc_metrics(spark, data_dir).select(
        *_MODEL_KEY, "average_precision"
    )


def _compute_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    class_counts = evaluation.class_counts_by_score(
        data.graded(spark, data_dir), _MODEL_KEY
    )
    return evaluation.threshold_curve(class_counts, _MODEL_KEY)


def _compute_auc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_auc_metrics(data.graded(spark, data_dir), _MODEL_KEY)
