"""Queries for individual dashboard panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from txn_risk.functions.histograms import LATENCY_HISTOGRAM
from txn_risk.functions.metrics import decision_label
from txn_risk.functions.validation import is_valid_label
from txn_risk.operators import monitoring
from txn_risk.operators.predictions import PREDICTION_KEY
from txn_risk.plans import data
from txn_risk.schemas import DECISION, LABEL, SCORE
from txn_risk.sources.inputs import read_input


def prediction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with the class labels that the dashboard groups by."""
    return data.prediction_log(spark, data_dir).select(
        *PREDICTION_KEY,
        "scored_at",
        decision_label(col(DECISION)).alias("prediction"),
        when(is_valid_label(LABEL), col(LABEL).cast("string")).alias("actual"),
        col(DECISION).cast("int").cast("string").alias("predicted"),
    )


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, fraud and legitimate predictions."""
    return data.prediction_log(spark, data_dir).agg(*monitoring.decision_aggregates())


def error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed scoring attempts."""
    return read_input(spark, data_dir, "scoring_errors").agg(
        count("*").alias("prediction_errors")
    )


def live_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative counts by actual and predicted label across all models."""
    return monitoring.confusion_cells(data.prediction_log(spark, data_dir))


def average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all logged scores."""
    return data.prediction_log(spark, data_dir).agg(avg(SCORE).alias("average_score"))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate p95 latency from histogram buckets aggregated across all workers."""
    bucket_counts = data.prediction_log(spark, data_dir).agg(
        *LATENCY_HISTOGRAM.counts()
    )
    return bucket_counts.select(LATENCY_HISTOGRAM.quantile(0.95).alias("latency_p95"))
