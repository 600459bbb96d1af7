"""Dashboard, alert, drift and delivery audit queries for the scoring service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from txn_risk.functions.histograms import LATENCY_HISTOGRAM, SCORE_HISTOGRAM
from txn_risk.jobs import monitoring as jobs
from txn_risk.operators import delivery, drift, monitoring
from txn_risk.operators.messages import accepted, validate_transaction_messages
from txn_risk.operators.predictions import current_predictions
from txn_risk.plans import data
from txn_risk.schemas import SCORE
from txn_risk.session import new_workspace
from txn_risk.sources.inputs import read_input

ALLOWANCE_MINUTES = (1, 5, 10, 30, 60, 1440)


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the summary metrics as one row.

    Use the `dashboard` command to run this job with custom paths.
    """
    output_dir = new_workspace(spark, "dashboard")
    errors = read_input(spark, data_dir, "scoring_errors")
    jobs.refresh_dashboard(data.prediction_log(spark, data_dir), errors, output_dir)
    return jobs.read_dashboard(spark, output_dir, "figures")


def volume_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and legitimate predictions per five-second window, with running totals."""
    return monitoring.volume_series(data.prediction_log(spark, data_dir))


def recent_volume(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return `volume_by_class` for the last `lookback` of the log; six hours is the dashboard default."""
    return monitoring.recent_volume_series(
        data.prediction_log(spark, data_dir), lookback
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative score histogram and mean score."""
    log = data.prediction_log(spark, data_dir)
    return monitoring.histogram_rows(
        log, "model_name", SCORE_HISTOGRAM, avg(SCORE).alias("average_score")
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's cumulative latency histogram and total scoring time."""
    with_latency = monitoring.timed(data.prediction_log(spark, data_dir))
    total_seconds = F.sum("latency_seconds").alias("total_seconds")
    return monitoring.histogram_rows(
        with_latency, "worker", LATENCY_HISTOGRAM, total_seconds
    )


def hourly_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's hourly and cumulative p95 latency."""
    return monitoring.hourly_latency(data.prediction_log(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per model and day, at finer resolution than the fixed buckets."""
    return monitoring.daily_latency_quantiles(data.prediction_log(spark, data_dir))


def active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving periods by model and alias, indicating the current model for each alias."""
    return monitoring.model_serving_periods(data.prediction_log(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which errors, slow predictions or flagged transactions exceeded 5% of traffic.

    Use the `alerts` command to run this job with custom paths.
    """
    errors = read_input(spark, data_dir, "scoring_errors")
    return jobs.write_alerts(
        data.prediction_log(spark, data_dir), errors, new_workspace(spark, "alerts")
    )


def approx_flagged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct cards scored and flagged by each model."""
    return monitoring.approx_distinct_cards(
        data.prediction_log(spark, data_dir), data.history(spark, data_dir)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's weekly score drift, using its first week as the baseline."""
    return drift.weekly_score_drift(
        current_predictions(data.prediction_log(spark, data_dir))
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as scored as expected, lost, scored more than once, or never sent.

    Use the `reconcile` command to run this job with custom paths.
    """
    archive = read_input(spark, data_dir, "transaction_messages")
    log = data.prediction_log(spark, data_dir)
    return jobs.reconcile_deliveries(
        archive, log, new_workspace(spark, "reconciliation")
    )


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late events dropped and duplicates missed for each candidate deduplication delay."""
    valid = accepted(
        validate_transaction_messages(
            read_input(spark, data_dir, "transaction_messages")
        )
    )
    return delivery.lateness_audit(valid, ALLOWANCE_MINUTES)
