"""Jobs that build the tables for monitoring the scoring service and evaluating its past predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.functions.times import truncate_to_day
from txn_risk.operators import (
    calibration,
    delivery,
    labels,
    monitoring,
    score_summaries,
)
from txn_risk.operators.evaluation import METRICS, evaluate
from txn_risk.operators.messages import accepted, validate_transaction_messages
from txn_risk.operators.predictions import current_predictions, labelled_predictions
from txn_risk.schemas import LABEL, SCORE
from txn_risk.session import cached, run_concurrently, materialize
from txn_risk.sources.runs import RunTable
from txn_risk.sources.tables import AppendTable, PartitionedTable, VersionedTable

DASHBOARD_PANELS = ("figures", "volume")


def refresh_dashboard(log: DataFrame, errors: DataFrame, output: str) -> None:
    """Atomically replace the dashboard's metrics and volume series."""
    with VersionedTable(log.sparkSession, output).next_version() as path:
        run_concurrently(
            log.sparkSession,
            lambda: monitoring.dashboard_metrics(log, errors).write.parquet(
                f"{path}/figures"
            ),
            lambda: monitoring.volume_series(log).write.parquet(f"{path}/volume"),
        )


def read_dashboard(spark: SparkSession, output: str, panel: str) -> DataFrame:
    """Read the current version of one of the `DASHBOARD_PANELS`."""
    return spark.read.parquet(f"{VersionedTable(spark, output).path_of()}/{panel}")


def write_alerts(
    log: DataFrame,
    errors: DataFrame,
    path: str,
    rules: monitoring.AlertRules = monitoring.AlertRules(),
) -> DataFrame:
    """Write the periods of elevated errors, latency and fraud volume."""
    return VersionedTable(log.sparkSession, path).replace(
        monitoring.find_alert_episodes(log, errors, rules)
    )


def record_evaluation(log: DataFrame, path: str) -> DataFrame:
    """Append the nine metrics of every logged model to a run table, and return them."""
    metrics = evaluate(labelled_predictions(log), ["model_name"])
    parameters = {
        "rows": "latest labelled prediction per event",
        "decision": "as logged",
    }
    runs = RunTable(log.sparkSession, path).record_figures(
        metrics, col("model_name"), parameters
    )
    return runs.select(col("run_name").alias("model_name"), *METRICS)


def summarise_scores(log: DataFrame, output: str) -> DataFrame:
    """Write a bounded-size score summary per model and day to `output/summaries`, and return all summaries.

    A run overwrites only the days present in `log`. Daily summaries are additive because they share bin edges.
    If new frauds make a bin too large, all days are rebinned from `output/scores`, which nothing else reads.
    """
    spark = log.sparkSession
    scores = materialize(
        labelled_predictions(log).select(
            "model_name", truncate_to_day("scored_at").alias("day"), SCORE, LABEL
        )
    )
    scores_table = PartitionedTable(spark, f"{output}/scores", "day")
    summaries_table = VersionedTable(spark, f"{output}/summaries")
    scores_table.replace_partitions(scores)

    summaries = None
    if summaries_table.versions():
        bin_edges, previous_summaries = (
            spark.read.parquet(f"{summaries_table.path_of()}/{name}")
            for name in ("cuts", "bins")
        )
        unchanged_summaries = previous_summaries.join(
            scores.select("day").distinct(), "day", "left_anti"
        )
        summaries = materialize(
            score_summaries.daily_summaries(scores, bin_edges).unionByName(
                unchanged_summaries
            )
        )
        scores = scores_table.read(scores.schema)
    if summaries is None or score_summaries.has_oversized_bin(summaries):
        bin_edges = materialize(score_summaries.score_cuts(scores))
        summaries = score_summaries.daily_summaries(scores, bin_edges)
    with summaries_table.next_version() as path:
        bin_edges.write.parquet(f"{path}/cuts")
        summaries.write.parquet(f"{path}/bins")
    return spark.read.parquet(f"{summaries_table.path_of()}/bins")


def fit_calibration(log: DataFrame, path: str) -> DataFrame:
    """Fit and save each model's score-to-probability mapping, for use by `calibration.apply_calibration`."""
    fit = materialize(calibration.isotonic_fit(labelled_predictions(log)))
    VersionedTable(log.sparkSession, path).replace(calibration.calibration_steps(fit))
    return fit


def reconcile_deliveries(archive: DataFrame, log: DataFrame, output: str) -> DataFrame:
    """Write each event's delivery status to `output/events`, and return it.

    The messages of events that were never scored go to `output/unscored`, ready to be replayed.
    """
    spark = log.sparkSession
    valid = accepted(validate_transaction_messages(archive)).select(
        *archive.columns, "event_id"
    )
    with cached(valid):
        events = VersionedTable(spark, f"{output}/events").replace(
            delivery.reconcile(valid, log)
        )
        unscored = delivery.unscored_messages(valid, events).select(*archive.columns)
        VersionedTable(spark, f"{output}/unscored").replace(unscored)
    return events


def initialize_graded_predictions(log: DataFrame, output: str) -> None:
    """Write the current predictions to `output/graded`, unless that table already exists."""
    table = VersionedTable(log.sparkSession, f"{output}/graded")
    if not table.versions():
        table.replace(labels.with_logged_labels(current_predictions(log)))


def merge_reports(reports: DataFrame, output: str, batch_id: str) -> DataFrame:
    """Apply a batch of label reports to `output/graded`, and return the updated table.

    Reports that match no prediction are appended to `output/unmatched`. Idempotent per `batch_id`.
    """
    spark = reports.sparkSession
    graded_table = VersionedTable(spark, f"{output}/graded")
    unmatched_table = AppendTable(spark, f"{output}/unmatched")
    predictions = graded_table.read()
    if unmatched_table.has(batch_id):
        return predictions
    updated_predictions = graded_table.replace(
        labels.apply_label_reports(predictions, reports)
    )
    unmatched_table.append(labels.unmatched_reports(reports, predictions), batch_id)
    return updated_predictions
