"""Queries that run a streaming job over all available input and return its output."""

from datetime import datetime
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txn_risk.functions.times import time_literal
from txn_risk.models.stored import CANDIDATE, PRODUCTION
from txn_risk.operators.messages import decode_published
from txn_risk.operators.monitoring import dashboard_metrics
from txn_risk.operators.rows import first_by
from txn_risk.plans import data
from txn_risk.plans.streams.runs import ArchiveRun
from txn_risk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    FEATURES,
    LABEL,
    MESSAGE_POSITION_COLUMNS,
    PREDICTION_EVENT_FIELDS,
    PREDICTION_FIELDS,
)
from txn_risk.sources.inputs import get_input_path
from txn_risk.sources.replay import split_at_median_arrival
from txn_risk.streaming import predictions, scoring, transactions
from txn_risk.streaming.retraining import RetrainingPolicy, RetrainingScorer
from txn_risk.streaming.runner import (
    StreamOptions,
    make_console_sink,
    make_transform_sink,
)

PLANNED_STOP = datetime(2025, 4, 17, 12)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion twice, with new messages arriving between runs, and return the resulting table.

    Use the `ingest` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    for new_messages in split_at_median_arrival(run.archive("transaction_messages")):
        run.table("source").append(new_messages)
        transactions.ingest(run.topic("source"), run.output, run.options)
    return run.table("events").read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each valid transaction message was kept, dropped as late or dropped as a duplicate.

    Use the `stream-dedup` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    transactions.deduplicate(
        run.replayed_transactions(), run.topic("kept"), run.output, run.options
    )
    return run.table("dispositions").read().drop("arrived_at")


def stream_features(
    spark: SparkSession, data_dir: str, console: bool = False
) -> DataFrame:
    """Run the feature stream and return the first published event for each event ID.

    Use the `stream-features` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    sinks = [
        transactions.make_feature_topic_sink(run.topic("features")),
        *([make_console_sink()] if console else []),
    ]
    transactions.write_features(
        run.replayed_transactions(), run.output, run.options, *sinks
    )
    return _deduplicate_events(
        transactions.read_published_features(run.topic("features"))
    )


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the feature stream to a topic and a table; return the first event per ID from each sink.

    Use the `stream-features --table` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    topic = run.topic("feature-topic")
    table = run.table("feature-table")
    sinks = (transactions.make_feature_topic_sink(topic), table.append)
    transactions.write_features(
        run.replayed_transactions(), run.output, run.options, *sinks
    )
    topic_df, table_df = (
        _deduplicate_events(events).select(lit(sink_name).alias("sink"), "*")
        for sink_name, events in (
            ("topic", transactions.read_published_features(topic)),
            ("table", table.read()),
        )
    )
    return topic_df.unionByName(table_df)


def stream_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = PLANNED_STOP
) -> DataFrame:
    """Return the feature stream's output over three runs: before `stop_at`, after resuming, and with no new data."""
    run = ArchiveRun(spark, data_dir)
    archive = run.archive("transaction_messages")
    table = run.table("features")
    before_stop = col("arrived_at") < time_literal(stop_at)
    for run_no, new_messages in enumerate(
        (archive.filter(before_stop), archive.filter(~before_stop), None), 1
    ):
        if new_messages is not None:
            run.replay.deliver(new_messages, min_batches=1)
        sink = make_transform_sink(
            methodcaller("withColumn", "run_no", lit(run_no)), table.append
        )
        transactions.write_features(run.replay.topic, run.output, run.options, sink)
    return table.read().select(
        *MESSAGE_POSITION_COLUMNS, "event_id", *FEATURES, "run_no"
    )


def stream_transactions_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline and return the first published prediction for each event ID.

    Use the `stream-predictions` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    model = data.registry(spark, data_dir).load(CANDIDATE)
    sink = run.topic("predictions")
    transactions.score_transactions(
        run.replayed_transactions(), model, sink, run.output, run.options
    )
    published_df = decode_published(sink.read(), PREDICTION_EVENT_FIELDS)
    return _deduplicate_events(published_df.drop("msg_key", *MESSAGE_POSITION_COLUMNS))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate model's published prediction for each valid feature message.

    Use the `stream-scoring` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    model = data.registry(spark, data_dir).load(CANDIDATE)
    sink = run.topic("predictions")
    scoring.score_features(
        run.stored_topic("feature_messages"), model, sink, run.output, run.options
    )
    return decode_published(sink.read(), PREDICTION_EVENT_FIELDS).drop(
        "msg_key", "msg_time"
    )


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate model's dashboard metrics from the scoring stream's predictions and rejects."""
    run = ArchiveRun(spark, data_dir)
    model = data.registry(spark, data_dir).load(CANDIDATE)
    sink = run.topic("predictions")
    scoring.score_features(
        run.stored_topic("feature_messages"), model, sink, run.output, run.options
    )
    predictions.write_prediction_log(
        sink, f"{run.output}/log", StreamOptions(f"{run.output}/log-checkpoint")
    )
    return dashboard_metrics(run.table("log").read(), run.table("rejects").read())


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid feature message with the latest model as of the time the message was sent.

    Use the `stream-rollover` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    source = run.stored_topic("feature_messages")
    registry_path = get_input_path(data_dir, "model_registry")
    scoring.score_with_model_registry(
        spark, source, registry_path, run.output, run.options
    )
    return run.table("predictions").read()


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid messages from the transaction and feature topics with their rejection reasons.

    Use the `stream-rejects` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    sources = map(run.stored_topic, ("transaction_messages", "feature_messages"))
    scoring.quarantine_invalid_messages(*sources, run.output, run.options)
    return (
        run.table("rejects")
        .read()
        .select("source", *MESSAGE_POSITION_COLUMNS, "event_id", "reason")
    )


def stream_live_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cumulative confusion matrix counts at the end of the stream.

    Use the `stream-confusion` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    path = f"{run.output}/confusion"
    predictions.track_confusion_counts(
        run.stored_stream("prediction_log"), path, run.options
    )
    return predictions.open_confusion_table(spark, path).read()


def stream_live_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative score and latency histograms and p95 latency at the end of the stream.

    Use the `stream-histograms` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    path = f"{run.output}/histograms"
    predictions.track_histograms(run.stored_stream("prediction_log"), path, run.options)
    return predictions.open_histogram_table(spark, path).read().drop("values")


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's hourly volume, scores, misclassifications and latency, excluding late predictions.

    Use the `stream-hourly` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    (log_stream,), path = (
        run.replay.interleave(run.archive("prediction_log")),
        f"{run.output}/hours",
    )
    predictions.track_hourly_metrics(log_stream, path, run.options)
    return (
        predictions.open_hourly_metrics_table(spark, path)
        .read()
        .filter("predictions > 0")
        .drop("late_rows")
    )


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prediction stream and return the current prediction for each event and model.

    Use the `stream-upsert` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    path = f"{run.output}/current"
    predictions.upsert_predictions(
        run.stored_stream("prediction_log"), path, run.options
    )
    return predictions.open_current_predictions_table(spark, path).read()


def stream_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each prediction against every matching fraud report from the following 30 days.

    Use the `stream-match` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    log_stream, report_stream = run.replay.interleave(
        run.archive("prediction_log"), run.archive("label_reports")
    )
    predictions.match_reports(log_stream, report_stream, run.output, run.options)
    return run.table("matches").read()


def stream_retrain_and_swap(
    spark: SparkSession,
    data_dir: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
    min_batches: int = 3,
) -> DataFrame:
    """Score each deduplicated transaction message with the model selected by the latest preceding evaluation.

    Scoring starts with the production model; `model_version` shows when a retrained model replaced it.
    Use the `stream-retrain` command to run this job with custom paths.
    """
    run = ArchiveRun(spark, data_dir)
    archives = map(run.archive, ("transaction_messages", "label_reports"))
    scorer = RetrainingScorer(
        data.history(spark, data_dir, "train"),
        data.registry(spark, data_dir),
        PRODUCTION,
        run.output,
        policy,
    )
    scorer.run(*run.replay.interleave(*archives, min_batches=min_batches), run.options)
    return scorer.predictions.read().select(
        *ARRIVAL_ORDER_COLUMNS, "event_id", *PREDICTION_FIELDS, "model_version", LABEL
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first published event for each event ID.

    An ID is republished only if it is resent over ten minutes later, so the first event has the
    earliest `msg_time`.
    """
    return first_by(events, ["event_id"], ["msg_time"]).drop("msg_time")
