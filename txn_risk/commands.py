"""CLI commands that run jobs against paths and topics. Each parameter becomes a command-line option."""

import json
import random
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from txn_risk.jobs import features as feature_jobs
from txn_risk.jobs import history as history_jobs
from txn_risk.jobs import monitoring, releases, scoring, training
from txn_risk.models.learners import LEARNERS, Learner
from txn_risk.models.stored import CANDIDATE, PRODUCTION
from txn_risk.plans.catalog import all_queries
from txn_risk.schemas import LABEL_REPORT_SCHEMA, PREDICTION_LOG_SCHEMA
from txn_risk.sources import csv_files
from txn_risk.sources.history import read_history
from txn_risk.sources.inputs import read_table, stream_files
from txn_risk.sources.registry import Registry
from txn_risk.sources.replay import ReplaySource
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import open_topic
from txn_risk.streaming import exports as export_stream
from txn_risk.streaming import predictions as prediction_stream
from txn_risk.streaming import scoring as feature_stream
from txn_risk.streaming import transactions as transaction_stream
from txn_risk.streaming.retraining import RetrainingPolicy, RetrainingScorer
from txn_risk.streaming.runner import CONSOLE_ROWS, make_console_sink

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand, replacing underscores in its name with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def query(spark, name, data, output=None):
    """Run a built-in query on a data directory, and show the result or write it as Parquet."""
    available_queries = all_queries()
    if name not in available_queries:
        raise SystemExit(
            f"no query is named {name!r}; the command 'queries' lists them"
        )
    result_df = available_queries[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


@command
def validate(spark, history, output):
    """Validate payments and split them into valid and quarantine tables."""
    history_jobs.validate_history(_read_payments(spark, history, output), output)


@command
def restore_exports(spark, lines, output):
    """Restore CSV export files from a table of archived lines."""
    csv_files.restore_exports(read_table(spark, lines, "csv_lines"), output)


@command
def load_exports(spark, exports, output, options):
    """Incrementally load CSV files from a directory into a typed table."""
    export_stream.load_exports(spark, exports, output, options)


@command
def merge_exports(spark, history, exports, output):
    """Merge CSV exports into the history table, initializing it from --history on the first run."""
    history_jobs.initialize_history(read_history(spark, history), output)
    history_jobs.merge_exports(csv_files.read_lines(spark, exports), output)


@command
def backfill(spark, history, archive, output):
    """Backfill missing events in a feature table from an archived transaction topic."""
    messages_df = open_topic(spark, archive).read()
    feature_jobs.backfill_features(read_history(spark, history), messages_df, output)


@command
def publish(spark, history, sink, output):
    """Publish every valid payment as a keyed JSON event."""
    event_count = history_jobs.publish_history(
        _read_payments(spark, history, output), open_topic(spark, sink), output
    )
    print(f"published {event_count} events")


@command
def publish_sample(spark, test, sink, count=10, seed=None):
    """Publish a shuffled, class-balanced sample of held-out payments. The seed is random unless --seed is set."""
    seed = random.randrange(2**31) if seed is None else seed
    history_jobs.publish_sample(
        read_history(spark, test, "test"), open_topic(spark, sink), count, seed
    )
    print(f"published {count} events, drawn with seed {seed}")


@command
def replay(spark, archive, output):
    """Write an archived topic to a directory for streaming replay in the original arrival order."""
    ReplaySource(spark, output).deliver(open_topic(spark, archive).read())


@command
def tune(spark, train, output, learner="logistic", settings=None):
    """Select the threshold that maximizes F1 on the most recent fifth of the training payments."""
    train_df = _read_payments(spark, train, output, "train")
    print(
        json.dumps(
            training.tune_threshold(
                train_df, _build_learner(learner, settings), output
            ).figures
        )
    )


@command
def train(
    spark,
    train,
    test,
    output,
    learner="logistic",
    settings=None,
    threshold=None,
    tuned=None,
    name=None,
):
    """Train a model, evaluate it on held-out payments, and save the model, report and run record."""
    if tuned and threshold is not None:
        raise SystemExit("give either --threshold or --tuned")
    configured_learner = _build_learner(learner, settings)
    if tuned:
        threshold = training.read_threshold(spark, tuned, configured_learner)
    datasets = _read_payments(spark, train, output, "train"), _read_payments(
        spark, test, output, "test"
    )
    print(
        json.dumps(
            training.train_and_evaluate(
                *datasets, configured_learner, output, threshold, name
            ).figures
        )
    )


@command
def release(spark, train, test, output, learner="logistic", settings=None, name=None):
    """Tune a threshold, then train, evaluate and save a model with it."""
    datasets = _read_payments(spark, train, output, "train"), _read_payments(
        spark, test, output, "test"
    )
    print(
        json.dumps(
            training.tune_and_release(
                *datasets, _build_learner(learner, settings), output, name
            ).figures
        )
    )


@command
def register(
    spark, train, registry, output, learner="boosted", settings=None, name=None
):
    """Train a model, register it as the new candidate, and save the updated registry."""
    train_df = read_history(spark, train, "train")
    model_registry = Registry.open(spark, registry)
    model = releases.train_and_register(
        train_df, _build_learner(learner, settings), model_registry, output, name
    )
    print(f"registered version {model.version}")


@command
def promote(spark, test, registry, output):
    """Promote the candidate to production if it outperforms the current model on held-out payments."""
    test_df = read_history(spark, test, "test")
    releases.promote_if_better(test_df, Registry.open(spark, registry), output).show(
        truncate=False
    )


@command
def score_history(spark, history, registry, output, alias=CANDIDATE, dates=()):
    """Score historical payments and write the predictions partitioned by date."""
    model = Registry.open(spark, registry).load(alias)
    scoring.score_payments(_read_payments(spark, history, output), model, output, dates)


@command
def score_requests(spark, requests, registry, output, alias=CANDIDATE):
    """Score a table of requests and write the responses."""
    model = Registry.open(spark, registry).load(alias)
    scoring.answer_requests(
        read_table(spark, requests, "scoring_requests"), model, output
    )


@command
def evaluate(spark, log, output):
    """Append the metrics of every logged model to a run table."""
    monitoring.record_evaluation(_read_prediction_log(spark, log), output).show(
        truncate=False
    )


@command
def calibrate(spark, log, output):
    """Fit and save a score-to-probability calibration for each logged model."""
    monitoring.fit_calibration(_read_prediction_log(spark, log), output)


@command
def dashboard(spark, log, errors, output):
    """Refresh the monitoring dashboard tables."""
    monitoring.refresh_dashboard(
        _read_prediction_log(spark, log),
        read_table(spark, errors, "scoring_errors"),
        output,
    )
    monitoring.read_dashboard(spark, output, "figures").show(vertical=True)


@command
def alerts(spark, log, errors, output):
    """Write alerts for periods of elevated errors, latency and fraud volume."""
    monitoring.write_alerts(
        _read_prediction_log(spark, log),
        read_table(spark, errors, "scoring_errors"),
        output,
    )


@command
def reconcile(spark, archive, log, output):
    """Find events with missing or duplicate predictions, and save the unscored events for replay."""
    monitoring.reconcile_deliveries(
        open_topic(spark, archive).read(), _read_prediction_log(spark, log), output
    )


@command
def merge_reports(spark, log, reports, name, output):
    """Merge a batch of fraud reports, identified by --name, and re-evaluate the stored predictions."""
    monitoring.initialize_graded_predictions(_read_prediction_log(spark, log), output)
    monitoring.merge_reports(read_table(spark, reports, "label_reports"), output, name)


@command
def archive(spark, source, output, options):
    """Append a topic's unread messages to a table, unchanged."""
    transaction_stream.archive(open_topic(spark, source), output, options)


@command
def ingest(spark, source, output, options):
    """Append the id, amount, category and label of unread transaction messages to a table."""
    transaction_stream.ingest(open_topic(spark, source), output, options)


@command
def stream_dedup(spark, source, sink, output, options):
    """Forward transaction messages, filtering out invalid, late and duplicate messages."""
    transaction_stream.deduplicate(
        open_topic(spark, source), open_topic(spark, sink), output, options
    )


@command
def stream_features(
    spark,
    source,
    sink,
    output,
    options,
    table=None,
    console=False,
    console_rows=CONSOLE_ROWS,
):
    """Transform transaction messages into deduplicated feature events."""
    sinks = [transaction_stream.make_feature_topic_sink(open_topic(spark, sink))]
    if table:
        sinks.append(AppendTable(spark, table).append)
    if console:
        sinks.append(make_console_sink(console_rows))
    transaction_stream.write_features(
        open_topic(spark, source), output, options, *sinks
    )


@command
def stream_scoring(spark, source, registry, sink, output, options, alias=CANDIDATE):
    """Publish a prediction for every feature message."""
    model = Registry.open(spark, registry).load(alias)
    feature_stream.score_features(
        open_topic(spark, source), model, open_topic(spark, sink), output, options
    )


@command
def stream_predictions(spark, source, registry, sink, output, options, alias=CANDIDATE):
    """Run the end-to-end streaming pipeline, from transaction messages to predictions."""
    model = Registry.open(spark, registry).load(alias)
    prediction_topic = open_topic(spark, sink)
    transaction_stream.score_transactions(
        open_topic(spark, source), model, prediction_topic, output, options
    )


@command
def stream_rollover(spark, source, registry, output, options):
    """Score each feature message with the latest model as of the time it was sent."""
    feature_stream.score_with_model_registry(
        spark, open_topic(spark, source), registry, output, options
    )


@command
def stream_rejects(spark, source, features, output, options):
    """Quarantine invalid messages from the transaction and feature topics in a single table."""
    feature_stream.quarantine_invalid_messages(
        open_topic(spark, source), open_topic(spark, features), output, options
    )


@command
def stream_retrain(
    spark,
    source,
    reports,
    train,
    registry,
    output,
    options,
    alias=PRODUCTION,
    learner="logistic",
    settings=None,
    days=7,
):
    """Score transaction messages, retrain as labels arrive, and promote models that perform better."""
    policy = RetrainingPolicy(
        _build_learner(learner, settings), period=timedelta(days=days)
    )
    history = read_history(spark, train, "train")
    scorer = RetrainingScorer(
        history, Registry.open(spark, registry), alias, output, policy
    )
    messages_df = open_topic(spark, source).stream(options.batch_size)
    scorer.run(messages_df, stream_files(spark, reports, LABEL_REPORT_SCHEMA), options)


@command
def stream_log(spark, source, output, options):
    """Stream a prediction topic into the log table used by the monitoring commands."""
    prediction_stream.write_prediction_log(open_topic(spark, source), output, options)


@command
def stream_confusion(spark, log, output, options):
    """Maintain running confusion matrix counts per model."""
    prediction_stream.track_confusion_counts(
        _stream_prediction_log(spark, log, options), output, options
    )


@command
def stream_histograms(spark, log, output, options):
    """Maintain running score and latency histograms and p95 latency."""
    prediction_stream.track_histograms(
        _stream_prediction_log(spark, log, options), output, options
    )


@command
def stream_hourly(spark, log, output, options):
    """Maintain hourly metrics per model."""
    prediction_stream.track_hourly_metrics(
        _stream_prediction_log(spark, log, options), output, options
    )


@command
def stream_upsert(spark, log, output, options):
    """Upsert predictions, keeping one current row per event and model."""
    prediction_stream.upsert_predictions(
        _stream_prediction_log(spark, log, options), output, options
    )


@command
def stream_match(spark, log, reports, output, options, salts=None):
    """Evaluate predictions against matching fraud reports as the reports arrive."""
    reports_df = stream_files(spark, reports, LABEL_REPORT_SCHEMA, options.batch_size)
    prediction_stream.match_reports(
        _stream_prediction_log(spark, log, options), reports_df, output, options, salts
    )


def _read_payments(spark, path, output, dataset=None):
    return read_history(
        spark, path, dataset, f"{output}/unreadable-lines/{dataset or 'history'}"
    )


def _build_learner(name: str, settings: dict | None) -> Learner:
    return replace(LEARNERS[name](), **(settings or {}))


def _read_prediction_log(spark, path):
    return read_table(spark, path, "prediction_log")


def _stream_prediction_log(spark, path, options):
    return stream_files(spark, path, PREDICTION_LOG_SCHEMA, options.batch_size)
