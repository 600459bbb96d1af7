"""Streaming jobs that score the feature topic and quarantine invalid transaction and feature messages."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from txn_risk.models.stored import FraudModel
from txn_risk.operators import messages as msg
from txn_risk.operators.scoring import Scorer, prediction_events, score_point_in_time
from txn_risk.schemas import (
    DECISION,
    MESSAGE_POSITION_COLUMNS,
    PUBLISHED_PREDICTION_EVENT_FIELDS,
    SCORE,
)
from txn_risk.session import cached
from txn_risk.sources.registry import Registry
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import Topic
from txn_risk.streaming.runner import (
    Sink,
    StreamOptions,
    run_stream,
    make_transform_sink,
)


def score_features(
    source_topic: Topic,
    model: Scorer,
    target_topic: Topic,
    output_path: str,
    options: StreamOptions,
) -> None:
    """Publish a prediction for every valid feature message, and append invalid ones to `output_path/rejects`."""

    def publish_predictions(events: DataFrame, load_id: str) -> None:
        with timed_predictions(events, model) as scored_df:
            target_topic.publish(
                msg.encode(scored_df, PUBLISHED_PREDICTION_EVENT_FIELDS), load_id
            )

    _run_scoring_stream(source_topic, output_path, options, publish_predictions)


@contextmanager
def timed_predictions(events: DataFrame, model: Scorer) -> Iterator[DataFrame]:
    """Score and cache a micro-batch. Rows are scored together, so each row's latency is the batch scoring time."""
    with cached(prediction_events(events, model)) as scored_df:
        start_time = time.perf_counter()
        scored_df.write.save(format="noop", mode="append")
        yield scored_df.withColumn(
            "latency_seconds", lit(time.perf_counter() - start_time)
        )


def score_with_model_registry(
    spark: SparkSession,
    source_topic: Topic,
    registry_path: str,
    output_path: str,
    options: StreamOptions,
) -> None:
    """Score each message with the latest model as of its send time, and append to `output_path/predictions`.

    The registry is reloaded for every micro-batch, so a new model version needs no restart.
    """
    model_cache = _ModelCache(spark, registry_path)

    def score_batch(events: DataFrame) -> DataFrame:
        scored_df = score_point_in_time(
            events, model_cache.needed_for(events), "msg_time"
        )
        prediction_columns = ("model_version", "decision_threshold", SCORE, DECISION)
        return scored_df.select(
            *MESSAGE_POSITION_COLUMNS, "event_id", *prediction_columns
        )

    table = AppendTable(spark, f"{output_path}/predictions")
    _run_scoring_stream(
        source_topic,
        output_path,
        options,
        make_transform_sink(score_batch, table.append),
    )


def quarantine_invalid_messages(
    transaction_topic: Topic,
    feature_topic: Topic,
    output_path: str,
    options: StreamOptions,
) -> None:
    """Append invalid messages from both topics, with their rejection reason and raw bytes, to `output_path/rejects`."""
    validated_streams = {
        "transactions": msg.validate_transaction_messages(
            transaction_topic.stream(options.batch_size)
        ),
        "features": msg.validate_feature_messages(
            feature_topic.stream(options.batch_size)
        ),
    }
    transaction_rejects_df, feature_rejects_df = (
        msg.reject_records(stream_df).withColumn("source", lit(name))
        for name, stream_df in validated_streams.items()
    )
    table = AppendTable(transaction_rejects_df.sparkSession, f"{output_path}/rejects")
    run_stream(
        transaction_rejects_df.unionByName(feature_rejects_df),
        options,
        table.append,
        cache=False,
    )


def _run_scoring_stream(
    source_topic: Topic, output_path: str, options: StreamOptions, sink: Sink
) -> None:
    validated_df = msg.validate_feature_messages(
        source_topic.stream(options.batch_size)
    )
    rejects_table = AppendTable(validated_df.sparkSession, f"{output_path}/rejects")
    run_stream(
        validated_df,
        options,
        make_transform_sink(msg.accepted, sink),
        make_transform_sink(msg.reject_records, rejects_table.append),
    )


class _ModelCache:
    """Loads the models that a micro-batch needs, reusing those from the previous batch."""

    def __init__(self, spark: SparkSession, registry_path: str):
        self.spark = spark
        self.registry_path = registry_path
        self.loaded: list[FraudModel] = []

    def needed_for(self, events: DataFrame) -> list[FraudModel]:
        """Return the model active at the earliest `msg_time` and all later ones registered by the latest `msg_time`."""
        min_time, max_time = events.agg(F.min("msg_time"), F.max("msg_time")).first()
        if min_time is None:
            return []
        registry = Registry.open(self.spark, self.registry_path)
        timeline = sorted(
            registry.rows.select("registered_at", "model_version").collect()
        )
        active_at_start = [
            version for registered_at, version in timeline if registered_at <= min_time
        ][-1:]
        required_versions = {
            *active_at_start,
            *(
                version
                for registered_at, version in timeline
                if min_time < registered_at <= max_time
            ),
        }
        self.loaded = [
            model for model in self.loaded if model.version in required_versions
        ]
        if missing_versions := required_versions - {
            model.version for model in self.loaded
        }:
            self.loaded += registry.load_all(
                col("model_version").isin(*missing_versions)
            )
        return self.loaded
