"""Streaming jobs that ingest, deduplicate, featurise and score the raw transaction topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when
from pyspark.sql.streaming.listener import StreamingQueryProgress

from txn_risk.functions.metrics import decision_label
from txn_risk.functions.times import as_instant
from txn_risk.functions.validation import presence_checks
from txn_risk.operators import messages as msg
from txn_risk.operators.scoring import Scorer
from txn_risk.operators.transactions import with_derived_features
from txn_risk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    DECISION,
    FEATURES,
    LABEL,
    MESSAGE_POSITION_COLUMNS,
    PUBLISHED_FEATURE_EVENT_FIELDS,
    PUBLISHED_PREDICTION_EVENT_FIELDS,
    TRANSACTION_EVENT_FIELDS,
)
from txn_risk.session import run_concurrently, create_small_dataframe
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import Topic
from txn_risk.streaming.dedup import (
    INVALID,
    KEPT,
    LATE,
    apply_verdicts,
    with_keep_markers,
)
from txn_risk.streaming.runner import (
    Sink,
    StreamOptions,
    make_single_file_sink,
    run_stream,
    make_transform_sink,
)
from txn_risk.streaming.scoring import timed_predictions

INGESTED_FIELDS = {
    name: TRANSACTION_EVENT_FIELDS[name]
    for name in ("event_id", "amt", "category", LABEL)
}
FEATURE_ROW_COLUMNS = (
    "event_id",
    *FEATURES,
    LABEL,
    *MESSAGE_POSITION_COLUMNS,
    "msg_time",
)
WATERMARK_COUNTS_SCHEMA = "batch_no bigint, dropped_by_watermark bigint, dropped_as_repeats bigint, ids_remembered bigint"

_RAW_MESSAGE_COLUMNS = ("msg_key", "msg_value")


def archive(source_topic: Topic, output_path: str, options: StreamOptions) -> None:
    """Append every unread message, unchanged, to the table at `output_path`."""
    stream_df = source_topic.stream(options.batch_size)
    run_stream(
        stream_df,
        options,
        AppendTable(stream_df.sparkSession, output_path).append,
        cache=False,
    )


def ingest(source_topic: Topic, output_path: str, options: StreamOptions) -> None:
    """Append the ID, amount, category and label of every unread message to `output_path/events`.

    Values are kept as sent. Messages that are malformed or have no ID go to `output_path/rejects`.
    """
    stream_df = source_topic.stream(options.batch_size)
    validated_df = msg.decode_and_validate(
        stream_df, "msg_value", INGESTED_FIELDS, presence_checks(["event_id"])
    )
    events_table, rejects_table = (
        AppendTable(stream_df.sparkSession, f"{output_path}/{name}")
        for name in ("events", "rejects")
    )

    def select_valid_events(batch_df: DataFrame) -> DataFrame:
        return msg.accepted(batch_df).select(
            *MESSAGE_POSITION_COLUMNS, *INGESTED_FIELDS
        )

    run_stream(
        validated_df,
        options,
        make_transform_sink(select_valid_events, events_table.append),
        make_transform_sink(msg.reject_records, rejects_table.append),
    )


def classify_messages(
    stream_df: DataFrame,
    checkpoint_path: str,
    keep_bytes: bool = False,
    columns: Sequence[str] = FEATURE_ROW_COLUMNS,
) -> DataFrame:
    """Validate messages and mark them for deduplication, returning every message with its `columns`.

    After `apply_verdicts`, each has a `disposition`: invalid, late, repeat or kept. Invalid and late
    messages never cause another to be marked as a duplicate; `errors` holds their rejection reason.
    Only these messages retain their raw bytes through the shuffle, unless `keep_bytes` is set.
    """
    reject_disposition = when(col("errors") != "", INVALID).when(msg.is_late(), LATE)
    validated_df = with_derived_features(
        msg.validate_transaction_messages(stream_df)
    ).withColumn("disposition", reject_disposition)
    needs_bytes = col("disposition").isNotNull() | keep_bytes
    projected_df = validated_df.select(
        *columns,
        "arrived_at",
        "disposition",
        when(col("disposition") == LATE, LATE).otherwise(col("errors")).alias("errors"),
        *[when(needs_bytes, col(name)).alias(name) for name in _RAW_MESSAGE_COLUMNS],
    )
    return with_keep_markers(projected_df, checkpoint_path)


def kept(judged: DataFrame) -> DataFrame:
    """Return the messages that are valid, on time and not duplicates."""
    return judged.filter(col("disposition") == KEPT)


def deduplicate(
    source_topic: Topic, target_topic: Topic, output_path: str, options: StreamOptions
) -> list:
    """Forward deduplicated messages unchanged, and record every valid message in `output_path/dispositions`."""
    columns = ("event_id", *MESSAGE_POSITION_COLUMNS, "msg_time")
    classified_df = classify_messages(
        source_topic.stream(options.batch_size),
        options.checkpoint,
        keep_bytes=True,
        columns=columns,
    )
    dispositions_table = AppendTable(
        classified_df.sparkSession, f"{output_path}/dispositions"
    )

    def select_dispositions(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter(col("disposition") != INVALID)
        return valid_df.select(*ARRIVAL_ORDER_COLUMNS, "event_id", "disposition")

    sinks = (
        make_transform_sink(kept, target_topic.publish),
        make_transform_sink(select_dispositions, dispositions_table.append),
        _make_counts_sink(classified_df, output_path),
    )
    return _run_transaction_stream(classified_df, output_path, options, *sinks)


def deduplicate_within_watermark(
    source_topic: Topic, target_topic: Topic, output_path: str, options: StreamOptions
) -> None:
    """Forward valid messages using Spark's built-in deduplication with a ten-minute watermark.

    Deduplication runs entirely in the JVM. Use this instead of `deduplicate` when any duplicate may be retained
    and lateness may depend on micro-batch boundaries. Per-batch drop counts go to `output_path/counts`.
    """
    valid_df = msg.accepted(
        msg.validate_transaction_messages(source_topic.stream(options.batch_size))
    )
    # Cap event time at arrival time so a future-dated message cannot advance the watermark past other messages.
    timestamped_df = valid_df.select(
        "event_id",
        as_instant(least("msg_time", "arrived_at")).alias("event_time"),
        *_RAW_MESSAGE_COLUMNS,
    )
    watermarked_df = timestamped_df.withWatermark(
        "event_time", f"{int(msg.LATENESS_ALLOWANCE.total_seconds())} seconds"
    )
    counts_table = AppendTable(valid_df.sparkSession, f"{output_path}/counts")

    def record_state_metrics(progress: StreamingQueryProgress) -> None:
        (state_operator,) = progress.stateOperators
        metrics = {
            "batch_no": progress.batchId,
            "dropped_by_watermark": state_operator.numRowsDroppedByWatermark,
            "dropped_as_repeats": state_operator.customMetrics[
                "numDroppedDuplicateRows"
            ],
            "ids_remembered": state_operator.numRowsTotal,
        }
        counts_table.append(
            create_small_dataframe(
                valid_df.sparkSession, [metrics], WATERMARK_COUNTS_SCHEMA
            ),
            f"{progress.id}-{progress.batchId}",
        )

    run_stream(
        watermarked_df.dropDuplicatesWithinWatermark(["event_id"]),
        options,
        target_topic.publish,
        on_progress=record_state_metrics,
    )


def write_features(
    source_topic: Topic, output_path: str, options: StreamOptions, *sinks: Sink
) -> list:
    """Write the features of valid, on-time messages to every sink, decoding and deduplicating only once."""
    classified_df = classify_messages(
        source_topic.stream(options.batch_size), options.checkpoint
    )

    def select_features(batch_df: DataFrame) -> DataFrame:
        return kept(batch_df).select(*FEATURE_ROW_COLUMNS)

    return _run_transaction_stream(
        classified_df,
        output_path,
        options,
        *[make_transform_sink(select_features, sink) for sink in sinks],
        _make_counts_sink(classified_df, output_path),
    )


def make_feature_topic_sink(topic: Topic) -> Sink:
    """Return a sink for `write_features` that publishes JSON keyed by event ID."""

    def encode_features(features_df: DataFrame) -> DataFrame:
        events_df = features_df.withColumnsRenamed(
            {"msg_partition": "partition", "msg_offset": "offset"}
        )
        return msg.encode(events_df, PUBLISHED_FEATURE_EVENT_FIELDS)

    return make_transform_sink(encode_features, topic.publish)


def read_published_features(topic: Topic) -> DataFrame:
    """Decode the messages published through `make_feature_topic_sink` back into feature rows."""
    events_df = msg.decode_published(topic.read(), PUBLISHED_FEATURE_EVENT_FIELDS)
    renamed_df = events_df.withColumnsRenamed(
        {"partition": "msg_partition", "offset": "msg_offset"}
    )
    return renamed_df.select(*FEATURE_ROW_COLUMNS)


def score_transactions(
    source_topic: Topic,
    model: Scorer,
    target_topic: Topic,
    output_path: str,
    options: StreamOptions,
) -> None:
    """Run the real-time pipeline, from raw messages to published predictions, as a single query."""
    classified_df = classify_messages(
        source_topic.stream(options.batch_size), options.checkpoint
    )
    counts_sink = _make_counts_sink(classified_df, output_path)

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        with timed_predictions(kept(batch_df), model) as scored_df:
            unscored_df = batch_df.filter(col("disposition") != KEPT).select(
                "disposition"
            )
            outcomes_df = unscored_df.union(
                scored_df.select(decision_label(col(DECISION)))
            )
            messages_df = msg.encode(scored_df, PUBLISHED_PREDICTION_EVENT_FIELDS)
            run_concurrently(
                batch_df.sparkSession,
                lambda: target_topic.publish(messages_df, load_id),
                lambda: counts_sink(outcomes_df, load_id),
            )

    _run_transaction_stream(classified_df, output_path, options, score_batch)


def sum_outcome_counts(counts_df: DataFrame) -> DataFrame:
    """Return the total number of messages per outcome from a job's `counts` table."""
    return counts_df.groupBy("outcome").agg(F.sum("messages").alias("messages"))


def _make_counts_sink(judged: DataFrame, output_path: str) -> Sink:
    """Return a sink that appends each batch's message counts by disposition to `output_path/counts`."""

    def count_dispositions(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(col("disposition").alias("outcome")).agg(
            count("*").alias("messages")
        )

    return make_transform_sink(
        count_dispositions,
        make_single_file_sink(
            AppendTable(judged.sparkSession, f"{output_path}/counts").append
        ),
    )


def _run_transaction_stream(
    judged: DataFrame, output_path: str, options: StreamOptions, *sinks: Sink
) -> list:
    """Write each micro-batch to `sinks`, and append invalid and late messages to `output_path/rejects`."""
    rejects_sink = make_transform_sink(
        msg.reject_records,
        AppendTable(judged.sparkSession, f"{output_path}/rejects").append,
    )
    return run_stream(judged, options, *sinks, rejects_sink, prepare=apply_verdicts)
