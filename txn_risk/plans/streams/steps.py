"""Individual steps of the streaming pipeline: source, watermark deduplication and sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, md5

from txn_risk.operators.evaluation import sums
from txn_risk.operators.messages import (
    accepted,
    validate_feature_messages,
    validate_transaction_messages,
    decode,
)
from txn_risk.plans.streams.runs import ArchiveRun
from txn_risk.schemas import ARRIVAL_ORDER_COLUMNS, FEATURE_EVENT_FIELDS, MESSAGE_SCHEMA
from txn_risk.streaming import runner, transactions


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the transaction topic from the earliest offsets; return each message's metadata and checksum."""
    run = ArchiveRun(spark, data_dir)
    transactions.archive(
        run.stored_topic("transaction_messages"), f"{run.output}/received", run.options
    )
    received_df = run.topic("received").read()
    return received_df.select(
        "topic",
        *ARRIVAL_ORDER_COLUMNS,
        "msg_time",
        md5("msg_value").alias("payload_md5"),
    )


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid `messages` per event ID and those `forwarded` by Spark's watermark deduplication.

    Each row also includes the stream totals `dropped_by_watermark` and `dropped_as_repeats`. The watermark
    advances between micro-batches, so each arrival week is one batch, regardless of cluster size.
    """
    run = ArchiveRun(spark, data_dir)
    for source in run.weekly_deliveries("transaction_messages"):
        transactions.deduplicate_within_watermark(
            source, run.topic("passed"), run.output, run.options
        )
    valid_df = accepted(
        validate_transaction_messages(run.archive("transaction_messages"))
    )
    deduped_df = decode(
        run.table("passed").read(MESSAGE_SCHEMA), "msg_value", {"event_id": "string"}
    )
    union_df = valid_df.select("event_id", lit(False).alias("passed")).union(
        deduped_df.select("event_id", lit(True))
    )
    counts = run.table("counts").read(transactions.WATERMARK_COUNTS_SCHEMA)
    totals = (
        counts.agg(*sums("dropped_by_watermark", "dropped_as_repeats")).first().asDict()
    )
    return union_df.groupBy("event_id").agg(
        count_if(~col("passed")).alias("messages"),
        count_if("passed").alias("forwarded"),
        *[lit(total).cast("bigint").alias(name) for name, total in totals.items()],
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature stream to a topic and read it back with the scoring job's validation."""
    run = ArchiveRun(spark, data_dir)
    sink = transactions.make_feature_topic_sink(run.topic("features"))
    transactions.write_features(
        run.replayed_transactions(), run.output, run.options, sink
    )
    validated_df = validate_feature_messages(run.topic("features").read())
    return validated_df.select(
        col("msg_key").cast("string"), *FEATURE_EVENT_FIELDS, "errors"
    )


def console_sink(
    spark: SparkSession, data_dir: str, max_rows: int | None = runner.CONSOLE_ROWS
) -> DataFrame:
    """Print the feature stream to the console and return message counts by outcome.

    `max_rows` limits the rows printed per micro-batch; None prints all. The counts always cover every message.
    """
    run = ArchiveRun(spark, data_dir)
    transactions.write_features(
        run.replayed_transactions(),
        run.output,
        run.options,
        runner.make_console_sink(max_rows),
    )
    return transactions.sum_outcome_counts(run.table("counts").read())
