"""Queries that load, validate, merge and publish transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.jobs import history as jobs
from txn_risk.operators.messages import decode, decode_published
from txn_risk.plans import data
from txn_risk.schemas import (
    LABEL,
    MESSAGE_POSITION_COLUMNS,
    TRANSACTION_EVENT_FIELDS,
    to_ddl,
)
from txn_risk.session import new_workspace
from txn_risk.sources.csv_files import restore_exports
from txn_risk.sources.history import read_history
from txn_risk.sources.inputs import get_input_path, read_input
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import FolderTopic
from txn_risk.streaming.exports import LOADED_FIELDS, load_exports
from txn_risk.streaming.runner import StreamOptions


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as CSV files, ingest them, and return the typed table.

    Use the `load-exports` command to run this job with custom paths.
    """
    work_dir = new_workspace(spark, "csv-ingest")
    restore_exports(read_input(spark, data_dir, "csv_lines"), f"{work_dir}/exports")
    load_exports(
        spark, f"{work_dir}/exports", work_dir, StreamOptions(f"{work_dir}/checkpoint")
    )
    return AppendTable(spark, f"{work_dir}/transactions").read(to_ddl(LOADED_FIELDS))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many times each transaction was exported and which fields fail validation for scoring.

    Use the `validate` command to run this job with custom paths.
    """
    validated = jobs.validate_history(
        data.history(spark, data_dir), new_workspace(spark, "validation")
    )
    return validated.select(
        "trans_num", "copies", (col("errors") == "").alias("is_valid"), "errors"
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later exports into the transaction history and return the updated table.

    Use the `merge-exports` command to run this job with custom paths.
    """
    work_dir = new_workspace(spark, "history")
    jobs.initialize_history(data.history(spark, data_dir), work_dir)
    return jobs.merge_exports(read_input(spark, data_dir, "csv_lines"), work_dir)


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid transaction as a keyed JSON event, and read the events back from the topic.

    Use the `publish` command to run this job with custom paths.
    """
    work_dir = new_workspace(spark, "publish")
    topic = FolderTopic(spark, f"{work_dir}/transactions")
    jobs.publish_history(data.history(spark, data_dir), topic, work_dir)
    return decode_published(topic.read(), TRANSACTION_EVENT_FIELDS)


def publish_balanced_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 10, seed: int = 100
) -> DataFrame:
    """Publish a class-balanced sample of held-out transactions to exercise the streaming pipeline.

    Use the `publish-sample` command to run this job with custom paths.
    """
    held_out = read_history(
        spark, get_input_path(data_dir, "card_transactions"), "test"
    )
    topic = FolderTopic(spark, f"{new_workspace(spark, 'sample')}/transactions")
    published = jobs.publish_sample(held_out, topic, sample_size, seed)
    return published.select(col("position").cast("int"), "msg_key", "msg_value", LABEL)


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived transaction messages into typed columns; unparseable values become null."""
    decoded = decode(
        read_input(spark, data_dir, "transaction_messages"),
        "msg_value",
        TRANSACTION_EVENT_FIELDS,
    )
    return decoded.select(
        *MESSAGE_POSITION_COLUMNS, "msg_time", "is_malformed", *TRANSACTION_EVENT_FIELDS
    )
