"""Individual ingestion and publishing stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.functions.metrics import decision_label
from txn_risk.jobs.history import publish_history
from txn_risk.operators import messages
from txn_risk.operators.exports import parse_exports
from txn_risk.operators.transactions import labelled_transactions, transaction_events
from txn_risk.plans import data
from txn_risk.schemas import (
    FEATURE_EVENT_FIELDS,
    HISTORICAL_TRANSACTION_FIELDS,
    LABEL,
    MESSAGE_POSITION_COLUMNS,
    TRANSACTION_EVENT_FIELDS,
)
from txn_risk.session import new_workspace
from txn_risk.sources.csv_files import read_lines, restore_exports
from txn_risk.sources.inputs import read_input
from txn_risk.sources.topics import FolderTopic


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV export line, including invalid ones, into typed columns using its file's header."""
    exports_dir = new_workspace(spark, "exports")
    restore_exports(read_input(spark, data_dir, "csv_lines"), exports_dir)
    return parse_exports(read_lines(spark, exports_dir)).select(
        "file_name", *HISTORICAL_TRANSACTION_FIELDS, "errors"
    )


def event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve fields that are published for each valid transaction."""
    return transaction_events(data.history(spark, data_dir))


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid, labelled transaction with its class name, 'fraud' or 'legitimate'."""
    labelled = labelled_transactions(data.history(spark, data_dir), LABEL)
    return labelled.select(
        "trans_num", decision_label(col(LABEL) == 1).alias("class_name")
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid transaction as a message key and JSON payload."""
    return messages.encode(
        transaction_events(data.history(spark, data_dir)), TRANSACTION_EVENT_FIELDS
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived feature messages into typed columns."""
    decoded = messages.decode(
        read_input(spark, data_dir, "feature_messages"),
        "msg_value",
        FEATURE_EVENT_FIELDS,
    )
    return decoded.select(
        *MESSAGE_POSITION_COLUMNS, "msg_time", "is_malformed", *FEATURE_EVENT_FIELDS
    )


def batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the held-out transactions, then read them back with the streaming jobs' validation."""
    work_dir = new_workspace(spark, "publish")
    topic = FolderTopic(spark, f"{work_dir}/transactions")
    publish_history(data.history(spark, data_dir, "test"), topic, work_dir)
    return messages.validate_transaction_messages(topic.read()).select(
        *TRANSACTION_EVENT_FIELDS, "errors"
    )
