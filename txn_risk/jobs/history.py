"""Jobs that validate the payment history, merge exports into it, and publish it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txn_risk.functions.validation import (
    fails_any_check,
    passes_all_checks,
    transaction_checks,
)
from txn_risk.operators import exports, messages, transactions
from txn_risk.operators.sampling import balanced_sample
from txn_risk.schemas import LABEL, TRANSACTION_EVENT_FIELDS, TRANSACTION_FIELDS
from txn_risk.session import cached, run_concurrently, materialize
from txn_risk.sources.tables import VersionedTable
from txn_risk.sources.topics import Topic


def quarantine(history: DataFrame, path: str) -> None:
    """Write the invalid payments, each with the fields that failed validation."""
    rejected = transactions.rejected_transactions(history)
    VersionedTable(history.sparkSession, path).replace(rejected)


def validate_history(history: DataFrame, output: str) -> DataFrame:
    """Split the payments into `output/valid` and `output/quarantine`, and return the union of both tables."""
    spark = history.sparkSession

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return VersionedTable(spark, f"{output}/{name}").replace(
            transactions.with_validation_errors(df)
        )

    checks = transaction_checks()
    valid, invalid = run_concurrently(
        spark,
        lambda: write_table("valid", history.filter(passes_all_checks(checks))),
        lambda: write_table("quarantine", history.filter(fails_any_check(checks))),
    )
    return valid.unionByName(invalid)


def initialize_history(history: DataFrame, output: str) -> None:
    """Write the valid payments to `output/history`, unless that table already exists."""
    table = VersionedTable(history.sparkSession, f"{output}/history")
    if not table.versions():
        payments = transactions.valid_transactions(
            history, *TRANSACTION_FIELDS, "is_fraud"
        )
        lineage_columns = {
            "action": lit("kept"),
            "source_file": lit(None).cast("string"),
        }
        table.replace(payments.withColumns(lineage_columns))


def merge_exports(lines: DataFrame, output: str) -> DataFrame:
    """Upsert CSV export lines into `output/history` as a new version, and return it.

    The previous version stays readable throughout. Rejected lines go to `output/quarantine`.
    """
    spark = lines.sparkSession
    table = VersionedTable(spark, f"{output}/history")
    with cached(exports.parse_exports(lines)) as parsed:
        VersionedTable(spark, f"{output}/quarantine").replace(
            exports.rejected_lines(parsed)
        )
        return table.replace(
            exports.upsert_export_records(
                table.read(), exports.get_latest_export_records(parsed)
            )
        )


def publish_history(history: DataFrame, topic: Topic, output: str) -> int:
    """Publish every valid payment once, quarantine the invalid ones, and return the number published."""
    events = messages.encode(
        transactions.transaction_events(history), TRANSACTION_EVENT_FIELDS
    )
    published_count, _ = run_concurrently(
        history.sparkSession,
        lambda: topic.publish_all(events),
        lambda: quarantine(history, f"{output}/quarantine"),
    )
    return published_count


def publish_sample(
    history: DataFrame, topic: Topic, count: int, seed: int
) -> DataFrame:
    """Publish a shuffled, class-balanced sample of `count` payments, and return the messages.

    Nothing is published unless the whole sample can be drawn.
    """
    payments = transactions.labelled_transactions(history, *TRANSACTION_FIELDS, LABEL)
    sample = balanced_sample(payments, "trans_num", seed, count).withColumnRenamed(
        "trans_num", "event_id"
    )
    encoded = messages.encode(sample, TRANSACTION_EVENT_FIELDS, "position", LABEL)
    ordered_messages = materialize(encoded.orderBy("position"))
    topic.publish_all(ordered_messages)
    return ordered_messages
