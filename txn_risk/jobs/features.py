"""Jobs that write feature tables and model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txn_risk.models.layout_table import LayoutTable
from txn_risk.operators.messages import first_feature_events
from txn_risk.operators.sampling import split_by_time
from txn_risk.operators.transactions import (
    deduplicate_transactions,
    examples,
    filter_dataset,
    valid_transactions,
)
from txn_risk.schemas import FEATURES, LABEL
from txn_risk.session import materialize
from txn_risk.sources.tables import AppendTable, VersionedTable


def write_features(history: DataFrame, path: str) -> DataFrame:
    """Write the features and label of each deduplicated payment, excluding personal identifiers."""
    features = deduplicate_transactions(history, *FEATURES, LABEL)
    return VersionedTable(history.sparkSession, path).replace(features)


def backfill_features(history: DataFrame, archive: DataFrame, path: str) -> DataFrame:
    """Append the archived events missing from a feature table, and return the full table.

    A new table is initialized from the history. Existing rows are never rewritten, so backfilling
    from the same archive is idempotent.
    """
    table = AppendTable(history.sparkSession, path)
    history_features = valid_transactions(history, "transaction_date", *FEATURES, LABEL)
    history_features = history_features.withColumnRenamed(
        "trans_num", "event_id"
    ).withColumn("origin", lit("history"))
    table.append(history_features, "history")
    missing_events = first_feature_events(archive).join(
        table.read(history_features.schema), "event_id", "left_anti"
    )
    table.append(missing_events.withColumn("origin", lit("topic")))
    return table.read(history_features.schema)


def write_split(train: DataFrame, path: str) -> DataFrame:
    """Write the training examples to the partitions `split=fit` and `split=validation`."""
    split = split_by_time(examples(train, "transaction_time"))
    return VersionedTable(train.sparkSession, path).replace(split, "split")


def save_preprocessor(training_examples: DataFrame, path: str) -> LayoutTable:
    """Fit the feature layout, save it, and return it as read back from storage."""
    layout = LayoutTable.fit(training_examples)
    return LayoutTable(
        VersionedTable(training_examples.sparkSession, path).replace(layout.slots)
    )


def write_design_matrices(history: DataFrame, output: str) -> DataFrame:
    """Write both learners' feature vectors for all examples, fitting the layout on training rows only."""
    all_examples = materialize(examples(history, "dataset"))
    layout = save_preprocessor(
        filter_dataset(all_examples, "train"), f"{output}/preprocessor"
    )
    return VersionedTable(history.sparkSession, f"{output}/matrices").replace(
        layout.encode(all_examples)
    )
