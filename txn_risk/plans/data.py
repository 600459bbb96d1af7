"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from txn_risk.operators.predictions import labelled_predictions
from txn_risk.operators.transactions import filter_dataset
from txn_risk.sources.inputs import read_input
from txn_risk.sources.registry import Registry

SEED = 42


def history(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read the transaction history, optionally filtered to the 'train' or held-out 'test' split."""
    transactions = read_input(spark, data_dir, "card_transactions")
    return filter_dataset(transactions, dataset) if dataset else transactions


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_log")


def graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per model and event, if that prediction has a label."""
    return labelled_predictions(prediction_log(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(read_input(spark, data_dir, "model_registry"))
