"""Feature tables, model inputs and feature profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.jobs import features as jobs
from txn_risk.models.stored import CANDIDATE
from txn_risk.operators import drift
from txn_risk.operators.delivery import feature_parity
from txn_risk.operators.messages import first_feature_events, is_late
from txn_risk.operators.transactions import (
    examples,
    fraud_profile,
    labelled_transactions,
    valid_transactions,
)
from txn_risk.plans import data
from txn_risk.schemas import FEATURES, NUMERIC_FEATURES
from txn_risk.session import materialize, new_workspace
from txn_risk.sources.inputs import read_input


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight features for every transaction; a feature is null if a source field is invalid."""
    return jobs.write_features(
        data.history(spark, data_dir), new_workspace(spark, "features")
    )


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the historical feature table and backfill events found only in the archived topic.

    Use the `backfill` command to run this job with custom paths.
    """
    archive = read_input(spark, data_dir, "transaction_messages")
    return jobs.backfill_features(
        data.history(spark, data_dir), archive, new_workspace(spark, "features")
    )


def batch_stream_feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streaming features and decisions for each transaction present in both."""
    batch_features = valid_transactions(data.history(spark, data_dir), *FEATURES)
    on_time_messages = read_input(spark, data_dir, "transaction_messages").filter(
        ~is_late()
    )
    model = data.registry(spark, data_dir).load(CANDIDATE)
    return feature_parity(
        batch_features.withColumnRenamed("trans_num", "event_id"),
        first_feature_events(on_time_messages),
        model,
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector layout, with scaling and vocabulary fitted on the training set."""
    train = materialize(examples(data.history(spark, data_dir, "train")))
    return jobs.save_preprocessor(train, new_workspace(spark, "preprocessor")).slots


def design_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's model inputs: raw and standardised numeric features, and one-hot indices."""
    encoded = jobs.write_design_matrices(
        data.history(spark, data_dir), new_workspace(spark, "matrices")
    )
    return encoded.select(
        "trans_num",
        "dataset",
        *[col(name).cast("double") for name in NUMERIC_FEATURES],
        *[f"z_{name}" for name in NUMERIC_FEATURES],
        "category_slot",
        "gender_slot",
        "width",
    )


def fraud_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud rates and amounts by dataset, category and hour, including all subtotals."""
    return fraud_profile(
        data.history(spark, data_dir), "dataset", "category", "transaction_hour"
    )


def approx_feature_cuts(
    spark: SparkSession, data_dir: str, bins: int = 256
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each numeric feature in the training set."""
    train = labelled_transactions(
        data.history(spark, data_dir, "train"), *NUMERIC_FEATURES
    )
    return drift.approx_quantile_cuts(train, bins).withColumnRenamed(
        "rows", "train_rows"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each held-out feature's weekly population stability index (PSI) against the training set."""
    baseline = valid_transactions(data.history(spark, data_dir, "train"), *FEATURES)
    recent = valid_transactions(
        data.history(spark, data_dir, "test"), *FEATURES, "transaction_time"
    )
    return drift.weekly_psi(baseline, recent)
