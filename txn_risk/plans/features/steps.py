"""Individual features and feature encoding stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, unwrap_udt

from txn_risk.functions.times import parse_date
from txn_risk.models.layout_table import LayoutTable
from txn_risk.models.preprocessing import numeric_slots, standardize_features
from txn_risk.operators.transactions import (
    deduplicate_transactions,
    examples,
    filter_dataset,
    valid_transactions,
)
from txn_risk.plans import data
from txn_risk.schemas import FEATURES, LABEL, NUMERIC_FEATURES
from txn_risk.session import materialize


def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's timestamp and birth date; invalid values become null."""
    transactions = deduplicate_transactions(
        data.history(spark, data_dir), "transaction_time", "dob"
    )
    return transactions.select(
        "trans_num", "transaction_time", parse_date(col("dob")).alias("birth_date")
    )


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's hour of day."""
    return deduplicate_transactions(data.history(spark, data_dir), "transaction_hour")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's day of week (Monday = 0)."""
    return deduplicate_transactions(data.history(spark, data_dir), "day_of_week")


def customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardholder's age in years on the date of each transaction."""
    return deduplicate_transactions(data.history(spark, data_dir), "customer_age")


def merchant_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from the cardholder's home to the merchant for each transaction."""
    return deduplicate_transactions(
        data.history(spark, data_dir), "merchant_distance_km"
    )


def batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight features and the label of each valid transaction, ready for scoring."""
    return valid_transactions(data.history(spark, data_dir), *FEATURES, LABEL)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each example's numeric features using training set statistics."""
    all_examples, train = _load_all_and_training(spark, data_dir)
    return standardize_features(all_examples, numeric_slots(train)).select(
        "trans_num", *[f"z_{name}" for name in NUMERIC_FEATURES]
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of each example's category and gender; null if unseen in training."""
    all_examples, train = _load_all_and_training(spark, data_dir)
    return (
        LayoutTable.fit(train)
        .one_hot(all_examples)
        .select("trans_num", "category_slot", "gender_slot")
    )


def linear_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's numeric and active one-hot vector entries for the logistic model."""
    return _explode_vector_entries(spark, data_dir, "linear_input")


def tree_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's numeric and active one-hot vector entries for the boosted model."""
    return _explode_vector_entries(spark, data_dir, "tree_input")


def _load_all_and_training(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    all_examples = materialize(examples(data.history(spark, data_dir), "dataset"))
    return all_examples, filter_dataset(all_examples, "train")


def _explode_vector_entries(
    spark: SparkSession, data_dir: str, vector_col: str
) -> DataFrame:
    all_examples, train = _load_all_and_training(spark, data_dir)
    sparse_vectors = (
        LayoutTable.fit(train)
        .encode(all_examples)
        .select("trans_num", unwrap_udt(vector_col).alias("sparse"))
    )
    return sparse_vectors.select(
        "trans_num",
        inline(arrays_zip("sparse.indices", "sparse.values")).alias("slot", "value"),
    )
