"""Transform raw transactions into validated rows, features and training examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from txn_risk.functions import features
from txn_risk.functions.metrics import sum_where
from txn_risk.functions.times import truncate_to_day, parse_date, parse_local_time
from txn_risk.functions.validation import (
    fails_any_check,
    failure_reasons,
    is_valid_label,
    passes_all_checks,
    transaction_checks,
)
from txn_risk.operators.rows import deduplicate_by_key
from txn_risk.schemas import (
    FEATURES,
    HISTORICAL_TRANSACTION_FIELDS,
    LABEL,
    TRANSACTION_FIELDS,
)


def with_derived_features(transactions: DataFrame) -> DataFrame:
    """Add the four derived features, `transaction_time` and `transaction_date`."""
    transaction_time = col("transaction_time")
    home_coords = (col("lat"), col("long"))
    merchant_coords = (col("merch_lat"), col("merch_long"))
    parsed = transactions.withColumn(
        "transaction_time", parse_local_time(col("trans_date_trans_time"))
    )
    return parsed.withColumns(
        {
            "transaction_date": truncate_to_day(transaction_time),
            "transaction_hour": features.hour_of_day(transaction_time),
            "day_of_week": features.day_of_week_index(transaction_time),
            "customer_age": features.age_in_years(
                parse_date(col("dob")), transaction_time
            ),
            "merchant_distance_km": features.haversine_distance_km(
                home_coords, merchant_coords
            ),
        }
    )


def with_available_features(transactions: DataFrame) -> DataFrame:
    """Apply `with_derived_features` to unvalidated rows; invalid fields and their derived features become null."""
    sanitized_columns = {
        name: when(is_valid, col(name))
        for name, is_valid in transaction_checks().items()
    }
    return with_derived_features(transactions.withColumns(sanitized_columns))


def deduplicate_transactions(history: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate all transactions, including invalid ones, returning `trans_num` and `columns`."""
    enriched = with_available_features(history).withColumn(LABEL, col("is_fraud"))
    return deduplicate_by_key(enriched.select("trans_num", *columns), "trans_num")


def valid_transactions(history: DataFrame, *columns: str) -> DataFrame:
    """Return `trans_num` and `columns` for the deduplicated valid transactions.

    `columns` may include source columns, those added by `with_derived_features`, or
    `actual_is_fraud`. Only the selected columns are shuffled.
    """
    valid = history.filter(passes_all_checks(transaction_checks()))
    enriched = with_derived_features(valid).withColumn(LABEL, col("is_fraud"))
    return deduplicate_by_key(enriched.select("trans_num", *columns), "trans_num")


def labelled_transactions(history: DataFrame, *columns: str) -> DataFrame:
    """Return the `valid_transactions` whose label is 0 or 1."""
    return valid_transactions(history.filter(is_valid_label("is_fraud")), *columns)


def examples(history: DataFrame, *columns: str) -> DataFrame:
    """Build training and evaluation examples: ID, the eight features, the label and `columns`."""
    return labelled_transactions(history, *FEATURES, LABEL, *columns)


def filter_dataset(history: DataFrame, dataset: str) -> DataFrame:
    """Filter the history to the 'train' or held-out 'test' split."""
    return history.filter(col("dataset") == dataset)


def with_validation_errors(history: DataFrame) -> DataFrame:
    """Deduplicate identical rows, adding their count as `copies` and their validation `errors`."""
    counted = history.groupBy(*history.columns).agg(count("*").alias("copies"))
    return counted.withColumn("errors", failure_reasons(transaction_checks()))


def rejected_transactions(history: DataFrame) -> DataFrame:
    """Return deduplicated invalid transactions with their `errors`, excluding personal identifiers."""
    checks = transaction_checks()
    invalid = history.select(*HISTORICAL_TRANSACTION_FIELDS).filter(
        fails_any_check(checks)
    )
    return deduplicate_by_key(invalid, "trans_num").withColumn(
        "errors", failure_reasons(checks)
    )


def screened_examples(history: DataFrame, *columns: str) -> DataFrame:
    """Return `examples` and rejected transactions in one pass. The latter have a `rejected` struct with `errors`."""
    checks = transaction_checks() | {"is_fraud": is_valid_label("is_fraud")}
    validated = history.select(
        *HISTORICAL_TRANSACTION_FIELDS, failure_reasons(checks).alias("errors")
    )
    rejected = when(col("errors") != "", struct(*validated.columns)).alias("rejected")
    enriched = with_derived_features(validated).withColumn(LABEL, col("is_fraud"))
    return deduplicate_by_key(
        enriched.select("trans_num", *FEATURES, LABEL, *columns, rejected),
        "trans_num",
        "rejected",
    )


def transaction_events(history: DataFrame) -> DataFrame:
    """Build the event to publish for each valid transaction: ID, ten fields and label."""
    transactions = valid_transactions(history, *TRANSACTION_FIELDS, LABEL)
    return transactions.withColumnRenamed("trans_num", "event_id")


def fraud_profile(history: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate fraud counts and amounts for every subset of the dimensions.

    Pre-aggregates at the finest grain, so the cube does not expand individual transactions.
    """
    is_fraud = col(LABEL) == 1
    pre_aggregated = (
        labelled_transactions(history, *dimensions, "amt", LABEL)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("transactions"),
            count_if(is_fraud).alias("frauds"),
            F.sum("amt").alias("total_amount"),
            sum_where(is_fraud, "amt").alias("fraud_amount"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("frauds").alias("frauds"),
        (F.sum("frauds") / F.sum("transactions")).alias("fraud_rate"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("fraud_amount").alias("fraud_amount"),
    )
