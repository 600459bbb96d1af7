"""Batch scoring of stored payments and request tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txn_risk.functions.times import truncate_to_day, parse_local_time
from txn_risk.jobs.history import quarantine
from txn_risk.operators.messages import rejected
from txn_risk.operators.scoring import (
    Scorer,
    validate_requests,
    responses,
    with_prediction,
)
from txn_risk.operators.transactions import valid_transactions
from txn_risk.schemas import FEATURES, LABEL, PREDICTION_FIELDS
from txn_risk.session import cached, run_concurrently, get_shuffle_partitions
from txn_risk.sources.tables import PartitionedTable, VersionedTable


def score_payments(
    history: DataFrame, model: Scorer, output: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Write a prediction per valid payment to `output/predictions`, partitioned by transaction date.

    If `dates` is given, only those partitions are scored and overwritten. Returns the full table.
    """
    spark = history.sparkSession
    selected = history
    if dates:
        selected = history.filter(
            truncate_to_day(parse_local_time(col("trans_date_trans_time"))).isin(*dates)
        )
    payments = valid_transactions(selected, "transaction_date", *FEATURES, LABEL)
    # Range partitioning limits the files per day while still splitting a high-volume day across tasks.
    repartitioned = payments.repartitionByRange(
        get_shuffle_partitions(spark), "transaction_date", "trans_num"
    )
    scored = with_prediction(repartitioned, model).select(
        "trans_num", "transaction_date", *PREDICTION_FIELDS, LABEL
    )
    table = PartitionedTable(spark, f"{output}/predictions", "transaction_date")
    run_concurrently(
        spark,
        lambda: table.replace_partitions(scored, dates),
        lambda: quarantine(history, f"{output}/quarantine"),
    )
    return table.read(scored.schema).select(*scored.columns)


def answer_requests(requests: DataFrame, model: Scorer, output: str) -> DataFrame:
    """Write one response per request to `output/responses`, and return them.

    Rejected requests also go to `output/quarantine`, with their body and validation errors.
    """
    spark = requests.sparkSession
    with cached(
        validate_requests(requests).select(*requests.columns, *FEATURES, "errors")
    ) as validated:
        VersionedTable(spark, f"{output}/quarantine").replace(
            rejected(validated).drop(*FEATURES)
        )
        return VersionedTable(spark, f"{output}/responses").replace(
            responses(validated, model)
        )
