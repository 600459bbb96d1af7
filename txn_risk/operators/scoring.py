"""Batch and streaming scoring of rows that contain the eight model features."""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from txn_risk.functions.metrics import meets_threshold
from txn_risk.functions.times import time_literal, utc_now
from txn_risk.functions.validation import transaction_checks
from txn_risk.models.stored import FraudModel
from txn_risk.operators.messages import accepted, decode_and_validate, rejected
from txn_risk.operators.transactions import with_derived_features
from txn_risk.schemas import (
    DECISION,
    LABEL,
    PREDICTION_EVENT_FIELDS,
    PREDICTION_FIELDS,
    SCORE,
    TRANSACTION_FIELDS,
)


class Scorer(Protocol):
    """Model interface for scoring, implemented by `FraudModel` or a custom rule."""

    name: str
    alias: str | None
    threshold: float

    def score(self) -> Column:
        """Return an expression that computes the fraud score from the feature columns."""


def with_prediction(df: DataFrame, model: Scorer) -> DataFrame:
    """Add the score, the decision `is_fraud`, the threshold, and the model's name and alias."""
    return df.withColumn(SCORE, model.score()).withColumns(
        {
            DECISION: meets_threshold(model.threshold),
            "decision_threshold": lit(float(model.threshold)),
            "model_name": lit(model.name),
            "model_alias": lit(model.alias).cast("string"),
        }
    )


def prediction_events(
    events: DataFrame, model: Scorer, clock: Column | None = None
) -> DataFrame:
    """Build a prediction event for each feature event. `scored_at` is `clock`, or the current UTC time."""
    timestamped = events.withColumn("scored_at", utc_now() if clock is None else clock)
    return with_prediction(timestamped, model).select(*PREDICTION_EVENT_FIELDS)


def score_with_models(examples: DataFrame, models: Sequence[Scorer]) -> DataFrame:
    """Return the label, score and decision per example and model in one pass; `model_no` indexes `models`."""
    score_structs = [
        struct(
            lit(model_index).alias("model_no"),
            model.score().alias(SCORE),
            lit(float(model.threshold)).alias("threshold"),
        )
        for model_index, model in enumerate(models)
    ]
    scored = examples.select(LABEL, inline(array(*score_structs)))
    return scored.withColumn(DECISION, meets_threshold(col("threshold"))).drop(
        "threshold"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Decode and validate scoring requests, adding derived features and `errors`."""
    return with_derived_features(
        decode_and_validate(requests, "body", TRANSACTION_FIELDS, transaction_checks())
    )


def responses(validated: DataFrame, model: Scorer) -> DataFrame:
    """Return one response per request. Only valid requests are scored; the rest get `errors` and nulls."""
    scored = with_prediction(accepted(validated), model).select(
        "request_id", "errors", *PREDICTION_FIELDS
    )
    return scored.unionByName(
        rejected(validated).select("request_id", "errors"), allowMissingColumns=True
    )


def score_point_in_time(
    df: DataFrame, models: Sequence[FraudModel], timestamp_col: str
) -> DataFrame:
    """Score each row with the latest model registered as of its `timestamp_col`.

    Adds `model_version`, the threshold, the score and the decision, all null for rows that
    predate every model version. Each row is scored once, by its matching model only.
    """
    models = sorted(models, key=lambda model: (model.registered_at, model.version))
    registered_flags = [
        (col(timestamp_col) >= time_literal(model.registered_at)).cast("int")
        for model in models
    ]
    registered_count = sum(registered_flags, lit(0))

    def score_period(
        period_index: int, version=None, threshold=None, score=None
    ) -> DataFrame:
        return df.filter(registered_count == period_index).withColumns(
            {
                "model_version": lit(version).cast("bigint"),
                "decision_threshold": lit(threshold).cast("double"),
                SCORE: lit(score).cast("double"),
            }
        )

    period_dfs = [
        score_period(period_index, model.version, model.threshold, model.score())
        for period_index, model in enumerate(models, start=1)
    ]
    scored = reduce(DataFrame.unionByName, period_dfs, score_period(0))
    return scored.withColumn(DECISION, meets_threshold(col("decision_threshold")))
