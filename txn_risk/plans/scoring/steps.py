"""Individual steps of the scoring pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.functions.metrics import meets_threshold
from txn_risk.models.stored import CANDIDATE, PRODUCTION
from txn_risk.operators.evaluation import METRICS
from txn_risk.operators.messages import accepted, validate_feature_messages
from txn_risk.operators.model_analysis import compute_model_metrics
from txn_risk.operators.predictions import PREDICTION_KEY
from txn_risk.operators.scoring import prediction_events
from txn_risk.operators.transactions import examples, valid_transactions
from txn_risk.plans import data
from txn_risk.schemas import FEATURES, MESSAGE_POSITION_COLUMNS, SCORE
from txn_risk.session import new_workspace
from txn_risk.sources.inputs import read_input
from txn_risk.sources.registry import Registry
from txn_risk.sources.runs import RunTable


def require_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature message with its features in model order and the names of any missing features."""
    validated_df = validate_feature_messages(
        read_input(spark, data_dir, "feature_messages")
    )
    return validated_df.select(
        *MESSAGE_POSITION_COLUMNS, "event_id", *FEATURES, "errors"
    )


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid payment with the production model."""
    score = data.registry(spark, data_dir).load(PRODUCTION).score()
    return valid_transactions(data.history(spark, data_dir), *FEATURES).select(
        "trans_num", score.alias(SCORE)
    )


def threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each logged prediction whose score meets its own decision threshold."""
    flagged = meets_threshold(col("decision_threshold")).alias("flagged")
    log_df = data.prediction_log(spark, data_dir)
    return log_df.select(
        *PREDICTION_KEY, "scored_at", SCORE, "decision_threshold", flagged
    )


def prediction_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid archived feature message, using its arrival time as the scoring time."""
    events = accepted(
        validate_feature_messages(read_input(spark, data_dir, "feature_messages"))
    )
    return prediction_events(
        events, data.registry(spark, data_dir).load(CANDIDATE), col("arrived_at")
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid payment with the candidate model before and after a save/load round trip."""
    model = data.registry(spark, data_dir).load(CANDIDATE)
    path = new_workspace(spark, "model")
    Registry.of(spark, model).save(path)
    loaded_model = Registry.open(spark, path).load(CANDIDATE)
    payments = valid_transactions(data.history(spark, data_dir), *FEATURES)
    return payments.select(
        "trans_num",
        model.score().alias(SCORE),
        loaded_model.score().alias("loaded_score"),
    )


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each registered model's test set metrics to a run table and read them back."""
    models = data.registry(spark, data_dir).load_all()
    model_metrics = compute_model_metrics(
        examples(data.history(spark, data_dir, "test")), models
    )
    runs = RunTable(spark, new_workspace(spark, "runs")).record(
        (
            model.name,
            {"model_alias": model.alias, "decision_threshold": model.threshold},
            metrics,
        )
        for model, metrics in zip(models, model_metrics)
    )
    threshold = (
        col("parameters.decision_threshold").cast("double").alias("decision_threshold")
    )
    return runs.select("run_name", "parameters.model_alias", threshold, *METRICS)
