"""Queries for scoring with, comparing and promoting registered models."""

from pyspark.sql import DataFrame, SparkSession

from txn_risk.jobs.releases import promote_if_better
from txn_risk.jobs.scoring import answer_requests, score_payments
from txn_risk.models.stored import CANDIDATE, PRODUCTION
from txn_risk.operators import explanations, model_analysis
from txn_risk.operators.breakdowns import merchant_profile
from txn_risk.operators.scoring import with_prediction
from txn_risk.operators.transactions import examples, filter_dataset, valid_transactions
from txn_risk.plans import data
from txn_risk.schemas import FEATURES, LABEL
from txn_risk.session import materialize, new_workspace, create_small_dataframe
from txn_risk.sources.inputs import read_input
from txn_risk.sources.runs import METRICS_SCHEMA


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate model's prediction for each request, or its validation errors if rejected.

    Use the `score-requests` command to run this job with custom paths.
    """
    model = data.registry(spark, data_dir).load(CANDIDATE)
    requests = read_input(spark, data_dir, "scoring_requests")
    return answer_requests(requests, model, new_workspace(spark, "requests"))


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid payment with the candidate model and write the predictions partitioned by day.

    Use the `score-history` command to run this job with custom paths.
    """
    model = data.registry(spark, data_dir).load(CANDIDATE)
    return score_payments(
        data.history(spark, data_dir), model, new_workspace(spark, "scores")
    )


def merchant_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the production model's alerts and score distribution per merchant."""
    payments = valid_transactions(
        data.history(spark, data_dir), "merchant", "cc_num", *FEATURES, LABEL
    )
    return merchant_profile(
        with_prediction(payments, data.registry(spark, data_dir).load(PRODUCTION))
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions for each payment the candidate model flags, relative to a baseline payment."""
    payments = materialize(
        valid_transactions(data.history(spark, data_dir), "dataset", *FEATURES)
    )
    baseline = explanations.compute_baseline_payment(filter_dataset(payments, "train"))
    return explanations.alert_reasons(
        payments, data.registry(spark, data_dir).load(CANDIDATE), baseline
    )


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set metrics for each registered model at its own decision threshold."""
    models = data.registry(spark, data_dir).load_all()
    model_metrics = model_analysis.compute_model_metrics(
        _load_test_examples(spark, data_dir), models
    )
    records = [
        model.to_record() | metrics for model, metrics in zip(models, model_metrics)
    ]
    model_schema = "model_alias string, model_name string, decision_threshold double"
    return create_small_dataframe(spark, records, f"{model_schema}, {METRICS_SCHEMA}")


def promote_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the candidate if it outperforms production; return each model's alias before and after.

    Use the `promote` command to run this job with custom paths.
    """
    test_df = data.history(spark, data_dir, "test")
    decision = promote_if_better(
        test_df, data.registry(spark, data_dir), new_workspace(spark, "promotion")
    )
    return decision.drop("promoted")


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate model's test log loss by tree count, to show where more trees stop helping."""
    model = data.registry(spark, data_dir).load(CANDIDATE)
    return model_analysis.loss_by_tree_count(
        _load_test_examples(spark, data_dir), model
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    num_permutations: int = model_analysis.NUM_PERMUTATIONS,
) -> DataFrame:
    """Return the drop in the production model's test ROC AUC when each feature is permuted."""
    model = data.registry(spark, data_dir).load(PRODUCTION)
    return model_analysis.feature_importance(
        _load_test_examples(spark, data_dir), model, data.SEED, num_permutations
    )


def _load_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(data.history(spark, data_dir, "test"))
