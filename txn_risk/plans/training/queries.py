"""Training sets, training runs and model experiments."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, inline, lit

from txn_risk.functions.metrics import outcome_counts, meets_threshold
from txn_risk.jobs import training as jobs
from txn_risk.jobs.features import write_split
from txn_risk.jobs.releases import train_and_register
from txn_risk.jobs.scoring import answer_requests
from txn_risk.models.learners import (
    BoostedLearner,
    Learner,
    LogisticLearner,
    TrainingSet,
)
from txn_risk.models.stored import CANDIDATE
from txn_risk.operators import sampling
from txn_risk.operators.messages import accepted
from txn_risk.operators.scoring import validate_requests
from txn_risk.operators.transactions import examples, labelled_transactions
from txn_risk.plans import data
from txn_risk.schemas import DECISION, LABEL, PREDICTION_FIELDS, SCORE
from txn_risk.session import new_workspace, create_small_dataframe
from txn_risk.sources.history import read_history
from txn_risk.sources.inputs import get_input_path, read_input
from txn_risk.sources.registry import Registry
from txn_risk.sources.runs import RunTable

_AUC_SCHEMA = "roc_auc double, average_precision double"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's class distribution and the weights each learner uses to offset the imbalance."""
    balance = sampling.ClassBalance.of(
        labelled_transactions(data.history(spark, data_dir, "train"), LABEL)
    )
    return create_small_dataframe(
        spark, [{LABEL: 0}, {LABEL: 1}], f"{LABEL} int"
    ).select(
        col(LABEL).alias("label"),
        balance.class_rows().alias("class_rows"),
        (balance.class_rows() / balance.rows).alias("share"),
        balance.balanced_weight().alias("balanced_weight"),
        balance.boosting_weight().alias("boosting_weight"),
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training payment's chronological position and its 80/20 split assignment."""
    split_df = write_split(
        data.history(spark, data_dir, "train"), new_workspace(spark, "split")
    )
    return split_df.select("trans_num", "transaction_time", "position", "split")


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample the training set's majority class to match the minority class, and shuffle the result."""
    train_df = labelled_transactions(data.history(spark, data_dir, "train"), LABEL)
    sample_df = sampling.balanced_sample(train_df, "trans_num", data.SEED)
    return sample_df.select("position", "trans_num", col(LABEL).alias("is_fraud"))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return the coefficient and odds ratio per feature slot; slot -1 is the intercept."""
    fit_result = LogisticLearner().fit(
        TrainingSet.from_history(data.history(spark, data_dir, "train"))
    )
    RunTable(spark, new_workspace(spark, "runs")).record(
        [(fit_result.model.name, fit_result.parameters, {})]
    )
    intercept = {
        "slot": -1,
        "feature": "intercept",
        "weight": fit_result.model.intercept,
    }
    terms = [
        {"slot": slot, **term._asdict()}
        for slot, term in enumerate(fit_result.model.terms)
    ]
    terms_df = create_small_dataframe(
        spark,
        [intercept, *terms],
        "slot int, feature string, match_text string, weight double",
    )
    return terms_df.withColumnRenamed("weight", "coefficient").withColumn(
        "odds_ratio", exp("coefficient")
    )


def fraud_caught_by_category(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Fit the logistic model on earlier payments; count true and false positives per category on later ones."""
    fit_result = LogisticLearner().fit(
        TrainingSet.from_history(data.history(spark, data_dir, "train"))
    )
    scored_df = examples(data.history(spark, data_dir, "test")).withColumn(
        SCORE, fit_result.model.score()
    )
    return (
        scored_df.withColumn(DECISION, meets_threshold(threshold))
        .groupBy("category")
        .agg(
            count("*").alias("transactions"),
            F.sum(LABEL).alias("frauds"),
            *outcome_counts(),
        )
    )


def tune_threshold_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's scores and best threshold on the latest 20% of the training set.

    Use the `tune` command to run this job with custom paths.
    """
    return _run_threshold_tuning(spark, data_dir, LogisticLearner())


def tune_threshold_boosted(
    spark: SparkSession, data_dir: str, learner: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Return the boosted model's scores and best threshold on the latest 20% of the training set.

    Use the `tune --learner boosted` command to run this job with custom paths.
    """
    return _run_threshold_tuning(spark, data_dir, learner)


def train_evaluate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the logistic model; return its test set predictions and metrics.

    Use the `train` command to run this job with custom paths.
    """
    return _train_and_evaluate(spark, data_dir, LogisticLearner())


def train_evaluate_boosted(
    spark: SparkSession, data_dir: str, learner: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Train and save the boosted model; return its test set predictions and metrics.

    Use the `train --learner boosted` command to run this job with custom paths.
    """
    return _train_and_evaluate(spark, data_dir, learner)


def tune_refit_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and save a model, then reload it and score the requests.

    `score_before_save` shows that the save/load round trip preserves scores. The `release` and
    `score-requests` commands run the two stages separately, for either learner.
    """
    workspace = new_workspace(spark, "release")
    release_result = jobs.tune_and_release(
        *_load_train_test(spark, data_dir),
        LogisticLearner(),
        workspace,
        "linear_release",
    )
    loaded_model = Registry.open(spark, f"{workspace}/model").load(CANDIDATE)
    requests = read_input(spark, data_dir, "scoring_requests")
    responses = accepted(
        answer_requests(requests, loaded_model, f"{workspace}/service")
    )
    pre_save_scores = validate_requests(requests).select(
        "request_id", release_result.model.score().alias("score_before_save")
    )
    return responses.select("request_id", *PREDICTION_FIELDS).join(
        pre_save_scores, "request_id"
    )


def register_boosted_model(
    spark: SparkSession, data_dir: str, learner: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Train the boosted model and register it as the candidate; return its stored tree nodes.

    Use the `register` command to run this job with custom paths.
    """
    path = new_workspace(spark, "registry")
    train_df = data.history(spark, data_dir, "train")
    train_and_register(train_df, learner, data.registry(spark, data_dir), path)
    candidate_df = Registry.open(spark, path).rows.filter(
        col("model_alias") == CANDIDATE
    )
    return candidate_df.select(inline("nodes"), "intercept", "model_version")


def boosted_parameter_search(
    spark: SparkSession, data_dir: str, trees: int = 50
) -> DataFrame:
    """Grid search max depth and learning rate for small boosted models; return the validation metrics."""
    grid = [
        BoostedLearner(trees=trees, max_depth=depth, learning_rate=rate)
        for depth, rate in product((3, 6), (0.1, 0.3))
    ]
    trials = jobs.compare_learners(
        data.history(spark, data_dir, "train"), grid, new_workspace(spark, "search")
    )
    counts_schema = "fit_rows bigint, validation_rows bigint"
    return create_small_dataframe(
        spark,
        trials,
        f"max_depth int, learning_rate double, {counts_schema}, {_AUC_SCHEMA}, is_best boolean",
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model on each month after training it on all preceding months."""
    folds = jobs.run_walk_forward_validation(
        data.history(spark, data_dir), LogisticLearner()
    )
    counts_schema = "train_rows bigint, test_rows bigint, test_frauds bigint"
    return create_small_dataframe(
        spark, folds, f"month_start date, {counts_schema}, {_AUC_SCHEMA}"
    )


def retrain_with_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's test set metrics using the original labels and labels from later reports."""
    reports = read_input(spark, data_dir, "label_reports")
    workspace = new_workspace(spark, "retraining")
    variants = jobs.retrain_on_reports(
        *_load_train_test(spark, data_dir), reports, LogisticLearner(), workspace
    )
    counts_schema = (
        "train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint"
    )
    return create_small_dataframe(
        spark, variants, f"variant string, {counts_schema}, {_AUC_SCHEMA}"
    )


def _load_train_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    path = get_input_path(data_dir, "card_transactions")
    return [read_history(spark, path, dataset) for dataset in ("train", "test")]


def _run_threshold_tuning(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    train_df = read_history(
        spark, get_input_path(data_dir, "card_transactions"), "train"
    )
    tuning_result = jobs.tune_threshold(
        train_df, learner, new_workspace(spark, "tuning")
    )
    return _with_metric_columns(
        tuning_result.scored,
        tuning_result.figures,
        "threshold",
        "precision",
        "recall",
        "f1",
    )


def _train_and_evaluate(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    run = jobs.train_and_evaluate(
        *_load_train_test(spark, data_dir), learner, new_workspace(spark, "training")
    )
    predictions = run.scored.select(
        "trans_num", LABEL, SCORE, "decision_threshold", DECISION
    )
    return _with_metric_columns(
        predictions, run.figures, "f1", "roc_auc", "average_precision"
    )


def _with_metric_columns(df: DataFrame, metrics: dict, *metric_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit(metrics[name]).cast("double") for name in metric_names}
    )
