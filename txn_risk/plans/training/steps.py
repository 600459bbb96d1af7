"""Individual steps of the training pipeline and comparisons of the two learners."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.functions.validation import passes_all_checks, transaction_checks
from txn_risk.jobs import training as jobs
from txn_risk.models.learners import (
    BoostedLearner,
    Learner,
    LogisticLearner,
    TrainingSet,
)
from txn_risk.operators import sampling
from txn_risk.operators.transactions import labelled_transactions
from txn_risk.plans import data
from txn_risk.schemas import LABEL, SCORE
from txn_risk.session import (
    run_concurrently,
    materialize,
    new_workspace,
    create_small_dataframe,
)
from txn_risk.sources.runs import METRICS_SCHEMA


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's class counts and the ratio of legitimate to fraudulent payments."""
    balance = sampling.ClassBalance.of(_load_labels(spark, data_dir, "train"))
    counts = create_small_dataframe(
        spark, [vars(balance)], "frauds bigint, legitimate bigint"
    )
    return counts.withColumn("fraud_weight", col("legitimate") / col("frauds"))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training payment's sample weight for fitting the logistic model."""
    train_df = materialize(_load_labels(spark, data_dir, "train"))
    return train_df.withColumn(
        "weight", sampling.ClassBalance.of(train_df).balanced_weight()
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest class-balanced sample of the test set, in shuffled order."""
    return sampling.balanced_sample(
        _load_labels(spark, data_dir, "test"), "trans_num", data.SEED
    )


def union_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid fraud and legitimate rows, keeping duplicates, and shuffle them deterministically."""
    valid_df = data.history(spark, data_dir).filter(
        passes_all_checks(transaction_checks())
    )
    labels_df = valid_df.select("trans_num", col("is_fraud").alias(LABEL))
    return sampling.shuffled_union(
        labels_df.filter(col(LABEL) == 1), labels_df.filter(col(LABEL) == 0), data.SEED
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return its scores on the training set."""
    return _fit_and_score(spark, data_dir, LogisticLearner())


def boosted_fit(
    spark: SparkSession, data_dir: str, boosting: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Fit the boosted model and return its scores on the training set."""
    return _fit_and_score(spark, data_dir, boosting)


def tune_threshold(
    spark: SparkSession, data_dir: str, boosting: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Return the tuned decision thresholds of the logistic and boosted models."""
    with jobs.screened(data.history(spark, data_dir, "train")) as train_df:
        return _run_for_both_learners(
            spark,
            boosting,
            partial(jobs.tune_threshold, train_df),
            jobs.THRESHOLD_RECORD,
        )


def train_evaluate(
    spark: SparkSession, data_dir: str, boosting: BoostedLearner = BoostedLearner()
) -> DataFrame:
    """Return test set metrics for the logistic and boosted models at their tuned thresholds."""
    with jobs.screened(data.history(spark, data_dir, "train")) as train_df:
        release_job = partial(
            jobs.tune_and_release, train_df, data.history(spark, data_dir, "test")
        )
        return _run_for_both_learners(
            spark, boosting, release_job, f"learner string, {METRICS_SCHEMA}"
        )


def _load_labels(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    return labelled_transactions(data.history(spark, data_dir, dataset), LABEL)


def _fit_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    training_set = TrainingSet.from_history(data.history(spark, data_dir, "train"))
    return training_set.rows.select(
        "trans_num", LABEL, learner.fit(training_set).model.score().alias(SCORE)
    )


def _run_for_both_learners(
    spark: SparkSession, boosting: BoostedLearner, job, schema: str
) -> DataFrame:
    actions = [
        partial(job, learner, new_workspace(spark, learner.name))
        for learner in (LogisticLearner(), boosting)
    ]
    records = [
        {"learner": result.model.name, **result.figures}
        for result in run_concurrently(spark, *actions)
    ]
    return create_small_dataframe(spark, records, schema)
