"""Jobs for threshold tuning, model training and evaluation, and related experiments.

Every job takes raw payment rows and supports either learner. Under its `output` directory it writes
a subset of `quarantine`, `threshold`, `model`, `predictions`, `report` and `runs`.
"""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.functions.times import truncate_to_month
from txn_risk.functions.validation import is_valid_label
from txn_risk.models.learners import FitResult, Learner, TrainingSet
from txn_risk.models.stored import FraudModel
from txn_risk.operators.evaluation import (
    best_thresholds,
    class_counts,
    class_counts_by_score,
    evaluate,
)
from txn_risk.operators.labels import with_corrected_label
from txn_risk.operators.model_analysis import compute_model_metrics
from txn_risk.operators.sampling import fit_and_validation
from txn_risk.operators.scoring import with_prediction
from txn_risk.operators.transactions import (
    examples,
    screened_examples,
    valid_transactions,
)
from txn_risk.schemas import FEATURES, LABEL, PREDICTION_FIELDS, SCORE
from txn_risk.session import (
    cached,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from txn_risk.sources.registry import Registry
from txn_risk.sources.runs import RunTable, write_report
from txn_risk.sources.tables import VersionedTable

THRESHOLD_RECORD = (
    "learner string, threshold double, precision double, recall double, f1 double"
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its scored evaluation rows, and the resulting metrics."""

    model: FraudModel
    scored: DataFrame
    figures: dict


class ValidatedPayments:
    """Payments validated once and split by time once, for reuse when tuning multiple learners."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._sides = None
        self._splitting = threading.Lock()

    def sides(self) -> tuple[TrainingSet, DataFrame]:
        """Return the training set (earliest 80% of the examples) and the validation set (latest 20%)."""
        with self._splitting:
            if self._sides is None:
                train, validation = fit_and_validation(_filter_valid(self.rows))
                self._sides = TrainingSet.of(train), validation
            return self._sides


@contextmanager
def screened(payments: DataFrame | ValidatedPayments) -> Iterator[ValidatedPayments]:
    """Validate payments once for all jobs in the block. Caching lets each pass read only the columns it needs."""
    if isinstance(payments, ValidatedPayments):
        yield payments
    else:
        with cached(_validate_payments(payments)) as validated:
            # Populate the cache eagerly; concurrent jobs would otherwise each compute it.
            validated.count()
            yield ValidatedPayments(validated)


def tune_threshold(
    train: DataFrame | ValidatedPayments, learner: Learner, output: str
) -> TrainingResult:
    """Fit on the earliest 80% and save the threshold with the best F1 on the latest 20%.

    A time-based split prevents future data from leaking into training, matching production conditions.
    """
    with screened(train) as payments:
        _write_quarantine(payments.rows, output, "train")
        return _tune(payments, learner, output)


def read_threshold(spark: SparkSession, tuning_output: str, learner: Learner) -> float:
    """Read the threshold saved by `tune_threshold`, raising if it was tuned for a different learner."""
    tuned = (
        VersionedTable(spark, f"{tuning_output}/threshold", "json")
        .read(THRESHOLD_RECORD)
        .first()
    )
    if tuned.learner != learner.name:
        raise ValueError(f"the stored threshold is for the {tuned.learner} learner")
    return tuned.threshold


def train_and_evaluate(
    train: DataFrame,
    test: DataFrame,
    learner: Learner,
    output: str,
    threshold: float | None = None,
    name: str | None = None,
) -> TrainingResult:
    """Fit on all training rows, evaluate on the held-out rows, and save the model, report and run."""
    fit, held_out = run_concurrently(
        train.sparkSession,
        lambda: learner.fit(TrainingSet.of(_prepare_examples(train, output, "train"))),
        lambda: _prepare_examples(test, output, "test"),
    )
    if threshold is None:
        threshold = learner.default_threshold
    return _evaluate_and_save(fit, held_out, output, threshold, name)


def tune_and_release(
    train: DataFrame | ValidatedPayments,
    test: DataFrame,
    learner: Learner,
    output: str,
    name: str | None = None,
) -> TrainingResult:
    """Train as in `train_and_evaluate`, with a threshold tuned as in `tune_threshold`. Both fits run concurrently."""
    with screened(train) as payments:
        _write_quarantine(payments.rows, output, "train")
        tuned, fit, held_out = run_concurrently(
            test.sparkSession,
            lambda: _tune(payments, learner, output),
            lambda: learner.fit(TrainingSet.of(_filter_valid(payments.rows))),
            lambda: _prepare_examples(test, output, "test"),
        )
    return _evaluate_and_save(fit, held_out, output, tuned.model.threshold, name)


def compare_learners(
    train: DataFrame, learners: Sequence[Learner], output: str
) -> list[dict]:
    """Fit each learner on the earliest 80% and evaluate it on the latest 20%.

    The first one with the highest average precision is marked `is_best`.
    """
    spark = train.sparkSession
    train_examples, validation = fit_and_validation(
        materialize(examples(train, "transaction_time"))
    )
    training_set = TrainingSet.of(train_examples)
    fits = run_concurrently(
        spark, *[partial(learner.fit, training_set) for learner in learners]
    )
    model_metrics = compute_model_metrics(validation, [fit.model for fit in fits])
    RunTable(spark, f"{output}/runs").record(
        (f"trial-{index}", fit.parameters, metrics)
        for index, (fit, metrics) in enumerate(zip(fits, model_metrics))
    )
    best_index = max(
        range(len(fits)),
        key=lambda index: model_metrics[index]["average_precision"] or 0.0,
    )
    row_counts = {
        "fit_rows": training_set.balance.rows,
        "validation_rows": _get_test_counts(model_metrics[0])["test_rows"],
    }
    return [
        {**fit.parameters, **row_counts, **metrics, "is_best": index == best_index}
        for index, (fit, metrics) in enumerate(zip(fits, model_metrics))
    ]


def run_walk_forward_validation(history: DataFrame, learner: Learner) -> list[dict]:
    """Evaluate each month with a model fitted on all earlier rows, provided they include both classes."""
    all_examples = materialize(
        examples(history, "transaction_date").withColumn(
            "month", truncate_to_month("transaction_date")
        )
    )
    monthly_counts = sorted(
        all_examples.groupBy("month").agg(*class_counts()).collect()
    )

    def evaluate_fold(month) -> dict:
        training_set = TrainingSet.of(all_examples.filter(col("month") < month))
        (metrics,) = compute_model_metrics(
            all_examples.filter(col("month") == month),
            [learner.fit(training_set).model],
        )
        return {
            "month_start": month,
            "train_rows": training_set.balance.rows,
            **_get_test_counts(metrics),
            **metrics,
        }

    test_months = [
        row.month
        for index, row in enumerate(monthly_counts)
        if any(prior.frauds for prior in monthly_counts[:index])
        and any(prior.legitimate for prior in monthly_counts[:index])
    ]
    return run_concurrently(
        history.sparkSession, *[partial(evaluate_fold, month) for month in test_months]
    )


def retrain_on_reports(
    train: DataFrame, test: DataFrame, reports: DataFrame, learner: Learner, output: str
) -> list[dict]:
    """Fit one model on the original labels and one on labels corrected by reports; save the second.

    Both are evaluated against the corrected labels, so the difference measures the effect of the reports.
    """
    spark = train.sparkSession

    def get_corrected_examples(history: DataFrame) -> DataFrame:
        payments = valid_transactions(history, *FEATURES, LABEL)
        return with_corrected_label(payments, reports).filter(is_valid_label(LABEL))

    def fit_variant(variant: str, rows: DataFrame):
        training_set = TrainingSet.of(materialize(rows))
        row_counts = {
            "train_rows": training_set.balance.rows,
            "train_frauds": training_set.balance.frauds,
        }
        return learner.fit(training_set), {"variant": variant, **row_counts}

    variants = run_concurrently(
        spark,
        partial(fit_variant, "original", examples(train)),
        partial(fit_variant, "corrected", get_corrected_examples(train)),
    )
    model_metrics = compute_model_metrics(
        get_corrected_examples(test), [fit.model for fit, _ in variants]
    )
    retrained = replace(variants[-1][0].model, name=f"{learner.name}_corrected")
    runs = [
        (metadata["variant"], fit.parameters | metadata, metrics)
        for (fit, metadata), metrics in zip(variants, model_metrics)
    ]
    run_concurrently(
        spark,
        lambda: Registry.of(spark, retrained).save(f"{output}/model"),
        lambda: RunTable(spark, f"{output}/runs").record(runs),
    )
    return [
        metadata | _get_test_counts(metrics) | metrics
        for (_, metadata), metrics in zip(variants, model_metrics)
    ]


def _prepare_examples(payments: DataFrame, output: str, dataset: str) -> DataFrame:
    """Validate and materialize the payments, quarantine rejected rows, and return the valid examples."""
    validated = _validate_payments(payments)
    _write_quarantine(validated, output, dataset)
    return _filter_valid(validated)


def _validate_payments(payments: DataFrame) -> DataFrame:
    return materialize(screened_examples(payments, "transaction_time"))


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(col("rejected").isNull()).drop("rejected")


def _write_quarantine(validated: DataFrame, output: str, dataset: str) -> None:
    rejected = validated.filter(col("rejected").isNotNull()).select("rejected.*")
    VersionedTable(validated.sparkSession, f"{output}/quarantine/{dataset}").replace(
        rejected
    )


def _tune(payments: ValidatedPayments, learner: Learner, output: str) -> TrainingResult:
    spark = payments.rows.sparkSession
    training_set, validation = payments.sides()
    model = learner.fit(training_set).model
    scored = materialize(
        validation.select("trans_num", LABEL, model.score().alias(SCORE))
    )
    best = best_thresholds(class_counts_by_score(scored, [])).first().asDict()
    record = create_small_dataframe(
        spark, [{"learner": learner.name, **best}], THRESHOLD_RECORD
    )
    VersionedTable(spark, f"{output}/threshold", "json").replace(record)
    return TrainingResult(replace(model, threshold=best["threshold"]), scored, best)


def _evaluate_and_save(
    fit: FitResult, held_out: DataFrame, output: str, threshold: float, name: str | None
) -> TrainingResult:
    spark = held_out.sparkSession
    model = replace(fit.model, name=name or fit.model.name, threshold=threshold)
    predictions = with_prediction(held_out, model).select(
        "trans_num", LABEL, *PREDICTION_FIELDS
    )
    scored = VersionedTable(spark, f"{output}/predictions").replace(predictions)
    metrics = evaluate(scored).first().asDict()
    run = (model.name, {**fit.parameters, "decision_threshold": threshold}, metrics)
    run_concurrently(
        spark,
        lambda: Registry.of(spark, model).save(f"{output}/model"),
        lambda: write_report(spark, f"{output}/report", threshold, metrics),
        lambda: RunTable(spark, f"{output}/runs").record([run]),
    )
    return TrainingResult(model, scored, metrics)


def _get_test_counts(metrics: dict) -> dict:
    fraud_count = metrics["tp"] + metrics["fn"]
    return {
        "test_rows": fraud_count + metrics["tn"] + metrics["fp"],
        "test_frauds": fraud_count,
    }
