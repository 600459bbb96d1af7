"""Class-weighted logistic regression and gradient boosting learners. Both produce a `FraudModel`."""

import logging
import math
import threading
from collections.abc import Callable
from contextlib import closing
from dataclasses import asdict, dataclass, field
from functools import partial
from statistics import fmean
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from txn_risk.models.binning import ROWS_PER_BLOCK, Bins
from txn_risk.models.boosting import Booster, with_tree_score
from txn_risk.models.preprocessing import (
    Preprocessor,
    Slot,
    scaling_statistics,
    text_slots,
)
from txn_risk.models.stored import FraudModel, LinearTerm
from txn_risk.operators.sampling import ClassBalance
from txn_risk.operators.transactions import examples
from txn_risk.schemas import LABEL, TEXT_FEATURES
from txn_risk.session import run_concurrently, materialize

log = logging.getLogger(__name__)

MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Training examples with their precomputed class counts and feature vector layout."""

    rows: DataFrame
    balance: ClassBalance
    preprocessor: Preprocessor
    _bins: dict[int, Bins] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def from_history(cls, history_df: DataFrame) -> "TrainingSet":
        """Build a training set from the valid, labelled transactions in `history_df`."""
        return cls.of(materialize(examples(history_df)))

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        """Build a training set from `df`, which should be cheap to rescan. Raises if a class is missing."""
        stats_df = df.agg(ClassBalance.sizes(), scaling_statistics())
        (class_counts, scaling), categorical = run_concurrently(
            df.sparkSession, stats_df.first, lambda: text_slots(df)
        )
        return cls(
            df,
            ClassBalance(*class_counts),
            Preprocessor((*(Slot(*row) for row in scaling), *categorical)),
        )

    def bins(self, max_bins: int) -> Bins:
        """Return the feature bins. Computing them requires a full scan, so the result is cached across fits."""
        with self._binning:
            if max_bins not in self._bins:
                self._bins[max_bins] = Bins.fit(self.rows, self.preprocessor, max_bins)
            return self._bins[max_bins]

    def task_count(self, min_rows: int) -> int:
        """Return the task count, kept low for small datasets as task overhead adds up over hundreds of passes."""
        max_tasks = self.balance.rows / min_rows
        return math.ceil(
            max(
                min(max_tasks, 2 * math.sqrt(max_tasks)),
                self.balance.rows / MAX_ROWS_PER_TASK,
            )
        )

    def instances(self, df: DataFrame, vector_col: str, weight: Column) -> DataFrame:
        """Convert training rows to MLlib's `features`, `label` and `weight` columns."""
        return self.preprocessor.with_vector(df, vector_col).select(
            col(vector_col).alias("features"),
            col(LABEL).alias("label"),
            weight.alias("weight"),
        )


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the hyperparameters and solver diagnostics for its run record."""

    model: FraudModel
    parameters: dict
    with_fitted_score: Callable[[DataFrame], DataFrame] | None = None
    """Adds `fitted_score` using the learner's native model, for validating the conversion to the stored format."""


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression with balanced class weights and an L2 penalty.

    It minimises `inverse_penalty` times the weighted sum of log losses, plus half the sum of the
    squared coefficients. The intercept is not penalised.
    """

    name: ClassVar[str] = "logistic"
    default_threshold: ClassVar[float] = 0.7879241667687406

    inverse_penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-12

    def fit(self, training_set: TrainingSet) -> FitResult:
        """Fit the model and report the iteration count and whether the solver converged."""
        train_df = training_set.rows.coalesce(training_set.task_count(min_rows=150_000))
        # MLlib divides the loss by the sum of the weights, which equals the row count.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.inverse_penalty * training_set.balance.rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(
            training_set.instances(
                train_df, "linear_input", training_set.balance.balanced_weight()
            )
        )
        iterations = lr_model.summary.totalIterations
        converged = iterations < self.max_iterations
        level = logging.INFO if converged else logging.WARNING
        log.log(
            level, "logistic fit: %d iterations, converged: %s", iterations, converged
        )

        preprocessor = training_set.preprocessor
        intercept, weights = _center_one_hot_weights(
            lr_model.intercept, lr_model.coefficients.toArray().tolist(), preprocessor
        )
        terms = tuple(
            LinearTerm(*slot, weight)
            for slot, weight in zip(preprocessor.slots, weights)
        )
        fit_metadata = {
            "class_weight": "balanced",
            "iterations": iterations,
            "converged": converged,
        }
        return FitResult(
            FraudModel(self.name, self.default_threshold, intercept, terms),
            {"learner": self.name, **asdict(self), **fit_metadata},
        )


@dataclass(frozen=True)
class BoostedLearner:
    """Gradient-boosted trees for log loss, with fraud rows upweighted to balance the classes."""

    name: ClassVar[str] = "boosted"
    default_threshold: ClassVar[float] = 0.9637078

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    bins: int = 256
    seed: int = 42
    trees_per_checkpoint: int = 4
    """Each task includes the lineage since the last checkpoint. Increase this if checkpoint writes cost more."""

    def fit(self, training_set: TrainingSet) -> FitResult:
        """Fit the trees and convert them to the stored format."""
        self._check_settings()
        bins = training_set.bins(self.bins)
        fraud_weight = training_set.balance.legitimate / training_set.balance.frauds
        trees = []
        with closing(
            Booster(
                training_set.rows,
                bins,
                fraud_weight,
                self.seed,
                self._task_count(training_set),
            )
        ) as booster:
            while len(trees) < self.trees:
                # Match MLlib's GBTClassifier step sizes in log odds: a full Newton step first, then apply shrinkage.
                step = 8 * self.learning_rate if trees else 4.0
                trees.append(
                    booster.add_tree(
                        self.max_depth, step, self.row_sampling, self.column_sampling
                    )
                )
                if (
                    self.trees_per_checkpoint > 0
                    and len(trees) % self.trees_per_checkpoint == 0
                ):
                    booster.checkpoint()

        nodes = tuple(
            node
            for tree_id, tree in enumerate(trees)
            for node in tree.stored_nodes(tree_id, bins)
        )
        return FitResult(
            FraudModel(self.name, self.default_threshold, nodes=nodes),
            {"learner": self.name, **asdict(self), "fraud_weight": fraud_weight},
            partial(with_tree_score, bins=bins, trees=trees, name="fitted_score"),
        )

    def _check_settings(self) -> None:
        for name in ("learning_rate", "row_sampling", "column_sampling"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must be above 0 and at most 1, not {getattr(self, name)}"
                )
        for name, minimum in (("trees", 1), ("max_depth", 0), ("bins", 2)):
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} must be at least {minimum}, not {getattr(self, name)}"
                )

    @staticmethod
    def _task_count(training_set: TrainingSet) -> int:
        """Limit tasks to the fewest waves the task size limit allows, since each pass waits for its last task."""
        cores = training_set.rows.sparkSession.sparkContext.defaultParallelism
        waves = math.ceil(training_set.balance.rows / (cores * MAX_ROWS_PER_TASK))
        return min(training_set.task_count(min_rows=ROWS_PER_BLOCK), cores * waves)


Learner = LogisticLearner | BoostedLearner
LEARNERS = {learner.name: learner for learner in (LogisticLearner, BoostedLearner)}


def _center_one_hot_weights(
    intercept: float, weights: list[float], preprocessor: Preprocessor
):
    """Centre the weights of each one-hot block and add their mean to the intercept.

    This preserves training scores and can only lower the penalty, so the optimal weights are centred. The
    solver converges to them slowly on large datasets, where the penalty is tiny relative to the loss.
    """
    for feature in TEXT_FEATURES:
        slot_indices = preprocessor.block(feature)
        mean = fmean(weights[index] for index in slot_indices)
        intercept += mean
        weights = [
            weight - mean if index in slot_indices else weight
            for index, weight in enumerate(weights)
        ]
    return intercept, weights
