"""Streaming scorer that retrains as labels accumulate and promotes models that outperform the incumbent."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from txn_risk.functions.times import floor_time, time_literal
from txn_risk.functions.validation import is_valid_label
from txn_risk.models.learners import Learner, LogisticLearner, TrainingSet
from txn_risk.models.stored import FraudModel
from txn_risk.operators.evaluation import (
    best_thresholds,
    class_counts,
    class_counts_by_score,
)
from txn_risk.operators.labels import (
    REPORT_ORDER,
    filter_decided_reports,
    with_corrected_label,
)
from txn_risk.operators.messages import reject_records
from txn_risk.operators.model_analysis import compute_model_metrics
from txn_risk.operators.rows import first_by
from txn_risk.operators.scoring import with_prediction
from txn_risk.operators.transactions import valid_transactions
from txn_risk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    FEATURES,
    LABEL,
    MODEL_REGISTRY_SCHEMA,
    SCORE,
)
from txn_risk.session import materialize, create_small_dataframe
from txn_risk.sources.registry import Registry
from txn_risk.sources.tables import AppendTable, VersionedTable
from txn_risk.streaming.dedup import apply_verdicts
from txn_risk.streaming.runner import StreamOptions, run_stream, make_transform_sink
from txn_risk.streaming.transactions import classify_messages, kept

TRIAL_SCHEMA = (
    "held_at timestamp_ntz, train_rows bigint, holdout_rows bigint, holdout_frauds bigint, "
    "incumbent_version bigint, incumbent_average_precision double, average_precision double, "
    f"promoted boolean, {MODEL_REGISTRY_SCHEMA}"
)

_REPORT_COLUMNS = ("event_id", *REPORT_ORDER, "verdict", "arrived_at")


@dataclass(frozen=True)
class RetrainingPolicy:
    """The challenger's learner, the minimum number of new frauds to evaluate it, and the retraining interval."""

    learner: Learner = LogisticLearner()
    min_new_frauds: int = 5
    period: timedelta = timedelta(days=7)


class RetrainingScorer:
    """Scores the transaction stream and runs a challenger trial at the start of each arrival-time period.

    A trial uses only data that arrived before that cutoff, so micro-batch sizes do not affect it. Labelled
    events since the last challenger form the holdout set. A new challenger is fitted on the history and all
    older events, with labels corrected by the reports, and its threshold is tuned on the holdout set. It is
    promoted if its average precision on that set, which neither model was trained on, exceeds the incumbent's.

    `output/trials` records every trial with its challenger, so a restart resumes with the right model.
    In `output/registry` the alias points to the latest promoted model. The other outputs are `predictions`,
    `reports` and `rejects`.
    """

    def __init__(
        self,
        history: DataFrame,
        registry: Registry,
        alias: str,
        output: str,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ):
        self.spark = history.sparkSession
        self.history = valid_transactions(history, *FEATURES, LABEL)
        self.first_registry = registry
        self.first_model = registry.load(alias)
        self.policy = policy
        self.registry_path = f"{output}/registry"
        self.predictions, self.reports, self.rejects, self.trials = (
            AppendTable(self.spark, f"{output}/{name}")
            for name in ("predictions", "reports", "rejects", "trials")
        )

    def run(
        self, messages_df: DataFrame, reports_df: DataFrame, options: StreamOptions
    ) -> None:
        """Consume a stream of transaction messages and a stream of label reports."""
        reports_df = filter_decided_reports(reports_df).select(
            *_REPORT_COLUMNS, lit("report").alias("disposition")
        )
        combined_df = classify_messages(messages_df, options.checkpoint).unionByName(
            reports_df, allowMissingColumns=True
        )
        rejects_sink = make_transform_sink(reject_records, self.rejects.append)
        self._update_registry()
        run_stream(
            combined_df, options, self._handle, rejects_sink, prepare=apply_verdicts
        )

    def model_at(self, as_of: datetime) -> FraudModel:
        """Return the latest model promoted at or before `as_of`, falling back to the initial model."""
        promoted_df = self.trials.read(TRIAL_SCHEMA).filter(
            col("promoted") & (col("held_at") <= time_literal(as_of))
        )
        latest_record = promoted_df.orderBy(desc("model_version")).first()
        return (
            FraudModel.from_record(latest_record) if latest_record else self.first_model
        )

    def _handle(self, batch_df: DataFrame, load_id: str) -> None:
        self.reports.append(
            batch_df.filter(col("disposition") == "report").select(*_REPORT_COLUMNS),
            load_id,
        )
        events_df = kept(batch_df).select(
            "event_id", *FEATURES, LABEL, *ARRIVAL_ORDER_COLUMNS
        )
        period_col = floor_time("arrived_at", self.policy.period)
        period_starts = sorted(
            row[0] for row in events_df.select(period_col).distinct().collect()
        )
        for start in period_starts:
            trial_id = f"{start:%Y%m%dT%H%M%S}"
            if not self.trials.has(trial_id):
                self.trials.append(
                    create_small_dataframe(
                        self.spark, [self._hold_trial(start)], TRIAL_SCHEMA
                    ),
                    trial_id,
                )
                self._update_registry()
            self._score(
                events_df.filter(period_col == time_literal(start)),
                self.model_at(start),
                f"{load_id}-{trial_id}",
            )
        if not period_starts:
            self._score(events_df, self.first_model, load_id)

    def _score(self, events_df: DataFrame, model: FraudModel, load_id: str) -> None:
        scored_df = with_prediction(events_df, model).withColumn(
            "model_version", lit(model.version).cast("bigint")
        )
        self.predictions.append(scored_df, load_id)

    def _update_registry(self) -> None:
        """Publish the registry with all promoted models, unless it is already up to date."""
        promoted_df = (
            self.trials.read(TRIAL_SCHEMA)
            .filter("promoted")
            .select(*self.first_registry.rows.columns)
        )
        latest_version = (
            Registry(promoted_df).last_version() or self.first_model.version
        )
        saved_versions = VersionedTable(self.spark, self.registry_path).versions()
        if (
            not saved_versions
            or Registry.open(self.spark, self.registry_path).last_version()
            < latest_version
        ):
            merged_registry = Registry(
                self.first_registry.rows.unionByName(promoted_df)
            )
            merged_registry.with_alias(self.first_model.alias, latest_version).save(
                self.registry_path
            )

    @cached_property
    def _booked(self) -> DataFrame:
        """The validated, deduplicated history, materialized once because it is the same in every trial."""
        return materialize(self.history.dropDuplicates(["trans_num"]))

    def _known_examples(self, cutoff: datetime) -> DataFrame:
        """Return deduplicated transactions labelled before `cutoff`. Historical rows have a null `arrived_at`."""
        before_cutoff = col("arrived_at") < time_literal(cutoff)
        streamed_df = (
            self.predictions.read()
            .filter(before_cutoff)
            .withColumnRenamed("event_id", "trans_num")
        )
        deduplicated_df = first_by(
            streamed_df.select(*self.history.columns, *ARRIVAL_ORDER_COLUMNS),
            ["trans_num"],
            ARRIVAL_ORDER_COLUMNS,
        )
        new_df = deduplicated_df.join(
            self._booked.select("trans_num"), "trans_num", "left_anti"
        )
        transactions_df = self._booked.unionByName(new_df, allowMissingColumns=True)
        return with_corrected_label(
            transactions_df, self.reports.read().filter(before_cutoff)
        ).filter(is_valid_label(LABEL))

    def _hold_trial(self, cutoff: datetime) -> dict:
        """Run a trial and return its record. No challenger is fitted if there is too little labelled data."""
        record = {"held_at": cutoff, "promoted": False}
        if not self.predictions.folder.names("load="):
            return record
        challengers_df = self.trials.read(TRIAL_SCHEMA).filter(
            col("model_version").isNotNull()
        )
        last_cutoff, last_version = challengers_df.agg(
            F.max("held_at"), F.max("model_version")
        ).first()
        is_holdout = col("arrived_at").isNotNull()
        if last_cutoff:
            is_holdout &= col("arrived_at") >= time_literal(last_cutoff)

        labelled_df = materialize(
            self._known_examples(cutoff).select(
                "trans_num", *FEATURES, LABEL, "arrived_at"
            )
        )
        counts_by_split = {
            in_holdout: counts
            for in_holdout, *counts in labelled_df.groupBy(is_holdout)
            .agg(*class_counts())
            .collect()
        }
        fraud_count, legitimate_count = counts_by_split.get(True, (0, 0))
        record |= {
            "holdout_rows": fraud_count + legitimate_count,
            "holdout_frauds": fraud_count,
        }
        if fraud_count < self.policy.min_new_frauds or not all(
            [fraud_count, legitimate_count, *counts_by_split.get(False, [0])]
        ):
            return record

        holdout_df = labelled_df.filter(is_holdout)
        training_set = TrainingSet.of(labelled_df.filter(~is_holdout))
        incumbent = self.model_at(cutoff)
        version = max(last_version or 0, self.first_registry.last_version()) + 1
        challenger = replace(
            self._challenger(training_set, holdout_df),
            version=version,
            registered_at=cutoff,
        )
        challenger_ap, incumbent_ap = (
            metrics["average_precision"]
            for metrics in compute_model_metrics(holdout_df, [challenger, incumbent])
        )
        return record | {
            "train_rows": training_set.balance.rows,
            "incumbent_version": incumbent.version,
            "incumbent_average_precision": incumbent_ap,
            "average_precision": challenger_ap,
            "promoted": challenger_ap > incumbent_ap,
            **challenger.to_record(),
        }

    def _challenger(
        self, training_set: TrainingSet, holdout_df: DataFrame
    ) -> FraudModel:
        model = self.policy.learner.fit(training_set).model
        threshold_row = best_thresholds(
            class_counts_by_score(holdout_df.withColumn(SCORE, model.score()), [])
        ).first()
        return replace(
            model,
            name=f"{model.name}_retrained",
            alias=self.first_model.alias,
            threshold=threshold_row.threshold,
        )
