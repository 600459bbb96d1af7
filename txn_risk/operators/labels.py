"""Delayed labels that arrive days or weeks after a payment, as chargebacks and investigations close."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from txn_risk.functions.metrics import (
    OUTCOMES,
    outcome,
    outcome_counts,
    classification_metrics,
)
from txn_risk.functions.validation import is_valid_label
from txn_risk.operators.joins import salted_join
from txn_risk.operators.predictions import PREDICTION_KEY
from txn_risk.operators.rows import deduplicate_by_key
from txn_risk.schemas import DECISION, LABEL, SCORE
from txn_risk.session import materialize

# When an event has multiple reports, the one that sorts last by these columns takes precedence.
REPORT_ORDER = ("reported_at", "report_id")


def filter_decided_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a non-null `event_id` and a fraud or legitimate verdict."""
    return reports.filter(is_valid_label("verdict") & col("event_id").isNotNull())


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest decided report for each event as a `report` struct."""
    latest = F.max(struct(*REPORT_ORDER, "verdict"))
    return (
        filter_decided_reports(reports).groupBy("event_id").agg(latest.alias("report"))
    )


def with_corrected_label(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Replace each payment's label with the verdict of its latest decided report, if any."""
    verdicts = get_latest_reports(reports).select(
        col("event_id").alias("trans_num"), "report.verdict"
    )
    joined = payments.join(verdicts, "trans_num", "left")
    return joined.withColumn(LABEL, coalesce("verdict", LABEL)).drop("verdict")


def with_logged_labels(predictions: DataFrame) -> DataFrame:
    """Compute outcomes for current predictions from their logged labels, before applying any reports."""
    labelled = predictions.select(
        *PREDICTION_KEY,
        SCORE,
        DECISION,
        when(is_valid_label(LABEL), col(LABEL)).alias("final_label"),
        when(is_valid_label(LABEL), "log").otherwise("none").alias("label_source"),
        lit(None).cast("timestamp_ntz").alias("reported_at"),
        lit(None).cast("bigint").alias("report_id"),
    )
    return labelled.withColumn("outcome", outcome("final_label"))


def apply_label_reports(labelled: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply only reports newer than each row's current report, so batches can be loaded in any order."""
    report = col("report")
    is_newer = struct(*[report[name].alias(name) for name in REPORT_ORDER]) > struct(
        *REPORT_ORDER
    )
    new_values = {
        "final_label": report["verdict"],
        "label_source": lit("report"),
        **{name: report[name] for name in REPORT_ORDER},
    }
    updates = {
        name: when(is_newer, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    updated = labelled.join(
        get_latest_reports(reports), "event_id", "left"
    ).withColumns(updates)
    return updated.withColumn("outcome", outcome("final_label")).select(
        *labelled.columns
    )


def unmatched_reports(reports: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return deduplicated reports for events that no model has scored."""
    unique_reports = materialize(deduplicate_by_key(reports, "report_id"))
    return salted_join(
        unique_reports,
        predictions.select("event_id"),
        ["event_id"],
        ["report_id"],
        "left_anti",
    )


def quality_by_horizon(
    predictions: DataFrame, reports: DataFrame, horizon_days: Sequence[int]
) -> DataFrame:
    """Compute metrics per model and horizon, using only labels reported within that many days of scoring."""
    predictions = materialize(
        predictions.select(*PREDICTION_KEY, DECISION, "scored_at")
    )
    verdicts = deduplicate_by_key(
        filter_decided_reports(reports).select("event_id", *REPORT_ORDER, "verdict"),
        "report_id",
    )

    def get_label_at_horizon(days: int):
        in_horizon = col("reported_at") <= col("scored_at") + timedelta(days=days)
        latest = F.max(when(in_horizon, struct(*REPORT_ORDER, "verdict")))
        return struct(
            lit(days).alias("horizon_days"), latest["verdict"].alias("verdict")
        )

    counts = (
        salted_join(verdicts, predictions, ["event_id"], ["report_id"])
        .groupBy(*PREDICTION_KEY, DECISION)
        .agg(array(*map(get_label_at_horizon, horizon_days)).alias("labels"))
        .select("model_name", DECISION, inline("labels"))
        .groupBy("model_name", "horizon_days")
        .agg(*outcome_counts("verdict"))
    )
    totals = (
        predictions.groupBy("model_name")
        .agg(count("*").alias("predictions"))
        .withColumn("horizon_days", explode(lit(list(horizon_days))))
    )
    unlabelled = col("predictions") - sum(map(col, OUTCOMES))
    return (
        totals.join(counts, ["model_name", "horizon_days"], "left")
        .fillna(0)
        .select("model_name", "horizon_days", unlabelled.alias("unlabelled"), *OUTCOMES)
        .withColumns(classification_metrics())
    )
