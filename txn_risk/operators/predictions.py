"""Queries over the prediction log, in which a model may have scored an event more than once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from txn_risk.functions.metrics import decision_label, meets_threshold
from txn_risk.functions.times import truncate_to_day, seconds_between
from txn_risk.functions.validation import is_valid_label
from txn_risk.operators.messages import decode_published
from txn_risk.operators.rows import last_by
from txn_risk.operators.transactions import valid_transactions
from txn_risk.schemas import (
    DECISION,
    LABEL,
    PREDICTION_FIELDS,
    PUBLISHED_PREDICTION_EVENT_FIELDS,
    SCORE,
)

PREDICTION_KEY = ("event_id", "model_name")


def to_prediction_log(messages: DataFrame) -> DataFrame:
    """Convert prediction topic messages to prediction log rows.

    Latency is the time spent scoring the row's micro-batch, or null if the publisher did not measure it.
    `message_age_seconds` also includes the wait before scoring. The source partition identifies the worker.
    """
    events = decode_published(messages, PUBLISHED_PREDICTION_EVENT_FIELDS, "arrived_at")
    return events.select(
        "event_id",
        *PREDICTION_FIELDS,
        LABEL,
        "scored_at",
        "latency_seconds",
        concat(lit("partition-"), "msg_partition").alias("worker"),
        "arrived_at",
        seconds_between("msg_time", "scored_at").alias("message_age_seconds"),
    )


def current_predictions(log: DataFrame) -> DataFrame:
    """Return the score, decision, label and timestamp of the latest prediction per event and model.

    Rows with tied timestamps are identical, so each column can be aggregated independently. This
    lets Spark use a hash aggregate and prune unused columns.
    """
    latest_cols = [
        max_by(name, "scored_at").alias(name) for name in (SCORE, DECISION, LABEL)
    ]
    return log.groupBy(*PREDICTION_KEY).agg(
        *latest_cols, F.max("scored_at").alias("scored_at")
    )


def labelled_predictions(log: DataFrame) -> DataFrame:
    """Return the current predictions that have a valid label. Labels on older predictions are ignored."""
    return current_predictions(log).filter(is_valid_label(LABEL))


def join_payments(
    predictions: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    """Join `columns` from each prediction's valid payment, dropping unmatched predictions."""
    payments = valid_transactions(history, *columns).withColumnRenamed(
        "trans_num", "event_id"
    )
    return predictions.join(payments, "event_id")


def reapply_threshold(predictions: DataFrame, threshold: float) -> DataFrame:
    """Compare each stored decision with the decision at `threshold`."""
    return predictions.select(
        *PREDICTION_KEY,
        SCORE,
        decision_label(col(DECISION)).alias("old_prediction"),
        decision_label(meets_threshold(threshold)).alias("new_prediction"),
        (col(DECISION) != meets_threshold(threshold)).alias("changed"),
    )


def review_queue(
    log: DataFrame, history: DataFrame, alias: str, daily_limit: int
) -> DataFrame:
    """Return each day's top payments by expected loss (score times amount) for a model alias.

    Spark applies the limit in each task before the shuffle, so no task receives all rows of a high-volume day.
    """
    alias_predictions = log.filter(col("model_alias") == alias).select(
        *PREDICTION_KEY, "scored_at", SCORE
    )
    latest = last_by(alias_predictions, ["event_id"], ["scored_at", "model_name"])
    with_exposure = join_payments(latest, history, "merchant", "amt").withColumns(
        {"day": truncate_to_day("scored_at"), "exposure": col(SCORE) * col("amt")}
    )
    rank_window = Window.partitionBy("day").orderBy(desc("exposure"), "event_id")
    return (
        with_exposure.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= daily_limit)
        .select("day", "position", "event_id", "merchant", "amt", SCORE, "exposure")
    )


def pairwise_disagreements(predictions: DataFrame) -> DataFrame:
    """Compare the decisions of each pair of models on the events that both scored.

    An event has one current prediction per model, so the collected list is bounded by the model count.
    Pairs are aggregated map-side, so individual comparisons are never shuffled.
    """
    prediction = struct("model_name", SCORE, DECISION, LABEL)
    events = predictions.groupBy("event_id").agg(
        sort_array(collect_list(prediction)).alias("all")
    )
    remaining = F.slice("all", col("place") + 2, size("all"))
    pairs = events.select("all", posexplode("all").alias("place", "a")).select(
        "a", explode(remaining).alias("b")
    )
    a, b = col("a"), col("b")
    is_labelled_disagreement = (
        (a[DECISION] != b[DECISION]) & (a[LABEL] == b[LABEL]) & a[LABEL].isin(0, 1)
    )
    model_cols = (a["model_name"].alias("model_a"), b["model_name"].alias("model_b"))
    return pairs.groupBy(*model_cols).agg(
        count("*").alias("shared_events"),
        count_if(a[DECISION] & b[DECISION]).alias("both_flag"),
        count_if(a[DECISION] & ~b[DECISION]).alias("only_a_flags"),
        count_if(~a[DECISION] & b[DECISION]).alias("only_b_flags"),
        count_if(is_labelled_disagreement & (a[DECISION] == (a[LABEL] == 1))).alias(
            "a_right"
        ),
        count_if(is_labelled_disagreement & (b[DECISION] == (b[LABEL] == 1))).alias(
            "b_right"
        ),
        avg(F.abs(a[SCORE] - b[SCORE])).alias("mean_score_gap"),
    )
