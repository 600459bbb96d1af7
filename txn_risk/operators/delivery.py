"""Delivery audits for the pipeline from the transaction topic to the prediction log."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from txn_risk.functions.metrics import meets_threshold
from txn_risk.functions.times import seconds_between
from txn_risk.functions.validation import failure_reasons
from txn_risk.operators.joins import salted_join
from txn_risk.operators.ordering import preceding_max
from txn_risk.operators.scoring import Scorer
from txn_risk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    FEATURES,
    MESSAGE_POSITION_COLUMNS,
    TEXT_FEATURES,
)
from txn_risk.session import materialize

FEATURE_TOLERANCE = 0.000001


def reconcile(messages: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Reconcile valid messages with the prediction log, returning counts, status and delay per event."""
    sent = messages.groupBy("event_id").agg(
        count("*").alias("messages"), F.min("msg_time").alias("first_sent")
    )
    scored = prediction_log.groupBy("event_id").agg(
        count("*").alias("predictions"),
        count_distinct("model_name").alias("models"),
        F.min("scored_at").alias("first_scored"),
    )
    status = (
        when(col("predictions") == 0, "unscored")
        .when(col("messages") == 0, "orphan")
        .when(col("predictions") > col("models"), "repeated")
        .otherwise("ok")
    )
    joined = sent.join(scored, "event_id", "full").fillna(0)
    return joined.select(
        "event_id",
        "messages",
        "predictions",
        "models",
        status.alias("status"),
        seconds_between("first_sent", "first_scored").alias("delay_seconds"),
    )


def unscored_messages(messages: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Return the messages for events that no model has scored."""
    unscored_ids = reconciled.filter(col("status") == "unscored").select("event_id")
    return salted_join(
        messages, unscored_ids, ["event_id"], MESSAGE_POSITION_COLUMNS, "left_semi"
    )


def lateness_audit(messages: DataFrame, allowance_minutes: Sequence[int]) -> DataFrame:
    """For each watermark delay, count the valid messages that would be late and the duplicates
    that would arrive after the deduplication state for their first occurrence had expired.
    """
    messages = materialize(
        messages.select("event_id", "msg_time", *ARRIVAL_ORDER_COLUMNS)
    )
    duplicated_events = (
        messages.groupBy("event_id")
        .agg(
            F.min(struct(*ARRIVAL_ORDER_COLUMNS, "msg_time")).alias("first"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    duplicates = salted_join(
        messages, duplicated_events, ["event_id"], MESSAGE_POSITION_COLUMNS
    ).filter(struct(*ARRIVAL_ORDER_COLUMNS, "msg_time") != col("first"))
    with_max_time = preceding_max(
        messages.drop("event_id"), ARRIVAL_ORDER_COLUMNS, "msg_time", "clock"
    )
    delays = with_max_time.select(
        (col("clock") - col("msg_time")).alias("lag")
    ).unionByName(
        duplicates.select(
            (col("msg_time") - col("first.msg_time")).alias("since_first")
        ),
        allowMissingColumns=True,
    )

    def build_lateness_counts(minutes: int):
        allowed_lateness = timedelta(minutes=minutes)
        return struct(
            lit(minutes).alias("allowance_minutes"),
            count_if(col("since_first").isNull()).alias("messages"),
            count_if(col("lag") > allowed_lateness).alias("behind"),
            count("since_first").alias("repeats"),
            count_if(col("since_first") > allowed_lateness).alias("distant_repeats"),
        )

    return delays.agg(
        array(*map(build_lateness_counts, allowance_minutes)).alias("all")
    ).select(inline("all"))


def feature_parity(
    batch_features: DataFrame, stream_features: DataFrame, model: Scorer
) -> DataFrame:
    """Compare batch and streaming features, scores and decisions for events present in both inputs."""
    joined = batch_features.select("event_id", struct(*FEATURES).alias("batch")).join(
        stream_features.select("event_id", struct(*FEATURES).alias("stream")),
        "event_id",
    )
    for side in ("batch", "stream"):
        flattened = joined.select("*", f"{side}.*")
        joined = flattened.withColumn(f"{side}_score", model.score()).drop(*FEATURES)

    def feature_matches(name: str):
        batch = col("batch")[name]
        stream = col("stream")[name]
        return (
            batch == stream
            if name in TEXT_FEATURES
            else F.abs(batch - stream) <= FEATURE_TOLERANCE
        )

    decision_differs = meets_threshold(
        model.threshold, "batch_score"
    ) != meets_threshold(model.threshold, "stream_score")
    return joined.select(
        "event_id",
        failure_reasons({name: feature_matches(name) for name in FEATURES}).alias(
            "differing"
        ),
        "batch_score",
        "stream_score",
        decision_differs.alias("decision_differs"),
    )
