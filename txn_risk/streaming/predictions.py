"""Streaming jobs that consume the prediction log and fraud reports."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    window,
)

from txn_risk.functions.metrics import outcome
from txn_risk.functions.times import as_utc
from txn_risk.operators.labels import filter_decided_reports
from txn_risk.operators.monitoring import (
    confusion_cells,
    misclassification_aggregates,
    series_buckets,
    series_counts,
)
from txn_risk.operators.predictions import PREDICTION_KEY, to_prediction_log
from txn_risk.operators.rows import last_by, with_fewer_copies
from txn_risk.schemas import DECISION, LABEL, SCORE
from txn_risk.session import get_shuffle_partitions
from txn_risk.sources.tables import AppendTable, UpsertTable
from txn_risk.sources.topics import Topic
from txn_risk.streaming.runner import (
    StreamOptions,
    make_single_file_sink,
    pin_checkpoint_setting,
    run_stream,
    make_transform_sink,
)
from txn_risk.streaming.watermarks import split_by_lateness

METRICS_ALLOWED_LATENESS = timedelta(minutes=10)
MATCH_ALLOWED_LATENESS = timedelta(days=7)
REPORT_WINDOW = timedelta(days=30)

MIN_MATCH_SALTS = 4

MATCH_ROCKSDB_DEFAULTS = {
    # Tracking the row count adds a lookup to every write and delete, and is only used in progress reports.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each of a partition's six RocksDB instances would otherwise preallocate megabytes of disk, even if nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_LATEST_PREDICTION_COLUMNS = (
    SCORE,
    DECISION,
    "decision_threshold",
    "model_alias",
    LABEL,
    "scored_at",
)


def write_prediction_log(
    prediction_topic: Topic, output_path: str, options: StreamOptions
) -> None:
    """Append a prediction topic to the table at `output_path`, which all monitoring jobs can read."""
    log_df = to_prediction_log(prediction_topic.stream(options.batch_size))
    run_stream(
        log_df,
        options,
        AppendTable(log_df.sparkSession, output_path).append,
        cache=False,
    )


def open_confusion_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the confusion matrix table: one `total` per model, `actual` label and `predicted` label.

    Counts never decrease, so the maximum is the current value.
    """
    key_columns = ("model_name", "actual", "predicted")
    return UpsertTable(
        spark,
        path,
        lambda rows: rows.groupBy(*key_columns).agg(F.max("total").alias("total")),
    )


def track_confusion_counts(
    log_df: DataFrame, output_path: str, options: StreamOptions
) -> None:
    """Upsert the changed counts into the confusion matrix table after every micro-batch."""
    table = open_confusion_table(log_df.sparkSession, output_path)
    run_stream(
        confusion_cells(log_df, "model_name"),
        options,
        make_single_file_sink(table.upsert),
        mode="update",
    )


def open_histogram_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the score and latency histogram table. Each bucket's current row has the highest `values` count."""
    return UpsertTable(
        spark,
        path,
        lambda rows: last_by(rows, ["metric", "series", "bucket_no"], ["values"]),
    )


def track_histograms(
    log_df: DataFrame, output_path: str, options: StreamOptions
) -> None:
    """Update the histogram table incrementally. Counts are held in streaming state, so no row is read twice."""
    table = open_histogram_table(log_df.sparkSession, output_path)
    run_stream(
        series_counts(log_df),
        options,
        make_transform_sink(series_buckets, make_single_file_sink(table.upsert)),
        mode="update",
    )


def open_hourly_metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of metrics per model and hour. Counts never decrease, so the highest mark the current row."""
    return UpsertTable(
        spark,
        path,
        lambda rows: last_by(
            rows, ["model_name", "hour_start"], ["predictions", "late_rows"]
        ),
    )


def track_hourly_metrics(
    log_df: DataFrame, output_path: str, options: StreamOptions
) -> list:
    """Update the hourly metrics table. A window's state is evicted once no more rows can arrive on time.

    Late rows are excluded from the metrics and counted as `late_rows` of the hour in which they arrived.
    """
    on_time_df, late_df = split_by_lateness(
        log_df, "scored_at", METRICS_ALLOWED_LATENESS
    )
    combined_df = on_time_df.unionByName(
        late_df.select("model_name", "event_time"), allowMissingColumns=True
    )
    hourly_df = combined_df.groupBy("model_name", window("event_time", "1 hour")).agg(
        count("scored_at").alias("predictions"),
        count_if(DECISION).alias("flagged"),
        *misclassification_aggregates(),
        avg(SCORE).alias("average_score"),
        F.max("latency_seconds").alias("max_latency"),
        count_if(col("scored_at").isNull()).alias("late_rows"),
    )

    def with_hour_start(batch_df: DataFrame) -> DataFrame:
        window_start_df = batch_df.withColumn("window", as_utc("window.start"))
        return window_start_df.withColumnRenamed("window", "hour_start")

    table = open_hourly_metrics_table(log_df.sparkSession, output_path)
    return run_stream(
        hourly_df,
        options,
        make_transform_sink(with_hour_start, make_single_file_sink(table.upsert)),
        mode="update",
    )


def open_current_predictions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of the latest prediction, first scoring time and delivery count per event and model."""
    return UpsertTable(spark, path, _aggregate_deliveries)


def upsert_predictions(
    log_df: DataFrame, output_path: str, options: StreamOptions
) -> None:
    """Upsert into the current predictions table. Lateness is unbounded, so the table itself holds the state."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        delivery_columns = {"first_scored_at": col("scored_at"), "deliveries": lit(1)}
        return _aggregate_deliveries(batch_df.withColumns(delivery_columns))

    table = open_current_predictions_table(log_df.sparkSession, output_path)
    run_stream(
        log_df.select(*PREDICTION_KEY, *_LATEST_PREDICTION_COLUMNS),
        options,
        make_transform_sink(aggregate_batch, table.upsert),
        cache=False,
    )


def match_reports(
    log_df: DataFrame,
    reports_df: DataFrame,
    output_path: str,
    options: StreamOptions,
    salts: int | None = None,
) -> list:
    """Join each prediction to its event's decided reports from the next 30 days, appending to `output_path/matches`.

    Either side may arrive first. Rows that arrive over a week late go to `output_path/late`, which
    allows state to be evicted on both sides of the join.

    The join key is salted: an event's predictions are spread over `salts` tasks, and each report is replicated
    once per salt. The default, the square root of the shuffle partition count (at least `MIN_MATCH_SALTS`),
    balances skew against replication. The first run's salt count is pinned in the checkpoint.
    """
    spark = log_df.sparkSession
    salts = salts or max(MIN_MATCH_SALTS, math.isqrt(get_shuffle_partitions(spark)))
    salts = pin_checkpoint_setting(spark, options.checkpoint, "salts", salts)
    prediction_columns = (*PREDICTION_KEY, "scored_at", DECISION)
    report_columns = ("event_id", "report_id", "verdict", "reported_at")
    on_time_predictions_df, late_predictions_df = split_by_lateness(
        log_df.select(*prediction_columns, "arrived_at"),
        "scored_at",
        MATCH_ALLOWED_LATENESS,
        with_fewer_copies,
    )
    on_time_reports_df, late_reports_df = split_by_lateness(
        filter_decided_reports(reports_df).select(*report_columns, "arrived_at"),
        "reported_at",
        MATCH_ALLOWED_LATENESS,
        with_fewer_copies,
    )
    salted_predictions_df = (
        on_time_predictions_df.select(
            *prediction_columns, col("event_time").alias("scored")
        )
        .dropDuplicates([*PREDICTION_KEY, "scored"])
        .withColumn("salt", pmod(F.hash("model_name", "scored_at"), lit(salts)))
    )
    salted_reports_df = (
        on_time_reports_df.select(*report_columns, col("event_time").alias("reported"))
        .dropDuplicates(["report_id", "reported"])
        .withColumn("report_salt", explode(sequence(lit(0), lit(salts - 1))))
        .withColumnRenamed("event_id", "reported_event")
    )
    keys_match = (col("event_id") == col("reported_event")) & (
        col("salt") == col("report_salt")
    )
    in_window = col("reported_at").between(
        col("scored_at"), col("scored_at") + REPORT_WINDOW
    )
    # Spark uses this event-time bound to evict join state. The extra day covers daylight-saving shifts.
    event_time_bound = col("reported").between(
        col("scored"), col("scored") + (REPORT_WINDOW + timedelta(days=1))
    )
    output_df = salted_predictions_df.join(
        salted_reports_df, keys_match & in_window & event_time_bound
    ).select(*prediction_columns, *report_columns[1:])
    for late_df in (
        late_predictions_df.select(*prediction_columns),
        late_reports_df.select(*report_columns),
    ):
        output_df = output_df.unionByName(late_df, allowMissingColumns=True)

    is_match = col("scored_at").isNotNull() & col("report_id").isNotNull()

    def select_match_outcomes(batch_df: DataFrame) -> DataFrame:
        columns = (*PREDICTION_KEY, "scored_at", "report_id", DECISION, "verdict")
        return batch_df.filter(is_match).select(
            *columns, outcome("verdict").alias("outcome")
        )

    matches_table, late_table = (
        AppendTable(log_df.sparkSession, f"{output_path}/{name}")
        for name in ("matches", "late")
    )
    return run_stream(
        output_df,
        options,
        make_transform_sink(select_match_outcomes, matches_table.append),
        make_transform_sink(
            lambda batch_df: batch_df.filter(~is_match), late_table.append
        ),
        rocksdb_defaults=MATCH_ROCKSDB_DEFAULTS,
    )


def _aggregate_deliveries(rows: DataFrame) -> DataFrame:
    aggregated_df = rows.groupBy(*PREDICTION_KEY).agg(
        max_by(struct(*_LATEST_PREDICTION_COLUMNS), "scored_at").alias("latest"),
        F.min("first_scored_at").alias("first_scored_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    return aggregated_df.select(
        *PREDICTION_KEY, "latest.*", "first_scored_at", "deliveries"
    )
