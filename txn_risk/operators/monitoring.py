"""Monitoring metrics for the scoring service. Every logged row is counted, including duplicates."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from txn_risk.functions.histograms import LATENCY_HISTOGRAM, SCORE_HISTOGRAM, Histogram
from txn_risk.functions.metrics import OUTCOMES, has_outcome, outcome_counts
from txn_risk.functions.quantiles import approx_quantiles
from txn_risk.functions.times import (
    truncate_to_day,
    floor_time,
    truncate_to_hour,
    time_literal,
)
from txn_risk.functions.validation import is_valid_label
from txn_risk.operators.evaluation import sums
from txn_risk.operators.ordering import running_sums
from txn_risk.operators.rows import deduplicate_by_key
from txn_risk.schemas import DECISION, LABEL, SCORE

MONITORING_INTERVAL = timedelta(seconds=5)
HOUR = timedelta(hours=1)

# 2**14 registers per sketch give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14


@dataclass(frozen=True)
class AlertRules:
    """An alert fires when an hour has at least `min_total` rows and over `max_percent` percent match the rule."""

    slow_seconds: float = 0.25
    min_total: int = 5
    max_percent: int = 5


def decision_aggregates() -> list[Column]:
    """Return aggregates that count total, fraud and legitimate predictions."""
    return [
        count("*").alias("total_predictions"),
        count_if(DECISION).alias("fraud_predictions"),
        count_if(~col(DECISION)).alias("legitimate_predictions"),
    ]


def misclassification_aggregates() -> list[Column]:
    """Return aggregates that count false positives and false negatives among labelled predictions."""
    return [
        count_if(has_outcome("fp")).alias("false_positives"),
        count_if(has_outcome("fn")).alias("false_negatives"),
    ]


def dashboard_metrics(log: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute all scalar dashboard metrics as a single row, in one pass over the log."""
    totals = log.agg(
        *decision_aggregates(),
        *misclassification_aggregates(),
        avg(SCORE).alias("mean_score"),
        *LATENCY_HISTOGRAM.counts(),
    )
    return totals.withColumns(
        {
            "prediction_errors": errors.agg(count("*")).scalar(),
            "average_score": col("mean_score"),
            "latency_p95": LATENCY_HISTOGRAM.quantile(0.95),
        }
    ).drop("mean_score", *LATENCY_HISTOGRAM.count_names)


def volume_series(
    log: DataFrame, interval: timedelta = MONITORING_INTERVAL
) -> DataFrame:
    """Count fraud and legitimate predictions per non-empty time interval, with cumulative totals."""
    interval_counts = log.groupBy(
        floor_time("scored_at", interval).alias("step_start")
    ).agg(
        count_if(DECISION).alias("fraud"), count_if(~col(DECISION)).alias("legitimate")
    )
    return running_sums(
        interval_counts, [], ["step_start"], ["fraud", "legitimate"]
    ).select(
        *interval_counts.columns,
        col("running_fraud").alias("cumulative_fraud"),
        col("running_legitimate").alias("cumulative_legitimate"),
    )


def recent_volume_series(
    log: DataFrame, lookback: timedelta, interval: timedelta = MONITORING_INTERVAL
) -> DataFrame:
    """Return `volume_series` for the last `lookback` of the log. Cumulative totals still cover the whole log.

    Older rows are collapsed into one interval, so only the returned intervals need sorting.
    """
    cutoff = log.agg(floor_time(F.max("scored_at"), interval) - lookback).first()[0]
    if cutoff is None:
        return volume_series(log, interval)
    clamped = log.withColumn("scored_at", greatest("scored_at", time_literal(cutoff)))
    return volume_series(clamped, interval).filter(
        col("step_start") > time_literal(cutoff)
    )


def timed(log: DataFrame) -> DataFrame:
    """Return the predictions with a recorded latency."""
    return log.filter(col("latency_seconds").isNotNull())


def histogram_rows(
    df: DataFrame, key: str, histogram: Histogram, extra_agg: Column
) -> DataFrame:
    """Return the cumulative histogram buckets and one additional aggregate for each key."""
    totals = df.groupBy(key).agg(*histogram.counts(), extra_agg)
    return totals.select(key, histogram.buckets(), totals.columns[-1])


def series_counts(log: DataFrame) -> DataFrame:
    """Compute bucket counts and the sum of values per `metric` and `series`. Supports streaming.

    Scores have one series per model and latencies one per worker; the null series aggregates the whole metric.
    """
    observations = [
        transform(
            array_distinct(array(key, lit(None))),
            lambda series: struct(
                lit(metric).alias("metric"),
                series.alias("series"),
                col(value).alias("value"),
            ),
        )
        for metric, key, value in (
            ("score", "model_name", SCORE),
            ("latency", "worker", "latency_seconds"),
        )
    ]
    values = log.select(inline(concat(*observations))).filter(col("value").isNotNull())
    values = values.withColumns({SCORE: col("value"), "latency_seconds": col("value")})
    return values.groupBy("metric", "series").agg(
        count("*").alias("values"),
        F.sum("value").alias("value_sum"),
        when(col("metric") == "score", array(*SCORE_HISTOGRAM.counts()))
        .otherwise(array(*LATENCY_HISTOGRAM.counts()))
        .alias("counts"),
    )


def series_buckets(counts: DataFrame) -> DataFrame:
    """Explode `series_counts` into one row per bucket, adding p95 for latency series."""
    is_latency = col("metric") == "latency"
    bucket_cols = {
        name: get("counts", i) for i, name in enumerate(LATENCY_HISTOGRAM.count_names)
    }
    bounds = when(is_latency, lit(list(LATENCY_HISTOGRAM.bounds))).otherwise(
        lit(list(SCORE_HISTOGRAM.bounds))
    )
    series = counts.withColumns(bucket_cols).withColumn(
        "p95", when(is_latency, LATENCY_HISTOGRAM.quantile(0.95))
    )
    return series.select(
        "*", posexplode("counts").alias("at", "cumulative_count")
    ).select(
        "metric",
        "series",
        (col("at") + 1).alias("bucket_no"),
        get(bounds, col("at")).alias("upper_bound"),
        "cumulative_count",
        "value_sum",
        "p95",
        "values",
    )


def hourly_latency(log: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative p95 latency from the latency histogram."""
    count_cols = LATENCY_HISTOGRAM.count_names
    hourly_counts = (
        timed(log)
        .groupBy(truncate_to_hour("scored_at").alias("hour_start"))
        .agg(*LATENCY_HISTOGRAM.counts())
    )
    return running_sums(hourly_counts, [], ["hour_start"], count_cols).select(
        "hour_start",
        col(count_cols[-1]).alias("timed_rows"),
        LATENCY_HISTOGRAM.quantile(0.95).alias("p95"),
        LATENCY_HISTOGRAM.quantile(0.95, prefix="running_").alias("cumulative_p95"),
    )


def daily_latency_quantiles(log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per model and day, with the exact count and maximum."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = approx_quantiles("latency_seconds", list(quantiles.values()))
    return (
        timed(log)
        .groupBy("model_name", truncate_to_day("scored_at").alias("day"))
        .agg(
            count("*").alias("timed_rows"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
            F.max("latency_seconds").alias("max_latency"),
        )
    )


def model_serving_periods(log: DataFrame) -> DataFrame:
    """Return the serving period of each model and alias, marking the alias's most recent model as current."""
    periods = log.groupBy("model_name", "model_alias").agg(
        count("*").alias("predictions"),
        count_distinct("worker").alias("workers"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    )
    latest = F.max("last_scored_at").over(Window.partitionBy("model_alias"))
    return periods.withColumn("is_current", col("last_scored_at") == latest)


def confusion_cells(log: DataFrame, *keys: str) -> DataFrame:
    """Return all four confusion matrix cells by `actual` and `predicted`, including zeros. Supports streaming."""
    cells = [
        struct(
            lit(str(actual)).alias("actual"),
            lit(str(int(predicted))).alias("predicted"),
            col(name).alias("total"),
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
    counts = log.filter(is_valid_label(LABEL)).groupBy(*keys).agg(*outcome_counts())
    return counts.select(*keys, inline(array(*cells)))


def find_alert_episodes(
    log: DataFrame, errors: DataFrame, rules: AlertRules = AlertRules()
) -> DataFrame:
    """Find runs of consecutive hours in which the error, slow-scoring or flag rate exceeded the alert threshold."""
    scored = log.groupBy(truncate_to_hour("scored_at").alias("hour")).agg(
        count("*").alias("scored"),
        count_if(DECISION).alias("flagged"),
        count("latency_seconds").alias("timed"),
        count_if(col("latency_seconds") > rules.slow_seconds).alias("slow"),
    )
    failed = errors.groupBy(truncate_to_hour("failed_at").alias("hour")).agg(
        count("*").alias("failed")
    )
    ratios = {
        "errors": (col("failed"), col("failed") + col("scored")),
        "latency": (col("slow"), col("timed")),
        "fraud_volume": (col("flagged"), col("scored")),
    }
    rule_counts = [
        struct(lit(rule).alias("rule"), hits.alias("hits"), total.alias("total"))
        for rule, (hits, total) in ratios.items()
    ]
    firing = (
        scored.join(failed, "hour", "full")
        .fillna(0)
        .select("hour", inline(array(*rule_counts)))
        .filter(col("total") >= rules.min_total)
        .filter(col("hits") * 100 > col("total") * rules.max_percent)
        .withColumn("share", col("hits") / col("total"))
    )
    # Gaps and islands: hour minus row number is constant within a run. A rule has at most one row per hour.
    episode_key = col("hour") - row_number().over(
        Window.partitionBy("rule").orderBy("hour")
    ) * lit(HOUR)
    return (
        firing.withColumn("run", episode_key)
        .groupBy("rule", "run")
        .agg(
            F.min("hour").alias("started_at"),
            (F.max("hour") + HOUR).alias("ended_at"),
            *sums("hits", "total"),
            F.max("share").alias("peak_share"),
        )
        .drop("run")
    )


def approx_distinct_cards(log: DataFrame, history: DataFrame) -> DataFrame:
    """Estimate the distinct cards scored, flagged and flagged to date, per model and day.

    Both sides are deduplicated by key before the join, so duplicate events cannot skew it.
    """
    events = log.groupBy(
        "event_id", "model_name", truncate_to_day("scored_at").alias("day")
    ).agg(bool_or(DECISION).alias("flagged"))
    cards = history.select(col("trans_num").alias("event_id"), "cc_num").dropna()
    daily_sketches = (
        events.join(deduplicate_by_key(cards, "event_id"), "event_id")
        .groupBy("model_name", "day")
        .agg(
            hll_sketch_agg("cc_num", SKETCH_PRECISION).alias("scored"),
            hll_sketch_agg(when(col("flagged"), col("cc_num")), SKETCH_PRECISION).alias(
                "flagged"
            ),
        )
    )
    cumulative_sketch = hll_union_agg("flagged").over(
        Window.partitionBy("model_name").orderBy("day")
    )
    return daily_sketches.select(
        "model_name",
        "day",
        hll_sketch_estimate("scored").alias("scored_cards"),
        hll_sketch_estimate("flagged").alias("flagged_cards"),
        hll_sketch_estimate(cumulative_sketch).alias("flagged_cards_to_date"),
    )
