"""Model quality over time, by segment and by merchant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    inline,
    sequence,
    sort_array,
    struct,
    when,
)

from txn_risk.functions.metrics import (
    OUTCOMES,
    has_outcome,
    outcome_counts,
    classification_metrics,
    meets_threshold,
    share,
    sum_where,
)
from txn_risk.functions.times import truncate_to_day, truncate_to_week
from txn_risk.operators.evaluation import (
    CLASSES,
    best_thresholds,
    compute_metrics_from_counts,
    outcome_counts_by_score,
    sums,
    with_ranking_step,
)
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.ordering import running_sums
from txn_risk.operators.predictions import join_payments
from txn_risk.operators.stretches import with_merged_scores
from txn_risk.schemas import DECISION, LABEL, SCORE
from txn_risk.session import materialize

MODEL_WEEK = ("model_name", "week_start")


def step_tallies(tallies: DataFrame, period: str) -> DataFrame:
    """Aggregate per-score outcome counts by model, period and ranking step, keeping the lowest score.

    Step boundaries are shared across a model's periods, so periods can later be combined exactly.
    """
    # Each score has at most one row per period, so the number of periods bounds the list size.
    scores = tallies.groupBy("model_name", SCORE).agg(
        *sums("frauds"),
        collect_list(struct(period, *CLASSES, *OUTCOMES)).alias("periods")
    )
    ranked = with_ranking_step(scores, ["model_name"]).select(
        "model_name", "step", SCORE, inline("periods")
    )
    return _aggregate_steps(ranked, period)


def trailing_quality(predictions: DataFrame, days: int = 7) -> DataFrame:
    """Compute metrics over a trailing window of `days` days for each model and day with predictions."""
    dated = predictions.select(
        "model_name",
        truncate_to_day("scored_at").alias("scored_on"),
        SCORE,
        LABEL,
        DECISION,
    )
    daily_counts = outcome_counts_by_score(
        with_merged_scores(dated, ["model_name"]), ["model_name", "scored_on"]
    )
    window_end = explode(sequence("scored_on", date_add("scored_on", days - 1)))
    day_rows = when(col("day") == col("scored_on"), col("frauds") + col("legitimate"))
    # Partition by step so its days can be exploded and aggregated without another shuffle.
    steps = step_tallies(daily_counts, "scored_on").repartition("model_name", "step")
    exploded = steps.withColumn("day", window_end).withColumn("day_rows", day_rows)
    window_counts = _aggregate_steps(exploded, "day", "day_rows")
    return compute_metrics_from_counts(
        window_counts, ["model_name", "day"], "day_rows"
    ).filter(col("day_rows") > 0)


def with_model_weeks(rows: DataFrame) -> DataFrame:
    """Add `weeks`, a sorted array of the distinct `week_start` values for the row's model."""
    weeks = rows.groupBy("model_name").agg(
        sort_array(collect_set("week_start")).alias("weeks")
    )
    return join_lookup(rows, weeks, ["model_name"], [SCORE])


def threshold_backtest(predictions: DataFrame) -> DataFrame:
    """Evaluate each model and week using the threshold that maximized F1 over all earlier weeks.

    Each week contributes to the threshold selection for every later week. Weeks are aggregated to
    ranking steps first, so only the steps are replicated rather than individual rows.
    """
    weekly_counts = materialize(
        outcome_counts_by_score(
            predictions,
            ["model_name", truncate_to_week("scored_at").alias("week_start")],
        )
    )
    steps = materialize(step_tallies(weekly_counts, "week_start"))
    later_weeks = F.filter("weeks", lambda week: week > col("week_start"))
    prior_counts = _aggregate_steps(
        with_model_weeks(steps).withColumn("week_start", explode(later_weeks)),
        "week_start",
    )
    thresholds = best_thresholds(prior_counts, MODEL_WEEK).select(
        *MODEL_WEEK, "threshold"
    )

    is_flagged = meets_threshold(col("threshold"))
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    backtest = (
        join_lookup(weekly_counts, thresholds, MODEL_WEEK, [SCORE])
        .groupBy(*MODEL_WEEK, "threshold")
        .agg(
            share(2 * tp, 2 * tp + fp + fn).alias("logged_f1"),
            sum_where(~is_flagged, "legitimate").alias("tn"),
            sum_where(is_flagged, "legitimate").alias("fp"),
            sum_where(~is_flagged, "frauds").alias("fn"),
            sum_where(is_flagged, "frauds").alias("tp"),
        )
    )
    f1 = classification_metrics()["f1"].alias("f1")
    return backtest.select(*MODEL_WEEK, "threshold", *OUTCOMES, f1, "logged_f1")


def segment_quality(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each model's metrics and missed fraud amount by category, gender, hour and 10-year age band."""
    dimensions = {
        "category": col("category"),
        "gender": col("gender"),
        "hour": col("transaction_hour").cast("string"),
        "age": (floor(col("customer_age") / 10) * 10).cast("string"),
    }
    enriched = join_payments(
        predictions,
        history,
        "amt",
        "category",
        "gender",
        "transaction_hour",
        "customer_age",
    )
    aggregated = (
        enriched.withColumns(dimensions)
        .groupBy("model_name", *dimensions)
        .agg(
            *outcome_counts(),
            sum_where(has_outcome("fn"), "amt").alias("missed_amount")
        )
    )
    measure_cols = (*OUTCOMES, "missed_amount")
    keys = ("model_name", "dimension", "segment")
    segments = aggregated.unpivot(
        ["model_name", *measure_cols], list(dimensions), "dimension", "segment"
    )
    return (
        segments.groupBy(*keys)
        .agg(*sums(*measure_cols))
        .withColumns(classification_metrics())
        .withColumn("false_positive_rate", share(col("fp"), col("fp") + col("tn")))
        .select(
            *keys,
            *OUTCOMES,
            "precision",
            "recall",
            "false_positive_rate",
            "missed_amount"
        )
    )


def median_scores(scored: DataFrame, key: str) -> DataFrame:
    """Compute the exact median score per key. Spark's `median` would buffer a whole group in one task."""
    score_counts = scored.groupBy(key, SCORE).agg(count("*").alias("rows"))
    ranked = running_sums(score_counts, [key], [SCORE], ["rows"])
    cumulative = col("running_rows")
    total = col("total_rows")
    median_rows = ranked.filter(
        (2 * cumulative >= total) & (2 * (cumulative - col("rows")) <= total)
    )
    return median_rows.groupBy(key).agg(avg(SCORE).alias("median_score"))


def merchant_profile(scored: DataFrame) -> DataFrame:
    """Summarize transaction volume, alerts, false positives and median and max score per merchant."""
    scored = materialize(
        scored.filter(col("merchant").isNotNull()).select(
            "merchant",
            "cc_num",
            "amt",
            SCORE,
            DECISION,
            has_outcome("fp").alias("is_false_alarm"),
        )
    )
    totals = scored.groupBy("merchant").agg(
        count("*").alias("transactions"),
        count_distinct("cc_num").alias("cards"),
        count_if(DECISION).alias("flagged"),
        sum_where(col(DECISION), "amt").alias("flagged_amount"),
        count_if("is_false_alarm").alias("false_alarms"),
        F.max(SCORE).alias("max_score"),
    )
    profile = totals.join(median_scores(scored, "merchant"), "merchant")
    return profile.select(*totals.columns[:-1], "median_score", "max_score")


def _aggregate_steps(steps: DataFrame, period: str, *extra_sum_cols: str) -> DataFrame:
    return steps.groupBy("model_name", period, "step").agg(
        F.min(SCORE).alias(SCORE), *sums(*extra_sum_cols, *CLASSES, *OUTCOMES)
    )
