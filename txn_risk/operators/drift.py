"""Feature and score drift relative to a baseline."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    posexplode,
    when,
)

from txn_risk.functions.metrics import sum_where
from txn_risk.functions.quantiles import approx_quantiles
from txn_risk.functions.times import truncate_to_week
from txn_risk.operators.breakdowns import MODEL_WEEK, with_model_weeks
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.ordering import running_sums
from txn_risk.schemas import DECISION, FEATURES, NUMERIC_FEATURES, SCORE
from txn_risk.session import materialize

STABILITY_BINS = 10

MIN_SHARE = 0.0001
"""Lower bound on bin proportions, which keeps the logarithm finite when a bin is empty on one side."""


def approx_quantile_cuts(df: DataFrame, bins: int) -> DataFrame:
    """Return approximate cut points that split each numeric feature into equal-frequency bins."""
    cuts = approx_quantiles("value", [k / bins for k in range(1, bins)])
    quantiles = (
        _unpivot_numeric_features(df)
        .groupBy("feature")
        .agg(cuts.alias("cuts"), count("*").alias("rows"))
    )
    exploded = quantiles.select(
        "feature", posexplode("cuts").alias("place", "cut"), "rows"
    )
    return exploded.select("feature", (col("place") + 1).alias("cut_no"), "cut", "rows")


def exact_quantile_cuts(df: DataFrame, bins: int) -> dict[str, list[float]]:
    """Return each numeric feature's distinct values at ranks ceil(k * n / bins), for 0 < k < bins."""
    value_counts = (
        _unpivot_numeric_features(df)
        .groupBy("feature", "value")
        .agg(count("*").alias("rows"))
    )
    scaled_end = col("running_rows") * bins
    total = col("total_rows")
    scaled_start = scaled_end - col("rows") * bins
    is_cut_point = reduce(
        or_,
        [
            (scaled_start < total * k) & (total * k <= scaled_end)
            for k in range(1, bins)
        ],
    )
    ranked = running_sums(value_counts, ["feature"], ["value"], ["rows"])
    # Safe to collect: at most one row per feature and cut point.
    cut_rows = ranked.filter(is_cut_point).select("feature", "value").collect()
    return {
        name: sorted(cut for feature, cut in cut_rows if feature == name)
        for name in NUMERIC_FEATURES
    }


def weekly_psi(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) against `baseline` per feature and week of `recent`.

    Text features can have high cardinality, so weeks are not cross joined with the baseline bins.
    Instead, the PSI of an empty week is computed once, and each week replaces the terms for its
    non-empty bins.
    """
    baseline = materialize(baseline.select(*FEATURES))
    cuts = exact_quantile_cuts(baseline, STABILITY_BINS)
    bins = {
        name: sum([(col(name) > cut).cast("int") for cut in values], lit(0)).cast(
            "string"
        )
        for name, values in cuts.items()
    }

    def count_by_bin(df: DataFrame, *keys: str) -> DataFrame:
        binned = df.withColumns(bins).unpivot(
            list(keys), list(FEATURES), "feature", "bin"
        )
        return binned.groupBy(*keys, "feature", "bin").agg(count("*").alias("rows"))

    expected = materialize(
        count_by_bin(baseline).select(
            "feature", "bin", (col("rows") / baseline.count()).alias("expected")
        )
    )
    observed = materialize(
        count_by_bin(
            recent.withColumn("week_start", truncate_to_week("transaction_time")),
            "week_start",
        )
    )
    # Sum as decimals so that subtracting the terms for all bins leaves exactly 0.
    empty_psi = F.sum(_psi_term(lit(0.0), col("expected")).cast("decimal(38, 20)"))
    empty_psi_by_feature = expected.groupBy("feature").agg(empty_psi.alias("all_empty"))
    week_keys = ["feature", "week_start"]
    totals = (
        observed.groupBy(*week_keys)
        .agg(F.sum("rows").alias("week_rows"))
        .join(empty_psi_by_feature, "feature")
    )
    observed_psi = F.sum(_psi_term(col("rows") / col("week_rows"), col("expected")))
    return (
        join_lookup(observed, totals, week_keys, ["bin"])
        .join(expected, ["feature", "bin"], "left")
        .groupBy(*week_keys, "week_rows")
        .agg(
            (observed_psi + (F.max("all_empty") - empty_psi).cast("double")).alias(
                "psi"
            )
        )
    )


def weekly_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each week's scores from the model's first week."""
    score_counts = materialize(
        predictions.groupBy(
            "model_name", truncate_to_week("scored_at").alias("week_start"), SCORE
        ).agg(count("*").alias("rows"), count_if(DECISION).alias("flagged"))
    )
    in_baseline = col("week_start") == col("weeks")[0]
    comparison_weeks = when(col("in_baseline"), col("weeks")).otherwise(
        array("week_start")
    )
    in_week = col("week_start") == col("week")
    aligned_counts = (
        with_model_weeks(score_counts)
        .withColumn("in_baseline", in_baseline)
        .withColumn("week", explode(comparison_weeks))
        .groupBy("model_name", "week", SCORE)
        .agg(
            sum_where(in_week, "rows").alias("own"),
            sum_where(in_week, "flagged").alias("flagged"),
            sum_where(col("in_baseline"), "rows").alias("baseline"),
        )
        .withColumnRenamed("week", "week_start")
    )
    cdf_diff = col("running_own") / col("total_own") - col("running_baseline") / col(
        "total_baseline"
    )
    return (
        running_sums(aligned_counts, MODEL_WEEK, [SCORE], ["own", "baseline"])
        .groupBy(*MODEL_WEEK)
        .agg(
            F.sum("own").alias("week_rows"),
            (F.sum(col(SCORE) * col("own")) / F.sum("own")).alias("mean_score"),
            (F.sum("flagged") / F.sum("own")).alias("flagged_share"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )


def _unpivot_numeric_features(df: DataFrame) -> DataFrame:
    return df.unpivot([], list(NUMERIC_FEATURES), "feature", "value")


def _psi_term(observed: Column, expected: Column) -> Column:
    observed, expected = (
        greatest(proportion, lit(MIN_SHARE)) for proportion in (observed, expected)
    )
    return (observed - expected) * log(observed / expected)
