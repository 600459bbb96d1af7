"""Reliability curves and isotonic calibration of model scores.

Class weighting makes a model rank fraud well, but inflates its scores far above real fraud rates.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    lit,
    sort_array,
    struct,
)

from txn_risk.functions.histograms import SCORE_HISTOGRAM
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.ordering import SLICE, sliced, with_rank_in_array
from txn_risk.schemas import LABEL, SCORE

_POOL_SCHEMA = (
    f"model_name string, {SLICE} int, {SCORE} double, predictions bigint, frauds bigint"
)
_CALIBRATED_POOL_SCHEMA = f"{_POOL_SCHEMA}, probability double"


def reliability_curve(predictions: DataFrame) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per model and score bucket."""
    bucket = SCORE_HISTOGRAM.bucket_no().alias("bucket_no")
    return predictions.groupBy("model_name", bucket).agg(
        count("*").alias("predictions"),
        F.sum(LABEL).alias("frauds"),
        avg(SCORE).alias("mean_score"),
        avg(LABEL).alias("fraud_rate"),
        avg((col(SCORE) - col(LABEL)) ** 2).alias("brier_score"),
    )


def isotonic_fit(predictions: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression and return the `probability` per model and distinct score.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each
    score slice is pooled independently first. This leaves a few pools per slice, and only those are
    merged in a single task per model.
    """
    score_counts = predictions.groupBy("model_name", SCORE).agg(
        count("*").alias("predictions"), F.sum(LABEL).alias("frauds")
    )
    slices = sliced(score_counts, ["model_name"], [SCORE]).groupBy("model_name", SLICE)
    pools = slices.applyInPandas(_pool_adjacent_violators, _POOL_SCHEMA)
    calibrated_pools = pools.groupBy("model_name").applyInPandas(
        _fit_pool_probabilities, _CALIBRATED_POOL_SCHEMA
    )
    cogrouped = slices.cogroup(calibrated_pools.groupBy("model_name", SLICE))
    return cogrouped.applyInPandas(
        _assign_pool_probabilities, _CALIBRATED_POOL_SCHEMA
    ).drop(SLICE)


def calibration_steps(fit: DataFrame) -> DataFrame:
    """Reduce an `isotonic_fit` result to a step function: the minimum score per model and probability."""
    return fit.groupBy("model_name", "probability").agg(
        F.min(SCORE).alias("from_score")
    )


def apply_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the calibrated `probability` to rows with a model name and a score.

    A score below the first step takes that step's value; a model without steps gets null.
    """
    # Each step has a distinct fraud rate, so even billions of rows yield only thousands of steps per model.
    sorted_steps = sort_array(collect_list(struct("from_score", "probability")))
    mappings = steps.groupBy("model_name").agg(
        sorted_steps["from_score"].alias("from_scores"),
        sorted_steps["probability"].alias("probabilities"),
    )
    max_steps = mappings.agg(F.max(F.size("from_scores"))).first()[0] or 1
    joined = join_lookup(scored, mappings, ["model_name"], scored.columns, "left")
    ranked = with_rank_in_array(
        joined, "from_scores", SCORE, max_steps, "steps_reached"
    )
    probability = element_at("probabilities", greatest("steps_reached", lit(1)))
    return ranked.select(*scored.columns, probability.alias("probability"))


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Run PAVA, keeping each pool's lowest score and comparing rates by integer cross-multiplication."""
    points = points.sort_values(SCORE)
    row_counts = points["predictions"].to_numpy()
    fraud_counts = points["frauds"].to_numpy()
    # After the first point, only points with fraud can start a pool, so the loop skips most points.
    starts = np.union1d([0], np.flatnonzero(fraud_counts))
    runs = zip(
        starts,
        np.add.reduceat(row_counts, starts).tolist(),
        np.add.reduceat(fraud_counts, starts).tolist(),
    )
    pools: list[tuple[int, int, int]] = []
    for start, size, frauds in runs:
        while pools and pools[-1][2] * size >= frauds * pools[-1][1]:
            start, prev_size, prev_frauds = pools.pop()
            size = size + prev_size
            frauds = frauds + prev_frauds
        pools.append((start, size, frauds))
    pool_starts, pool_sizes, pool_frauds = map(list, zip(*pools))
    return points.iloc[pool_starts].assign(predictions=pool_sizes, frauds=pool_frauds)


def _fit_pool_probabilities(points: pd.DataFrame) -> pd.DataFrame:
    pools = _pool_adjacent_violators(points)
    return _assign_pool_probabilities(
        points, pools.assign(probability=pools["frauds"] / pools["predictions"])
    )


def _assign_pool_probabilities(
    points: pd.DataFrame, pools: pd.DataFrame
) -> pd.DataFrame:
    pools = pools.sort_values(SCORE)
    pool_indices = pools[SCORE].searchsorted(points[SCORE], side="right") - 1
    return points.assign(probability=pools["probability"].to_numpy()[pool_indices])
