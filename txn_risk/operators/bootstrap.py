"""Bootstrap confidence intervals for model metrics, computed without materializing resampled rows.

A resample of n rows is fully described by its row count per ranking step, and those counts are
multinomial. Sampling has two stages: first draw each resample's row count per chunk of steps, then
distribute that count over the chunk's steps, processing chunks in parallel.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    percentile,
    sequence,
    try_divide,
)

from txn_risk.functions.metrics import OUTCOMES, classification_metrics
from txn_risk.operators.evaluation import (
    CLASSES,
    compute_metrics_from_counts,
    outcome_counts_by_score,
    sums,
    with_ranking_step,
)
from txn_risk.schemas import SCORE
from txn_risk.session import materialize

BOOTSTRAP_METRICS = ("precision", "recall", "f1", "average_precision")
RESAMPLES_PER_TASK = 100

_OUTCOME_COLUMNS = list(OUTCOMES)
_RESAMPLE_SCHEMA = (
    "model_name string, resample int, tn bigint, fp bigint, fn bigint, tp bigint"
)


def confidence_intervals(
    predictions: DataFrame,
    seed: int,
    confidence_level: float = 0.95,
    num_resamples: int = 1000,
    steps_per_chunk: int = 2048,
) -> DataFrame:
    """Return the exact `estimate` and a percentile bootstrap interval for each model and metric.

    Chunks and their seeds do not depend on how the data is partitioned, so results are reproducible.
    """
    model_keys = ["model_name"]
    chunk_keys = ["model_name", "chunk"]
    steps = materialize(
        with_ranking_step(outcome_counts_by_score(predictions, model_keys), model_keys)
        .groupBy(*model_keys, "step")
        .agg(F.min(SCORE).alias(SCORE), *sums(*CLASSES, *OUTCOMES))
        .withColumn("chunk", floor(col("step") / steps_per_chunk))
    )
    batch_starts = sequence(lit(0), lit(num_resamples - 1), lit(RESAMPLES_PER_TASK))
    sample_counts = (
        steps.groupBy(*chunk_keys)
        .agg(*sums(*OUTCOMES))
        .withColumn("first_resample", explode(batch_starts))
        .groupBy(*model_keys, "first_resample")
        .applyInPandas(
            lambda key, chunks: _sample_chunk_counts(*key, chunks, num_resamples, seed),
            f"{_RESAMPLE_SCHEMA}, chunk bigint, frauds_above bigint, rows_above bigint",
        )
    )
    resampled = (
        steps.groupBy(*chunk_keys)
        .cogroup(sample_counts.groupBy(*chunk_keys))
        .applyInPandas(
            lambda key, chunk_steps, chunk_counts: _resample_chunk(
                *key, chunk_steps, chunk_counts, seed
            ),
            f"{_RESAMPLE_SCHEMA}, precisions double",
        )
    )
    # Sum as decimals because a sum of doubles would depend on the chunk order.
    precision_sum = F.sum(col("precisions").cast("decimal(38, 20)")).alias("precisions")
    metrics = (
        resampled.groupBy(*model_keys, "resample")
        .agg(*sums(*OUTCOMES), precision_sum)
        .withColumns(classification_metrics())
        .withColumn(
            "average_precision",
            try_divide(col("precisions").cast("double"), col("tp") + col("fn")),
        )
    )
    tail = (1 - confidence_level) / 2
    bounds = (
        metrics.unpivot(model_keys, list(BOOTSTRAP_METRICS), "metric", "value")
        .groupBy(*model_keys, "metric")
        .agg(
            percentile("value", tail).alias("lower"),
            percentile("value", 1 - tail).alias("upper"),
        )
    )
    estimates = compute_metrics_from_counts(steps, model_keys).unpivot(
        model_keys, list(BOOTSTRAP_METRICS), "metric", "estimate"
    )
    return estimates.join(bounds, [*model_keys, "metric"])


def _sample_chunk_counts(
    model_name: str,
    first_resample: int,
    chunks: pd.DataFrame,
    num_resamples: int,
    seed: int,
):
    """Sample outcome counts per chunk for a batch of resamples, with totals for higher-ranked chunks."""
    chunks = chunks.sort_values("chunk")
    resample_ids = np.arange(
        first_resample, min(first_resample + RESAMPLES_PER_TASK, num_resamples)
    )
    counts = chunks[_OUTCOME_COLUMNS].to_numpy()
    sizes = np.full(len(resample_ids), counts.sum())
    samples = _sample_multinomial(
        _make_rng(seed, model_name, 0, first_resample), sizes, counts.ravel()
    )
    sample_counts = pd.DataFrame(
        samples.reshape(-1, len(_OUTCOME_COLUMNS)), columns=_OUTCOME_COLUMNS
    ).assign(
        model_name=model_name,
        resample=resample_ids.repeat(len(chunks)),
        chunk=np.tile(chunks["chunk"], len(resample_ids)),
    )
    fraud_counts = sample_counts["tp"] + sample_counts["fn"]
    row_counts = sample_counts[_OUTCOME_COLUMNS].sum(axis=1)
    return sample_counts.assign(
        frauds_above=fraud_counts.groupby(sample_counts["resample"]).cumsum()
        - fraud_counts,
        rows_above=row_counts.groupby(sample_counts["resample"]).cumsum() - row_counts,
    )


def _resample_chunk(
    model_name: str,
    chunk_id: int,
    steps: pd.DataFrame,
    sample_counts: pd.DataFrame,
    seed: int,
):
    """Distribute each resample's counts over a chunk's steps and sum the precision at each sampled fraud."""
    steps = steps.sort_values("step")
    sample_counts = sample_counts.sort_values("resample")
    rng = _make_rng(seed, model_name, 1, chunk_id)
    fraud_counts = _sample_multinomial(
        rng, sample_counts["tp"] + sample_counts["fn"], steps["frauds"].to_numpy()
    )
    legitimate_counts = _sample_multinomial(
        rng, sample_counts["tn"] + sample_counts["fp"], steps["legitimate"].to_numpy()
    )
    cumulative_frauds = sample_counts[
        ["frauds_above"]
    ].to_numpy() + fraud_counts.cumsum(axis=1)
    cumulative_rows = sample_counts[["rows_above"]].to_numpy() + (
        fraud_counts + legitimate_counts
    ).cumsum(axis=1)
    precision_sums = (
        fraud_counts * (cumulative_frauds / np.maximum(cumulative_rows, 1))
    ).sum(axis=1)
    return sample_counts[["model_name", "resample", *_OUTCOME_COLUMNS]].assign(
        precisions=precision_sums
    )


def _sample_multinomial(
    rng: np.random.Generator, sizes, counts: np.ndarray
) -> np.ndarray:
    samples = np.zeros((len(sizes), len(counts)), np.int64)
    nonzero_mask = counts > 0
    if nonzero_mask.any():
        samples[:, nonzero_mask] = rng.multinomial(
            np.asarray(sizes), counts[nonzero_mask] / counts.sum()
        )
    return samples


def _make_rng(
    seed: int, model_name: str, stage: int, group_id: int
) -> np.random.Generator:
    return np.random.default_rng(
        [seed, zlib.crc32(model_name.encode()), stage, int(group_id)]
    )
