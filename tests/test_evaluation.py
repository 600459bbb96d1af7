"""Check exact and approximate evaluation metrics against brute-force implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from tests import brute_force
from tests.builders import log, make_log_record, report, reports
from tests.support import assert_same_rows, setting, fetch_sql_records
from txn_risk.jobs import monitoring as jobs
from txn_risk.operators import breakdowns, calibration, score_summaries, stretches
from txn_risk.operators.bootstrap import confidence_intervals
from txn_risk.operators.evaluation import (
    best_thresholds,
    class_counts_by_score,
    evaluate,
)
from txn_risk.plans.evaluation import queries
from txn_risk.sources.runs import RunTable
from txn_risk.sources.tables import AppendTable, VersionedTable

pytestmark = pytest.mark.usefixtures("many_partitions")

MINUTES_PER_DAY = 24 * 60


def scored(spark, **models):
    """Build a prediction log from each model's (score, label) pairs, spread over five days."""
    return log(
        spark,
        [
            make_log_record(i, score, label, at=i % 5 * MINUTES_PER_DAY, model=model)
            for model, pairs in models.items()
            for i, (score, label) in enumerate(pairs)
        ],
    )


def make_score_label_pairs(count, seed, transform=lambda risk: risk, fraud_scale=0.5):
    rng = random.Random(seed)
    risks = [rng.random() for _ in range(count)]
    return [
        (transform(risk), int(rng.random() < fraud_scale * risk**3)) for risk in risks
    ]


def test_ties_get_half_credit_and_average_precision_is_not_interpolated(spark):
    pairs = [
        (0.9, 1),
        (0.8, 0),
        (0.8, 1),
        (0.6, 0),
        (0.4, 1),
        (0.3, 0),
        (0.1, 0),
        (0.1, 0),
    ]
    expected = (3, 2, 1, 2, 0.5, 2 / 3, 4 / 7, 12.5 / 15, (1 + 2 / 3 + 3 / 5) / 3)
    assert_same_rows(evaluate(scored(spark, m=pairs)), [expected])


def test_metrics_handle_single_class_and_empty_input(spark):
    log_df = scored(spark, no_fraud=[(0.1, 0)], all_fraud=[(0.9, 1)])
    assert_same_rows(
        evaluate(log_df, ["model_name"]),
        [
            ("no_fraud", 1, 0, 0, 0, 0.0, 0.0, 0.0, None, None),
            ("all_fraud", 0, 0, 0, 1, 1.0, 1.0, 1.0, None, 1.0),
        ],
    )
    assert_same_rows(
        evaluate(log_df.filter("fraud_score > 1")),
        [(0, 0, 0, 0, 0.0, 0.0, 0.0, None, None)],
    )


def test_best_thresholds_breaks_ties_by_lowest_threshold(spark):
    log_df = scored(
        spark,
        tie=[(0.9, 1), (0.8, 0), (0.7, 0), (0.6, 1), (0.5, 0)],
        no_fraud=[(0.3, 0), (0.2, 0)],
    )
    best_df = best_thresholds(
        class_counts_by_score(log_df, ["model_name"]), ["model_name"]
    )
    assert_same_rows(
        best_df.select("model_name", "threshold"), [("tie", 0.6), ("no_fraud", 0.2)]
    )


def test_evaluations_are_appended_to_run_table(spark, tmp_path):
    for pairs in ([(0.9, 1)], [(0.9, 0)]):
        jobs.record_evaluation(scored(spark, m=pairs), tmp_path)
    runs = RunTable(spark, tmp_path).read().orderBy("recorded_at").collect()
    assert [(run.run_name, run.tp, run.fp) for run in runs] == [
        ("m", 1, 0),
        ("m", 0, 1),
    ]


def test_summaries_stay_small_and_accurate_for_skewed_scores(spark, tmp_path):
    transforms = {
        "near_zero": lambda risk: risk * 1e-200,
        "near_one": lambda risk: 1 - (1 - risk) * 1e-9,
        "narrow": lambda risk: 0.5 + risk * 1e-10,
        "tied": lambda risk: int(risk * 4) / 4,
    }
    models = {
        name: make_score_label_pairs(25_000, 1, transform, fraud_scale=1)
        for name, transform in transforms.items()
    }
    models["no_fraud"] = [(0.2, 0), (0.7, 0)]
    summaries_df = jobs.summarise_scores(scored(spark, **models), tmp_path)
    assert summaries_df.agg(F.max("bin_no")).first()[0] <= 2 * (
        score_summaries.FRAUD_QUANTILES + 1
    )

    aucs = {
        row.model_name: row
        for row in score_summaries.estimate_auc_metrics(summaries_df).collect()
    }
    best = {
        row.model_name: row
        for row in score_summaries.estimate_best_thresholds(summaries_df).collect()
    }
    for name, pairs in models.items():
        scores, labels = map(np.array, zip(*pairs))
        assert aucs[name].roc_auc == pytest.approx(
            brute_force.roc_auc(scores, labels), abs=0.001
        )
        assert aucs[name].average_precision == pytest.approx(
            brute_force.average_precision(scores, labels), abs=0.006
        )
        flagged = labels[scores >= best[name].threshold]
        assert (best[name].tp, best[name].fp) == (
            flagged.sum(),
            len(flagged) - flagged.sum(),
        )
        exact_f1 = max(
            (brute_force.f1(scores, labels, t) for t in set(scores[labels == 1])),
            default=0,
        )
        assert best[name].f1 == pytest.approx(exact_f1, abs=0.002)


def test_incremental_summaries_retain_all_days_and_stay_accurate(spark, tmp_path):
    # The first two days' scores are all low, so their bin boundaries do not suit the later days.
    pairs = [
        (score / 50 if n % 5 < 2 else score, label)
        for n, (score, label) in enumerate(make_score_label_pairs(2000, 2))
    ]
    log_df = scored(spark, m=pairs)
    is_early = col("scored_at") < "2025-03-11"
    scores, labels = map(np.array, zip(*pairs))
    jobs.summarise_scores(log_df.filter(is_early), tmp_path)
    for day_filter in (~is_early, is_early):
        actual = score_summaries.estimate_auc_metrics(
            jobs.summarise_scores(log_df.filter(day_filter), tmp_path)
        ).first()
        assert (actual.frauds, actual.frauds + actual.legitimate) == (
            labels.sum(),
            len(labels),
        )
        assert actual.roc_auc == pytest.approx(
            brute_force.roc_auc(scores, labels), abs=0.001
        )
        assert actual.average_precision == pytest.approx(
            brute_force.average_precision(scores, labels), abs=0.006
        )


def test_prediction_log_estimates_match_reference_sql(spark, data_dir):
    exact_metrics = {
        record["model_name"]: record
        for record in fetch_sql_records(data_dir, "evaluation_report")
    }
    best_f1 = {
        record["model_name"]: record["f1"]
        for record in fetch_sql_records(data_dir, "best_threshold")
    }
    approx_f1 = {
        row.model_name: row.f1
        for row in queries.approx_best_threshold(spark, data_dir).collect()
    }
    assert approx_f1 == pytest.approx(best_f1, abs=0.002)
    for row in queries.approx_ranking_areas(spark, data_dir).collect():
        expected = exact_metrics[row.model_name]
        assert row[3:] == pytest.approx(
            (expected["roc_auc"], expected["average_precision"]), abs=0.001
        )
    intervals = queries.metric_confidence_intervals(spark, data_dir).collect()
    assert len(intervals) == 4 * len(exact_metrics)
    for row in intervals:
        assert row.lower <= row.estimate <= row.upper
        assert row.estimate == pytest.approx(exact_metrics[row.model_name][row.metric])


def compute_bootstrap_metrics(pairs, resamples=4000):
    scores, labels = map(np.array, zip(*pairs))
    metrics = {"precision": [], "recall": [], "f1": [], "average_precision": []}
    for indices in np.random.default_rng(0).integers(
        len(pairs), size=(resamples, len(pairs))
    ):
        is_flagged = scores[indices] >= 0.5
        is_fraud = labels[indices] == 1
        metrics["precision"].append(
            (is_flagged & is_fraud).sum() / max(is_flagged.sum(), 1)
        )
        metrics["recall"].append((is_flagged & is_fraud).sum() / max(is_fraud.sum(), 1))
        metrics["f1"].append(brute_force.f1(scores[indices], labels[indices], 0.5))
        if is_fraud.any():
            metrics["average_precision"].append(
                brute_force.average_precision(scores[indices], labels[indices])
            )
    return metrics


def test_confidence_intervals_match_row_level_bootstrap(spark):
    models = {
        "many": make_score_label_pairs(400, 3),
        "single": [(0.9, 1)],
        "no_fraud": [(0.9, 0), (0.1, 0)],
    }
    log_df = scored(spark, **models)
    intervals = sorted(
        confidence_intervals(log_df, seed=42, steps_per_chunk=8).collect()
    )
    metrics = {name: compute_bootstrap_metrics(pairs) for name, pairs in models.items()}
    assert len(intervals) == 12
    for row in intervals:
        if values := metrics[row.model_name][row.metric]:
            p1, p5, p95, p99 = np.percentile(values, [1, 5, 95, 99])
            assert p1 <= row.lower <= p5 and p95 <= row.upper <= p99
        else:
            assert row[2:] == (None, None, None)
    rerun_df = confidence_intervals(
        log_df.repartition(3, "event_id"), seed=42, steps_per_chunk=8
    )
    assert [row[3:] for row in sorted(rerun_df.collect())] == [
        row[3:] for row in intervals
    ]


def test_isotonic_fit_matches_max_min_formula_and_calibrates_new_scores(
    spark, tmp_path
):
    pairs = make_score_label_pairs(
        600, 5, lambda risk: int(risk * 60) / 60 + 0.001, fraud_scale=1
    )
    fit = sorted(jobs.fit_calibration(scored(spark, m=pairs), tmp_path).collect())
    cum_rows, cum_frauds = (
        np.cumsum([0, *(row[name] for row in fit)])
        for name in ("predictions", "frauds")
    )
    expected = [
        max(
            min(
                (cum_frauds[end] - cum_frauds[start])
                / (cum_rows[end] - cum_rows[start])
                for end in range(i + 1, len(cum_rows))
            )
            for start in range(i + 1)
        )
        for i in range(len(fit))
    ]
    assert [row.probability for row in fit] == pytest.approx(expected)

    new_df = scored(
        spark,
        m=[(0.0, 0), *[(row.fraud_score + 0.001, 0) for row in fit]],
        other=[(1.0, 0)],
    )
    calibrated_df = calibration.apply_calibration(
        new_df, VersionedTable(spark, tmp_path).read()
    ).orderBy("fraud_score")
    assert [row.probability for row in calibrated_df.collect()] == pytest.approx(
        [expected[0], *expected, None]
    )


def test_merge_reports_is_idempotent_and_order_independent(spark, tmp_path):
    jobs.initialize_graded_predictions(
        log(
            spark,
            [
                make_log_record("a", 0.9, 0),
                make_log_record("b", 0.1, 1),
                make_log_record("c", 0.1, 2),
            ],
        ),
        tmp_path,
    )
    newer_df = reports(
        spark,
        [report(2, "a", 1, at=5), report(3, "a", 9, at=9), *[report(4, None, 1)] * 2],
    )
    older_df = reports(
        spark,
        [report(1, "a", 0, at=5), report(7, "a", 0, at=1), report(5, "unknown", 1)],
    )
    for batch_df, name in (
        (newer_df, "newer"),
        (older_df, "older"),
        (newer_df, "newer"),
    ):
        graded_df = jobs.merge_reports(batch_df, tmp_path, name)
        assert_same_rows(
            graded_df.select(
                "event_id", "final_label", "label_source", "report_id", "outcome"
            ),
            [
                ("a", 1, "report", 2, "tp"),
                ("b", 1, "log", None, "fn"),
                ("c", None, "none", None, None),
            ],
        )
    assert_same_rows(
        AppendTable(spark, tmp_path / "unmatched").read().select("report_id"),
        [(4,), (5,)],
    )


@pytest.mark.parametrize("count", [0, 1500])
def test_trailing_quality_matches_per_window_evaluation_with_ties_duplicates_and_nulls(
    spark, count
):
    rng, records = random.Random(3), []
    for i in range(count):
        edge_case_score = rng.choice(
            [None, float("nan"), float("inf"), -0.0, 0.0, 0.25]
        )
        score = rng.choices(
            [rng.random(), round(rng.random(), 2), edge_case_score], [6, 3, 1]
        )[0]
        label = int(rng.random() < 0.05)
        day = rng.choice([0, 1, 2, 6, 7, 8, 20])
        model = rng.choice("ab")
        decision = rng.choice([True, False, None])
        records.append(
            make_log_record(
                i,
                0,
                label,
                day * MINUTES_PER_DAY,
                model,
                fraud_score=score,
                is_fraud=decision,
            )
        )
    log_df = log(spark, records + records[:50])
    windowed_df = log_df.withColumn("age", explode(sequence(lit(0), lit(6))))
    windowed_df = windowed_df.withColumn(
        "day", date_add(col("scored_at").cast("date"), "age")
    )
    keys = ["model_name", "day"]
    expected_df = evaluate(windowed_df, keys).join(
        windowed_df.filter("age = 0"), keys, "left_semi"
    )
    assert_same_rows(breakdowns.trailing_quality(log_df).drop("day_rows"), expected_df)


def test_trailing_quality_aggregates_by_score_range(spark, monkeypatch):
    original_step_tallies = breakdowns.step_tallies
    row_counts = []

    def step_tallies_spy(counts_df, period):
        row_counts.append(counts_df.count())
        return original_step_tallies(counts_df, period)

    monkeypatch.setattr(breakdowns, "step_tallies", step_tallies_spy)
    log_df = log(
        spark, [make_log_record(n, n / 5000, int(n % 500 == 0)) for n in range(5000)]
    )
    assert breakdowns.trailing_quality(log_df).first().day_rows == 5000
    boundary_ids = {
        int(row.event_id)
        for row in stretches._with_band(log_df).filter("band IS NULL").collect()
    }
    assert len(boundary_ids) < 250
    singleton_ids = boundary_ids | set(range(0, 5000, 500))
    assert row_counts == [
        len(
            list(
                itertools.groupby(
                    range(5000), lambda n: n if n in singleton_ids else None
                )
            )
        )
    ]


def test_high_frequency_score_is_excluded_from_bands(spark):
    log_df = log(
        spark, [make_log_record(n, n / 3000 if n % 3 else 0.5, 0) for n in range(3000)]
    )
    with setting(spark, "spark.sql.shuffle.partitions", "4"):
        band_sizes = dict(
            stretches._with_band(log_df).groupBy("band").count().collect()
        )
    assert band_sizes.pop(None) >= 1000 and max(band_sizes.values()) < 3000 / 4
