"""Tests for dashboard metrics, alerts, drift, and approximate queries with no exact SQL equivalent."""

import bisect
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    history,
    log,
    make_log_record,
    message,
    messages,
    at_minute,
    make_payment,
    make_random_payments,
    table,
)
from tests.support import assert_same_rows, run_sql, fetch_sql_records
from txn_risk.jobs import monitoring as jobs
from txn_risk.jobs.features import backfill_features
from txn_risk.operators import monitoring
from txn_risk.operators.drift import weekly_psi
from txn_risk.operators.transactions import examples
from txn_risk.plans.features.queries import approx_feature_cuts
from txn_risk.plans.monitoring import queries
from txn_risk.schemas import NUMERIC_FEATURES
from txn_risk.sources.tables import VersionedTable


def errors(spark, *minutes):
    return table(
        spark,
        "scoring_errors",
        [{"failed_at": at_minute(minute)} for minute in minutes],
    )


@pytest.mark.parametrize(
    "latencies, p95",
    [
        ([0.004] * 10 + [0.01] * 6 + [0.02] * 4, 0.02125),
        ([0.0], 0.00475),
        ([99.0], 10.0),
        ([None], None),
    ],
    ids=["above all observations", "first bucket", "unbounded bucket", "untimed"],
)
def test_latency_percentile_is_interpolated_within_bucket(spark, latencies, p95):
    log_df = log(
        spark,
        [
            make_log_record("e", 0.1, 0, latency_seconds=latency)
            for latency in latencies
        ],
    )
    assert monitoring.dashboard_metrics(
        log_df, errors(spark)
    ).first().latency_p95 == pytest.approx(p95)


def test_refresh_overwrites_both_dashboard_tables(spark, tmp_path):
    jobs.refresh_dashboard(
        log(spark, [make_log_record("e", 0.9, 0)]), errors(spark, 1), tmp_path
    )
    jobs.refresh_dashboard(log(spark, []), errors(spark), tmp_path)
    assert_same_rows(
        jobs.read_dashboard(spark, tmp_path, "figures"),
        [(0, 0, 0, 0, 0, 0, None, None)],
    )
    assert jobs.read_dashboard(spark, tmp_path, "volume").count() == 0


def test_alert_episodes_span_consecutive_hours_with_error_rate_above_five_percent(
    spark,
):
    hourly_counts = {0: (18, 1), 1: (0, 5), 3: (3, 2), 4: (19, 1), 5: (0, 4)}
    predictions = [
        make_log_record(n, 0.1, 0, at=60 * hour)
        for hour, (count, _) in hourly_counts.items()
        for n in range(count)
    ]
    error_minutes = [
        60 * hour for hour, (_, count) in hourly_counts.items() for _ in range(count)
    ]
    assert_same_rows(
        monitoring.find_alert_episodes(
            log(spark, predictions), errors(spark, *error_minutes)
        ),
        [
            ("errors", datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 3), 6, 24, 1.0),
            ("errors", datetime(2025, 3, 9, 4), datetime(2025, 3, 9, 5), 2, 5, 0.4),
        ],
    )


def test_unscored_messages_are_saved_for_replay(spark, tmp_path):
    sent = [
        message(0, "scored"),
        message(1, "lost"),
        message(2, "lost", arrived=99),
        message(3, "bad", amt=-1),
    ]
    jobs.reconcile_deliveries(
        messages(spark, sent), log(spark, [make_log_record("scored", 0.1, 0)]), tmp_path
    )
    assert_same_rows(
        VersionedTable(spark, tmp_path / "unscored").read(), messages(spark, sent[1:3])
    )


def test_backfill_is_idempotent(spark, tmp_path):
    archive_df = messages(
        spark, [message(0, "booked", amt=1), message(1, "late", arrived=999, amt=2)]
    )
    for _ in range(2):
        features_df = backfill_features(
            history(spark, [make_payment("booked")]), archive_df, tmp_path
        )
        expected = [("booked", 40.0, "history"), ("late", 2.0, "topic")]
        assert_same_rows(features_df.select("event_id", "amt", "origin"), expected)


def test_psi_is_zero_for_unchanged_population_and_empty_without_baseline(spark):
    week_df = examples(history(spark, make_random_payments(300, 1))).withColumn(
        "transaction_time", lit("2025-04-02")
    )
    assert [row.psi for row in weekly_psi(week_df, week_df).collect()] == [0] * 8
    assert weekly_psi(week_df.filter("amt < 0"), week_df).count() == 0


def is_near_rank(value, ordered, fraction):
    """Return whether `value` occurs in `ordered` within n / 1000 + 1 ranks of the `fraction` quantile."""
    epsilon = abs(value) * 1e-9
    min_rank = bisect.bisect_left(ordered, value - epsilon) + 1
    max_rank = bisect.bisect_right(ordered, value + epsilon)
    rank_tolerance = len(ordered) / 1000 + 1
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= fraction * len(ordered)
        <= max_rank + rank_tolerance
    )


def test_feature_cuts_are_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    train = fetch_sql_records(data_dir, "labelled_history", "dataset = 'train'")
    values = {
        name: sorted(record[name] for record in train) for name in NUMERIC_FEATURES
    }
    rows = sorted(approx_feature_cuts(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (name, n) for name in sorted(values) for n in range(1, 256)
    ]
    assert all(
        is_near_rank(row.cut, values[row.feature], row.cut_no / 256) for row in rows
    )
    assert all(a.cut <= b.cut for a, b in zip(rows, rows[1:]) if a.feature == b.feature)
    assert {row.train_rows for row in rows} == {len(train)}


def test_latency_quantiles_are_within_rank_tolerance(spark, data_root):
    data_dir = data_root / "sf0.1"
    groups = run_sql(
        data_dir,
        "SELECT model_name, scored_at::DATE, list(latency_seconds ORDER BY latency_seconds) "
        "FROM prediction_log WHERE latency_seconds IS NOT NULL GROUP BY ALL ORDER BY ALL",
    ).fetchall()
    rows = sorted(queries.approx_latency_quantiles(spark, data_dir).collect())
    for row, (model, day, values) in zip(rows, groups, strict=True):
        assert (*row[:3], row.max_latency) == (model, day, len(values), values[-1])
        assert all(map(is_near_rank, row[3:6], [values] * 3, (0.5, 0.95, 0.99)))


def test_approx_distinct_card_counts_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    daily_cards = run_sql(
        data_dir,
        "SELECT model_name, scored_at::DATE, list(cc_num), list(cc_num) FILTER (p.is_fraud) "
        "FROM prediction_log p JOIN card_transactions ON trans_num = event_id "
        "WHERE cc_num IS NOT NULL GROUP BY ALL ORDER BY 1, 2",
    ).fetchall()
    cumulative_flagged = defaultdict(set)
    rows = sorted(queries.approx_flagged_cards(spark, data_dir).collect())
    for row, (model, day, scored, flagged) in zip(rows, daily_cards, strict=True):
        cumulative_flagged[model].update(flagged or [])
        assert row[:2] == (model, day)
        assert row[2:] == pytest.approx(
            (len(set(scored)), len(set(flagged or [])), len(cumulative_flagged[model])),
            rel=0.05,
        )
