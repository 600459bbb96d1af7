"""Tests for transaction validation rules and derived features."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import history, make_payment
from txn_risk.functions import times
from txn_risk.jobs.features import write_features
from txn_risk.jobs.history import validate_history
from txn_risk.operators.transactions import (
    deduplicate_transactions,
    with_validation_errors,
    examples,
    rejected_transactions,
    screened_examples,
    valid_transactions,
)
from txn_risk.schemas import FEATURES, TRANSACTION_FIELDS
from txn_risk.session import create_small_dataframe
from txn_risk.sources.tables import VersionedTable

HALF_EARTH_CIRCUMFERENCE_KM = math.pi * 6371

VALID_VALUES = {
    "trans_date_trans_time": [
        "2024-02-29 23:59:59",
        "2025-01-01T00:00:00.123456Z",
        "2025-01-01 12:00:00-05:00",
        "0001-01-01 00:00:00",
    ],
    "category": [" ", "x" * 5000],
    "amt": [0.0, 1e300],
    "gender": ["M"],
    "city_pop": [0],
    "lat": [90.0, -90.0],
    "long": [180.0, -180.0],
    "dob": ["2030-01-01", "1582-10-10"],
    "merch_lat": [90.0],
    "merch_long": [-180.0],
}
INVALID_VALUES = {
    "trans_date_trans_time": [
        *[
            "2025",
            "2025-01-01",
            "2025-02-29 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 10:00:60",
        ],
        *[
            "2025-1-1 10:00:00",
            " 2025-01-01 10:00:00",
            "2025-01-01 10:00:00\n",
            "2025-01-01 10:00:00.1234567",
        ],
        *["2025-01-01 10:00:00+0100", "0000-01-01 10:00:00", "٢٠٢٥-01-01 10:00:00"],
    ],
    "category": [""],
    "amt": [-0.01, math.nan, math.inf],
    "gender": ["f", "F ", ""],
    "city_pop": [-1],
    "lat": [90.0001, math.nan],
    "long": [-180.0001, math.inf],
    "dob": ["1990", "1990-02-30", "1990-03-09 00:00:00", "1990-03-09\n"],
    "merch_lat": [-100.0],
    "merch_long": [181.0],
}


def test_validation_errors_identify_invalid_field(spark):
    cases = [
        (name, value, "") for name, values in VALID_VALUES.items() for value in values
    ]
    cases += [
        (name, value, name)
        for name, values in INVALID_VALUES.items()
        for value in [*values, None]
    ]
    payments_df = history(
        spark,
        [
            make_payment(f"{name}={value!r}", **{name: value})
            for name, value, _ in cases
        ],
    )
    expected = {f"{name}={value!r}": errors for name, value, errors in cases}

    assert {
        row.trans_num: row.errors
        for row in with_validation_errors(payments_df).collect()
    } == expected
    assert {row.trans_num for row in valid_transactions(payments_df).collect()} == {
        key for key, errors in expected.items() if not errors
    }
    assert {
        row.trans_num: row.errors
        for row in rejected_transactions(payments_df).collect()
    } == {key: errors for key, errors in expected.items() if errors}


def test_all_validation_errors_are_listed_in_field_order(spark):
    invalid_df = history(spark, [{"trans_num": "t", "dataset": "train", "is_fraud": 2}])
    assert screened_examples(invalid_df).first().rejected.errors == ",".join(
        [*TRANSACTION_FIELDS, "is_fraud"]
    )


def test_validation_deduplicates_valid_and_quarantined_payments(spark, tmp_path):
    records = [make_payment("ok")] * 3 + [make_payment("bad", amt=math.nan)] * 2
    validate_history(history(spark, records), tmp_path)
    valid, quarantined = (
        VersionedTable(spark, tmp_path / name)
        .read()
        .select("trans_num", "copies", "errors")
        .collect()
        for name in ("valid", "quarantine")
    )
    assert (valid, quarantined) == ([("ok", 3, "")], [("bad", 2, "amt")])


def collect_features(spark, **variants):
    payments_df = history(
        spark, [make_payment(name, **overrides) for name, overrides in variants.items()]
    )
    return {
        row.trans_num: row
        for row in deduplicate_transactions(payments_df, *FEATURES).collect()
    }


def test_time_features_use_wall_clock_time(spark):
    features = collect_features(
        spark,
        skipped_by_the_session_zone={},
        suffixed={"trans_date_trans_time": "2025-03-10T23:30:00-08:00"},
        unborn={"dob": "2025-03-10"},
    )
    dst_gap_row = features["skipped_by_the_session_zone"]
    assert (dst_gap_row.transaction_hour, dst_gap_row.day_of_week) == (2, 6)
    assert (
        dst_gap_row.customer_age == (date(2025, 3, 9) - date(1990, 3, 9)).days / 365.25
    )
    assert (
        features["suffixed"].transaction_hour,
        features["suffixed"].day_of_week,
    ) == (23, 0)
    assert features["unborn"].customer_age == -1 / 365.25


def test_merchant_distance(spark):
    antipodes = {
        f"antipode {tenths}": {
            "lat": tenths / 10,
            "long": 30.0,
            "merch_lat": -tenths / 10,
            "merch_long": -150.0,
        }
        for tenths in range(901)
    }
    features = collect_features(
        spark,
        one_degree={},
        same_place={"merch_lat": 48.0},
        date_line={"lat": 0.0, "merch_lat": 0.0, "long": 179.5, "merch_long": -179.5},
        **antipodes,
    )
    distances = {name: row.merchant_distance_km for name, row in features.items()}
    assert distances["same_place"] == 0
    assert [distances["one_degree"], distances["date_line"]] == pytest.approx(
        [HALF_EARTH_CIRCUMFERENCE_KM / 180] * 2
    )
    assert [distances[name] for name in antipodes] == pytest.approx(
        [HALF_EARTH_CIRCUMFERENCE_KM] * len(antipodes)
    )


def test_invalid_field_nulls_only_dependent_features(spark):
    features = collect_features(
        spark,
        lat={"lat": None},
        long={"long": 200.0},
        time={"trans_date_trans_time": "soon"},
    )
    null_features = {
        key: [name for name in FEATURES if row[name] is None]
        for key, row in features.items()
    }
    assert null_features == {
        "lat": ["merchant_distance_km"],
        "long": ["merchant_distance_km"],
        "time": ["transaction_hour", "day_of_week", "customer_age"],
    }


def test_feature_table_excludes_pii(spark, tmp_path):
    write_features(
        history(spark, [make_payment("t", cc_num=1, cardholder="x", street="y")]),
        tmp_path,
    )
    assert VersionedTable(spark, tmp_path).read().columns == [
        "trans_num",
        *FEATURES,
        "actual_is_fraud",
    ]


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 7, 123456),
        datetime(2025, 11, 2, 1, 30),
        datetime(1969, 12, 31, 23, 59, 58),
    ]
    df = create_small_dataframe(
        spark, [{"at": ts} for ts in timestamps], "at timestamp_ntz"
    )
    result_df = df.select(
        times.epoch_micros("at"),
        times.as_utc(times.as_instant("at")),
        times.truncate_to_hour("at"),
        times.floor_time("at", timedelta(seconds=5)),
        times.truncate_to_week("at"),
        col("at") == times.time_literal(timestamps[0]),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.replace(second=ts.second // 5 * 5, microsecond=0),
            ts.date() - timedelta(days=ts.weekday()),
            ts == timestamps[0],
        )
        for ts in timestamps
    ]


def test_screening_returns_valid_examples_and_deduplicated_rejects(spark):
    invalid_fields = {
        "amt": float("nan"),
        "lat": float("inf"),
        "dob": "1990-02-30",
        "is_fraud": 2,
    }
    payments_df = history(
        spark,
        2
        * [
            make_payment("good"),
            *(
                make_payment(name, **{name: value})
                for name, value in invalid_fields.items()
            ),
        ],
    )
    screened_df = screened_examples(payments_df)
    assert (
        screened_df.filter("rejected IS NULL").drop("rejected").collect()
        == examples(payments_df).collect()
    )
    rejected_df = screened_df.filter("rejected IS NOT NULL").select(
        "rejected.trans_num", "rejected.errors"
    )
    assert sorted(rejected_df.collect()) == [
        (name, name) for name in sorted(invalid_fields)
    ]
