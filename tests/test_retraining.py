"""Tests for training data selection and reuse across retraining trials. All payments are synthetic."""

import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import isnull, lit

from tests.builders import (
    history,
    at_minute,
    make_payment,
    make_random_payments,
    report,
    reports,
)
from tests.support import assert_same_rows
from txn_risk.functions.times import time_literal
from txn_risk.models.learners import TrainingSet
from txn_risk.models.stored import FraudModel
from txn_risk.operators.transactions import examples
from txn_risk.schemas import LABEL
from txn_risk.sources.registry import Registry
from txn_risk.streaming.retraining import RetrainingScorer


def test_trials_read_history_once_and_prefer_it_over_streamed_records(spark, tmp_path):
    history_records = [
        make_payment(name, amt=1.0, is_fraud=0) for name in ("a", "a", "b")
    ]
    history(spark, history_records).write.parquet(f"{tmp_path}/history")
    registry = Registry.of(spark, FraudModel("first", 0.5, alias="production"))
    scorer = RetrainingScorer(
        spark.read.parquet(f"{tmp_path}/history"),
        registry,
        "production",
        f"{tmp_path}/out",
    )
    for minute in (2, 3):
        batch_df = examples(
            history(
                spark,
                [
                    make_payment(name, amt=float(minute), is_fraud=0)
                    for name in ("b", "c")
                ],
            )
        )
        arrival_columns = {
            "arrived_at": time_literal(at_minute(minute)),
            "msg_partition": lit(0),
            "msg_offset": lit(minute),
        }
        scorer.predictions.append(
            batch_df.withColumnRenamed("trans_num", "event_id").withColumns(
                arrival_columns
            )
        )
    scorer.reports.append(
        reports(spark, [report(1, "a", 1, at=4), report(2, "c", 1, at=20)])
    )

    for minute, expected_c_label in ((10, 0), (30, 1)):
        examples_df = scorer._known_examples(at_minute(minute))
        expected = [
            ("a", 1.0, 1, True),
            ("b", 1.0, 0, True),
            ("c", 2.0, expected_c_label, False),
        ]
        assert_same_rows(
            examples_df.select("trans_num", "amt", LABEL, isnull("arrived_at")),
            expected,
        )
        assert not [path for path in examples_df.inputFiles() if "/history/" in path]


@pytest.mark.parametrize("vector", ["linear_input", "tree_input"])
def test_short_feature_vectors_are_dense_and_match_encoder_output(spark, vector):
    training_set = TrainingSet.from_history(
        history(spark, make_random_payments(100, seed=1))
    )
    actual = [
        row.features
        for row in training_set.instances(training_set.rows, vector, lit(1.0)).collect()
    ]
    expected = [
        row[vector].toArray().tolist()
        for row in training_set.preprocessor.encode(training_set.rows).collect()
    ]
    assert all(isinstance(features, DenseVector) for features in actual)
    assert [features.toArray().tolist() for features in actual] == expected
