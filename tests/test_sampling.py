"""Tests for balanced sampling, sample publishing, and the chronological split."""

import json
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col, desc

from tests.builders import DEFAULT_PAYMENT, history, make_payment
from tests.support import fetch_sql_records
from txn_risk.jobs.history import publish_history, publish_sample
from txn_risk.operators.ordering import numbered
from txn_risk.operators.sampling import (
    ClassBalance,
    balanced_sample,
    fit_and_validation,
    split_by_time,
)
from txn_risk.operators.transactions import examples
from txn_risk.plans.ingestion.queries import publish_balanced_sample
from txn_risk.plans.ingestion.steps import encode_events
from txn_risk.sources.tables import VersionedTable
from txn_risk.sources.topics import FolderTopic


@pytest.fixture
def rows(spark):
    """Return 10,000 rows with a 5% fraud rate."""
    label = (col("id") % 20 == 0).cast("int")
    return spark.range(10_000).select(
        col("id").cast("string"), label.alias("actual_is_fraud")
    )


def collect_sample(df, seed, count=None):
    return sorted(
        balanced_sample(df, "id", seed, count).collect(), key=lambda row: row.position
    )


def test_odd_sample_size_favours_legitimate_class(rows):
    sample = collect_sample(rows, seed=1, count=5)
    assert Counter(row.actual_is_fraud for row in sample) == {1: 2, 0: 3}
    assert [row.position for row in sample] == [1, 2, 3, 4, 5]


def test_max_size_sample_is_balanced_shuffled_and_deterministic(rows, many_partitions):
    sample = collect_sample(rows, seed=1)
    assert Counter(row.actual_is_fraud for row in sample) == {1: 500, 0: 500}
    assert len({row.id for row in sample}) == 1000
    assert fmean(
        int(row.id) for row in sample if not row.actual_is_fraud
    ) == pytest.approx(5000, abs=500)
    assert fmean(row.actual_is_fraud for row in sample[:500]) == pytest.approx(
        0.5, abs=0.07
    )
    assert collect_sample(rows.orderBy(desc("id")).repartition(3), seed=1) == sample
    assert collect_sample(rows, seed=2) != sample


def test_missing_class_raises_error(rows):
    with pytest.raises(ValueError, match="both classes"):
        ClassBalance.of(rows.filter("actual_is_fraud = 0"))


@pytest.fixture
def payments(spark):
    labels = [0, 0, 0, 0, 1, 1, None, 2]
    records = [
        make_payment(f"t{n}", is_fraud=label, cc_num=n)
        for n, label in enumerate(labels)
    ]
    return history(
        spark, [*records, records[4], make_payment("invalid", is_fraud=1, amt=-1.0)]
    )


@pytest.mark.parametrize("count", [1, 6])
def test_invalid_sample_size_raises_without_publishing(
    spark, payments, tmp_path, count
):
    with pytest.raises(ValueError):
        publish_sample(payments, FolderTopic(spark, tmp_path), count, seed=1)
    assert not list(tmp_path.iterdir())


def test_published_sample_contains_exactly_the_event_fields(spark, payments, tmp_path):
    topic = FolderTopic(spark, tmp_path)
    sample = publish_sample(payments, topic, 4, seed=1).orderBy("position").collect()
    published = topic.read().orderBy("msg_partition", "msg_offset").collect()
    assert [message.msg_key.decode() for message in published] == [
        row.msg_key for row in sample
    ]
    assert {"t4", "t5"} < {row.msg_key for row in sample}
    for row, message in zip(sample, published):
        event = {
            "event_id": row.msg_key,
            **DEFAULT_PAYMENT,
            "actual_is_fraud": row.actual_is_fraud,
        }
        assert json.loads(message.msg_value) == event


def test_republishing_appends_at_new_offsets(spark, payments, tmp_path):
    topic = FolderTopic(spark, tmp_path / "topic")
    assert [publish_history(payments, topic, tmp_path) for _ in range(2)] == [8, 8]
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 16
    assert (
        VersionedTable(spark, tmp_path / "quarantine").read().first().trans_num
        == "invalid"
    )


def test_split_by_time_breaks_timestamp_ties_by_trans_num(spark, many_partitions):
    tied = [
        make_payment(
            f"t{n}", trans_date_trans_time="2025-01-02" + " T"[n % 2] + "10:00:00"
        )
        for n in range(6)
    ]
    earliest = make_payment("z", trans_date_trans_time="2025-01-02T09:59:59.9+09:00")
    split_rows = (
        split_by_time(examples(history(spark, [*tied, earliest]), "transaction_time"))
        .orderBy("position")
        .collect()
    )
    assert [row.trans_num for row in split_rows] == [
        "z",
        "t0",
        "t1",
        "t2",
        "t3",
        "t4",
        "t5",
    ]
    assert [row.split for row in split_rows] == ["fit"] * 5 + ["validation"] * 2


@pytest.mark.parametrize(
    ("per_day", "sorted_rows"), [((9, 9, 3), 9), ((8, 2), 2), ((7, 2, 1), 2), ((1,), 1)]
)
def test_split_point_search_sorts_only_boundary_day(
    spark, many_partitions, monkeypatch, per_day, sorted_rows
):
    row_counts = []

    def numbered_spy(df, *args):
        row_counts.append(df.count())
        return numbered(df, *args)

    records = [
        make_payment(
            f"{-n}/{day}",
            trans_date_trans_time=f"{day} {('23:59:59.999999', '00:00:00')[n % 2]}",
        )
        for day, count in zip(("1969-12-31", "1970-01-01", "2025-03-09"), per_day)
        for n in range(count)
    ]
    examples_df = examples(history(spark, records), "transaction_time")
    expected = sorted(split_by_time(examples_df).select("split", "trans_num").collect())
    monkeypatch.setattr("txn_risk.operators.sampling.numbered", numbered_spy)
    splits = zip(("fit", "validation"), fit_and_validation(examples_df))
    assert (
        sorted(
            (name, row.trans_num)
            for name, split_df in splits
            for row in split_df.collect()
        )
        == expected
    )
    assert row_counts == [sorted_rows]


def test_encoded_and_sampled_messages_match_source_payments(spark, data_dir):
    events = {
        record["event_id"]: {
            name: value for name, value in record.items() if value is not None
        }
        for record in fetch_sql_records(data_dir, "event_projection")
    }
    assert {
        key: json.loads(value)
        for key, value in encode_events(spark, data_dir).collect()
    } == events
    sample = sorted(publish_balanced_sample(spark, data_dir).collect())
    assert [row.position for row in sample] == list(range(1, 11))
    assert sorted(row.actual_is_fraud for row in sample) == [0] * 5 + [1] * 5
    assert all(json.loads(row.msg_value) == events[row.msg_key] for row in sample)
