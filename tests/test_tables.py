"""Tests for output tables, topics and the shared directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.builders import message, messages
from tests.support import assert_same_rows
from txn_risk.functions.times import as_instant, time_literal
from txn_risk.schemas import MESSAGE_SCHEMA
from txn_risk.session import get_shared_dir, create_small_dataframe
from txn_risk.sources.files import Folder
from txn_risk.sources.replay import ReplaySource
from txn_risk.sources.tables import (
    AppendTable,
    PartitionedTable,
    UpsertTable,
    VersionedTable,
    publishing,
)
from txn_risk.sources.topics import KafkaTopic, from_kafka, open_topic, to_kafka
from txn_risk.streaming.runner import StreamOptions, run_stream


def counts(spark, **counts_by_key):
    return create_small_dataframe(
        spark,
        [{"key": key, "n": n} for key, n in counts_by_key.items()],
        "key string, n bigint",
    )


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for load_id, n in (("first", 1), ("a/b", 2), ("first", 3)):
        table.append(counts(spark, a=n), load_id)
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    failing_df = spark.range(8).select(
        lit("x").alias("key"), (1 / (col("id") - 7)).cast("bigint").alias("n")
    )
    versioned_table = VersionedTable(spark, tmp_path / "v")
    append_table = AppendTable(spark, tmp_path / "a")
    for write, table in (
        (versioned_table.replace, versioned_table),
        (append_table.append, append_table),
    ):
        write(counts(spark, a=1))
        with pytest.raises(PySparkException):
            write(failing_df)
        assert_same_rows(table.read(), [("a", 1)])


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(
        Folder(spark, tmp_path), "version=1"
    ) as staging_path:
        counts(spark, slow=1).write.parquet(staging_path)
        VersionedTable(spark, tmp_path).replace(counts(spark, fast=1))
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [("fast", 1)])


def test_versions_are_sorted_numerically(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for n in range(11):
        table.replace(counts(spark, a=n))
    assert_same_rows(table.read(), [("a", 10)])


def test_partitioned_write_overwrites_only_input_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "key")
    table.replace_partitions(counts(spark, a=1, b=1))
    table.replace_partitions(counts(spark, b=2, c=2))
    assert_same_rows(table.read().select("key", "n"), [("a", 1), ("b", 2), ("c", 2)])


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        tmp_path,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        weigh_every=3,
    )
    for load_id in "1122334455":
        table.upsert(counts(spark, a=1, **{f"only {load_id}": 1}), load_id)
    assert table.stored.versions() == [1, 2, 3]
    assert_same_rows(table.read(), [("a", 5), *[(f"only {n}", 1) for n in range(1, 6)]])


def test_replay_delivers_bounded_batches_in_arrival_order(spark, tmp_path):
    replay = ReplaySource(spark, tmp_path / "topic")
    for arrivals in (range(200), range(200, 300)):
        replay.deliver(
            messages(spark, [message(-n, "e", sent=n) for n in reversed(arrivals)])
        )
    batches = []
    run_stream(
        replay.topic.stream(),
        StreamOptions(f"{tmp_path}/checkpoint"),
        lambda batch_df, _: batches.append(
            sorted(-row.msg_offset for row in batch_df.collect())
        ),
    )
    assert len(batches) == 4
    assert sum(batches, []) == list(range(300))


def test_open_topic_parses_kafka_uris(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/payments")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "payments")
    expected_options = {
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= topic.read_options(500).items()
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_from_kafka_converts_records_to_message_schema(spark):
    broker_time = datetime(2025, 3, 9, 2, 30)
    produced_df = to_kafka(
        create_small_dataframe(
            spark,
            [{"msg_key": "k", "msg_value": "é"}],
            "msg_key string, msg_value string",
        )
    )
    kafka_df = produced_df.withColumns(
        {
            "topic": lit("t"),
            "partition": lit(2),
            "offset": lit(9).cast("bigint"),
            "timestamp": as_instant(time_literal(broker_time)),
        }
    )
    consumed_df = from_kafka(kafka_df)
    assert (
        consumed_df.dtypes == create_small_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert consumed_df.first()[:5] == (b"k", "é".encode(), "t", 2, 9)
    assert consumed_df.first().msg_time > consumed_df.first().arrived_at == broker_time
    no_headers_df = kafka_df.withColumn(
        "headers", lit(None).cast(kafka_df.schema["headers"].dataType)
    )
    assert from_kafka(no_headers_df).first().msg_time == broker_time


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///scratch/"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))
