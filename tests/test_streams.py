"""Tests for streaming jobs across micro-batch boundaries, restarts and crashes. Malformed payloads are synthetic."""

import json
import os
import random
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, when

from tests import builders
from tests.builders import (
    FEATURE_VALUES,
    DEFAULT_PAYMENT,
    AmountScorer,
    make_log_record,
    message,
    at_minute,
    report,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    setting,
    fetch_sql_records,
)
from txn_risk.functions.histograms import LATENCY_HISTOGRAM, SCORE_HISTOGRAM
from txn_risk.models.stored import FraudModel, LinearTerm
from txn_risk.operators.monitoring import dashboard_metrics, histogram_rows, timed
from txn_risk.plans.streams.queries import stream_retrain_and_swap
from txn_risk.plans.streams.steps import stream_watermark
from txn_risk.schemas import INPUT_TABLE_SCHEMAS
from txn_risk.sources.files import Folder
from txn_risk.sources.inputs import get_input_path, stream_files
from txn_risk.sources.registry import Registry
from txn_risk.sources.replay import ReplaySource
from txn_risk.sources.tables import AppendTable
from txn_risk.sources.topics import FolderTopic
from txn_risk.streaming import dedup, predictions, scoring, transactions
from txn_risk.streaming.retraining import RetrainingPolicy, RetrainingScorer
from txn_risk.streaming.runner import StreamOptions, make_console_sink

MINUTES_PER_DAY = 24 * 60


class StreamHarness:
    """Manages one streaming job's directories and the sources that tests append to between runs."""

    def __init__(self, spark, base_dir):
        self.spark, self.output = spark, str(base_dir)
        self.options = StreamOptions(f"{base_dir}/checkpoint")
        self.source, self.sink = self.topic("transaction_messages"), self.topic("sink")

    def arrive(self, records, table_name="transaction_messages"):
        self.table(table_name).append(
            builders.table(self.spark, table_name, records).coalesce(2)
        )

    def scatter(self, records, table_name="transaction_messages", num_files=200):
        """Write the records in random order across many Parquet files."""
        arrow_table = builders.table(
            self.spark, table_name, random.Random(0).sample(records, len(records))
        ).toArrow()
        Path(self.output, table_name).mkdir(parents=True)
        for i in range(num_files):
            pq.write_table(
                arrow_table.take(list(range(i, len(arrow_table), num_files))),
                f"{self.output}/{table_name}/{i}.parquet",
            )

    def stream(self, table_name):
        return stream_files(
            self.spark, f"{self.output}/{table_name}", INPUT_TABLE_SCHEMAS[table_name]
        )

    def topic(self, name):
        return FolderTopic(self.spark, f"{self.output}/{name}")

    def table(self, name):
        return AppendTable(self.spark, f"{self.output}/{name}")

    def rows(self, name, *columns):
        return self.table(name).read().select(*columns)

    def published(self, *fields):
        events = [
            (row.msg_key.decode(), json.loads(row.msg_value))
            for row in self.sink.read().collect()
        ]
        assert all(key == event["event_id"] for key, event in events)
        return sorted(tuple(event.get(name) for name in fields) for _, event in events)


@pytest.fixture
def bench(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def crash_once_after(monkeypatch, target, method_name):
    """Patch a method so that its first call runs to completion and then raises."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        monkeypatch.setattr(target, method_name, original)
        raise OSError("simulated crash")

    monkeypatch.setattr(target, method_name, call_then_raise)
    return pytest.raises(StreamingQueryException, match="simulated crash")


def test_ten_minute_dedup_window_boundaries(bench):
    microsecond = 1 / 60e6
    cases = [
        (message(0, "a", 0, amt=-1), None),
        (message(1, "a", -11, arrived=0), "late"),
        (message(2, "a", 1), "kept"),
        (message(3, "a", -8, arrived=2), "repeat"),
        (message(4, "A", 2), "kept"),
        (message(5, "a", 11), "repeat"),
        (message(6, "a", 11 + microsecond), "kept"),
        (message(7, "b", 2, arrived=12 + microsecond), "late"),
        (message(8, "a", 21, arrived=31), "repeat"),
    ]
    for batch in (cases[:3], cases[3:8], cases[8:]):
        bench.arrive([msg for msg, _ in batch])
        transactions.deduplicate(bench.source, bench.sink, bench.output, bench.options)
    expected = [
        (msg["msg_offset"], disposition) for msg, disposition in cases if disposition
    ]
    assert_same_rows(bench.rows("dispositions", "msg_offset", "disposition"), expected)
    assert_same_rows(
        bench.rows("sink", "msg_value"),
        [(msg["msg_value"],) for msg, disposition in cases if disposition == "kept"],
    )
    assert_same_rows(
        bench.rows("rejects", "msg_offset", "reason"),
        [(0, "amt"), (1, "late"), (7, "late")],
    )
    totals_df = transactions.sum_outcome_counts(bench.table("counts").read())
    assert_same_rows(
        totals_df, [("invalid", 1), ("late", 2), ("kept", 3), ("repeat", 3)]
    )


def test_dispositions_match_sequential_dedup_in_arrival_order(bench):
    rng = random.Random(1)
    messages = []
    expected = []
    last_kept_times = {}
    for offset in range(1500):
        event_id = "hot" if offset % 3 == 0 else f"e{offset // 100}-{rng.randrange(20)}"
        arrival_time = offset // 4
        event_time = arrival_time - rng.choice(
            [0, 0, 1, 5, 10, 11, -3, -40 * (offset % 50 == 0)]
        )
        is_duplicate = (
            event_id in last_kept_times and event_time <= last_kept_times[event_id] + 10
        )
        disposition = (
            "late"
            if arrival_time > event_time + 10
            else "repeat" if is_duplicate else "kept"
        )
        if disposition == "kept":
            last_kept_times[event_id] = event_time
        messages.append(message(offset, event_id, event_time, arrival_time))
        expected.append((offset, disposition))
    for start, end in ((0, 301), (301, 1102), (1102, 1500)):
        bench.arrive(rng.sample(messages[start:end], end - start))
        transactions.deduplicate(bench.source, bench.sink, bench.output, bench.options)
    assert_same_rows(bench.rows("dispositions", "msg_offset", "disposition"), expected)


def test_dedup_reads_duplicate_invalid_and_late_messages_once(bench):
    duplicate = message(0, "a")
    missing_id_messages = [
        message(1, None),
        message(2, ""),
        message(3, "b") | {"msg_value": None},
    ]
    for arrivals in (
        [
            duplicate,
            duplicate,
            *missing_id_messages,
            message(4, "a", 1),
            message(5, "c", -11, arrived=1),
        ],
        [],
    ):
        bench.arrive(arrivals)
        progress = transactions.deduplicate(
            bench.source, bench.sink, bench.output, bench.options
        )
        assert sum(batch.numInputRows for batch in progress) == len(arrivals)
    expected = [(0, "kept"), (0, "repeat"), (4, "repeat"), (5, "late")]
    assert_same_rows(bench.rows("dispositions", "msg_offset", "disposition"), expected)
    assert_same_rows(bench.rows("rejects", "msg_offset"), [(1,), (2,), (3,), (5,)])
    assert_same_rows(bench.rows("sink", "msg_value"), [(duplicate["msg_value"],)])


def test_dispositions_are_attached_without_extra_read_or_shuffle(bench):
    plans = []
    bench.arrive([message(0, "a"), message(1, "b")])
    (progress,) = transactions.write_features(
        bench.source,
        bench.output,
        bench.options,
        lambda df, load_id: plans.append(get_query_plan(df, "simple")),
    )
    assert progress.numInputRows == 2
    assert "Window" in plans[0] and "Exchange" not in plans[0]


def test_dedup_evicts_expired_ids_then_raises_on_older_input():
    state = SimpleNamespace(exists=True, get=(["stale", "recent"], [69, 70], 0))
    state.update = lambda value: setattr(state, "get", value)

    def run_dedup(event_time, arrival_time):
        record = {
            "event_id": "new",
            "msg_time": event_time,
            "arrived_at": arrival_time,
            "msg_partition": 0,
            "msg_offset": 0,
        }
        return list(
            dedup._deduplicate_shard(
                iter([pd.DataFrame([record])]), state, window=10, retention=30
            )
        )

    run_dedup(95, 100)
    assert state.get == (["recent", "new"], [70, 95], 69)
    with pytest.raises(RuntimeError, match="not in arrival order"):
        run_dedup(79, 80)


def test_dedup_candidates_prune_hot_key_and_exclude_payload(spark):
    messages = [message(n, "ignored", sent=n % 7, arrived=8) for n in range(3000)]
    event_id = when(col("msg_offset") % 3 == 0, "hot").otherwise(
        col("msg_offset").cast("string")
    )
    batch_df = builders.messages(spark, messages).withColumns(
        {"event_id": event_id, "disposition": lit(None)}
    )
    candidates_df = dedup.select_dedup_candidates(batch_df.repartition(4))
    assert candidates_df.columns == [
        "event_id",
        "msg_time",
        "arrived_at",
        "msg_partition",
        "msg_offset",
    ]
    assert (
        candidates_df.where("event_id = 'hot'").count() <= 4 * 7
        and candidates_df.where("event_id != 'hot'").count() == 2000
    )


def test_many_unordered_files_match_single_batch_results(spark, bench):
    bench.scatter([message(n, f"e{n // 2}", n) for n in range(600)])
    transactions.deduplicate(bench.source, bench.sink, bench.output, bench.options)
    expected = [(n, "repeat" if n % 2 else "kept") for n in range(600)]
    assert_same_rows(bench.rows("dispositions", "msg_offset", "disposition"), expected)

    bench.scatter(
        [make_log_record(n, 0.9, None, at=n * MINUTES_PER_DAY) for n in range(400)],
        "prediction_log",
    )
    bench.scatter(
        [report(n, str(n), 1, at=(n + 1) * MINUTES_PER_DAY) for n in range(400)],
        "label_reports",
    )
    hourly_path = f"{bench.output}/hours"
    predictions.track_hourly_metrics(
        bench.stream("prediction_log"),
        hourly_path,
        StreamOptions(f"{hourly_path}-checkpoint"),
    )
    assert (
        predictions.open_hourly_metrics_table(spark, hourly_path)
        .read()
        .agg(F.sum("predictions"))
        .first()[0]
        == 400
    )
    rocksdb_options = StreamOptions(
        f"{bench.output}/match-checkpoint", state_store="rocksdb"
    )
    streams = bench.stream("prediction_log"), bench.stream("label_reports")
    predictions.match_reports(*streams, bench.output, rocksdb_options, salts=2)
    assert_same_rows(bench.rows("matches", "report_id"), [(n,) for n in range(400)])


def test_on_time_row_behind_watermark_fails_job(bench):
    def run_job(event_time):
        bench.arrive([make_log_record("a", 0.1, 0, at=event_time)], "prediction_log")
        predictions.track_hourly_metrics(
            bench.stream("prediction_log"), f"{bench.output}/hours", bench.options
        )

    run_job(5 * MINUTES_PER_DAY)
    run_job(6 * MINUTES_PER_DAY)
    with pytest.raises(
        RuntimeError, match="lost at least 1 rows.*not in arrival order"
    ):
        run_job(0)


def test_file_with_old_mtime_is_read_after_restart(bench):
    bench.arrive([message(0, "a")])
    transactions.archive(bench.source, f"{bench.output}/archive", bench.options)
    load_path = bench.table("transaction_messages").append(
        builders.messages(bench.spark, [message(1, "b")])
    )
    for file in Path(load_path).iterdir():
        os.utime(file, (0, time.time() - 30 * MINUTES_PER_DAY * 60))
    transactions.archive(bench.source, f"{bench.output}/archive", bench.options)
    assert_same_rows(bench.rows("archive", "msg_offset"), [(0,), (1,)])


def test_replay_uses_single_batch_when_storage_cannot_set_mtimes(bench, monkeypatch):
    monkeypatch.setattr(Folder, "stamp", lambda *args: None)
    replay = ReplaySource(bench.spark, f"{bench.output}/replay")
    replay.deliver(
        builders.messages(bench.spark, [message(n, "a", n) for n in range(50)])
    )
    assert replay.topic.files_per_batch is None and replay.topic.read().count() == 50


def test_builtin_watermark_drops_and_counts_late_and_duplicate_messages(bench):
    batches = [
        [
            message(0, "a"),
            message(1, "a", 1),
            message(2, "future", 9 * MINUTES_PER_DAY, arrived=2),
        ],
        [message(3, "b", 100)],
        [message(4, "c", 200)],
        [
            message(5, "late", 50, arrived=201),
            message(6, "a", 201),
            message(7, "c", 202),
        ],
    ]
    for arrivals in batches:
        bench.arrive(arrivals)
        transactions.deduplicate_within_watermark(
            bench.source, bench.sink, bench.output, bench.options
        )
    forwarded_ids = sorted(
        json.loads(row.msg_value)["event_id"] for row in bench.sink.read().collect()
    )
    assert forwarded_ids == ["a", "a", "b", "c", "future"]
    counts_df = bench.rows(
        "counts", "batch_no", "dropped_by_watermark", "dropped_as_repeats"
    )
    assert_same_rows(counts_df, [(0, 0, 1), (1, 0, 0), (2, 0, 0), (3, 1, 1)])


def test_watermark_query_accounts_for_every_valid_message(spark, data_root):
    result_df = stream_watermark(spark, data_root / "sf0.1")
    assert_matches_sql(
        result_df.select("event_id", "messages"),
        data_root / "sf0.1",
        "valid_message_counts",
    )
    totals_df = result_df.groupBy("dropped_by_watermark", "dropped_as_repeats").sum(
        "messages", "forwarded"
    )
    ((num_late, num_duplicates, num_messages, num_forwarded),) = totals_df.collect()
    assert (
        num_late > 0
        and num_duplicates > 0
        and num_messages == num_forwarded + num_late + num_duplicates
    )


def test_console_sink_respects_optional_row_limit(spark, capsys):
    df = spark.range(30).select(concat(lit("payment-"), "id"))
    for max_rows, expected in ((3, 3), (None, 30)):
        make_console_sink(max_rows)(df.toDF("id"), "load")
        assert capsys.readouterr().out.count("payment-") == expected


def test_recovers_from_crash_between_sinks_without_duplicates(bench, capsys):
    def failing_sink(df, load_id):
        raise OSError("simulated crash")

    topic_sink = transactions.make_feature_topic_sink(bench.sink)
    table_sink = bench.table("typed").append
    long_text = "é" * 300
    bench.arrive([message(0, "a", category=long_text), message(1, "a", 1, amt=2)])
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        transactions.write_features(
            bench.source, bench.output, bench.options, topic_sink, failing_sink
        )
    assert bench.published("event_id") == [("a",)]

    bench.arrive([message(2, "a", 2), message(3, "b", 3)])
    transactions.write_features(
        bench.source,
        bench.output,
        bench.options,
        topic_sink,
        table_sink,
        make_console_sink(),
    )
    expected = [("a", long_text, 0), ("b", "books", 3)]
    assert bench.published("event_id", "category", "offset") == expected
    assert_same_rows(
        bench.rows("typed", "event_id", "category", "msg_offset"), expected
    )
    assert long_text in capsys.readouterr().out


def test_scoring_pipeline_recovers_from_crash_after_publish(bench, monkeypatch):
    def run_job():
        transactions.score_transactions(
            bench.source, AmountScorer(), bench.sink, bench.output, bench.options
        )

    bench.arrive([message(0, "a", amt=990, actual_is_fraud=1), message(1, None)])
    with crash_once_after(monkeypatch, FolderTopic, "publish"):
        run_job()
    bench.arrive([message(2, "a", 1), message(3, "b", 1, amt=100)])
    run_job()
    fields = ("event_id", "fraud_score", "is_fraud", "actual_is_fraud")
    assert bench.published(*fields) == [("a", 0.99, True, 1), ("b", 0.1, False, None)]
    totals_df = transactions.sum_outcome_counts(bench.table("counts").read())
    assert_same_rows(
        totals_df, [("fraud", 1), ("legitimate", 1), ("invalid", 1), ("repeat", 1)]
    )


def test_ingest_resumes_from_checkpoint(bench):
    malformed = message(1, "x") | {"msg_value": b"\xff{"}
    for arrivals in (
        [message(0, "a", amt=-5), malformed],
        [message(2, "a", amt="5")],
        None,
    ):
        if arrivals:
            bench.arrive(arrivals)
        transactions.ingest(bench.source, bench.output, bench.options)
    assert_same_rows(
        bench.rows("events", "msg_offset", "event_id", "amt"),
        [(0, "a", -5.0), (2, "a", None)],
    )
    assert_same_rows(
        bench.rows("rejects", "msg_offset", "reason", "msg_value"),
        [(1, "malformed", b"\xff{")],
    )


def make_feature_message(offset, event_time=0.0, **overrides):
    return message(offset, f"e{offset}", event_time, fields=FEATURE_VALUES, **overrides)


def test_scoring_reports_all_missing_features_and_continues(bench):
    for msg in (
        make_feature_message(0, customer_age=None, city_pop=1.5),
        make_feature_message(1, amt=-10, gender="X"),
    ):
        bench.arrive([msg])
        scoring.score_features(
            bench.source, AmountScorer(), bench.sink, bench.output, bench.options
        )
    assert bench.published("event_id", "fraud_score") == [("e1", -0.01)]
    assert_same_rows(
        bench.rows("rejects", "msg_offset", "reason"), [(0, "city_pop,customer_age")]
    )


def test_logged_latency_measures_scoring_time_not_message_age(bench):
    class SlowScorer(AmountScorer):
        def score(self):
            def delay(amounts: pa.Array) -> pa.Array:
                time.sleep(1.2)
                return amounts

            return arrow_udf(delay, "double")("amt") / 1000

    bench.arrive([make_feature_message(0), make_feature_message(1)])
    start_time = time.perf_counter()
    scoring.score_features(
        bench.source, SlowScorer(), bench.sink, bench.output, bench.options
    )
    elapsed = time.perf_counter() - start_time
    predictions.write_prediction_log(
        bench.sink,
        f"{bench.output}/log",
        StreamOptions(f"{bench.output}/log-checkpoint"),
    )
    log_df = bench.table("log").read()
    assert all(
        1.2 <= row.latency_seconds < elapsed < row.message_age_seconds
        for row in log_df.collect()
    )
    assert (
        dashboard_metrics(log_df, bench.table("rejects").read()).first().latency_p95 > 1
    )


def test_streaming_histograms_match_batch_after_crash_and_restart(
    spark, bench, monkeypatch
):
    rng = random.Random(1)
    path = f"{bench.output}/histograms"
    table = predictions.open_histogram_table(spark, path)

    def run_job():
        latencies = rng.choices([None, 0.005, 0.3, 20.0], k=40)
        rows = [
            make_log_record(
                "a", rng.random(), 0, worker=rng.choice("vw"), latency_seconds=s
            )
            for s in latencies
        ]
        bench.arrive(rows, "prediction_log")
        predictions.track_histograms(
            bench.stream("prediction_log"), path, bench.options
        )

    with crash_once_after(monkeypatch, type(table), "upsert"):
        run_job()
    run_job()
    log_df = bench.table("prediction_log").read()
    scores_df = histogram_rows(
        log_df, "model_name", SCORE_HISTOGRAM, F.sum("fraud_score").alias("total")
    )
    latencies_df = histogram_rows(
        timed(log_df),
        "worker",
        LATENCY_HISTOGRAM,
        F.sum("latency_seconds").alias("total"),
    )
    assert_same_rows(
        table.read().where("series IS NOT NULL").drop("metric", "p95", "values"),
        scores_df.union(latencies_df),
    )


def test_new_model_version_is_loaded_without_restart(spark, bench, monkeypatch):
    def make_model(version, minute):
        return FraudModel(
            "flat",
            0.5,
            intercept=version - 2.5,
            alias=None,
            version=version,
            registered_at=at_minute(minute),
        )

    registry_path = f"{bench.output}/registry"
    Registry.of(spark, make_model(1, 10)).save(registry_path)
    for arrivals in ([(0, 9), (1, 10)], [(2, 19), (3, 20)]):
        messages_df = builders.messages(
            spark, [make_feature_message(*arrival) for arrival in arrivals]
        )
        bench.table("transaction_messages").append(messages_df.coalesce(1))

    original_append = AppendTable.append

    def append_then_register(table, df, load_id):
        original_append(table, df, load_id)
        if table.folder.name == "predictions":
            Registry.of(
                spark, make_model(1, 10), make_model(3, 20), make_model(2, 20)
            ).save(registry_path)

    monkeypatch.setattr(AppendTable, "append", append_then_register)
    single_file_options = StreamOptions(bench.options.checkpoint, batch_size=1)
    scoring.score_with_model_registry(
        spark, bench.source, registry_path, bench.output, single_file_options
    )
    expected = [(0, None, None), (1, 1, False), (2, 1, False), (3, 3, True)]
    assert_same_rows(
        bench.rows("predictions", "msg_offset", "model_version", "is_fraud"), expected
    )


def test_confusion_counts_persist_across_restart(spark, bench):
    table = predictions.open_confusion_table(spark, f"{bench.output}/out")
    for arrivals in (
        [make_log_record("a", 0.9, 1), make_log_record("b", 0.9, None)],
        [make_log_record("a", 0.9, 1), make_log_record("c", 0.1, 1)],
    ):
        bench.arrive(arrivals, "prediction_log")
        predictions.track_confusion_counts(
            bench.stream("prediction_log"), f"{bench.output}/out", bench.options
        )
    assert_same_rows(
        table.read().drop("model_name"),
        [("0", "0", 0), ("0", "1", 0), ("1", "0", 1), ("1", "1", 2)],
    )


def test_hourly_metrics_evict_state_without_dropping_on_time_rows(spark, bench):
    path = f"{bench.output}/hours"
    batches = [
        [
            make_log_record("a", 0.2, 0, at=14),
            make_log_record("future", 0.1, 0, at=9 * MINUTES_PER_DAY, arrived=24),
        ],
        [make_log_record("late", 0.9, 0, at=13, arrived=24)],
        [make_log_record("just in time", 0.4, 1, at=14, arrived=24)],
        [make_log_record("next day", 0.1, 0, at=MINUTES_PER_DAY)],
        [make_log_record("next day", 0.1, 0, at=MINUTES_PER_DAY)],
    ]
    for arrivals in batches:
        bench.arrive(arrivals, "prediction_log")
        progress = predictions.track_hourly_metrics(
            bench.stream("prediction_log"), path, bench.options
        )
    hourly_df = predictions.open_hourly_metrics_table(spark, path).read()
    assert_same_rows(
        hourly_df.select("hour_start", "predictions", "average_score", "late_rows"),
        [
            (at_minute(-45), 2, 0.3, 0),
            (at_minute(15), 0, None, 1),
            (at_minute(MINUTES_PER_DAY - 45), 2, 0.1, 0),
            (at_minute(9 * MINUTES_PER_DAY - 45), 1, 0.1, 0),
        ],
    )
    assert progress[-1].stateOperators[0].numRowsTotal == 2


def test_upsert_replay_after_crash_is_idempotent(spark, bench, monkeypatch):
    path = f"{bench.output}/current"
    table = predictions.open_current_predictions_table(spark, path)
    bench.arrive([make_log_record("a", 0.7, None, at=5)] * 2, "prediction_log")
    with crash_once_after(monkeypatch, type(table), "upsert"):
        predictions.upsert_predictions(
            bench.stream("prediction_log"), path, bench.options
        )
    bench.arrive(
        [make_log_record("a", 0.1, 1, at=-MINUTES_PER_DAY, arrived=6)], "prediction_log"
    )
    predictions.upsert_predictions(bench.stream("prediction_log"), path, bench.options)
    current_df = table.read().select(
        "fraud_score", "actual_is_fraud", "scored_at", "first_scored_at", "deliveries"
    )
    assert_same_rows(
        current_df, [(0.7, None, at_minute(5), at_minute(-MINUTES_PER_DAY), 3)]
    )


def test_reports_match_in_either_order_until_both_sides_expire(bench):
    prediction = make_log_record("a", 0.9, None)
    batches = [
        (
            [prediction, prediction],
            [
                report(1, "b", 0, at=1),
                report(2, "a", 1, at=-1),
                report(3, "a", 9, at=1),
            ],
        ),
        (
            [
                make_log_record("b", 0.9, None, arrived=7 * MINUTES_PER_DAY),
                make_log_record(
                    "b", 0.9, None, model="slow", arrived=7 * MINUTES_PER_DAY + 1
                ),
            ]
            + [make_log_record("clock", 0.1, None, at=37 * MINUTES_PER_DAY)],
            [report(4, "nobody", 0, at=37 * MINUTES_PER_DAY)],
        ),
        (
            [],
            [
                report(
                    5, "a", 1, at=30 * MINUTES_PER_DAY + 1, arrived=37 * MINUTES_PER_DAY
                )
            ],
        ),
        (
            [make_log_record("clock", 0.1, None, at=99 * MINUTES_PER_DAY)],
            [
                *[
                    report(
                        6, "a", 1, at=30 * MINUTES_PER_DAY, arrived=37 * MINUTES_PER_DAY
                    )
                ]
                * 2,
                report(7, "nobody", 0, at=99 * MINUTES_PER_DAY),
            ],
        ),
        ([], []),
    ]
    for new_predictions, new_reports in batches:
        bench.arrive(new_predictions, "prediction_log")
        bench.arrive(new_reports, "label_reports")
        streams = bench.stream("prediction_log"), bench.stream("label_reports")
        progress = predictions.match_reports(*streams, bench.output, bench.options)
    assert_same_rows(
        bench.rows("matches", "event_id", "report_id", "outcome"),
        [("b", 1, "fp"), ("a", 6, "tp")],
    )
    assert_same_rows(bench.rows("late", "model_name"), [("slow",)])
    state_rows_for_latest_records = 2 + 1 + predictions.MIN_MATCH_SALTS
    assert (
        sum(state.numRowsTotal for state in progress[-1].stateOperators)
        == state_rows_for_latest_records
    )


def run_matching_on_rocksdb(bench, new_predictions, new_reports):
    """Run the matching job on new rows and return the join's state metrics from the last progress update."""
    bench.arrive(new_predictions, "prediction_log")
    bench.arrive(new_reports, "label_reports")
    streams = bench.stream("prediction_log"), bench.stream("label_reports")
    options = StreamOptions(bench.options.checkpoint, state_store="rocksdb")
    with setting(bench.spark, "spark.sql.shuffle.partitions", "2"):
        progress = predictions.match_reports(*streams, bench.output, options)
    return next(
        state
        for state in progress[-1].stateOperators
        if state.operatorName == "symmetricHashJoin"
    )


def test_matching_on_rocksdb_resumes_and_evicts_state_without_tracking_row_count(
    spark, bench
):
    prediction = make_log_record("a", 0.9, None)
    null_id_prediction = make_log_record("a", 0.9, None) | {"event_id": None}
    rows_with_nulls = [
        null_id_prediction,
        make_log_record("a", 0.1, None, model=None),
        make_log_record("a", 0.9, None, scored_at=None),
    ]
    run_matching_on_rocksdb(
        bench,
        [prediction, prediction, *rows_with_nulls],
        [report(1, "b", 0, at=1), report(2, None, 1, at=1)],
    )
    run_matching_on_rocksdb(
        bench,
        [
            prediction,
            make_log_record("b", 0.9, None),
            make_log_record("clock", 0.1, None, at=99 * MINUTES_PER_DAY),
        ],
        [
            report(1, "b", 0, at=1),
            report(3, "a", 1, at=2),
            report(4, "nobody", 0, at=99 * MINUTES_PER_DAY),
        ],
    )
    join_metrics = run_matching_on_rocksdb(bench, [], [])
    expected = [("b", "m", 1, "fp"), ("a", "m", 3, "tp"), ("a", None, 3, "fn")]
    assert_same_rows(
        bench.rows("matches", "event_id", "model_name", "report_id", "outcome"),
        expected,
    )
    assert join_metrics.numRowsRemoved == 3 + 2 * predictions.MIN_MATCH_SALTS
    assert join_metrics.numRowsTotal <= 0
    assert all(
        spark.conf.get(key, None) is None for key in predictions.MATCH_ROCKSDB_DEFAULTS
    )


def test_matching_tracks_state_row_count_when_enabled_in_session(spark, bench, request):
    track_rows_key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    request.addfinalizer(lambda: spark.conf.unset(track_rows_key))
    spark.conf.set(track_rows_key, "true")
    assert (
        run_matching_on_rocksdb(
            bench, [make_log_record("a", 0.9, None)], []
        ).numRowsTotal
        == 1
    )
    spark.conf.unset(track_rows_key)
    run_matching_on_rocksdb(
        bench, [make_log_record("a", 0.9, None)], [report(1, "a", 1, at=1)]
    )
    assert_same_rows(bench.rows("matches", "event_id", "report_id"), [("a", 1)])


def test_scorer_promotes_better_model_and_keeps_it_after_restart(spark, bench):
    inverted_model = FraudModel(
        "backwards",
        0.5,
        terms=(LinearTerm("amt", None, 0, 100, -1.0),),
        alias="production",
        version=4,
    )
    history_df = builders.history(spark, builders.make_random_payments(400, seed=1))
    policy = RetrainingPolicy(period=timedelta(hours=1))

    def run_job(payments, at, with_reports):
        payloads = [
            {name: record[name] for name in DEFAULT_PAYMENT} for record in payments
        ]
        bench.arrive(
            [
                message(at + n, f"e{at + n}", at, fields=payload)
                for n, payload in enumerate(payloads)
            ]
        )
        label_reports = [
            report(at + n, f"e{at + n}", record["is_fraud"], at)
            for n, record in enumerate(payments)
        ]
        bench.arrive(label_reports if with_reports else [], "label_reports")
        scorer = RetrainingScorer(
            history_df,
            Registry.of(spark, inverted_model),
            "production",
            bench.output,
            policy,
        )
        scorer.run(bench.source.stream(), bench.stream("label_reports"), bench.options)
        return scorer

    run_job(builders.make_random_payments(200, seed=2), at=0, with_reports=True)
    scorer = run_job(
        builders.make_random_payments(50, seed=3), at=1000, with_reports=False
    )
    (trial,) = scorer.trials.read().where("model_version IS NOT NULL").collect()
    assert (trial.promoted, trial.train_rows, trial.holdout_rows) == (True, 400, 200)
    assert trial.average_precision > 0.3 > trial.incumbent_average_precision
    assert_same_rows(
        scorer.predictions.read().groupBy("model_version").count(), [(4, 200), (5, 50)]
    )
    assert trial.held_at == at_minute(975)
    registry = Registry.open(spark, f"{bench.output}/registry")
    assert (registry.load("production").version, registry.load_version(4).alias) == (
        5,
        None,
    )


def test_retraining_swaps_model_at_same_offset_regardless_of_batch_size(
    spark, tmp_path
):
    inverted_model = FraudModel(
        "backwards",
        0.5,
        terms=(LinearTerm("amt", None, 0, 100, -1.0),),
        alias="production",
        version=4,
    )
    payments = list(enumerate(builders.make_random_payments(450, seed=2)))
    messages = [
        message(
            n,
            f"e{n}",
            15 + n / 2.5,
            fields={name: row[name] for name in DEFAULT_PAYMENT},
        )
        for n, row in payments
    ]
    tables = {
        "card_transactions": builders.make_random_payments(400, seed=1),
        "transaction_messages": messages,
        "label_reports": [
            report(n, f"e{n}", row["is_fraud"], 16 + n / 2.5) for n, row in payments
        ],
        "model_registry": [inverted_model.to_record()],
    }
    for name, records in tables.items():
        builders.table(spark, name, records).write.parquet(
            get_input_path(tmp_path, name)
        )
    policy = RetrainingPolicy(period=timedelta(hours=1))
    large_batch_versions, small_batch_versions = (
        dict(
            stream_retrain_and_swap(spark, tmp_path, policy, num_batches)
            .select("msg_offset", "model_version")
            .collect()
        )
        for num_batches in (1, 4)
    )
    assert (
        large_batch_versions == small_batch_versions
        and len(large_batch_versions) == 450
    )
    assert (
        large_batch_versions[0],
        large_batch_versions[149],
        large_batch_versions[150],
    ) == (4, 4, 5)


def test_retraining_on_archive_scores_kept_messages_once_with_monotonic_versions(
    spark, data_root
):
    data_dir = data_root / "sf0.001"
    rows = sorted(stream_retrain_and_swap(spark, data_dir).collect())
    deduplicated = fetch_sql_records(data_dir, "stream_dedup", "disposition = 'kept'")
    assert_same_rows(
        [row[1:3] for row in rows],
        [(record["msg_partition"], record["msg_offset"]) for record in deduplicated],
    )
    versions = [row.model_version for row in rows]
    assert versions == sorted(versions)
