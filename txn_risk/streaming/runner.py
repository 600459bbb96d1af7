"""Run streaming queries with exactly-once delivery of each micro-batch to every sink."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from txn_risk.session import cached, run_concurrently, is_local, get_shuffle_partitions
from txn_risk.sources.files import Folder

Sink = Callable[[DataFrame, str], object]
"""Writes a micro-batch under a load ID. Must be idempotent: repeating a load ID is a no-op."""

CONSOLE_ROWS = 20

OUT_OF_ORDER_HINT = "The input is not in arrival order: start again without a batch size, or from the output of 'replay'."

STATE_STORE_PROVIDERS = {
    "heap": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_PROGRESS_POLL_SECONDS = 1
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, batch size, trigger and state store settings for a streaming query."""

    checkpoint: str
    batch_size: int | None = None
    """Maximum number of Kafka messages or files to read per micro-batch."""
    interval: str | None = None
    """Processing-time trigger interval, e.g. '5 seconds'. By default, process the available data and stop."""
    state_store: str | None = None
    """A key of `STATE_STORE_PROVIDERS`. Defaults to the session's setting or, if unset, RocksDB on a cluster."""


def refuse_dropped_rows(progress: StreamingQueryProgress) -> None:
    """Raise if a watermark dropped rows. Jobs route late rows separately, so any dropped rows were on time."""
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        raise RuntimeError(
            f"micro-batch {progress.batchId} lost at least {dropped_count} rows that came behind the watermark. "
            + OUT_OF_ORDER_HINT
        )


def run_stream(
    stream_df: DataFrame,
    options: StreamOptions,
    *sinks: Sink,
    mode: str = "append",
    cache: bool = True,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    on_progress: Callable[[StreamingQueryProgress], object] = refuse_dropped_rows,
    rocksdb_defaults: Mapping[str, str] | None = None,
) -> list:
    """Apply `prepare` to each micro-batch, write it to all sinks, and return the recent progress reports.

    Spark commits a batch only after all sinks have returned, and replays an uncommitted batch after a
    crash. Its load ID stays the same, so sinks that already wrote it skip it and the others catch up.
    `cache` can be disabled for a stateless stream whose only sink reads each batch once.
    `on_progress` receives the report of every completed batch, and stops the stream if it raises.
    `rocksdb_defaults` apply only to this query, if it uses RocksDB and the session leaves them unset.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, batch_df = batch_df.sparkSession, prepare(batch_df)
        # The query ID is tied to the checkpoint, so streams that share an output never share a load ID.
        load_id = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:08d}"
        with cached(batch_df) if cache else nullcontext():
            if cache:
                # Force evaluation so that state is updated even when every sink skips the batch.
                batch_df.write.save(format="noop", mode="append")
            run_concurrently(
                spark, *[partial(sink, batch_df, load_id) for sink in sinks]
            )

    settings = {
        "spark.sql.shuffle.partitions": str(
            get_shuffle_partitions(stream_df.sparkSession)
        ),
        # No output waits for a watermark, so state eviction can be deferred to the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    session_provider = stream_df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    if options.state_store or not (
        session_provider or is_local(stream_df.sparkSession)
    ):
        settings[_STATE_STORE_PROVIDER_KEY] = STATE_STORE_PROVIDERS[
            options.state_store or "rocksdb"
        ]
    if (
        rocksdb_defaults
        and settings.get(_STATE_STORE_PROVIDER_KEY, session_provider)
        == STATE_STORE_PROVIDERS["rocksdb"]
    ):
        settings |= {
            name: stream_df.sparkSession.conf.get(name, value)
            for name, value in rocksdb_defaults.items()
        }
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _QUERY_START_LOCK, _override_settings(stream_df.sparkSession, settings):
        query = writer.start(checkpointLocation=options.checkpoint)
    try:
        last_reported_batch_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
            if (
                last_progress := query.lastProgress
            ) and last_progress.batchId > last_reported_batch_id:
                for progress in query.recentProgress:
                    if (
                        progress.batchId > last_reported_batch_id
                        and "addBatch" in progress.durationMs
                    ):
                        last_reported_batch_id = progress.batchId
                        on_progress(progress)
    finally:
        query.stop()
    return query.recentProgress


def pin_checkpoint_setting(
    spark: SparkSession, checkpoint_path: str, name: str, value: int
) -> int:
    """Return a setting that streaming state depends on, persisting the first run's `value` in the checkpoint."""
    folder = Folder(spark, checkpoint_path)
    if not folder.names(f"{name}="):
        (folder / f"{name}={value}").create()
    return int(folder.names(f"{name}=")[0].removeprefix(f"{name}="))


def make_transform_sink(
    transform: Callable[[DataFrame], DataFrame], sink: Sink
) -> Sink:
    """Wrap `sink` to apply `transform` to each batch before writing it."""
    return lambda batch_df, load_id: sink(transform(batch_df), load_id)


def make_single_file_sink(sink: Sink) -> Sink:
    """Wrap `sink` to coalesce each batch to one partition, so small aggregates do not produce many tiny files."""
    return make_transform_sink(lambda batch_df: batch_df.coalesce(1), sink)


def make_console_sink(max_rows: int | None = CONSOLE_ROWS) -> Sink:
    """Return a sink that prints up to `max_rows` untruncated rows per micro-batch, or all rows if None or 0."""

    def show_batch(batch_df: DataFrame, load_id: str) -> None:
        if max_rows:
            batch_df.show(max_rows, truncate=False)
        else:
            for row in batch_df.toLocalIterator():
                print(row)

    return show_batch


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored afterwards."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
