"""Stateful message deduplication within a ten-minute window.

Spark's `dropDuplicatesWithinWatermark` keeps an arbitrary duplicate, and both its late-data handling
and its state eviction depend on micro-batch boundaries. Here the result depends only on the messages:
processed in arrival order, a message is a duplicate if it was sent at most ten minutes after the last
kept message with the same id.

Only the ids, timestamps, partitions and offsets of candidate messages reach the stateful operator. All
other data stays in the JVM and is matched to the resulting keep markers afterwards. Ids are hashed into
shards with one state row each, so the Python function is called once per shard rather than once per id.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txn_risk.functions.times import epoch_micros, from_epoch_micros
from txn_risk.operators.messages import LATENESS_ALLOWANCE
from txn_risk.operators.rows import with_column_evaluated_once
from txn_risk.schemas import ARRIVAL_ORDER_COLUMNS
from txn_risk.session import get_shuffle_partitions
from txn_risk.streaming.runner import OUT_OF_ORDER_HINT, pin_checkpoint_setting

KEPT = "kept"
REPEAT = "repeat"
LATE = "late"
INVALID = "invalid"

DEDUP_WINDOW = timedelta(minutes=10)
SHARDS_PER_PARTITION = 4

MAX_PARTITION_LAG = timedelta(minutes=10)
"""Extra state retention, in case one topic partition lags behind the others."""

_TIMESTAMP_COLUMNS = ("msg_time", "arrived_at")
_DEDUP_COLUMNS = ["event_id", "msg_time", *ARRIVAL_ORDER_COLUMNS]
_MICROSECOND = timedelta(microseconds=1)
_MIN_TIMESTAMP_MICROS = -(2**62)


def with_keep_markers(
    messages: DataFrame, checkpoint: str, window: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Add a keep marker row to the stream for each non-duplicate message whose `disposition` is null.

    `apply_verdicts` merges the markers into their messages in each micro-batch. The shuffle it requires happens
    here and also feeds the stateful operator, so `messages` is read and decoded once. Drop unused columns
    beforehand: dropping them from the result would make Spark compute `messages` twice.
    """
    retention = window + LATENESS_ALLOWANCE + MAX_PARTITION_LAG
    deduplicate = partial(
        _deduplicate_shard,
        window=window // _MICROSECOND,
        retention=retention // _MICROSECOND,
    )
    spark = messages.sparkSession
    num_shards = pin_checkpoint_setting(
        spark,
        checkpoint,
        "shards",
        SHARDS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    shuffled = messages.repartition(*_DEDUP_COLUMNS)
    # Streams cannot be cached, and two branches reuse a shuffle only if neither pushes filters or projections below it.
    candidates = select_dedup_candidates(
        with_column_evaluated_once(shuffled, "message", struct("*")).select("message.*")
    )
    markers = (
        candidates.withColumn("shard", pmod(xxhash64("event_id"), lit(num_shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            lambda _, frames, state: deduplicate(frames, state),
            outputStructType=candidates.schema,
            stateStructType="event_ids array<string>, kept_at array<bigint>, last_forgotten bigint",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .withColumns(
            {
                "disposition": lit(KEPT),
                **{name: from_epoch_micros(name) for name in _TIMESTAMP_COLUMNS},
            }
        )
    )
    # The markers come first, because Spark plans the first input of a union differently from the others.
    return (
        markers.repartition(*_DEDUP_COLUMNS)
        .unionByName(shuffled, allowMissingColumns=True)
        .select(*messages.columns)
    )


def apply_verdicts(batch: DataFrame) -> DataFrame:
    """Reduce a `with_keep_markers` micro-batch to one row per message.

    A null `disposition` becomes 'kept' if the message has a keep marker and 'repeat' otherwise.
    """
    is_marker = col("disposition").eqNullSafe(KEPT)
    message_window = Window.partitionBy(*_DEDUP_COLUMNS).orderBy(
        ~is_marker, "disposition"
    )
    disposition = coalesce(
        "disposition", when(lag(is_marker).over(message_window), KEPT).otherwise(REPEAT)
    )
    return batch.withColumn("disposition", when(~is_marker, disposition)).where(
        col("disposition").isNotNull()
    )


def select_dedup_candidates(messages: DataFrame) -> DataFrame:
    """Select the deduplication columns of messages whose `disposition` is null.

    Definite duplicates are dropped before the shuffle by shard, so a hot key cannot overload one task.
    """
    pending = messages.where(col("disposition").isNull()).select(*_DEDUP_COLUMNS)
    micros_df = pending.withColumns(
        {name: epoch_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    return micros_df.mapInPandas(
        lambda frames: (_filter_increasing_times(pdf)[0] for pdf in frames),
        micros_df.schema,
    )


def _filter_increasing_times(messages: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Keep messages sent later than all earlier arrivals with the same id; the rest are always duplicates.

    Return them sorted by id code and arrival order, along with each row's factorised id code.
    """
    id_codes = pd.factorize(messages["event_id"])[0]
    sort_indices = np.lexsort(
        [
            *(messages[name].to_numpy() for name in reversed(ARRIVAL_ORDER_COLUMNS)),
            id_codes,
        ]
    )
    time_ranks = np.unique(messages["msg_time"].to_numpy(), return_inverse=True)[1]
    running_max = np.maximum.accumulate(
        (id_codes * len(id_codes) + time_ranks)[sort_indices]
    )
    increasing_indices = sort_indices[np.diff(running_max, prepend=-1) > 0]
    return messages.iloc[increasing_indices], id_codes[increasing_indices]


def _deduplicate_shard(
    frames: Iterator[pd.DataFrame], state: GroupState, window: int, retention: int
) -> Iterator[pd.DataFrame]:
    """Deduplicate one shard's candidates for a micro-batch, update its state and yield the messages to keep."""
    messages = pd.concat(list(frames), ignore_index=True)[_DEDUP_COLUMNS]
    event_ids, kept_at, max_evicted_time = (
        state.get if state.exists else ([], [], _MIN_TIMESTAMP_MICROS)
    )
    if messages["msg_time"].min() <= max_evicted_time + window:
        raise RuntimeError(
            f"messages came after the ids that they may repeat were forgotten. {OUT_OF_ORDER_HINT}"
        )
    # Older state is safe to evict: any future duplicate of those messages will count as late.
    eviction_cutoff = (
        messages.groupby("msg_partition")["arrived_at"].max().min() - retention
    )

    if event_ids:
        state_data = {
            "event_id": event_ids,
            "msg_time": kept_at,
            **dict(zip(ARRIVAL_ORDER_COLUMNS, (_MIN_TIMESTAMP_MICROS, 0, 0))),
        }
        messages = pd.concat([pd.DataFrame(state_data), messages], ignore_index=True)
    candidates, id_codes = _filter_increasing_times(messages)
    deduplicated = candidates[
        _mark_window_starts(id_codes, candidates["msg_time"].to_numpy(), window)
    ]

    latest_per_id = deduplicated.drop_duplicates("event_id", keep="last")
    times = latest_per_id["msg_time"].to_numpy()
    is_retained = times >= eviction_cutoff
    new_max_evicted = int(times[~is_retained].max(initial=max_evicted_time))
    state.update(
        (
            latest_per_id["event_id"].to_numpy()[is_retained].tolist(),
            times[is_retained].tolist(),
            new_max_evicted,
        )
    )
    yield deduplicated[deduplicated["arrived_at"] != _MIN_TIMESTAMP_MICROS]


def _mark_window_starts(
    id_codes: np.ndarray, times: np.ndarray, window: int
) -> np.ndarray:
    """Return a boolean mask of the rows that start a deduplication window, vectorised across ids.

    Each id's first timestamp starts a window. The next starts at the first timestamp more than `window` later.
    """
    unique_times = np.unique(times)
    id_offsets = id_codes * (len(unique_times) + 1)
    sort_keys = id_offsets + unique_times.searchsorted(times)
    next_indices = sort_keys.searchsorted(
        id_offsets + unique_times.searchsorted(times + window, "right")
    )
    next_has_same_id = np.append(id_codes, -1)[next_indices] == id_codes
    is_window_start = np.zeros(len(id_codes), bool)
    start_indices = np.flatnonzero(np.diff(id_codes, prepend=-1))
    while len(start_indices):
        is_window_start[start_indices] = True
        start_indices = next_indices[start_indices[next_has_same_id[start_indices]]]
    return is_window_start
