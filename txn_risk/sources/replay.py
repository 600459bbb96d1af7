"""Replay archived rows to the streaming jobs in their original arrival order.

Archives are unordered, but deduplication and watermarks depend on arrival order. The file stream source
reads the oldest files first, so rows are range-partitioned into files with increasing modification times.
"""

import itertools
import math
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    percentile_approx,
    struct,
)

from txn_risk.functions.times import epoch_micros
from txn_risk.schemas import ARRIVAL_ORDER_COLUMNS
from txn_risk.sources.files import Folder
from txn_risk.sources.inputs import stream_files
from txn_risk.sources.tables import publishing
from txn_risk.sources.topics import FolderTopic

ROWS_PER_FILE = 200_000
MTIME_UPDATE_THREADS = 32


class ReplaySource:
    """A directory-backed streaming source that replays archived rows in arrival order.

    Each micro-batch reads one file per core, so batch size scales with the cluster rather than the archive. If
    the storage cannot set modification times, it reads all unprocessed files instead, with the same results.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.files_per_batch = spark.sparkContext.defaultParallelism

    @property
    def topic(self) -> FolderTopic:
        """The topic from which streaming jobs read the replayed messages."""
        return FolderTopic(self.folder.spark, self.path, self.files_per_batch)

    def deliver(
        self,
        df: DataFrame,
        order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
        min_batches: int = 2,
    ) -> None:
        """Append `df` so that it is replayed after all previous deliveries."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_files = max(
            min_batches * parallelism, math.ceil(df.count() / ROWS_PER_FILE)
        )
        previous_deliveries = self.folder.names("delivery=")
        base_mtime = max(
            [int(time.time() * 1000), *map(self._last_stamp, previous_deliveries)]
        )
        with publishing(
            self.folder, f"delivery={len(previous_deliveries) + 1}"
        ) as path:
            df.repartitionByRange(num_files, *order_by).write.parquet(path)
            if not _set_sequential_mtimes(
                Folder(df.sparkSession, path), after=base_mtime
            ):
                self.files_per_batch = None

    def interleave(self, *dfs: DataFrame, min_batches: int = 2) -> list[DataFrame]:
        """Replay stored tables together in `arrived_at` order and return one stream per table."""
        names = [f"table_{index}" for index in range(len(dfs))]
        # A row's position in its file is stable across retries and spreads even identical rows over partitions.
        position = monotonically_increasing_id().alias("place")
        wrapped = [
            df.select("arrived_at", position, struct("*").alias(name))
            for df, name in zip(dfs, names)
        ]
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), wrapped
        )
        self.deliver(unioned, ["arrived_at", "place"], min_batches)
        stream = stream_files(
            self.folder.spark, self.path, unioned.schema, self.files_per_batch
        )
        return [
            stream.filter(col(name).isNotNull()).select(f"{name}.*") for name in names
        ]

    def _last_stamp(self, delivery: str) -> int:
        delivery_dir = self.folder / delivery
        return delivery_dir.modified_at(_list_part_files(delivery_dir)[-1])


def split_at_median_arrival(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows at or before the approximate median `arrived_at` and rows after it."""
    arrival_micros = epoch_micros("arrived_at")
    median = df.agg(percentile_approx(arrival_micros, 0.5, 100)).first()[0] or 0
    return df.filter(arrival_micros <= median), df.filter(arrival_micros > median)


def _list_part_files(folder: Folder) -> list[str]:
    return sorted(folder.names("part-"), key=lambda name: int(name.split("-")[1]))


def _set_sequential_mtimes(folder: Folder, after: int) -> bool:
    """Assign increasing modification times to the part files. Return False if they do not take effect.

    The times are whole seconds apart because some file systems only have one-second resolution.
    """

    def set_mtime(name: str, epoch_seconds: int) -> bool:
        folder.stamp(name, epoch_seconds * 1000)
        return folder.modified_at(name) == epoch_seconds * 1000

    with ThreadPoolExecutor(MTIME_UPDATE_THREADS) as pool:
        return all(
            pool.map(
                set_mtime, _list_part_files(folder), itertools.count(after // 1000 + 1)
            )
        )
