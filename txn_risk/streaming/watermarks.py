"""Watermarks used only for state eviction, with lateness determined by arrival time."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txn_risk.functions.times import as_instant


def split_by_lateness(
    stream_df: DataFrame,
    time_column: str,
    allowed_lateness: timedelta,
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> tuple[DataFrame, DataFrame]:
    """Split a stream into on-time and late rows, applying `prefilter` to the on-time rows.

    A row is on time if it arrived no more than `allowed_lateness` after its `time_column`. Both outputs get a
    watermarked `event_time`: `time_column` for on-time rows and the arrival time for late rows. Spark uses the
    minimum of the two watermarks, so in a query that uses both, a future-dated row cannot advance the watermark
    past on-time rows. The watermark then only evicts state, provided rows are read in arrival order.
    """
    watermark_delay = f"{int(allowed_lateness.total_seconds()) + 1} seconds"
    on_time_df = (
        prefilter(
            stream_df.filter(col("arrived_at") <= col(time_column) + allowed_lateness)
        )
        .withColumn("event_time", as_instant(time_column))
        .withWatermark("event_time", watermark_delay)
    )
    late_df = (
        stream_df.withColumn("event_time", as_instant("arrived_at"))
        .withWatermark("event_time", watermark_delay)
        .filter(col("event_time") > as_instant(col(time_column) + allowed_lateness))
    )
    return on_time_df, late_df
