"""Exact running aggregates over groups of any size.

A window function sorts each group in a single task, and here a group is often a whole table: all
rows of a model, or the entire training set. Rows are therefore range-partitioned into slices of
similar size. Each slice is scanned independently, offset by the aggregate of the preceding slices.
Only groups that cross a slice boundary need an offset, so at most two rows per slice are broadcast.

Group keys must not be null, and the sort order must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    try_element_at,
    when,
    zeroifnull,
)

from txn_risk.session import materialize

SLICE = "slice_no"

Order = Sequence[str | Column]


def sliced(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition by (keys, order_by) and add the partition id as a non-decreasing `slice_no`.

    Spark resamples the range boundaries on every run, so the result is materialised to give all
    consumers the same slices, even after an executor is lost.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum including the current row, and the group's `total_<column>`."""
    slices = sliced(df, keys, order_by)
    offsets = (
        slices.groupBy(*keys, SLICE)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *keys,
            SLICE,
            *[
                F.sum(name)
                .over(_preceding_window(keys, [SLICE]))
                .alias(f"running_{name}")
                for name in columns
            ],
            *[
                F.sum(name)
                .over(_unbounded_window(keys, [SLICE]))
                .alias(f"total_{name}")
                for name in columns
            ],
            count("*").over(_unbounded_window(keys, [SLICE])).alias("slices"),
        )
    )
    running_window = _ordered_window([*keys, SLICE], order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running_cols = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(running_window)
        for name in columns
    }
    total_cols = {
        f"total_{name}": coalesce(
            f"total_{name}",
            F.sum(name).over(_unbounded_window([*keys, SLICE], order_by)),
        )
        for name in columns
    }
    with_offsets = _partition_with_offsets(
        slices, offsets.filter("slices > 1").drop("slices"), keys
    )
    return with_offsets.withColumns(running_cols | total_cols).drop(SLICE)


def numbered(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and the group size `group_rows`."""
    counted = running_sums(df.withColumn("one", lit(1)), keys, order_by, ["one"]).drop(
        "one"
    )
    return counted.withColumnsRenamed(
        {"running_one": "position", "total_one": "group_rows"}
    )


def preceding_max(df: DataFrame, order_by: Order, column: str, name: str) -> DataFrame:
    """Add `name`, the maximum of `column` over all preceding rows, or null for the first row."""
    slices = sliced(df, [], order_by)
    prior_slice_max = (
        slices.groupBy(SLICE)
        .agg(F.max(column).alias(column))
        .select(SLICE, F.max(column).over(_preceding_window([], [SLICE])).alias(name))
    )
    local_max = F.max(column).over(_preceding_window([SLICE], order_by))
    return (
        _partition_with_offsets(slices, prior_slice_max, [])
        .withColumn(name, greatest(name, local_max))
        .drop(SLICE)
    )


def with_rank_in_array(
    df: DataFrame, array_col: str, value_col: str, max_length: int, name: str
) -> DataFrame:
    """Add `name`, the number of elements in the sorted `array_col` that are at most `value_col`.

    Uses a binary search with one projection per step, for arrays of up to `max_length` elements.
    """
    df = df.withColumn(name, lit(0))
    for power in reversed(range(max_length.bit_length())):
        candidate_rank = col(name) + 2**power
        should_advance = try_element_at(array_col, candidate_rank) <= col(value_col)
        df = df.withColumn(
            name, when(should_advance, candidate_rank).otherwise(col(name))
        )
    return df


def _partition_with_offsets(
    slices: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Put each slice in its own partition, which hash partitioning would not guarantee, and join its offsets."""
    partitioned = slices.repartitionById(max(1, slices.rdd.getNumPartitions()), SLICE)
    return partitioned.join(broadcast(offsets), [*keys, SLICE], "left")


def _ordered_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order_by)


def _preceding_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return _ordered_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
