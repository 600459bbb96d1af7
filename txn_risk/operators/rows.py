"""Deduplicate rows and avoid re-evaluating expensive expressions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, max_by, min_by, struct


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical.

    String columns are added to the grouping key. This does not change the result, and it lets Spark
    use a hash aggregate instead of sorting. Duplicates are combined before the shuffle.
    """
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in keys
    ]
    return rows.dropDuplicates([*keys, *string_cols])


def with_fewer_copies(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch.

    Streaming `dropDuplicates` has no partial aggregation, so heavy duplication would otherwise overload one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key. Partial aggregation prevents hot keys from causing skew."""
    return _select_row_per_key(rows, keys, order_by, min_by)


def last_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the last row for each key."""
    return _select_row_per_key(rows, keys, order_by, max_by)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that Spark evaluates it only once per row.

    Predicate pushdown inlines a projected expression into every filter condition, which would
    parse a payload once per field. Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.withColumn(name, explode(array(expr)))


def _select_row_per_key(rows, keys, order_by, agg_func) -> DataFrame:
    value_struct = struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("chosen")
    )
    return selected.select(*keys, "chosen.*").select(*rows.columns)
