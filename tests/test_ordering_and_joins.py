"""Check that skew-handling operators match standard Spark windows and joins."""

import bisect
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import assert_same_rows, setting
from txn_risk.operators.joins import join_lookup, salted_join
from txn_risk.operators.ordering import (
    numbered,
    preceding_max,
    running_sums,
    sliced,
    with_rank_in_array,
)
from txn_risk.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: most rows share one key, and half of those also share one value."""
    rng = random.Random(1)
    records = [
        {
            "id": n,
            "key": "hot" if n % 10 else f"k{n % 70}",
            "value": rng.choice([5, rng.randrange(1000)]),
        }
        for n in range(2000)
    ]
    return create_small_dataframe(spark, records, "id int, key string, value int")


def test_running_sums_match_standard_window(rows):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "id",
        F.sum("value").over(window.orderBy(*order_by)),
        F.sum("value").over(window),
    )
    assert_same_rows(
        running_sums(rows, ["key"], order_by, ["value"]).select(
            "id", "running_value", "total_value"
        ),
        expected_df,
    )


def test_row_numbers_are_consecutive(rows):
    ids = [
        row.id for row in sorted(rows.collect(), key=lambda row: (row.value, row.id))
    ]
    actual_df = numbered(rows, [], ["value", "id"]).select(
        "position", "id", "group_rows"
    )
    assert_same_rows(
        actual_df,
        [(position, row_id, 2000) for position, row_id in enumerate(ids, start=1)],
    )


def test_preceding_max_matches_standard_window(rows):
    trending_df = rows.withColumn("value", col("value") + col("id"))
    expected_max = F.max("value").over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        preceding_max(trending_df, ["id"], "value", "peak").select("id", "peak"),
        trending_df.select("id", expected_max),
    )


def test_hot_key_with_tied_values_is_distributed_across_slices(rows):
    slice_sizes = (
        sliced(rows, ["key"], ["value", "id"]).groupBy("slice_no").count().collect()
    )
    assert max(row["count"] for row in slice_sizes) < 2000 / 4


def test_row_numbering_handles_empty_input(rows):
    assert numbered(rows.filter("id < 0"), ["key"], ["id"]).count() == 0


@pytest.mark.parametrize("length", [0, 1, 7, 8])
def test_rank_in_sorted_array_matches_bisect_right(rows, length):
    cuts = [5, 100, 200, 300, 500, 700, 900, 999][:length]
    ranked_df = with_rank_in_array(
        rows.withColumn("cuts", lit(cuts).cast("array<int>")),
        "cuts",
        "value",
        length,
        "rank",
    )
    assert all(
        row.rank == bisect.bisect_right(cuts, row.value) for row in ranked_df.collect()
    )


@pytest.fixture
def lookup(spark):
    records = [
        {"key": key, "note": f"about {key}"}
        for key in ("hot", "k10", "k10", "unused", None)
    ]
    return create_small_dataframe(spark, records, "key string, note string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(rows, lookup, how):
    facts_df = rows.withColumn("key", when(col("id") % 7 > 0, col("key")))
    assert_same_rows(
        salted_join(facts_df, lookup, ["key"], ["id"], how),
        facts_df.join(lookup, "key", how),
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_join_lookup_broadcasts_only_small_tables_and_avoids_skew(
    spark, rows, lookup, limit, is_broadcast
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = join_lookup(
            rows, lookup, ["key"], ["id"], max_broadcast_bytes=limit
        )
        assert_same_rows(joined_df, rows.join(lookup, "key"))
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 2000 / 2
