"""Check that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql, disable_partition_coalescing
from txn_risk.plans.catalog import all_queries, load_reference_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, name)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def check_selected_queries(request, spark, data_dir):
    """Check the queries of all selected tests that use the requesting fixture; return futures by query name.

    The checks run concurrently because each spends most of its time waiting.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in names}


@pytest.fixture(scope="module")
def on_given_tables(request, spark, data_dir):
    return check_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, tmp_path_factory):
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, edge_case_dir)
    with disable_partition_coalescing(spark):
        return check_selected_queries(request, spark, edge_case_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(on_given_tables, name):
    on_given_tables[name].result()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__.endswith(".queries")
    ],
)
def test_query_matches_reference_sql_on_edge_case_tables(on_awkward_tables, name):
    on_awkward_tables[name].result()


@pytest.mark.parametrize(
    "name, stated_as",
    [
        ("stream_scoring", "untimed_feature_predictions"),
        ("stream_transactions_to_predictions", "untimed_transaction_predictions"),
    ],
)
def test_streaming_predictions_match_reference_sql_except_timestamp(
    spark, data_dir, name, stated_as
):
    started_at = datetime.now(UTC).replace(tzinfo=None) - timedelta(seconds=1)
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df.drop("scored_at"), data_dir, stated_as)
    timestamps = [
        row.scored_at for row in result_df.select("scored_at").distinct().collect()
    ]
    assert started_at <= min(timestamps) and max(timestamps) <= datetime.now(
        UTC
    ).replace(tzinfo=None)


def test_streaming_dashboard_matches_reference_sql_except_latency(spark, data_dir):
    metrics_df = QUERIES["stream_dashboard"](spark, data_dir)
    assert_matches_sql(metrics_df.drop("latency_p95"), data_dir, "untimed_dashboard")
    assert 0 < metrics_df.first().latency_p95 < 10
