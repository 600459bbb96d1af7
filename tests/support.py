"""Test helpers for comparing results and running reference SQL on DuckDB."""

import math
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame

from txn_risk.plans.catalog import load_reference_sql
from txn_risk.schemas import INPUT_TABLE_SCHEMAS
from txn_risk.sources.inputs import get_input_path


@contextmanager
def setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def disable_partition_coalescing(spark):
    """Stop AQE from coalescing small test data into one partition, which would hide partition boundary bugs."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_query_plan(df, mode="formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def run_sql(data_dir, sql):
    """Run `sql` on DuckDB with the input tables in `data_dir` registered as views, and return the cursor."""
    connection = duckdb.connect()
    for table in INPUT_TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{get_input_path(data_dir, table)}')"
        )
    return connection.execute(sql)


def fetch_sql_records(data_dir, name, where="true") -> list[dict]:
    """Run the named reference SQL and return the rows matching `where` as dicts."""
    cursor = run_sql(data_dir, f"FROM (\n{load_reference_sql(name)}) WHERE {where}")
    columns = [column[0] for column in cursor.description]
    return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_matches_sql(result: DataFrame, data_dir, name):
    cursor = run_sql(data_dir, load_reference_sql(name))
    assert result.columns == [column[0] for column in cursor.description]
    assert_same_rows(result, cursor.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        float(f"{value:.11g}") for value in row if isinstance(value, float)
    ]
