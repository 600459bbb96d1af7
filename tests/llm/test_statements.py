"""Test the corpus queries against their reference SQL."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_texts, make_random_text
from tests.support import assert_same_rows
from txn_risk.llm import queries, statements


@pytest.fixture
def odd_dir(tmp_path):
    """Write synthetic tables with edge-case texts, duplicates, and null and repeated ids."""
    rng = random.Random(5)
    item = make_random_text(rng, 40)
    other_item = make_random_text(rng, 40, "bb")
    texts = [
        *make_edge_case_texts(),
        f"{make_random_text(rng, 30)} {item}",
        item.upper(),
        item,
        item,
        other_item[:100],
    ]
    rows = [
        *enumerate(texts),
        (None, item),
        (3, f"{other_item} {item}"),
        (10, item),
        (20, "问abc哪条河最长呢 コーヒー2つ"),
    ]
    benchmark_items = [
        item,
        other_item,
        None,
        "One",
        item,
        "two words",
        "abc哪条河最长？",
        "コーヒー",
    ]
    tables = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "benchmark": [
            {"item_id": i % 4, "text": text} for i, text in enumerate(benchmark_items)
        ],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["repeated_passages", "benchmark_leaks"])
def test_query_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{path}/{table}.parquet')"
        )
    expected = connection.sql(getattr(statements, name.upper()))
    result = getattr(queries, name)(spark, path)
    assert result.columns == expected.columns and (rows := expected.fetchall())
    assert_same_rows(result, rows)
