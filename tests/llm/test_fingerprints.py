"""Test bottom-k sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan
from txn_risk.llm import fingerprints as sketches


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_sketch_estimates(spark, pairs, k):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select(*[sketches.sketch(col(name), k).alias(name) for name in "ab"])
    a, b = df.a, df.b
    return df.select(
        sketches.estimate_jaccard(a, b, k),
        sketches.containment(a, b, k),
        sketches.estimate_distinct_count(a, k),
    )


@pytest.mark.parametrize(
    "words, tolerance",
    [(100, 1e-12), (10_000, 0.08)],
    ids=["exact when small", "estimated"],
)
def test_estimates_match_exact_values_within_tolerance(spark, words, tolerance):
    rng = random.Random(words)
    shared, unique, other = (make_random_text(rng, words) for _ in range(3))
    pairs = [
        (shared, shared),
        (shared, other),
        (shared, f"{unique} {shared}"),
        (f"{shared} {unique}", f"{other} {shared}"),
    ]
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, compute_sketch_estimates(spark, pairs, 1024).collect()
    ):
        a, b = map(shingles, pair)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert distinct_count == pytest.approx(len(a), rel=tolerance)


def test_estimates_for_empty_and_size_skewed_pairs(spark):
    long_text = make_random_text(random.Random(1), 5000)
    estimates = compute_sketch_estimates(
        spark,
        [("", " "), ("", "a b"), ("a b", ""), ("a  b", "a\nb"), ("a b", long_text)],
        4,
    ).collect()
    assert [tuple(row) for row in estimates] == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
        (0, None, 1),
    ]


def test_sketch_keeps_k_smallest_hashes_of_full_text(spark):
    rows = [
        *enumerate(make_edge_case_texts()),
        (3, "One"),
        (None, "a b c d e a b c d e"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    small_sketches, full_sketches = (
        sorted(sketches.compute_fingerprints(docs, k).collect(), key=str)
        for k in (16, 10**6)
    )
    assert [row.sketch for row in small_sketches] == [
        sorted(row.sketch)[:16] for row in full_sketches
    ]
    expected_counts = sorted(
        ((doc_id, len(shingles(text))) for doc_id, text in rows), key=str
    )
    assert [
        (row.doc_id, row.distinct_shingles) for row in full_sketches
    ] == expected_counts
    assert sketches.compute_fingerprints(documents(spark, [])).count() == 0


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = make_random_text(random.Random(2), 3000).split()
    chunks = [(1, " ".join(words[i : i + 304])) for i in range(0, 3000, 300)]
    sketches_df = sketches.compute_fingerprints(
        documents(spark, [*chunks, chunks[0], (None, None)])
    )
    merged_df = sketches.merge_groups(sketches_df, ["doc_id"])
    full_sketch = (
        sketches.compute_fingerprints(documents(spark, [(1, " ".join(words))]))
        .first()
        .sketch
    )
    assert dict(merged_df.collect()) == {1: full_sketch, None: []}
    plan = get_query_plan(merged_df, "simple")
    assert "Python" not in plan and "128, Partial" in plan


def test_to_hex_uses_sixteen_digits_per_hash(spark):
    hex_string = (
        spark.range(1)
        .select(sketches.to_hex(lit([-1, 10]).cast("array<long>")))
        .first()[0]
    )
    assert hex_string == "ffffffffffffffff000000000000000a"
