"""Test substring deduplication against a brute-force set of all word n-grams."""

import hashlib
import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    deduplicate_by_id,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan
from txn_risk.llm import de_bruijn
from txn_risk.llm.queries import read_table, repeated_passages
from txn_risk.llm.substring_dedup import remove_duplicate_spans, deduplicate_substrings


def brute_force_removals(rows, window):
    """Map each document id to its words and the indices of the words to remove."""
    seen, result = set(), {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        result[doc_id] = words, {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return result


def assert_matches_brute_force(spark, rows, window, partitions=3, **options):
    actual = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows, partitions)), window, **options
    ).collect()
    expected = brute_force_removals(rows, window)
    assert sorted(row.doc_id for row in actual) == list(expected)
    for row in actual:
        words, removed_indices = expected[row.doc_id]
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_indices
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def make_overlapping_documents(seed, count=60):
    """Generate documents that mix random words, excerpts of shared passages, and runs of one repeated word."""
    rng = random.Random(seed)
    passages = [make_random_text(rng, 60).split() for _ in range(4)]

    def make_segment():
        start = rng.randrange(50)
        shared = " ".join(rng.choice(passages)[start : start + rng.randint(5, 40)])
        return rng.choice(
            [
                shared,
                shared,
                make_random_text(rng, rng.randint(1, 20)),
                "la " * rng.randint(1, 30),
            ]
        )

    return [
        (doc_id, "\n".join(make_segment() for _ in range(5)))
        for doc_id in rng.sample(range(-100, 10**12, 997), count)
    ]


@pytest.mark.parametrize("window, partitions", [(13, 1), (13, 12), (3, 5), (1, 2)])
def test_removes_shared_passages_from_all_but_first_document(
    spark, many_partitions, window, partitions
):
    assert_matches_brute_force(
        spark, make_overlapping_documents(window), window, partitions
    )


def test_hash_collisions_do_not_affect_results(spark):
    assert_matches_brute_force(
        spark, make_overlapping_documents(7), 13, 12, label_bits=3
    )


def test_handles_edge_case_texts_and_ids(spark):
    texts = make_edge_case_texts()
    rows = [
        *enumerate(texts),
        *enumerate(texts, 100),
        (None, texts[-1]),
        (7, texts[-1]),
        (3, "a rival text"),
    ]
    assert_matches_brute_force(spark, rows, 2)
    assert_matches_brute_force(spark, [], 13)
    assert_matches_brute_force(spark, [(1, None), (2, "short")], 13)


def test_compacts_fragments_across_buckets_into_one_path(spark):
    passage = make_random_text(random.Random(1), 500)
    docs = documents(spark, [(1, f"a b {passage}"), (2, f"c {passage} d")]).select(
        "doc_id", "text"
    )
    repartitioned_df = docs.repartitionById(2, docs.doc_id.cast("int"))
    assert_same_rows(
        de_bruijn.find_repeated_paths(repartitioned_df, 13), [(2, 1, 488, 1, 2, False)]
    )


def test_passage_repeated_within_a_batch_is_shuffled_once():
    passage = make_random_text(random.Random(2), 112)
    edges = de_bruijn._Edges.of(
        pa.record_batch({"doc_id": range(1000), "text": [passage] * 1000}), 13
    )
    blocks = pa.Table.from_batches(
        de_bruijn._partition_edges(edges, pa.array([], pa.int64()), 16, 32)
    )
    assert sum(map(len, blocks["labels"].to_pylist())) == 4 * 100


def test_deduplication_preserves_schema_and_text_formatting(spark):
    shared = "one two three"
    rows = [
        (1, shared),
        (2, f"Intro.\n\n{shared}  End\tof it."),
        (3, shared),
        (4, None),
        (5, f" Last\n{shared}\n"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, rows[1], (None, "no id")]))
    expected = [rows[0], (2, "Intro.\n\nEnd\tof it."), (4, None), (5, " Last")]
    cleaned_df = deduplicate_substrings(docs, window=3)
    assert (
        cleaned_df.dtypes == docs.dtypes
        and get_query_plan(cleaned_df, "simple").count("ArrowEvalPython") == 1
    )
    assert_same_rows(cleaned_df, with_conflicting_columns(documents(spark, expected)))
    assert_same_rows(
        deduplicate_substrings(docs.select("doc_id", "text"), window=3), expected
    )


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, (words, removed_indices) in brute_force_removals(rows, 13).items():
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                hashlib.sha256(cleaned_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, data_dir), expected)
