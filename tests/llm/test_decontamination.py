"""Test the containment search against a brute-force comparison of all document and benchmark item pairs."""

import random
import re

import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan
from txn_risk.llm.decontamination import (
    find_benchmark_matches,
    remove_contaminated_documents,
)
from txn_risk.llm.queries import benchmark_leaks, read_table


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force_matches(rows, items, min_containment=0.8):
    items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    return {
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in items
        if len(doc_shingles & item_shingles) / len(item_shingles) >= min_containment
    }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("least", [0.8, 0.3, 1.0])
def test_finds_matches_at_or_above_threshold_for_all_item_sizes(
    spark, many_partitions, least
):
    rng = random.Random(1)
    items = list(
        enumerate(
            make_random_text(rng, num_words)
            for num_words in (5, 6, 9, 12, 14, 20, 21, 54, 300)
        )
    )
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        prefix = words[
            : 4 + round((len(words) - 4) * rng.choice([0.2, 0.3, 0.7, 0.8, 0.9, 1]))
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        make_random_text(rng, rng.choice([0, 500])),
                        *prefix,
                        make_random_text(rng, doc_id % 3),
                    ]
                ),
            )
        )
    expected = brute_force_matches(rows, items, least)
    assert any(match[-1] == least for match in expected)
    assert_same_rows(
        find_benchmark_matches(documents(spark, rows), benchmark(spark, items), least),
        expected,
    )


def test_handles_edge_case_rows_and_reformatted_contamination(spark):
    item_text = make_random_text(random.Random(2), 20)
    items = [
        (1, item_text),
        (1, item_text),
        (None, item_text),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    contaminated = [
        (20, f"{make_edge_case_texts()[-1]} ({item_text})"),
        (21, item_text.upper().replace(" ", ",\n")),
        (None, item_text),
        (3, item_text),
    ]
    short_rows = [(4, "two Words")] * 2
    clean = [
        row
        for row in [*enumerate(make_edge_case_texts()), (None, "harmless")]
        if row not in short_rows
    ]
    docs = with_conflicting_columns(
        documents(spark, [*contaminated, contaminated[1], *short_rows, *clean])
    )
    matches_df = find_benchmark_matches(
        docs, with_conflicting_columns(benchmark(spark, items))
    )
    expected = [
        (doc_id, item_id, 16, 16, 1.0)
        for doc_id, _ in contaminated
        for item_id in (1, None)
    ]
    assert_same_rows(matches_df, [*expected, (4, 4, 1, 1, 1.0)])
    assert "Python" not in get_query_plan(matches_df)
    decontaminated_df = remove_contaminated_documents(docs, benchmark(spark, items))
    assert_same_rows(
        decontaminated_df, with_conflicting_columns(documents(spark, clean))
    )


def test_short_items_require_full_contiguous_match(spark):
    items = list(
        enumerate(
            [
                "Zebra",
                "red fox",
                "old grey owl",
                "who won in 1966?",
                "a b c d e f",
                "?!",
            ]
        )
    )
    contaminated = [
        (i, f"so it began: {text.upper()}, and went on") for i, text in items[:5]
    ] + [(5, "red fox")]
    clean = [
        (6, "zebras"),
        (7, "fox red"),
        (8, "old grey barn owl"),
        (9, "who won in 1967?!"),
        (10, "a b c d"),
    ]
    docs = documents(spark, contaminated + clean)
    expected = [
        *[(i, i, 1, 1, 1.0) for i in range(4)],
        (4, 4, 2, 2, 1.0),
        (5, 1, 1, 1, 1.0),
    ]
    assert_same_rows(find_benchmark_matches(docs, benchmark(spark, items)), expected)
    assert_same_rows(
        remove_contaminated_documents(docs, benchmark(spark, items)),
        documents(spark, clean),
    )


def test_finds_items_mid_sentence_in_unsegmented_scripts(spark):
    # These questions are synthetic test data.
    items = [
        (0, "哪条河最长，为什么？"),
        (1, "コーヒーはどこですか"),
        (2, "แมวกินอะไร"),
        (3, "谁赢了"),
    ]
    rows = [
        (0, "他问哪条河最长为什么呢"),
        (1, "あのコーヒーはどこですかと"),
        (2, "ถามว่าแมวกินอะไรบ้าง"),
        (3, "abc谁赢了2次"),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, [*rows, (4, "哪条河最短，谁输了")]), benchmark(spark, items)
    )
    assert_same_rows(
        matches_df,
        [
            (i, i, num_shingles, num_shingles, 1.0)
            for i, num_shingles in enumerate([4, 6, 6, 1])
        ],
    )


def test_empty_tables(spark):
    rows = [(1, "a b c d e f")]
    assert (
        find_benchmark_matches(documents(spark, []), benchmark(spark, rows)).count()
        == 0
    )
    assert (
        remove_contaminated_documents(
            documents(spark, rows), benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_leaks_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_matches(
        rows, read_table(spark, data_dir, "benchmark").collect()
    )
    assert expected
    assert_same_rows(benchmark_leaks(spark, data_dir), expected)
