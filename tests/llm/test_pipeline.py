"""Test each corpus pipeline stage on synthetic cases, and the pipeline end to end."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_sequence_lengths
from txn_risk.llm.queries import read_table


@pytest.fixture
def stage_results(spark, tmp_path):
    def run_stages(docs, benchmark_items):
        spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        results, input_dtypes = [], docs.dtypes
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
            results.append(docs.collect())
        return results

    return run_stages


def test_each_stage_filters_its_targets_and_preserves_clean_documents(
    spark, stage_results, encode
):
    rng = random.Random(1)
    clean = [
        (doc_id, make_random_text(rng, 300, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    clean += [
        (60, make_random_text(rng, 300), None),
        (61, make_random_text(rng, 30_000), "aa"),
    ]
    benchmark_text = make_random_text(rng, 30)
    unique_text = make_random_text(rng, 200)
    shared_text = " ".join(clean[0][1].split()[100:160])
    unknown_language = [
        (100, None, "aa"),
        (101, "", None),
        (102, "404", "bb"),
        (103, "совсем другой язык " * 9, None),
    ]
    duplicates = [
        (110, *clean[1][1:]),
        (111, clean[61][1] + " kaki", "aa"),
        clean[2],
        (None, make_random_text(rng, 50), "aa"),
    ]
    overlapping = (120, f"{unique_text} {shared_text}", "aa")
    contaminated = (130, f"{make_random_text(rng, 200)} {benchmark_text}", "aa")
    docs = with_conflicting_columns(
        documents(
            spark, [*clean, *unknown_language, *duplicates, overlapping, contaminated]
        )
    )

    *filtered, placements = stage_results(docs, [(1, benchmark_text)])
    expected = [
        [*clean, *duplicates, overlapping, contaminated],
        [*clean, overlapping, contaminated],
        [*clean, (120, unique_text), contaminated],
        [*clean, (120, unique_text)],
    ]
    for actual_rows, expected_rows in zip(filtered, expected, strict=True):
        assert sorted((row[:2] for row in actual_rows), key=str) == sorted(
            (row[:2] for row in expected_rows), key=str
        )
    assert {row.doc_id for row in placements} == {row[0] for row in expected[-1]}
    assert sum(validate_sequence_lengths(placements, 1024)) == sum(
        len(encode(row[1])) + 1 for row in expected[-1]
    )


def test_empty_input_produces_empty_output(spark, stage_results):
    assert stage_results(documents(spark, []), []) == [[]] * 5


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "kakiko"), (2, "123"), (3, None)])
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_pipeline_retains_most_documents_and_packs_efficiently(spark, data_dir):
    placements = corpus_pipeline.run(spark, data_dir).collect()
    lengths = validate_sequence_lengths(placements, 1024)
    assert (
        0.75
        < len({row.doc_id for row in placements})
        / read_table(spark, data_dir, "documents").count()
        < 0.95
    )
    assert sum(lengths) > 0.97 * 1024 * len(lengths)
