"""Test language identification accuracy on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from txn_risk.llm.documents import bounded_sample
from txn_risk.llm.language_id import (
    LanguageLearner,
    identify_languages,
    filter_known_languages,
)
from txn_risk.llm.queries import document_languages, read_table

LEARNER = LanguageLearner(steps=400)


def make_labelled_documents(docs_per_language, seed):
    rng = random.Random(seed)
    return [
        (n, make_random_text(rng, rng.randint(5, 80), lang), lang)
        for n in range(docs_per_language)
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "zz"),
        (3, "kakiko", None),
        (None, "", None),
    ]
    return LEARNER.fit(documents(spark, make_labelled_documents(40, 1) + invalid_rows))


def test_identifies_unseen_texts_case_insensitively(model):
    _, texts, languages = zip(*make_labelled_documents(50, 2))
    predictions, scores, _ = model.predict(
        pa.array([*texts, *(text.title() for text in texts)])
    )
    assert model.languages == ("aa", "bb", "cc")
    assert list(predictions) == 2 * list(languages) and scores.min() > 0.8


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    texts = [
        None,
        "",
        "12 + 34!",
        "это совсем другой язык",
        "这是另一种语言的文字",
        "kakiko rurita tomimo",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = sorted(identify_languages(docs, model).collect())
    assert [row[1:] for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert all(row.rejected and row.lang_pred in model.languages for row in rows[3:5])
    assert_same_rows(filter_known_languages(docs, model), docs.filter("doc_id = 5"))


def test_mixture_of_two_known_languages_is_not_rejected(model):
    rng = random.Random(5)
    texts = [
        f"{make_random_text(rng, 300, 'aa')} {make_random_text(rng, num_words, 'bb')}"
        for num_words in range(100, 500)
    ]
    _, scores, rejected = model.predict(pa.array(texts))
    assert scores.min() < 0.55 and not rejected.any()


def test_long_text_is_not_truncated_and_duplicates_get_same_prediction(spark, model):
    rng = random.Random(3)
    text = (
        f"{make_random_text(rng, 40_000, 'aa')} {make_random_text(rng, 120_000, 'bb')}"
    )
    rows = identify_languages(
        documents(spark, [(1, text), (1, text), (None, text)]), model
    ).collect()
    assert len(rows) == 3 and {row[1:] for row in rows} == {
        ("bb", rows[0].score, False)
    }


def test_scores_of_confusable_languages_are_calibrated(spark):
    rng = random.Random(4)

    def make_text(lang, num_words):
        weights = [3, 3, 2, 2] if lang == "x" else [2, 2, 3, 3]
        return " ".join(
            "".join(rng.choices(["ka", "ri", "to", "mu"], weights, k=3))
            for _ in range(num_words)
        )

    fitted_model = LEARNER.fit(
        documents(
            spark,
            [(n, make_text(lang, 150), lang) for n in range(150) for lang in "xy"],
        )
    )
    labels = rng.choices("xy", k=3000)
    predictions, scores, _ = fitted_model.predict(
        pa.array([make_text(lang, rng.choice([3, 10, 40])) for lang in labels])
    )
    accuracy = np.mean(predictions == np.array(labels))
    assert 0.75 < accuracy < 0.95 and scores.mean() == pytest.approx(accuracy, abs=0.06)


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    untrained_model = LEARNER.fit(empty_df)
    assert identify_languages(empty_df, untrained_model).count() == 0
    assert_same_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained_model),
        [(1, "und", 0.0, True)],
    )


def test_bounded_sample_respects_limits_and_keeps_minority_class(spark):
    rows = [(n, f"{n:010d}", "rare" if n < 20 else "common") for n in range(2000)]
    samples = [
        bounded_sample(
            documents(spark, rows * 2, num_partitions), 60, 10**6, "lang"
        ).collect()
        for num_partitions in (1, 5)
    ]
    assert sorted(samples[0]) == sorted(samples[1]) and len(samples[0]) == 60
    assert sum(row.lang == "rare" for row in samples[0]) == 20
    assert bounded_sample(documents(spark, rows), 60, 255).count() == 25


def test_bounded_sample_skips_documents_exceeding_remaining_budget(spark):
    rows = [(n, "x" * (600 if n < 300 else 10)) for n in range(330)]
    sample = bounded_sample(documents(spark, rows), 25, 1000).collect()
    assert sorted(len(row.text) for row in sample) == [10] * 24 + [600]


def test_bounded_sample_includes_every_class_despite_long_documents(spark):
    texts = (
        [("x" * 900, "uneven")] * 3 + [("x" * 10, "uneven")] + [("x" * 400, "long")] * 2
    )
    rows = [(n, *row) for n, row in enumerate(texts + [("x" * 10, "short")] * 500)]
    sample = bounded_sample(documents(spark, rows), 100, 1000, "lang").collect()
    assert sorted((row.lang, len(row.text)) for row in sample) == [
        ("long", 400),
        *[("short", 10)] * 59,
        ("uneven", 10),
    ]


def test_held_out_documents_are_identified(spark, data_dir):
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
