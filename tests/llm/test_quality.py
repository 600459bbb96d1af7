"""Test co-training by held-out accuracy. The low-quality and toxic terms are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, setting
from txn_risk.llm import quality
from txn_risk.llm.documents import in_fold
from txn_risk.llm.quality import CoTrainer
from txn_risk.llm.queries import quality_scores, read_table


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def test_metadata_view_learns_unlabelled_source_from_text_view_pseudo_labels(spark):
    rng = random.Random(1)
    rows = []
    for doc_id in range(1200):
        is_good, is_labelled = doc_id % 2, doc_id < 300
        text = f"{make_random_text(rng, 40)} {'tokiko' if is_good else 'zzyzzy'} {make_random_text(rng, 10)}"
        rows.append(
            (doc_id, text, "aa", f"{'library' if is_good else 'farm'}-{is_labelled}")
        )
    docs = documents(spark, rows)
    labels = make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(300)))

    def compute_accuracy(model, column):
        held_out = model.score(docs).where("doc_id >= 300")
        return held_out.agg(
            avg(((col(column) > 0.5) == (col("doc_id") % 2 == 1)).cast("int"))
        ).first()[0]

    baseline, co_trained = (
        CoTrainer(exchanges=exchanges).fit(docs, labels) for exchanges in (0, 2)
    )
    assert (
        compute_accuracy(baseline, "quality_by_metadata") < 0.65
        and compute_accuracy(co_trained, "quality_by_metadata") > 0.98
    )
    assert (
        compute_accuracy(co_trained, "quality_score") > 0.99
        and min(co_trained.labels["quality"].pseudo_labels) > 0
    )


def test_distinguishes_frequent_stem_from_incidental_matches_in_long_text(spark):
    rng = random.Random(2)

    def make_text(doc_id):
        length, occurrences = [(40, 3), (40, 1), (1500, 3), (40, 0)][doc_id % 4]
        return " ".join(
            [
                make_random_text(rng, length),
                *(f"zzyzzy{make_random_text(rng, 1)}" for _ in range(occurrences)),
            ]
        )

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    labels = make_labels_df(
        spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200))
    )
    held_out = (
        CoTrainer(exchanges=0)
        .fit(docs, labels)
        .score(docs)
        .where("doc_id >= 200")
        .collect()
    )
    assert {row.doc_id for row in held_out if row.quality_by_content < 0.5} == set(
        range(200, 300, 4)
    )


def test_retains_rare_predictive_terms_of_low_resource_language(spark):
    rng = random.Random(3)

    def make_text(doc_id):
        junk = (
            "qwxqwx"
            if doc_id % 100 == 1
            else "zzyzzyva vvwvvwax xxjxxjez" if doc_id % 4 == 0 else ""
        )
        return f"{make_random_text(rng, rng.randint(30, 90))} {junk}"

    junk_ids = {doc_id for doc_id in range(800) if doc_id % 100 == 1 or doc_id % 4 == 0}
    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(800)])
    labels = make_labels_df(
        spark, ((doc_id, int(doc_id not in junk_ids)) for doc_id in range(400))
    )
    scored = CoTrainer(exchanges=0).fit(docs, labels).score(docs).collect()
    assert {row.doc_id for row in scored if row.quality_by_content < 0.5} == junk_ids


def test_label_join_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, monkeypatch
):
    docs = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)]
    ).select("doc_id", "text")
    plans, materialize = [], quality.materialize
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        CoTrainer(exchanges=1).fit(docs, make_labels_df(spark, [(1, 1), (2, 0)]))
    shuffled_by_id = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(doc_id", "".join(plans)
    )
    assert any("quality_by_content" in columns for columns in shuffled_by_id)
    assert not any("text" in columns for columns in shuffled_by_id)


def test_scores_all_edge_case_rows_despite_invalid_labels(spark):
    rows = [*enumerate(make_edge_case_texts()), (3, "One"), (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows))
    invalid_labels = [(4, 0), (4, 1), (5, None), (6, 7), (None, 1), (99, 0)]
    labels = make_labels_df(
        spark, [(0, 0), (1, 0), (3, 1), (3, 1), (7, 1), *invalid_labels]
    )
    scored = CoTrainer().fit(docs, labels).score(docs).collect()
    assert len(scored) == len(rows) and all(
        0 < value < 1 for row in scored for value in row[1:]
    )
    assert len({row for row in scored if row.doc_id == 3}) == 1


def test_handles_missing_classes_and_empty_tables(spark):
    docs = documents(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)]
    ).select("doc_id", "text")
    untrained_model = CoTrainer().fit(docs, make_labels_df(spark, []))
    assert {row.quality_score for row in untrained_model.score(docs).collect()} == {0.5}
    positive_only_model = CoTrainer().fit(
        docs, make_labels_df(spark, ((doc_id, 1) for doc_id in range(12)))
    )
    assert all(
        row.quality_score > 0.5 for row in positive_only_model.score(docs).collect()
    )
    empty_df = documents(spark, [])
    assert (
        CoTrainer()
        .fit(empty_df, make_labels_df(spark, [(1, 1)]))
        .score(empty_df)
        .count()
        == 0
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    model = CoTrainer().fit(docs, labels.where(~in_fold(3, 0)), ["quality", "toxic"])
    held_out = model.score(docs).join(labels.where(in_fold(3, 0)), "doc_id").toPandas()
    # Toxicity is harder to predict: some toxic documents contain no insults, or only ones absent from the training data.
    for name, min_recall in (("quality", 0.95), ("toxic", 0.9)):
        y_true = held_out[name]
        scores = held_out[f"{name}_score"]
        assert (
            np.mean(scores[y_true == 1] > 0.5) > min_recall
            and np.mean(scores[y_true == 0] < 0.5) > 0.95
        )
        assert scores.mean() == pytest.approx(y_true.mean(), abs=0.01)


def test_quality_scores_query_classifies_every_document(spark, data_dir):
    scored = (
        quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert len(scored) == read_table(spark, data_dir, "documents").count()
    assert scored[(scored.quality == 1) & (scored.toxic == 0)].keep.mean() > 0.98
    assert scored[scored.quality == 0].keep.mean() < 0.05
