"""Tests for stored models, the model registry and the scoring jobs."""

import json
import math
import random
from dataclasses import replace
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from tests import brute_force
from tests.builders import (
    FEATURE_VALUES,
    DEFAULT_PAYMENT,
    AmountScorer,
    history,
    make_payment,
    make_random_payments,
    table,
)
from tests.support import assert_same_rows, fetch_sql_records
from txn_risk.jobs.releases import promote_if_better
from txn_risk.jobs.scoring import answer_requests, score_payments
from txn_risk.models.forest import Node
from txn_risk.models.stored import FraudModel, LinearTerm
from txn_risk.operators import explanations
from txn_risk.operators.model_analysis import (
    feature_importance,
    is_improvement,
    loss_by_tree_count,
)
from txn_risk.operators.transactions import examples
from txn_risk.plans.scoring.queries import alert_reasons, permutation_importance
from txn_risk.schemas import FEATURE_FIELDS, LABEL, to_ddl
from txn_risk.session import create_small_dataframe
from txn_risk.sources.registry import Registry
from txn_risk.sources.tables import AppendTable, VersionedTable

CATEGORIES = ["books", "Books", "it's", "café"]
TERMS = (
    LinearTerm("amt", None, 5.0, 2.0, 0.3),
    LinearTerm("category", "it's", 0.2, 0.5, -1.0),
    LinearTerm("category", "it's", 0.0, 1.0, 0.25),
    LinearTerm("gender", "F", 0.0, 1.0, 0.5),
)


def make_random_nodes(rng, trees, depth, leaf_chance=0.2):
    """Build random trees with whole-number numeric thresholds, so many rows fall exactly on a split boundary."""
    nodes = []

    def build_subtree(tree_id, node_id, remaining_depth):
        if not remaining_depth or rng.random() < leaf_chance:
            nodes.append(Node(tree_id, node_id, leaf=rng.uniform(-0.3, 0.3)))
            return
        feature = rng.choice(["amt", "transaction_hour", "category"])
        category = rng.choice(CATEGORIES) if feature == "category" else None
        threshold = (
            rng.choice([0.0, 0.5, 0.5, 1.0, 2.0])
            if category
            else float(rng.randrange(10))
        )
        nodes.append(
            Node(
                tree_id,
                node_id,
                feature,
                category,
                threshold,
                2 * node_id + 2,
                2 * node_id + 1,
            )
        )
        build_subtree(tree_id, 2 * node_id + 1, remaining_depth - 1)
        build_subtree(tree_id, 2 * node_id + 2, remaining_depth - 1)

    for tree_id in range(trees):
        build_subtree(tree_id, 0, depth)
    rng.shuffle(nodes)
    return tuple(nodes)


def make_random_features(spark, rng, num_rows):
    records = [
        FEATURE_VALUES
        | {
            "amt": rng.randrange(-2, 22) / 2,
            "transaction_hour": rng.randrange(12),
            "category": rng.choice([*CATEGORIES, "unknown", ""]),
            "gender": rng.choice("MFX"),
            LABEL: rng.randrange(2),
        }
        for _ in range(num_rows)
    ]
    return create_small_dataframe(
        spark, records, to_ddl({**FEATURE_FIELDS, LABEL: "int"})
    )


@pytest.mark.parametrize(
    "trees, depth, leaf_chance, terms",
    [
        (0, 0, 0, TERMS),
        (3, 0, 0, ()),
        (70, 4, 0.2, TERMS),
        (2, 6, 0, ()),
        (3, 9, 0.02, ()),
    ],
    ids=[
        "linear",
        "bare leaves",
        "many trees and terms",
        "exactly 64 leaves",
        "hundreds of leaves",
    ],
)
def test_scores_match_brute_force(spark, trees, depth, leaf_chance, terms):
    rng = random.Random(trees)
    model = FraudModel(
        "random", 0.5, -0.4, terms, make_random_nodes(rng, trees, depth, leaf_chance)
    )
    rows = (
        make_random_features(spark, rng, 1100)
        .coalesce(1)
        .withColumn("score", model.score())
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [brute_force.model_score(model, row) for row in rows]
    )


def test_feature_supports_both_categorical_and_numeric_splits(spark):
    splits = [
        Node(0, 0, "transaction_hour", "3", 0.5, 1, 2),
        Node(0, 1, "transaction_hour", None, 6.0, 3, 4),
    ]
    model = FraudModel(
        "mixed",
        0.5,
        nodes=(
            *splits,
            *(Node(0, node_id, leaf=float(node_id)) for node_id in (2, 3, 4)),
        ),
    )
    margins_df = spark.createDataFrame(
        [(1,), (3,), (9,)], "transaction_hour int"
    ).withColumn("margin", model.margin())
    assert_same_rows(margins_df, [(1, 3.0), (3, 2.0), (9, 4.0)])


def test_large_vocabulary_lookup_is_exact(spark):
    model = FraudModel(
        "wide",
        0.5,
        terms=tuple(
            LinearTerm("category", f"é{n}", 0.0, 1.0, n / 7) for n in range(20_000)
        ),
    )
    df = spark.range(-1, 20_001).withColumn(
        "category", concat(lit("é"), nullif("id", lit(-1)))
    )
    expected = when(col("id").between(0, 19_999), col("id") / 7).otherwise(0)
    assert df.filter(model.margin() == expected).count() == 20_002


def test_contributions_match_shapley_values(spark):
    rng = random.Random(5)
    model = FraudModel("random", 0.55, 0.1, TERMS, make_random_nodes(rng, 10, 4))
    payments_df = make_random_features(spark, rng, 30).withColumn(
        "trans_num", monotonically_increasing_id()
    )
    baseline = FEATURE_VALUES | {"amt": 4.0}
    used_features = sorted(model.features_read)
    expected = []

    def compute_margin(row, coalition):
        score = brute_force.model_score(
            model, baseline | {name: row[name] for name in coalition}
        )
        return math.log(score / (1 - score))

    for row in payments_df.collect():
        for name in (
            FEATURE_FIELDS if brute_force.model_score(model, row) >= 0.55 else ()
        ):
            others = [other for other in used_features if other != name]
            means_by_size = [
                np.mean(
                    [
                        compute_margin(row, [*subset, name])
                        - compute_margin(row, subset)
                        for subset in combinations(others, size)
                    ]
                )
                for size in range(len(others) + 1)
            ]
            expected.append(
                (
                    row.trans_num,
                    name,
                    float(np.mean(means_by_size)),
                    compute_margin(row, []),
                )
            )
    assert 0 < len(expected) < 30 * 8
    assert_same_rows(
        explanations.alert_reasons(payments_df, model, baseline).drop("fraud_score"),
        expected,
    )


def test_baseline_payment_uses_lower_median_and_smallest_mode(spark, many_partitions):
    rows = [
        make_payment(str(n), amt=float(n), category=category)
        for n, category in enumerate(["b", "a", "b", "a", "B", "c"])
    ]
    baseline = explanations.compute_baseline_payment(examples(history(spark, rows)))
    assert (baseline["amt"], baseline["category"], baseline["city_pop"]) == (
        2.0,
        "a",
        1200,
    )
    with pytest.raises(ValueError, match="no payments"):
        explanations.compute_baseline_payment(examples(history(spark, [])))


def test_contributions_reconstruct_score_of_every_flagged_payment(spark, data_dir):
    flagged_scores = {
        row["trans_num"]: row["fraud_score"]
        for row in fetch_sql_records(data_dir, "score_history", "is_fraud")
    }
    totals = (
        alert_reasons(spark, data_dir)
        .groupBy("trans_num", "base_margin")
        .sum("contribution")
        .collect()
    )
    reconstructed_scores = {
        trans_num: 1 / (1 + math.exp(-base - total))
        for trans_num, base, total in totals
    }
    assert flagged_scores and reconstructed_scores == pytest.approx(flagged_scores)


def test_loss_by_tree_count_matches_scoring_each_prefix(spark):
    rng = random.Random(3)
    model = FraudModel("random", 0.55, 0.1, TERMS, make_random_nodes(rng, 66, 3))
    df = make_random_features(spark, rng, 40)
    records, expected = df.collect(), []
    for num_trees in range(1, 67):
        scored = [
            (brute_force.model_score(model, row, num_trees), row[LABEL])
            for row in records
        ]
        flagged_labels = [label for score, label in scored if score >= 0.55]
        loss = np.mean(
            [-math.log(score if label else 1 - score) for score, label in scored]
        )
        expected.append(
            (num_trees, float(loss), flagged_labels.count(1), flagged_labels.count(0))
        )
    assert_same_rows(loss_by_tree_count(df, model), expected)
    assert loss_by_tree_count(df.filter("amt > 99"), model).first()[1:] == (None, 0, 0)
    assert loss_by_tree_count(df, replace(model, nodes=())).count() == 0


def test_feature_importance_approximates_mean_over_permutations(spark, many_partitions):
    terms = (
        LinearTerm("amt", None, 100, 100, 2.0),
        LinearTerm("transaction_hour", None, 12, 7, -1.0),
    )
    model = FraudModel("linear", 0.5, terms=terms)
    df = examples(history(spark, make_random_payments(600, seed=1)))
    records = [row.asDict() for row in df.collect()]
    labels = [record[LABEL] for record in records]
    rng = random.Random(1)

    def compute_permuted_auc(feature):
        values = rng.sample([record[feature] for record in records], len(records))
        scores = [
            brute_force.model_score(model, row | {feature: value})
            for row, value in zip(records, values)
        ]
        return brute_force.roc_auc(scores, labels)

    actual = {
        row.feature: row for row in feature_importance(df, model, seed=42).collect()
    }
    for name in ("amt", "transaction_hour"):
        assert actual[name].shuffled_roc_auc == pytest.approx(
            np.mean([compute_permuted_auc(name) for _ in range(100)]), abs=0.02
        )
    assert actual["gender"][1:] == (
        pytest.approx(compute_permuted_auc("gender")),
        pytest.approx(compute_permuted_auc("gender")),
        0,
    )
    assert feature_importance(df.filter(f"{LABEL} = 0"), model, 42).first()[1:] == (
        None,
        None,
        None,
    )


def test_permutation_importance_uses_exact_auc_as_baseline(spark, data_dir):
    (exact_metrics,) = fetch_sql_records(
        data_dir, "compare_registered_models", "model_alias = 'production'"
    )
    rows = permutation_importance(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(FEATURE_FIELDS)
    assert [row.shuffled_roc_auc + row.importance for row in rows] == pytest.approx(
        [exact_metrics["roc_auc"]] * 8
    )


def test_requests_are_scored_or_quarantined_with_reasons(spark, tmp_path):
    without_category = {
        name: value for name, value in DEFAULT_PAYMENT.items() if name != "category"
    }
    bodies = [
        DEFAULT_PAYMENT | {"amt": 500, "extra": 1},
        DEFAULT_PAYMENT | {"amt": 499.0},
        DEFAULT_PAYMENT | {"amt": -25, "lat": 100},
    ]
    payloads = [*map(json.dumps, [*bodies, without_category]), "{", None]
    requests_df = table(
        spark,
        "scoring_requests",
        [{"request_id": n, "body": payload} for n, payload in enumerate(payloads)],
    )
    reasons = {2: "amt,lat", 3: "category", 4: "malformed", 5: "malformed"}
    assert_same_rows(
        answer_requests(requests_df, AmountScorer(), tmp_path),
        [
            (0, "", 0.5, True, 0.5, "by_amount", "candidate"),
            (1, "", 0.499, False, 0.5, "by_amount", "candidate"),
            *[
                (request_id, reason, *[None] * 5)
                for request_id, reason in reasons.items()
            ],
        ],
    )
    quarantined_df = (
        VersionedTable(spark, tmp_path / "quarantine").read().select("body", "errors")
    )
    assert_same_rows(
        quarantined_df,
        [(payloads[request_id], reason) for request_id, reason in reasons.items()],
    )


def test_rescoring_overwrites_only_requested_date_partitions(spark, tmp_path):
    payments_df = history(
        spark,
        [
            make_payment(f"t{day}", trans_date_trans_time=f"2025-01-0{day} 23:00:00")
            for day in (1, 2)
        ],
    )
    score_payments(payments_df, AmountScorer("old"), tmp_path)
    stored_df = score_payments(
        payments_df, AmountScorer("new"), tmp_path, [date(2025, 1, 2)]
    )
    expected = [(date(2025, 1, 1), "old"), (date(2025, 1, 2), "new")]
    assert_same_rows(stored_df.select("transaction_date", "model_name"), expected)
    after_delete_df = score_payments(
        payments_df.filter("trans_num = 't2'"),
        AmountScorer("new"),
        tmp_path,
        [date(2025, 1, 1)],
    )
    assert_same_rows(
        after_delete_df.select("transaction_date", "model_name"), expected[1:]
    )


def by_amount(alias, version, weight):
    return FraudModel(
        f"v{version}",
        0.5,
        terms=(LinearTerm("amt", None, 150, 100, weight),),
        alias=alias,
        version=version,
    )


def test_register_moves_alias_and_keeps_earlier_versions(spark, tmp_path):
    old_model = by_amount("candidate", 7, 1.0)
    new_model = FraudModel("new", 0.9, nodes=make_random_nodes(random.Random(1), 3, 3))
    Registry.of(spark, old_model).register(new_model)[0].save(tmp_path)
    registry = Registry.open(spark, tmp_path)
    assert registry.load("candidate") == replace(new_model, version=8)
    assert registry.load_version(7) == replace(old_model, alias=None)
    with pytest.raises(LookupError, match="production"):
        registry.load("production")


def test_oversized_model_is_rejected_without_blocking_other_models(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("txn_risk.sources.registry.MAX_MODEL_PARTS", 2)
    registry = Registry.of(
        spark, by_amount("small", 1, 1.0), FraudModel("large", 0.5, terms=TERMS)
    ).save(tmp_path)
    assert registry.load("small").version == 1
    with pytest.raises(PySparkException, match="over 2 terms and nodes"):
        registry.load("candidate")


@pytest.mark.parametrize(
    "candidate_weight, aliases",
    [
        (1.0, [None, "production", "retired"]),
        (-1.0, ["production", "candidate", "retired"]),
    ],
    ids=["better", "no better"],
)
def test_promotion_requires_better_model_and_is_idempotent(
    spark, tmp_path, candidate_weight, aliases
):
    models = (
        by_amount("production", 1, -1.0),
        by_amount("candidate", 2, candidate_weight),
        by_amount("retired", 3, 2.0),
    )
    holdout_df = history(spark, make_random_payments(200, seed=2))
    registry = Registry.of(spark, *models)
    promote_if_better(holdout_df, registry, tmp_path)
    promote_if_better(holdout_df, registry, tmp_path)
    promote_if_better(holdout_df, Registry.open(spark, tmp_path / "registry"), tmp_path)
    assert [
        model.alias for model in Registry.open(spark, tmp_path / "registry").load_all()
    ] == aliases
    assert VersionedTable(spark, tmp_path / "registry").versions() == [1]
    assert AppendTable(spark, tmp_path / "audit").read().count() == 3


@pytest.mark.parametrize(
    "average_precision, f1, wins",
    [(0.6, 0.5, True), (0.6, 0.49, False), (0.5, 0.9, False), (None, 0.9, False)],
)
def test_improvement_requires_higher_average_precision_without_f1_regression(
    average_precision, f1, wins
):
    challenger = {"average_precision": average_precision, "f1": f1}
    assert is_improvement(challenger, {"average_precision": 0.5, "f1": 0.5}) == wins
