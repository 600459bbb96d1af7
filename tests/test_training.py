"""Test logistic regression against an independent Newton solver and boosted trees on held-out metrics."""

import csv
import inspect
import math
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import lit, lpad

from tests import brute_force
from tests.brute_force import NewtonLogistic
from tests.builders import history, make_payment, make_random_payments
from tests.support import run_sql, fetch_sql_records
from txn_risk.jobs import training as jobs
from txn_risk.jobs.features import save_preprocessor
from txn_risk.jobs.releases import check_conversion
from txn_risk.models.forest import Node
from txn_risk.models.learners import BoostedLearner, LogisticLearner, TrainingSet
from txn_risk.models.preprocessing import Preprocessor
from txn_risk.models.stored import FraudModel
from txn_risk.operators.messages import accepted
from txn_risk.operators.scoring import validate_requests
from txn_risk.operators.transactions import examples
from txn_risk.plans.catalog import all_queries
from txn_risk.plans.training import queries, steps
from txn_risk.schemas import LABEL
from txn_risk.sources.history import read_history
from txn_risk.sources.inputs import get_input_path, read_input
from txn_risk.sources.registry import Registry
from txn_risk.sources.runs import RunTable
from txn_risk.sources.tables import VersionedTable

SMALL_BOOSTING = BoostedLearner(trees=10, max_depth=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def labelled(data_dir):
    records = fetch_sql_records(data_dir, "labelled_history")
    return sorted(
        records, key=lambda record: (record["transaction_time"], record["trans_num"])
    )


@pytest.fixture(scope="module")
def train(labelled):
    return [record for record in labelled if record["dataset"] == "train"]


@pytest.fixture(scope="module")
def held_out(labelled):
    return [record for record in labelled if record["dataset"] == "test"]


@pytest.fixture(scope="module")
def early_and_late(train):
    split_index = len(train) * 4 // 5
    return train[:split_index], train[split_index:]


def get_labels(records):
    return [record[LABEL] for record in records]


def get_scores(rows, records):
    scores_by_id = {row.trans_num: row.fraud_score for row in rows}
    assert len(scores_by_id) == len(rows) == len(records)
    return [scores_by_id[record["trans_num"]] for record in records]


def compute_auc_metrics(scores, records):
    return tuple(
        metric(scores, get_labels(records))
        for metric in (brute_force.roc_auc, brute_force.average_precision)
    )


def best_threshold(scores, records):
    labels = get_labels(records)
    return max(
        sorted(set(scores)),
        key=lambda threshold: brute_force.f1(scores, labels, threshold),
    )


def test_logistic_coefficients_match_newton_solver(spark, data_dir, train):
    rows = sorted(queries.logistic_coefficients(spark, data_dir).collect())
    reference_model = NewtonLogistic(train)
    assert [row.coefficient for row in rows] == pytest.approx(
        reference_model.coefficients, abs=1e-3
    )
    assert [(row.feature, row.match_text) for row in rows[7:]] == reference_model.values
    assert rows[0] == (
        -1,
        "intercept",
        None,
        rows[0].coefficient,
        pytest.approx(math.exp(rows[0].coefficient)),
    )


def test_train_evaluate_logistic(spark, data_dir, train, held_out):
    rows = queries.train_evaluate_logistic(spark, data_dir).collect()
    scores = get_scores(rows, held_out)
    threshold = LogisticLearner.default_threshold
    assert scores == pytest.approx(NewtonLogistic(train).scores(held_out), rel=1e-3)
    assert all(row.is_fraud == (row.fraud_score >= threshold) for row in rows)
    assert rows[0].f1 == pytest.approx(
        brute_force.f1(scores, get_labels(held_out), threshold)
    )
    assert rows[0][-2:] == pytest.approx(compute_auc_metrics(scores, held_out))


def test_logistic_fit(spark, data_dir, train):
    scores = get_scores(steps.logistic_fit(spark, data_dir).collect(), train)
    assert scores == pytest.approx(NewtonLogistic(train).scores(train), rel=1e-3)


def test_tune_threshold_logistic(spark, data_dir, early_and_late):
    fit_records, validation_records = early_and_late
    rows = queries.tune_threshold_logistic(spark, data_dir).collect()
    scores = get_scores(rows, validation_records)
    assert scores == pytest.approx(
        NewtonLogistic(fit_records).scores(validation_records), rel=1e-3
    )
    assert {row.threshold for row in rows} == {
        best_threshold(scores, validation_records)
    }


def test_fraud_caught_by_category(spark, data_dir, train, held_out):
    expected = {record["category"]: [0, 0, 0, 0] for record in held_out}
    for record, score in zip(held_out, NewtonLogistic(train).scores(held_out)):
        expected[record["category"]][2 * record[LABEL] + (score >= 0.5)] += 1
    rows = queries.fraud_caught_by_category(spark, data_dir).collect()
    assert {row.category: list(row[3:]) for row in rows} == expected
    assert all(
        (row.transactions, row.frauds) == (sum(row[3:]), row.tp + row.fn)
        for row in rows
    )


def test_tune_refit_release(spark, data_dir, train, early_and_late):
    fit_records, validation_records = early_and_late
    rows = sorted(queries.tune_refit_release(spark, data_dir).collect())
    requests = sorted(
        accepted(
            validate_requests(read_input(spark, data_dir, "scoring_requests"))
        ).collect()
    )
    assert [row.fraud_score for row in rows] == pytest.approx(
        NewtonLogistic(train).scores(requests), rel=1e-3
    )
    assert all(row.fraud_score == row.score_before_save for row in rows)
    expected_threshold = best_threshold(
        NewtonLogistic(fit_records).scores(validation_records), validation_records
    )
    assert rows[0][3:6] == (
        pytest.approx(expected_threshold, rel=1e-3),
        "linear_release",
        "candidate",
    )


def test_walk_forward_validation(spark, data_dir, labelled):
    rows = sorted(queries.walk_forward_validation(spark, data_dir).collect())
    months = sorted({record["transaction_date"].replace(day=1) for record in labelled})
    assert [row.month_start for row in rows] == months[1:]
    for row in rows:
        train_fold = [
            record
            for record in labelled
            if record["transaction_date"] < row.month_start
        ]
        test_fold = [
            record
            for record in labelled
            if record["transaction_date"].replace(day=1) == row.month_start
        ]
        assert row[1:4] == (len(train_fold), len(test_fold), sum(get_labels(test_fold)))
        assert row[4:] == pytest.approx(
            compute_auc_metrics(
                NewtonLogistic(train_fold).scores(test_fold), test_fold
            ),
            rel=2e-3,
        )


def test_retrain_with_late_labels(spark, data_dir, train):
    verdicts_sql = "SELECT event_id, verdict FROM label_reports WHERE verdict IN (0, 1) ORDER BY reported_at, report_id"
    verdicts = dict(run_sql(data_dir, verdicts_sql).fetchall())
    corrected = {"train": [], "test": []}
    for record in fetch_sql_records(data_dir, "valid_history"):
        if (label := verdicts.get(record["trans_num"], record[LABEL])) in (0, 1):
            corrected[record["dataset"]].append(record | {LABEL: label})
    actual = {
        row.variant: row
        for row in queries.retrain_with_late_labels(spark, data_dir).collect()
    }
    test = corrected["test"]
    for variant, records in (("original", train), ("corrected", corrected["train"])):
        assert actual[variant][1:5] == (
            len(records),
            sum(get_labels(records)),
            len(test),
            sum(get_labels(test)),
        )
        assert actual[variant][5:] == pytest.approx(
            compute_auc_metrics(NewtonLogistic(records).scores(test), test), rel=2e-3
        )


def test_train_evaluate_boosted(spark, data_dir, held_out):
    rows = queries.train_evaluate_boosted(spark, data_dir, SMALL_BOOSTING).collect()
    assert rows[0][-2:] == pytest.approx(
        compute_auc_metrics(get_scores(rows, held_out), held_out)
    )
    assert rows[0].roc_auc >= 0.75 and rows[0].average_precision >= 0.35


def test_tune_threshold_boosted(spark, data_dir, early_and_late):
    validation_records = early_and_late[1]
    rows = queries.tune_threshold_boosted(spark, data_dir, SMALL_BOOSTING).collect()
    assert rows[0].threshold == best_threshold(
        get_scores(rows, validation_records), validation_records
    )
    assert rows[0].f1 >= 0.3


def test_register_boosted_model(spark, data_dir, held_out):
    rows = queries.register_boosted_model(spark, data_dir, SMALL_BOOSTING).collect()
    ((last_version,),) = run_sql(
        data_dir, "SELECT max(model_version) FROM model_registry"
    ).fetchall()
    assert {(row.tree_no, row.model_version) for row in rows} == {
        (n, last_version + 1) for n in range(10)
    }
    model = FraudModel(
        "stored", 0.5, rows[0].intercept, nodes=tuple(Node(*row[:8]) for row in rows)
    )
    roc_auc, average_precision = compute_auc_metrics(
        [brute_force.model_score(model, row) for row in held_out], held_out
    )
    assert roc_auc >= 0.75 and average_precision >= 0.35


def test_boosted_parameter_search(spark, data_dir, early_and_late):
    rows = sorted(queries.boosted_parameter_search(spark, data_dir, trees=6).collect())
    split_sizes = tuple(map(len, early_and_late))
    assert [row[:4] for row in rows] == [
        (depth, rate, *split_sizes) for depth in (3, 6) for rate in (0.1, 0.3)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row.average_precision)
    assert best.average_precision >= 0.25


def test_boosting_is_deterministic_and_conversion_mismatch_raises(spark):
    records = make_random_payments(500, seed=4)
    learner = BoostedLearner(trees=3, max_depth=3)
    training_set, reversed_set = (
        TrainingSet.of(examples(history(spark, rows)))
        for rows in (records, records[::-1])
    )
    fit = learner.fit(training_set)
    assert fit.model.nodes == learner.fit(reversed_set).model.nodes
    assert any(node.match_text == "travel" for node in fit.model.nodes)
    check_conversion(fit, training_set.rows)
    with pytest.raises(RuntimeError, match="stored model"):
        check_conversion(
            replace(fit, model=replace(fit.model, intercept=0.001)), training_set.rows
        )


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        TrainingSet.of(
            examples(history(spark, [make_payment("a"), make_payment("b", is_fraud=2)]))
        )


def test_preprocessor_handles_constants_unseen_values_and_code_point_order(
    spark, tmp_path
):
    categories = ["B", "a", "a ", "～", "😀"]
    train = [
        make_payment(category, category=category, amt=float(n))
        for n, category in enumerate(categories)
    ]
    saved = save_preprocessor(examples(history(spark, train)), tmp_path)
    loaded = Preprocessor.from_table(VersionedTable(spark, tmp_path).read())
    assert [slot.match_text for slot in loaded.slots[6:]] == [*categories, "F"]
    assert (
        loaded.slots[6:] == Preprocessor.fit(examples(history(spark, train))).slots[6:]
    )
    for preprocessor in (saved, loaded):
        encoded = preprocessor.encode(
            examples(history(spark, [make_payment("t", category="new", amt=4.0)]))
        ).first()
        assert list(encoded.linear_input) == pytest.approx(
            [math.sqrt(2), *[0] * 10, 1], abs=1e-9
        )
        assert (encoded.tree_input[0], encoded.category_slot, encoded.gender_slot) == (
            4,
            None,
            11,
        )


def test_preprocessing_supports_vocabulary_above_model_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("txn_risk.models.preprocessing.MAX_MODEL_PARTS", 1000)
    count, padded_id = 150_000, lpad("id", 6, "0")
    columns = {key: lit(value) for key, value in make_payment("").items()} | {
        "trans_num": padded_id,
        "category": padded_id,
    }
    spark.range(count).withColumns(columns).write.parquet(
        get_input_path(tmp_path, "card_transactions")
    )

    def count_matching_rows(query, condition):
        return all_queries()[query](spark, tmp_path).filter(condition).count()

    assert (
        count_matching_rows(
            "fit_preprocessor", "slot = 6 + try_cast(match_text AS int)"
        )
        == count
    )
    assert count_matching_rows("standard_scale", "z_amt = 0") == count
    assert count_matching_rows("one_hot", "category_slot = 6 + int(trans_num)") == count
    assert (
        count_matching_rows(
            "design_matrices", f"gender_slot = {count + 6} AND width = {count + 7}"
        )
        == count
    )
    assert count_matching_rows("tree_preprocessor", "true") == 8 * count


def test_boosted_trees_are_independent_of_core_count(spark, data_root, monkeypatch):
    training_set = TrainingSet.from_history(
        read_input(spark, data_root / "sf0.1", "card_transactions")
    )
    forests = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        repartitioned_set = replace(
            training_set, rows=training_set.rows.repartition(min(cores, 7))
        )
        forests.append(BoostedLearner(trees=3).fit(repartitioned_set).model.nodes)
        assert training_set.task_count(min_rows=15_000) > 2
    assert [node[:-1] for node in forests[0]] == [node[:-1] for node in forests[1]]
    assert [node.leaf for node in forests[0]] == pytest.approx(
        [node.leaf for node in forests[1]]
    )


def test_comparison_queries_default_to_full_model_and_accept_override(
    spark, data_dir, train, held_out
):
    for query in (steps.boosted_fit, steps.tune_threshold, steps.train_evaluate):
        assert inspect.signature(query).parameters["boosting"].default.trees == 300
    _, labels, scores = zip(
        *steps.boosted_fit(spark, data_dir, SMALL_BOOSTING).collect()
    )
    assert len(scores) == len(train) and brute_force.roc_auc(scores, labels) > 0.95
    tuning_results = {
        row.learner: row
        for row in steps.tune_threshold(spark, data_dir, SMALL_BOOSTING).collect()
    }
    evaluation_results = {
        row.learner: row
        for row in steps.train_evaluate(spark, data_dir, SMALL_BOOSTING).collect()
    }
    assert tuning_results.keys() == evaluation_results.keys() == {"logistic", "boosted"}
    for name, row in evaluation_results.items():
        assert tuning_results[name].f1 > 0.15 and row.roc_auc > 0.7
        assert row.tn + row.fp + row.fn + row.tp == len(held_out)


@pytest.mark.parametrize(
    ("query", "screenings"), [(steps.tune_threshold, 1), (steps.train_evaluate, 3)]
)
def test_comparison_queries_prepare_training_data_once(
    spark, tmp_path, monkeypatch, query, screenings
):
    records = [
        *make_random_payments(400, 1),
        make_payment("bad", amt=-1.0),
        *make_random_payments(100, 2, "test"),
    ]
    history(spark, records).write.parquet(get_input_path(tmp_path, "card_transactions"))
    for name in ("screened_examples", "fit_and_validation", "cached"):
        monkeypatch.setattr(jobs, name, Mock(wraps=getattr(jobs, name)))
    monkeypatch.setattr(steps, "new_workspace", lambda _, name: f"{tmp_path}/{name}")
    boosting = BoostedLearner(trees=2, max_depth=2)
    assert query(spark, tmp_path, boosting).count() == 2
    assert (jobs.screened_examples.call_count, jobs.fit_and_validation.call_count) == (
        screenings,
        1,
    )
    assert not jobs.cached.call_args.args[0].storageLevel.useMemory
    for learner in (LogisticLearner(), boosting):
        output = tmp_path / learner.name
        assert 0 < jobs.read_threshold(spark, output, learner) < 1
        assert [
            row.trans_num
            for row in VersionedTable(spark, output / "quarantine/train")
            .read()
            .collect()
        ] == ["bad"]


def test_release_from_csv_writes_all_artifacts(spark, tmp_path):
    def round_trip_csv(name, records):
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, sorted(records[0]))
            writer.writeheader()
            writer.writerows(records)
        return read_history(
            spark, tmp_path / name, quarantine=f"{tmp_path}/lines-of-{name}"
        )

    train_df = round_trip_csv(
        "train.csv",
        [
            *make_random_payments(400, 1),
            make_payment("open", is_fraud=None),
            make_payment("bad", amt=-1),
        ],
    )
    test_df = round_trip_csv("test.csv", make_random_payments(200, 2))
    learner = LogisticLearner()
    output = tmp_path / "out"
    run = jobs.tune_and_release(train_df, test_df, learner, output, "first")

    assert Registry.open(spark, output / "model").load("candidate") == run.model
    assert run.model.threshold == jobs.read_threshold(spark, output, learner)
    with pytest.raises(ValueError, match="logistic"):
        jobs.read_threshold(spark, output, BoostedLearner())
    report = VersionedTable(spark, output / "report", "json").read().first()
    assert np.ravel(report.confusion_matrix).tolist() == [
        run.figures[name] for name in ("tn", "fp", "fn", "tp")
    ]
    assert (report.decision_threshold, report.roc_auc) == (
        run.model.threshold,
        run.figures["roc_auc"],
    )
    (run_record,) = RunTable(spark, output / "runs").read().collect()
    assert (run_record.run_name, run_record.parameters["converged"], run_record.f1) == (
        "first",
        "True",
        run.figures["f1"],
    )
    (unlabelled,) = VersionedTable(spark, output / "quarantine/train").read().collect()
    assert (unlabelled.trans_num, unlabelled.errors) == ("open", "is_fraud")
    assert (
        VersionedTable(spark, tmp_path / "lines-of-train.csv").read().first().reason
        == "amt"
    )
