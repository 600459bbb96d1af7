"""End-to-end tests that chain CLI commands into typical workflows."""

import json

import pytest

from txn_risk.cli import build_parser, main
from txn_risk.commands import COMMANDS
from txn_risk.operators.messages import decode_published
from txn_risk.plans.catalog import all_queries
from txn_risk.schemas import INPUT_TABLE_SCHEMAS, PREDICTION_EVENT_FIELDS
from txn_risk.sources.inputs import get_input_path
from txn_risk.sources.tables import VersionedTable
from txn_risk.sources.topics import FolderTopic

# Each case lists the commands to run, then the table under the output directory that must be non-empty afterwards.
COMMAND_CASES = {
    "validate": ["validate --history {card_transactions} --output {out}", "valid"],
    "exports": [
        "restore-exports --lines {csv_lines} --output {out}/csv",
        "load-exports --exports {out}/csv --output {out}/loaded --checkpoint {out}/c",
        "merge-exports --history {card_transactions} --exports {out}/csv --output {out}",
        "publish --history {out}/history --sink {out}/topic --output {out}/published",
        "topic",
    ],
    "backfill": [
        "backfill --history {card_transactions} --archive {transaction_messages} --output {out}/f",
        "f",
    ],
    "registry": [
        'register --train {card_transactions} --registry {model_registry} --settings {{"trees":2}} --output {out}/r',
        "promote --test {card_transactions} --registry {out}/r --output {out}",
        "score-requests --requests {scoring_requests} --registry {out}/registry --alias production --output {out}",
        "responses",
    ],
    "score-history": [
        "score-history --history {card_transactions} --registry {model_registry} --output {out}",
        "predictions",
    ],
    "evaluate": ["evaluate --log {prediction_log} --output {out}/runs", "runs"],
    "calibrate": ["calibrate --log {prediction_log} --output {out}/steps", "steps"],
    "reports": [
        "merge-reports --log {prediction_log} --reports {label_reports} --name a --output {out}",
        "graded",
    ],
    "archive": [
        "archive --source {transaction_messages} --output {out}/archive --checkpoint {out}/c1",
        "reconcile --archive {out}/archive --log {prediction_log} --output {out}/reconciled",
        "replay --archive {out}/archive --output {out}/replay",
        "stream-dedup --source {out}/replay --sink {out}/kept --output {out}/dedup --checkpoint {out}/c2",
        "ingest --source {out}/kept --batch-size 100 --output {out} --checkpoint {out}/c3",
        "events",
    ],
    "monitoring": [
        "stream-predictions --source {transaction_messages} --registry {model_registry} --sink {out}/topic "
        "--output {out}/live --checkpoint {out}/c1",
        "stream-log --source {out}/topic --output {out}/log --checkpoint {out}/c2",
        "alerts --log {out}/log --errors {out}/live/rejects --output {out}/alerts",
        "dashboard --log {out}/log --errors {out}/live/rejects --output {out}/dashboard",
        "stream-confusion --log {out}/log --output {out}/confusion --checkpoint {out}/c3",
        "stream-upsert --log {out}/log --output {out}/current --checkpoint {out}/c4",
        "stream-histograms --log {out}/log --output {out}/histograms --checkpoint {out}/c6",
        "stream-hourly --log {out}/log --output {out}/hours --checkpoint {out}/c5",
        "hours",
    ],
    "stream-rollover": [
        "stream-rollover --source {feature_messages} --registry {model_registry} --output {out} --checkpoint {out}/c",
        "predictions",
    ],
    "stream-rejects": [
        "stream-rejects --source {transaction_messages} --features {feature_messages} --output {out} "
        "--checkpoint {out}/c",
        "rejects",
    ],
    "stream-match": [
        "stream-match --log {prediction_log} --reports {label_reports} --output {out} --checkpoint {out}/c",
        "matches",
    ],
    "stream-retrain": [
        "stream-retrain --source {transaction_messages} --reports {label_reports} --train {card_transactions} "
        '--registry {model_registry} --learner boosted --settings {{"trees":2}} --days 30 --output {out} '
        "--checkpoint {out}/c",
        "predictions",
    ],
}


@pytest.fixture
def run(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    paths = {
        "data": data_dir,
        "out": tmp_path,
        **{name: get_input_path(data_dir, name) for name in INPUT_TABLE_SCHEMAS},
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()], spark)


def test_streaming_predictions_match_batch_scores_after_training(
    spark, run, tmp_path, capsys
):
    history = "{card_transactions}"
    run(f"tune --train {history} --output {{out}}/tuning")
    threshold = json.loads(capsys.readouterr().out)["threshold"]
    run(
        f"train --train {history} --test {history} --tuned {{out}}/tuning --output {{out}}/training"
    )
    run(f"publish-sample --test {history} --count 4 --sink {{out}}/transactions")
    run(
        "stream-features --source {out}/transactions --sink {out}/features --output {out}/f --checkpoint {out}/fc"
    )
    run(
        "stream-scoring --source {out}/features --registry {out}/training/model --sink {out}/predictions "
        "--output {out}/s --checkpoint {out}/sc"
    )

    streamed = decode_published(
        FolderTopic(spark, tmp_path / "predictions").read(), PREDICTION_EVENT_FIELDS
    ).collect()
    held_out = VersionedTable(spark, tmp_path / "training/predictions").read().collect()
    batch_scores = {row.trans_num: row.fraud_score for row in held_out}
    assert len(streamed) == 4
    for row in streamed:
        assert (row.fraud_score, row.decision_threshold) == (
            batch_scores[row.event_id],
            threshold,
        )


@pytest.mark.parametrize("lines", COMMAND_CASES.values(), ids=COMMAND_CASES)
def test_commands_write_non_empty_output(spark, run, tmp_path, lines):
    *commands, table = lines
    for command in commands:
        run(command)
    assert spark.read.parquet(f"{tmp_path}/{table}").count() > 0


def test_unseeded_sample_differs_between_runs(spark, run, tmp_path):
    for _ in range(3):
        run("publish-sample --test {card_transactions} --count 4 --sink {out}/sample")
    assert (
        FolderTopic(spark, tmp_path / "sample")
        .read()
        .select("msg_key")
        .distinct()
        .count()
        > 4
    )


def test_query_command_writes_output_and_rejects_unknown_name(spark, run, tmp_path):
    run("query --name prediction_totals --data {data} --output {out}/totals")
    assert spark.read.parquet(f"{tmp_path}/totals").first().total_predictions > 0
    with pytest.raises(SystemExit, match="no query"):
        run("query --name nothing --data {data}")


def test_cli_lists_every_query_and_command(capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    help_text = " ".join(build_parser().format_help().split())
    assert all(name in help_text for name in COMMANDS)
