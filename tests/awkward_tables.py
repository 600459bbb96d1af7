"""Synthetic input tables with ties, boundary values, hot keys and duplicate rows.

Timestamps fall on a coarse grid around a daylight saving transition, so that many intervals are
exactly ten minutes, one day or thirty days.
"""

import json
import random

from tests import builders
from tests.builders import (
    FEATURE_VALUES,
    DEFAULT_PAYMENT,
    make_log_record,
    message,
    at_minute,
    make_payment,
    report,
)
from txn_risk.models.forest import Node
from txn_risk.models.stored import FraudModel, LinearTerm
from txn_risk.sources.inputs import get_input_path

MINUTES_PER_DAY = 24 * 60
SCORES = [0.0, 5e-324, 0.01, 0.05, 0.25, 0.5, 0.5, 0.75, 0.9637078, 0.99, 1.0]
CATEGORIES = ["books", "Books", " ", "café", "café", "～", "😀", "", None]


def write_edge_case_tables(spark, output_dir, seed=1):
    rng = random.Random(seed)

    def random_event_id():
        return "hot" if rng.random() < 1 / 3 else f"t{rng.randrange(150)}"

    def random_minute():
        return rng.choice([0, 1, 2, 8, 9, 30, 31]) * MINUTES_PER_DAY + rng.choice(
            [0, 5, 10, 15, 20, 25, 75, 76]
        )

    def random_fields():
        return DEFAULT_PAYMENT | {
            "trans_date_trans_time": at_minute(random_minute()).isoformat(
                rng.choice(" T")
            )
            + rng.choice(["", "Z"]),
            "category": rng.choice(CATEGORIES),
            "amt": rng.choice([0.0, 100.0, 100.0, 250.5, 1e6, -1.0]),
            "gender": rng.choice("FFM"),
            "dob": rng.choice(["1990-03-09", "2025-03-10", "2005-03-09"]),
        }

    def random_label():
        return rng.choice([0, 0, 0, 1, 1, None, 2])

    def make_topic_messages(make_fields):
        topic_messages = []
        for offset in range(400):
            minute = random_minute()
            delay = rng.choice([0, 0, 0, 5, 10, 11, 3 * MINUTES_PER_DAY, -15])
            record = message(
                offset,
                random_event_id(),
                minute,
                minute + delay,
                make_fields(),
                actual_is_fraud=random_label(),
            )
            corruption = (
                {"msg_value": rng.choice([None, b"[]", b"{}"])}
                if offset % 25 == 0
                else {}
            )
            topic_messages.append(record | {"msg_partition": offset % 3} | corruption)
        return topic_messages

    payments = [
        make_payment(
            trans_num,
            dataset=rng.choice(["train", "test"]),
            is_fraud=random_label(),
            **random_fields(),
        )
        | {
            "merchant": rng.choice(["big", "big", "Big", "", None]),
            "cc_num": rng.choice([1, 2, None]),
        }
        for trans_num in ["hot", *(f"t{i}" for i in range(130))]
    ]

    predictions = {}
    for _ in range(900):
        key = (
            random_event_id(),
            rng.choice(["a", "a", "B", "～", "😀", "no_fraud"]),
            random_minute(),
        )
        predictions[key] = make_log_record(
            key[0],
            rng.choice([*SCORES, rng.random()]),
            0 if key[1] == "no_fraud" else random_label(),
            at=key[2],
            model=key[1],
            arrived=key[2]
            + rng.choice(
                [
                    0,
                    0,
                    10,
                    11,
                    7 * MINUTES_PER_DAY,
                    7 * MINUTES_PER_DAY + 1,
                    -20 * MINUTES_PER_DAY,
                ]
            ),
            model_alias=rng.choice(["production", "shadow"]),
            latency_seconds=rng.choice([None, 0.0, 0.005, 0.25, 0.3, 10.0, 11.0]),
            worker=rng.choice("vw"),
        )

    reports = []
    for report_id in range(200):
        minute = random_minute() + rng.choice(
            [0, MINUTES_PER_DAY, 7 * MINUTES_PER_DAY, 30 * MINUTES_PER_DAY]
        )
        delay = rng.choice(
            [0, 0, 7 * MINUTES_PER_DAY, 7 * MINUTES_PER_DAY + 1, -40 * MINUTES_PER_DAY]
        )
        reports.append(
            report(
                report_id,
                rng.choice([random_event_id(), random_event_id(), None]),
                random_label(),
                minute,
                minute + delay,
            )
        )

    csv_lines = []
    for name, columns in (
        ("a.csv", ["trans_num", *DEFAULT_PAYMENT, "is_fraud"]),
        ("B.csv", [*DEFAULT_PAYMENT, "trans_num"]),
    ):
        rows = [
            random_fields()
            | {"trans_num": random_event_id(), "is_fraud": random_label()}
            for _ in range(60)
        ]
        lines = [
            ",".join(columns),
            *(",".join(str(row[column]) for column in columns) for row in rows),
        ]
        csv_lines += [
            {"file_name": name, "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ]

    tables = {
        "card_transactions": payments + payments[:1] * 60 + payments[:20],
        "csv_lines": csv_lines,
        "transaction_messages": make_topic_messages(random_fields),
        "feature_messages": make_topic_messages(
            lambda: FEATURE_VALUES | random_fields()
        ),
        "scoring_requests": [
            {"request_id": n, "body": json.dumps(random_fields())} for n in range(40)
        ],
        "prediction_log": [
            *predictions.values(),
            *rng.sample(list(predictions.values()), 80),
        ],
        "scoring_errors": [
            {"failed_at": at_minute(random_minute() + 60)} for _ in range(60)
        ],
        "label_reports": reports + reports[:30],
        "model_registry": [model.to_record() for model in _build_models()],
    }
    for name, records in tables.items():
        shuffled = rng.sample(records, len(records))
        builders.table(spark, name, shuffled).coalesce(3).write.parquet(
            get_input_path(output_dir, name)
        )


def _build_models():
    nodes = (
        Node(0, 0, "amt", None, 100.0, 1, 2),
        Node(0, 1, leaf=-1.0),
        Node(0, 2, "category", "😀", 0.5, 3, 4),
        Node(0, 3, leaf=0.0),
        Node(0, 4, leaf=2.0),
        Node(1, 0, leaf=-0.25),
    )
    terms = (
        LinearTerm("gender", "M", 0.0, 1.0, 1.0),
        LinearTerm("transaction_hour", None, 2.0, 4.0, 0.5),
    )
    return [
        FraudModel(
            "trees",
            0.5,
            0.25,
            nodes=nodes,
            version=3,
            registered_at=at_minute(8 * MINUTES_PER_DAY + 10),
        ),
        FraudModel(
            "linear",
            0.5,
            terms=terms,
            alias="production",
            version=2,
            registered_at=at_minute(MINUTES_PER_DAY),
        ),
        FraudModel(
            "constant",
            0.5,
            alias="retired",
            version=1,
            registered_at=at_minute(MINUTES_PER_DAY),
        ),
    ]
