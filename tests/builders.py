"""Builders for small test inputs. All payments, messages, IDs and models are synthetic."""

import json
import random
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit

from txn_risk.schemas import INPUT_TABLE_SCHEMAS
from txn_risk.session import create_small_dataframe

START_TIME = datetime(2025, 3, 9, 1, 45)
"""15 minutes before daylight saving time starts in the test session's time zone."""

DEFAULT_PAYMENT = {
    "trans_date_trans_time": "2025-03-09 02:30:00",
    "category": "books",
    "amt": 40.0,
    "gender": "F",
    "city_pop": 1200,
    "lat": 48.0,
    "long": 11.0,
    "dob": "1990-03-09",
    "merch_lat": 49.0,
    "merch_long": 11.0,
}

FEATURE_VALUES = {
    "amt": 40.0,
    "category": "books",
    "gender": "F",
    "city_pop": 1200,
    "transaction_hour": 2,
    "day_of_week": 6,
    "customer_age": 35.0,
    "merchant_distance_km": 111.2,
}


@dataclass(frozen=True)
class AmountScorer:
    """Stub scorer that returns the amount divided by 1000, capped at 1."""

    name: str = "by_amount"
    alias: str = "candidate"
    threshold: float = 0.5

    def score(self) -> Column:
        return least(col("amt") / 1000, lit(1.0))


def at_minute(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def table(spark, name, records):
    return create_small_dataframe(spark, records, INPUT_TABLE_SCHEMAS[name])


def make_payment(trans_num, **overrides) -> dict:
    return {
        "trans_num": trans_num,
        "dataset": "train",
        **DEFAULT_PAYMENT,
        "is_fraud": 0,
        **overrides,
    }


def history(spark, records):
    return table(spark, "card_transactions", records)


def make_random_payments(count, seed, dataset="train") -> list[dict]:
    """Generate random payments in which large night-time or travel transactions are mostly fraudulent."""
    rng = random.Random(seed)
    records = []
    for i in range(count):
        timestamp = datetime(2025, 1, 1) + timedelta(
            minutes=rng.randrange(90 * 24 * 60)
        )
        amount = rng.expovariate(1 / 100)
        category = rng.choice(["books", "food", "travel", "Food"])
        is_risky = (amount > 120 and timestamp.hour < 8) or (
            category == "travel" and amount > 180
        )
        records.append(
            make_payment(
                f"{dataset}-{seed}-{i}",
                dataset=dataset,
                trans_date_trans_time=str(timestamp),
                amt=amount,
                category=category,
                gender=rng.choice("MF"),
                dob=f"{rng.randrange(1940, 2005)}-06-15",
                merch_lat=48 + rng.random(),
                is_fraud=int(rng.random() < (0.9 if is_risky else 0.01)),
            )
        )
    return records


def message(
    offset, event_id, sent=0.0, arrived=None, fields=DEFAULT_PAYMENT, **overrides
) -> dict:
    """Build a topic message. `sent` and `arrived` are in minutes relative to `START_TIME`."""
    return {
        "msg_key": b"ignored",
        "msg_value": json.dumps({"event_id": event_id, **fields, **overrides}).encode(),
        "topic": "made-up",
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": at_minute(sent),
        "arrived_at": at_minute(sent if arrived is None else arrived),
    }


def messages(spark, records):
    return table(spark, "transaction_messages", records)


def make_log_record(
    event_id, score, label, at=0.0, model="m", arrived=None, **overrides
) -> dict:
    """Build a prediction log record with a decision threshold of 0.5."""
    return {
        "event_id": str(event_id),
        "fraud_score": score,
        "is_fraud": score >= 0.5,
        "decision_threshold": 0.5,
        "model_name": model,
        "model_alias": "production",
        "actual_is_fraud": label,
        "scored_at": at_minute(at),
        "latency_seconds": 0.01,
        "worker": "w",
        "arrived_at": at_minute(at if arrived is None else arrived),
        **overrides,
    }


def log(spark, records):
    return table(spark, "prediction_log", records)


def report(report_id, event_id, verdict, at=0.0, arrived=None) -> dict:
    return {
        "report_id": report_id,
        "event_id": event_id,
        "verdict": verdict,
        "reported_at": at_minute(at),
        "arrived_at": at_minute(at if arrived is None else arrived),
    }


def reports(spark, records):
    return table(spark, "label_reports", records)
