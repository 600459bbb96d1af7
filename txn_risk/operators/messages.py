"""Decode, validate and encode topic messages. All stateless operators also support streaming."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, when

from txn_risk.functions import payloads
from txn_risk.functions.times import utc_now
from txn_risk.functions.validation import (
    failure_reasons,
    is_finite,
    presence_checks,
    transaction_checks,
)
from txn_risk.operators.rows import with_column_evaluated_once, first_by
from txn_risk.operators.transactions import with_derived_features
from txn_risk.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    FEATURE_EVENT_FIELDS,
    FEATURES,
    LABEL,
    TRANSACTION_EVENT_FIELDS,
)

LATENESS_ALLOWANCE = timedelta(minutes=10)


def decode(df: DataFrame, payload_col: str, fields: Mapping[str, str]) -> DataFrame:
    """Parse the JSON in `payload_col`, adding `is_malformed` and one typed column per field.

    Never drops a row or raises on a bad payload. Missing, mistyped and non-finite fields
    become null, as does an empty event id.
    """
    decoded = with_column_evaluated_once(
        df, "record", payloads.decode_payload(col(payload_col), fields)
    )
    flattened = decoded.select(
        *df.columns, isnull("record").alias("is_malformed"), "record.*"
    )
    cleaned_cols = {
        name: when(is_finite(name), col(name))
        for name in fields
        if fields[name] == "double"
    }
    if "event_id" in fields:
        cleaned_cols["event_id"] = nullif("event_id", lit(""))
    return flattened.withColumns(cleaned_cols)


def decode_and_validate(
    df: DataFrame,
    payload_col: str,
    fields: Mapping[str, str],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Apply `decode` and add `errors`: 'malformed', the failing fields, or an empty string if valid."""
    decoded = decode(df, payload_col, fields)
    return decoded.withColumn("errors", failure_reasons(checks, col("is_malformed")))


def validate_transaction_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate transaction messages, requiring an event id and ten valid fields."""
    checks = {**presence_checks(["event_id"]), **transaction_checks()}
    return decode_and_validate(messages, "msg_value", TRANSACTION_EVENT_FIELDS, checks)


def validate_feature_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate feature messages, requiring an event id and all eight features."""
    checks = presence_checks(["event_id", *FEATURES])
    return decode_and_validate(messages, "msg_value", FEATURE_EVENT_FIELDS, checks)


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter(col("errors") == "")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return checked.filter(col("errors") != "")


def reject_records(checked: DataFrame) -> DataFrame:
    """Build dead-letter records with each invalid message's position, failure time, reason and raw bytes."""
    return rejected(checked).select(
        utc_now().alias("failed_at"),
        *ARRIVAL_ORDER_COLUMNS,
        "msg_time",
        "event_id",
        col("errors").alias("reason"),
        "msg_key",
        "msg_value",
    )


def is_late(
    sent_at: str = "msg_time", allowed_lateness: timedelta = LATENESS_ALLOWANCE
) -> Column:
    """Return true for rows that arrived more than `allowed_lateness` after they were sent."""
    return col("arrived_at") > col(sent_at) + allowed_lateness


def first_feature_events(messages: DataFrame) -> DataFrame:
    """Return the features, label and date from the first valid message to arrive for each event id."""
    valid = with_derived_features(accepted(validate_transaction_messages(messages)))
    events = valid.select(
        "event_id", "transaction_date", *FEATURES, LABEL, *ARRIVAL_ORDER_COLUMNS
    )
    return first_by(events, ["event_id"], ARRIVAL_ORDER_COLUMNS).drop(
        *ARRIVAL_ORDER_COLUMNS
    )


def encode(events: DataFrame, fields: Iterable[str], *extra_cols: str) -> DataFrame:
    """Encode events as messages, with the event id in `msg_key` and the fields as JSON in `msg_value`."""
    key = col("event_id").alias("msg_key")
    return events.select(
        key, payloads.encode_payload(fields).alias("msg_value"), *extra_cols
    )


def decode_published(
    messages: DataFrame, fields: Mapping[str, str], *extra_cols: str | Column
) -> DataFrame:
    """Decode messages produced by `encode` into a string `msg_key` and the payload fields."""
    event = payloads.decode_trusted_payload(col("msg_value"), fields)
    return with_column_evaluated_once(messages, "event", event).select(
        col("msg_key").cast("string"), "event.*", *extra_cols
    )
