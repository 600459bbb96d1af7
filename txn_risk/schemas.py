"""Column names and schemas for the records that the library reads and writes."""

from collections.abc import Mapping

LABEL = "actual_is_fraud"
"""Ground-truth label: 1 for fraud, 0 for legitimate. Any other value means unknown."""

DECISION = "is_fraud"
"""Predicted label. The payment history uses the same column name for its ground-truth label."""

SCORE = "fraud_score"

# The ten raw payment fields, in the order in which validation errors are reported.
TRANSACTION_FIELDS = {
    "trans_date_trans_time": "string",
    "category": "string",
    "amt": "double",
    "gender": "string",
    "city_pop": "int",
    "lat": "double",
    "long": "double",
    "dob": "string",
    "merch_lat": "double",
    "merch_long": "double",
}

# The eight model features. Card number, name and address are excluded.
FEATURE_FIELDS = {
    "amt": "double",
    "category": "string",
    "gender": "string",
    "city_pop": "int",
    "transaction_hour": "int",
    "day_of_week": "int",
    "customer_age": "double",
    "merchant_distance_km": "double",
}
FEATURES = tuple(FEATURE_FIELDS)
NUMERIC_FEATURES = tuple(
    name for name, dtype in FEATURE_FIELDS.items() if dtype != "string"
)
TEXT_FEATURES = tuple(
    name for name, dtype in FEATURE_FIELDS.items() if dtype == "string"
)

HISTORICAL_TRANSACTION_FIELDS = {
    "trans_num": "string",
    **TRANSACTION_FIELDS,
    "is_fraud": "int",
}

# JSON payload schemas for the transaction, feature and prediction topics. The partition, offset
# and `msg_time` in a payload refer to the source message it was derived from.
TRANSACTION_EVENT_FIELDS = {"event_id": "string", **TRANSACTION_FIELDS, LABEL: "int"}
FEATURE_EVENT_FIELDS = {
    "event_id": "string",
    **FEATURE_FIELDS,
    LABEL: "int",
    "partition": "int",
    "offset": "bigint",
}
PUBLISHED_FEATURE_EVENT_FIELDS = {**FEATURE_EVENT_FIELDS, "msg_time": "timestamp_ntz"}
PREDICTION_FIELDS = {
    SCORE: "double",
    DECISION: "boolean",
    "decision_threshold": "double",
    "model_name": "string",
    "model_alias": "string",
}
PREDICTION_EVENT_FIELDS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "event_id": "string",
    **PREDICTION_FIELDS,
    LABEL: "int",
    "scored_at": "timestamp_ntz",
    "msg_time": "timestamp_ntz",
}
PUBLISHED_PREDICTION_EVENT_FIELDS = {
    **PREDICTION_EVENT_FIELDS,
    "latency_seconds": "double",
}

MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER_COLUMNS = ("arrived_at", *MESSAGE_POSITION_COLUMNS)

# Table schemas. All timestamps are timezone-naive and hold UTC values.
MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_time timestamp_ntz, arrived_at timestamp_ntz"
)
PREDICTION_LOG_SCHEMA = (
    "event_id string, fraud_score double, is_fraud boolean, decision_threshold double, "
    "model_name string, model_alias string, actual_is_fraud int, scored_at timestamp_ntz, "
    "latency_seconds double, worker string, arrived_at timestamp_ntz"
)
LABEL_REPORT_SCHEMA = (
    "report_id bigint, event_id string, verdict int, channel string, remarks string, "
    "reported_at timestamp_ntz, arrived_at timestamp_ntz"
)
MODEL_REGISTRY_SCHEMA = (
    "model_alias string, model_name string, model_version bigint, registered_at timestamp_ntz, "
    "decision_threshold double, intercept double, "
    "terms array<struct<feature string, match_text string, center double, spread double, "
    "weight double>>, "
    "nodes array<struct<tree_no int, node_no int, feature string, match_text string, cut double, "
    "below_node int, other_node int, leaf double>>"
)
INPUT_TABLE_SCHEMAS = {
    "card_transactions": (
        "trans_num string, dataset string, trans_date_trans_time string, cc_num bigint, "
        "merchant string, category string, amt double, cardholder string, gender string, "
        "street string, city_pop int, lat double, long double, dob string, merch_lat double, "
        "merch_long double, is_fraud int"
    ),
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "transaction_messages": MESSAGE_SCHEMA,
    "feature_messages": MESSAGE_SCHEMA,
    "scoring_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "scoring_errors": (
        "failed_at timestamp_ntz, worker string, msg_partition int, msg_offset bigint, "
        "reason string"
    ),
    "label_reports": LABEL_REPORT_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
