"""Check the JSON decoder against Python's parser. All payloads, including malformed ones, are synthetic."""

import json
import math
import random

from tests.support import assert_same_rows
from txn_risk.functions.payloads import MAX_NESTING_DEPTH
from txn_risk.operators.messages import decode, decode_published, encode
from txn_risk.schemas import to_ddl

FIELDS = {
    "event_id": "string",
    "category": "string",
    "amt": "double",
    "city_pop": "int",
    "offset": "bigint",
}

VALUES = [
    *[
        "5",
        "5.0",
        "-0",
        "-0.0",
        "1e2",
        "1E400",
        "0.1234567890123456789",
        "2147483647",
        "2147483648",
    ],
    *[
        "-2147483649",
        "9223372036854775808",
        "1" + "0" * 45,
        "NaN",
        "Infinity",
        "-Infinity",
    ],
    *["true", "false", "null", "[]", "[1]", "{}", '{"amt": 2}', '{"checksum_mark": 0}'],
    *[
        '""',
        '" "',
        '"4.5"',
        '"5"',
        '"true"',
        '"NaN"',
        '"{}"',
        '"12e34"',
        '"caf\\u00e9 \\"\\n"',
        '"😀"',
    ],
    *[
        "01",
        "+1",
        "1.",
        ".5",
        "1x",
        "nan",
        "True",
        "'a'",
        '"\\x"',
        '"\t"',
        "[1,]",
        "{a: 1}",
        "",
        "-",
    ],
    *["+INF", "-INF", "+Infinity", "[-INF]", '"+INF"', '"\\" -INF"'],
]


def expected_row(payload):
    try:
        record = json.loads(payload.decode("utf-8"))
    except (AttributeError, ValueError):
        record = None
    if not isinstance(record, dict):
        return True, *[None] * len(FIELDS)
    values = {
        name: typed(record.get(name), data_type) for name, data_type in FIELDS.items()
    }
    values["event_id"] = values["event_id"] or None
    return False, *values.values()


def typed(value, data_type):
    if data_type == "string":
        return value if type(value) is str else None
    if data_type == "double":
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    limit = 2**31 if data_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def assert_decodes_like_python(spark, payloads):
    payloads = [text.encode() if isinstance(text, str) else text for text in payloads]
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in payloads], "payload binary"
    )
    decoded = decode(payloads_df, "payload", FIELDS).collect()
    assert len(decoded) == len(payloads)
    assert [tuple(row) for row in decoded if row[1:] != expected_row(row.payload)] == []


def test_field_types_are_validated_independently(spark):
    field_names = [*FIELDS, "unknown", "AMT"]
    payloads = [
        f'{{"event_id": "e", "amt": 1.5, "{name}": {value}}}'
        for name in field_names
        for value in VALUES
    ]
    assert_decodes_like_python(spark, payloads)


def test_ignores_long_numbers_and_deeply_nested_arrays_in_unknown_fields(spark):
    values = ["9" * 1200, "[" * 999 + "]" * 999]
    payloads = [
        f'{{"amt": 1, "{name}": {value}}}'
        for name in ("x", "category")
        for value in values
    ]
    assert_decodes_like_python(spark, payloads)


def test_nesting_at_or_above_limit_does_not_fail_job(spark):
    depths = (MAX_NESTING_DEPTH - 1, 100_000)
    payloads = [
        (f'{{"amt": 1, "{name}": {"[" * n}{"]" * n}}}',)
        for name in ("x", "category")
        for n in depths
    ]
    decoded_df = decode(
        spark.createDataFrame(payloads, "payload string"), "payload", FIELDS
    )
    assert [(row.is_malformed, row.amt) for row in decoded_df.collect()] == [
        (False, 1.0),
        (True, None),
    ] * 2


def test_duplicate_keys_use_last_value(spark):
    values = ["5", '"x"', "null", "2.5", "[]"]
    payloads = [
        f'{{"{name}": {a}, "{name}": {b}}}'
        for name in FIELDS
        for a in values
        for b in values
    ]
    assert_decodes_like_python(spark, payloads)


def test_payload_must_be_single_complete_utf8_json_object(spark):
    obj = '{"event_id": "e"}'
    assert_decodes_like_python(
        spark,
        [
            *[
                None,
                "",
                " ",
                "null",
                "5",
                '"text"',
                "{}",
                f" \n{obj}\t\r\n",
                f"[{obj}]",
                obj[:-1],
            ],
            *[
                obj + obj,
                f"{obj},{obj}",
                f"{obj} x",
                f"{obj},",
                f"{obj}]",
                f"{obj}]}}",
                f"{obj}}}",
            ],
            *[
                f'{obj}],"items":[{obj}',
                f'{obj},{{"checksum_mark":0}}]}}',
                f"/**/{obj}",
                f"﻿{obj}",
            ],
            *[b'{"event_id": "\xff"}', b'{"unknown": "\xc3"}', obj.encode("utf-16")],
        ],
    )


def test_fuzzed_payloads_match_python_parser(spark):
    rng = random.Random(7)
    valid_payload = '{"event_id": "e1", "amt": 12.5, "x": {"y": [1, null]}, "city_pop": 40, "category": "a b"}'
    payloads = set()
    while len(payloads) < 20_000:
        text = valid_payload
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text))
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:.-e0 \\x'])
                + text[index + rng.randint(0, 2) :]
            )
        payloads.add(text)
    assert_decodes_like_python(spark, sorted(payloads))


def test_encode_decode_round_trip_is_lossless(spark):
    rows = [
        ("a", ' "quoted"\n\\ é é 😀', 0.1 + 0.2, 2**31 - 1, 2**62),
        ("b", "x" * 100_000, 5e-324, 0, None),
        ("c", None, 1.7976931348623157e308, None, -1),
    ]
    messages_df = encode(spark.createDataFrame(rows, to_ddl(FIELDS)), FIELDS)
    assert_same_rows(
        decode_published(messages_df, FIELDS), [(row[0], *row) for row in rows]
    )
    assert (
        sorted(decode(messages_df, "msg_value", FIELDS).select(*FIELDS).collect())
        == rows
    )
