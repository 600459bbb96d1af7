"""Encoding and strict decoding of JSON payloads.

Plain `from_json` is too permissive for untrusted messages. It ignores content after the first
value, coerces numbers to strings, and keeps an earlier value of a duplicate key when the last one has
the wrong type. Each payload is therefore parsed in an array between two sentinels holding its checksum;
they are the first and third elements only if the payload was exactly one value. The few payloads with
ambiguous types are parsed again as variants, which preserve JSON types but are slower.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)

from txn_risk.functions.binding import bind_once
from txn_risk.schemas import to_ddl

# A payload beyond these limits counts as malformed. Without them, one message could stall or crash a task.
MAX_NUMBER_LENGTH = 20_000
MAX_NESTING_DEPTH = 1500

_CHECKSUM_FIELD = "checksum_mark"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(MAX_NUMBER_LENGTH),
    "maxNestingDepth": str(MAX_NESTING_DEPTH + 2),
    "columnNameOfCorruptRecord": "faulty",
}
_UTC_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}

# Matches strings that `from_json` may have coerced from an object, array, boolean or number.
_MAYBE_NON_STRING_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|NaN|-?Infinity|-?[\d.]++(?:[eE][+-]?\d++)?)\z)'
)

_QUOTED_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_VARIANT_TYPES = {
    "string": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}


def decode_payload(payload: Column, fields: Mapping[str, str]) -> Column:
    """Parse a binary or string payload into a struct of `fields`; null unless it is a single UTF-8 JSON object.

    A field is null if it is missing or has the wrong JSON type. An integer is a valid double, but
    `5.0` is not an integer and `"4.5"` is not a number.
    """
    checksum = xxhash64(payload)
    sentinel = concat(lit(f'{{"{_CHECKSUM_FIELD}":'), checksum, lit("}"))
    text = bind_once(
        try_validate_utf8(payload.cast("string")),
        lambda utf8: when(~_has_nonstandard_infinity(utf8), utf8),
    )
    json_array = concat(
        lit("["), sentinel, lit(","), text, lit(","), sentinel, lit("]")
    )

    def extract_or_reparse(parsed: Column) -> Column:
        use_fast_path = _is_single_object(
            parsed["items"], checksum
        ) & ~_needs_variant_parse(parsed, fields)
        return when(
            use_fast_path, parsed["items"][1].dropFields(_CHECKSUM_FIELD)
        ).otherwise(_parse_with_variants(json_array, checksum, fields))

    # Spark only reports a skipped value in the corrupt record column (`faulty`) if the root is an object.
    wrapped = concat(lit('{"items":'), json_array, lit("}"))
    return bind_once(
        from_json(
            wrapped,
            f"items {_array_schema(fields)}, faulty string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_or_reparse,
    )


def encode_payload(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object. Nulls are omitted; timestamps are ISO-8601 in UTC."""
    return to_json(struct(*columns), _UTC_TIMESTAMP_OPTIONS)


def decode_trusted_payload(payload: Column, fields: Mapping[str, str]) -> Column:
    """Deserialize a message that this library wrote with `encode_payload`."""
    return from_json(
        payload.cast("string"),
        to_ddl(fields),
        {**_STRICT_JSON_OPTIONS, **_UTC_TIMESTAMP_OPTIONS},
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect unquoted +INF, -INF and +Infinity, which Spark's parser also accepts as numbers."""
    contains_inf = text.contains("INF") | text.contains("+Inf")
    return contains_inf & regexp_replace(text, _QUOTED_STRING_PATTERN, "").rlike(
        r"INF|\+Inf"
    )


def _array_schema(fields: Mapping[str, str]) -> str:
    return f"array<struct<{to_ddl({**fields, _CHECKSUM_FIELD: 'bigint'})}>>"


def _needs_variant_parse(parsed: Column, fields: Mapping[str, str]) -> Column:
    string_values = [
        get(parsed["items"], 1)[name]
        for name, data_type in fields.items()
        if data_type == "string"
    ]
    maybe_coerced = exists(
        array(*string_values),
        lambda text: text.isNotNull() & text.rlike(_MAYBE_NON_STRING_PATTERN),
    )
    return parsed["faulty"].isNotNull() | maybe_coerced


def _is_single_object(items: Column, checksum: Column) -> Column:
    first, middle, last = (get(items, index) for index in range(3))
    return (
        (first[_CHECKSUM_FIELD] == checksum)
        & middle.isNotNull()
        & (last[_CHECKSUM_FIELD] == checksum)
    )


def _parse_with_variants(
    json_array: Column, checksum: Column, fields: Mapping[str, str]
) -> Column:
    def cast_fields(variants: Column) -> Column:
        return struct(
            *[
                _cast_variant(variants[name], data_type).alias(name)
                for name, data_type in fields.items()
            ]
        )

    # Check syntax with no payload fields in the schema; otherwise Spark may continue past a syntax error.
    sentinels_only = from_json(json_array, _array_schema({}), _STRICT_JSON_OPTIONS)
    is_well_formed = bind_once(
        sentinels_only, lambda items: _is_single_object(items, checksum)
    )
    as_variants = from_json(
        json_array,
        _array_schema(dict.fromkeys(fields, "variant")),
        _STRICT_JSON_OPTIONS,
    )
    return when(is_well_formed, bind_once(get(as_variants, 1), cast_fields))


def _cast_variant(value: Column, data_type: str) -> Column:
    # Exclude arrays and objects first: inferring the schema of a deeply nested one would overflow the stack.
    is_scalar = (
        value.try_cast("array<int>").isNull()
        & value.try_cast("map<string, int>").isNull()
    )
    json_type = when(is_scalar, schema_of_variant(value))
    return when(
        json_type.rlike(f"^({_VARIANT_TYPES[data_type]})"), value.try_cast(data_type)
    )
