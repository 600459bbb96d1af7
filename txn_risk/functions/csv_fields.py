"""Column expressions for parsing CSV lines using the header of their source file."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from txn_risk.functions.binding import bind_once

# Matches one field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'

_NUMBER_PATTERNS = {
    "double": r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z",
    "int": r"\A[+-]?+\d++\z",
}


def parse_header(header: Column, names: Iterable[str]) -> Column:
    """Parse a header into its column count (`width`) and the zero-based indices of `names` (`places`).

    Missing columns have index -1.
    """

    def build_layout(header_fields: Column) -> Column:
        indices = transform(
            lit(list(names)),
            lambda name: array_position(header_fields, name).cast("int") - 1,
        )
        return struct(array_size(header_fields).alias("width"), indices.alias("places"))

    header_without_bom = regexp_replace(header, r"\A\uFEFF", "")
    return bind_once(
        transform(_split_fields(header_without_bom), _unquote), build_layout
    )


def decode_line(line: Column, layout: Column, fields: Mapping[str, str]) -> Column:
    """Parse a CSV line into a struct of `fields`.

    The struct is null if the quoting is malformed or the field count differs from the header's.
    A field is null if it is missing, empty, or not a plain literal of its type.
    """

    def extract_fields(raw_fields: Column) -> Column:
        selected = transform(
            layout["places"], lambda index: _unquote(get(raw_fields, index))
        )
        return when(array_size(raw_fields) == layout["width"], selected)

    def cast_fields(selected: Column) -> Column:
        values = [
            _cast_field(selected[i], data_type).alias(name)
            for i, (name, data_type) in enumerate(fields.items())
        ]
        return when(selected.isNotNull(), struct(*values))

    return bind_once(bind_once(_split_fields(line), extract_fields), cast_fields)


def _split_fields(line: Column) -> Column:
    terminated = concat(line, lit(","))
    matched_fields = when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        regexp_extract_all(terminated, lit(_FIELD_PATTERN)),
    )
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(text: Column, data_type: str) -> Column:
    return (
        text
        if data_type == "string"
        else when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
    )
