"""Validation rules that a payment must pass before scoring or training."""

import sys
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from txn_risk.functions.times import parse_date, parse_local_time

MALFORMED = "malformed"
"""The failure reason for a record that could not be parsed."""

GENDERS = ("M", "F")
MAX_LATITUDE = 90.0
MAX_LONGITUDE = 180.0


def is_finite(number: str | Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(number) <= sys.float_info.max


def transaction_checks() -> dict[str, Column]:
    """Map each of the ten payment fields to a condition that is true if its value is valid.

    Bounds are inclusive, and nothing is trimmed or case-folded. A null result is a failure.
    """
    return {
        "trans_date_trans_time": parse_local_time(
            col("trans_date_trans_time")
        ).isNotNull(),
        "category": col("category") != "",
        "amt": col("amt").between(0.0, sys.float_info.max),
        "gender": col("gender").isin(*GENDERS),
        "city_pop": col("city_pop") >= 0,
        "lat": col("lat").between(-MAX_LATITUDE, MAX_LATITUDE),
        "long": col("long").between(-MAX_LONGITUDE, MAX_LONGITUDE),
        "dob": parse_date(col("dob")).isNotNull(),
        "merch_lat": col("merch_lat").between(-MAX_LATITUDE, MAX_LATITUDE),
        "merch_long": col("merch_long").between(-MAX_LONGITUDE, MAX_LONGITUDE),
    }


def presence_checks(columns: Iterable[str]) -> dict[str, Column]:
    """Return a not-null check for each column."""
    return {name: col(name).isNotNull() for name in columns}


def is_valid_label(name: str) -> Column:
    """Return true where the column holds a valid label, 0 or 1."""
    return col(name).isin(0, 1)


def passes_all_checks(checks: Mapping[str, Column]) -> Column:
    """Return true where every check passes."""
    return reduce(and_, checks.values())


def fails_any_check(checks: Mapping[str, Column]) -> Column:
    """Return true where any check is false or null."""
    return ~passes_all_checks(checks).eqNullSafe(True)


def failure_reasons(
    checks: Mapping[str, Column], malformed: Column | None = None
) -> Column:
    """Return the comma-separated names of the failed checks, or an empty string if all pass.

    Where `malformed` is true there are no parsed fields to check, so the only reason is `MALFORMED`.
    """
    failed_names = [
        when(condition, None).otherwise(name) for name, condition in checks.items()
    ]
    reasons = concat_ws(",", *failed_names)
    return (
        reasons if malformed is None else when(malformed, MALFORMED).otherwise(reasons)
    )
