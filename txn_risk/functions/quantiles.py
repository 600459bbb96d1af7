"""Approximate quantiles from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, percentile_approx

RANK_ACCURACY = 10_000
"""An approximate quantile of n values has a rank error of at most n / RANK_ACCURACY."""


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Aggregate a column into an array of approximate quantiles, one observed value per probability."""
    # Use a single SQL literal: building thousands of column literals takes longer than the query.
    literal = expr(
        f"array({', '.join(f'{float(probability)}D' for probability in probabilities)})"
    )
    return percentile_approx(col(column).cast("double"), literal, RANK_ACCURACY)
