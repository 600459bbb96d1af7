"""Cumulative histograms with fixed bucket bounds, as used by metrics dashboards."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when


@dataclass(frozen=True)
class Histogram:
    """A histogram over one column, with inclusive upper bounds and an unbounded final bucket."""

    column: str
    bounds: Sequence[float]

    @property
    def count_names(self) -> list[str]:
        """Names of the cumulative count columns; the last one counts every non-null value."""
        return [f"{self.column}_bucket_{n}" for n in range(1, len(self.bounds) + 2)]

    def counts(self) -> list[Column]:
        """Return the aggregate expressions for `count_names`. Counts are additive across groups."""
        value = col(self.column)
        conditions = [*(value <= bound for bound in self.bounds), value.isNotNull()]
        return [
            count_if(condition).alias(name)
            for condition, name in zip(conditions, self.count_names)
        ]

    def bucket_no(self) -> Column:
        """Return the one-based index of the first bucket containing the row's value."""
        exceeds_bound = [
            (col(self.column) > bound).cast("int") for bound in self.bounds
        ]
        return sum(exceeds_bound, lit(1))

    def buckets(self) -> Column:
        """Return a generator column that explodes aggregated counts into one row per bucket."""
        bounds = [*self.bounds, None]
        bucket_structs = [
            struct(
                lit(bucket_no).alias("bucket_no"),
                lit(bound).cast("double").alias("upper_bound"),
                col(name).alias("cumulative_count"),
            )
            for bucket_no, (bound, name) in enumerate(
                zip(bounds, self.count_names), start=1
            )
        ]
        return inline(array(*bucket_structs))

    def quantile(self, probability: float, prefix: str = "") -> Column:
        """Estimate a quantile by linear interpolation within its bucket, using count columns `prefix + name`.

        The first bucket starts at 0, and a quantile in the unbounded bucket returns the last bound.
        The result is null for an empty histogram and may exceed the maximum observed value.
        """
        *counts, total = [col(prefix + name) for name in self.count_names]
        rank = total * probability
        estimate = when(total == 0, None)
        lower_bounds = [0.0, *self.bounds]
        previous_counts = [lit(0), *counts]
        for lower, upper, previous_count, count in zip(
            lower_bounds, self.bounds, previous_counts, counts
        ):
            offset = (
                (rank - previous_count) * (upper - lower) / (count - previous_count)
            )
            estimate = estimate.when(count >= rank, offset + lower)
        return estimate.otherwise(self.bounds[-1])


# Upper bounds of the fraud-score buckets and of the scoring-latency buckets (seconds).
SCORE_HISTOGRAM = Histogram(
    "fraud_score", (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.97, 0.99, 1.0)
)
LATENCY_HISTOGRAM = Histogram(
    "latency_seconds",
    (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0),
)
