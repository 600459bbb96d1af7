"""Discretise the eight features into small bin indices, which are all that tree training needs."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from txn_risk.models.preprocessing import Preprocessor
from txn_risk.operators.ordering import running_sums
from txn_risk.schemas import NUMERIC_FEATURES, TEXT_FEATURES

ROWS_PER_BLOCK = 150_000

SPAN_MASK = -(2**42)
"""Doubles that share these bits (about three significant digits) form a span: a bucket of adjacent values."""

SPAN_COUNTS_SCHEMA = "feature int, span bigint, low double, high double, count bigint"


@dataclass(frozen=True)
class Bins:
    """Bin edges for each numeric feature, and categories for each text feature, with one bin per category."""

    cuts: dict[str, list[float]]
    texts: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, preprocessor: Preprocessor, max_bins: int) -> "Bins":
        """Bin each numeric feature at its exact quantiles, or by value if it has at most `max_bins` distinct values.

        Values are counted by span first. Only the spans that may contain a bin edge, up to `max_bins` per
        feature, are then counted and sorted by individual value.
        """
        numeric_df = df.select(*[col(name).cast("double") for name in NUMERIC_FEATURES])
        count = col("count")
        is_low_cardinality = col("total_kinds") <= max_bins

        def quantile_bin(row_offset: Column | float) -> Column:
            return floor(
                (col("running_count") - row_offset) * max_bins / col("total_count")
            )

        cumulative_df = _cumulative_span_counts(numeric_df, [])
        may_contain_edge = (col("low") < col("high")) & (
            is_low_cardinality | (quantile_bin(count - 0.5) < quantile_bin(0.5))
        )
        if (
            spans_to_refine := cumulative_df.filter(may_contain_edge)
            .select("feature", "span")
            .collect()
        ):
            cumulative_df = _cumulative_span_counts(numeric_df, spans_to_refine)
        bin_index = when(is_low_cardinality, col("running_kinds")).otherwise(
            quantile_bin(count / 2)
        )
        bin_ranges = sorted(
            cumulative_df.groupBy("feature", bin_index)
            .agg(F.min("low"), F.max("high"))
            .collect()
        )

        def get_bin_edges(name: str) -> list[float]:
            ranges = [
                (low, high)
                for feature, _, low, high in bin_ranges
                if NUMERIC_FEATURES[feature] == name
            ]
            return [_cut_between(high, low) for (_, high), (low, _) in pairwise(ranges)]

        categories = {
            name: [
                preprocessor.slots[slot].match_text for slot in preprocessor.block(name)
            ]
            for name in TEXT_FEATURES
        }
        return cls({name: get_bin_edges(name) for name in NUMERIC_FEATURES}, categories)

    @property
    def features(self) -> list[str]:
        return [*self.cuts, *self.texts]

    @property
    def widths(self) -> list[int]:
        """The number of bins per feature, in `features` order."""
        return [
            *(len(edges) + 1 for edges in self.cuts.values()),
            *map(len, self.texts.values()),
        ]

    def codes(self, table: pa.Table) -> np.ndarray:
        """Return bin indices with shape (features, rows). Unseen categories get the index after the last bin."""
        codes = [
            np.searchsorted(edges, table[name].to_numpy(), "right")
            for name, edges in self.cuts.items()
        ]
        for name, values in self.texts.items():
            codes.append(
                pc.index_in(table[name], pa.array(values, table[name].type))
                .fill_null(len(values))
                .to_numpy()
            )
        return np.array(
            codes, np.min_scalar_type(max(column.max() for column in codes))
        )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into blocks large enough for efficient vectorisation, but small enough to fit in cache."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _cumulative_span_counts(
    numeric_df: DataFrame, opened: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return each feature's spans with cumulative counts. Each (feature, span) in `opened` is counted per value."""
    partial_counts_df = numeric_df.mapInArrow(
        partial(_count_spans, opened), SPAN_COUNTS_SCHEMA
    )
    aggregations = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("count").alias("count"),
    ]
    counts_df = (
        partial_counts_df.groupBy("feature", "span")
        .agg(*aggregations)
        .withColumn("kinds", lit(1))
    )
    return running_sums(counts_df, ["feature"], ["low"], ["count", "kinds"])


def _count_spans(
    opened: Sequence[tuple[int, int]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial span counts for each block, matching `SPAN_COUNTS_SCHEMA`."""
    for block in coalesce_batches(batches):
        for feature_index, column in enumerate(block.columns):
            # Adding zero normalises -0.0 to 0.0, so that equal values have the same bit pattern.
            values = np.sort(column.to_numpy() + 0.0)
            bits = values.view(np.int64)
            spans_to_refine = pa.array(
                [span for feature, span in opened if feature == feature_index],
                pa.int64(),
            )
            spans = np.where(
                pc.is_in(bits & SPAN_MASK, spans_to_refine), bits, bits & SPAN_MASK
            )
            starts = np.flatnonzero(np.append(True, spans[1:] != spans[:-1]))
            ends = np.append(starts[1:], len(values))
            keys = {
                "feature": np.full(len(starts), feature_index, np.int32),
                "span": spans[starts],
            }
            yield pa.record_batch(
                {
                    **keys,
                    "low": values[starts],
                    "high": values[ends - 1],
                    "count": ends - starts,
                }
            )


def _cut_between(lower: float, upper: float) -> float:
    """Return a bin edge just above the midpoint of `lower` and `upper`, capped at `upper`."""
    return min(math.nextafter(lower / 2 + upper / 2, math.inf), upper)
