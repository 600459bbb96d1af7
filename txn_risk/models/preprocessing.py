"""Feature vector layout: six numeric features, followed by one-hot encoded category and gender."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct, when

from txn_risk.schemas import NUMERIC_FEATURES, TEXT_FEATURES
from txn_risk.session import run_concurrently

MAX_MODEL_PARTS = 1_000_000
"""Maximum number of inputs, or terms and nodes, in a model, since it is sent to every executor."""

MAX_DENSE_SLOTS = 100
"""Up to this many inputs, building a dense vector is cheaper than MLlib's chain of sparse encoders."""

LAYOUT_SCHEMA = (
    "slot int, feature string, match_text string, center double, spread double"
)

_PREFIXES = {"linear_input": "z_", "tree_input": ""}


class Slot(NamedTuple):
    """One vector element: a numeric feature with its scaling statistics, or a one-hot category indicator."""

    feature: str
    match_text: str | None = None
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Preprocessor:
    """A learner's in-memory scaling statistics and vocabulary. Use `LayoutTable` to avoid the size limit."""

    slots: tuple[Slot, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "Preprocessor":
        """Fit the layout on a DataFrame with the eight features. Categories are sorted in code-point order."""
        numeric, categorical = run_concurrently(
            df.sparkSession, lambda: numeric_slots(df), lambda: text_slots(df)
        )
        if not categorical:
            raise ValueError("there are no rows to learn the model's inputs from")
        return cls((*numeric, *categorical))

    @classmethod
    def from_table(cls, layout_df: DataFrame) -> "Preprocessor":
        """Build a preprocessor by collecting the rows of a `LayoutTable` to the driver."""
        return cls(
            tuple(
                Slot(*row[1:])
                for row in _collect_within_size_limit(layout_df.orderBy("slot"))
            )
        )

    def block(self, feature: str) -> range:
        """Return the range of slot indices for a feature."""
        indices = [
            index for index, slot in enumerate(self.slots) if slot.feature == feature
        ]
        return range(indices[0], indices[-1] + 1)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_block`, a sparse one-hot vector, and `<feature>_slot`, the active index in the full vector.

        Categories unseen in training get an all-zero block and a null slot.
        """
        for name in TEXT_FEATURES:
            slot_indices, index_col = self.block(name), f"{name}_slot"
            categories = [self.slots[index].match_text for index in slot_indices]
            indexed_df = StringIndexerModel.from_labels(
                categories, name, index_col, "keep"
            ).transform(df)
            # The indexer gives unseen values the last index, which is the one the encoder drops.
            encoder = OneHotEncoder(inputCol=index_col, outputCol=f"{name}_block").fit(
                indexed_df
            )
            slot = when(
                col(index_col) < len(slot_indices),
                col(index_col).cast("int") + slot_indices.start,
            )
            df = encoder.transform(indexed_df).withColumn(index_col, slot)
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Add both learners' feature vectors: `linear_input` (standardised) and `tree_input` (unscaled)."""
        encoded_df = self.one_hot(
            standardize_features(df, self.slots[: len(NUMERIC_FEATURES)])
        )
        one_hot_cols = [f"{name}_block" for name in TEXT_FEATURES]
        for output_col, prefix in _PREFIXES.items():
            numeric_cols = [prefix + name for name in NUMERIC_FEATURES]
            encoded_df = VectorAssembler(
                inputCols=numeric_cols + one_hot_cols, outputCol=output_col
            ).transform(encoded_df)
        return encoded_df

    def with_vector(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add `vector_col` with the same values as `encode`, using a dense vector up to `MAX_DENSE_SLOTS` slots."""
        if len(self.slots) > MAX_DENSE_SLOTS:
            return self.encode(df)
        numeric = self.slots[: len(NUMERIC_FEATURES)]
        categorical = self.slots[len(NUMERIC_FEATURES) :]
        numeric_cols = [col(_PREFIXES[vector_col] + slot.feature) for slot in numeric]
        indicator_cols = [
            col(slot.feature).eqNullSafe(slot.match_text) for slot in categorical
        ]
        values = array(
            *[column.cast("double") for column in numeric_cols + indicator_cols]
        )
        return standardize_features(df, numeric).withColumn(
            vector_col, array_to_vector(values)
        )


def standardize_features(df: DataFrame, scaling: Sequence[Slot]) -> DataFrame:
    """Add `z_<feature>` for each numeric feature, centred and scaled with the training statistics."""
    return df.withColumns(
        {f"z_{s.feature}": (col(s.feature) - s.center) / s.spread for s in scaling}
    )


def numeric_slots(df: DataFrame) -> list[Slot]:
    """Return one slot per numeric feature, with its `scaling_statistics`."""
    return [Slot(*row) for row in df.agg(scaling_statistics()).first()[0]]


def scaling_statistics() -> Column:
    """Return one aggregate expression for all numeric slots. Uses the population stddev, unlike MLlib's scaler."""

    def build_feature_stats(name: str) -> Column:
        has_variance = (F.min(name) < F.max(name)) & (stddev_pop(name) > 0)
        scale = when(has_variance, stddev_pop(name)).otherwise(1.0)
        return struct(lit(name), lit(None).cast("string"), avg(name), scale)

    return array(*map(build_feature_stats, NUMERIC_FEATURES))


def distinct_text_values(df: DataFrame) -> DataFrame:
    """Return the distinct (`feature`, `match_text`) pairs of the categorical features."""
    return df.unpivot([], list(TEXT_FEATURES), "feature", "match_text").distinct()


def text_slots(df: DataFrame) -> list[Slot]:
    """Return one slot per categorical value, grouped by feature and sorted in code-point order."""
    rows = _collect_within_size_limit(
        distinct_text_values(df).orderBy("feature", "match_text")
    )
    return [Slot(*row) for name in TEXT_FEATURES for row in rows if row.feature == name]


def _collect_within_size_limit(slots_df: DataFrame) -> list:
    rows = slots_df.take(MAX_MODEL_PARTS + 1)
    if len(rows) > MAX_MODEL_PARTS:
        raise ValueError(f"a model cannot have more than {MAX_MODEL_PARTS} inputs")
    return rows
