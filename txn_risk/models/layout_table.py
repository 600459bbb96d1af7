"""Feature vector layout stored as a DataFrame, for vocabularies of any size.

`Preprocessor` holds the same layout in memory because it is shipped to every executor with the model. Here
the slots stay distributed and are joined to the input rows.
"""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    concat,
    from_json,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from txn_risk.models.preprocessing import (
    LAYOUT_SCHEMA,
    Slot,
    numeric_slots,
    standardize_features,
    distinct_text_values,
)
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.ordering import numbered
from txn_risk.schemas import NUMERIC_FEATURES, TEXT_FEATURES
from txn_risk.session import materialize, create_small_dataframe

VECTOR_PREFIXES = {"linear_input": "z_", "tree_input": ""}


@dataclass(frozen=True)
class LayoutTable:
    """One row per vector slot, indexed from 0: numeric features first, then each categorical value."""

    slots: DataFrame

    @classmethod
    def fit(cls, df: DataFrame) -> "LayoutTable":
        """Fit the layout on a DataFrame with the eight features. Categories are sorted in code-point order."""
        if df.isEmpty():
            raise ValueError("there are no rows to learn the model's inputs from")
        numeric_records = (
            {"slot": index, **slot._asdict()}
            for index, slot in enumerate(numeric_slots(df))
        )
        categories_df = distinct_text_values(df).withColumn(
            "block", array_position(lit(list(TEXT_FEATURES)), col("feature"))
        )
        slot_index = (col("position") + len(NUMERIC_FEATURES) - 1).cast("int")
        indexed_df = numbered(categories_df, [], ["block", "match_text"])
        category_slots_df = indexed_df.select(
            slot_index, "feature", "match_text", lit(0.0), lit(1.0)
        )
        return cls(
            materialize(
                create_small_dataframe(
                    df.sparkSession, numeric_records, LAYOUT_SCHEMA
                ).union(category_slots_df)
            )
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_slot`, the vector index of the row's category, or null if unseen in training."""
        for name in TEXT_FEATURES:
            feature_slots_df = self.slots.filter(col("feature") == name)
            lookup_df = feature_slots_df.select(
                col("match_text").alias(name), col("slot").alias(f"{name}_slot")
            )
            df = join_lookup(df, lookup_df, [name], ["trans_num"], "left")
        return df

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `width` and both learners' sparse vectors: `linear_input` (standardised) and `tree_input` (unscaled)."""
        scaling = [
            Slot(*row[1:])
            for row in self.slots.filter(col("slot") < len(NUMERIC_FEATURES)).collect()
        ]
        encoded_df = self.one_hot(standardize_features(df, scaling)).withColumn(
            "width", lit(self.slots.count())
        )
        return encoded_df.withColumns(
            {name: _sparse_vector(prefix) for name, prefix in VECTOR_PREFIXES.items()}
        )


def _sparse_vector(prefix: str) -> Column:
    one_hot_indices = array_compact(array(*[f"{name}_slot" for name in TEXT_FEATURES]))
    numeric_values = array(
        *[col(prefix + name).cast("double") for name in NUMERIC_FEATURES]
    )
    vector_struct = struct(
        lit(0).alias("type"),
        col("width").alias("size"),
        concat(lit(list(range(len(NUMERIC_FEATURES)))), one_hot_indices).alias(
            "indices"
        ),
        concat(numeric_values, array_repeat(lit(1.0), size(one_hot_indices))).alias(
            "values"
        ),
    )
    # MLlib's encoders list every slot in the schema. Parsing its vector storage format is the only built-in workaround.
    return from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]
