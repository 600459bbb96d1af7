"""The common model format for storage, registration and scoring.

A model is plain data: linear terms and tree nodes over the eight features, including scaling and
vocabulary, plus a decision threshold. Loading a model executes no code and does not depend on the
version of the library that trained it.
"""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    crc32,
    exp,
    from_json,
    get,
    lit,
    struct,
)

from txn_risk.models.forest import Forest, Node

CANDIDATE = "candidate"
PRODUCTION = "production"


class LinearTerm(NamedTuple):
    """Adds `weight * (x - center) / spread` to the margin, with x defined as in `Node`."""

    feature: str
    match_text: str | None
    center: float
    spread: float
    weight: float

    def of(self, x):
        """Evaluate the term at x, which may be a scalar or a Column."""
        return (x - self.center) * self.weight / self.spread


@dataclass(frozen=True)
class FraudModel:
    """Scores a transaction as sigmoid(intercept + linear terms + leaf values)."""

    name: str
    threshold: float
    intercept: float = 0.0
    terms: tuple[LinearTerm, ...] = field(default=(), repr=False)
    nodes: tuple[Node, ...] = field(default=(), repr=False)
    alias: str | None = CANDIDATE
    version: int = 1
    registered_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @classmethod
    def from_record(cls, record: Mapping) -> "FraudModel":
        """Build a model from a registry record."""
        return cls(
            name=record["model_name"],
            threshold=record["decision_threshold"],
            intercept=record["intercept"],
            terms=tuple(map(LinearTerm._make, record["terms"])),
            nodes=tuple(map(Node._make, record["nodes"])),
            alias=record["model_alias"],
            version=record["model_version"],
            registered_at=record["registered_at"],
        )

    def to_record(self) -> dict:
        """Convert the model to a registry record."""
        return {
            "model_alias": self.alias,
            "model_name": self.name,
            "model_version": self.version,
            "registered_at": self.registered_at,
            "decision_threshold": self.threshold,
            "intercept": self.intercept,
            "terms": list(self.terms),
            "nodes": list(self.nodes),
        }

    @cached_property
    def forest(self) -> Forest:
        return Forest(self.nodes)

    @property
    def features_read(self) -> set[str]:
        """The features that can affect a score."""
        return {term.feature for term in self.terms if term.weight} | set(
            self.forest.inputs.values()
        )

    def score(self) -> Column:
        """Return the fraud score, from 0 to 1, for rows with all eight features."""
        return 1 / (1 + exp(-self.margin()))

    def margin(self) -> Column:
        """Return the raw score in log odds."""
        margin = self.linear_margin()
        return (
            margin + _make_tree_margin_udf(self.forest)(self.tree_inputs())
            if self.nodes
            else margin
        )

    def linear_margin(self) -> Column:
        """Return the intercept plus the linear terms, using a single lookup per categorical feature."""
        constant = self.intercept
        margin = lit(0.0)
        contributions = {}
        for term in self.terms:
            if term.match_text is None:
                margin += term.of(col(term.feature).cast("double"))
            else:
                constant += term.of(0)
                by_category = contributions.setdefault(term.feature, {})
                by_category[term.match_text] = (
                    by_category.get(term.match_text, 0) + term.of(1) - term.of(0)
                )
        for feature, by_category in contributions.items():
            margin += _lookup_by_category(feature, by_category, "double")
        return margin + constant

    def tree_inputs(self) -> Column:
        """Return the tree inputs as a numeric struct. Categories are indexed so strings never leave the JVM."""
        inputs = []
        for name, feature in self.forest.inputs.items():
            category_indices = {
                category: index
                for index, category in enumerate(self.forest.texts.get(name, ()), 1)
            }
            value = (
                _lookup_by_category(feature, category_indices, "int")
                if category_indices
                else col(feature).cast("double")
            )
            inputs.append(value.alias(name))
        return struct(*inputs or [col("amt")])


def input_arrays(inputs: pa.StructArray) -> dict[str, np.ndarray]:
    """Convert a batch of `tree_inputs` to the NumPy arrays that `Forest` expects."""
    columns = zip(inputs.type, inputs.flatten())
    return {
        column.name: values.to_numpy(zero_copy_only=False) for column, values in columns
    }


def _make_tree_margin_udf(forest: Forest):
    @arrow_udf("double")
    def tree_margin(inputs: pa.Array) -> pa.Array:
        return pa.array(forest.margins(input_arrays(inputs), len(inputs)))

    return tree_margin


def _lookup_by_category(
    feature: str, values: Mapping[str, float], value_type: str
) -> Column:
    """Look up the value for a row's category, or 0. Keys are bucketed by CRC32 because Spark scans maps linearly."""
    buckets = [{} for _ in values]
    for category, value in values.items():
        buckets[zlib.crc32(category.encode()) % len(buckets)][category] = value
    category = col(feature).cast("string")
    # Store keys and values as parallel arrays because the JSON reader limits field name length.
    buckets_json = json.dumps(
        [{"texts": list(bucket), "values": list(bucket.values())} for bucket in buckets]
    )
    hash_table = from_json(
        lit(buckets_json),
        f"array<struct<texts array<string>, values array<{value_type}>>>",
    )
    bucket = get(
        hash_table, (crc32(category.cast("binary")) % len(buckets)).cast("int")
    )
    matched_value = get(
        bucket["values"], array_position(bucket["texts"], category).cast("int") - 1
    )
    return coalesce(matched_value, lit(0).cast(value_type))
