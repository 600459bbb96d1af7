"""Byte-level prediction by partial matching (Cleary and Witten, 1984), pretrained on a corpus.

A byte is predicted from the longest context in which it appeared during training. Each longer context
contributes an escape probability (Moffat's method C) and excludes its own symbols from shorter contexts.

The trie is stored as a table of leaf n-grams: a full context and a symbol packed into one integer, oldest
byte most significant. Dropping the oldest byte gives an n-gram's parent. Contexts ending in the same two
bytes form a subtree, which one task can score given the trie's top levels. At order 4, a subtree has at
most 256^3 leaves.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from txn_risk.llm.batches import Words, list_array, find_run_offsets, sum_segments
from txn_risk.llm.lm_scoring import get_most_frequent, count_keys
from txn_risk.session import get_shuffle_partitions

ORDER = 4
ALPHABET_SIZE = 256
BOUNDARY_SYMBOL = (
    0xFF  # Never occurs in UTF-8. Pads the start of a text and marks its end.
)
TOP_ORDERS = 2
LEAVES_PER_SHARD = 500_000
MAX_BROADCAST_NGRAMS = 2**19


def extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end marker of each whitespace-normalized text, plus the text offsets."""
    stream = words.data.copy()
    byte_offsets = words.bounds[words.offsets]
    is_empty = byte_offsets[:-1] == byte_offsets[1:]
    stream[byte_offsets[1:][~is_empty] - 1] = BOUNDARY_SYMBOL
    stream = np.insert(
        stream, np.append([0] * 7, byte_offsets[1:][is_empty]), BOUNDARY_SYMBOL
    )
    offsets = byte_offsets + np.append(0, np.cumsum(is_empty))

    sliding_windows = np.ndarray(offsets[-1], ">i8", stream, strides=1)
    ngrams = sliding_windows.astype(np.int64) & _ngram_mask(order)
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[indices] |= _ngram_mask(order) ^ _ngram_mask(position)
    return ngrams, offsets


class PpmModel:
    """A PPM language model backed by a context trie of all training texts."""

    def __init__(
        self,
        training_df: DataFrame,
        order: int = ORDER,
        max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    ):
        if not TOP_ORDERS <= order <= 6:
            raise ValueError(f"the order must be from {TOP_ORDERS} to 6")
        self.order = order
        self.common_grams = max_broadcast_ngrams
        self.leaves = count_keys(
            training_df,
            lambda words: np.unique_counts(extract_ngrams(words, order)[0]),
            "long",
        )

        top_key = col("key").bitwiseAND(_ngram_mask(TOP_ORDERS - 1)).alias("key")
        top_counts = (
            self.leaves.groupBy(top_key)
            .agg(F.sum("n").alias("n"), F.count("*").alias("leaves"))
            .toArrow()
        )
        self._top = _build_levels(
            top_counts["key"].to_numpy(), top_counts["n"].to_numpy(), range(TOP_ORDERS)
        )
        num_leaves = top_counts["leaves"].to_numpy().sum()
        self._shards = max(
            get_shuffle_partitions(training_df.sparkSession),
            math.ceil(num_leaves / LEAVES_PER_SHARD),
        )

    def priced(self, keys_df: DataFrame) -> DataFrame:
        """Add `log10_p` to distinct n-grams, including those not seen in training."""
        top_levels, order = self._top, self.order

        def score_shard(queries: pa.Table, leaves: pa.Table) -> pa.Table:
            subtree_levels = _build_levels(
                leaves["key"].to_numpy(),
                leaves["n"].to_numpy(),
                range(TOP_ORDERS, order + 1),
            )
            return pa.table(
                {
                    "key": queries["key"],
                    "log10_p": _log10_probabilities(
                        queries["key"].to_numpy(), top_levels + subtree_levels
                    ),
                }
            )

        grouped_queries, grouped_leaves = (
            df.withColumn("shard", self._shard()).groupBy("shard")
            for df in (keys_df, self.leaves)
        )
        return grouped_queries.cogroup(grouped_leaves).applyInArrow(
            score_shard, "key long, log10_p double"
        )

    def common_part(self) -> "CommonGrams":
        scores = self.priced(
            get_most_frequent(self.leaves, self.common_grams).select(
                col("key").alias("key")
            )
        ).toArrow()
        return CommonGrams(
            self.order,
            pd.Index(scores["key"].to_numpy()),
            np.append(scores["log10_p"].to_numpy(), 0.0),
        )

    def figures(self, sums: dict[str, Column]) -> dict[str, Column]:
        return {"score": sums["log10_p"]}

    def _shard(self) -> Column:
        return pmod(
            xxhash64(shiftright("key", 8).bitwiseAND(_ngram_mask(TOP_ORDERS - 1))),
            lit(self._shards),
        )


@dataclass(frozen=True)
class CommonGrams:
    """Log probabilities of the most frequent n-grams. A trailing 0 is the sentinel for all other n-grams."""

    order: int
    grams: pd.Index
    log10_p: np.ndarray

    KEY_TYPE = "long"
    SUMS = ("log10_p",)

    def tally(self, words: Words) -> list:
        ngrams, offsets = extract_ngrams(words, self.order)
        lookup_indices = self.grams.get_indexer(ngrams)
        rare_positions = np.flatnonzero(lookup_indices < 0)
        rare_ngrams = list_array(
            ngrams[rare_positions], np.searchsorted(rare_positions, offsets)
        )
        return [sum_segments(self.log10_p.take(lookup_indices), offsets), rare_ngrams]


@dataclass(frozen=True)
class _Tally:
    """A sorted lookup table of sums by key. Missing keys return 0."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_Tally":
        sort_order = np.argsort(keys)
        offsets = find_run_offsets(keys[sort_order])
        return cls(
            keys[sort_order[offsets[:-1]]], sum_segments(values[sort_order], offsets)
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(
            np.append(self.keys, -1)[indices] == keys,
            np.append(self.sums, 0)[indices],
            0,
        )

    def by_context(self, values: np.ndarray) -> "_Tally":
        return _Tally.of(self.keys >> 8, values)


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _build_levels(
    ngrams: np.ndarray, counts: np.ndarray, orders: range
) -> list[_Tally]:
    return [_Tally.of(ngrams & _ngram_mask(order), counts) for order in orders]


def _log10_probabilities(ngrams: np.ndarray, levels: list[_Tally]) -> np.ndarray:
    """Compute each n-gram's log10 probability, backing off from the longest context until its symbol is found.

    A context's symbols are a subset of its parent's, so only the previous context's symbols need excluding.
    """
    probs = np.ones(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_count = num_excluded_symbols = 0
    for order in reversed(range(len(levels))):
        level = levels[order]
        keys = ngrams & _ngram_mask(order)
        count = level[keys]
        num_symbols = level.by_context(np.ones_like(level.sums))[keys >> 8]
        total = level.by_context(level.sums)[keys >> 8] - excluded_count
        active = pending & (total > 0)
        probs[active] *= (
            np.where(count > 0, count, num_symbols)[active]
            / (total + num_symbols)[active]
        )
        pending &= count == 0
        num_excluded_symbols = num_symbols
        if order:
            excluded_count = level.by_context(
                levels[order - 1][level.keys & _ngram_mask(order - 1)]
            )[keys >> 8]
    probs[pending] /= (ALPHABET_SIZE - num_excluded_symbols)[pending]
    return np.log10(probs)
