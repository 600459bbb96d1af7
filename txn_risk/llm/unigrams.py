"""A unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, log10

from txn_risk.llm.batches import (
    Words,
    binary_array,
    flatten_bytes,
    list_array,
    sum_segments,
)
from txn_risk.llm.lm_scoring import get_most_frequent, count_keys

COMMON_TOKENS = 2**19
MAX_COMMON_TOKEN_BYTES = 48


def words_to_tokens(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return each text's words followed by an empty end-of-text token, and the per-text offsets."""
    data, bounds = flatten_bytes(words.array())
    ends = words.offsets[1:]
    return binary_array(
        data, np.insert(bounds, ends, bounds[ends])
    ), words.offsets + np.arange(len(words.offsets))


class UnigramModel:
    """Assigns a token with count c the probability (c + 1) / (N + V + 1), for N training tokens and vocabulary size V."""

    def __init__(self, train_df: DataFrame, common_tokens: int = COMMON_TOKENS):
        self.common_tokens = common_tokens
        self.counts = count_keys(
            train_df,
            lambda words: words_to_tokens(words)[0].value_counts().flatten(),
            "binary",
        )
        self.tokens, self.kinds = self.counts.agg(
            coalesce(F.sum("n"), lit(0)), count("*")
        ).first()

    def priced(self, keys_df: DataFrame) -> DataFrame:
        """Add `log10_p` and `known` columns to distinct tokens, including out-of-vocabulary ones."""
        return self._with_prices(
            keys_df.join(self.counts, "key", "left").fillna(0, "n")
        )

    def common_part(self) -> "CommonTokens":
        short_tokens_df = self.counts.filter(length("key") <= MAX_COMMON_TOKEN_BYTES)
        table = self._with_prices(
            get_most_frequent(short_tokens_df, self.common_tokens)
        ).toArrow()
        tokens = table["key"].combine_chunks().cast(pa.large_binary())
        return CommonTokens(tokens, np.append(table["log10_p"].to_numpy(), 0.0))

    def figures(self, sums: dict[str, Column]) -> dict[str, Column]:
        return {
            "n_known": sums["known"].cast("long"),
            "train_tokens": lit(self.tokens).cast("long"),
            "base_score": sums["log10_p"],
        }

    def _with_prices(self, counts_df: DataFrame) -> DataFrame:
        log10_p = log10((col("n") + 1) / (self.tokens + self.kinds + 1))
        return counts_df.select(
            "key",
            log10_p.alias("log10_p"),
            (col("n") > 0).cast("double").alias("known"),
        )


@dataclass(frozen=True)
class CommonTokens:
    """Log-probability lookup for the most frequent tokens. A trailing 0 is the placeholder for all other tokens."""

    tokens: pa.Array
    log10_p: np.ndarray

    KEY_TYPE = "binary"
    SUMS = ("log10_p", "known")

    def tally(self, words: Words) -> list:
        tokens, offsets = words_to_tokens(words)
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        rare_positions = np.flatnonzero(indices < 0)
        rare_tokens = list_array(
            tokens.take(rare_positions), np.searchsorted(rare_positions, offsets)
        )
        return [
            sum_segments(self.log10_p.take(indices), offsets),
            sum_segments(indices >= 0, offsets),
            rare_tokens,
        ]
