"""Document scoring with count-based language models that are too large for one machine.

In these models, a text's log probability is a sum over its keys (byte contexts or words). The counts
are stored in a table that grows with the corpus. A bounded number of the most frequent keys is broadcast
and summed map-side, which also keeps hot keys out of the shuffle. The remaining keys are joined with the
table. The result does not depend on the broadcast cutoff.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txn_risk.llm.batches import (
    BATCH_BYTES,
    Words,
    broadcast,
    make_chunked_udf,
    map_chunks,
)
from txn_risk.llm.documents import sanitize_text
from txn_risk.session import materialize


class BroadcastModelPart(Protocol):
    """The size-bounded part of a model that is broadcast to every task."""

    KEY_TYPE: str
    SUMS: tuple[str, ...]

    def tally(self, words: Words) -> list:
        """Return, per text, each of the `SUMS` over its broadcast keys, followed by a list of its remaining keys."""


class CountModel(Protocol):
    def common_part(self) -> BroadcastModelPart: ...

    def priced(self, keys_df: DataFrame) -> DataFrame:
        """Return the contribution of each distinct `key` to each of the `SUMS`."""

    def figures(self, sums: dict[str, Column]) -> dict[str, Column]:
        """Build the model's metric columns from the per-text sums."""


def score_documents(docs: DataFrame, models: Sequence[CountModel]) -> DataFrame:
    """Return `doc_id`, `n_tokens` and every model's metrics, computed in a single pass over the full texts.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or
    empty text has only the end token. Produces one row per input row, regardless of id. Training rows are
    not deduplicated. Models trained on an empty table still give every text a finite score.
    """
    model_parts = [model.common_part() for model in models]
    broadcast_parts = broadcast(docs.sparkSession, model_parts)
    fields = ["n_tokens long"]
    for i, part in enumerate(model_parts):
        fields += [
            *(f"{name}_{i} double" for name in part.SUMS),
            f"rare_{i} array<{part.KEY_TYPE}>",
        ]

    def compute_partial_sums(batch):
        words = _tokenize(batch)
        return [
            words.counts + 1,
            *(column for part in broadcast_parts.value for column in part.tally(words)),
        ]

    partial_df = docs.select(
        "doc_id",
        make_chunked_udf(compute_partial_sums, ", ".join(fields))(
            sanitize_text()
        ).alias("tally"),
    )
    partial_df = materialize(
        partial_df.select(
            monotonically_increasing_id().alias("row"), "doc_id", "tally.*"
        )
    )

    scored_df, metrics = partial_df, {}
    for i, (model, part) in enumerate(zip(models, model_parts)):
        rare_df = partial_df.select("row", explode(f"rare_{i}").alias("key"))
        rare_scores_df = rare_df.join(
            model.priced(rare_df.select("key").distinct()).hint("shuffle_hash"), "key"
        )
        rare_sums_df = rare_scores_df.groupBy("row").agg(
            *[F.sum(name).alias(f"rare_{name}_{i}") for name in part.SUMS]
        )
        scored_df = scored_df.join(rare_sums_df, "row", "left")
        sums = {
            name: col(f"{name}_{i}") + zeroifnull(f"rare_{name}_{i}")
            for name in part.SUMS
        }
        metrics |= model.figures(sums)
    return scored_df.select(
        "doc_id", "n_tokens", *[column.alias(name) for name, column in metrics.items()]
    )


def count_keys(
    docs: DataFrame, count_fn: Callable[[Words], Sequence], key_type: str
) -> DataFrame:
    """Return a materialized table of each `key` in the texts and its count `n`. `count_fn` returns both per chunk."""
    schema = StructType.fromDDL(f"key {key_type}, n long")
    arrow_schema = to_arrow_schema(schema)

    def count_chunk(chunk):
        yield pa.record_batch(
            list(count_fn(_tokenize(chunk["text"]))), ["key", "n"]
        ).cast(arrow_schema)

    chunk_counts_df = map_chunks(
        docs.select(sanitize_text().alias("text")), count_chunk, schema, BATCH_BYTES
    )
    return materialize(chunk_counts_df.groupBy("key").agg(F.sum("n").alias("n")))


def get_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `n`, using a histogram cutoff to avoid a global sort."""
    # Sixteen buckets per power of two, so at most 1024 in total.
    bucket_col = floor(16 * log2("n"))
    cumulative_count = 0
    for bucket, bucket_count in sorted(
        counts_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_count += bucket_count
        if cumulative_count > limit:
            return counts_df.where(bucket_col > bucket)
    return counts_df


def _tokenize(batch: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(batch))
