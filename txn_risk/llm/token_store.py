"""A tokenised corpus stored as Parquet list columns, optimised for selective reads.

`tokens/` holds `doc_id`, `n_tokens` and `token_ids`, sorted by `doc_id` within and across files. Row
groups and pages therefore cover narrow id ranges, so readers can prune them using Parquet statistics
and page indexes. `index/` holds each document's `start` offset in the global token stream.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from txn_risk.llm.batches import make_chunked_udf, list_array
from txn_risk.llm.documents import deduplicate_by_doc_id, texts
from txn_risk.llm.tokenization import ENCODING_CHUNK_BYTES, broadcast_encoder
from txn_risk.operators.ordering import running_sums

TOKENS_SCHEMA = "doc_id long, n_tokens long, token_ids array<int>"
INDEX_SCHEMA = "doc_id long, start long, n_tokens long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, and row group and page size settings.

    'dictionary' suits natural text, whose ids repeat; 'delta' suits steadily increasing ids. A row group
    is the smallest unit a task reads, and a page is the smallest unit a lookup decodes.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 1024
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": (
                "PARQUET_1_0" if self.encoding == "dictionary" else "PARQUET_2_0"
            ),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Rows are large and vary in length, so check sizes more often than every 100 rows.
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token and index datasets under `path`."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        vocabulary: str | None = None,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenise each text without truncation, append `end_id`, and write the datasets, which must not exist yet.

        A null or empty text is stored as just `end_id`, and empty input produces an empty store. Rows with
        a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the greatest text.
        """
        options = layout.writer_options()
        encoder = broadcast_encoder(self.spark, vocabulary)

        def encode(batch):
            ids, offsets = encoder.value.encode(batch, end_id)
            return np.diff(offsets), list_array(ids.view(np.int32), offsets)

        # Sort before encoding: texts are smaller to shuffle than their token ids, and sampling
        # the range partition boundaries would otherwise encode everything twice.
        sorted_df = (
            deduplicate_by_doc_id(texts(docs))
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded = make_chunked_udf(
            encode, "n_tokens long, token_ids array<int>", ENCODING_CHUNK_BYTES
        )("text")
        tokens_df = sorted_df.select("doc_id", encoded.alias("encoded")).select(
            "doc_id", "encoded.*"
        )
        tokens_df.write.options(**options).parquet(f"{self.path}/tokens")

        cumulative_df = running_sums(
            self.tokens().select("doc_id", "n_tokens"), [], ["doc_id"], ["n_tokens"]
        )
        index_df = cumulative_df.select(
            "doc_id",
            (col("running_n_tokens") - col("n_tokens")).alias("start"),
            "n_tokens",
        )
        writer = index_df.sortWithinPartitions("doc_id").write.options(
            **StorageLayout("delta").writer_options()
        )
        writer.parquet(f"{self.path}/index")

    def tokens(self) -> DataFrame:
        """Read each document's token ids. Filters on `doc_id` or `n_tokens` prune row groups and pages."""
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def index(self) -> DataFrame:
        """Read each document's offset and length in the token stream, without scanning any token ids."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the range [`start`, `stop`) of the token stream as `doc_id`, `start`, `token_ids` per document."""
        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        overlapping_df = self.index().filter((col("start") < stop) & (begin < end))
        min_doc_id, max_doc_id = overlapping_df.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        tokens_df = (
            self.tokens()
            .filter(col("doc_id").between(min_doc_id, max_doc_id))
            .drop("n_tokens")
        )
        ids = F.slice(
            "token_ids",
            (begin - col("start") + 1).cast("int"),
            (end - begin).cast("int"),
        )
        return tokens_df.join(overlapping_df, "doc_id").select(
            "doc_id", begin.alias("start"), ids.alias("token_ids")
        )
