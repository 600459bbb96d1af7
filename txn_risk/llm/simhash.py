"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from txn_risk.llm.batches import Words, make_chunked_udf, concat_ranges
from txn_risk.llm.components import find_connected_components
from txn_risk.llm.documents import deduplicate_by_doc_id, texts
from txn_risk.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from txn_risk.operators.joins import salted_join
from txn_risk.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    A-Z is lowercased, and every shingle of `shingle_words` words, including duplicates, is joined by spaces
    and hashed with XXH64. A bit is set if it is set in more than half of the hashes. A shorter text forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_udf = make_chunked_udf(
        lambda batch: [_compute_fingerprints(batch, shingle_words)], "fingerprint long"
    )
    return fingerprint_udf(text)["fingerprint"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`.
    Fingerprints are deduplicated before the search, so a large duplicate group costs no more than one document.

    Null and empty texts have fingerprint 0 and are matched normally. Rows with a null id are dropped, and
    rows that share an id are deduplicated, keeping the greatest text. Empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        deduplicate_by_doc_id(texts(docs)).select("doc_id", fingerprint)
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = find_connected_components(
        find_spanning_edges(nodes, max_distance, shard_size)
    )
    groups = nodes.join(components, "node", "left").withColumn(
        "component_id", coalesce("lower", "node")
    )
    return salted_join(fingerprints, groups, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    return (
        deduplicate_by_doc_id(docs)
        .join(canonical_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .to(docs.schema.toNullable())
    )


def _compute_fingerprints(batch: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(batch))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        shingle_counts.sum(),
    )

    # Building a histogram per byte takes 8 passes, instead of the 64 needed to count individual bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(batch)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(batch)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view("<i8")
        .ravel()
    )
